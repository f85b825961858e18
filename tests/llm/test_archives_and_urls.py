"""WARC bundles, URL rules and the search for inner products."""

import itertools
import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from threatlens.llm import queries, top_k, url_rules, warc
from threatlens.session import run_folder

# Made-up pages: equal payloads, null and empty ones, a repeated id, line breaks in a URL.
PAGES = [(5, "http://a/", "same"), (3, "http://b/", "same"), (9, None, None), (8, "http://c/\r\nX: y", ""), (8, "http://d/", "ü" * 5000),
         (3, "http://b/", "same"), (None, "http://e/", "alone\r\n\r\n"), (1, "http://f/", "x" * 100_000)]


def wanted_records(pages):
    first = {}
    for page_id, _, html in pages:
        first[html or ""] = min((i for i in (first.get(html or ""), page_id) if i is not None), default=None)
    for page_id, _, html in pages:
        data = (html or "").encode()
        original = first[html or ""]
        yield (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               *(("response", None) if original == page_id else ("revisit", original)))


def test_records_round_trip(spark):
    pages = spark.createDataFrame([(*row, 1) for row in PAGES], "page_id long, url string, html string, frame int")
    folder = run_folder(spark, "warc-test")
    index = warc.write_bundles(pages, folder, frame_bytes=1000)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = [tuple(row) for row in warc.read_records(index, folder).select(columns).collect()]
    assert sorted(found, key=str) == sorted(wanted_records(PAGES), key=str)
    one = warc.read_records(index.where("page_id = 1"), folder).collect()
    assert [bytes(row.payload) for row in one] == [b"x" * 100_000]
    empty = run_folder(spark, "warc-test")
    assert warc.read_records(warc.write_bundles(pages.limit(0), empty), empty).count() == 0


def test_any_zstandard_reader_reads_bundles(tmp_path):
    import io

    from zstandard import ZstdDecompressor

    out = warc.BundleWriter(str(tmp_path), 300)
    records = [warc.warc_record(k, f"http://x/{k}", b"p" * k, None, "2026-01-01T00:00:00Z") for k in range(20)]
    places = [out.add(record) for record in records]
    out.close()
    with open(tmp_path / out.name, "rb") as file:
        assert ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read() == b"".join(records)
    reader = warc.BundleReader(str(tmp_path), out.name)
    assert all(reader.frame(frame)[at:at + len(record)] == record for (frame, at), record in zip(places, records))


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    found = {row.page_id: row.refers_to for row in warc.with_original(pages, min_bytes=3).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.org/es/x?q#f", "www.example.org", "/es/x", "example.org/es/", "block"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://a.com/de/?x=http://b.org/", "a.com", "/de/", "com/de/", "block"),
    ("https://a.com/DE/", "a.com", "/DE/", None, "allow"),
    ("https://É.org?x", "É.org", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("x\n://a.net/b\nc#d", "a.net", "/b\nc", None, "allow")])
def test_listed_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "old"), (1, url, "old")], "page_id long, url string, Host string")
    none = spark.createDataFrame([], "rule_id long, tokens array<string>, confidence double, support double")
    found = url_rules.judge_urls(pages, queries.URL_RULES, none).select("host", "path", "rule", "verdict").collect()
    assert [tuple(row) for row in found] == [(host, path, rule, verdict)] * 2


def test_mined_rules_find_bad_combinations(spark):
    rows = [(f"http://{'pills' if k % 2 else 'books'}.net/{'buy' if k % 3 else 'read'}/{k}", k % 2 == 1 and k % 3 > 0) for k in range(600)]
    labelled = spark.createDataFrame([*rows, (None, True), ("http://x.net/", None)], "url string, bad boolean")
    mined = url_rules.mine_rules(labelled, min_pages=6, min_confidence=0.9)
    assert [row.tokens for row in mined.collect()] == [["host:pills", "path:buy"]]
    new = spark.createDataFrame([(1, "https://pills.net/buy/x"), (2, "https://pills.net/read"), (3, "https://books.net/buy")], "page_id long, url string")
    assert {row.page_id: row.verdict for row in url_rules.judge_urls(new, [], mined).collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert url_rules.mine_rules(labelled.limit(0)).count() == 0


def test_mined_rules_equal_brute_force(spark):
    """All token combinations counted one by one; a rule can need four tokens, and enough pages."""
    hosts, words = ["pills", "books"], ["aa", "bb", "cc"]
    rows = []
    for k in range(1600):
        held = [word for at, word in enumerate(words) if k >> at & 1]
        host = hosts[k >> 3 & 1]
        bad = host == "pills" and len(held) == 3 or k % 16 == 1 and k < 300
        rows.append((f"http://{host}.x/{'/'.join(held)}", bad))
    tokens = {url: frozenset(["host:" + url.split("/")[2].split(".")[0], *("path:" + word for word in url.split("/")[3:] if word)]) for url, _ in rows}
    counts = {}
    for size in range(1, 5):
        for combination in itertools.combinations(sorted(set().union(*tokens.values())), size):
            held = [bad for url, bad in rows if tokens[url] >= set(combination)]
            if sum(held) >= 19 and sum(held) / len(held) >= 0.15:
                counts[combination] = sum(held) / len(held)
    want = {combination for combination, confidence in counts.items()
            if not any(set(part) < set(combination) and other >= confidence for part, other in counts.items())}
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    found = {tuple(row.tokens) for row in url_rules.mine_rules(labelled, min_pages=19, min_confidence=0.15).collect()}
    assert found == want and max(map(len, found)) == 4
    assert all(len(rule) != 1 or rule != ("path:aa",) for rule in url_rules.mine_rules(labelled, min_pages=2000).collect())


@pytest.mark.parametrize("n, size", [(3, 4), (700, 8), (5000, 6)])
def test_top_products_equal_brute_force(spark, n, size):
    draw = np.random.default_rng(n)
    data = np.round(draw.normal(0, 40, (n, size))).astype(int)
    data[n // 2:] = data[:n - n // 2]  # ties
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(data)], "vec_id long, vector array<long>")
    found = top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    for query in range(0, n, 50):
        scores = data @ data[query]
        best = [k for k in np.lexsort((np.arange(n), -scores)) if k != query][:5]
        rows = found[found.query_id == query].sort_values("rank")
        assert rows.vec_id.tolist() == best and rows.score.tolist() == scores[best].tolist()


def test_unsound_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, []), (5, [-0.001, 0.0]), (6, [float("inf"), 0.0]), (7, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", top_k.whole_vector(F.col("embedding")).alias("vector"))
    assert {row.vec_id: row.vector for row in vectors.collect() if row.vector} == {0: [256, 0], 5: [-1, 0], 7: [0, 0]}
    found = top_k.top_inner_products(vectors, vectors.where("vec_id = 0"))
    assert [tuple(row) for row in found.orderBy("rank").collect()] == [(0, 1, 7, 0), (0, 2, 5, -256)]
    assert top_k.top_inner_products(vectors.limit(0), vectors).count() == 0
