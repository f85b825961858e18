"""Contamination, near duplicates and repeated passages against brute force."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from threatlens.llm import components, decontamination, near_duplicates, queries, repeats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def contamination(docs, items, window=10):
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lowered(text))
        for at in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[at:at + window])].add(str(item))
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lowered(text)), set(), set()
        for width in {len(window) for window in windows}:
            for at in range(len(words) - width + 1):
                if held := windows.get(tuple(words[at:at + width])):
                    hit.update(range(at, at + width))
                    found |= held
        yield doc_id, len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_equals_brute_force(spark, block_bytes):
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(["a", "B", "c", "É", "d1"]) for _ in range(n))
    items = [(k, some(draw.choice([1, 4, 10, 14, 30]))) for k in range(2, 12)] + [(12, None), (13, "  .. "), (None, "a")]
    docs = [(k, some(draw.choice([0, 3, 60, 300]))) for k in range(60)] + [(60, None), (61, "x. " + items[4][1].upper() + "!"), (61, "x")]
    found = decontamination.find_contamination(
        spark.createDataFrame([(*row, "old") for row in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    rows = found.collect()
    wanted = list(contamination(docs, [item for item in items if item[0] is not None]))
    assert sorted((row.doc_id, row.n_words, row.n_hit, row["items"]) for row in rows) == sorted(wanted)
    for row in rows:
        words = WORD.findall(lowered(row.text))
        for match in row.matches:
            item = WORD.findall(lowered(dict((str(k), text) for k, text in items)[match.item_id]))
            assert words[match.word:match.word + match.n_words] == item[match.item_word:match.item_word + match.n_words]


def test_matches_with_every_item_and_place(spark):
    words = lambda start, n: " ".join(f"w{k}" for k in range(start, start + n))
    items = [("a", words(0, 12)), ("b", f"{words(0, 20)} x {words(5, 15)}"), ("c", "y " + words(3, 11))]
    found = decontamination.find_contamination(spark.createDataFrame([(1, "z " + words(0, 20))], "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id string, text string")).first()
    assert {tuple(match) for match in found.matches} == {("a", 0, 1, 12), ("b", 0, 1, 20), ("b", 21, 6, 15), ("c", 1, 4, 11)}
    assert len(found.matches) == 4 and found.n_hit == 20


def test_suffixes_are_in_order():
    draw = np.random.default_rng(4)
    words = draw.integers(0, 4, 3000) * (draw.random(3000) > 0.05)
    order = decontamination.suffix_order(words, depth=10, least=6)
    padded = np.concatenate([words, np.zeros(10, int)])
    suffixes = [tuple(padded[at:at + 10]) for at in order]
    cut = [suffix[:suffix.index(0)] if 0 in suffix else suffix for suffix in suffixes]
    assert cut == sorted(cut) and {len(run) for run in cut} >= set(range(1, 11))


def test_contamination_of_whole_table(spark, sf_dir):
    tables = [spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).select(key, "text").collect()
              for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    wanted = {row[:3] + (len(row[3]),) for row in contamination(*tables)}
    found = {(row.doc_id, row.n_words, row.n_hit, row.n_items) for row in queries.contaminated_documents(spark, sf_dir).collect()}
    assert found == wanted and any(row[2] for row in found)


def test_empty_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for df in (docs, docs.limit(0)):
        found = decontamination.find_contamination(df, spark.createDataFrame([], "item_id long, text string"))
        assert found.where("contaminated").count() == 0 and found.count() == df.count()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def duplicate_groups(docs):
    """Every pair that shares a shingle, by brute force."""
    sets, holders, parent = [shingles(text) for _, text in docs], defaultdict(list), list(range(len(docs)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k, held in enumerate(sets):
        shared = defaultdict(int)
        for shingle in held:
            for other in holders[shingle]:
                shared[other] += 1
            holders[shingle].append(k)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(held) + len(sets[other]) - n):
                a, b = sorted((root(k), root(other)), key=lambda r: docs[r][0])
                parent[b] = a
    return {(doc[0], len(held), docs[root(k)][0]) for k, (doc, held) in enumerate(zip(docs, sets))}


def test_near_duplicates_equal_brute_force(spark, sf_dir):
    docs = [tuple(row) for row in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text").collect()]
    found = queries.near_duplicate_documents(spark, sf_dir).collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in found} == duplicate_groups(docs)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_large_groups_are_dealt_to_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 900)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(90)]
    docs = []
    for k in range(120):  # copies of one text with up to three words changed
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(90)] = f"x{draw.random()}"
        docs.append((1000 - k, " ".join(words)))
    docs += [(1, None), (2, ""), (3, "one two"), (4, "ONE two"), (5, " \n")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in found.collect()} == duplicate_groups(docs)


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c", "x"), (2, "a b c", "x"), (1, "a b c", "y"), (3, None, "z"), (None, "q r", "z"), (4, "p", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    stay = near_duplicates.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted((row.doc_id for row in stay.collect()), key=str) == [1, 3, 4, None]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_one_id_keep_their_places(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "v w x y z"), (3, "v w x y z"), (4, "one two"), (4, "three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(row.doc_id, row.component_id, row.kept) for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False), (4, 4, True)}
    stay = sorted(tuple(row) for row in near_duplicates.drop_near_duplicates(docs).collect())
    assert stay == [(1, "a b c d e"), (2, "v w x y z"), (4, "one two"), (4, "three four")]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {tuple(row) for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 140)} | {(200, 200), (201, 200)}


def repeated_words(docs, least=50):
    """Words of each document that lie in a run of `least` words that another one has."""
    holders = defaultdict(set)
    split = {doc_id: lowered(text).split() for doc_id, text in docs}
    runs = {doc_id: [tuple(words[at:at + least]) for at in range(len(words) - least + 1)] for doc_id, words in split.items()}
    for doc_id, held in runs.items():
        for run in held:
            holders[run].add(doc_id)
    return {doc_id: {at + k for at, run in enumerate(held) if len(holders[run]) > 1 for k in range(least)} for doc_id, held in runs.items()}


def test_repeated_passages_across_documents(spark, monkeypatch):
    draw = random.Random(9)
    own = lambda n: [f"u{draw.random()}" for _ in range(n)]
    passages = [own(n) for n in (49, 50, 51, 80, 400)]
    docs = [(k, " ".join(own(draw.randrange(90)) + passages[k % 5] + own(draw.randrange(90)))) for k in range(40)]
    docs += [(40, " ".join(own(200))), (41, " ".join(own(60) * 2)), (42, None), (43, ""), (None, docs[0][1])]
    docs += [(44, " ".join(own(30) + passages[3] + own(30) + passages[3] + own(5))), (45, " ".join(passages[4] * 3))]
    found = defaultdict(set)
    for row in repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        found[row.doc_id].update(range(row.start, row.start + row.n_words))
    wanted = repeated_words([row for row in docs if row[0] is not None and row[1]])
    assert dict(found) == {doc_id: held for doc_id, held in wanted.items() if held}


def test_passages_that_end_in_words_many_documents_share(spark):
    draw = random.Random(10)
    own = lambda n: [f"u{draw.random()}" for _ in range(n)]
    common = own(48)
    docs = [(k, " ".join(own(20) + common + own(20))) for k in range(600)]
    for n in range(2, 19):  # pairs that share 50 words: n of their own and the first of the common ones
        begun = own(n)
        docs += [(1000 + 10 * n + k, " ".join(own(9 + k) + begun + common[:50 - n] + own(30))) for k in range(2)]
    found = defaultdict(set)
    for row in repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        found[row.doc_id].update(range(row.start, row.start + row.n_words))
    wanted = {doc_id: held for doc_id, held in repeated_words(docs).items() if held}
    assert len(wanted) == 34 and dict(found) == wanted


def test_repeated_passages_of_an_id_with_many_texts(spark):
    draw = random.Random(11)
    own = lambda n: [f"u{draw.random()}" for _ in range(n)]
    passage = own(60)
    docs = [(1, " ".join(own(100 * k) + passage + own(20))) for k in range(12)] + [(2, " ".join(passage))]
    found = repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(row) for row in found} == {(1, 100 * k, 60, 2) for k in range(12)} | {(2, 0, 60, 1)}


def test_repeated_passages_of_whole_table(spark, sf_dir):
    docs = [tuple(row) for row in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text").collect()]
    wanted = {doc_id: held for doc_id, held in repeated_words(docs).items() if held}
    found = defaultdict(set)
    for row in queries.repeated_passages(spark, sf_dir).collect():
        found[row.doc_id].update(range(row.start, row.start + row.n_words))
    assert found == wanted
