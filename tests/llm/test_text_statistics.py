"""Token counts, token files and sources mixed to weights."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from threatlens.llm import encoding, mixing, queries, token_counts, token_files
from threatlens.session import run_folder

# Made up to be awkward: special strings, runs of white space, contractions, other scripts.
TEXTS = ["", None, " ", "a  b   c ", "it's we'll.  They're", "x<|endoftext|> y <|endoftext|>", "tab\t tab \tend\n\n  z.",
         "Füße, señor! 123,456 7.8.9", "\u3000wide\u00a0 space \u2003x", "word. word, word; word " * 300, "日本語 テスト。", "''s 's' . ,, a.,b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, n_tokens string")


def library_ids(text):
    return Tokenizer.from_file(encoding.tokenizer_file("byte_bpe_50k.json")).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_librarys(docs):
    found = token_counts.count_tokens(docs, encoding.tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert (row.n_bytes, row.n_tokens) == (len((row.text or "").encode()), len(library_ids(row.text)))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_by_other_tokenizers(docs, name):
    path = encoding.tokenizer_file(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = lambda text: Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(encode(row.text or ""))


def test_pieces_make_up_the_text():
    for text in filter(None, TEXTS):
        assert " ".join(encoding.safe_pieces(text)) == text


def test_counts_of_whole_table(spark, sf_dir):
    encoder = Tokenizer.from_file(encoding.tokenizer_file("byte_bpe_50k.json"))
    texts = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).toPandas().set_index("doc_id").text
    wanted = dict(zip(texts.index, map(len, encoder.encode_batch(texts.tolist(), add_special_tokens=False))))
    assert {row.doc_id: row.n_tokens for row in queries.document_token_counts(spark, sf_dir).collect()} == wanted


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_token_files_round_trip(spark, docs, length):
    folder = run_folder(spark, "token-test")
    index = token_files.write_token_files(docs, encoding.tokenizer_file("byte_bpe_50k.json"), folder, length=length, vocabulary=50_257)
    found = token_files.token_digests(index, folder).orderBy("start").collect()
    start = 0
    for row, text in zip(found, TEXTS + TEXTS[-1:], strict=True):
        ids = np.array([*library_ids(text), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    folder = run_folder(spark, "token-test")
    path = encoding.tokenizer_file("byte_bpe_50k.json")
    assert token_files.token_digests(token_files.write_token_files(none, path, folder), folder).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    assert mixing.mix_sources(none).count() == 0


def filled(sizes, weights, repeats=3):
    """Shares by weight under limits, by fixing those above their limit again and again."""
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in fixed}
        left = total - sum(fixed.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: repeats * sizes[s] for s in rest if shares[s] > repeats * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def test_mixture_meets_its_targets(spark, sf_dir):
    rows = queries.source_mixture(spark, sf_dir).toPandas()
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).toPandas()
    rows = rows.merge(docs[["doc_id", "source", "text"]], on="doc_id")
    assert (rows["size"] == rows.text.str.count(r"[^\x20\x09-\x0D]+")).all() and len(rows) == len(docs)
    sizes = rows.groupby("source")["size"].sum().to_dict()
    wanted = filled(sizes, {source: 1 + k % 3 for k, source in enumerate(sorted(sizes))})
    for source, part in rows.groupby("source"):
        assert part.target.iloc[0] == pytest.approx(wanted[source]) and part.source_size.iloc[0] == sizes[source]
        assert part.taken.sum() == pytest.approx(wanted[source], rel=0.02)
    assert (rows.taken <= 3 * rows["size"]).all()
    assert queries.source_mixture(spark, sf_dir).toPandas().sort_values("doc_id").equals(
        queries.source_mixture(spark, sf_dir).toPandas().sort_values("doc_id"))


def test_small_sources_stop_at_their_limit(spark):
    rows = [(1, "a b", "a"), (2, "c " * 300, "b"), (3, "d " * 900, None), (4, None, None), (4, None, None), (5, "e", "b")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == 6 and found[found.doc_id == 4].taken.tolist() == [0, 0]
    assert found[found.doc_id == 1].target.item() == 6
    sources = found.groupby("source", dropna=False)
    assert (abs(sources.taken.sum() - sources.target.first()) <= 8).all()


def test_sources_smaller_than_a_slot_meet_their_targets(spark):
    rows = [(k, "w " * 20_000, "large") for k in range(30)] + [(100 + k, "w " * 12, f"s{k % 6}") for k in range(60)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=1200).toPandas()
    for source, part in found.groupby("source"):
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], rel=0.02), source
    assert (found.taken <= 3 * found["size"]).all()


def test_mixed_rows_keep_their_columns(spark):
    rows = [(k, f"{k} " * 50, "ab"[k % 4 == 0], "x") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    found = mixing.mixed(docs)
    assert found.columns == docs.columns
    counts = found.groupBy("source").count().toPandas().set_index("source")["count"]
    assert counts["a"] == pytest.approx(400 / 3, abs=4) and counts["b"] == pytest.approx(800 / 3, abs=4)


def test_schedule_spreads_sources_and_takes_what_the_mixture_takes(spark):
    rows = [(k, " ".join(["w"] * (1 + k % 40)), "abc"[k % 3]) for k in range(900)] + [(900, None, "a"), (901, "w " * 700, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = mixing.scheduled(docs, slots=2000).toPandas().sort_values("position", kind="stable")
    taken = mixing.mix_sources(docs, slots=2000).toPandas()
    words = order.groupby("doc_id").n_words.sum()
    assert words.to_dict() == {row.doc_id: row.taken for row in taken.itertuples() if row.taken}
    ends = order.first_word + order.n_words
    assert (ends <= order.doc_id.map(taken.set_index("doc_id")["size"])).all() and order.position.between(0, 1).all()
    share = order.groupby("source").n_words.sum() / order.n_words.sum()
    for part in range(10):
        stretch = order[(order.position * 10).astype(int) == part]
        assert (abs(stretch.groupby("source").n_words.sum() / stretch.n_words.sum() - share) < 0.05).all()
