"""Vector codes against a plain computation, and pair encoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from threatlens.llm import bpe, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """The same codes with every distance worked out by itself."""
    width = len(vectors[0]) // parts
    cut = [[vector[at * width:(at + 1) * width] for at in range(parts)] for vector in vectors]
    books = [[row[part] for row in cut[:entries]] for part in range(parts)]

    def nearest(part, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), at) for at, entry in enumerate(books[part]))

    for _ in range(rounds):
        for part in range(parts):
            members = [[] for _ in books[part]]
            for row in cut:
                members[nearest(part, row[part])[1]].append(row[part])
            books[part] = [[sum(column) // len(rows) for column in zip(*rows)] if rows else entry
                           for rows, entry in zip(members, books[part])]
    coded = [[nearest(part, row[part]) for part in range(parts)] for row in cut]
    return books, [("".join(f"{at:02x}" for _, at in row), sum(error for error, _ in row)) for row in coded]


def test_codes_equal_a_plain_computation(spark):
    rng = random.Random(3)
    whole = [[rng.randrange(-9, 10) for _ in range(8)] for _ in range(60)] + [[1] * 8] * 5
    rows = [(at, [x / 256 for x in vector], rng.choice([0, 1, None])) for at, vector in enumerate(whole)]
    odd = [(-3, None, 0), (-2, [1.0, None], 0), (-1, [float("nan")] * 8, 0), (-4, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    codes, books = vector_codes.code_vectors(table, parts=4, entries=6)
    want_books, want = plain_codes(whole, 4, 6, 2)
    assert books.entries.tolist() == want_books
    found = codes.orderBy("vec_id").collect()
    assert [(row.code, row.error) for row in found] == want
    by_label = {label: sum(error for (_, error), row in zip(want, rows) if row[2] == label) for label in (0, 1, None)}
    assert all(row.label_error == by_label[row.label] for row in found)


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1e30], 0), (1, [0.5], 0)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.code_vectors(table, parts=2, entries=64)
    assert books.entries.shape == (2, 2, 1) and {row.error for row in codes.collect()} == {0}
    codes, books = vector_codes.code_vectors(table.limit(0))
    assert books is None and codes.collect() == []


@pytest.fixture(scope="module")
def word_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_library(spark, small_dir, word_vocabulary):
    from tokenizers import Tokenizer

    odd = ["", " ", "aaaa aaaaaaaaa", "ΑΣ İx", "é ́ ̈", "<|endoftext|>it's<|startoftext|> <|EndOfText|>|", "x\x1cy\x85z\tw\r\nv",
           "１２３ 4五", "😀🇩🇪", "中文 字符", "ab" * 20_000, None, "'re 're've", " q r"]
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").union(
        spark.createDataFrame([(text,) for text in odd], "text string")).selectExpr("text", "text AS source", "1 AS IDS", "2 AS Decoded")
    library = Tokenizer.from_file(word_vocabulary)
    together = bpe.encode_texts(table, word_vocabulary, decoded=True)
    rows = bpe.decode_ids(together.drop("decoded"), word_vocabulary).collect()
    assert len(rows) > len(odd) and together.exceptAll(table.sparkSession.createDataFrame(rows, together.schema)).isEmpty()
    for row in rows:
        ids = library.encode(row.source or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_a_full_store_of_pieces_changes_nothing(monkeypatch, word_vocabulary):
    texts = ["One two three.", "two three four", "five two"]
    want = bpe.PairEncoder(word_vocabulary).encode(texts)
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 2)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 2)
    small = bpe.PairEncoder(word_vocabulary)
    assert [small.encode([text])[0] for text in texts] == want and len(small.known_words) <= 2


def test_vocabularies_that_keep_spaces(word_vocabulary):
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(word_vocabulary), "byte_bpe_50k.json")
    text, encoder = "It's  two words,\n and more", bpe.PairEncoder(path)
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text).ids and encoder.decode(ids) == text
