"""Language identification on held-out rows, code-switched texts and odd ones."""

import numpy as np
import pytest

from threatlens.llm import language, queries


def test_accuracy_on_held_out_documents(spark, sf_dir):
    found = queries.document_languages(spark, sf_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97 and rows.score.between(0, 1).all()


@pytest.fixture(scope="module")
def model():
    # made-up sentences, enough to tell two languages apart
    english = "the house and the garden with all of the other things that we have seen there "
    german = "das haus und der garten mit allen anderen dingen die wir dort gesehen haben "
    return language.fit_language_model([("en", english * 20), ("de", german * 20)] * 5)


def test_words_of_a_switched_text(model):
    words = language.letter_words("the other house that we have seen und der garten mit allen dingen die wir")
    chance, _ = language.forward_backward(model.word_scores(words), np.array([len(words)]), model.change)
    assert [model.languages[k] for k in chance.argmax(1)] == ["en"] * 7 + ["de"] * 8


def test_chances_equal_brute_force():
    from itertools import product

    draw = np.random.default_rng(1)
    scores, change, lengths = draw.normal(size=(8, 3)), draw.normal(size=(3, 3)), np.array([5, 2, 1])
    found, _ = language.forward_backward(scores, lengths, change)
    at = 0
    for n in lengths:
        wanted = np.zeros((n, 3))
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[at + t, k] for t, k in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
            wanted[range(n), path] += weight
        np.testing.assert_allclose(found[at:at + n], wanted / wanted.sum(1, keepdims=True))
        at += n


def test_odd_texts(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 — 3!", "x"), (4, "The HOUSE and the garden", "x"), (4, "haus und garten " * 30_000, "x"), (None, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = language.identify_languages(docs, model).collect()
    assert [row.lang_pred for row in found[:5]] == ["und", "und", "und", "en", "de"] and found[0].score == 0
    assert found[5].lang_pred in ("de", "en")
    kept = language.known_language(docs, model)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} >= {4}
    unfitted = language.train_on_sample(docs.withColumn("lang", docs["score"]).limit(0))
    assert {row.lang_pred for row in language.identify_languages(docs, unfitted).collect()} == {"und"}


def test_long_runs_are_read_whole():
    a, b = "的" * 9 + "甲乙丙丁" + "的" * 9, "的" * 9 + "子丑寅卯" + "的" * 9  # differ only in the middle
    assert language.letter_words(a) != language.letter_words(b)
    for text in (a, b, "x" * 50, "é" * 33 + " short Ünïcode"):
        words = language.letter_words(text)
        assert b"".join(words) == text.lower().replace(" ", "").encode() and max(map(len, words)) <= 16
        assert all(word.decode() for word in words)


def test_training_reads_whole_texts(spark):
    late = "zz " * 3000
    rows = [(1, late + "gelbe wiese " * 500, "de"), (2, late + "verde prado " * 500, "es")]
    model = language.train_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [name for name, _ in language.Identifier(model)(["gelbe wiese gelbe", "verde prado verde"])] == ["de", "es"]
