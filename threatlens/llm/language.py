"""Language identification with a linear-chain conditional random field over words.

Words are scored by hashed features: their n-grams, prefixes, suffixes and the whole word, as
a learned lexicon. Learned transitions tell how likely the language changes from a word to
the next. The forward-backward algorithm gives each word's chance of each language, also in
texts that switch; a document has the language with the largest share over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.encoding import byte_batches
from threatlens.llm.frames import add_columns

UNDETERMINED = "und"
BUCKETS = 1 << 17
WORD_BYTES = 16
KNOWN_WORDS = 500_000
CHUNK_CHARACTERS = 1 << 20
#: What is not a letter in ASCII becomes a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
LONG_WORD = re.compile(rb"(?s).{1,%d}(?![\x80-\xBF])" % WORD_BYTES)  # does not end within a character


def letter_words(text: str) -> list[bytes]:
    """Runs of letters, in lower case; characters outside ASCII count as letters here.

    Longer runs, such as sentences of scripts without spaces, are cut into words of 16 bytes at
    most, between characters.
    """
    words = text.lower().encode().translate(LETTERS).split()
    if max(map(len, words), default=0) <= WORD_BYTES:
        return words
    return [piece for word in words for piece in (LONG_WORD.findall(word) if len(word) > WORD_BYTES else [word])]


def word_features(words: list[bytes]) -> np.ndarray:
    """Buckets of the features of each word of 16 bytes at most; 0 stands for none."""
    letters = np.zeros((len(words), WORD_BYTES + 2), np.uint64)  # with a 0 at either end
    letters[:, 1:-1] = np.array(words, f"S{WORD_BYTES}").view(np.uint8).reshape(len(words), WORD_BYTES)
    size = np.fromiter(map(len, words), np.int64, len(words))
    row = np.arange(len(words))
    codes = []
    for n in (2, 3, 4):
        for at in range(WORD_BYTES + 3 - n):
            code = sum(letters[:, at + i] << np.uint64(8 * i) for i in range(n)) + np.uint64(n << 40)
            codes.append(np.where(at + n <= size + 2, code, 0))
    for n in (1, 2, 3):
        head = sum(letters[:, 1 + i] << np.uint64(8 * i) for i in range(n)) + np.uint64((n + 8) << 40)
        tail = sum(letters[row, np.maximum(size - i, 0)] << np.uint64(8 * i) for i in range(n)) + np.uint64((n + 16) << 40)
        codes += [head, tail]
    whole = letters[:, 1:-1] @ (np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, WORD_BYTES + 1, dtype=np.uint64))
    codes.append(whole | np.uint64(1))
    mixed = np.stack(codes, 1) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(mixed == 0, 0, 1 + (mixed >> np.uint64(32)) % np.uint64(BUCKETS - 1)).astype(np.int32)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label for each word of sequences that lie one after another; first given
    all words, then given the words up to it.

    `scores` has a row per word, `lengths` the words of each sequence, longest first, and
    `change` the scores of going from one label to the next. All sequences go on together.
    """
    starts = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(change - change.max())
    forward, chance = np.empty_like(local), np.empty_like(local)
    last = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        last = local[at] if last is None else local[at] * (last[:n] @ step)
        last /= last.sum(1, keepdims=True)
        forward[at] = last
    after = np.ones((0, scores.shape[1]), local.dtype)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        after = np.concatenate([after, np.ones((len(at) - len(after), scores.shape[1]), local.dtype)])
        chance[at] = forward[at] * after
        after = (local[at] * after) @ step.T
        after /= after.sum(1, keepdims=True)
    return chance / chance.sum(1, keepdims=True), forward


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        parts = [self.weights[word_features(words[at:at + 20_000])].sum(1) for at in range(0, len(words), 20_000)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), np.float32)


def fit_language_model(texts: list[tuple[str, str]], run: tuple[int, int] = (8, 40), length: int = 64,
                       passes: int = 5, rate: float = 0.3, seed: int = 0) -> LanguageModel:
    """Fits the field to (language, text) pairs by stochastic gradient steps.

    Each training sequence is put together from runs of words of several texts, so that the
    transitions see changes of language.
    """
    languages = sorted({language for language, _ in texts})
    n, draw, numbers = len(languages), np.random.default_rng(seed), {}
    runs = []
    for language, text in texts:
        words = np.array([numbers.setdefault(word, len(numbers)) for word in letter_words(text)], np.int64)
        at = 0
        while at < len(words):
            end = at + int(draw.integers(*run))
            runs.append((words[at:end], languages.index(language)))
            at = end
    model = LanguageModel(languages, np.zeros((BUCKETS, n), np.float32), np.zeros((n, n), np.float32))
    if not runs:
        return model
    features = word_features(list(numbers))
    squares, change_squares = np.full((BUCKETS, n), 1e-6, np.float32), np.full((n, n), 1e-6, np.float32)
    for _ in range(passes):
        order = draw.permutation(len(runs))
        words = np.concatenate([runs[k][0] for k in order])
        labels = np.concatenate([np.full(len(runs[k][0]), runs[k][1]) for k in order])
        whole = max(1, len(words) // length)
        size = min(length, len(words))
        words, labels = words[:whole * size].reshape(whole, size), labels[:whole * size].reshape(whole, size)
        for at in range(0, whole, 128):
            _learn(model, features[words[at:at + 128]], labels[at:at + 128], squares, change_squares, rate)
    return model


def _learn(model: LanguageModel, features: np.ndarray, labels: np.ndarray, squares, change_squares, rate: float) -> None:
    """One step up the likelihood of sequences of one length, each weight at its own pace."""
    sequences, length, width = features.shape
    n = len(model.languages)
    scores = model.weights[features.reshape(-1, width)].sum(1)
    chance, forward = forward_backward(scores, np.full(sequences, length), model.change)
    true = np.eye(n, dtype=np.float32)[labels]
    error = (true.reshape(-1, n) - chance) / sequences
    slope = np.stack([np.bincount(features.ravel(), np.repeat(error[:, k], width), BUCKETS) for k in range(n)], 1)
    slope[0] = 0
    squares += slope ** 2
    model.weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
    # chances of pairs of labels: that of the second, times that of the first given the second
    before = forward.reshape(sequences, length, n)[:, :-1, :, None] * np.exp(model.change)
    pairs = before / before.sum(2, keepdims=True) * chance.reshape(sequences, length, n)[:, 1:, None, :]
    slope = (np.einsum("sti,stj->ij", true[:, :-1], true[:, 1:]) - pairs.sum((0, 1))) / sequences
    change_squares += slope ** 2
    model.change += rate * slope / np.sqrt(change_squares)


def train_on_sample(labelled: DataFrame, per_language: int = 250) -> LanguageModel:
    """Fits a model to a bounded sample of `labelled` (doc_id, text, lang).

    The sample is the whole texts of `per_language` documents of each language, chosen by a
    hash of their id. Rows with a null in text or lang take no part. Without rows the model
    knows no language.
    """
    rows = labelled.where("text is not null and lang is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_mix", "doc_id"))
    chosen = (rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("_mix")).withColumn("_rank", rank)
              .where(F.col("_rank") <= per_language).select("doc_id").distinct())
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text")  # `per_language` ids for each language
    found = sorted((row.doc_id is None, row.doc_id or 0, row.lang, row.text) for row in sample.collect())
    return fit_language_model([(language, text) for *_, language, text in found])


class Identifier:
    """Applies a model to texts, and keeps the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, {}
        self.scores = np.empty((0, len(model.languages)), np.float32)

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        split = [letter_words(text) if any(map(str.isalpha, text)) else [] for text in texts]
        order = sorted(range(len(texts)), key=lambda k: -len(split[k]))
        order = [k for k in order if split[k]]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if not order or not self.model.languages:
            return out
        self._meet(set().union(*split))
        lengths = np.array([len(split[k]) for k in order])
        numbers = np.concatenate([np.fromiter(map(self.known.__getitem__, split[k]), np.int64, len(split[k])) for k in order])
        chance, _ = forward_backward(self.scores[numbers], lengths, self.model.change)
        share = np.add.reduceat(chance, np.cumsum(lengths) - lengths, dtype=np.float64) / lengths[:, None]
        for k, best, score in zip(order, share.argmax(1).tolist(), share.max(1).tolist(), strict=True):
            out[k] = self.model.languages[best], min(1.0, score)
        return out

    def _meet(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, self.scores, new = {}, self.scores[:0], list(words)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, self.model.word_scores(new)])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score (the language's share of the text's words, 0 to 1).

    Texts that are null or have no letter are `und` with score 0, as are all texts if the
    model knows no language. Input columns named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        identifier = Identifier(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            order = sorted(range(len(texts)), key=lambda k: len(texts[k]))  # alike lengths go together
            found, at = [("", 0.0)] * len(texts), 0
            for part in byte_batches((texts[k] for k in order), CHUNK_CHARACTERS):
                for k, result in zip(order[at:at + len(part)], identifier(part), strict=True):
                    found[k] = result
                at += len(part)
            yield batch, [[language for language, _ in found], [score for _, score in found]]

    return add_columns(docs, "lang_pred string, score double", identify)


def known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` in which one language has a share of `least` or more."""
    judged = identify_languages(docs.select(*docs.columns), model)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(docs.columns)
