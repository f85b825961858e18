"""Vectors as short codes: the nearest of a few learnt entries for each part of a vector.

All components are whole numbers. A column of them has few distinct values, so the squared
differences between each value and every entry are worked out once for a batch; the distance
of a part is then a sum of looked-up rows, one for each of its components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import written
from threatlens.llm.top_k import whole_vector

LARGEST = 1 << 26
ROWS = 8192


def bounded_vector(vector: Column) -> Column:
    """`whole_vector` with components of at most 2**26 in size, whose squared distances fit a long."""
    return F.transform(whole_vector(vector), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)))


class Codebooks:
    """`entries` has, for each part of a vector, the entries that can stand for it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # part, entry, position in the part
        self.parts, _, self.width = entries.shape

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part (the lowest, if several are) and its squared distance."""
        codes = np.empty((len(vectors), self.parts), np.int64)
        errors = np.empty_like(codes)
        for part in range(self.parts):
            distance = 0
            for at in range(self.width):
                values, places = np.unique(vectors[:, part * self.width + at], return_inverse=True)
                table = (values[:, None] - self.entries[part, :, at]) ** 2
                distance = distance + table[places]
            codes[:, part] = distance.argmin(1)
            errors[:, part] = np.take_along_axis(distance, codes[:, part, None], 1)[:, 0]
        return codes, errors

    def text(self) -> str:
        """All components in decimal by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for `vectors` (vec_id and vector, whole numbers), or None if there are none.

    They start as the parts of the vectors with the smallest ids (equal ids by vector). Each
    round assigns every part to its nearest entry and moves each entry to the mean of its
    parts, rounded down; an entry without parts stays. Only sums for each entry leave a task.
    Shorter vectors are filled up with zeros, to a length that the parts divide.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return None
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    width = -(-longest // parts)
    start = _padded([row.vector for row in first], parts * width)
    books = Codebooks(start.reshape(len(start), parts, width).swapaxes(0, 1))
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(_entry_sums(books), "part int, entry int, place int, total long, count long")
                .groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("count")))
        moved = books.entries.copy()
        for part, entry, place, total, count in sums.collect():  # a row for each component of the codebooks at most
            moved[part, entry, place] = total // count
        books = Codebooks(moved)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """`vectors` without the vector, with `code` (two hex digits for each part's entry) and
    `error` (its squared distance from the coded vector)."""
    from pyspark.sql import types as T

    kept = [field for field in vectors.schema if field.name.lower() not in ("vector", "code", "error")]
    names = [field.name for field in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in _arrays(batches, books):
            codes, errors = books.nearest(data)
            digits = codes.astype(np.uint8).tobytes().hex()
            size = 2 * books.parts
            made = [pa.array([digits[at:at + size] for at in range(0, len(digits), size)], pa.string()), pa.array(errors.sum(1))]
            yield pa.record_batch([*(batch.column(name) for name in names), *made], names=[*names, "code", "error"])

    return vectors.mapInArrow(encode, T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def code_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks | None]:
    """Codes of `rows` (vec_id, embedding, label) by codebooks fitted to all of them.

    Returns vec_id, label, code, error and label_error (of all rows with the same label, nulls
    together), and the codebooks. Rows whose vector is null or empty, or has a null or
    non-finite component, are left out; without any others, the codebooks are None. At most
    256 entries fit the code.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code has two hex digits for an entry, so there can be 1 to 256 entries, not {entries}")
    whole = written(rows.select("vec_id", "label", bounded_vector(F.col("embedding")).alias("vector"))
                    .where("vector is not null"), "whole-vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    if books is None:
        return whole.selectExpr("vec_id", "label", "'' code", "0L error", "0L label_error"), None
    coded = written(encode_vectors(whole, books), "vector-codes")
    by_label = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), books


def _padded(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _arrays(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    width = books.parts * books.width
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            if (sizes == width).all():
                yield batch, column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            else:
                yield batch, _padded(column.to_pylist(), width)


def _entry_sums(books: Codebooks):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_entries = books.entries.shape[1]
        totals, counts = np.zeros_like(books.entries), np.zeros((books.parts, n_entries), np.int64)
        for _, data in _arrays(batches, books):
            codes, _ = books.nearest(data)
            for part in range(books.parts):
                counts[part] += np.bincount(codes[:, part], minlength=n_entries)
                np.add.at(totals[part], codes[:, part], data[:, part * books.width:(part + 1) * books.width])
        part, entry = np.nonzero(counts)
        place = np.tile(np.arange(books.width), len(part))
        part, entry = np.repeat(part, books.width), np.repeat(entry, books.width)
        yield pa.record_batch([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)),
                               pa.array(totals[part, entry, place]), pa.array(counts[part, entry])],
                              names=["part", "entry", "place", "total", "count"])

    return add_up
