"""Helpers that several corpus operators share: Arrow columns, written tables, groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from threatlens.session import run_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` as a table in the shared workspace: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """`df` less the columns whose names, in any case, a result is about to use."""
    taken = {name.lower() for name in names}
    return df.select([df[f"`{name}`"] for name in df.columns if name.lower() not in taken])


def add_columns(df: DataFrame, schema: str,
                function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list]]],
                replaced: Iterable[str] = ()) -> DataFrame:
    """`df` with the columns of `schema`, made in Python from whole Arrow batches.

    `function` yields each batch with one array or list per new column. An input column
    that has the name of a new one is replaced by it; those in `replaced` are left out.
    """
    new = T.StructType.fromDDL(schema)
    taken = {name.lower() for name in (*new.names, *replaced)}
    kept = [field for field in df.schema if field.name.lower() not in taken]
    names, types = [field.name for field in kept], arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in function(batches):
            made = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *made],
                                             names=[*names, *new.names])

    return df.mapInArrow(run, T.StructType([*kept, *new]))


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(field.dataType) for field in schema]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of rows with one value of `key`, from batches that are sorted by it."""
    import numpy as np

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            rest.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(rest)
                rest = []
    if rest:
        yield pa.Table.from_batches(rest)
