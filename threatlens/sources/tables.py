"""Typed reads of the base tables and the raw feed.

Parquet folders are read and projected onto the declared schema with ``try_cast``,
so a stored value of the wrong type becomes NULL instead of failing the job. Catalyst
drops the casts that are no-ops, and column pruning and filter pushdown still reach
the scan because the projection is a plain ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.sources.schemas import BASE_SCHEMAS, FEED_SCHEMAS


def declared_schema(name: str) -> T.StructType:
    if name in BASE_SCHEMAS:
        return BASE_SCHEMAS[name]
    if name in FEED_SCHEMAS:
        return FEED_SCHEMAS[name]
    raise KeyError(f"no declared schema for table {name!r}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names and order, misfits become NULL,
    absent columns become NULL of the declared type."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df.schema[field.name].dataType
            if src == field.dataType:
                cols.append(F.col(field.name))
            else:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, with its declared schema when it has one."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in BASE_SCHEMAS or name in FEED_SCHEMAS:
        return conform(df, declared_schema(name))
    return df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).accounts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def load_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str,
                   multi_line: bool = False) -> DataFrame:
    """Headered CSV with an explicit schema. With ``multi_line``, values may hold line breaks,
    and each file is read by one task. Bad cells become NULL (permissive mode);
    quotes inside values are doubled, as written by :func:`threatlens.sources.sinks.export_table`."""
    if isinstance(schema, str):
        schema = declared_schema(schema)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("nullValue", "\u0001")  # so that only a missing value reads as NULL, not an empty text
            .csv(path))


def read_feed_jsonl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines with an explicit schema; blank lines are skipped by the reader, fields
    absent from a line are NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
