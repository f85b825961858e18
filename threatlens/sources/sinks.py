"""Sinks: table writes, empty typed sinks, idempotent appends and file exports.

State changes are new files, never in-place edits: an overwrite replaces one table
folder, and appends land in one sub-folder per run id, so a replayed run rewrites
its own folder and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.sources.schemas import SINK_SCHEMAS


def table_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def save_table(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``target``, replacing any earlier copy."""
    path = table_dir(target, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_sinks(spark: SparkSession, target: str) -> list[str]:
    """Create the empty typed enrichment, recommendation and rule tables if missing."""
    made = []
    for name, schema in SINK_SCHEMAS.items():
        path = table_dir(target, name)
        if not exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            made.append(name)
    return made


def append_run(df: DataFrame, target: str, name: str, run_id: str) -> str:
    """Append ``df`` as run ``run_id`` of table ``name``. Re-running the same run id
    replaces that run's rows only, so a replay adds nothing."""
    path = f"{table_dir(target, name)}/run_id={run_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def replace_runbook(rules: DataFrame, target: str) -> str:
    """Replace all rules, approved ones included, with ``rules``."""
    cols = [f.name for f in SINK_SCHEMAS["runbook_rules"].fields]
    return save_table(rules.select(*cols), target, "runbook_rules")


def export_table(df: DataFrame, path: str, fmt: str, columns: list[str]) -> str:
    """Headered CSV (quotes doubled, NULL as an empty field) or JSON lines with a fixed
    column list; an earlier export at ``path`` is replaced."""
    out = df.select(*columns)
    if fmt == "csv":
        (out.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
         .option("nullValue", None).option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        out.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; expected 'csv' or 'json'")
    return path


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: arrays joined by ``|``, dates ISO, NULL kept."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name), "|").alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)
