"""Ingest jobs: load the base tables and the raw feed with declared schemas and write
them as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.operators.analytics import RELATIONSHIPS, link_path, linked_rows
from threatlens.operators.governance import tag_columns
from threatlens.session import run_folder, run_together
from threatlens.sources.schemas import BASE_TABLES
from threatlens.sources.sinks import create_sinks, save_table, table_dir
from threatlens.sources.tables import Tables, declared_schema, load_typed_csv, read_feed_jsonl, read_table


def ingest_tables(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Read each base table with its declared schema (misfits become NULL, no row is
    dropped or reordered), tag the classified columns, write it under ``target``
    replacing any earlier copy, and create the empty sinks. Returns (table_name,
    row_count) counted on the written tables."""
    run_together([lambda name=name: save_table(tag_columns(read_table(spark, tables_dir, name), name), target, name)
                  for name in BASE_TABLES])
    create_sinks(spark, target)
    counts = [spark.read.parquet(table_dir(target, name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in BASE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_files(spark: SparkSession, files_dir: str, target: str) -> DataFrame:
    """Load `<table>.csv` (headered) for each base table and `feed_urls.json` (JSON lines) from
    `files_dir` with the declared types, write them under `target` replacing any earlier copy,
    and profile what was written: a row per column with the table's rows, the values that are
    neither NULL nor empty, and the characters of text columns. A value of the wrong type is
    NULL. As texts may hold line breaks, a single CSV file is read by one task; export large
    tables as folders of many files."""
    profiles = None
    for name in [*BASE_TABLES, "feed_urls"]:
        if name in BASE_TABLES:
            loaded = load_typed_csv(spark, f"{files_dir}/{name}.csv", name, multi_line=True)
        else:
            loaded = read_feed_jsonl(spark, f"{files_dir}/{name}.json", declared_schema(name))
        part = profile(spark.read.parquet(save_table(loaded, target, name)), name)
        profiles = part if profiles is None else profiles.unionByName(part)
    return profiles


def profile(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, row_count, filled, chars) per column, in one pass."""
    columns = []
    for field in table.schema.fields:
        value, text = F.col(field.name), isinstance(field.dataType, T.StringType)
        filled = F.count_if(value.isNotNull() & (value != "")) if text else F.count(value)
        chars = F.coalesce(F.sum(F.length(value)), F.lit(0)) if text else F.lit(None)
        columns.append(F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
                                filled.alias("filled"), chars.cast("long").alias("chars")))
    return table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def check_links(tables: Tables, pairs: list[tuple[str, str]], target: str) -> DataFrame:
    """Join each pair (child, parent) along the declared links and profile the links.

    Writes `<child>_with_<parent>`, with every child row, and `<child>_without_<parent>`, the
    rows whose parent is missing. Returns per pair how many child rows are linked, have no key
    or are orphaned, the keys that are missing, and the parents that no child reaches.
    """
    spark, reports = tables.spark, {}

    def check(child: str, parent: str) -> None:
        path = link_path(child, parent)
        rows = linked_rows(tables.get(child), {name: tables.get(name) for _, name, _, _ in path}, child, parent)
        rows = spark.read.parquet(save_table(rows, target, f"{child}_with_{parent}"))
        save_table(rows.where(F.col("link_state") == "orphaned"), target, f"{child}_without_{parent}")
        states = [F.count_if(F.col("link_state") == state).alias(state) for state in ("linked", "no_key", "orphaned")]
        counts = rows.agg(F.count("*").alias("child_rows"), *states, F.countDistinct("missing_key").alias("missing_keys"))
        # The key that leads to the last table of the path stands in the table before it.
        key = path[-1][2] if path[-1][2] in rows.columns else path[-1][3]
        reached = rows.where(F.col("link_state") == "linked").select(F.col(key).alias(path[-1][3])).distinct()
        unused = tables.get(parent).join(reached, path[-1][3], "left_anti").agg(F.count("*").alias("unused_parents"))
        reports[child, parent] = (child, parent, *counts.first(), unused.first()[0])

    run_together([lambda pair=pair: check(*pair) for pair in pairs])
    return spark.createDataFrame([reports[pair] for pair in pairs], "child string, parent string, child_rows long, linked long, "
                                 "no_key long, orphaned long, missing_keys long, unused_parents long")


def table_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared link, and the way from indicators to their actors, checked and joined."""
    pairs = [(child, parent) for child, parent, _, _ in RELATIONSHIPS] + [("indicators", "threat_actors")]
    return check_links(Tables(spark, tables_dir), pairs, run_folder(spark, "links"))


def ingest_base_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and write the ten base tables into a fresh folder of the workspace."""
    return ingest_tables(spark, tables_dir, run_folder(spark, "ingest"))


INGEST_BASE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in BASE_TABLES)


def _link_sql(child: str, parent: str, key: str, parent_key: str) -> str:
    held = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key})"
    return f"""SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows, count(*) FILTER (WHERE {held}) AS linked,
  count(*) FILTER (WHERE c.{key} IS NULL) AS no_key, count(*) FILTER (WHERE c.{key} IS NOT NULL AND NOT {held}) AS orphaned,
  count(DISTINCT c.{key}) FILTER (WHERE NOT {held}) AS missing_keys,
  (SELECT count(*) FROM {parent} p WHERE NOT EXISTS (SELECT 1 FROM {child} x WHERE x.{key} = p.{parent_key})) AS unused_parents
FROM {child} c"""


TABLE_LINKS_SQL = " UNION ALL ".join(_link_sql(*link) for link in RELATIONSHIPS) + """
UNION ALL SELECT 'indicators', 'threat_actors', count(*), count(a.actor_id),
  count(*) FILTER (WHERE i.campaign_id IS NULL OR c.campaign_id IS NOT NULL AND c.actor_id IS NULL),
  count(*) FILTER (WHERE i.campaign_id IS NOT NULL AND (c.campaign_id IS NULL OR c.actor_id IS NOT NULL AND a.actor_id IS NULL)),
  count(DISTINCT i.campaign_id) FILTER (WHERE c.campaign_id IS NULL) + count(DISTINCT c.actor_id) FILTER (WHERE a.actor_id IS NULL),
  (SELECT count(*) FROM threat_actors) - count(DISTINCT a.actor_id)
FROM indicators i LEFT JOIN campaigns c ON c.campaign_id = i.campaign_id LEFT JOIN threat_actors a ON a.actor_id = c.actor_id"""
