"""Feed jobs: normalize a raw malware-feed snapshot, attribute it to family campaigns,
append it to the indicator tables, and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threatlens.operators import feed
from threatlens.session import run_folder, run_together
from threatlens.sources.sinks import as_text_columns, exists, export_table, save_table, table_dir
from threatlens.sources.tables import Tables, load_typed_csv
from threatlens.vocab import FAMILY_TAGS, FEED_SNAPSHOT_DATE

# ---------------------------------------------------------------- reference SQL pieces

_WS = r"'^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$'"
_FAMILY_CASE = "CASE lower(t) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FAMILY_TAGS.items()) + " END"
_FAMILY_KEYS = ", ".join(f"'{k}'" for k in FAMILY_TAGS)

FEED_ROWS_CTE = f"""
cand AS (
  SELECT md5_hash, sha256_hash, file_type, signature, firstseen AS date_added, position, 1 AS source_rank, 0 AS sub,
    CAST(NULL AS VARCHAR) AS linked_url FROM feed_payloads
  UNION ALL
  SELECT p.md5_hash, p.sha256_hash, p.file_type, p.signature, NULL, position, 2, sub, url FROM (
    SELECT url, position, unnest(payloads) AS p, unnest(range(len(payloads))) AS sub FROM feed_urls)),
raw AS (
  SELECT 'url' AS indicator_type, url AS indicator, host, url_status, threat, coalesce(tags, []) AS tags, date_added,
    CAST(NULL AS VARCHAR) AS signature, CAST(NULL AS VARCHAR) AS file_type, CAST(NULL AS VARCHAR) AS linked_url,
    urlhaus_reference AS source_ref, position, 0 AS source_rank, 0 AS sub FROM feed_urls
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (host) 'host', host, host, NULL, threat, coalesce(tags, []), date_added, NULL, NULL,
    NULL, NULL,
    position, 0, 1 FROM feed_urls WHERE host IS NOT NULL AND host <> '' ORDER BY host, position, id)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (md5_hash) 'md5', md5_hash, NULL, NULL, NULL, CAST(NULL AS VARCHAR[]),
    date_added, signature, file_type, linked_url, NULL, position, source_rank, sub FROM cand
    WHERE md5_hash IS NOT NULL AND md5_hash <> '' ORDER BY md5_hash, source_rank, position, sub)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (sha256_hash) 'sha256', sha256_hash, NULL, NULL, NULL, CAST(NULL AS VARCHAR[]),
    date_added, signature, file_type, linked_url, NULL, position, source_rank, sub FROM cand
    WHERE sha256_hash IS NOT NULL AND sha256_hash <> '' ORDER BY sha256_hash, source_rank, position, sub)),
flat AS (
  SELECT indicator_type, indicator,
    CASE WHEN indicator_type <> 'host' THEN indicator_type
      WHEN len(string_split(coalesce(indicator, ''), '.')) = 4 AND list_bool_and(list_transform(
        string_split(coalesce(indicator, ''), '.'),
        lambda p: regexp_full_match(p, '[0-9]+') AND coalesce(TRY_CAST(p AS BIGINT) <= 255, false)))
      THEN 'ipv4' ELSE 'domain' END AS mapped_type,
    CASE WHEN regexp_replace(signature, {_WS}, '', 'g') <> ''
        AND lower(regexp_replace(signature, {_WS}, '', 'g')) NOT IN ('none', 'null')
      THEN regexp_replace(signature, {_WS}, '', 'g')
      ELSE coalesce((SELECT {_FAMILY_CASE} FROM (SELECT unnest(list_filter(coalesce(tags, []),
        lambda x: lower(x) IN ({_FAMILY_KEYS}))[1:1]) AS t)), 'Generic') END AS family,
    coalesce(CASE WHEN regexp_full_match(substr(regexp_replace(coalesce(date_added, ''), {_WS}, '', 'g'), 1, 10),
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(substr(regexp_replace(coalesce(date_added, ''), {_WS}, '', 'g'), 1, 10) AS DATE) END,
      DATE '{FEED_SNAPSHOT_DATE}') AS added_date,
    url_status, tags, file_type, linked_url, source_ref, threat, host, position, source_rank, sub
  FROM raw)"""

NORMALIZE_FEED_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT indicator_type, indicator, mapped_type, family, added_date, url_status, tags, file_type, linked_url, source_ref
FROM flat"""

FEED_TYPE_COUNTS_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT t.indicator_type, coalesce(c.n, 0) AS n FROM (VALUES ('url'), ('host'), ('md5'), ('sha256')) t(indicator_type)
LEFT JOIN (SELECT indicator_type, count(*) AS n FROM flat GROUP BY 1) c USING (indicator_type)"""

FEED_IOC_OVERLAP_SQL = f"""WITH {FEED_ROWS_CTE},
v AS (SELECT DISTINCT mapped_type, indicator FROM flat WHERE indicator IS NOT NULL)
SELECT mapped_type, count(*) AS n_feed,
  count(*) FILTER (WHERE indicator IN (SELECT indicator_value FROM indicators)) AS n_known,
  count(*) FILTER (WHERE indicator NOT IN (SELECT indicator_value FROM indicators)) AS n_new
FROM v GROUP BY mapped_type"""

FEED_URL_REPORT_SQL = """SELECT id, url, host, url_status, coalesce(array_to_string(tags, '|'), '') AS tags, date_added,
  coalesce(array_to_string(list_filter(list_transform(coalesce(payloads, []), lambda p: p.md5_hash),
    lambda h: h IS NOT NULL AND h <> ''), '|'), '') AS linked_md5,
  coalesce(array_to_string(list_filter(list_transform(coalesce(payloads, []), lambda p: p.sha256_hash),
    lambda h: h IS NOT NULL AND h <> ''), '|'), '') AS linked_sha256
FROM feed_urls"""

FAMILY_CAMPAIGNS_SQL = f"""WITH {FEED_ROWS_CTE},
fam AS (SELECT DISTINCT family FROM flat WHERE family IS NOT NULL
  AND 'Feed ' || family || ' distribution' NOT IN (SELECT campaign_name FROM campaigns)),
top AS (SELECT coalesce(max(TRY_CAST(regexp_extract(campaign_id, '^CMP-([0-9]+)$', 1) AS BIGINT)), 0) AS t
  FROM campaigns)
SELECT printf('CMP-%04d', t + row_number() OVER (ORDER BY family)) AS campaign_id,
  'Feed ' || family || ' distribution' AS campaign_name, 'active' AS status, CAST(NULL AS DATE) AS end_date,
  CAST(NULL AS VARCHAR) AS actor_id, 'high' AS severity FROM fam, top"""

INGEST_FEED_INDICATORS_SQL = f"""WITH {FEED_ROWS_CTE},
top AS (SELECT coalesce(max(TRY_CAST(regexp_extract(indicator_id, '^IOC-([0-9]+)$', 1) AS BIGINT)), 0) AS t
  FROM indicators),
fam AS (SELECT DISTINCT family FROM flat WHERE family IS NOT NULL
  AND 'Feed ' || family || ' distribution' NOT IN (SELECT campaign_name FROM campaigns)),
ctop AS (SELECT coalesce(max(TRY_CAST(regexp_extract(campaign_id, '^CMP-([0-9]+)$', 1) AS BIGINT)), 0) AS t
  FROM campaigns),
allc AS (SELECT campaign_id, campaign_name FROM campaigns UNION ALL
  SELECT printf('CMP-%04d', t + row_number() OVER (ORDER BY family)), 'Feed ' || family || ' distribution'
  FROM fam, ctop),
camp AS (SELECT campaign_name, min(campaign_id) AS campaign_id FROM allc GROUP BY campaign_name)
SELECT printf('IOC-%09d', t + row_number() OVER (ORDER BY indicator_type, indicator, position, source_rank, sub))
    AS indicator_id, mapped_type AS indicator_type, indicator AS indicator_value, camp.campaign_id,
  'TLP:CLEAR' AS tlp, 'public' AS source_sensitivity, added_date AS first_seen, added_date AS last_seen,
  CASE WHEN indicator_type = 'url' THEN coalesce(url_status = 'online', false) ELSE true END AS is_active
FROM flat CROSS JOIN top LEFT JOIN camp ON camp.campaign_name = 'Feed ' || flat.family || ' distribution'"""

EXPORT_COLUMNS = list(feed.NORMALIZED_COLUMNS)

# Spark's CSV reader reads an empty field and a quoted empty string alike as NULL, so
# an empty text value (an empty tag list) comes back as NULL.
EXPORT_FEED_INDICATORS_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT indicator_type, indicator, mapped_type, family, CAST(added_date AS VARCHAR) AS added_date, url_status,
  array_to_string(tags, '|') AS tags, file_type, linked_url, source_ref
FROM flat"""


def _feed(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed indicator per feed row, written as a table and read back."""
    t = _feed(spark, tables_dir)
    path = save_table(feed.normalize_feed(t.feed_urls, t.feed_payloads), run_folder(spark, "feed"), "feed_indicators")
    return spark.read.parquet(path)


def feed_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized feed rows per raw type, zeros included."""
    t = _feed(spark, tables_dir)
    return feed.feed_type_counts(feed.normalize_feed(t.feed_urls, t.feed_payloads))


def feed_ioc_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped type, feed values already known as indicators."""
    t = _feed(spark, tables_dir)
    return feed.feed_ioc_overlap(feed.normalize_feed(t.feed_urls, t.feed_payloads), t.indicators)


def feed_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per feed URL with joined tags and served payload hashes."""
    return feed.feed_url_report(_feed(spark, tables_dir).feed_urls)


def family_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New campaigns for feed families without one, appended to the campaigns table."""
    t = _feed(spark, tables_dir)
    new = feed.family_campaigns(feed.normalize_feed(t.feed_urls, t.feed_payloads), t.campaigns)
    target = run_folder(spark, "campaigns")
    save_table(t.campaigns.unionByName(new), target, "campaigns")
    written = spark.read.parquet(table_dir(target, "campaigns"))
    return written.join(new.select("campaign_id"), "campaign_id", "left_semi").select(
        "campaign_id", "campaign_name", "status", "end_date", "actor_id", "severity")


def ingest_feed(spark: SparkSession, tables: Tables, target: str, snapshot: str = "feed") -> dict[str, DataFrame]:
    """Append the normalized feed to ``indicators`` and ``indicator_intel`` under
    ``target``. The new rows land in their own ``source=<snapshot>`` folders and ids
    continue after the existing rows only, so re-running after a stop replaces the
    snapshot's rows instead of adding a second copy. The existing rows are copied there by the
    first snapshot alone."""
    flat = spark.read.parquet(save_table(feed.flatten_feed(tables.feed_urls, tables.feed_payloads), target, f"_flat_feed_{snapshot}"))
    new_campaigns = feed.family_campaigns(flat, tables.campaigns)
    campaigns = tables.campaigns.unionByName(new_campaigns)
    save_table(campaigns, target, "campaigns")
    campaigns = spark.read.parquet(table_dir(target, "campaigns"))
    rows = feed.feed_to_indicators(flat, tables.indicators, campaigns)
    staged = f"{target}/_staged_feed_rows_{snapshot}"
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    added = {"indicators": rows.select(*tables.indicators.columns), "indicator_intel": feed.feed_to_intel(rows)}
    writes = [(part, f"{table_dir(target, name)}/source={snapshot}") for name, part in added.items()]
    writes += [(tables.get(name), base) for name in added if not exists(spark, base := f"{table_dir(target, name)}/source=base")]
    run_together([lambda part=part, path=path: part.write.mode("overwrite").parquet(path) for part, path in writes])
    return {"indicators": spark.read.parquet(f"{table_dir(target, 'indicators')}/source={snapshot}"),
            "indicator_intel": spark.read.parquet(f"{table_dir(target, 'indicator_intel')}/source={snapshot}"),
            "campaigns": campaigns}


def ingest_feed_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized feed rows appended as indicators with new ids and family campaigns."""
    out = ingest_feed(spark, _feed(spark, tables_dir), run_folder(spark, "feed_ingest"))
    return out["indicators"].select("indicator_id", "indicator_type", "indicator_value", "campaign_id", "tlp",
                                    "source_sensitivity", "first_seen", "last_seen", "is_active")


def export_feed_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the normalized feed as CSV and JSON lines; returns the CSV read back."""
    t = _feed(spark, tables_dir)
    rows = as_text_columns(feed.normalize_feed(t.feed_urls, t.feed_payloads).select(*EXPORT_COLUMNS))
    target = run_folder(spark, "export")
    export_table(rows, f"{target}/csv", "csv", EXPORT_COLUMNS)
    export_table(rows, f"{target}/jsonl", "json", EXPORT_COLUMNS)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    return load_typed_csv(spark, f"{target}/csv", text_schema, multi_line=True)


def refresh_feed_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring known feed indicators up to date with the feed: gone URLs inactive, returned ones active.

    The updated indicators and verdicts are written as a new snapshot.
    """
    t = Tables(spark, tables_dir)
    target = run_folder(spark, "feed-refresh")
    fresh, intel = feed.refresh_indicators(t.indicators, t.indicator_intel, t.feed_urls)
    save_table(fresh.select(*t.indicators.columns), target, "indicators")
    save_table(intel, target, "indicator_intel")
    return fresh.select("indicator_id", fresh.listed_status.alias("url_status"), "was_active", "is_active")


REFRESH_FEED_INDICATORS_SQL = """WITH l AS (SELECT DISTINCT ON (url) url, url_status FROM feed_urls
    ORDER BY url, position DESC, id DESC),
  i AS (SELECT i.*, l.url_status, l.url IS NOT NULL AS listed FROM indicators i LEFT JOIN l ON l.url = i.indicator_value
    AND i.indicator_type = 'url' AND i.indicator_id IN (SELECT indicator_id FROM indicator_intel))
SELECT indicator_id, url_status, is_active AS was_active,
  CASE WHEN listed THEN coalesce(url_status = 'online', false) ELSE is_active END AS is_active FROM i"""
