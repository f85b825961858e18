"""Typed loads, sinks and exports: round trips and idempotent writes. Rows below are
made up for the tests."""

from pyspark.sql import functions as F

from threatlens.sources import sinks, tables
from threatlens.sources.schemas import BASE_SCHEMAS, SINK_SCHEMAS


def test_csv_round_trip_with_quotes_and_bad_cells(spark, tmp_path):
    rows = [("ACC-1", 'Ann "The Hammer" O\'Neil', "a@example.com", "SMB", "pro", "EU", "FR", None, "active"),
            ("ACC-2", "Bob, Jr.", None, "Consumer", None, "US", "US", None, "closed")]
    df = spark.createDataFrame(rows, BASE_SCHEMAS["accounts"])
    path = str(tmp_path / "accounts_csv")
    sinks.export_table(df, path, "csv", df.columns)
    back = tables.load_typed_csv(spark, path, "accounts")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    bad = tmp_path / "bad.csv"
    bad.write_text("score_id,account_id,score_date,risk_score,risk_band,model_version,top_signal\n"
                   "S1,ACC-1,not-a-date,abc,low,v1,x\n")
    row = tables.load_typed_csv(spark, str(bad), "account_risk_scores").first()
    assert row["score_date"] is None and row["risk_score"] is None and row["score_id"] == "S1"


def test_jsonl_reader_skips_blank_lines_and_fills_missing_fields(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    path.write_text('{"indicator_type": "url", "indicator": "http://x.example.com/a", "tags": ["a"]}\n\n'
                    '{"indicator_type": "md5", "indicator": "abc", "file_type": "exe"}\n')
    schema = "indicator_type STRING, indicator STRING, tags ARRAY<STRING>, file_type STRING"
    rows = tables.read_feed_jsonl(spark, str(path), schema).orderBy("indicator_type").collect()
    assert [(r["indicator_type"], r["file_type"]) for r in rows] == [("md5", "exe"), ("url", None)]


def test_create_sinks_only_when_missing(spark, tmp_path):
    target = str(tmp_path)
    assert sorted(sinks.create_sinks(spark, target)) == sorted(SINK_SCHEMAS)
    assert sinks.create_sinks(spark, target) == []
    assert spark.read.parquet(f"{target}/runbook_rules").schema.names == SINK_SCHEMAS["runbook_rules"].names


def test_run_appends_are_idempotent(spark, tmp_path):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    for _ in range(3):
        sinks.append_run(df, str(tmp_path), "log", "run-1")
    sinks.append_run(df, str(tmp_path), "log", "run-2")
    assert spark.read.parquet(f"{tmp_path}/log").count() == 10


def test_conform_makes_misfits_null(spark):
    df = spark.createDataFrame([("S1", "ACC-1", "2026-01-01", "7x", "low", "v1", None)],
                               "score_id STRING, account_id STRING, score_date STRING, risk_score STRING, "
                               "risk_band STRING, model_version STRING, top_signal STRING")
    row = tables.conform(df, BASE_SCHEMAS["account_risk_scores"]).first()
    assert str(row["score_date"]) == "2026-01-01" and row["risk_score"] is None
