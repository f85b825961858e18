"""Matching at any number of rules, the playbook's own rules, evidence rows and masks."""

import json

from pyspark.sql import functions as F

from threatlens.operators import analytics, lookups, risk, triage
from threatlens.plans import triage_jobs
from threatlens.session import build_session, ensure_checkpoint_dir
from threatlens.sources.sinks import export_table
from threatlens.sources.tables import load_typed_csv

INCIDENTS = "incident_id STRING, narrative STRING, indicator_value STRING, indicator_type STRING, account_id STRING"


def test_evidence_rows(spark):
    # made-up evidence: a list, text that only looks like one, parts joined by semicolons, no rows
    evidence = {"pivot_indicator": [{"aliases": "a; b", "sibling_indicators": ["x", "y"], "indicator_value": "[::1]"}], "blast_radius": []}
    recs = spark.createDataFrame([("I1", json.dumps(evidence))], "incident_id STRING, evidence STRING")
    found = {tuple(row) for row in triage_jobs.explode_evidence_rows(recs).collect()}
    assert found == {("I1", "pivot_indicator", 0, "aliases", "a"), ("I1", "pivot_indicator", 0, "aliases", "b"),
                     ("I1", "pivot_indicator", 0, "sibling_indicators", "x"), ("I1", "pivot_indicator", 0, "sibling_indicators", "y"),
                     ("I1", "pivot_indicator", 0, "indicator_value", "[::1]"), ("I1", "blast_radius", None, None, None)}


def test_newest_recommendations_come_first(spark):
    rows = [("I1", "RB-001", "p", "r", "x", "2026-01-01"), ("I2", "RB-002", "p", "r", "x", None), ("I3", "RB-003", "p", "r", "x", "2026-01-01"),
            ("I4", "RB-004", "p", "r", "x", "2026-02-01")]
    recs = (spark.createDataFrame(rows, "incident_id STRING, matched_rule_id STRING, recommended_play STRING, rationale STRING, recommended_by STRING, at STRING")
            .withColumn("recommended_at", F.to_timestamp("at")))
    assert [row.incident_id for row in triage.triage_feed(recs, k=3).collect()] == ["I4", "I3", "I1"]


def test_all_campaign_pairs_of_a_shared_value(spark):
    indicators = spark.range(70).select(F.format_string("C%02d", "id").alias("campaign_id"), F.lit("1.1.1.1").alias("indicator_value"))
    assert analytics.shared_infrastructure_campaigns(indicators).count() == 70 * 69 // 2


def test_ranking_without_the_right_to_scores(spark):
    accounts = spark.createDataFrame([(f"A{k}", "n", "s", "t", "r", "active") for k in range(3)],
                                     "account_id STRING, customer_name STRING, segment STRING, plan_tier STRING, region STRING, status STRING")
    scores = (spark.createDataFrame([("S0", "A0", 41, "medium"), ("S1", "A1", 99, "critical"), ("S2", "A2", 95, "critical")],
                                    "score_id STRING, account_id STRING, risk_score INT, risk_band STRING")
              .withColumns({"score_date": F.current_date(), "top_signal": F.lit("t"), "model_version": F.lit("v")}))
    open_ = risk.top_risk_accounts(accounts, scores, privileged=False).collect()
    assert [(row.account_id, row.risk_score) for row in open_] == [("A1", None), ("A2", None), ("A0", None)]


def test_large_tables_are_reduced_before_they_are_shuffled(spark, small_dir):
    from threatlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookups.get_account_risk(lookups.as_keys(t.incidents, "account_id"), t.accounts, t.account_risk_scores)
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(k for k, line in enumerate(plan) if "Scan" in line and "risk_score" in line)
    shuffle = max(k for k, line in enumerate(plan[:scan]) if "Exchange" in line)
    assert any("partial_max_by" in line for line in plan[shuffle:scan])


def test_csv_tells_empty_text_from_none(spark, tmp_path):
    rows = [("", None, 'say "x"'), (None, "", "a,b"), ("NULL", "\\", " c ")]
    schema = "a STRING, b STRING, c STRING"
    path = export_table(spark.createDataFrame(rows, schema), str(tmp_path / "out"), "csv", ["a", "b", "c"])
    from pyspark.sql.types import StructType
    assert {tuple(row) for row in load_typed_csv(spark, path, StructType.fromDDL(schema)).collect()} == set(rows)


def test_checkpoints_have_a_folder(spark):
    assert ensure_checkpoint_dir(spark) and spark.range(3).checkpoint().count() == 3
