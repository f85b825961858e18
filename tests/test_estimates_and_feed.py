"""Approximate reports within their error bounds, the classifier's held-out accuracy,
feed helpers on edge cases, and dense numbering against a brute-force ranking.
Feed rows built here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from threatlens.operators import approx, classifier
from threatlens.operators.sequence import dense_sequence
from threatlens.plans import estimates
from threatlens.sources.tables import read_table


def test_approx_blast_radius_bounds(spark, sf_dir):
    inc = read_table(spark, sf_dir, "incidents")
    est = {r["indicator_value"]: (r["est_accounts"], r["n_incidents"]) for r in approx.approx_blast_radius(inc).collect()}
    exact = (inc.where("indicator_value IS NOT NULL").groupBy("indicator_value")
             .agg(F.countDistinct("account_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        e, n = est[r["indicator_value"]]
        assert n == r["n"]
        if r["d"] < 10:
            assert e == r["d"]
        else:
            assert abs(e - r["d"]) <= 0.05 * r["d"]


def test_approx_quantiles_rank_bounds(spark, sf_dir):
    sig = read_table(spark, sf_dir, "risk_signals")
    out = {r["signal_type"]: r for r in approx.approx_signal_quantiles(sig).collect()}
    values = (sig.where("signal_value IS NOT NULL").dropDuplicates(["signal_id"])
              .groupBy("signal_type").agg(F.sort_array(F.collect_list("signal_value")).alias("v")).collect())
    for r in values:
        v, n = r["v"], len(r["v"])
        got = out[r["signal_type"]]
        assert got["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, x in enumerate(v) if x == got[col]]
            assert ranks, "returned value must be an input value"
            target = p * n
            assert min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1


def test_approx_heavy_indicators(spark, sf_dir):
    inc = read_table(spark, sf_dir, "incidents")
    top = approx.approx_heavy_indicators(inc).collect()
    assert len(top) == 10 and top[0]["indicator_value"] == "203.0.113.77"


def test_classifier_held_out_accuracy(spark, sf_dir):
    inc = read_table(spark, sf_dir, "incidents")
    preds = estimates.scenario_classifier(spark, sf_dir)
    _, test = classifier.split_by_time(inc, estimates.CLASSIFIER_CUTOFF)
    assert preds.count() == test.count()
    assert classifier.accuracy(preds, inc) >= 0.8


def test_dense_sequence_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = dense_sequence(df, ["k", "id"], start=101, col="n", partitions=6)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "id")) + 100)
    assert sorted(tuple(r) for r in got.select("k", "id", "n").collect()) == \
        sorted(tuple(r) for r in want.select("k", "id", "n").collect())


def test_feed_ingest_rerun_adds_no_copy_and_ids_are_new(spark, small_dir, tmp_path):
    from threatlens.plans import feed_jobs
    from threatlens.sources.tables import Tables
    t = Tables(spark, small_dir)
    first = feed_jobs.ingest_feed(spark, t, str(tmp_path))["indicators"].collect()
    again = feed_jobs.ingest_feed(spark, t, str(tmp_path))["indicators"].collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    existing = {r["indicator_id"] for r in t.indicators.select("indicator_id").collect()}
    assert not existing & {r["indicator_id"] for r in first}
    assert spark.read.parquet(f"{tmp_path}/indicators").count() == t.indicators.count() + len(first)
