"""Histories, bursts, drift, refreshed indicators and evidence per key against their SQL."""

import datetime as dt

import pytest

from oracle import assert_same, duck
from threatlens.operators import history
from threatlens.plans import feed_jobs, history_jobs, triage_jobs

CASES = [(history_jobs.account_timeline, history_jobs.ACCOUNT_TIMELINE_SQL),
         (history_jobs.action_effect, history_jobs.ACTION_EFFECT_SQL),
         (history_jobs.alert_bursts, history_jobs.ALERT_BURSTS_SQL),
         (history_jobs.rule_drift, history_jobs.RULE_DRIFT_SQL),
         (history_jobs.incident_training_set, history_jobs.INCIDENT_TRAINING_SET_SQL),
         (history_jobs.source_value, history_jobs.SOURCE_VALUE_SQL),
         (feed_jobs.refresh_feed_indicators, feed_jobs.REFRESH_FEED_INDICATORS_SQL),
         (triage_jobs.gather_evidence, triage_jobs.GATHER_EVIDENCE_SQL),
         (triage_jobs.evidence_by_key, triage_jobs.EVIDENCE_BY_KEY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_bursts_join_at_the_gap_and_part_beyond_it(spark):
    start = dt.datetime(2026, 1, 1, 23, 0)
    hours = [0, 24, 48, 72.001, 200]
    rows = [(f"i{k}", "domain", " Bad.example" if k % 2 else "bad.example", start + dt.timedelta(hours=h), "a")
            for k, h in enumerate(hours)]
    rows += [rows[0], ("i9", "url", "Bad.example", start, None)]
    incidents = spark.createDataFrame(rows, "incident_id string, indicator_type string, indicator_value string, "
                                            "created_at timestamp, account_id string")
    found = sorted((r.indicator, r.burst_start, r.incidents, r.accounts) for r in history.alert_bursts(incidents).collect())
    assert found == [("Bad.example", start, 1, 0), ("bad.example", start, 3, 1),
                     ("bad.example", start + dt.timedelta(hours=72.001), 1, 1),
                     ("bad.example", start + dt.timedelta(hours=200), 1, 1)]


def test_training_rows_hold_only_what_was_known_before(spark):
    noon = dt.datetime(2026, 3, 31, 12, 0)
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    incidents = spark.createDataFrame(
        [("i1", noon, "x", "a", "v")] * 2 + [("i2", noon, "x", "a", "V"), ("i3", noon + second, "y", "a", "v"),
                                             ("i4", noon + day, "y", None, None)],
        "incident_id string, created_at timestamp, scenario_label string, account_id string, indicator_value string")
    scores = spark.createDataFrame(
        [("s1", "a", noon.date() - day, 10, "low", None), ("s2", "a", noon.date() - day, None, None, "t"),
         ("s3", "a", noon.date(), 99, "critical", "t")],
        "score_id string, account_id string, score_date date, risk_score int, risk_band string, top_signal string")
    times = [noon - 30 * day - second, noon - 30 * day, noon - second, noon]
    signals = spark.createDataFrame([(f"g{k}", "a", time) for k, time in enumerate(times)] + [("g2", "a", times[2])],
                                    "signal_id string, account_id string, observed_at timestamp")
    actions = spark.createDataFrame([("a", time) for time in times], "account_id string, taken_at timestamp")
    rows = history.incident_training_set(incidents, scores, signals, actions).orderBy("incident_id").collect()
    assert [tuple(row)[3:] for row in rows] == [
        (None, None, "t", 1, 2, 3, 0, 0), (None, None, "t", 1, 2, 3, 0, 0), (None, None, "t", 1, 2, 4, 2, 1),
        (None, None, None, None, 0, 0, 0, 0)]


def test_value_of_sources(spark):
    day = dt.date(2026, 1, 10)
    indicators = spark.createDataFrame(
        [("A", "v", day), ("A", "v", dt.date(2026, 1, 1)), ("B", "v", dt.date(2026, 1, 14)), ("A", "w", day), ("C", "x", day)],
        "source string, indicator_value string, first_seen date")
    at = dt.datetime(2026, 1, 11, 5)
    incidents = spark.createDataFrame([("1", "v", at), ("1", "v", at), ("2", "v", at), ("3", "w", dt.datetime(2026, 1, 10, 1)), ("4", "X", at)],
                                      "incident_id string, indicator_value string, created_at timestamp")
    found = {tuple(row) for row in history.source_value(indicators, incidents).collect()}
    assert found == {("A", 2, 2, 1, 1, 5.0, 3), ("B", 1, 1, 0, 0, -3.0, 2), ("C", 1, 0, 0, 0, None, 0)}
