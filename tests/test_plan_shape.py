"""Plan shape: no cartesian product, nested-loop join or Python evaluation on the
default paths, and the top-1-per-account window is limited before its shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from threatlens.operators import history, tools, triage
from threatlens.plans import feed_jobs, reports, triage_jobs
from threatlens.sources.tables import Tables
from threatlens.vocab import TOOLS

BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas")

JOBS = [reports.latest_risk, reports.top_risk_accounts, reports.risk_band_changes, reports.pivot_indicator,
        reports.blast_radius, reports.enrich_indicator, reports.campaign_exposure,
        reports.shared_infrastructure_campaigns, reports.indicator_sightings, reports.call_tool,
        feed_jobs.feed_type_counts, feed_jobs.feed_ioc_overlap]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_nested_loop_or_python(spark, small_dir, job):
    assert not BAD.findall(physical(job(spark, small_dir)))


def test_triage_steps_are_join_free_of_nested_loops(spark, small_dir):
    ctx = triage_jobs.context(spark, small_dir)
    batch = triage.next_incident_batch(ctx.tables.incidents, None)
    matches = triage.match_incidents(batch, ctx.rules)
    # Rules are scored for the distinct sets of symptoms, which are sent to the incidents: those do not move again.
    assert re.search(r"BroadcastHashJoin \[symptoms", physical(matches))
    steps = triage.resolve_steps(matches, batch, ctx.rules)
    looked_up = [tools.call_tool(name, steps.select("incident_id"), ctx.tools) for name in TOOLS]
    for df in (matches, steps, triage.recommend(steps, "r", "b", F.current_timestamp()), triage.count_evidence(steps, ctx.tools), *looked_up):
        assert not BAD.findall(physical(df))


def test_latest_score_is_limited_before_the_shuffle(spark, small_dir):
    plan = physical(reports.latest_risk(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_training_rows_need_no_table_of_hours_or_sort_of_whole_files(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = physical(history.incident_training_set(t.incidents, t.account_risk_scores, t.risk_signals, t.account_actions))
    assert not BAD.findall(plan)
    assert "_hour" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*_hour", plan)
    assert re.search(r"partial_max_by.*\n.* Sort .*\n.* Exchange hashpartitioning\(account_id", plan)
