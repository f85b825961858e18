"""Triage: matching, plan resolution, evidence, recommendations, agent loop, tools and
masks. Incidents, conversations and policies built here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threatlens.operators import evidence, lookups, tools, triage
from threatlens.plans import runbook_jobs, triage_jobs
from threatlens.session import run_folder
from threatlens.sources.tables import Tables, read_table
from threatlens.vocab import REDACTED, SYMPTOMS

INCIDENT_SCHEMA = ("incident_id STRING, created_at TIMESTAMP, narrative STRING, indicator_value STRING, "
                   "indicator_type STRING, account_id STRING, status STRING, scenario_label STRING")


@pytest.fixture(scope="module")
def ctx(spark, small_dir):
    return triage_jobs.context(spark, small_dir)


def incidents(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    full = [(i, t0 + dt.timedelta(minutes=n), text, "203.0.113.9", "ipv4", "ACC-1", "new", "benign")
            for n, (i, text) in enumerate(rows)]
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def test_match_picks_highest_jaccard_ties_to_lowest_rule(spark, ctx):
    inc = incidents(spark, [
        ("INC-1", "observed impossible_travel and mfa_fatigue."),
        ("INC-2", "observed geo_velocity."),
        ("INC-3", "nothing to see"),
        ("INC-4", None),
        ("INC-5", "observed Malware_Callback and off_hours_admin."),
    ])
    out = {r["incident_id"]: (r["matched_rule_id"], r["score"]) for r in
           triage.match_incidents(inc, ctx.rules).collect()}
    assert out["INC-1"] == ("RB-001", 1.0)
    assert out["INC-2"] == ("RB-004", 0.5)
    assert out["INC-3"] == ("NONE", 0.0)
    assert out["INC-4"] == ("NONE", 0.0)
    assert out["INC-5"] == ("RB-002", 0.5)


def test_match_ignores_labels_and_partitioning(spark, ctx, small_dir):
    inc = read_table(spark, small_dir, "incidents")
    batch = triage.next_incident_batch(inc, None)
    base = sorted(triage.match_incidents(batch, ctx.rules).collect())
    shuffled = batch.withColumn("scenario_label", F.lit("benign")).repartition(7, "narrative")
    assert sorted(triage.match_incidents(shuffled, ctx.rules).collect()) == base


def test_resolve_args(spark):
    df = spark.createDataFrame([({"a": "$incident.account_id", "b": "literal", "c": "$incident.nope",
                                  "d": "$steps.enrich_indicator.family"},
                                 {"account_id": "ACC-1"})], "args MAP<STRING,STRING>, inc MAP<STRING,STRING>")
    out = df.select(triage.resolve_args(F.col("args"), F.col("inc")).alias("r")).first()["r"]
    assert out == {"a": "ACC-1", "b": "literal", "c": None, "d": None}


@pytest.fixture(scope="module")
def run(spark, ctx):
    return triage_jobs.run_triage(ctx.tables.incidents, ctx.rules, ctx.tools, "run-t", "triage-runner",
                                  F.lit(dt.datetime(2026, 6, 1)).cast("timestamp"), target=run_folder(spark, "run-t"))


def test_run_counts_add_up_and_accuracy_clears_the_gate(spark, ctx, run):
    summary = triage.triage_run_summary(run.batch, run.matches, run.recommendations).first()
    assert summary["n_triaged"] + summary["n_uncovered"] == summary["n_batch"]
    assert summary["n_recommended"] == summary["n_triaged"]
    gate = triage.accuracy_gate(run.recommendations, ctx.tables.incidents).first()
    assert gate["passed"] and gate["pct"] >= 80


def test_evidence_is_the_same_key_by_key(spark, ctx, run):
    keys = run.evidence.numbered().where("tool = 'blast_radius' AND row_no = 0").orderBy("lookup_key").limit(3).collect()
    assert len(keys) == 3
    for row in keys:
        one = tools.call_tool("blast_radius", spark.createDataFrame([(row["lookup_key"],)], "key STRING"), ctx.tools)
        stored = run.evidence.rows("blast_radius").where(F.col("lookup_key") == row["lookup_key"])
        assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in stored.select("lookup_key", *one.columns[1:]).collect())


def test_evidence_json_holds_planned_tools_and_no_raw_values(spark, ctx, run):
    recs = run.evidence.with_json(run.recommendations).collect()
    assert len(recs) == run.recommendations.count() > 0
    names = {r["customer_name"] for r in ctx.tables.accounts.where("customer_name IS NOT NULL").collect()}
    for r in recs[:200]:
        ev = json.loads(r["evidence"])
        assert sorted(ev) == r["evidence_tools"]
        for row in ev.get("get_account_risk", []):
            assert row["customer_name"] == REDACTED and row["risk_score"] is None
        hits = [row["hits"] for row in ev.get("blast_radius", [])]
        assert hits == sorted(hits, reverse=True)
        assert not any(n in r["evidence"] for n in list(names)[:50] if len(n) > 3)


def joined_last(df) -> bool:
    """Whether nothing is shuffled, sorted or grouped after the join on lookup keys."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Join" in line)
    return "_key" in plan[at] and not any(word in line for line in plan[:at] for word in ("Exchange", "Sort", "Aggregate", "Window"))


def test_evidence_json_is_joined_last(run):
    assert joined_last(run.evidence.with_json(run.recommendations))


def test_latest_evidence_is_joined_last(run):
    assert joined_last(triage_jobs.newest_with_evidence(run.recommendations, run.evidence))


def test_exploded_evidence_is_joined_last_and_equals_its_json(run):
    found = triage_jobs.explode_run(run)
    assert joined_last(found)
    whole = triage_jobs.explode_evidence_rows(run.evidence.with_json(run.recommendations))
    assert found.count() > 0 and found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()


def test_answers_keep_the_order_of_the_calls(spark):
    # made-up calls: a long answer in the middle, asked for twice, missing, and no calls
    found = spark.createDataFrame([("blast_radius", "hot", evidence.LONG + 1, "many"), ("blast_radius", "x", 1, "one"),
                                   ("enrich_indicator", "hot", 1, "ok")], "tool string, lookup_key string, n_rows long, answer string")
    plans = {"I1": [("enrich_indicator", "hot"), ("blast_radius", "hot"), ("enrich_indicator", "none")],
             "I2": [("blast_radius", "hot"), ("blast_radius", "x")], "I3": [("blast_radius", None)], "I4": [],
             "I5": [("enrich_indicator", "hot")]} | {f"J{i}": [("blast_radius", "hot")] for i in range(100)}
    rows = spark.createDataFrame(list(plans.items()), "id string, calls array<struct<tool:string,lookup_key:string>>")
    got = {row.id: [tuple(answer) for answer in row.answers] for row in evidence.with_answers(rows, "id", "calls", found).collect()}
    known = {(row.tool, row.lookup_key): row.answer for row in found.collect()}
    assert got == {key: [(tool, known.get((tool, value))) for tool, value in calls] for key, calls in plans.items()}


def test_later_runs_look_up_only_new_keys(spark, ctx, tmp_path):
    target, fixed = str(tmp_path), F.lit(dt.datetime(2026, 6, 1)).cast("timestamp")
    queue = ctx.tables.incidents.where("status = 'new'")
    half = queue.where("crc32(CAST(incident_id AS BINARY)) % 2 = 0")
    for run_id, incidents_ in (("a", half), ("b", queue), ("b", queue)):  # the last is a replay
        last = triage_jobs.run_triage(incidents_, ctx.rules, ctx.tools, run_id, recommended_at=fixed, target=target)
    keys = [tuple(r) for r in last.evidence.keys().collect()]
    assert len(keys) == len(set(keys))
    whole = triage_jobs.run_triage(queue, ctx.rules, ctx.tools, "b", recommended_at=fixed, target=str(tmp_path / "whole"))
    assert set(keys) == {tuple(r) for r in whole.evidence.keys().collect()}
    read = lambda run: sorted(tuple(r) for r in run.evidence.with_json(run.recommendations).select("incident_id", "evidence").collect())
    assert read(last) == read(whole)


def test_replayed_run_gives_the_same_ids(spark, ctx, run):
    again = triage_jobs.run_triage(ctx.tables.incidents, ctx.rules, ctx.tools, "run-t", "triage-runner",
                                   F.lit(dt.datetime(2026, 6, 1)).cast("timestamp"))
    def ids(d):
        return sorted(r["recommendation_id"] for r in d.recommendations.collect())
    assert ids(again) == ids(run)


def test_idempotent_sink(spark, ctx, tmp_path):
    target = str(tmp_path)
    for _ in range(2):
        triage_jobs.run_triage(ctx.tables.incidents, ctx.rules, ctx.tools, "run-x", target=target)
    written = spark.read.parquet(f"{target}/triage_recommendations")
    assert written.count() == written.select("incident_id").distinct().count()


def test_advance_and_requeue(spark, run, ctx):
    adv = {r["incident_id"]: r["status"] for r in triage.advance_incidents(ctx.tables.incidents, run.matches).collect()}
    m = {r["incident_id"]: r["matched_rule_id"] for r in run.matches.collect()}
    for iid, rule in m.items():
        assert adv[iid] == ("uncovered" if rule == "NONE" else "triaged")
    req = triage.requeue_incidents(incidents(spark, [("INC-1", "x")]).withColumn("status", F.lit("uncovered")))
    assert req.first()["status"] == "new"


def test_latest_recommendation_reads_bad_evidence_as_empty(spark):
    t0 = dt.datetime(2026, 6, 1)
    recs = spark.createDataFrame([("a", "INC-1", t0, '{"x": []}'), ("b", "INC-1", None, "{}"),
                                  ("c", "INC-2", t0, "not json"), ("d", "INC-3", None, None)],
                                 "recommendation_id STRING, incident_id STRING, recommended_at TIMESTAMP, "
                                 "evidence STRING")
    out = {r["incident_id"]: (r["recommendation_id"], r["evidence"]) for r in
           triage.latest_recommendation(recs).collect()}
    assert out == {"INC-1": ("a", '{"x": []}'), "INC-2": ("c", "{}"), "INC-3": ("d", "{}")}


def test_tools_answer_alike_from_current_scores(spark, ctx, tmp_path):
    current = tools.with_current_scores(ctx.tools, str(tmp_path))
    assert current.scores.count() == ctx.tools.scores.select("account_id").distinct().count() < ctx.tools.scores.count()
    for name, column in (("get_account_risk", "account_id"), ("blast_radius", "indicator_value")):
        before, after = (tools.call_tool(name, ctx.tables.incidents.select(column), t) for t in (ctx.tools, current))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_unknown_tool_is_an_error(spark, ctx):
    keys = spark.createDataFrame([("x",)], "key STRING")
    with pytest.raises(ValueError):
        tools.call_tool("drop_everything", keys, ctx.tools)


def test_sql_functions_equal_dataframe_tools(spark, small_dir):
    session = spark.newSession()
    t = Tables(session, small_dir)
    for name in ["accounts", "account_risk_scores", "account_actions", "incidents", "indicators", "campaigns",
                 "threat_actors", "indicator_intel"]:
        t.get(name).createOrReplaceTempView(name)
    tools.register_tools(session, privileged=False)
    tt = triage_jobs.tool_tables(t, privileged=False)
    values = [r["indicator_value"] for r in t.incidents.where("indicator_value IS NOT NULL")
              .select("indicator_value").distinct().orderBy("indicator_value").limit(4).collect()]
    values.append("x'; DROP TABLE incidents; --")
    for v in values:
        keys = session.createDataFrame([(v,)], "key STRING")
        for name in ["blast_radius", "enrich_indicator", "pivot_indicator"]:
            via_sql = sorted(tuple(r) for r in tools.call_tool_sql(session, name, v).collect())
            via_df = tools.call_tool(name, keys, tt).drop("key")
            if name == "enrich_indicator":
                via_df = via_df.withColumn("indicator", F.lit(v))
            assert via_sql == sorted(tuple(r) for r in via_df.collect()), (name, v)
    acct = t.incidents.where("account_id IS NOT NULL").first()["account_id"]
    keys = session.createDataFrame([(acct,)], "key STRING")
    assert sorted(tuple(r) for r in tools.call_tool_sql(session, "get_account_risk", acct).collect()) == \
        sorted(tuple(r) for r in tools.call_tool("get_account_risk", keys, tt).drop("key").collect())


def test_lookups_exactly_one_enrichment_row_per_key(spark, small_dir):
    t = Tables(spark, small_dir)
    keys = lookups.as_keys(t.incidents, "indicator_value")
    out = lookups.enrich_indicator(keys, t.indicator_intel)
    assert out.count() == keys.count() == out.select("indicator").distinct().count()


def test_unprivileged_outputs_hold_no_raw_values(spark, small_dir):
    from threatlens.plans import reports
    acc = read_table(spark, small_dir, "accounts")
    raw = {r["customer_name"] for r in acc.where("customer_name IS NOT NULL").collect()}
    raw |= {r["email"] for r in acc.where("email IS NOT NULL").collect()}
    for fn in [reports.masked_accounts, reports.get_account_risk, reports.accounts_by_band]:
        for r in fn(spark, small_dir).collect():
            assert not (set(str(v) for v in r) & raw)
            if "risk_score" in r.asDict():
                assert r["risk_score"] is None


def test_runbook_build_replaces_rules(spark, small_dir, tmp_path):
    inv = read_table(spark, small_dir, "investigations")
    first = runbook_jobs.build_runbook_tables(inv, str(tmp_path))["runbook_rules"].count()
    second = runbook_jobs.build_runbook_tables(inv, str(tmp_path))["runbook_rules"]
    assert second.count() == first
    assert all(json.loads(r["action_plan"])[-1]["action"] == "recommend_action" for r in second.collect())


def test_model_matching_keeps_only_approved_rule_ids(spark, ctx):
    def scripted_model(prompts):
        """A stand-in model with made-up replies, chosen by a word in the narrative."""
        out = []
        for p in prompts:
            narrative = p.rsplit("Narrative:\n", 1)[-1]
            if "takeover" in narrative:
                out.append('```json\n{"rule_id": "RB-001"}\n```')
            elif "bogus" in narrative:
                out.append('{"rule_id": "RB-999"}')
            else:
                out.append("I am not sure.")
        return out

    inc = incidents(spark, [("INC-1", "account takeover suspected: mfa_fatigue"), ("INC-2", "bogus mfa_fatigue"),
                            ("INC-3", "quiet geo_velocity"), ("INC-4", None), ("INC-5", "takeover by malware_callback"),
                            ("INC-6", "takeover without symptoms")])
    matched = triage.match_incidents_with_model(inc, triage.rule_symptoms(ctx.rules), scripted_model, run_folder(spark, "routing"))
    out = {r["incident_id"]: (r["listed"], r["matched_rule_id"]) for r in matched.collect()}
    # INC-5's model names a rule that was not shown to it.
    assert out == {"INC-1": (1, "RB-001"), "INC-2": (1, "NONE"), "INC-3": (2, "NONE"), "INC-4": (0, "NONE"),
                   "INC-5": (1, "NONE"), "INC-6": (0, "NONE")}


def test_model_matching_with_thousands_of_rules(spark):
    def first_rule(prompts):
        """A stand-in model that names the first rule it is shown."""
        return ['{"rule_id": "%s"}' % p.split("\n- ", 1)[1].split(":")[0] for p in prompts]

    rules = spark.range(5000).select(F.format_string("R%05d", "id").alias("rule_id"), F.array(F.element_at(
        F.array(*map(F.lit, SYMPTOMS)), (F.col("id") % len(SYMPTOMS) + 1).cast("int"))).alias("symptoms"))
    inc = incidents(spark, [("INC-1", f"{SYMPTOMS[3]} and {SYMPTOMS[5]}"), ("INC-2", f"{SYMPTOMS[5]}, {SYMPTOMS[3]}")])
    rows = triage.match_incidents_with_model(inc, rules, first_rule, run_folder(spark, "routing")).collect()
    shown = sum(number % len(SYMPTOMS) in (3, 5) for number in range(5000))
    assert {(r["incident_id"], r["listed"], r["matched_rule_id"]) for r in rows} == {("INC-1", shown, "R00003"), ("INC-2", shown, "R00003")}
