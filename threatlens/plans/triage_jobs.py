"""Triage jobs: work the incident queue against the approved runbook and score it.

``run_triage`` is the scheduled job. It selects the batch once, matches it, resolves
plans, looks up the evidence that is not stored yet, and writes the recommendations and
the incidents' new statuses as one run folder each, keyed by the run id, so a
replayed run replaces its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.masks import mask_accounts, mask_scores
from threatlens.operators import agent, lookups, risk, runbook, triage
from threatlens.operators.evidence import EvidenceStore, with_answers
from threatlens.operators.tools import ToolTables
from threatlens.plans import runbook_jobs
from threatlens.session import ensure_checkpoint_dir, run_folder, run_together
from threatlens.sources.sinks import append_run, table_dir
from threatlens.sources.tables import Tables, read_table
from threatlens.vocab import EVIDENCE_TOOL_ORDER, PLAYBOOK, PLAYS, SYMPTOMS

RUNNER = "triage-runner"
RUN_AT = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass
class TriageRun:
    run_id: str
    batch: DataFrame
    matches: DataFrame
    steps: DataFrame
    evidence: EvidenceStore | None
    recommendations: DataFrame
    statuses: DataFrame


def tool_tables(t: Tables, privileged: bool = False) -> ToolTables:
    """The tools' inputs with the caller's masks applied before any lookup."""
    return ToolTables(accounts=mask_accounts(t.accounts, privileged), scores=mask_scores(t.account_risk_scores, privileged),
                      actions=t.account_actions, indicators=t.indicators, campaigns=t.campaigns,
                      actors=t.threat_actors, intel=t.indicator_intel, incidents=t.incidents, privileged=privileged)


def run_triage(incidents: DataFrame, rules: DataFrame, tools: ToolTables, run_id: str,
               recommended_by: str = RUNNER, recommended_at: Column | None = None, k: int | None = None,
               target: str | None = None, require: bool = True) -> TriageRun:
    """Triage the new incidents (the oldest ``k``, or all) against the approved rules.

    With ``target``, recommendations go to ``triage_recommendations/run_id=<id>`` and
    statuses to ``incident_outcomes/run_id=<id>``; both are read back, and the evidence is
    stored under it too. Without, nothing is written or looked up. Raises
    :class:`~threatlens.operators.runbook.NoRulesError` when no rule is approved, unless
    ``require`` is false: then no incident is covered.
    """
    spark = incidents.sparkSession
    ensure_checkpoint_dir(spark)
    approved = rules.where(F.col("status") == "approved").checkpoint()
    if require:
        triage.require_rules(approved)
    batch = triage.next_incident_batch(incidents, k).checkpoint()
    matches = triage.match_incidents(batch, approved).checkpoint()
    steps = triage.resolve_steps(matches, batch, approved).checkpoint()
    at = recommended_at if recommended_at is not None else F.current_timestamp()
    recs = triage.recommend(steps, run_id, recommended_by, at)
    recs = (recs.join(batch.select("incident_id", "account_id", "indicator_value"), "incident_id")
            .select("recommendation_id", "incident_id", "account_id", "indicator_value", "matched_rule_id",
                    "recommended_play", "rationale", "evidence_keys", "evidence_tools", "recommended_at",
                    "recommended_by"))
    statuses = triage.advance_incidents(batch, matches)
    evidence = None
    if target is not None:
        evidence = EvidenceStore(spark, target)
        run_together([lambda: evidence.add(steps, tools, run_id),
                      lambda: append_run(recs, target, "triage_recommendations", run_id),
                      lambda: append_run(statuses, target, "incident_outcomes", run_id)])
        recs = spark.read.parquet(f"{table_dir(target, 'triage_recommendations')}/run_id={run_id}")
        statuses = spark.read.parquet(f"{table_dir(target, 'incident_outcomes')}/run_id={run_id}")
    return TriageRun(run_id, batch, matches, steps, evidence, recs, statuses)


# ---------------------------------------------------------------- shared set-up of the query functions

@dataclass
class Context:
    spark: SparkSession
    tables: Tables
    target: str
    rules: DataFrame
    tools: ToolTables


def context(spark: SparkSession, tables_dir: str) -> Context:
    """Build the runbook, approve every rule, and prepare masked tool inputs."""
    t = Tables(spark, tables_dir)
    target = run_folder(spark, "triage")
    built = runbook_jobs.build_runbook_tables(t.investigations, target)
    rules = runbook_jobs.approve_all(spark, built["runbook_rules"])
    return Context(spark, t, target, rules, tool_tables(t, privileged=False))


def _run(ctx: Context, run_id: str = "run-1", at: dt.datetime = RUN_AT, incidents: DataFrame | None = None,
         write: bool = True) -> TriageRun:
    return run_triage(incidents if incidents is not None else ctx.tables.incidents, ctx.rules, ctx.tools, run_id,
                      RUNNER, F.lit(at).cast("timestamp"), k=None, target=ctx.target if write else None)


def playbook_context(spark: SparkSession, tables_dir: str) -> Context:
    """The same with the playbook's own rules, which no investigation can change."""
    t = Tables(spark, tables_dir)
    return Context(spark, t, run_folder(spark, "triage"), runbook.playbook_rules(spark), tool_tables(t))


# ---------------------------------------------------------------- query functions

def next_incident_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest forty new incidents, without the hidden label."""
    return triage.next_incident_batch(read_table(spark, tables_dir, "incidents"), k=40)


def match_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best approved rule for every new incident, or NONE."""
    ctx = playbook_context(spark, tables_dir)
    t, rules = ctx.tables, ctx.rules
    return triage.match_incidents(triage.next_incident_batch(t.incidents, None), rules)


def resolve_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched incident's plan steps with arguments resolved."""
    ctx = playbook_context(spark, tables_dir)
    t, rules = ctx.tables, ctx.rules
    batch = triage.next_incident_batch(t.incidents, None)
    steps = triage.resolve_steps(triage.match_incidents(batch, rules), batch, rules)
    return steps.select("incident_id", "step", "action", "args")


def _planned_steps(ctx: Context) -> DataFrame:
    batch = triage.next_incident_batch(ctx.tables.incidents, None)
    return triage.resolve_steps(triage.match_incidents(batch, ctx.rules), batch, ctx.rules)


def gather_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each planned lookup per matched incident."""
    ctx = playbook_context(spark, tables_dir)
    return triage.count_evidence(_planned_steps(ctx), ctx.tools).select("incident_id", "tool", "arg", "n_rows")


def evidence_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lookup tool finds, stored once per key, and recommendations that name their keys."""
    return _run(playbook_context(spark, tables_dir)).evidence.numbered()


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One recommendation per matched incident with a decision."""
    run = _run(playbook_context(spark, tables_dir), write=False)
    return run.recommendations.select("recommendation_id", "incident_id", "matched_rule_id", "recommended_play",
                                      "rationale", "evidence_tools")


def triage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage every new incident: recommendations and statuses are written per run."""
    run = _run(context(spark, tables_dir))
    return run.evidence.with_json(run.recommendations).select(
        "incident_id", "account_id", "indicator_value", "matched_rule_id", "recommended_play", "rationale", "evidence",
        "recommended_by")


def advance_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New status per incident after one run, written as an outcome snapshot."""
    ctx = playbook_context(spark, tables_dir)
    run = _run(ctx)
    snapshot = f"{ctx.target}/incident_status_after_{run.run_id}"
    triage.advance_incidents(ctx.tables.incidents, run.matches).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def triage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered trace of each new incident's triage."""
    ctx = playbook_context(spark, tables_dir)
    run = _run(ctx, write=False)
    return triage.triage_audit(run.matches, run.steps, triage.count_evidence(run.steps, ctx.tools))


def triage_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and first triaged incidents of one run over all new incidents."""
    run = _run(context(spark, tables_dir))
    return triage.triage_run_summary(run.batch, run.matches, run.recommendations)


def accuracy_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hidden label: recommendations and how many chose the expected play."""
    ctx = context(spark, tables_dir)
    run = _run(ctx)
    return triage.accuracy_by_scenario(run.recommendations, ctx.tables.incidents)


def accuracy_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall accuracy against the hidden labels and the 80% pass mark."""
    ctx = context(spark, tables_dir)
    run = _run(ctx)
    return triage.accuracy_gate(run.recommendations, ctx.tables.incidents, threshold=80.0)


def triage_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most recent recommendations of one run."""
    run = _run(context(spark, tables_dir))
    return triage.triage_feed(run.recommendations, k=100)


def requeue_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue with triaged and uncovered incidents back to new, as a new snapshot."""
    snapshot = f"{run_folder(spark, 'requeue')}/incidents"
    triage.requeue_incidents(read_table(spark, tables_dir, "incidents")).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def _two_runs(ctx: Context) -> tuple[DataFrame, EvidenceStore]:
    """Recommendations of a run and of a second run one hour later after the queue is advanced by
    the first run and requeued, and the evidence of both."""
    first = _run(ctx, "run-1", RUN_AT)
    after = triage.apply_status(ctx.tables.incidents, first.statuses)
    snapshot = f"{ctx.target}/incidents_requeued"
    triage.requeue_incidents(after).write.mode("overwrite").parquet(snapshot)
    second = _run(ctx, "run-2", RUN_AT + dt.timedelta(hours=1), incidents=ctx.spark.read.parquet(snapshot))
    return first.recommendations.unionByName(second.recommendations), second.evidence


def newest_with_evidence(recs: DataFrame, evidence: EvidenceStore) -> DataFrame:
    """Each incident's newest recommendation. Only these get their evidence, after they are chosen."""
    return triage.readable_evidence(evidence.with_json(triage.latest_recommendation(recs)))


def latest_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored recommendation per incident over two runs."""
    return newest_with_evidence(*_two_runs(context(spark, tables_dir))).select(
        "incident_id", "matched_rule_id", "recommended_play", "rationale", "evidence")


def incident_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with its latest recommendation, feed verdict and account profile."""
    ctx = context(spark, tables_dir)
    t = ctx.tables
    recs = triage.latest_recommendation(_run(ctx).recommendations)
    incs = t.incidents.select("incident_id", "status", "indicator_value", "account_id").distinct()
    verdict = lookups.indicator_verdict(lookups.as_keys(t.incidents, "indicator_value"), t.indicator_intel)
    profile = risk.account_profile(t.accounts, t.account_risk_scores, privileged=False)
    return (incs.join(recs.select("incident_id", "matched_rule_id", "recommended_play"), "incident_id", "left")
            .join(verdict.select(F.col("indicator").alias("indicator_value"), "family", "url_status"),
                  "indicator_value", "left")
            .join(profile.select("account_id", "segment", "risk_band"), "account_id", "left")
            .select("incident_id", "status", "matched_rule_id", "recommended_play", "family", "url_status",
                    "segment", "risk_band"))


def evidence_cells(rows_json: Column) -> Column:
    """A tool's rows, a JSON list, as an array of (row_index, column_name, value) in order. List
    values (JSON arrays or ';'-separated text) give an entry per item; no rows give one of NULLs."""
    def items(raw: Column) -> Column:
        found = (F.when(raw.startswith("["), F.coalesce(F.from_json(raw, "array<string>"), F.array(raw)))
                 .when(raw.contains(";"), F.transform(F.split(raw, ";"), lambda x: F.trim(x))).otherwise(F.array(raw)))
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))

    def cell(row_index: Column, name: Column, value: Column) -> Column:
        return F.struct(row_index.cast("int").alias("row_index"), name.cast("string").alias("column_name"), value.cast("string").alias("value"))

    def row_cells(row: Column, at: Column) -> Column:
        cells = F.flatten(F.transform(F.array_sort(F.map_entries(row)), lambda e: F.transform(items(e["value"]), lambda x: cell(at, e["key"], x))))
        return F.when(F.size(cells) > 0, cells).otherwise(F.array(cell(at, F.lit(None), F.lit(None))))

    cells = F.flatten(F.transform(F.from_json(rows_json, "array<map<string,string>>"), row_cells))
    return F.when(F.size(cells) > 0, cells).otherwise(F.array(cell(F.lit(None), F.lit(None), F.lit(None))))


def inline_cells(answers: DataFrame) -> DataFrame:
    """`answers` (incident_id, answers), an array of tools and their cells, as a row for each cell,
    an incident's tools in a fixed order."""
    ranked = F.transform("answers", lambda call: F.struct(
        F.coalesce(F.array_position(F.lit(EVIDENCE_TOOL_ORDER), call["tool"]), F.lit(0)).alias("place"), call["tool"].alias("tool"), call["answer"].alias("cells")))
    by_place = F.array_sort(ranked, lambda a, b: (a["place"] - b["place"]).cast("int"))
    return answers.select("incident_id", F.inline(by_place)).select("incident_id", "tool", F.inline("cells"))


def explode_evidence_rows(recs: DataFrame) -> DataFrame:
    """Stored evidence as (incident, tool, row_index, column_name, value) rows, an incident's tools
    in a fixed order; see :func:`evidence_cells`."""
    tools = F.map_entries(F.from_json("evidence", "map<string,string>"))
    return inline_cells(recs.select("incident_id", F.transform(tools, lambda e: F.struct(
        e["key"].alias("tool"), evidence_cells(e["value"]).alias("answer"))).alias("answers")))


def explode_run(run: TriageRun) -> DataFrame:
    """The same of a run. What a lookup found is flattened once, however many incidents share it."""
    cells = run.evidence.lists().withColumn("answer", evidence_cells(F.col("answer")))
    found = with_answers(run.recommendations, "recommendation_id", "evidence_keys", cells)
    return inline_cells(found.select("incident_id", F.transform("answers", lambda call: F.struct(
        call["tool"].alias("tool"), F.coalesce(call["answer"], evidence_cells(F.lit("[]"))).alias("answer"))).alias("answers")))


def explode_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evidence of one run's recommendations, flattened."""
    return explode_run(_run(context(spark, tables_dir)))


def data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data gates after ingest, runbook build, review and one triage run."""
    from threatlens.plans import ingest_jobs
    target = run_folder(spark, "checks")
    ingested = ingest_jobs.ingest_tables(spark, tables_dir, target)
    inv = spark.read.parquet(table_dir(target, "investigations"))
    built = runbook_jobs.build_runbook_tables(inv, target)
    rules = built["runbook_rules"]
    reviewed = runbook.review_rules(rules, runbook_jobs.review_decisions(spark, rules))
    t = Tables(spark, tables_dir)
    run = run_triage(t.incidents, reviewed, tool_tables(t), "run-1", RUNNER, F.lit(RUN_AT).cast("timestamp"),
                     target=target)
    counts = ingested.select(F.concat(F.lit("nonempty:"), "table_name").alias("check"),
                             (F.col("row_count") > 0).alias("passed"), F.col("row_count").cast("string").alias("detail"))
    last = runbook.list_rules(reviewed, status=None, require=False)
    rule_checks = last.agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.count_if(F.col("status") == "approved").alias("n_approved"),
        F.count_if(F.coalesce(F.col("last_action") == "recommend_action", F.lit(False))).alias("n_ending"))
    n_recs = run.recommendations.agg(F.count(F.lit(1)).alias("n_recs"))
    stacked = triage.combine_single_rows([rule_checks, n_recs])
    checks = stacked.select(F.explode(F.array(
        F.struct(F.lit("rules_exist").alias("check"), (F.col("n_rules") > 0).alias("passed"),
                 F.col("n_rules").cast("string").alias("detail")),
        F.struct(F.lit("rules_approved").alias("check"), (F.col("n_approved") > 0).alias("passed"),
                 F.col("n_approved").cast("string").alias("detail")),
        F.struct(F.lit("plans_end_in_recommend").alias("check"),
                 ((F.col("n_rules") > 0) & (F.col("n_ending") == F.col("n_rules"))).alias("passed"),
                 F.col("n_rules").cast("string").alias("detail")),
        F.struct(F.lit("recommendations_written").alias("check"), (F.col("n_recs") > 0).alias("passed"),
                 F.col("n_recs").cast("string").alias("detail")))).alias("c")).select("c.*")
    return counts.unionByName(checks)


def agent_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runbook-free triage of every new incident with the playbook policy."""
    t = Tables(spark, tables_dir)
    return agent.agent_triage(triage.next_incident_batch(t.incidents, None), tool_tables(t))


def agent_chat_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triage agent scored from its chat log."""
    return agent.review_chats(read_table(spark, tables_dir, "agent_chats"), read_table(spark, tables_dir, "incidents"))


# ---------------------------------------------------------------- reference SQL
# Rules RB-001 to RB-008 are the playbook scenarios in order, each with the playbook's
# symptom set and plan; the review job rejects the last one.

_NW = "[^A-Za-z0-9_]"
_RULESYMPTOMS = ", ".join(f"('RB-{i + 1:03d}', '{sym}')" for i, (_, syms, _, _) in enumerate(PLAYBOOK)
                           for sym in syms)
_RULE_PLAYS = ", ".join(f"('RB-{i + 1:03d}', '{c[0]}')" for i, (_, _, _, c) in enumerate(PLAYBOOK))
_RULE_STEPS = ", ".join(f"('RB-{i + 1:03d}', {j}, '{a}')" for i, (_, _, steps, _) in enumerate(PLAYBOOK)
                        for j, a in enumerate(list(steps) + ["recommend_action"]))
EXPECTED_PLAYS_SQL = ", ".join(f"('{name}', '{c[0]}')" for name, _, _, c in PLAYBOOK)
_SYMS = "[" + ", ".join(f"'{s}'" for s in SYMPTOMS) + "]"
_LATEST = ("latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY score_date DESC "
           "NULLS LAST, score_id DESC) AS rn FROM account_risk_scores) WHERE rn = 1)")


def match_ctes(last_rule: int = 8, status: str | None = "new") -> str:
    which = "" if status is None else f" WHERE status = '{status}'"
    return f"""batch AS (SELECT DISTINCT ON (incident_id) incident_id, created_at, narrative, indicator_value,
    indicator_type, account_id, status FROM incidents{which}),
  isym AS (SELECT DISTINCT incident_id, unnest(list_filter({_SYMS}, lambda t: regexp_matches(coalesce(narrative, ''),
    '(?i)(^|{_NW})' || t || '({_NW}|$)'))) AS sym FROM batch),
  rsym AS (SELECT * FROM (VALUES {_RULESYMPTOMS}) t(rule_id, sym) WHERE rule_id <= 'RB-{last_rule:03d}'),
  na AS (SELECT incident_id, count(*) AS a FROM isym GROUP BY 1),
  nb AS (SELECT rule_id, count(*) AS b FROM rsym GROUP BY 1),
  ov AS (SELECT i.incident_id, r.rule_id, count(*) AS inter FROM isym i JOIN rsym r ON r.sym = i.sym GROUP BY 1, 2),
  sc AS (SELECT ov.incident_id, ov.rule_id, CAST(inter AS DOUBLE) / (a + b - inter) AS score
    FROM ov JOIN na ON na.incident_id = ov.incident_id JOIN nb ON nb.rule_id = ov.rule_id),
  best AS (SELECT DISTINCT ON (incident_id) incident_id, rule_id, score FROM sc ORDER BY incident_id, score DESC, rule_id),
  matches AS (SELECT b.incident_id, coalesce(best.rule_id, 'NONE') AS matched_rule_id,
    coalesce(best.score, 0.0) AS score FROM batch b LEFT JOIN best ON best.incident_id = b.incident_id),
  plays AS (SELECT * FROM (VALUES {_RULE_PLAYS}) t(rule_id, play)),
  recs AS (SELECT m.incident_id, b.account_id, b.indicator_value, m.matched_rule_id, p.play AS recommended_play,
    'triage-runner' AS recommended_by FROM matches m JOIN batch b ON b.incident_id = m.incident_id
    JOIN plays p ON p.rule_id = m.matched_rule_id)"""


_TOOL_ROWS = f"""steps AS (SELECT * FROM (VALUES {_RULE_STEPS}) t(rule_id, step, action)),
  planned AS (SELECT m.incident_id, s.step, s.action AS tool,
      CASE WHEN s.action IN ('enrich_indicator', 'pivot_indicator', 'blast_radius') THEN b.indicator_value
        ELSE b.account_id END AS arg
    FROM matches m JOIN batch b ON b.incident_id = m.incident_id JOIN steps s ON s.rule_id = m.matched_rule_id
    WHERE s.action <> 'recommend_action'),
  {_LATEST},
  evidence AS (SELECT p.*, CASE WHEN p.arg IS NULL THEN 0
      WHEN tool = 'enrich_indicator' THEN 1
      WHEN tool = 'pivot_indicator' THEN (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM indicators i
        WHERE i.indicator_value = p.arg OR i.indicator_id = p.arg)
      WHEN tool = 'blast_radius' THEN (SELECT count(DISTINCT coalesce(i.account_id, chr(0))) FROM incidents i
        WHERE i.indicator_value = p.arg)
      WHEN tool = 'get_account_risk' THEN (SELECT count(*) FROM latest l JOIN accounts a ON a.account_id = l.account_id
        WHERE l.account_id = p.arg)
      ELSE (SELECT count(*) FROM account_actions x WHERE x.account_id = p.arg) END AS n_rows FROM planned p)"""

NEXT_INCIDENT_BATCH_SQL = """SELECT DISTINCT ON (incident_id) incident_id, created_at, narrative, indicator_value,
  indicator_type, account_id, status FROM incidents WHERE status = 'new'
ORDER BY created_at, incident_id LIMIT 40"""

REQUEUE_INCIDENTS_SQL = """SELECT incident_id, created_at, narrative, indicator_value, indicator_type, account_id,
  CASE WHEN status IN ('triaged', 'uncovered') THEN 'new' ELSE status END AS status, scenario_label FROM incidents"""

MATCH_INCIDENTS_SQL = f"WITH {match_ctes()} SELECT incident_id, matched_rule_id, score FROM matches"

ADVANCE_INCIDENTS_SQL = f"""WITH {match_ctes()}
SELECT i.incident_id, CASE WHEN m.matched_rule_id IS NULL THEN any_value(i.status)
  WHEN m.matched_rule_id = 'NONE' THEN 'uncovered' ELSE 'triaged' END AS status
FROM incidents i LEFT JOIN matches m ON m.incident_id = i.incident_id GROUP BY i.incident_id, m.matched_rule_id"""

GATHER_EVIDENCE_SQL = f"WITH {match_ctes()}, {_TOOL_ROWS} SELECT incident_id, tool, arg, n_rows FROM evidence"

TRIAGE_AUDIT_SQL = f"""WITH {match_ctes()}, {_TOOL_ROWS}
SELECT incident_id, 0 AS seq, 'match' AS kind, matched_rule_id AS name, CAST(NULL AS VARCHAR) AS arg,
  CAST(NULL AS BIGINT) AS n_rows FROM matches
UNION ALL SELECT incident_id, step + 1, 'step', tool, arg, n_rows FROM evidence
UNION ALL SELECT m.incident_id, s.step + 1, 'step', 'recommend_action', p.play, NULL FROM matches m
  JOIN steps s ON s.rule_id = m.matched_rule_id AND s.action = 'recommend_action'
  JOIN plays p ON p.rule_id = m.matched_rule_id"""

_SCORED = f"""scored AS (SELECT r.*, i.scenario_label, e.play AS expected_play,
    coalesce(r.recommended_play = e.play, false) AS correct FROM recs r
    JOIN (SELECT DISTINCT ON (incident_id) incident_id, scenario_label FROM incidents) i
      ON i.incident_id = r.incident_id
    LEFT JOIN (VALUES {EXPECTED_PLAYS_SQL}) e(scenario_label, play) ON e.scenario_label = i.scenario_label)"""

ACCURACY_BY_SCENARIO_SQL = f"""WITH {match_ctes()}, {_SCORED}
SELECT scenario_label, count(*) AS triaged, count(*) FILTER (WHERE correct) AS correct,
  round(100.0 * count(*) FILTER (WHERE correct) / count(*), 1) AS pct FROM scored GROUP BY scenario_label"""

ACCURACY_GATE_SQL = f"""WITH {match_ctes()}, {_SCORED}
SELECT count(*) AS triaged, count(*) FILTER (WHERE correct) AS correct,
  coalesce(round(100.0 * count(*) FILTER (WHERE correct) / nullif(count(*), 0), 1), 0.0) AS pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE correct) / nullif(count(*), 0), 1), 0.0) >= 80 AS passed
FROM scored WHERE recommended_by <> 'triage-agent'"""

TRIAGE_RUN_SUMMARY_SQL = f"""WITH {match_ctes()},
  t AS (SELECT m.incident_id, b.created_at FROM matches m JOIN batch b ON b.incident_id = m.incident_id
    WHERE m.matched_rule_id <> 'NONE' ORDER BY b.created_at, m.incident_id LIMIT 5)
SELECT (SELECT count(*) FROM matches) AS n_batch,
  (SELECT count(*) FROM matches WHERE matched_rule_id <> 'NONE') AS n_triaged,
  (SELECT count(*) FROM matches WHERE matched_rule_id = 'NONE') AS n_uncovered,
  (SELECT count(*) FROM recs) AS n_recommended,
  (SELECT list(incident_id ORDER BY created_at, incident_id) FROM t) AS first_triaged"""

INCIDENT_DRILLDOWN_SQL = f"""WITH {match_ctes()}, {_LATEST},
  one AS (SELECT DISTINCT ON (incident_id) incident_id, status, indicator_value, account_id FROM incidents),
  verdict AS (SELECT DISTINCT ON (indicator_value) indicator_value, family, url_status FROM indicator_intel
    ORDER BY indicator_value, indicator_id)
SELECT o.incident_id, o.status, r.matched_rule_id, r.recommended_play, v.family, v.url_status, a.segment,
  l.risk_band FROM one o LEFT JOIN recs r ON r.incident_id = o.incident_id
LEFT JOIN verdict v ON v.indicator_value = o.indicator_value
LEFT JOIN accounts a ON a.account_id = o.account_id LEFT JOIN latest l ON l.account_id = o.account_id"""

DATA_CHECKS_SQL = f"""WITH {match_ctes(last_rule=7)}
SELECT 'nonempty:' || t AS "check", n > 0 AS passed, CAST(n AS VARCHAR) AS detail FROM (VALUES
  ('threat_actors', (SELECT count(*) FROM threat_actors)), ('campaigns', (SELECT count(*) FROM campaigns)),
  ('indicators', (SELECT count(*) FROM indicators)), ('indicator_intel', (SELECT count(*) FROM indicator_intel)),
  ('accounts', (SELECT count(*) FROM accounts)), ('risk_signals', (SELECT count(*) FROM risk_signals)),
  ('account_risk_scores', (SELECT count(*) FROM account_risk_scores)),
  ('investigations', (SELECT count(*) FROM investigations)),
  ('account_actions', (SELECT count(*) FROM account_actions)), ('incidents', (SELECT count(*) FROM incidents))
  ) AS c(t, n)
UNION ALL SELECT 'rules_exist', true, '8'
UNION ALL SELECT 'rules_approved', true, '7'
UNION ALL SELECT 'plans_end_in_recommend', true, '8'
UNION ALL SELECT 'recommendations_written', (SELECT count(*) FROM recs) > 0, CAST((SELECT count(*) FROM recs) AS VARCHAR)"""

EVIDENCE_BY_KEY_SQL = f"""WITH {match_ctes()}, {_TOOL_ROWS},
  k AS (SELECT DISTINCT tool, arg FROM planned WHERE arg IS NOT NULL),
  enriched AS (SELECT arg, arg_min(struct_pack(f := family), indicator_id).f AS family FROM k
    LEFT JOIN indicator_intel x ON arg IN (x.indicator_value, payload_md5, payload_sha256)
    WHERE tool = 'enrich_indicator' GROUP BY arg),
  chosen AS (SELECT arg, min(indicator_id) AS indicator_id FROM k
    JOIN indicators x ON arg IN (x.indicator_value, x.indicator_id) WHERE tool = 'pivot_indicator' GROUP BY arg),
  rows AS (SELECT 'enrich_indicator' AS tool, arg, NULL AS account_id, NULL AS campaign_id, family, NULL AS risk_band,
      NULL AS hits FROM enriched
    UNION ALL SELECT 'pivot_indicator', arg, NULL, i.campaign_id, x.family, NULL, NULL FROM chosen
      JOIN indicators i USING (indicator_id) LEFT JOIN indicator_intel x USING (indicator_id)
    UNION ALL SELECT 'get_account_risk', arg, arg, NULL, NULL, l.risk_band, NULL FROM k JOIN latest l ON l.account_id = arg
      JOIN accounts a ON a.account_id = arg WHERE tool = 'get_account_risk'
    UNION ALL SELECT 'blast_radius', arg, i.account_id, NULL, NULL, any_value(l.risk_band), count(*) FROM k
      JOIN incidents i ON i.indicator_value = arg LEFT JOIN latest l ON l.account_id = i.account_id
      WHERE tool = 'blast_radius' GROUP BY arg, i.account_id)
SELECT k.tool, k.arg AS lookup_key, r.tool IS NOT NULL AS found, CASE WHEN r.tool IS NOT NULL THEN
    row_number() OVER (PARTITION BY k.tool, k.arg ORDER BY hits DESC NULLS LAST, account_id NULLS LAST) - 1 END AS row_no,
  account_id, campaign_id, family, risk_band, hits FROM k LEFT JOIN rows r ON r.tool = k.tool AND r.arg = k.arg"""

AGENT_CHAT_REVIEW_SQL = f"""WITH m AS (SELECT DISTINCT * FROM agent_chats),
  q AS (SELECT DISTINCT ON (chat_id) * FROM m WHERE role = 'user' ORDER BY chat_id, turn DESC, message_id DESC),
  a AS (SELECT DISTINCT ON (chat_id) * FROM m WHERE role = 'assistant' ORDER BY chat_id, turn DESC, message_id DESC),
  d AS (SELECT q.chat_id, CASE WHEN regexp_matches(q.content, 'INC-[0-9]+')
      THEN regexp_extract(q.content, 'INC-[0-9]+') ELSE coalesce(trim(q.content, E' \\t\\n\\r'), '') END AS incident_ref,
    regexp_extract(a.content, '(?s)\\{{.*\\}}') AS j FROM q LEFT JOIN a ON a.chat_id = q.chat_id AND a.turn > q.turn),
  o AS (SELECT chat_id, incident_ref, CASE WHEN json_valid(j) THEN CAST(j AS JSON) END AS j FROM d),
  r AS (SELECT chat_id, incident_ref, coalesce(j->>'$.rationale', '') AS rationale,
    CASE WHEN j->>'$.recommended_play' IN ({", ".join(f"'{play}'" for play in PLAYS)}) THEN j->>'$.recommended_play' END AS play FROM o),
  i AS (SELECT DISTINCT incident_id, e.play AS expected FROM incidents
    LEFT JOIN (VALUES {EXPECTED_PLAYS_SQL}) e(scenario_label, play) USING (scenario_label))
SELECT chat_id, incident_ref, r.play AS recommended_play, rationale, i.expected AS expected_play, CASE
  WHEN i.incident_id IS NULL THEN 'not_found' WHEN r.play IS NULL THEN 'no_decision'
  WHEN r.play = i.expected THEN 'correct' ELSE 'wrong' END AS outcome
FROM r LEFT JOIN i ON i.incident_id = r.incident_ref"""
