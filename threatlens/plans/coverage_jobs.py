"""Jobs on what the runbook covers: the worth of each rule, and rules for what none covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import coverage, runbook
from threatlens.plans.triage_jobs import EXPECTED_PLAYS_SQL, match_ctes
from threatlens.session import ensure_checkpoint_dir, run_folder
from threatlens.sources.sinks import replace_runbook
from threatlens.sources.tables import Tables, read_table
from threatlens.vocab import PLAYBOOK


def rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each playbook rule contributes, by where its incidents would go without it."""
    return coverage.rule_impact(read_table(spark, tables_dir, "incidents"), runbook.playbook_rules(spark))


def grow_runbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposes rules for open incidents that no approved rule covers.

    The runbook is written with the approved rules, as they are, and the new ones behind them.
    """
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    approved = runbook.approved_at(runbook.playbook_rules(spark), t.rule_reviews, batch_no=12).checkpoint()
    grown = coverage.grow_runbook(t.incidents, t.investigations, approved).checkpoint()
    proposals = coverage.as_proposals(grown, len(PLAYBOOK) + 1, F.current_timestamp())
    replace_runbook(proposals.unionByName(approved, allowMissingColumns=True), run_folder(spark, "grown-runbook"))
    return grown.select("round", F.array_join("symptoms", ",").alias("symptom_key"), "support", "covered", "remaining",
                        "evidence_count", "recommended_play")


RULE_IMPACT_SQL = f"""WITH {match_ctes()},
  ranked AS (SELECT incident_id, rule_id, row_number() OVER w AS place, lead(rule_id) OVER w AS other FROM sc
    WINDOW w AS (PARTITION BY incident_id ORDER BY score DESC, rule_id)),
  e AS (SELECT * FROM (VALUES {EXPECTED_PLAYS_SQL}) t(scenario_label, expected)),
  m AS (SELECT r.rule_id, r.other, coalesce(p.play = expected, false) AS correct, coalesce(o.play = expected, false) AS other_correct
    FROM ranked r JOIN (SELECT DISTINCT incident_id, scenario_label FROM incidents) USING (incident_id)
    LEFT JOIN e USING (scenario_label) LEFT JOIN plays p ON p.rule_id = r.rule_id LEFT JOIN plays o ON o.rule_id = r.other
    WHERE place = 1),
  n AS (SELECT DISTINCT ON (rule_id) rule_id, other FROM (SELECT rule_id, other, count(*) AS n FROM m
    WHERE other IS NOT NULL GROUP BY ALL) ORDER BY rule_id, n DESC, other)
SELECT p.rule_id, count(m.rule_id) AS matched, count(*) FILTER (WHERE correct) AS correct, count(m.other) AS rerouted,
  count(m.rule_id) - count(m.other) AS uncovered, count(*) FILTER (WHERE other_correct) AS correct_without,
  any_value(n.other) AS next_rule
FROM plays p LEFT JOIN m ON m.rule_id = p.rule_id LEFT JOIN n ON n.rule_id = p.rule_id GROUP BY p.rule_id"""
