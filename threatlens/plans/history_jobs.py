"""Jobs over time: account timelines, effects of protective actions, alert bursts, rule drift,
training rows for incident models, and the worth of intelligence sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import history, runbook, triage
from threatlens.plans.triage_jobs import EXPECTED_PLAYS_SQL, match_ctes
from threatlens.session import run_folder
from threatlens.sources.sinks import save_table
from threatlens.sources.tables import Tables, read_table


def account_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history per account for investigators, written as a table."""
    timeline = history.account_timeline(Tables(spark, tables_dir))
    return spark.read.parquet(save_table(timeline, run_folder(spark, "history"), "account_timeline"))


def action_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether protective actions lower the risk of accounts."""
    t = Tables(spark, tables_dir)
    return history.action_effect(t.account_actions, t.account_risk_scores)


def alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents on one indicator within 24 hours of each other, to be reviewed together."""
    return history.alert_bursts(read_table(spark, tables_dir, "incidents"))


def rule_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the share and the accuracy of each playbook rule change from month to month."""
    return triage.rule_drift(read_table(spark, tables_dir, "incidents"), runbook.playbook_rules(spark))


def incident_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known before each incident, with the label to learn, written as a table."""
    t = Tables(spark, tables_dir)
    rows = history.incident_training_set(t.incidents, t.account_risk_scores, t.risk_signals, t.account_actions)
    return spark.read.parquet(save_table(rows, run_folder(spark, "history"), "incident_training_set"))


def source_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which intelligence sources list indicators early that later turn up in incidents."""
    return history.source_value(read_table(spark, tables_dir, "indicators"), read_table(spark, tables_dir, "incidents"))


ACCOUNT_TIMELINE_SQL = """WITH events AS (
  SELECT account_id, CAST(score_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_time, 'score' AS event_type,
    score_id AS event_id, risk_band AS detail FROM account_risk_scores
  UNION SELECT account_id, observed_at, 'signal', signal_id, signal_type FROM risk_signals
  UNION SELECT account_id, taken_at, 'action', action_id, action_type FROM account_actions
  UNION SELECT related_account_id, opened_at, 'investigation', investigation_id, title FROM investigations
  UNION SELECT account_id, created_at, 'incident', incident_id, indicator_value FROM incidents)
SELECT e.*, a.segment, a.region, a.status AS account_status FROM events e LEFT JOIN accounts a USING (account_id)
WHERE e.account_id IS NOT NULL"""

ACTION_EFFECT_SQL = """WITH s AS (SELECT DISTINCT ON (account_id, score_date) account_id, score_date, risk_score
    FROM account_risk_scores WHERE risk_score IS NOT NULL ORDER BY account_id, score_date, score_id DESC),
  a AS (SELECT action_type, account_id, CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS day,
    row_number() OVER () AS n FROM account_actions),
  m AS (SELECT any_value(action_type) AS action_type,
    arg_min(risk_score, score_date) FILTER (WHERE score_date > day)
      - arg_max(risk_score, score_date) FILTER (WHERE score_date < day) AS change
    FROM a LEFT JOIN s USING (account_id) GROUP BY n)
SELECT action_type, count(*) AS actions, count(change) AS measured, count(*) FILTER (WHERE change < 0) AS lowered,
  count(*) FILTER (WHERE change = 0) AS unchanged, count(*) FILTER (WHERE change > 0) AS raised,
  avg(change) AS mean_change FROM m GROUP BY action_type"""

ALERT_BURSTS_SQL = """WITH i AS (SELECT DISTINCT incident_id, indicator_type, created_at, account_id,
    CASE WHEN indicator_type = 'domain' THEN lower(trim(indicator_value)) ELSE trim(indicator_value) END AS indicator
    FROM incidents WHERE indicator_value IS NOT NULL),
  g AS (SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 24 HOUR, true) AS starts FROM i
    WINDOW w AS (PARTITION BY indicator_type, indicator ORDER BY created_at NULLS FIRST, incident_id)),
  b AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY indicator_type, indicator
    ORDER BY created_at NULLS FIRST, incident_id) AS burst FROM g)
SELECT indicator_type, indicator, min(created_at) AS burst_start, max(created_at) AS burst_end,
  count(*) AS incidents, count(DISTINCT account_id) AS accounts FROM b GROUP BY indicator_type, indicator, burst"""

RULE_DRIFT_SQL = f"""WITH {match_ctes(status=None)},
  i AS (SELECT DISTINCT ON (incident_id) incident_id, scenario_label,
    CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM incidents WHERE created_at IS NOT NULL),
  months AS (SELECT month, count(*) AS incidents FROM i GROUP BY month),
  hits AS (SELECT month, matched_rule_id AS rule_id, count(*) AS matched, count(*) FILTER (WHERE p.play = e.play) AS correct
    FROM i JOIN matches m USING (incident_id) JOIN plays p ON p.rule_id = m.matched_rule_id
    LEFT JOIN (VALUES {EXPECTED_PLAYS_SQL}) e(scenario_label, play) USING (scenario_label) GROUP BY ALL),
  r AS (SELECT rule_id, month, incidents, coalesce(matched, 0) AS matched, coalesce(matched, 0) / incidents AS match_share,
    coalesce(correct, 0) AS correct, correct / matched AS accuracy
    FROM months CROSS JOIN (SELECT rule_id FROM plays) LEFT JOIN hits USING (month, rule_id))
SELECT r.*, r.match_share - p.match_share AS share_change, r.accuracy - p.accuracy AS accuracy_change,
  coalesce(r.accuracy < 0.8 AND r.accuracy < p.accuracy, false) AS drifting
FROM r LEFT JOIN r p ON p.rule_id = r.rule_id AND p.month = r.month - INTERVAL 1 MONTH"""

INCIDENT_TRAINING_SET_SQL = """WITH i AS (SELECT DISTINCT incident_id, created_at, scenario_label, account_id, indicator_value,
    CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM incidents),
  s AS (SELECT DISTINCT ON (incident_id) incident_id, risk_score, risk_band, top_signal, day - score_date AS age
    FROM i JOIN account_risk_scores USING (account_id) WHERE score_date < day ORDER BY incident_id, score_date DESC, score_id DESC),
  g AS (SELECT incident_id, count(DISTINCT signal_id) AS n FROM i JOIN risk_signals USING (account_id)
    WHERE observed_at < created_at AND observed_at >= created_at - INTERVAL 720 HOUR GROUP BY 1),
  a AS (SELECT incident_id, count(*) AS n FROM i JOIN account_actions USING (account_id) WHERE taken_at < created_at GROUP BY 1),
  p AS (SELECT i.incident_id, count(*) AS n FROM i JOIN i o ON o.account_id = i.account_id AND o.created_at < i.created_at GROUP BY 1),
  v AS (SELECT i.incident_id, count(*) AS n FROM i JOIN i o ON o.indicator_value = i.indicator_value
    AND o.created_at < i.created_at GROUP BY 1)
SELECT incident_id, created_at, scenario_label, risk_score, risk_band, top_signal, age AS score_age_days,
  coalesce(g.n, 0) AS signals_30d, coalesce(a.n, 0) AS past_actions, coalesce(p.n, 0) AS past_incidents,
  coalesce(v.n, 0) AS past_sightings
FROM i LEFT JOIN s USING (incident_id) LEFT JOIN g USING (incident_id) LEFT JOIN a USING (incident_id)
LEFT JOIN p USING (incident_id) LEFT JOIN v USING (incident_id)"""

SOURCE_VALUE_SQL = """WITH l AS (SELECT source, indicator_value, min(first_seen) AS listed_on FROM indicators GROUP BY ALL),
  s AS (SELECT indicator_value, CAST(min(created_at) AT TIME ZONE 'UTC' AS DATE) AS sighted_on FROM incidents
    WHERE indicator_value IS NOT NULL GROUP BY 1),
  c AS (SELECT source, count(DISTINCT incident_id) AS incidents FROM l JOIN incidents USING (indicator_value) GROUP BY 1)
SELECT l.source, count(*) AS listed, count(sighted_on) AS sighted, count(*) FILTER (WHERE sighted_on IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM indicators o WHERE o.indicator_value = l.indicator_value AND o.source <> l.source)) AS sole,
  count(*) FILTER (WHERE listed_on < sighted_on) AS early, avg(sighted_on - listed_on) AS mean_lead_days,
  coalesce(any_value(c.incidents), 0) AS incidents
FROM l LEFT JOIN s USING (indicator_value) LEFT JOIN c USING (source) GROUP BY l.source"""
