"""Named reports over a folder of base tables: risk, governance, analytics and lookups.

Each function takes a session and the folder holding the tables (one Parquet folder
per table) and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over views named like the tables, so tests can compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.masks import mask_accounts, mask_scores
from threatlens.operators import analytics, governance, lookups, risk, tools
from threatlens.session import run_folder
from threatlens.sources.tables import Tables, read_table

# Caller and parameters of the reports.
PRIVILEGED = True
UNPRIVILEGED = False
SECTOR = "Technology"
LABEL_SEGMENT = "Enterprise"

LATEST_CTE = (
    "latest AS (SELECT account_id, score_id, score_date, risk_score, risk_band, model_version, top_signal "
    "FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY score_date DESC NULLS LAST, "
    "score_id DESC) AS rn FROM account_risk_scores) WHERE rn = 1)")
INCIDENT_VALUE_KEYS = ("keys AS (SELECT DISTINCT indicator_value AS key FROM incidents "
                       "WHERE indicator_value IS NOT NULL)")
INCIDENT_ACCOUNT_KEYS = "keys AS (SELECT DISTINCT account_id AS key FROM incidents WHERE account_id IS NOT NULL)"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- risk

LATEST_RISK_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def latest_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score per account: the newest row of its score history."""
    return risk.latest_risk(_tables(spark, tables_dir).account_risk_scores)


TOP_RISK_ACCOUNTS_SQL = f"""WITH {LATEST_CTE}
SELECT l.account_id, a.customer_name, a.segment, l.risk_score, l.risk_band, l.top_signal
FROM latest l JOIN accounts a ON a.account_id = l.account_id
WHERE l.risk_score IS NOT NULL ORDER BY l.risk_score DESC, l.account_id ASC LIMIT 10"""


def top_risk_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest current scores, seen by a privileged caller."""
    t = _tables(spark, tables_dir)
    return risk.top_risk_accounts(t.accounts, t.account_risk_scores, k=10, privileged=PRIVILEGED)


ACCOUNTS_BY_BAND_SQL = f"""WITH {LATEST_CTE}
SELECT l.account_id, '***REDACTED***' AS customer_name, a.segment, CAST(NULL AS INTEGER) AS risk_score, l.risk_band
FROM latest l JOIN accounts a ON a.account_id = l.account_id
ORDER BY l.risk_band DESC NULLS LAST, l.account_id ASC LIMIT 10"""


def accounts_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten accounts by current band as text, as an unprivileged caller sees them."""
    t = _tables(spark, tables_dir)
    return risk.accounts_by_band(t.accounts, t.account_risk_scores, k=10, privileged=UNPRIVILEGED)


MASKED_ACCOUNTS_SQL = """SELECT account_id, '***REDACTED***' AS customer_name, '***REDACTED***' AS email, segment,
plan_tier, region, country, signup_date, status FROM accounts"""


def masked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with name and e-mail redacted for an unprivileged caller."""
    return mask_accounts(_tables(spark, tables_dir).accounts, UNPRIVILEGED)


MASKED_RISK_SCORES_SQL = """SELECT score_id, account_id, score_date, CAST(NULL AS INTEGER) AS risk_score, risk_band,
model_version, top_signal FROM account_risk_scores"""


def masked_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score history with the numeric score hidden and the band visible."""
    return mask_scores(_tables(spark, tables_dir).account_risk_scores, UNPRIVILEGED)


SCORE_BANDS_SQL = """SELECT score_id, account_id, risk_score, band, band = risk_band AS band_matches FROM (
  SELECT *, CASE WHEN risk_score IS NULL THEN NULL
    WHEN greatest(0, least(100, risk_score)) >= 90 THEN 'critical'
    WHEN greatest(0, least(100, risk_score)) >= 70 THEN 'high'
    WHEN greatest(0, least(100, risk_score)) >= 40 THEN 'medium' ELSE 'low' END AS band
  FROM account_risk_scores)"""


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band recomputed from each clamped score and compared with the stored band."""
    return risk.score_bands(_tables(spark, tables_dir).account_risk_scores)


RISK_TREND_BY_MONTH_SQL = """WITH d AS (SELECT DISTINCT ON (score_id) score_id, account_id, score_date, risk_score
  FROM account_risk_scores WHERE score_date IS NOT NULL)
SELECT CAST(date_trunc('month', score_date) AS DATE) AS score_month, count(*) AS n_scores,
  avg(risk_score) AS avg_score, count(DISTINCT account_id) AS n_accounts FROM d GROUP BY 1"""


def risk_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per calendar month: count, mean and distinct accounts."""
    return risk.risk_trend_by_month(_tables(spark, tables_dir).account_risk_scores)


RISK_BAND_CHANGES_SQL = """WITH d AS (SELECT DISTINCT ON (score_id) account_id, score_id, score_date, risk_band
  FROM account_risk_scores WHERE risk_band IS NOT NULL),
l AS (SELECT *, lag(risk_band) OVER (PARTITION BY account_id ORDER BY score_date ASC NULLS FIRST, score_id)
  AS from_band FROM d)
SELECT account_id, score_id, score_date, from_band, risk_band AS to_band FROM l
WHERE from_band IS NOT NULL AND from_band <> risk_band"""


def risk_band_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an account's band along its history."""
    return risk.risk_band_changes(_tables(spark, tables_dir).account_risk_scores)


ACCOUNT_SIGNAL_SUMMARY_SQL = """WITH d AS (SELECT DISTINCT ON (signal_id) * FROM risk_signals),
t AS (SELECT account_id, signal_type, count(*) AS n, sum(signal_value * weight) AS ws, max(observed_at) AS last
  FROM d GROUP BY account_id, signal_type),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ws DESC NULLS LAST, signal_type) AS rn FROM t)
SELECT account_id, sum(n) AS n_signals, sum(ws) AS weighted_sum,
  max(CASE WHEN rn = 1 AND ws IS NOT NULL THEN signal_type END) AS top_type, max(last) AS last_observed
FROM r GROUP BY account_id"""


def account_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: signal totals and the dominant signal type."""
    return risk.account_signal_summary(_tables(spark, tables_dir).risk_signals)


ACCOUNT_PROFILE_SQL = f"""WITH {LATEST_CTE}
SELECT a.account_id, a.segment, a.plan_tier, a.region, a.status, l.risk_score, l.risk_band, l.score_date
FROM accounts a LEFT JOIN latest l ON l.account_id = a.account_id"""


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its latest score; unscored accounts keep NULL risk."""
    t = _tables(spark, tables_dir)
    return risk.account_profile(t.accounts, t.account_risk_scores, privileged=PRIVILEGED)


# ---------------------------------------------------------------- governance

def governed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audience tier, the tables it may query, their visible row counts and masked columns."""
    return governance.governed_tables(spark, lambda s, name: read_table(s, tables_dir, name),
                                      ["open", "privileged"], privileged=UNPRIVILEGED)


GOVERNED_TABLES_SQL = """
SELECT 'open' AS tier, 'threat_summary' AS table_name,
  (SELECT count(*) FROM campaigns c JOIN threat_actors a ON a.actor_id = c.actor_id) AS row_count,
  CAST([] AS VARCHAR[]) AS masked_columns
UNION ALL SELECT 'open', 'investigation_summaries', (SELECT count(*) FROM investigations), CAST([] AS VARCHAR[])
UNION ALL SELECT 'open', 'account_action_explanations', (SELECT count(*) FROM account_actions), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'threat_actors', (SELECT count(*) FROM threat_actors), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'campaigns', (SELECT count(*) FROM campaigns), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'indicators', (SELECT count(*) FROM indicators), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'accounts', (SELECT count(*) FROM accounts), ['customer_name', 'email']
UNION ALL SELECT 'privileged', 'risk_signals', (SELECT count(*) FROM risk_signals), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'account_risk_scores', (SELECT count(*) FROM account_risk_scores), ['risk_score']
UNION ALL SELECT 'privileged', 'investigations', (SELECT count(*) FROM investigations), CAST([] AS VARCHAR[])
UNION ALL SELECT 'privileged', 'account_actions', (SELECT count(*) FROM account_actions), CAST([] AS VARCHAR[])
"""


CLASSIFY_COLUMNS_SQL = """SELECT * FROM (VALUES
  ('accounts', 'customer_name', 'confidential', TRUE), ('accounts', 'email', 'confidential', TRUE),
  ('account_risk_scores', 'risk_score', 'internal', TRUE), ('risk_signals', 'signal_value', 'internal', FALSE),
  ('indicators', 'source', 'internal', FALSE), ('investigations', 'detailed_notes', 'restricted', FALSE),
  ('investigations', 'source_methods', 'restricted', FALSE)) AS t(table_name, column_name, classification, masked)"""


def classify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification tags of the sensitive columns, as written with the tables and read back."""
    out = run_folder(spark, "classified")
    read_back = {}
    for name in ["accounts", "account_risk_scores", "risk_signals", "indicators", "investigations"]:
        path = f"{out}/{name}"
        governance.tag_columns(read_table(spark, tables_dir, name), name).write.mode("overwrite").parquet(path)
        read_back[name] = spark.read.parquet(path)
    rows = governance.classify_columns(read_back)
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, classification STRING, "
                                       "masked BOOLEAN")


# ---------------------------------------------------------------- safe views and curated queries

THREAT_SUMMARY_SQL = """SELECT c.campaign_id, c.campaign_name, a.actor_name, a.motivation, c.target_sector,
  c.severity, c.status, c.start_date, c.end_date, CAST(len(string_split(c.mitre_ttps, ';')) AS INTEGER)
  AS technique_count FROM campaigns c JOIN threat_actors a ON a.actor_id = c.actor_id"""


def threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with their actor's name and motivation and the number of techniques."""
    t = _tables(spark, tables_dir)
    return analytics.threat_summary(t.campaigns, t.threat_actors)


INVESTIGATION_SUMMARIES_SQL = """SELECT investigation_id, title, status, severity, summary, opened_at, closed_at
FROM investigations"""


def investigation_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigations without analyst, account, notes or methods."""
    return analytics.investigation_summaries(_tables(spark, tables_dir).investigations)


ACCOUNT_ACTION_EXPLANATIONS_SQL = f"""WITH {LATEST_CTE}
SELECT x.action_id, 'Customer-' || substr(x.account_id, 5) AS account_label, x.action_type, x.reason_summary,
  x.taken_at, l.risk_band FROM account_actions x LEFT JOIN latest l ON l.account_id = x.account_id"""


def account_action_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions with a masked account label and the account's current band."""
    t = _tables(spark, tables_dir)
    return analytics.account_action_explanations(t.account_actions, t.account_risk_scores)


ACTIVE_SEVERE_CAMPAIGNS_SQL = f"""WITH ts AS ({THREAT_SUMMARY_SQL})
SELECT campaign_id, campaign_name, actor_name, target_sector, severity, technique_count FROM ts
WHERE status = 'active' AND severity IN ('high', 'critical') ORDER BY severity DESC, campaign_id"""


def active_severe_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active high or critical campaigns from the threat summary."""
    t = _tables(spark, tables_dir)
    return analytics.active_severe_campaigns(analytics.threat_summary(t.campaigns, t.threat_actors))


ACTIVE_ACTORS_SQL = "SELECT * FROM threat_actors WHERE is_active"


def active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat actors currently marked active."""
    return analytics.active_actors(_tables(spark, tables_dir).threat_actors)


ACTIONS_FOR_LABEL_SQL = f"""WITH ex AS ({ACCOUNT_ACTION_EXPLANATIONS_SQL})
SELECT * FROM ex WHERE account_label IN (SELECT 'Customer-' || substr(account_id, 5) FROM accounts
  WHERE segment = '{LABEL_SEGMENT}') ORDER BY taken_at DESC, action_id"""


def actions_for_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions on accounts known only by their masked label (labels of one segment)."""
    t = _tables(spark, tables_dir)
    labels = (t.accounts.where(F.col("segment") == LABEL_SEGMENT)
              .select(analytics.account_label().alias("key")).distinct())
    ex = analytics.account_action_explanations(t.account_actions, t.account_risk_scores)
    return lookups.actions_for_label(ex, labels)


ACTORS_TARGETING_SECTOR_SQL = f"""SELECT DISTINCT a.actor_name, a.sophistication, a.motivation, c.campaign_name,
  c.severity FROM campaigns c JOIN threat_actors a ON a.actor_id = c.actor_id
WHERE a.is_active AND c.target_sector = '{SECTOR}'"""


def actors_targeting_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active actors and their campaigns against one sector."""
    t = _tables(spark, tables_dir)
    return analytics.actors_targeting_sector(t.campaigns, t.threat_actors, SECTOR)


INDICATOR_LINEAGE_SQL = """SELECT i.indicator_id, i.indicator_type, i.indicator_value, i.campaign_id,
  c.campaign_name, c.severity, c.actor_id, a.actor_name FROM indicators i
LEFT JOIN campaigns c ON c.campaign_id = i.campaign_id LEFT JOIN threat_actors a ON a.actor_id = c.actor_id"""


def indicator_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators denormalized to their campaign and actor."""
    t = _tables(spark, tables_dir)
    return analytics.indicator_lineage(t.indicators, t.campaigns, t.threat_actors)


ACTION_TYPE_COUNTS_SQL = """SELECT action_type, count(*) AS n FROM account_actions GROUP BY action_type
ORDER BY n DESC, action_type"""


def action_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per type, most common first."""
    return analytics.action_type_counts(_tables(spark, tables_dir).account_actions)


SEVERE_ACTIVE_CAMPAIGNS_SQL = """SELECT target_sector,
  sum(CASE WHEN status = 'active' AND severity IN ('high', 'critical') THEN 1 ELSE 0 END) AS severe_active,
  count(*) AS total FROM campaigns GROUP BY target_sector"""


def severe_active_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active high or critical campaigns per target sector, zeros included."""
    return analytics.severe_active_campaigns(_tables(spark, tables_dir).campaigns)


RECENT_INVESTIGATIONS_SQL = f"""{INVESTIGATION_SUMMARIES_SQL} ORDER BY opened_at DESC, investigation_id DESC
LIMIT 20"""


def recent_investigations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most recently opened investigations."""
    return analytics.recent_investigations(
        analytics.investigation_summaries(_tables(spark, tables_dir).investigations), k=20)


CAMPAIGN_EXPOSURE_SQL = """WITH v AS (SELECT DISTINCT campaign_id, indicator_value FROM indicators
  WHERE campaign_id IS NOT NULL),
e AS (SELECT v.campaign_id, i.incident_id, i.account_id, i.created_at FROM v
  JOIN incidents i ON i.indicator_value = v.indicator_value)
SELECT c.campaign_id, c.campaign_name, c.severity, count(DISTINCT e.incident_id) AS n_incidents,
  count(DISTINCT e.account_id) AS n_accounts, max(e.created_at) AS last_seen
FROM campaigns c LEFT JOIN e ON e.campaign_id = c.campaign_id GROUP BY c.campaign_id, c.campaign_name, c.severity"""


def campaign_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: incidents and accounts carrying one of its indicator values."""
    t = _tables(spark, tables_dir)
    return analytics.campaign_exposure(t.campaigns, t.indicators, t.incidents)


SHARED_INFRASTRUCTURE_CAMPAIGNS_SQL = """WITH d AS (SELECT DISTINCT campaign_id, indicator_value FROM indicators
  WHERE campaign_id IS NOT NULL AND indicator_value IS NOT NULL)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared
FROM d a JOIN d b ON a.indicator_value = b.indicator_value AND a.campaign_id < b.campaign_id GROUP BY 1, 2"""


def shared_infrastructure_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of campaigns sharing indicator values."""
    return analytics.shared_infrastructure_campaigns(_tables(spark, tables_dir).indicators)


INDICATOR_SIGHTINGS_SQL = """WITH k AS (SELECT indicator_value, count(DISTINCT campaign_id) AS n_campaigns
  FROM indicators GROUP BY indicator_value)
SELECT k.indicator_value, count(DISTINCT i.incident_id) AS n_incidents, count(DISTINCT i.account_id) AS n_accounts,
  min(i.created_at) AS first_seen, max(i.created_at) AS last_seen, k.n_campaigns
FROM k JOIN incidents i ON i.indicator_value = k.indicator_value GROUP BY k.indicator_value, k.n_campaigns"""


def indicator_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known indicator value: incidents, accounts and first and last sighting."""
    t = _tables(spark, tables_dir)
    return analytics.indicator_sightings(t.indicators, t.incidents)


DEDUPE_INCIDENTS_SQL = """SELECT incident_id, any_value(created_at) AS created_at,
  any_value(indicator_value) AS indicator_value, any_value(account_id) AS account_id, any_value(status) AS status,
  count(*) AS copies FROM incidents GROUP BY incident_id"""


def dedupe_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident queue with repeated deliveries collapsed; written as a table."""
    deduped = analytics.dedupe_incidents(_tables(spark, tables_dir).incidents)
    path = f"{run_folder(spark, 'incidents_deduped')}/incidents"
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("incident_id", "created_at", "indicator_value", "account_id", "status",
                                           "copies")


ANALYST_WORKLOAD_SQL = """SELECT analyst, count(*) AS n_total, count(*) FILTER (WHERE closed_at IS NULL) AS n_open,
  avg(epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 AS mean_hours_to_close,
  count(*) FILTER (WHERE severity IN ('high', 'critical')) AS n_severe FROM investigations GROUP BY analyst"""


def analyst_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analyst: open and closed investigations and mean hours to close."""
    return analytics.analyst_workload(_tables(spark, tables_dir).investigations)


# ---------------------------------------------------------------- lookup tools over incident keys

GET_ACCOUNT_RISK_SQL = f"""WITH {INCIDENT_ACCOUNT_KEYS}, {LATEST_CTE}
SELECT l.account_id, '***REDACTED***' AS customer_name, a.segment, CAST(NULL AS INTEGER) AS risk_score,
  l.risk_band, l.top_signal FROM latest l JOIN accounts a ON a.account_id = l.account_id
WHERE l.account_id IN (SELECT key FROM keys)"""


def get_account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk tool over every account of the incident queue, unprivileged caller."""
    t = _tables(spark, tables_dir)
    return lookups.get_account_risk(lookups.as_keys(t.incidents, "account_id"), t.accounts, t.account_risk_scores,
                                    privileged=UNPRIVILEGED)


GET_ACCOUNT_ACTIONS_SQL = f"""WITH {INCIDENT_ACCOUNT_KEYS}
SELECT account_id, action_id, action_type, reason_summary, taken_by, taken_at, related_investigation_id
FROM account_actions WHERE account_id IN (SELECT key FROM keys)"""


def get_account_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions tool over every account of the incident queue."""
    t = _tables(spark, tables_dir)
    return lookups.get_account_actions(lookups.as_keys(t.incidents, "account_id"), t.account_actions)


PIVOT_INDICATOR_SQL = f"""WITH {INCIDENT_VALUE_KEYS},
hit AS (SELECT k.key, min(i.indicator_id) AS hit_id FROM keys k
  JOIN indicators i ON i.indicator_value = k.key OR i.indicator_id = k.key GROUP BY k.key),
h AS (SELECT hit.key, i.indicator_id, i.indicator_value, i.indicator_type, i.campaign_id FROM hit
  JOIN indicators i ON i.indicator_id = hit.hit_id)
SELECT h.key, h.indicator_value, h.indicator_type, h.campaign_id, c.campaign_name, c.severity, c.actor_id,
  a.actor_name, a.aliases, ii.family, ii.threat, ii.tags,
  (SELECT count(*) FROM indicators s WHERE s.campaign_id = h.campaign_id
     AND s.indicator_value <> h.indicator_value) AS sibling_count,
  coalesce((SELECT list(s.indicator_value ORDER BY s.indicator_value)[1:8] FROM indicators s
     WHERE s.campaign_id = h.campaign_id AND s.indicator_value <> h.indicator_value), CAST([] AS VARCHAR[]))
     AS sibling_indicators
FROM h LEFT JOIN campaigns c ON c.campaign_id = h.campaign_id LEFT JOIN threat_actors a ON a.actor_id = c.actor_id
LEFT JOIN indicator_intel ii ON ii.indicator_id = h.indicator_id"""


def pivot_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot tool over every indicator value of the incident queue."""
    t = _tables(spark, tables_dir)
    return lookups.pivot_indicator(lookups.as_keys(t.incidents, "indicator_value"), t.indicators, t.campaigns,
                                   t.threat_actors, t.indicator_intel)


BLAST_RADIUS_SQL = f"""WITH {INCIDENT_VALUE_KEYS}, {LATEST_CTE}
SELECT i.indicator_value AS key, i.account_id, a.segment, l.risk_band, count(*) AS hits,
  max(i.created_at) AS last_seen FROM incidents i JOIN keys k ON k.key = i.indicator_value
LEFT JOIN accounts a ON a.account_id = i.account_id LEFT JOIN latest l ON l.account_id = i.account_id
GROUP BY i.indicator_value, i.account_id, a.segment, l.risk_band"""


def blast_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blast-radius tool over every indicator value of the incident queue."""
    t = _tables(spark, tables_dir)
    return lookups.blast_radius(lookups.as_keys(t.incidents, "indicator_value"), t.incidents, t.accounts,
                                t.account_risk_scores)


ENRICH_INDICATOR_SQL = f"""WITH {INCIDENT_VALUE_KEYS},
hit AS (SELECT k.key, min(ii.indicator_id) AS hit_id FROM keys k JOIN indicator_intel ii
  ON ii.indicator_value = k.key OR ii.payload_md5 = k.key OR ii.payload_sha256 = k.key GROUP BY k.key)
SELECT k.key AS indicator, CASE WHEN hit.hit_id IS NOT NULL THEN 'ok' ELSE 'no_results' END AS query_status,
  ii.threat, ii.url_status, ii.tags, ii.family FROM keys k LEFT JOIN hit ON hit.key = k.key
LEFT JOIN indicator_intel ii ON ii.indicator_id = hit.hit_id"""


def enrich_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment tool over every indicator value of the incident queue."""
    t = _tables(spark, tables_dir)
    return lookups.enrich_indicator(lookups.as_keys(t.incidents, "indicator_value"), t.indicator_intel)


INDICATOR_VERDICT_SQL = f"""WITH {INCIDENT_VALUE_KEYS},
hit AS (SELECT k.key, min(ii.indicator_id) AS hit_id FROM keys k JOIN indicator_intel ii
  ON ii.indicator_value = k.key GROUP BY k.key)
SELECT hit.key AS indicator, ii.family, ii.threat, ii.tags, ii.url_status, ii.urlhaus_type, ii.host,
  ii.urlhaus_reference FROM hit JOIN indicator_intel ii ON ii.indicator_id = hit.hit_id"""


def indicator_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed verdicts for the incident queue's indicator values, matched on value only."""
    t = _tables(spark, tables_dir)
    return lookups.indicator_verdict(lookups.as_keys(t.incidents, "indicator_value"), t.indicator_intel)


INCIDENTS_IN_FEED_SQL = """SELECT incident_id, created_at, indicator_value, indicator_type, account_id, status
FROM incidents WHERE indicator_value IN (SELECT indicator_value FROM indicator_intel)"""


def incidents_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose indicator value is in the feed's verdict table."""
    t = _tables(spark, tables_dir)
    return lookups.incidents_in_feed(t.incidents, t.indicator_intel)


LOOKUP_INCIDENTS_SQL = """WITH keys AS (SELECT incident_id AS key FROM incidents UNION SELECT action_id FROM account_actions),
one AS (SELECT DISTINCT ON (incident_id) * FROM incidents)
SELECT k.key AS incident_id, o.incident_id IS NOT NULL AS found, o.created_at, o.narrative, o.indicator_value,
  o.indicator_type, o.account_id, o.status FROM keys k LEFT JOIN one o ON o.incident_id = k.key"""


def lookup_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents by id (queue ids plus action ids that miss), with a found flag."""
    t = _tables(spark, tables_dir)
    keys = lookups.as_keys(t.incidents, "incident_id").unionByName(lookups.as_keys(t.account_actions, "action_id"))
    return lookups.lookup_incidents(keys.distinct(), t.incidents)


ACCOUNT_SIGNALS_SQL = f"""WITH {INCIDENT_ACCOUNT_KEYS}
SELECT DISTINCT ON (signal_id) account_id, signal_id, signal_type, signal_value, weight, observed_at
FROM risk_signals WHERE account_id IN (SELECT key FROM keys)"""


def account_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of every account of the incident queue, newest first."""
    t = _tables(spark, tables_dir)
    return lookups.account_signals(lookups.as_keys(t.incidents, "account_id"), t.risk_signals)


CALL_TOOL_SQL = BLAST_RADIUS_SQL


def tool_tables(spark: SparkSession, tables_dir: str, privileged: bool) -> tools.ToolTables:
    t = _tables(spark, tables_dir)
    return tools.ToolTables(accounts=mask_accounts(t.accounts, privileged),
                            scores=mask_scores(t.account_risk_scores, privileged),
                            actions=t.account_actions, indicators=t.indicators, campaigns=t.campaigns,
                            actors=t.threat_actors, intel=t.indicator_intel, incidents=t.incidents,
                            privileged=privileged)


def call_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blast-radius tool called by name over every indicator value of the queue. The result's
    session also has the tools as SQL functions, over views of the masked tables; it is a new
    one, so that no view of the caller is replaced."""
    session = spark.newSession()
    held = tool_tables(session, tables_dir, UNPRIVILEGED)
    views = {"accounts": held.accounts, "account_risk_scores": held.scores, "account_actions": held.actions,
             "indicators": held.indicators, "campaigns": held.campaigns, "threat_actors": held.actors,
             "indicator_intel": held.intel, "incidents": held.incidents}
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    tools.register_tools(session, UNPRIVILEGED)
    return tools.call_tool("blast_radius", lookups.as_keys(held.incidents, "indicator_value"), held)
