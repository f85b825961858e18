"""The lookup tools by name, as DataFrame calls and as SQL table functions.

``call_tool`` answers a whole DataFrame of keys with one plan. ``register_tools``
creates temporary SQL table functions of one string over the caller's (masked)
temporary views, so SQL users can call them with bound parameters; keys are never
spliced into query text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.masks import register_masks
from threatlens.operators import lookups
from threatlens.operators.risk import latest_risk
from threatlens.sources.sinks import save_table
from threatlens.vocab import REDACTED, TOOLS


@dataclass
class ToolTables:
    """The base tables the tools read, already masked for the caller where needed."""
    accounts: DataFrame
    scores: DataFrame
    actions: DataFrame
    indicators: DataFrame
    campaigns: DataFrame
    actors: DataFrame
    intel: DataFrame
    incidents: DataFrame
    privileged: bool = False


def with_current_scores(t: ToolTables, target: str) -> ToolTables:
    """The same tools over a table of each account's newest score, written under ``target``. Tools
    read no older ones, so a job of many runs need not go through the history in each."""
    return replace(t, scores=t.scores.sparkSession.read.parquet(save_table(latest_risk(t.scores), target, "current_scores")))


def call_tool(name: str, keys: DataFrame, t: ToolTables) -> DataFrame:
    """Run tool ``name`` for every key; each output row carries the ``key`` it answers.

    An unknown tool name is a ``ValueError``, never an empty result.
    """
    if name not in TOOLS:
        raise ValueError(f"unknown tool {name!r}; expected one of {', '.join(TOOLS)}")
    keys = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    if name == "get_account_risk":
        out = lookups.get_account_risk(keys, t.accounts, t.scores, t.privileged)
        return out.select(F.col("account_id").alias("key"), *out.columns)
    if name == "get_account_actions":
        out = lookups.actions_of_accounts(keys, t.actions)
        return out.select(F.col("account_id").alias("key"), *out.columns)
    if name == "pivot_indicator":
        return lookups.pivot_indicator(keys, t.indicators, t.campaigns, t.actors, t.intel)
    if name == "blast_radius":
        return lookups.blast_radius(keys, t.incidents, t.accounts, t.scores)
    out = lookups.enrich_indicator(keys, t.intel)
    return out.select(F.col("indicator").alias("key"), *out.columns)


# SQL bodies of the table functions over temporary views with the base-table names.
# The latest score per account breaks date ties by the highest score id.
_LATEST = ("(SELECT account_id, risk_score, risk_band, top_signal, row_number() OVER (PARTITION BY account_id "
           "ORDER BY score_date DESC NULLS LAST, score_id DESC) AS rn FROM account_risk_scores)")

TOOL_FUNCTION_SQL = {
    "get_account_risk": (
        "acct STRING",
        "account_id STRING, customer_name STRING, segment STRING, risk_score INT, risk_band STRING, "
        "top_signal STRING",
        "SELECT a.account_id, mask_pii(a.customer_name), a.segment, mask_score(l.risk_score), l.risk_band, "
        f"l.top_signal FROM {_LATEST} l JOIN accounts a ON a.account_id = l.account_id "
        "WHERE l.rn = 1 AND a.account_id = acct"),
    "get_account_actions": (
        "acct STRING",
        "account_id STRING, action_id STRING, action_type STRING, reason_summary STRING, taken_by STRING, "
        "taken_at TIMESTAMP, related_investigation_id STRING",
        "SELECT account_id, action_id, action_type, reason_summary, taken_by, taken_at, related_investigation_id "
        "FROM account_actions WHERE account_id = acct"),
    "blast_radius": (
        "ind STRING",
        "account_id STRING, segment STRING, risk_band STRING, hits BIGINT, last_seen TIMESTAMP",
        "WITH seen AS (SELECT account_id, count(*) AS hits, max(created_at) AS last_seen FROM incidents "
        "WHERE indicator_value = ind GROUP BY account_id), bands AS (SELECT account_id, max_by(risk_band, "
        "struct(score_date IS NOT NULL, score_date, score_id)) AS band FROM account_risk_scores GROUP BY account_id) "
        "SELECT account_id, segment, band, hits, last_seen FROM seen LEFT JOIN accounts USING (account_id) "
        "LEFT JOIN bands USING (account_id)"),
    "enrich_indicator": (
        "ind STRING",
        "indicator STRING, query_status STRING, threat STRING, url_status STRING, tags STRING, family STRING",
        "SELECT ind, if(n = 0, 'no_results', 'ok'), best.threat, best.url_status, best.tags, best.family FROM "
        "(SELECT count(*) AS n, min_by(struct(threat, url_status, tags, family), indicator_id) AS best "
        "FROM indicator_intel WHERE ind IN (indicator_value, payload_md5, payload_sha256))"),
    "pivot_indicator": (
        "ind STRING",
        "indicator_value STRING, indicator_type STRING, campaign_id STRING, campaign_name STRING, "
        "severity STRING, actor_id STRING, actor_name STRING, aliases STRING, family STRING, threat STRING, "
        "tags STRING, sibling_count BIGINT, sibling_indicators ARRAY<STRING>",
        "WITH chosen AS (SELECT min_by(struct(indicator_id, indicator_value, indicator_type, campaign_id), "
        "indicator_id) AS i FROM indicators WHERE ind IN (indicator_value, indicator_id) HAVING count(*) > 0), "
        "others AS (SELECT campaign_id, count(*) AS n, slice(array_sort(collect_list(indicator_value)), 1, 8) AS few "
        "FROM indicators JOIN chosen ON campaign_id = i.campaign_id WHERE indicator_value <> i.indicator_value "
        "GROUP BY campaign_id) "
        "SELECT i.indicator_value, i.indicator_type, i.campaign_id, campaign_name, severity, campaigns.actor_id, "
        "actor_name, aliases, family, threat, tags, coalesce(n, 0), coalesce(few, array()) FROM chosen "
        "LEFT JOIN others ON others.campaign_id = i.campaign_id "
        "LEFT JOIN campaigns ON campaigns.campaign_id = i.campaign_id "
        "LEFT JOIN threat_actors ON threat_actors.actor_id = campaigns.actor_id "
        "LEFT JOIN indicator_intel ON indicator_intel.indicator_id = i.indicator_id"),
}


def register_tools(spark: SparkSession, privileged: bool) -> list[str]:
    """Create the five tools and the two masks as temporary SQL functions in ``spark``.

    The session must already hold temporary views named like the base tables.
    Returns the function names. Call them with bound parameters, for example
    ``spark.sql("SELECT * FROM blast_radius(:ind)", args={"ind": value})``.
    """
    register_masks(spark, privileged)
    for name, (params, returns, body) in TOOL_FUNCTION_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) RETURN {body}")
    return list(TOOL_FUNCTION_SQL)


def call_tool_sql(spark: SparkSession, name: str, key: str) -> DataFrame:
    """One key through the registered SQL function, with the key bound as a parameter."""
    if name not in TOOL_FUNCTION_SQL:
        raise ValueError(f"unknown tool {name!r}; expected one of {', '.join(TOOLS)}")
    return spark.sql(f"SELECT * FROM {name}(:key)", args={"key": key})


__all__ = ["ToolTables", "call_tool", "register_tools", "call_tool_sql", "REDACTED"]
