"""The five lookup tools and the other keyed lookups.

Each tool takes a DataFrame of keys (one ``key`` column) and answers all of them with
one plan, instead of one statement per key. "Match on A or B" lookups are rewritten
as equi-joins on an exploded match key, because an ``OR`` join condition would plan
as a nested loop. "Keep the lowest id" is a grouped ``min`` over the exploded keys,
which aggregates map-side, so a value repeated across many rows is reduced before
any shuffle and never multiplies the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.masks import mask_pii_col, mask_score_col
from threatlens.operators.risk import latest_risk

SIBLING_LIMIT = 8


def as_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` as a one-column ``key`` DataFrame."""
    return df.select(F.col(col).alias("key")).where(F.col("key").isNotNull()).distinct()


def get_account_risk(keys: DataFrame, accounts: DataFrame, scores: DataFrame, privileged: bool = False) -> DataFrame:
    """Current risk, name and segment per key; a key without a score or account gives no row."""
    order = F.struct(F.col("score_date").isNotNull(), "score_date", "score_id")
    latest = (scores.groupBy("account_id")  # before the keys, so that a hot account is reduced where it lies
              .agg(F.max_by(F.struct("risk_score", "risk_band", "top_signal"), order).alias("now"))
              .join(keys, F.col("account_id") == keys.key, "left_semi").select("account_id", "now.*"))
    acc = accounts.select("account_id", mask_pii_col("customer_name", privileged).alias("customer_name"), "segment")
    return (latest.join(acc, "account_id", "inner")
            .select("account_id", "customer_name", "segment",
                    mask_score_col("risk_score", privileged).alias("risk_score"), "risk_band", "top_signal"))


def actions_of_accounts(keys: DataFrame, actions: DataFrame) -> DataFrame:
    """Every action on each key, in no order."""
    return (actions.join(keys, actions.account_id == keys.key, "left_semi")
            .select("account_id", "action_id", "action_type", "reason_summary", "taken_by", "taken_at",
                    "related_investigation_id"))


def get_account_actions(keys: DataFrame, actions: DataFrame) -> DataFrame:
    """Every action on each key, newest first within the key."""
    return actions_of_accounts(keys, actions).orderBy("account_id", F.col("taken_at").desc(), "action_id")


def _first_hit(keys: DataFrame, rows: DataFrame, id_col: str, match_cols: list[str]) -> DataFrame:
    """Per key, the lowest ``id_col`` among rows whose any of ``match_cols`` equals it."""
    exploded = (rows.select(id_col, F.explode(F.array_distinct(F.array(*[F.col(c) for c in match_cols])))
                            .alias("match_key"))
                .where(F.col("match_key").isNotNull()))
    best = exploded.groupBy("match_key").agg(F.min(id_col).alias("hit_id"))
    return keys.join(best, keys.key == best.match_key, "inner").select("key", "hit_id")


def campaign_siblings(indicators: DataFrame) -> DataFrame:
    """Per campaign: non-NULL value rows in total, and its first nine distinct values in
    text order with their repeat counts (capped at the list length). Removing any one
    value from nine distinct values still leaves the first eight others, so this small
    per-campaign summary answers every hit without pairing rows of a campaign."""
    vc = (indicators.where(F.col("campaign_id").isNotNull() & F.col("indicator_value").isNotNull())
          .groupBy("campaign_id", "indicator_value").agg(F.count(F.lit(1)).alias("n")))
    totals = vc.groupBy("campaign_id").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("campaign_id").orderBy("indicator_value")
    head = (vc.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SIBLING_LIMIT + 1)
            .groupBy("campaign_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("indicator_value").alias("v"),
                                                      F.least(F.col("n"), F.lit(SIBLING_LIMIT)).alias("n"))))
                 .alias("head")))
    own = vc.select("campaign_id", "indicator_value", F.col("n").alias("own_n"))
    return totals.join(head, "campaign_id"), own


def pivot_indicator(keys: DataFrame, indicators: DataFrame, campaigns: DataFrame, actors: DataFrame,
                    intel: DataFrame) -> DataFrame:
    """Per key matched on indicator value or id (lowest id wins): campaign, actor, feed
    family, and siblings from the same campaign."""
    hits = _first_hit(keys, indicators, "indicator_id", ["indicator_value", "indicator_id"])
    hit_rows = hits.join(indicators.select("indicator_id", "indicator_value", "indicator_type", "campaign_id"),
                         hits.hit_id == indicators.indicator_id, "inner")
    camp = campaigns.select("campaign_id", "campaign_name", "severity", "actor_id")
    act = actors.select("actor_id", "actor_name", "aliases")
    ii = intel.select(F.col("indicator_id").alias("_iid"), "family", "threat", "tags")
    summary, own = campaign_siblings(indicators)
    joined = (hit_rows.join(camp, "campaign_id", "left")
              .join(act, "actor_id", "left")
              .join(ii, hit_rows.indicator_id == ii._iid, "left")
              .join(summary, "campaign_id", "left")
              .join(own, ["campaign_id", "indicator_value"], "left"))
    others = F.filter(F.col("head"), lambda x: x["v"] != F.col("indicator_value"))
    expanded = F.flatten(F.transform(others, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    sibling_list = F.coalesce(F.slice(expanded, 1, SIBLING_LIMIT), F.array().cast("array<string>"))
    sibling_count = F.coalesce(F.col("total") - F.coalesce(F.col("own_n"), F.lit(0)), F.lit(0)).cast("long")
    return joined.select("key", "indicator_value", "indicator_type", "campaign_id", "campaign_name", "severity",
                         "actor_id", "actor_name", "aliases", "family", "threat", "tags",
                         sibling_count.alias("sibling_count"), sibling_list.alias("sibling_indicators"))


def blast_radius(keys: DataFrame, incidents: DataFrame, accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per (key, account): incident rows carrying the key (copies counted) and the latest
    time, with segment and current band. Grouping aggregates map-side, so a hot
    indicator is reduced per partition before the shuffle."""
    grouped = (incidents.groupBy(F.col("indicator_value").alias("key"), "account_id")
               .agg(F.count(F.lit(1)).alias("hits"), F.max("created_at").alias("last_seen"))
               .join(keys, "key", "left_semi"))
    band = latest_risk(scores).select("account_id", "risk_band")
    seg = accounts.select("account_id", "segment")
    return (grouped.join(seg, "account_id", "left").join(band, "account_id", "left")
            .select("key", "account_id", "segment", "risk_band", "hits", "last_seen"))


def enrich_indicator(keys: DataFrame, intel: DataFrame) -> DataFrame:
    """Exactly one row per key: ``ok`` with the verdict of the lowest-id intel row whose
    value, md5 or sha256 equals the key, else ``no_results`` with NULLs."""
    hits = _first_hit(keys, intel, "indicator_id", ["indicator_value", "payload_md5", "payload_sha256"])
    verdict = intel.select(F.col("indicator_id").alias("hit_id"), "threat", "url_status", "tags", "family")
    found = hits.join(verdict, "hit_id", "inner")
    return (keys.join(found, "key", "left")
            .select(F.col("key").alias("indicator"),
                    F.when(F.col("hit_id").isNotNull(), F.lit("ok")).otherwise(F.lit("no_results"))
                    .alias("query_status"),
                    "threat", "url_status", "tags", "family"))


def indicator_verdict(keys: DataFrame, intel: DataFrame) -> DataFrame:
    """Verdict details per key matched on the intel value only (lowest id); misses give no row."""
    hits = _first_hit(keys, intel, "indicator_id", ["indicator_value"])
    rows = intel.select(F.col("indicator_id").alias("hit_id"), "family", "threat", "tags", "url_status",
                        "urlhaus_type", "host", "urlhaus_reference")
    return (hits.join(rows, "hit_id", "inner")
            .select(F.col("key").alias("indicator"), "family", "threat", "tags", "url_status", "urlhaus_type",
                    "host", "urlhaus_reference"))


def incidents_in_feed(incidents: DataFrame, intel: DataFrame) -> DataFrame:
    """Incident rows (copies kept) whose indicator value is in the feed's verdict table."""
    return (incidents.join(intel.select("indicator_value"), "indicator_value", "left_semi")
            .select("incident_id", "created_at", "indicator_value", "indicator_type", "account_id", "status"))


def lookup_incidents(keys: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per key: found with the incident's fields (never its hidden label), or not found."""
    fields = ["created_at", "narrative", "indicator_value", "indicator_type", "account_id", "status"]
    one = incidents.select("incident_id", *fields).distinct()
    return (keys.join(one, keys.key == one.incident_id, "left")
            .select(F.col("key").alias("incident_id"), F.col("incident_id").isNotNull().alias("found"),
                    *fields))


def account_signals(keys: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals of the keyed accounts, repeated deliveries once, newest first."""
    return (signals.select("account_id", "signal_id", "signal_type", "signal_value", "weight", "observed_at")
            .distinct().join(keys, F.col("account_id") == keys.key, "left_semi")
            .orderBy("account_id", F.col("observed_at").desc(), "signal_id"))


def actions_for_label(explanations: DataFrame, labels: DataFrame) -> DataFrame:
    """Actions whose masked account label is one of ``labels.key``, newest first."""
    return (explanations.join(labels, explanations.account_label == labels.key, "left_semi")
            .orderBy(F.col("taken_at").desc(), "action_id"))
