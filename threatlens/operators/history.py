"""What happened over time: account histories, effects of actions, bursts of alerts, and what
was known before each incident.

One account or indicator can hold a large share of all rows. Its rows are therefore reduced
to one per day or per stretch of time before a window orders them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.expressions import DAY_SECONDS, utc_day
from threatlens.sources.tables import Tables


def account_timeline(t: Tables) -> DataFrame:
    """Every score, signal, action, investigation and incident of an account, once each, with
    the account's segment, region and status (NULL for an account that is not listed)."""
    midnight = F.timestamp_seconds(F.unix_date("score_date").cast("long") * DAY_SECONDS)
    sources = [("score", t.account_risk_scores, "account_id", midnight, "score_id", "risk_band"),
               ("signal", t.risk_signals, "account_id", F.col("observed_at"), "signal_id", "signal_type"),
               ("action", t.account_actions, "account_id", F.col("taken_at"), "action_id", "action_type"),
               ("investigation", t.investigations, "related_account_id", F.col("opened_at"), "investigation_id", "title"),
               ("incident", t.incidents, "account_id", F.col("created_at"), "incident_id", "indicator_value")]
    events = None
    for kind, table, account, time, event_id, detail in sources:
        part = (table.where(F.col(account).isNotNull())
                .select(F.col(account).alias("account_id"), time.alias("event_time"), F.lit(kind).alias("event_type"),
                        F.col(event_id).alias("event_id"), F.col(detail).alias("detail")).distinct())
        events = part if events is None else events.unionByName(part)
    details = t.accounts.select("account_id", "segment", "region", F.col("status").alias("account_status")).distinct()
    return events.join(details, "account_id", "left").select(*events.columns, "segment", "region", "account_status")


def action_effect(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per action type, the account's last score before the day of each action compared with
    its first score after that day. Actions without both count, but are not measured."""
    daily_scores = (scores.where("account_id is not null and score_date is not null and risk_score is not null")
                    .groupBy("account_id", F.col("score_date").alias("day"))
                    .agg(F.max_by("risk_score", "score_id").alias("score"))
                    .withColumns({"action_type": F.lit(None).cast("string"), "n": F.lit(0).cast("long")}))
    daily_actions = (actions.groupBy("account_id", utc_day(F.col("taken_at")).alias("day"), "action_type")
                     .agg(F.count("*").alias("n")).withColumn("score", F.lit(None).cast("int")))
    # Ranges of days leave out the scores of the action's own day.
    number = F.unix_date("day")
    earlier = Window.partitionBy("account_id").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("account_id").orderBy(-number).rangeBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("day").isNotNull(), F.col("after") - F.col("before"))
    measured = (daily_scores.unionByName(daily_actions)
                .withColumn("before", F.last("score", ignorenulls=True).over(earlier))
                .withColumn("after", F.last("score", ignorenulls=True).over(later))
                .where("n > 0").select("action_type", "n", change.alias("change")))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return (measured.groupBy("action_type")
            .agg(F.sum("n").alias("actions"), total(F.col("change").isNotNull()).alias("measured"),
                 total(F.col("change") < 0).alias("lowered"), total(F.col("change") == 0).alias("unchanged"),
                 total(F.col("change") > 0).alias("raised"), F.sum(F.col("n") * F.col("change")).alias("_sum"))
            .withColumn("mean_change", F.try_divide(F.col("_sum").cast("double"), F.col("measured"))).drop("_sum"))


def alert_bursts(incidents: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Incidents on one indicator, each at most `gap` after the one before, as one burst.

    Incidents in one stretch of time of length `gap` always share a burst, so the stretches,
    not the incidents, are put in order.
    """
    width = int(gap.total_seconds() * 1_000_000)
    value = F.trim("indicator_value")
    key = ["indicator_type", "indicator", "stretch"]
    rows = (incidents.where(F.col("indicator_value").isNotNull())
            .select("incident_id", "indicator_type", "created_at", "account_id",
                    F.when(F.col("indicator_type") == "domain", F.lower(value)).otherwise(value).alias("indicator")).distinct()
            .withColumn("stretch", F.floor(F.unix_micros("created_at") / width))
            .groupBy(*key, "account_id")
            .agg(F.count("*").alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last")))
    own = Window.partitionBy("indicator_type", "indicator").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(own))
    stretches = (rows.groupBy(*key).agg(F.min("first").alias("first"), F.max("last").alias("last"))
                 .withColumn("starts", F.coalesce(since > width, F.lit(True)).cast("int"))
                 .withColumn("burst", F.sum("starts").over(own)).select(*(F.col(name).alias(f"_{name}") for name in key), "burst"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key]
    return (rows.join(stretches, same).groupBy("indicator_type", "indicator", "burst")
            .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                 F.sum("n").alias("incidents"), F.count_distinct("account_id").alias("accounts")).drop("burst"))


HOUR_MICROS = 3_600_000_000


def count_earlier(rows: DataFrame, numbers: list[str]) -> DataFrame:
    """`rows` (kind, key, micros, the columns `numbers` and others), each of the numbers replaced by
    its sum over the rows of the same kind and key with a lower time.

    Only the rows of one hour are put in order; whole hours before it are summed by key. Most hours
    hold one row, so a hash table of their sums would be as large as the rows: the sums are read
    off each hour's last row instead.
    """
    rows = rows.withColumn("_hour", F.floor(F.col("micros") / HOUR_MICROS))
    hour = Window.partitionBy("kind", "key", "_hour").orderBy("micros")
    before = Window.partitionBy("kind", "key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    up_to = hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (rows.select("kind", "key", "_hour", F.lead("micros").over(hour).alias("_next"), *(total(n, up_to).alias(n) for n in numbers))
             .where("_next is null").select("kind", "key", "_hour", *(total(n, before).alias(f"_{n}") for n in numbers)))
    within = hour.rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumns({n: total(n, within) for n in numbers}).join(hours, ["kind", "key", "_hour"])
            .withColumns({n: F.col(n) + F.col(f"_{n}") for n in numbers}).select(*(n for n in rows.columns if n != "_hour")))


def last_score_before(days: DataFrame, scores: DataFrame) -> DataFrame:
    """`days` (account_id, day) with `score`: the account's latest score dated before that day,
    ties to the highest score_id; NULL if there is none. Scores are reduced to one per day first,
    after they are dealt out by day: few accounts have several a day, so reducing them where they
    are read would only sort each large piece of a file in memory."""
    daily = (scores.where("account_id is not null and score_date is not null").repartition("account_id", "score_date")
             .groupBy("account_id", F.col("score_date").alias("day"))
             .agg(F.max_by(F.struct("risk_score", "risk_band", "top_signal", "score_date"), "score_id").alias("score")))
    earlier = (Window.partitionBy("account_id").orderBy(F.unix_date("day"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return (days.withColumn("_asked", F.lit(True)).unionByName(daily, allowMissingColumns=True)
            .withColumn("score", F.last("score", ignorenulls=True).over(earlier)).where("_asked").drop("_asked"))


def incident_training_set(incidents: DataFrame, scores: DataFrame, signals: DataFrame, actions: DataFrame,
                          recent_days: int = 30) -> DataFrame:
    """Each incident once, with its label and what was known just before it was created.

    The account's last score is one dated before the incident's UTC date. Signals count if
    observed in the `recent_days` before the incident; actions, incidents on the account and
    sightings of the indicator count from the start. A NULL account or indicator has none.
    """
    known = (incidents.select("incident_id", "created_at", "scenario_label", "account_id", "indicator_value").distinct()
             .withColumn("day", utc_day(F.col("created_at"))))
    at = F.unix_micros("created_at")
    # Each incident asks at its own time, where it also counts for later ones, and at the start of the recent days.
    asked = [("account", "account_id", at, 1, 1), ("account", "account_id", at - recent_days * 24 * HOUR_MICROS, -1, 0),
             ("indicator", "indicator_value", at, 1, 1)]
    rows = known.select("incident_id", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), micros.alias("micros"), F.lit(sign).alias("sign"),
                 F.lit(n).alias("incidents")) for kind, key, micros, sign, n in asked))))
    for name, table, time in [("signals", signals.select("signal_id", "account_id", "observed_at").distinct(), "observed_at"),
                              ("actions", actions, "taken_at")]:
        rows = rows.unionByName(table.select(F.lit("account").alias("kind"), F.col("account_id").alias("key"),
                                             F.unix_micros(time).alias("micros"), F.lit(1).alias(name)), allowMissingColumns=True)
    now = F.col("sign") == 1
    count = lambda kind, number: F.sum(F.when(F.col("kind") == kind, number).otherwise(0))
    counts = (count_earlier(rows.where("key is not null and micros is not null"), ["signals", "actions", "incidents"])
              .where("sign is not null").groupBy("incident_id")
              .agg(count("account", F.col("sign") * F.col("signals")).alias(f"signals_{recent_days}d"),
                   count("account", F.when(now, F.col("actions"))).alias("past_actions"),
                   count("account", F.when(now, F.col("incidents"))).alias("past_incidents"),
                   count("indicator", F.col("incidents")).alias("past_sightings")))
    latest = last_score_before(known.where("account_id is not null and day is not null").select("account_id", "day").distinct(), scores)
    totals = [name for name in counts.columns if name != "incident_id"]
    return (known.join(latest, ["account_id", "day"], "left").join(counts, "incident_id", "left").na.fill(0, totals)
            .select("incident_id", "created_at", "scenario_label", "score.risk_score", "score.risk_band", "score.top_signal",
                    F.datediff("day", "score.score_date").alias("score_age_days"), *totals))


def source_value(indicators: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per intelligence source: how many of the values it lists turn up in incidents, how many of
    these only it has, and how many days it listed them before they were first seen there."""
    listings = (indicators.groupBy("source", "indicator_value").agg(F.min("first_seen").alias("listed_on"))
                .withColumn("sources", F.count("*").over(Window.partitionBy("indicator_value"))))
    sightings = (incidents.where(F.col("indicator_value").isNotNull())
                 .select("incident_id", "indicator_value", "created_at").distinct().groupBy("indicator_value")
                 .agg(F.count("*").alias("incidents"), utc_day(F.min("created_at")).alias("sighted_on")))
    sighted = F.col("incidents").isNotNull()
    lead = F.datediff("sighted_on", "listed_on")
    return (listings.join(sightings, "indicator_value", "left").groupBy("source")
            .agg(F.count("indicator_value").alias("listed"), F.count_if(sighted).alias("sighted"),
                 F.count_if(sighted & (F.col("sources") == 1)).alias("sole"), F.count_if(lead > 0).alias("early"),
                 F.avg(lead).alias("mean_lead_days"), F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents")))
