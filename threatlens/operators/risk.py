"""Account risk: current score, rankings, band checks and score-history reports.

Skew note: one shared account can hold a large share of the score history. Every
operator here either aggregates with partial (map-side) aggregation, or takes the
top row per account with ``row_number() == 1``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle. Either way the hot account is reduced inside
each input partition before anything is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.expressions import risk_band
from threatlens.functions.masks import mask_pii_col, mask_score_col
from threatlens.vocab import RISK_BANDS

LATEST_COLUMNS = ["account_id", "score_id", "score_date", "risk_score", "risk_band",
                  "model_version", "top_signal"]


def latest_risk(scores: DataFrame) -> DataFrame:
    """Newest score row per account: latest ``score_date`` (NULL dates last), ties by the
    highest ``score_id``. Exact repeated rows are identical, so any copy serves."""
    w = Window.partitionBy("account_id").orderBy(F.col("score_date").desc_nulls_last(),
                                                 F.col("score_id").desc_nulls_last())
    return (scores.select(*LATEST_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def current_risk(accounts: DataFrame, scores: DataFrame, privileged: bool, how: str = "inner") -> DataFrame:
    """Latest score joined to its account, masks applied before anything else."""
    latest = latest_risk(scores).withColumn("risk_score", mask_score_col("risk_score", privileged))
    acc = accounts.select("account_id",
                          mask_pii_col("customer_name", privileged).alias("customer_name"),
                          "segment", "plan_tier", "region", "status")
    if how == "inner":
        return latest.join(acc, "account_id", "inner")
    return acc.join(latest, "account_id", how)


def top_risk_accounts(accounts: DataFrame, scores: DataFrame, k: int = 10, privileged: bool = True) -> DataFrame:
    """The ``k`` accounts with the highest current score (ties by account id). An
    unprivileged caller may not see scores, nor learn them from the order: for that caller
    the accounts rank by risk band, which is open to all."""
    cur = current_risk(accounts, scores, privileged)
    bands = F.array(*(F.lit(band) for band, _ in RISK_BANDS))
    rank = F.col("risk_score") if privileged else F.array_position(bands, F.col("risk_band"))
    return (cur.where(rank.isNotNull())
            .orderBy(rank.desc(), F.col("account_id").asc())
            .limit(k)
            .select("account_id", "customer_name", "segment", "risk_score", "risk_band", "top_signal"))


def accounts_by_band(accounts: DataFrame, scores: DataFrame, k: int = 10, privileged: bool = False) -> DataFrame:
    """``k`` accounts ordered by current band as text, descending (NULL last)."""
    cur = current_risk(accounts, scores, privileged)
    return (cur.orderBy(F.col("risk_band").desc_nulls_last(), F.col("account_id").asc())
            .limit(k)
            .select("account_id", "customer_name", "segment", "risk_score", "risk_band"))


def score_bands(scores: DataFrame) -> DataFrame:
    """Band recomputed from each score after clamping; flags disagreement with the stored band."""
    band = risk_band(F.col("risk_score"))
    return scores.select("score_id", "account_id", "risk_score", band.alias("band"),
                         (band == F.col("risk_band")).alias("band_matches"))


def risk_trend_by_month(scores: DataFrame) -> DataFrame:
    """Per calendar month: distinct scores, mean stored score, distinct accounts."""
    distinct = (scores.where(F.col("score_date").isNotNull())
                .select("score_id", "account_id", "score_date", "risk_score")
                .distinct())
    return (distinct.groupBy(F.trunc("score_date", "month").alias("score_month"))
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.avg("risk_score").cast("double").alias("avg_score"),
                 F.countDistinct("account_id").alias("n_accounts")))


def risk_band_changes(scores: DataFrame) -> DataFrame:
    """Each change of an account's band along its history ordered by (date, score id).

    The history is split by (account, date) so a hot account is spread over many
    tasks: a day's rows are compared within the day, and the first row of a day is
    compared with the last band of the account's previous day, taken from a small
    per-day table.
    """
    rows = (scores.where(F.col("risk_band").isNotNull())
            .select("account_id", "score_id", "score_date", "risk_band")
            .distinct())
    day_last = (rows.groupBy("account_id", "score_date")
                .agg(F.max_by("risk_band", "score_id").alias("day_last_band")))
    prev_day = (day_last
                .withColumn("prev_day_band", F.lag("day_last_band").over(
                    Window.partitionBy("account_id").orderBy(F.col("score_date").asc_nulls_first())))
                .select(F.col("account_id").alias("_acc"), F.col("score_date").alias("_day"), "prev_day_band"))
    in_day = rows.withColumn("prev_in_day", F.lag("risk_band").over(
        Window.partitionBy("account_id", "score_date").orderBy("score_id")))
    joined = in_day.join(prev_day, (in_day.account_id == prev_day._acc)
                         & in_day.score_date.eqNullSafe(prev_day._day), "left")
    from_band = F.coalesce(F.col("prev_in_day"), F.col("prev_day_band"))
    return (joined.select("account_id", "score_id", "score_date", from_band.alias("from_band"),
                          F.col("risk_band").alias("to_band"))
            .where(F.col("from_band").isNotNull() & (F.col("from_band") != F.col("to_band"))))


def account_signal_summary(signals: DataFrame) -> DataFrame:
    """Per account: distinct signals, weighted sum, dominant type (largest weighted sum,
    ties to the alphabetically first; NULL when no value is known) and latest time."""
    distinct = signals.select("signal_id", "account_id", "signal_type", "signal_value", "weight", "observed_at").distinct()
    per_type = (distinct.groupBy("account_id", "signal_type")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("signal_value") * F.col("weight")).alias("ws"),
                     F.max("observed_at").alias("last")))
    rank = F.when(F.col("ws").isNotNull(), F.struct((-F.col("ws")).alias("neg_ws"), F.col("signal_type")))
    return (per_type.groupBy("account_id")
            .agg(F.sum("n").cast("long").alias("n_signals"),
                 F.sum("ws").alias("weighted_sum"),
                 F.min_by(F.col("signal_type"), rank).alias("top_type"),
                 F.max("last").alias("last_observed")))


def account_profile(accounts: DataFrame, scores: DataFrame, privileged: bool = True) -> DataFrame:
    """Every account with its latest score, kept when unscored (NULL risk)."""
    latest = latest_risk(scores).select("account_id", mask_score_col("risk_score", privileged).alias("risk_score"),
                                        "risk_band", "score_date")
    return (accounts.select("account_id", "segment", "plan_tier", "region", "status")
            .join(latest, "account_id", "left")
            .select("account_id", "segment", "plan_tier", "region", "status",
                    "risk_score", "risk_band", "score_date"))
