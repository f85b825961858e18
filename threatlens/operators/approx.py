"""Fast approximate reports for hot indicators and signal distributions.

All of them are single grouped aggregations whose buffers merge map-side: HLL
sketches for distinct accounts, quantile summaries for percentiles, and counts for
heavy hitters. A hot key costs one small buffer per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: relative standard error about 0.8%, and the sketch
# counts small sets exactly (its list mode keeps every distinct hash).
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_blast_radius(incidents: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per indicator value: estimated distinct accounts and exact incident rows."""
    inc = incidents.where(F.col("indicator_value").isNotNull())
    return (inc.groupBy("indicator_value")
            .agg(F.hll_sketch_agg("account_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("n_incidents"))
            .select("indicator_value", F.hll_sketch_estimate("sketch").cast("double").alias("est_accounts"),
                    "n_incidents"))


def approx_signal_quantiles(signals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per signal type: exact count and approximate median, 90th and 99th percentiles
    of the distinct signals' values (each an input value)."""
    distinct = signals.where(F.col("signal_value").isNotNull()).select("signal_id", "signal_type", "signal_value").distinct()
    q = F.percentile_approx("signal_value", [0.5, 0.9, 0.99], accuracy)
    return (distinct.groupBy("signal_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("signal_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_indicators(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` indicator values on the most incident rows. Counts are exact (a count
    aggregates map-side as cheaply as a sketch); ties go to the smaller value."""
    counts = (incidents.where(F.col("indicator_value").isNotNull())
              .groupBy("indicator_value").agg(F.count(F.lit(1)).alias("n")))
    return (counts.orderBy(F.col("n").desc(), F.col("indicator_value")).limit(k)
            .select("indicator_value", F.col("n").cast("double").alias("est_count")))
