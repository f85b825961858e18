"""Dense, ordered numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Instead
the rows are range-partitioned on the ordering keys and sorted within partitions;
each row's position inside its partition comes from ``monotonically_increasing_id``
(which keeps the partition index in its upper bits), and each partition's offset is
the running total of the partition sizes, computed over a table with one row per
partition and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33


def dense_sequence(df: DataFrame, order_by: list[Column | str], start: int | Column = 1, col: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``col`` = start, start+1, ... in the order of ``order_by`` (which should be a
    total order over the rows)."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__pid", F.shiftright(F.col("__mid"), _PARTITION_SHIFT))
              .withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid"), _PARTITION_SHIFT)))
    # Used twice below; a reliable checkpoint pins the ids so both uses agree.
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(col, (base + F.col("__off") + F.col("__local")).cast("long"))
            .drop("__mid", "__pid", "__local", "__off"))
