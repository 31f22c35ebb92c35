"""Consecutive numbering of rows in a global order without funnelling them through one task.

Rows are range-partitioned on the order columns and sorted within each partition, so every partition holds one
contiguous slice of the order. ``monotonically_increasing_id`` then numbers rows consecutively inside each
partition; per-partition counts (one small row per partition) give each partition's offset. The ranged, sorted
data is checkpointed first so the counts and the ids come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, order: Sequence[Column], start: int = 1, name: str = "seq") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering rows start, start + 1, ... in ``order`` (keys unique)."""
    spark = df.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Within a partition the ids are consecutive from (partition index << 33).
    ranged = ranged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_c"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    # One offset row per partition: bounded by the partition count, so broadcasting it is safe.
    out = ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + F.lit(start)).drop("_pid", "_mid", "_pos", "_off")
