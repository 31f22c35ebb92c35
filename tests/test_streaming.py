"""Streaming jobs fed in several batches, with a restart in the middle, equal the batch computations."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from furrow.streaming.upserts import  totals_view


def _split(df, folder, table, parts, order_col):
    """Write ``df`` as ``parts`` export files; the later files hold the later versions when ``order_col`` is set."""
    os.makedirs(folder, exist_ok=True)
    b = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    if order_col:
        b = F.ntile(parts).over(Window.orderBy(F.col(order_col).desc()))
    tagged = df.withColumn("_b", b)
    for i in range(parts):
        tagged.where(F.col("_b") == i + (1 if order_col else 0)).drop("_b").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        files = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp{i}/{files[0]}", f"{folder}/{table}-{i:03d}.parquet")


def _copy_some(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        os.link(os.path.join(src, n), os.path.join(dst, n))


def test_totals_view_null_amount_groups(spark):
    stored = spark.createDataFrame(
        [("F", 2026, "2026-01", "income", "planned", "base", 0, 0, 2)],
        "farm_id string, fiscal_year int, period string, direction string, view_name string, scenario string, "
        "_amt int, _nn bigint, _n bigint",
    )
    r = totals_view(stored.withColumn("_amt", F.col("_amt").cast("decimal(38,2)"))).first()
    assert r["amount"] is None and r["n_entries"] == 2
