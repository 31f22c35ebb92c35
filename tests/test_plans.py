"""Multi-step jobs: forecast and payment model on held-out data, consolidated ledger, lot allocation, scorecard."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import consolidate, forecast


def test_consolidated_ledger_sources(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    out = jobs.consolidate_ledger(spark, root, target=f"{scratch}/cl")
    assert any("fiscal_year=2026" in d for _, dirs, _ in os.walk(f"{scratch}/cl") for d in dirs)
    by_src = {r["source"]: r for r in out.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("view_name").alias("v"), F.min("scenario").alias("s")).collect()}
    assert set(by_src) == {"budget", "invoices", "instalments", "disbursements", "payroll", "misc"}
    assert all(r["s"] == "fixed" for r in by_src.values())
    assert out.where(F.col("farm_id").isNull() | F.col("period").isNull() | F.col("amount").isNull()).count() == 0
    assert out.where(F.col("fiscal_year") != F.substring("period", 1, 4).cast("int")).count() == 0
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("instalments", "loans")}
    owned = t["instalments"].join(t["loans"].select("loan_id").distinct(), "loan_id").where("cash_out is not null and due_date is not null")
    assert by_src["instalments"]["n"] == owned.count()
    assert consolidate.COLUMNS == out.columns


def test_scorecard_joins_all_figures(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sc = jobs.farm_scorecard(spark, root)
    assert sc.select("farm_id").distinct().count() == sc.count()
    liq = {r["farm_id"]: r for r in jobs.liquidity_summary(spark, root).collect()}
    for r in sc.collect():
        if r["farm_id"] in liq:
            assert r["december_balance"] == liq[r["farm_id"]]["december_balance"]
