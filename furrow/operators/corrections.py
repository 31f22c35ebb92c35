"""What later exports changed in ledger entries that were already recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("entry_id", "recorded_at")


def ledger_change_log(ledger: DataFrame) -> DataFrame:
    """One row per correction of an entry: the amount before and after, and the columns that changed.

    Copies of a version count once. A version equal to the one before appears with an empty list. Entries with a single
    version are left out by a narrow aggregate first, so the long text columns of the few corrected ones alone are sorted.
    """
    times = ledger.groupBy("entry_id").agg(F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"))
    corrected = times.where("first < last").select("entry_id")
    versions = ledger.join(corrected, "entry_id", "left_semi").dropDuplicates(list(KEY))
    values = [c for c in ledger.columns if c not in KEY]
    before = F.lag(F.struct(*values)).over(Window.partitionBy("entry_id").orderBy("recorded_at"))
    rows = versions.withColumn("before", before).where("before is not null")
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values])
    return rows.select(
        *KEY,
        "farm_id",
        "period",
        F.col("before.amount").alias("old_amount"),
        F.col("amount").alias("new_amount"),
        (F.col("amount") - F.col("before.amount")).cast("decimal(38,2)").alias("difference"),
        F.array_compact(changed).alias("changed_columns"),
    )


_VALUES = ("farm_id", "fiscal_year", "period", "direction", "category", "amount", "view_name", "scenario", "source_sheet", "memo")

LEDGER_CHANGE_LOG_SQL = f"""
with v as (select distinct * from ledger_entries),
l as (
  select *, row_number() over w as n, lag(amount) over w as old_amount,
         [{", ".join(f"case when {c} is distinct from lag({c}) over w then '{c}' end" for c in _VALUES)}] as changes
  from v window w as (partition by entry_id order by recorded_at))
select entry_id, recorded_at, farm_id, period, old_amount, amount as new_amount,
       cast(amount - old_amount as decimal(38,2)) as difference, list_filter(changes, lambda c: c is not null) as changed_columns
from l where n > 1
"""
