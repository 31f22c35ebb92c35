"""How stale the cash view is: ledger movements recorded after the month following their period had closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import period_start
from furrow.functions.money import money


def days_late() -> Column:
    """Days from the period's last day to the recorded date; NULL for an invalid period."""
    start = period_start(F.col("period"))
    return F.datediff(F.to_date(F.col("recorded_at")), F.last_day(start))


def is_late() -> Column:
    """Recorded after the last day of the month following the period (invalid or NULL periods are never late)."""
    start = period_start(F.col("period"))
    deadline = F.last_day(F.add_months(start, 1))
    return F.coalesce(F.to_date(F.col("recorded_at")) > deadline, F.lit(False))


def late_entries(ledger: DataFrame) -> DataFrame:
    """Late rows with their days late."""
    return ledger.where(is_late()).withColumn("days_late", days_late().cast("int"))


def late_entry_report(ledger: DataFrame) -> DataFrame:
    """Late rows per farm and period: count, amount and the largest delay in days."""
    return late_entries(ledger).groupBy("farm_id", "period").agg(
        F.count("*").alias("n_late"),
        money(F.sum("amount")).alias("late_amount"),
        F.max("days_late").cast("int").alias("max_days_late"),
    )


LATE_ENTRY_REPORT_SQL = """
with l as (
  select farm_id, period, amount,
         cast(recorded_at as date) - last_day(strptime(period || '-01', '%Y-%m-%d')::date) as dl,
         cast(recorded_at as date) > last_day(strptime(period || '-01', '%Y-%m-%d')::date + interval 1 month) as late
  from ledger_entries where regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'))
select farm_id, period, cast(count(*) as bigint) as n_late, cast(sum(amount) as decimal(38,2)) as late_amount,
       cast(max(dl) as int) as max_days_late
from l where late group by all
"""
