"""What each farm has to pay, and whether its year still ends with cash."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import money
from furrow.operators.invoices import _LATEST_CTE, open_lines

SCENARIOS = ("low", "base", "high")


def payment_calendar(instalments: DataFrame, loans: DataFrame, lines: DataFrame, cycles: DataFrame, as_of: dt.date) -> DataFrame:
    """Instalments and open invoices due per farm and week (its Monday) from ``as_of`` on; overdue invoices are due at once."""
    d = F.lit(as_of)
    farms = loans.groupBy("loan_id").agg(F.min("farm_id").alias("farm_id"))
    bank = instalments.where(F.col("due_date") >= d).distinct().join(farms, "loan_id", "left")
    bank = bank.select("farm_id", F.col("due_date").alias("due"), F.col("cash_out").alias("bank"), F.lit(None).cast("decimal(18,2)").alias("supplier"))
    owed = open_lines(lines, cycles, as_of).select("farm_id", F.greatest("due_on", d).alias("due"), F.lit(None).cast("decimal(18,2)").alias("bank"), F.col("amount").alias("supplier"))
    due = bank.unionByName(owed).where(F.coalesce("bank", "supplier").isNotNull())
    weeks = due.groupBy("farm_id", F.date_trunc("week", "due").cast("date").alias("week_start")).agg(
        *[money(F.coalesce(F.sum(c), F.lit(0))).alias(name) for c, name in (("bank", "instalments"), ("supplier", "invoices"))]
    )
    total = F.col("instalments") + F.col("invoices")
    so_far = Window.partitionBy("farm_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select("*", money(total).alias("total"), money(F.sum(total).over(so_far)).alias("running_total"))


def year_end_headroom(ledger: DataFrame, year: int) -> DataFrame:
    """Per farm and price scenario: cash at the year's end if nothing more is spent, and after the planned costs still to come.

    Rows are summed by farm, category and labels first. Only these sums are repeated for the scenarios that fixed rows belong to.
    """
    rows = ledger.where(F.col("fiscal_year") == year).where(F.col("scenario").isin(*SCENARIOS, "fixed")).where(F.col("view_name").isin("planned", "actual", "fixed"))
    expense = F.when(F.col("direction") == "expense", F.col("amount"))
    settled = F.when(F.col("view_name") != "planned", F.when(F.col("direction") == "income", F.col("amount")).otherwise(-expense))
    sums = rows.groupBy("farm_id", "scenario", "category").agg(
        F.sum(settled).alias("settled"), *[F.sum(F.when(F.col("view_name") == v, expense)).alias(v) for v in ("planned", "actual")]
    )
    each = F.when(F.col("scenario") == "fixed", F.array(*[F.lit(s) for s in SCENARIOS])).otherwise(F.array("scenario"))
    sums = sums.withColumn("scenario", F.explode(each)).groupBy("farm_id", "scenario", "category").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("settled", "planned", "actual")])
    left = F.greatest(F.col("planned") - F.col("actual"), F.lit(0))
    out = sums.groupBy("farm_id", "scenario").agg(money(F.sum("settled")).alias("executed_close"), money(F.sum(left)).alias("remaining_costs"))
    headroom = money(F.col("executed_close") - F.col("remaining_costs"))
    return out.select("*", headroom.alias("headroom"), (headroom >= 0).alias("closes_positive"))


PAYMENT_CALENDAR_SQL = _LATEST_CTE + """,
f as (select loan_id, min(farm_id) as farm_id from loans group by loan_id),
p as (
  select f.farm_id, i.due_date as due, i.cash_out as b, 0 as s from (select distinct * from instalments) i left join f using (loan_id)
  where i.due_date >= date '2026-07-01' and i.cash_out is not null
  union all
  select c.farm_id, greatest(l.due_on, date '2026-07-01'), 0, l.amount from live l left join crop_cycles c using (cycle_id)
  where l.invoice_date <= date '2026-07-01' and (l.paid_on is null or l.paid_on > date '2026-07-01') and l.amount is not null),
w as (select farm_id, date_trunc('week', due)::date as week_start, sum(b) as b, sum(s) as s from p group by all)
select farm_id, week_start, cast(b as decimal(38,2)) as instalments, cast(s as decimal(38,2)) as invoices, cast(b + s as decimal(38,2)) as total,
  cast(sum(b + s) over (partition by farm_id order by week_start) as decimal(38,2)) as running_total
from w
"""

YEAR_END_HEADROOM_SQL = """
with r as (
  select l.*, s.s from ledger_entries l join (values ('low'), ('base'), ('high')) s(s) on l.scenario in (s.s, 'fixed')
  where fiscal_year = 2026 and view_name in ('planned', 'actual', 'fixed')),
c as (
  select farm_id, s, category,
    coalesce(sum(case direction when 'income' then amount when 'expense' then -amount end) filter (where view_name <> 'planned'), 0) as settled,
    greatest(coalesce(sum(amount) filter (where direction = 'expense' and view_name = 'planned'), 0)
      - coalesce(sum(amount) filter (where direction = 'expense' and view_name = 'actual'), 0), 0) as remaining
  from r group by all)
select farm_id, s as scenario, cast(sum(settled) as decimal(38,2)) as executed_close, cast(sum(remaining) as decimal(38,2)) as remaining_costs,
  cast(sum(settled) - sum(remaining) as decimal(38,2)) as headroom, sum(settled) >= sum(remaining) as closes_positive
from c group by all
"""
