"""The inherited-debt agreement: its weight in each farm's costs, and the cash that its end frees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import valid_period
from furrow.functions.labels import EXPENSE, scenario_is, view_is
from furrow.functions.money import money, percent, ratio_rounded

CATEGORY = "Deuda heredada"


def inherited_debt_release(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per farm with inherited debt: its share of the year's planned expenses, its last month, what remains and the
    monthly amount freed afterwards. One aggregate with a partial sum before the shuffle; no window."""
    start = f"{as_of:%Y-%m}"
    rows = ledger.where((F.col("direction") == EXPENSE) & view_is("planned") & scenario_is("base") & F.col("amount").isNotNull())
    inherited = F.col("category").eqNullSafe(F.lit(CATEGORY))
    this_year = F.col("fiscal_year") == as_of.year
    ahead = inherited & valid_period(F.col("period")) & (F.col("period") >= start)
    farms = rows.groupBy("farm_id").agg(
        F.max(inherited).alias("affected"),
        money(F.coalesce(F.sum(F.when(this_year & inherited, F.col("amount"))), F.lit(0))).alias("share"),
        money(F.coalesce(F.sum(F.when(this_year, F.col("amount"))), F.lit(0))).alias("total"),
        F.max(F.when(ahead, F.col("period"))).alias("last_period"),
        money(F.coalesce(F.sum(F.when(ahead, F.col("amount"))), F.lit(0))).alias("remaining"),
    )
    last = F.substring("last_period", 1, 4).cast("int") * 12 + F.substring("last_period", 6, 2).cast("int")
    months = last - (as_of.year * 12 + as_of.month) + 1
    return farms.where("affected").select(
        "farm_id", percent(F.col("share"), F.col("total"), 2).alias("share_pct"), "last_period", "remaining",
        ratio_rounded(F.col("remaining"), months, 2).alias("monthly_release"),
    )


INHERITED_DEBT_RELEASE_SQL = """
with r as (
  select *, coalesce(category = 'Deuda heredada', false) as inherited,
         coalesce(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') and period >= '2026-07', false) as ahead
  from ledger_entries
  where direction = 'expense' and view_name in ('planned', 'fixed') and scenario in ('base', 'fixed') and amount is not null),
f as (
  select farm_id, coalesce(sum(amount) filter (fiscal_year = 2026 and inherited), 0) * 100 as a,
         coalesce(sum(amount) filter (fiscal_year = 2026), 0) * 100 as b,
         max(period) filter (inherited and ahead) as last_period,
         coalesce(sum(amount) filter (inherited and ahead), 0) as remaining
  from r group by farm_id having bool_or(inherited)),
g as (
  select *, (left(last_period, 4)::int - 2026) * 12 + right(last_period, 2)::int - 6 as months,
         cast(a as hugeint) as ai, cast(b as hugeint) as bi, cast(remaining * 100 as hugeint) as ri from f)
select farm_id,
       cast(case when bi <> 0 then sign(ai) * sign(bi) * ((20000 * abs(ai) + abs(bi)) // (2 * abs(bi))) end * 0.01 as decimal(38,2)) as share_pct,
       last_period, cast(remaining as decimal(38,2)) as remaining,
       cast(sign(ri) * ((2 * abs(ri) + months) // (2 * months)) * 0.01 as decimal(38,2)) as monthly_release
from g
"""
