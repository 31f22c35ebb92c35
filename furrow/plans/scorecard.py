"""One line per farm: year-end and lowest cash, profit and margin, debt service and coverage, top cost category.

All ledger figures come from one pre-aggregated slice (``ledger.slice_rollup``), materialised once, so the ledger
is scanned and shuffled once; the debt figures come from the schedules joined to the loan register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import money
from furrow.functions.sqltext import pct_sql
from furrow.operators import debt, ledger


def top_category(rollup: DataFrame) -> DataFrame:
    """Largest non-NULL expense category per farm, ties to the smaller category text."""
    expense = F.when(F.col("direction") == "expense", F.col("amount"))
    cs = (
        rollup.groupBy("farm_id", "category")
        .agg(money(F.sum(expense)).alias("total"))
        .where(F.col("category").isNotNull() & F.col("total").isNotNull())
    )
    w = Window.partitionBy("farm_id").orderBy(F.col("total").desc(), F.col("category").asc())
    return cs.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "farm_id", F.col("category").alias("top_category")
    )


def farm_scorecard(
    ledger_df: DataFrame, instalments: DataFrame, loans: DataFrame, year: int, view: str, scenario: str
) -> DataFrame:
    """Combine liquidity, profitability, debt and cost structure per farm; a figure a farm lacks is NULL."""
    # The rollup is small (farms x months x directions x categories) and feeds three branches; a reliable
    # checkpoint in the session's checkpoint folder computes it once instead of scanning the ledger per branch.
    roll = ledger.slice_rollup(ledger_df, year, view, scenario).checkpoint()
    liq = ledger.summarize_liquidity(ledger.monthly_flows(roll), year)
    liq = liq.select("farm_id", "december_balance", "min_balance")
    prof = ledger.profit_figures(roll)
    ds = debt.farm_debt_totals(instalments, loans, year).select("farm_id", "debt_service")
    ds = ds.join(prof.select("farm_id", "income"), "farm_id", "left").select(
        "farm_id", "debt_service", debt.coverage(F.col("income"), F.col("debt_service")).alias("coverage_ratio")
    )
    j = liq.join(prof.select("farm_id", "profit", "margin_pct"), "farm_id", "full").join(ds, "farm_id", "full")
    j = j.join(top_category(roll), "farm_id", "left")
    return j.select(
        "farm_id", "december_balance", "min_balance", "profit", "margin_pct", "debt_service", "coverage_ratio",
        "top_category",
    )


FARM_SCORECARD_SQL = """
with s as (
  select * from ledger_entries
  where fiscal_year = 2026 and view_name in ('planned', 'fixed') and scenario in ('base', 'fixed')),
m as (
  select farm_id, period, sum(case when direction = 'income' then amount else 0 end)
                          - sum(case when direction = 'expense' then amount else 0 end) as net_flow
  from s group by all),
f as (
  select *, sum(net_flow) over (partition by farm_id order by period asc nulls last
                                rows between unbounded preceding and current row) as balance from m),
liq as (
  select farm_id, min(balance) as min_balance, max(case when period = '2026-12' then balance end) as december_balance
  from f group by farm_id),
p as (
  select farm_id, sum(case when direction = 'income' then amount end) as income,
         sum(case when direction = 'expense' then amount end) as expense
  from s group by farm_id),
o as (select loan_id, min(farm_id) as farm_id from loans group by loan_id),
d as (
  select o.farm_id, sum(i.cash_out) as ds from instalments i join o using (loan_id)
  where i.due_date >= date '2026-01-01' and i.due_date < date '2027-01-01' group by o.farm_id),
t as (
  select farm_id, category, row_number() over (partition by farm_id order by total desc, category) as rn
  from (select farm_id, category, sum(amount) as total from s where direction = 'expense' group by all)
  where category is not null and total is not null),
farms as (select farm_id from liq union select farm_id from p union select farm_id from d)
select farms.farm_id, cast(liq.december_balance as decimal(38,2)) as december_balance,
       cast(liq.min_balance as decimal(38,2)) as min_balance,
       cast(p.income - p.expense as decimal(38,2)) as profit,
       """ + pct_sql("p.income - p.expense", "p.income", 2) + """ as margin_pct,
       cast(d.ds as decimal(38,2)) as debt_service,
       case when d.ds <> 0 then cast(p.income as double) / cast(d.ds as double) end as coverage_ratio,
       t.category as top_category
from farms left join liq using (farm_id) left join p using (farm_id) left join d using (farm_id)
left join (select * from t where rn = 1) t using (farm_id)
"""
