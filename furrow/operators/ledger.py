"""Ledger cash reports: slice, monthly flow, liquidity, cash board, profitability, budget execution, cost structure.

Every report takes a ``by`` tuple of grouping columns (default: one farm per group), so one job serves many
businesses at once. Each report first aggregates to the (by, period) or (by, category) grain with a partial,
map-side aggregate, so a farm holding a large share of the rows never lands whole in one task; windows run only on
those small aggregated rows, partitioned by ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.labels import ACTUAL, EXPENSE, FIXED, INCOME, PLANNED, slice_predicate, scenario_is, view_is
from furrow.functions.money import money, percent
from furrow.functions.sqltext import pct_sql, slice_sql

BY = ("farm_id",)
OTHER_BUCKET = "Otros menores"


def ledger_slice(ledger: DataFrame, year: int, view: str, scenario: str) -> DataFrame:
    """Rows of one fiscal year whose view is ``view`` or fixed and whose scenario is ``scenario`` or fixed.

    Labels compare exactly and NULL drops the row; all columns are kept and repeated rows are kept. The filter is a
    plain equality plus two IN lists, so it reaches the Parquet scan and prunes a ledger partitioned by year.
    """
    return ledger.where(slice_predicate(year, view, scenario))


def _running(by: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*by)
        .orderBy(F.col("period").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _side(direction: str, zero_other: bool) -> Column:
    amount = F.when(F.col("direction") == direction, F.col("amount"))
    return F.sum(amount.otherwise(F.lit(0)) if zero_other else amount)


def _month_sums(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (by, period): flow sides where the other direction adds 0 (income, expense) and plain sides (_inc, _exp)."""
    return rows.groupBy(*by, "period").agg(
        money(_side(INCOME, True)).alias("income"),
        money(_side(EXPENSE, True)).alias("expense"),
        _side(INCOME, False).alias("_inc"),
        _side(EXPENSE, False).alias("_exp"),
    )


def _with_balance(m: DataFrame, by: Sequence[str]) -> DataFrame:
    m = m.withColumn("net_flow", money(F.col("income") - F.col("expense")))
    return m.withColumn("balance", money(F.sum("net_flow").over(_running(list(by)))))


def monthly_flows(rows: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Income, expense, net flow and running balance per (by, period) of already-sliced rows.

    ``rows`` needs ``period``, ``direction`` and ``amount``; it may be raw ledger rows or rows pre-aggregated per
    (by, period, direction, ...), which give the same result. Rows of the other direction add 0, NULL amounts are
    skipped, so income is NULL only when every term is NULL.
    """
    return _with_balance(_month_sums(rows, by), by).drop("_inc", "_exp")


def slice_rollup(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """One slice pre-aggregated per (by, period, direction, category); every slice report can start from it.

    Reports built on the same rollup share its scan and shuffle (Spark reuses the identical exchange).
    """
    return (
        ledger_slice(ledger, year, view, scenario)
        .groupBy(*by, "period", "direction", "category")
        .agg(F.sum("amount").alias("amount"))
    )


def monthly_cash_flow(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Monthly income, expense, net flow and running balance for one slice; balances start at 0 each year."""
    return monthly_flows(ledger_slice(ledger, year, view, scenario), by)


def _liquidity_aggs(year: int) -> list[Column]:
    rank_key = F.struct(
        F.col("balance").isNull(), F.col("balance"), F.col("period").isNull(), F.col("period")
    )
    return [
        F.min("balance").alias("min_balance"),
        F.min_by("period", rank_key).alias("min_balance_period"),
        F.count_if(F.col("net_flow") < 0).cast("bigint").alias("negative_flow_months"),
        F.max(F.when(F.col("period") == F.lit(f"{year}-12"), F.col("balance"))).alias("december_balance"),
        F.max("balance").alias("max_balance"),
    ]


def summarize_liquidity(flows: DataFrame, year: int, by: Sequence[str] = BY) -> DataFrame:
    """Five figures over monthly flows: lowest balance and its period, negative-flow months, December, peak.

    Ties for the lowest balance go to the earliest period, a NULL period counting as last. December's balance is
    NULL when December has no row; November is not carried forward.
    """
    return flows.groupBy(*by).agg(*_liquidity_aggs(year))


def liquidity_summary(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    return summarize_liquidity(monthly_cash_flow(ledger, year, view, scenario, by), year, by)


def cash_board(ledger: DataFrame, year: int, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Planned and actual monthly flows side by side, running balances of each, and their deviation.

    No view filter: a month holding only unknown views still appears. Fixed rows count on both sides and a missing
    side is 0, so no output value is NULL.
    """
    rows = ledger.where((F.col("fiscal_year") == F.lit(year)) & scenario_is(scenario))
    return board_from_rows(rows, by)


def board_sums() -> list[Column]:
    def s(view: str, direction: str) -> Column:
        cond = view_is(view) & (F.col("direction") == direction)
        return F.sum(F.when(cond, F.col("amount")))

    return [
        s(PLANNED, INCOME).alias("pi"),
        s(PLANNED, EXPENSE).alias("pe"),
        s(ACTUAL, INCOME).alias("ai"),
        s(ACTUAL, EXPENSE).alias("ae"),
    ]


def board_from_sums(sums: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Finish the cash board from per-(by, period) sums pi, pe, ai, ae (NULL meaning no non-NULL amount)."""
    by = list(by)
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    b = sums.select(
        *by,
        "period",
        money(z("pi") - z("pe")).alias("planned_flow"),
        money(z("ai") - z("ae")).alias("actual_flow"),
    )
    w = _running(by)
    b = b.withColumn("planned_balance", money(F.sum("planned_flow").over(w)))
    b = b.withColumn("actual_balance", money(F.sum("actual_flow").over(w)))
    return b.withColumn("deviation", money(F.col("actual_balance") - F.col("planned_balance")))


def board_from_rows(rows: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return board_from_sums(rows.groupBy(*by, "period").agg(*board_sums()), by)


def profit_figures(rows: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Income, expense, profit and margin of already-sliced rows; a missing side stays NULL (not 0)."""
    p = rows.groupBy(*by).agg(
        money(_side(INCOME, False)).alias("income"),
        money(_side(EXPENSE, False)).alias("expense"),
    )
    p = p.withColumn("profit", money(F.col("income") - F.col("expense")))
    return p.withColumn("margin_pct", percent(F.col("profit"), F.col("income"), 2))


def profitability(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Cash profit and margin: every inflow and outflow counts, whatever its category."""
    return profit_figures(ledger_slice(ledger, year, view, scenario), by)


def budget_execution(ledger: DataFrame, year: int, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Actual against planned income and expense as percentages to one place; fixed rows sit on both sides."""
    rows = ledger.where((F.col("fiscal_year") == F.lit(year)) & scenario_is(scenario))

    def s(view: str, direction: str) -> Column:
        return money(F.sum(F.when(view_is(view) & (F.col("direction") == direction), F.col("amount"))))

    e = rows.groupBy(*by).agg(
        s(PLANNED, EXPENSE).alias("planned_expense"),
        s(ACTUAL, EXPENSE).alias("actual_expense"),
        s(PLANNED, INCOME).alias("planned_income"),
        s(ACTUAL, INCOME).alias("actual_income"),
    )
    return e.select(
        *by,
        "planned_expense",
        "actual_expense",
        percent(F.col("actual_expense"), F.col("planned_expense"), 1).alias("expense_pct"),
        "planned_income",
        "actual_income",
        percent(F.col("actual_income"), F.col("planned_income"), 1).alias("income_pct"),
    )


def _expense_totals(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str]) -> DataFrame:
    rows = ledger_slice(ledger, year, view, scenario).where(F.col("direction") == EXPENSE)
    return rows.groupBy(*by, "category").agg(money(F.sum("amount")).alias("total"))


def cost_structure(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Expense per category and its share of the group's expense, to two places; NULL is its own category."""
    t = _expense_totals(ledger, year, view, scenario, by)
    grand = F.sum("total").over(Window.partitionBy(*by))
    return t.withColumn("share_pct", percent(F.col("total"), grand, 2))


def cost_structure_grouped(
    ledger: DataFrame,
    year: int,
    view: str,
    scenario: str,
    by: Sequence[str] = BY,
    threshold_pct: int = 1,
    label: str = OTHER_BUCKET,
) -> DataFrame:
    """As cost_structure, but categories strictly below ``threshold_pct`` percent merge into one bucket.

    A category exactly on the threshold stays; a real category with the bucket's name merges with it; NULL
    categories and NULL totals keep their own rows. The comparison is exact: 100 * total < threshold * grand.
    """
    t = _expense_totals(ledger, year, view, scenario, by)
    t = t.withColumn("_grand", F.sum("total").over(Window.partitionBy(*by)))
    small = (F.col("total") * F.lit(100)) < (F.col("_grand") * F.lit(threshold_pct))
    t = t.withColumn(
        "category", F.when(F.col("category").isNotNull() & small, F.lit(label)).otherwise(F.col("category"))
    )
    g = t.groupBy(*by, "category").agg(money(F.sum("total")).alias("total"), F.first("_grand").alias("_grand"))
    return g.select(*by, "category", "total", percent(F.col("total"), F.col("_grand"), 2).alias("share_pct"))


def year_months(year: int) -> list[str]:
    return [f"{year}-{m:02d}" for m in range(1, 13)]


def financing_windows(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Maximal runs of months whose running balance is negative, with the bridge finance each run needs.

    Only the twelve months of ``year`` count; each group with any such row gets all twelve months (a month with no
    rows or a NULL flow contributes 0).
    """
    by = list(by)
    months = year_months(year)
    rows = ledger_slice(ledger, year, view, scenario).where(F.col("period").isin(months))
    flows = monthly_flows(rows, by).select(*by, "period", "net_flow")
    # Each group's months gathered into a map (at most twelve entries), then all twelve months generated per group
    # and looked up: one pass over the flows, no join with a calendar.
    per = flows.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("period", "net_flow"))).alias("_m"))
    g = per.select(*by, "_m", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))
    g = g.withColumn("period", F.format_string(f"{year}-%02d", F.col("month_no")))
    g = g.withColumn("flow", F.coalesce(F.try_element_at(F.col("_m"), F.col("period")), F.lit(0))).drop("_m")
    w = Window.partitionBy(*by).orderBy("month_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("balance", money(F.sum("flow").over(w)))
    g = g.withColumn("neg", F.col("balance") < 0)
    # Gaps and islands: within a run of negative months, month_no minus its rank among negative months is constant.
    rank_neg = F.row_number().over(Window.partitionBy(*by, "neg").orderBy("month_no"))
    g = g.where("neg").withColumn("run", F.col("month_no") - rank_neg)
    return g.groupBy(*by, "run").agg(
        F.min("period").alias("start_period"),
        F.max("period").alias("end_period"),
        F.count("*").cast("int").alias("n_months"),
        money(-F.min("balance")).alias("peak_need"),
    ).drop("run")


def calendar_rollup(
    rows: DataFrame,
    date_col: str,
    start: str,
    end: str,
    grain: str = "quarter",
    by: Sequence[str] = BY,
) -> DataFrame:
    """Totals of income, expense and net flow by calendar month, quarter or year, empty periods shown as 0.

    ``rows`` needs ``direction``, ``amount`` and a date column; dates outside [start, end] are ignored. Each group
    with at least one row in range gets every period from ``sequence(start, end)``, generated per group row.
    """
    by = list(by)
    step = {"month": "1 month", "quarter": "3 month", "year": "1 year"}[grain]
    periods = F.expr(f"sequence(date_trunc('{grain}', date'{start}')::date, date'{end}', interval {step})")
    r = rows.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    r = r.withColumn("period_start", F.date_trunc(grain, F.col(date_col)).cast("date"))
    sums = r.groupBy(*by, "period_start").agg(
        F.sum(F.when(F.col("direction") == INCOME, F.col("amount"))).alias("income"),
        F.sum(F.when(F.col("direction") == EXPENSE, F.col("amount"))).alias("expense"),
    )
    # Each group's period sums gathered into a map (bounded by the periods in range), then every period generated
    # per group and looked up: one pass, no join with a calendar.
    per = sums.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("period_start", F.struct("income", "expense")))).alias("_m")
    )
    out = per.select(*by, "_m", F.explode(periods).alias("period_start"))
    hit = F.try_element_at(F.col("_m"), F.col("period_start"))
    inc = money(F.coalesce(hit["income"], F.lit(0)))
    exp = money(F.coalesce(hit["expense"], F.lit(0)))
    return out.select(
        *by, "period_start", inc.alias("income"), exp.alias("expense"), money(inc - exp).alias("net_flow")
    )


def quarterly_rollup(ledger: DataFrame, year: int, view: str, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Quarterly income, expense and net flow of one slice; empty quarters of a group with any row show 0."""
    rows = ledger_slice(ledger, year, view, scenario).where(F.col("period").isin(year_months(year)))
    rows = rows.withColumn("_date", F.to_date(F.concat(F.col("period"), F.lit("-01"))))
    out = calendar_rollup(rows, "_date", f"{year}-01-01", f"{year}-12-31", "quarter", by)
    return out.withColumnRenamed("period_start", "quarter_start")


def plan_vs_actual_by_category(ledger: DataFrame, year: int, scenario: str, by: Sequence[str] = BY) -> DataFrame:
    """Planned and actual expense per category, variance and percentage executed (to one place)."""
    rows = ledger.where(
        (F.col("fiscal_year") == F.lit(year)) & scenario_is(scenario) & (F.col("direction") == EXPENSE)
    )
    s = rows.groupBy(*by, "category").agg(
        money(F.coalesce(F.sum(F.when(view_is(PLANNED), F.col("amount"))), F.lit(0))).alias("planned"),
        money(F.coalesce(F.sum(F.when(view_is(ACTUAL), F.col("amount"))), F.lit(0))).alias("actual"),
    )
    return s.select(
        *by,
        "category",
        "planned",
        "actual",
        money(F.col("actual") - F.col("planned")).alias("variance"),
        percent(F.col("actual"), F.col("planned"), 1).alias("executed_pct"),
    )


def kpi_matrix(
    ledger: DataFrame,
    year: int,
    views: Sequence[str] = (PLANNED, ACTUAL),
    scenarios: Sequence[str] = ("low", "base", "high"),
    by: Sequence[str] = BY,
) -> DataFrame:
    """Liquidity and profit figures for every view and scenario combination at once.

    The year is pre-aggregated once per (by, period, view, scenario, direction). Each pre-aggregated row is then
    copied to the combinations it belongs to - its own view and scenario, or every one for the fixed wildcard - by
    exploding a small array per row (no join), so fixed rows reach every combination and planned never meets
    actual. Each output row equals the single-slice result.
    """
    by = list(by)
    labels_v = list(views) + [FIXED]
    labels_s = list(scenarios) + [FIXED]
    pre = (
        ledger.where(
            (F.col("fiscal_year") == F.lit(year))
            & F.col("view_name").isin(labels_v)
            & F.col("scenario").isin(labels_s)
        )
        .groupBy(*by, "period", "view_name", "scenario", "direction")
        .agg(F.sum("amount").alias("amount"))
    )
    joined = explode_axes(pre, views, scenarios)
    keys = [*by, "view_name", "scenario"]
    months = _with_balance(_month_sums(joined, keys), keys)
    out = months.groupBy(*keys).agg(
        *_liquidity_aggs(year), money(F.sum("_inc")).alias("income"), money(F.sum("_exp")).alias("expense")
    )
    out = out.withColumn("profit", money(F.col("income") - F.col("expense")))
    return out.withColumn("margin_pct", percent(F.col("profit"), F.col("income"), 2))


def explode_axes(rows: DataFrame, views: Sequence[str], scenarios: Sequence[str]) -> DataFrame:
    """Copy each row to every (view, scenario) combination whose slice contains it; fixed is the wildcard."""
    all_v = F.array(*[F.lit(v) for v in views])
    all_s = F.array(*[F.lit(s) for s in scenarios])
    vs = F.when(F.col("view_name") == FIXED, all_v).otherwise(F.array(F.col("view_name")))
    ss = F.when(F.col("scenario") == FIXED, all_s).otherwise(F.array(F.col("scenario")))
    out = rows.withColumn("_v", F.explode(vs)).withColumn("_s", F.explode(ss))
    out = out.drop("view_name", "scenario").withColumnRenamed("_v", "view_name").withColumnRenamed("_s", "scenario")
    return out.where(F.col("view_name").isin(*views) & F.col("scenario").isin(*scenarios))


def ledger_label_audit(ledger: DataFrame) -> DataFrame:
    """Every stored direction, view and scenario value that is not a valid label, with row count and amount.

    One pass: each row is unpivoted to its three (column, value) pairs, the valid ones are dropped, and the rest
    are aggregated. NULL is reported as one row with value NULL.
    """
    from furrow.functions.labels import DIRECTIONS, VALID_SCENARIOS, VALID_VIEWS

    pairs = F.explode(
        F.array(
            F.struct(F.lit("direction").alias("column_name"), F.col("direction").alias("value")),
            F.struct(F.lit("view_name").alias("column_name"), F.col("view_name").alias("value")),
            F.struct(F.lit("scenario").alias("column_name"), F.col("scenario").alias("value")),
        )
    )
    u = ledger.select(pairs.alias("p"), "amount").select("p.column_name", "p.value", "amount")
    valid = (
        ((F.col("column_name") == "direction") & F.col("value").isin(*DIRECTIONS))
        | ((F.col("column_name") == "view_name") & F.col("value").isin(*VALID_VIEWS))
        | ((F.col("column_name") == "scenario") & F.col("value").isin(*VALID_SCENARIOS))
    )
    bad = u.where(~F.coalesce(valid, F.lit(False)))
    return bad.groupBy("column_name", "value").agg(
        F.count("*").alias("n_rows"), money(F.sum("amount")).alias("amount")
    )


# Plain-SQL statements of the reports, over the stored tables (2026; planned or actual; base scenario).
_M = "cast({} as decimal(38,2))"

LEDGER_SLICE_SQL = f"select * from ledger_entries where {slice_sql(2026, 'actual', 'high')}"

_FLOWS_CTE = f"""
with m as (
  select farm_id, period,
         sum(case when direction = 'income' then amount else 0 end) as income,
         sum(case when direction = 'expense' then amount else 0 end) as expense
  from ledger_entries where {slice_sql(2026, 'planned', 'base')}
  group by farm_id, period),
f as (
  select farm_id, period, income, expense, income - expense as net_flow,
         sum(income - expense) over (partition by farm_id order by period asc nulls last
                                     rows between unbounded preceding and current row) as balance
  from m)
"""

MONTHLY_CASH_FLOW_SQL = _FLOWS_CTE + """
select farm_id, period, cast(income as decimal(38,2)) as income, cast(expense as decimal(38,2)) as expense,
       cast(net_flow as decimal(38,2)) as net_flow, cast(balance as decimal(38,2)) as balance
from f
"""

LIQUIDITY_SUMMARY_SQL = _FLOWS_CTE + """
select farm_id,
       cast(min(balance) as decimal(38,2)) as min_balance,
       arg_min(struct_pack(p := period), (balance is null, balance, period is null, period)).p as min_balance_period,
       cast(count(*) filter (where net_flow < 0) as bigint) as negative_flow_months,
       cast(max(case when period = '2026-12' then balance end) as decimal(38,2)) as december_balance,
       cast(max(balance) as decimal(38,2)) as max_balance
from f group by farm_id
"""

CASH_BOARD_SQL = """
with s as (
  select farm_id, period,
    coalesce(sum(amount) filter (where view_name in ('planned','fixed') and direction = 'income'), 0)
    - coalesce(sum(amount) filter (where view_name in ('planned','fixed') and direction = 'expense'), 0) as pf,
    coalesce(sum(amount) filter (where view_name in ('actual','fixed') and direction = 'income'), 0)
    - coalesce(sum(amount) filter (where view_name in ('actual','fixed') and direction = 'expense'), 0) as af
  from ledger_entries where fiscal_year = 2026 and scenario in ('base','fixed')
  group by farm_id, period),
b as (
  select *, sum(pf) over w as pb, sum(af) over w as ab from s
  window w as (partition by farm_id order by period asc nulls last rows between unbounded preceding and current row))
select farm_id, period, cast(pf as decimal(38,2)) as planned_flow, cast(af as decimal(38,2)) as actual_flow,
       cast(pb as decimal(38,2)) as planned_balance, cast(ab as decimal(38,2)) as actual_balance,
       cast(ab - pb as decimal(38,2)) as deviation
from b
"""

PROFITABILITY_SQL = f"""
with p as (
  select farm_id,
         sum(case when direction = 'income' then amount end) as income,
         sum(case when direction = 'expense' then amount end) as expense
  from ledger_entries where {slice_sql(2026, 'actual', 'base')} group by farm_id)
select farm_id, cast(income as decimal(38,2)) as income, cast(expense as decimal(38,2)) as expense,
       cast(income - expense as decimal(38,2)) as profit,
       {pct_sql('income - expense', 'income', 2)} as margin_pct
from p
"""

BUDGET_EXECUTION_SQL = f"""
with e as (
  select farm_id,
    sum(amount) filter (where direction = 'expense' and view_name in ('planned','fixed')) as pe,
    sum(amount) filter (where direction = 'expense' and view_name in ('actual','fixed')) as ae,
    sum(amount) filter (where direction = 'income' and view_name in ('planned','fixed')) as pi,
    sum(amount) filter (where direction = 'income' and view_name in ('actual','fixed')) as ai
  from ledger_entries where fiscal_year = 2026 and scenario in ('base','fixed') group by farm_id)
select farm_id, cast(pe as decimal(38,2)) as planned_expense, cast(ae as decimal(38,2)) as actual_expense,
       {pct_sql('ae', 'pe', 1)} as expense_pct,
       cast(pi as decimal(38,2)) as planned_income, cast(ai as decimal(38,2)) as actual_income,
       {pct_sql('ai', 'pi', 1)} as income_pct
from e
"""

_TOTALS_CTE = f"""
with t as (
  select farm_id, category, sum(amount) as total
  from ledger_entries where {slice_sql(2026, 'planned', 'base')} and direction = 'expense'
  group by farm_id, category),
g as (select *, sum(total) over (partition by farm_id) as grand from t)
"""

COST_STRUCTURE_SQL = _TOTALS_CTE + f"""
select farm_id, category, cast(total as decimal(38,2)) as total, {pct_sql('total', 'grand', 2)} as share_pct
from g
"""

COST_STRUCTURE_GROUPED_SQL = _TOTALS_CTE + f""",
r as (
  select farm_id, grand,
         case when category is not null and total * 100 < grand then 'Otros menores' else category end as category,
         total
  from g),
x as (select farm_id, category, sum(total) as total, any_value(grand) as grand from r group by farm_id, category)
select farm_id, category, cast(total as decimal(38,2)) as total, {pct_sql('total', 'grand', 2)} as share_pct
from x
"""

PLAN_VS_ACTUAL_BY_CATEGORY_SQL = f"""
with s as (
  select farm_id, category,
    coalesce(sum(amount) filter (where view_name in ('planned','fixed')), 0) as planned,
    coalesce(sum(amount) filter (where view_name in ('actual','fixed')), 0) as actual
  from ledger_entries
  where fiscal_year = 2026 and scenario in ('base','fixed') and direction = 'expense'
  group by farm_id, category)
select farm_id, category, cast(planned as decimal(38,2)) as planned, cast(actual as decimal(38,2)) as actual,
       cast(actual - planned as decimal(38,2)) as variance, {pct_sql('actual', 'planned', 1)} as executed_pct
from s
"""

LEDGER_LABEL_AUDIT_SQL = """
with u as (
  select 'direction' as column_name, direction as value, amount from ledger_entries
  where direction is null or direction not in ('income', 'expense')
  union all
  select 'view_name', view_name, amount from ledger_entries
  where view_name is null or view_name not in ('planned', 'actual', 'fixed')
  union all
  select 'scenario', scenario, amount from ledger_entries
  where scenario is null or scenario not in ('low', 'base', 'high', 'fixed'))
select column_name, value, cast(count(*) as bigint) as n_rows, cast(sum(amount) as decimal(38,2)) as amount
from u group by column_name, value
"""

_MONTHS_2026 = ", ".join(f"'2026-{m:02d}'" for m in range(1, 13))

CALENDAR_ROLLUP_SQL = f"""
with s as (
  select farm_id, make_date(2026, ((cast(substr(period, 6, 2) as int) - 1) // 3) * 3 + 1, 1) as quarter_start,
         direction, amount
  from ledger_entries where {slice_sql(2026, 'planned', 'base')} and period in ({_MONTHS_2026})),
q as (select unnest([date '2026-01-01', date '2026-04-01', date '2026-07-01', date '2026-10-01']) as quarter_start),
farms as (select distinct farm_id from s),
a as (
  select farm_id, quarter_start,
         sum(amount) filter (where direction = 'income') as income,
         sum(amount) filter (where direction = 'expense') as expense
  from s group by farm_id, quarter_start)
select f.farm_id, q.quarter_start,
       cast(coalesce(a.income, 0) as decimal(38,2)) as income,
       cast(coalesce(a.expense, 0) as decimal(38,2)) as expense,
       cast(coalesce(a.income, 0) - coalesce(a.expense, 0) as decimal(38,2)) as net_flow
from farms f cross join q left join a on a.farm_id = f.farm_id and a.quarter_start = q.quarter_start
"""

FINANCING_WINDOWS_SQL = f"""
with m as (
  select farm_id, period,
         sum(case when direction = 'income' then amount else 0 end)
         - sum(case when direction = 'expense' then amount else 0 end) as net_flow
  from ledger_entries where {slice_sql(2026, 'planned', 'base')} and period in ({_MONTHS_2026})
  group by farm_id, period),
cal as (select unnest(range(1, 13)) as month_no),
g as (
  select f.farm_id, c.month_no, printf('2026-%02d', c.month_no) as period, coalesce(m.net_flow, 0) as flow
  from (select distinct farm_id from m) f cross join cal c
  left join m on m.farm_id = f.farm_id and m.period = printf('2026-%02d', c.month_no)),
b as (
  select *, sum(flow) over (partition by farm_id order by month_no
                            rows between unbounded preceding and current row) as balance from g),
n as (
  select *, month_no - row_number() over (partition by farm_id order by month_no) as run
  from b where balance < 0)
select farm_id, min(period) as start_period, max(period) as end_period, cast(count(*) as int) as n_months,
       cast(-min(balance) as decimal(38,2)) as peak_need
from n group by farm_id, run
"""

_KPI_AXIS = (
    "(values ('planned','low'),('planned','base'),('planned','high'),"
    "('actual','low'),('actual','base'),('actual','high')) as a(v, s)"
)

KPI_MATRIX_SQL = f"""
with r as (
  select l.farm_id, a.v as view_name, a.s as scenario, l.period, l.direction, l.amount
  from ledger_entries l join {_KPI_AXIS}
    on l.view_name in (a.v, 'fixed') and l.scenario in (a.s, 'fixed')
  where l.fiscal_year = 2026),
m as (
  select farm_id, view_name, scenario, period,
         sum(case when direction = 'income' then amount else 0 end)
         - sum(case when direction = 'expense' then amount else 0 end) as net_flow
  from r group by farm_id, view_name, scenario, period),
f as (
  select *, sum(net_flow) over (partition by farm_id, view_name, scenario order by period asc nulls last
                                rows between unbounded preceding and current row) as balance from m),
liq as (
  select farm_id, view_name, scenario, min(balance) as min_balance,
         arg_min(struct_pack(p := period), (balance is null, balance, period is null, period)).p as min_balance_period,
         count(*) filter (where net_flow < 0) as negative_flow_months,
         max(case when period = '2026-12' then balance end) as december_balance,
         max(balance) as max_balance
  from f group by farm_id, view_name, scenario),
p as (
  select farm_id, view_name, scenario,
         sum(case when direction = 'income' then amount end) as income,
         sum(case when direction = 'expense' then amount end) as expense
  from r group by farm_id, view_name, scenario)
select liq.farm_id, liq.view_name, liq.scenario,
       cast(min_balance as decimal(38,2)) as min_balance, min_balance_period,
       cast(negative_flow_months as bigint) as negative_flow_months,
       cast(december_balance as decimal(38,2)) as december_balance, cast(max_balance as decimal(38,2)) as max_balance,
       cast(income as decimal(38,2)) as income, cast(expense as decimal(38,2)) as expense,
       cast(income - expense as decimal(38,2)) as profit, {pct_sql('income - expense', 'income', 2)} as margin_pct
from liq join p using (farm_id, view_name, scenario)
"""
