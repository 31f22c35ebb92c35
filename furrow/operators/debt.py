"""Debt reports over the banks' loan schedules and the loan register.

Cash out is always read as stored: banks add charges that sit in no column, so it is never recomputed from its
parts. Year filters are written as half-open date ranges so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import INCOME, slice_predicate
from furrow.functions.money import money
from furrow.operators.enrich import lookup_enrich

FARM = ("farm_id",)


def _due_in_year(year: int) -> Column:
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1)
    return (F.col("due_date") >= F.lit(start)) & (F.col("due_date") < F.lit(end))


def debt_service(instalments: DataFrame, year: int, by: Sequence[str] = ()) -> DataFrame:
    """The year's total cash out, interest and principal, and its largest single cash out.

    Without ``by`` this is one row, of NULLs when the year is empty.
    """
    rows = instalments.where(_due_in_year(year))
    return rows.groupBy(*by).agg(
        money(F.sum("cash_out")).alias("debt_service"),
        money(F.sum("interest")).alias("interest"),
        money(F.sum("principal")).alias("principal"),
        F.max("cash_out").cast("decimal(18,2)").alias("max_instalment"),
    )


def peak_instalment(instalments: DataFrame, year: int, by: Sequence[str] = ()) -> DataFrame:
    """The single largest instalment of the year and its month number (not a monthly total).

    A NULL cash out ranks above every value; among equal cash outs the earliest due date wins. Computed as one
    distributed ``max_by`` aggregate, so no sort of the whole year is needed. No row when the year is empty.
    """
    rows = instalments.where(_due_in_year(year))
    rank = F.struct(
        F.col("cash_out").isNull(),
        F.coalesce(F.col("cash_out"), F.lit(0)),
        -F.datediff(F.col("due_date"), F.lit(dt.date(1970, 1, 1))),
    )
    winner = F.struct(F.month("due_date").cast("int").alias("month_no"), F.col("cash_out").alias("instalment"))
    out = rows.groupBy(*by).agg(F.max_by(winner, rank).alias("w"), F.count("*").alias("_n"))
    return out.where(F.col("_n") > 0).select(
        *by, "w.month_no", F.col("w.instalment").cast("decimal(18,2)").alias("instalment")
    )


def outstanding_debt(instalments: DataFrame, as_of: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """Principal due on or after ``as_of`` and the number of instalments behind it, paid or not."""
    rows = instalments.where(F.col("due_date") >= F.lit(as_of))
    return rows.groupBy(*by).agg(
        money(F.sum("principal")).alias("principal"), F.count("*").cast("bigint").alias("n_instalments")
    )


def debt_maturity(instalments: DataFrame, as_of: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """Outstanding principal and instalment count by calendar year of maturity."""
    rows = instalments.where(F.col("due_date") >= F.lit(as_of))
    return rows.groupBy(*by, F.year("due_date").cast("int").alias("due_year")).agg(
        money(F.sum("principal")).alias("principal"), F.count("*").cast("bigint").alias("n_instalments")
    )


def coverage(num: Column, den: Column) -> Column:
    """num / den as a double, unrounded; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def debt_coverage(ledger: DataFrame, instalments: DataFrame, year: int, view: str, scenario: str) -> DataFrame:
    """All slice income divided by the year's debt service; unrounded, NULL for a zero or missing side.

    Both sides are tagged rows of one union and summed in a single global aggregate (no join).
    """
    income = ledger.where(slice_predicate(year, view, scenario) & (F.col("direction") == INCOME)).select(
        F.col("amount").alias("income"), F.lit(None).cast("decimal(18,2)").alias("cash_out")
    )
    service = instalments.where(_due_in_year(year)).select(
        F.lit(None).cast("decimal(18,2)").alias("income"), F.col("cash_out")
    )
    totals = income.unionByName(service).agg(F.sum("income").alias("income"), F.sum("cash_out").alias("debt_service"))
    return totals.select(coverage(F.col("income"), F.col("debt_service")).alias("coverage_ratio"))


def loan_owners(loans: DataFrame) -> DataFrame:
    """One row per loan id with its farm and holder; a loan registered twice counts once."""
    return loans.groupBy("loan_id").agg(F.min("farm_id").alias("farm_id"), F.min("holder").alias("holder"))


def instalment_enrich(instalments: DataFrame, loans: DataFrame) -> DataFrame:
    """Each instalment row with the farm and holder of its loan; orphans get NULLs and rows never double."""
    return lookup_enrich(instalments, loans, "loan_id", ["farm_id", "holder"])


def farm_debt_totals(instalments: DataFrame, loans: DataFrame, year: int) -> DataFrame:
    """Cash out, interest and principal due in ``year`` per farm of the owning loan; orphans left out."""
    owned = instalments.where(_due_in_year(year)).join(loan_owners(loans).select("loan_id", "farm_id"), "loan_id")
    return owned.groupBy("farm_id").agg(
        money(F.sum("cash_out")).alias("debt_service"),
        money(F.sum("interest")).alias("interest"),
        money(F.sum("principal")).alias("principal"),
    )


def farm_debt_service(
    instalments: DataFrame, loans: DataFrame, ledger: DataFrame, year: int, view: str, scenario: str
) -> DataFrame:
    """Debt service of the year per farm and its coverage by the farm's slice income."""
    ds = farm_debt_totals(instalments, loans, year)
    inc = (
        ledger.where(slice_predicate(year, view, scenario) & (F.col("direction") == INCOME))
        .groupBy("farm_id")
        .agg(money(F.sum("amount")).alias("income"))
    )
    out = ds.join(inc, "farm_id", "left")
    return out.withColumn("coverage_ratio", coverage(F.col("income"), F.col("debt_service")))


TERMS = ("principal", "annual_rate_pct", "n_instalments", "months_between", "grace_instalments", "schedule_shape",
         "first_due")

# One schedule per loan, built row by row inside the JVM with the SQL `aggregate` higher-order function; the
# accumulator carries the opening balance, so each row's interest is computed from the balance the earlier rows
# left. A schedule is bounded by its loan's instalment count.
_SCHEDULE_SQL = """
aggregate(
  sequence(1, n_instalments),
  named_struct('bal', cast(principal as decimal(18,2)),
               'rows', cast(array() as array<struct<instalment_no:int, opening_balance:decimal(18,2),
                                                   interest:decimal(18,2), principal:decimal(18,2)>>)),
  (acc, j) -> named_struct(
    'bal', cast(acc.bal - {prin} as decimal(18,2)),
    'rows', concat(acc.rows, array(named_struct(
        'instalment_no', j,
        'opening_balance', acc.bal,
        'interest', {intr},
        'principal', cast({prin} as decimal(18,2)))))),
  acc -> acc.rows)
"""
# Cents x thousandths of a percent x months, divided once: a decimal quotient would be rounded twice.
_INTEREST = (
    "cast(((2 * cast(acc.bal * 100 as decimal(20,0)) * cast(annual_rate_pct * 1000 as decimal(9,0)) * months_between"
    " + 1200000) div 2400000) * 0.01BD as decimal(18,2))"
)
_PRINCIPAL = """(case
  when j = n_instalments then acc.bal
  when schedule_shape = 'equal_principal' then
       case when j <= grace_instalments then cast(0 as decimal(18,2)) else _step end
  when schedule_shape = 'level_payment' then cast(_payment - {intr} as decimal(18,2))
  when schedule_shape = 'single_payment' then acc.bal
  else cast(0 as decimal(18,2)) end)"""


def amortization_schedule(loans: DataFrame) -> DataFrame:
    """Expand requested loans' terms into dated rows of opening balance, interest, principal and cash out.

    r = annual_rate_pct / 100 * months_between / 12 per period; interest is the opening balance times r, rounded half
    away from zero to cents. Equal principal pays P / (n - g) after g interest-only rows; level payment pays a fixed
    instalment P * r / (1 - (1 + r)^-n); single payment pays P at once; interest only pays P on the last row. The
    last row always takes the remaining balance, so principals add up to P. Row j is due first_due plus
    (j - 1) * months_between months, clamped to the month's end.
    """
    req = loans.where(F.col("status") == "requested")
    for c in TERMS:
        req = req.where(F.col(c).isNotNull())
    req = req.dropDuplicates(["loan_id"]).where(F.col("n_instalments") >= 1)
    rate = F.col("annual_rate_pct").cast("double") / 1200.0 * F.col("months_between")
    n = F.col("n_instalments")
    level = F.when(
        rate == 0, F.col("principal").cast("double") / n
    ).otherwise(F.col("principal").cast("double") * rate / (1 - F.pow(1 + rate, -n)))
    req = req.withColumn("_payment", F.round(level, 2).cast("decimal(18,2)"))
    ng = F.greatest(n - F.col("grace_instalments"), F.lit(1))
    req = req.withColumn("_step", F.round(F.col("principal") / ng, 2).cast("decimal(18,2)"))
    prin = _PRINCIPAL.format(intr=_INTEREST)
    sched = F.expr(_SCHEDULE_SQL.format(prin=prin, intr=_INTEREST))
    rows = req.select("loan_id", "first_due", "months_between", F.explode(sched).alias("r"))
    return rows.select(
        "loan_id",
        F.col("r.instalment_no").alias("instalment_no"),
        F.add_months("first_due", (F.col("r.instalment_no") - 1) * F.col("months_between")).alias("due_date"),
        F.col("r.opening_balance").alias("opening_balance"),
        F.col("r.interest").alias("interest"),
        F.col("r.principal").alias("principal"),
        (F.col("r.interest") + F.col("r.principal")).cast("decimal(18,2)").alias("cash_out"),
    )


def debt_projection(instalments: DataFrame, loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly debt cash out per farm from ``as_of``: stored schedules of existing loans plus projected ones."""
    owners = loan_owners(loans).select("loan_id", "farm_id")
    sched = (
        instalments.where(F.col("due_date") >= F.lit(as_of))
        .join(owners, "loan_id")
        .select("farm_id", "due_date", "cash_out", F.lit(True).alias("_stored"))
    )
    proj = (
        amortization_schedule(loans)
        .where(F.col("due_date") >= F.lit(as_of))
        .join(owners, "loan_id")
        .select("farm_id", "due_date", "cash_out", F.lit(False).alias("_stored"))
    )
    both = sched.unionByName(proj).withColumn("period", F.date_format("due_date", "yyyy-MM"))
    out = both.groupBy("farm_id", "period").agg(
        money(F.coalesce(F.sum(F.when(F.col("_stored"), F.col("cash_out"))), F.lit(0))).alias("scheduled_cash_out"),
        money(F.coalesce(F.sum(F.when(~F.col("_stored"), F.col("cash_out"))), F.lit(0))).alias("projected_cash_out"),
    )
    return out.withColumn("total_cash_out", money(F.col("scheduled_cash_out") + F.col("projected_cash_out")))


# Present value of a loan's flows at annual rate i: disbursement at t = 0 plus each cash out, discounted by
# (1 + i)^(days / 365). Bisection on (-0.99, 100) runs inside the JVM over the loan's own flow array; 100 halvings
# shrink the interval below double precision. If the ends have no change of sign between them, as with cash outs before
# the disbursement, the search starts from the lowest of 400 steps in 1 + i (2.3% each) that has one.
_STEP = "(0.01d * pow(10100d, {k} / 400d) - 1)"
_NPV = "(disbursed - aggregate(flows, 0d, (s, f) -> s + f.amt / pow(1 + {i}, f.t)))"
_IRR_SQL = """
aggregate(sequence(1, 100), named_struct('lo', from_rate, 'hi', to_rate),
  (acc, k) -> case when {npv_mid} * rising > 0
                   then named_struct('lo', acc.lo, 'hi', (acc.lo + acc.hi) / 2)
                   else named_struct('lo', (acc.lo + acc.hi) / 2, 'hi', acc.hi) end,
  acc -> (acc.lo + acc.hi) / 2)
"""


def loan_effective_rate(loans: DataFrame, instalments: DataFrame) -> DataFrame:
    """Effective annual cost of each disbursed loan from its disbursement and stored cash outs (an IRR).

    Present value increases with the rate when every cash out is positive, so a bisection over (-0.99, 100) finds
    the root. With several roots and no sign change between the ends, the lowest one found is returned; NULL when
    there is none or no usable instalment. Exact repeated rows count once.
    """
    disbursed = (
        loans.where(
            F.col("status").isin("active", "paid")
            & F.col("disbursed_on").isNotNull()
            & (F.col("disbursed_amount") > 0)
        )
        .groupBy("loan_id")
        .agg(F.min("disbursed_on").alias("disbursed_on"), F.min("disbursed_amount").alias("disbursed_amount"))
    )
    inst = instalments.distinct().where(F.col("cash_out").isNotNull() & F.col("due_date").isNotNull())
    flows = inst.join(disbursed, "loan_id").select(
        "loan_id",
        F.struct(
            (F.datediff("due_date", "disbursed_on").cast("double") / 365.0).alias("t"),
            F.col("cash_out").cast("double").alias("amt"),
        ).alias("f"),
    )
    # Flows sorted by time, so the floating-point sums do not depend on the order rows arrive in.
    grouped = flows.groupBy("loan_id").agg(F.array_sort(F.collect_list("f")).alias("flows"))
    d = disbursed.join(grouped, "loan_id", "left").withColumn("disbursed", F.col("disbursed_amount").cast("double"))
    npv_lo = _NPV.format(i="-0.99d")
    npv_hi = _NPV.format(i="100d")
    npv_mid = _NPV.format(i="((acc.lo + acc.hi) / 2)")
    plain = f"{npv_lo} < 0 and {npv_hi} > 0"
    at = lambda k: _NPV.format(i=_STEP.format(k=k))
    change = f"element_at(filter(sequence(0, 399), k -> signum({at('k')}) * signum({at('(k + 1)')}) < 0), 1)"
    d = d.withColumn("step", F.expr(f"case when flows is null or size(flows) = 0 then null when {plain} then -1 else try_{change} end"))
    d = d.withColumn("from_rate", F.expr(f"case when step < 0 then -0.99d else {_STEP.format(k='step')} end"))
    d = d.withColumn("to_rate", F.expr(f"case when step < 0 then 100d else {_STEP.format(k='(step + 1)')} end"))
    d = d.withColumn("rising", F.expr(f"signum({_NPV.format(i='to_rate')})"))
    has_root = F.col("step").isNotNull()
    irr = F.expr(_IRR_SQL.format(npv_mid=npv_mid))
    return d.select(
        "loan_id",
        F.when(has_root, irr).alias("effective_rate"),
        F.coalesce(F.size("flows").cast("bigint"), F.lit(0).cast("bigint")).alias("n_flows"),
    ).withColumn("n_flows", F.when(F.col("n_flows") < 0, F.lit(0).cast("bigint")).otherwise(F.col("n_flows")))


# Plain-SQL statements of the reports over the stored tables (2026; as of 2026-07-01; planned view, base scenario).
DEBT_SERVICE_SQL = """
select cast(sum(cash_out) as decimal(38,2)) as debt_service, cast(sum(interest) as decimal(38,2)) as interest,
       cast(sum(principal) as decimal(38,2)) as principal, cast(max(cash_out) as decimal(18,2)) as max_instalment
from instalments where due_date >= date '2026-01-01' and due_date < date '2027-01-01'
"""

PEAK_INSTALMENT_SQL = """
select cast(month(due_date) as int) as month_no, cast(cash_out as decimal(18,2)) as instalment
from instalments where due_date >= date '2026-01-01' and due_date < date '2027-01-01'
order by cash_out desc nulls first, due_date asc limit 1
"""

OUTSTANDING_DEBT_SQL = """
select cast(sum(principal) as decimal(38,2)) as principal, cast(count(*) as bigint) as n_instalments
from instalments where due_date >= date '2026-07-01'
"""

DEBT_MATURITY_SQL = """
select cast(year(due_date) as int) as due_year, cast(sum(principal) as decimal(38,2)) as principal,
       cast(count(*) as bigint) as n_instalments
from instalments where due_date >= date '2026-07-01' group by year(due_date)
"""

DEBT_COVERAGE_SQL = """
with i as (
  select sum(amount) as income from ledger_entries
  where fiscal_year = 2026 and direction = 'income' and view_name in ('planned','fixed')
    and scenario in ('base','fixed')),
d as (select sum(cash_out) as ds from instalments where due_date >= date '2026-01-01' and due_date < date '2027-01-01')
select case when ds <> 0 then cast(income as double) / cast(ds as double) end as coverage_ratio from i, d
"""

INSTALMENT_ENRICH_SQL = """
with o as (select loan_id, min(farm_id) as farm_id, min(holder) as holder from loans group by loan_id)
select i.*, o.farm_id, o.holder from instalments i left join o using (loan_id)
"""

FARM_DEBT_SERVICE_SQL = """
with o as (select loan_id, min(farm_id) as farm_id from loans group by loan_id),
d as (
  select o.farm_id, sum(cash_out) as ds, sum(interest) as it, sum(principal) as pr
  from instalments i join o using (loan_id)
  where due_date >= date '2026-01-01' and due_date < date '2027-01-01' group by o.farm_id),
inc as (
  select farm_id, sum(amount) as income from ledger_entries
  where fiscal_year = 2026 and direction = 'income' and view_name in ('planned','fixed')
    and scenario in ('base','fixed') group by farm_id)
select d.farm_id, cast(ds as decimal(38,2)) as debt_service, cast(it as decimal(38,2)) as interest,
       cast(pr as decimal(38,2)) as principal, cast(income as decimal(38,2)) as income,
       case when ds <> 0 then cast(income as double) / cast(ds as double) end as coverage_ratio
from d left join inc using (farm_id)
"""


def _half_away(n: str, d: str) -> str:
    """SQL: round(n / d) half away from zero for integers (d > 0)."""
    return f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"


# Recursive statement of the schedules in integer cents: interest = opening * rate * months / 1200 rounded.
_INT_C = _half_away("s.open_c * l.r_m * l.m", "cast(1200000 as hugeint)")
_PRIN_C = f"""(case when s.j = l.n then s.open_c
  when l.shape = 'equal_principal' then case when s.j <= l.g then 0 else l.step_c end
  when l.shape = 'level_payment' then l.pay_c - {_INT_C}
  when l.shape = 'single_payment' then s.open_c
  else 0 end)"""

AMORTIZATION_SCHEDULE_SQL = f"""
with recursive l as (
  select loan_id, first_due, n_instalments as n, months_between as m, grace_instalments as g, schedule_shape as shape,
    cast(principal * 100 as hugeint) as p_c, cast(annual_rate_pct * 1000 as hugeint) as r_m,
    {_half_away("cast(principal * 100 as hugeint)", "cast(greatest(n_instalments - grace_instalments, 1) as hugeint)")} as step_c,
    cast(round(case when annual_rate_pct = 0 then cast(principal as double) / n_instalments
                    else cast(principal as double) * (cast(annual_rate_pct as double) / 1200.0 * months_between)
                         / (1 - pow(1 + cast(annual_rate_pct as double) / 1200.0 * months_between, -n_instalments)) end, 2)
         * 100 as hugeint) as pay_c
  from (select *, row_number() over (partition by loan_id order by bank) as _rn from loans
        where status = 'requested' and principal is not null and annual_rate_pct is not null
          and n_instalments is not null and months_between is not null and grace_instalments is not null
          and schedule_shape is not null and first_due is not null)
  where _rn = 1 and n_instalments >= 1),
s(loan_id, j, open_c) as (
  select loan_id, 1, p_c from l
  union all
  select s.loan_id, s.j + 1, s.open_c - {_PRIN_C} from s join l using (loan_id) where s.j < l.n),
r as (
  select s.loan_id, s.j, (l.first_due + to_months(cast((s.j - 1) * l.m as integer)))::date as due_date, s.open_c,
         {_INT_C} as int_c, {_PRIN_C} as prin_c
  from s join l using (loan_id))
select loan_id, cast(j as int) as instalment_no, due_date,
  cast(cast(open_c as decimal(38,0)) * 0.01 as decimal(18,2)) as opening_balance,
  cast(cast(int_c as decimal(38,0)) * 0.01 as decimal(18,2)) as interest,
  cast(cast(prin_c as decimal(38,0)) * 0.01 as decimal(18,2)) as principal,
  cast(cast(int_c + prin_c as decimal(38,0)) * 0.01 as decimal(18,2)) as cash_out
from r
"""

DEBT_PROJECTION_SQL = f"""
with sched as ({AMORTIZATION_SCHEDULE_SQL.replace("with recursive", "with recursive", 1)}),
o as (select loan_id, min(farm_id) as farm_id from loans group by loan_id),
u as (
  select o.farm_id, strftime(i.due_date, '%Y-%m') as period, i.cash_out, true as stored
  from instalments i join o using (loan_id) where i.due_date >= date '2026-07-01'
  union all
  select o.farm_id, strftime(s.due_date, '%Y-%m'), s.cash_out, false
  from sched s join o using (loan_id) where s.due_date >= date '2026-07-01')
select farm_id, period,
  cast(coalesce(sum(cash_out) filter (where stored), 0) as decimal(38,2)) as scheduled_cash_out,
  cast(coalesce(sum(cash_out) filter (where not stored), 0) as decimal(38,2)) as projected_cash_out,
  cast(coalesce(sum(cash_out) filter (where stored), 0) + coalesce(sum(cash_out) filter (where not stored), 0)
       as decimal(38,2)) as total_cash_out
from u group by all
"""
