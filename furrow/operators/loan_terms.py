"""Loans against their agreed terms: what banks charged too much, and which loans to repay first.

Terms hold from their start date until the loan's next ones. A loan has few of them, so they travel as one sorted array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.labels import INCOME, view_is
from furrow.functions.money import money
from furrow.operators.debt import loan_owners
from furrow.operators.running import total_before


def _terms(terms: DataFrame) -> DataFrame:
    """(loan_id, terms): the loan's terms from the earliest to the latest."""
    each = F.struct("valid_from", "principal", "annual_rate_pct", "months_between")
    return terms.groupBy("loan_id").agg(F.array_sort(F.collect_set(each)).alias("terms"))


def _in_force(day: Column) -> Column:
    """The terms with the latest start on or before ``day``; null if none."""
    return F.try_element_at(F.filter("terms", lambda t: t["valid_from"] <= day), F.lit(-1))


def loan_charge_audit(instalments: DataFrame, terms: DataFrame) -> DataFrame:
    """Interest charged on each loan against the interest its terms allow, and money taken that no column explains.

    The agreed interest of an instalment is the balance before its due date at the rate in force, rounded half away from
    zero to cents. It is unknown (NULL) for the whole loan if an instalment lacks its date, interest, principal or terms.
    Instalments of one day are summed up first: a running balance then needs one row per loan and day.
    """
    gap = F.col("cash_out") - F.col("interest") - F.col("principal") - F.coalesce(F.col("fees"), F.lit(0))
    days = instalments.distinct().groupBy("loan_id", "due_date").agg(
        F.sum("interest").alias("interest"),
        F.sum("principal").alias("principal"),
        F.sum(gap).alias("unexplained"),
        F.count("*").alias("n"),
        F.max(F.col("due_date").isNull() | F.col("interest").isNull() | F.col("principal").isNull()).alias("unknown"),
    )
    earlier = Window.partitionBy("loan_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("repaid", F.coalesce(F.sum("principal").over(earlier), F.lit(0)))
    days = days.join(_terms(terms), "loan_id", "left").withColumn("term", _in_force(F.col("due_date")))
    balance = F.try_element_at("terms", F.lit(1))["principal"] - F.col("repaid")
    # Cents x thousandths of a percent x months over 100,000 x 12, so that one division does all the rounding.
    product = (balance * 100).cast("decimal(24,0)") * (F.col("term.annual_rate_pct") * 1000).cast("decimal(6,0)") * F.col("term.months_between").cast("decimal(5,0)")
    days = days.withColumn("product", product)
    cents = F.expr("cast(signum(product) as int) * ((2 * abs(product) + 1200000) div 2400000)")
    days = days.withColumn("agreed", cents.cast("decimal(20,0)") * F.col("n"))
    out = days.groupBy("loan_id").agg(
        money(F.sum("interest")).alias("interest_charged"),
        F.when(~F.max(F.col("unknown") | F.col("agreed").isNull()), money(F.sum("agreed") * F.lit(0.01).cast("decimal(3,2)"))).alias("interest_agreed"),
        money(F.sum("unexplained")).alias("unexplained"),
    )
    excess = money(F.col("interest_charged") - F.col("interest_agreed")).alias("excess_interest")
    return out.select("loan_id", "interest_charged", "interest_agreed", excess, "unexplained")


def early_repayment_plan(ledger: DataFrame, loans: DataFrame, terms: DataFrame, instalments: DataFrame, as_of: dt.date) -> DataFrame:
    """Each farm's extra income of the high-price scenario, spent on its dearest active loans first.

    The extra is the planned income of ``as_of``'s year under the high scenario less that under the base one. Loans are
    repaid by falling interest rate (unknown rates last) until the extra is used up; later ones get 0.
    """
    planned = (F.col("fiscal_year") == as_of.year) & (F.col("direction") == INCOME) & view_is("planned") & F.col("scenario").isin("high", "base")
    signed = F.when(F.col("scenario") == "high", F.col("amount")).otherwise(-F.col("amount"))
    extra = ledger.where(planned).groupBy("farm_id").agg(F.sum(signed).alias("extra")).where("extra > 0")
    due = instalments.where(F.col("due_date") >= F.lit(as_of)).distinct()
    due = due.groupBy("loan_id").agg(F.sum("principal").alias("outstanding")).where("outstanding > 0")
    owed = (
        loan_owners(loans.where("status = 'active'"))
        .join(due, "loan_id")
        .join(extra, "farm_id")
        .join(_terms(terms), "loan_id", "left")
        .select("farm_id", "loan_id", "extra", money(F.col("outstanding")).alias("outstanding"), _in_force(F.lit(as_of))["annual_rate_pct"].alias("annual_rate_pct"))
    )
    ranked = total_before(owed, "farm_id", "annual_rate_pct", [F.col("loan_id")], "outstanding", descending=True)
    left = F.greatest(F.col("extra") - F.col("amount_before"), F.lit(0))
    ranked = ranked.withColumn("repayment", money(F.least(F.col("outstanding"), left)))
    # Amount x percent is the saving in cents, so it is rounded to a whole number.
    saving = F.round(F.col("repayment") * F.col("annual_rate_pct"), 0).cast("decimal(36,0)") * F.lit(0.01).cast("decimal(2,2)")
    return ranked.select(
        "farm_id", (F.col("rows_before") + 1).cast("int").alias("repay_order"), "loan_id", "annual_rate_pct", "outstanding", "repayment",
        money(saving).alias("yearly_saving"),
    )


LOAN_CHARGE_AUDIT_SQL = """
with i as (select distinct * from instalments),
b as (
  select i.*, (select arg_min(principal, valid_from) from loan_terms t where t.loan_id = i.loan_id)
              - coalesce((select sum(e.principal) from i e where e.loan_id = i.loan_id and e.due_date < i.due_date), 0) as balance
  from i),
r as (
  select b.*, t.annual_rate_pct as rate, t.months_between as months
  from b left join lateral (
    select annual_rate_pct, months_between from loan_terms t
    where t.loan_id = b.loan_id and t.valid_from <= b.due_date order by valid_from desc limit 1) t on true),
a as (
  select *, cast(balance * 100 as hugeint) * cast(rate * 1000 as hugeint) * months as x from r),
c as (
  select *, cast(sign(x) * ((2 * abs(x) + 1200000) // 2400000) as decimal(30,0)) as cents from a),
s as (
  select loan_id, sum(interest) as charged, sum(cents) * 0.01 as agreed,
         bool_or(due_date is null or interest is null or principal is null or cents is null) as unknown,
         sum(cash_out - interest - principal - coalesce(fees, 0)) as unexplained
  from c group by loan_id)
select loan_id, cast(charged as decimal(38,2)) as interest_charged,
       cast(case when not unknown then agreed end as decimal(38,2)) as interest_agreed,
       cast(charged - case when not unknown then agreed end as decimal(38,2)) as excess_interest,
       cast(unexplained as decimal(38,2)) as unexplained
from s
"""

EARLY_REPAYMENT_PLAN_SQL = """
with x as (
  select farm_id, sum(case scenario when 'high' then amount else -amount end) as extra from ledger_entries
  where fiscal_year = 2026 and direction = 'income' and view_name in ('planned', 'fixed') and scenario in ('high', 'base')
  group by farm_id having extra > 0),
o as (
  select loan_id, sum(principal) as outstanding from (select distinct * from instalments)
  where due_date >= date '2026-07-01' group by loan_id having outstanding > 0),
l as (select loan_id, min(farm_id) as farm_id from loans where status = 'active' group by loan_id),
t as (
  select loan_id, arg_max(struct_pack(rate := annual_rate_pct), valid_from).rate as rate from loan_terms
  where valid_from <= date '2026-07-01' group by loan_id),
r as (
  select farm_id, loan_id, rate, outstanding, extra, row_number() over w as n, sum(outstanding) over w - outstanding as before
  from l join o using (loan_id) join x using (farm_id) left join t using (loan_id)
  window w as (partition by farm_id order by rate desc nulls last, loan_id rows unbounded preceding)),
p as (select *, least(outstanding, greatest(extra - before, 0)) as repayment from r)
select farm_id, cast(n as int) as repay_order, loan_id, rate as annual_rate_pct, cast(outstanding as decimal(38,2)) as outstanding,
       cast(repayment as decimal(38,2)) as repayment,
       cast(round(cast(repayment as decimal(24,2)) * rate, 0) * 0.01 as decimal(38,2)) as yearly_saving
from p
"""
