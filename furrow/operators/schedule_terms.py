"""The terms that bank schedules really follow, worked out from their instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import money

TOLERANCE = 1  # amounts this close count as equal


def recover_loan_terms(instalments: DataFrame, loans: DataFrame) -> DataFrame:
    """Shape, number of instalments, grace, principal and yearly rate of every schedule; orphans have no rate.

    Rows of one date are one instalment. The rate relates the interest to the balance and the days that it was owed. A schedule
    with an unknown date or amount gets NULLs. Each window covers one loan's schedule.
    """
    rows = instalments.select("loan_id", "due_date", "bank", "memo", "interest", "principal", "fees", "cash_out").distinct()
    gap = F.col("due_date").isNull() | F.col("interest").isNull() | F.col("principal").isNull()
    due = rows.groupBy("loan_id", "due_date").agg(
        F.sum("interest").alias("interest"), F.sum("principal").alias("principal"), F.max(gap.cast("int")).alias("gap")
    )
    start = loans.groupBy("loan_id").agg(F.min("disbursed_on").alias("start"))
    by_date = Window.partitionBy("loan_id").orderBy("due_date")
    until = by_date.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("loan_id")
    due = due.join(start, "loan_id", "left").select(
        "*",
        F.coalesce(F.lag("due_date").over(by_date), "start").alias("since"),
        (F.sum("principal").over(whole) - F.sum("principal").over(until) + F.col("principal")).alias("balance"),
        (F.max(F.abs("principal")).over(until) == 0).alias("leading"),
        F.lead("due_date").over(by_date).isNull().alias("last"),
        (F.col("interest") + F.col("principal")).alias("payment"),
    )
    repaid = F.when(~F.col("leading"), F.col("principal"))
    terms = due.groupBy("loan_id").agg(
        F.max("gap").alias("gap"),
        F.count("*").alias("n"),
        F.sum("principal").alias("total"),
        F.sum(F.col("leading").cast("long")).alias("grace"),
        F.max(((F.col("principal") != 0) & ~F.col("last")).cast("int")).alias("repaid_early"),
        (F.max(repaid) - F.min(repaid) <= TOLERANCE).alias("equal_principal"),
        (F.max("payment") - F.min("payment") <= TOLERANCE).alias("level"),
        F.sum("interest").cast("double").alias("interest"),
        F.sum(F.col("balance").cast("double") * F.datediff("due_date", "since")).alias("owed_days"),
        F.max(F.col("since").isNull().cast("int")).alias("no_start"),
    )
    shape = (
        F.when(F.col("total") == 0, "other")
        .when(F.col("n") == 1, "single_payment")
        .when(F.col("repaid_early") == 0, "interest_only")
        .when(F.col("equal_principal"), "equal_principal")
        .when(F.col("level"), "level_payment")
        .otherwise("other")
    )
    rate = F.when((F.col("no_start") == 0) & (F.col("owed_days") != 0), 100 * F.col("interest") / F.nullif(F.col("owed_days"), F.lit(0.0)) * 365)
    out = {
        "schedule_shape": shape,
        "n_instalments": F.col("n"),
        "grace_instalments": F.when(shape == "equal_principal", F.col("grace")).otherwise(F.lit(0).cast("long")),
        "principal": money(F.col("total")),
        "annual_rate_pct": rate,
    }
    return terms.select("loan_id", *[F.when(F.col("gap") == 0, c).alias(name) for name, c in out.items()])


RECOVER_LOAN_TERMS_SQL = """
with i as (
  select loan_id, due_date, sum(interest) as interest, sum(principal) as principal, bool_or(due_date is null or interest is null or principal is null) as gap
  from (select distinct * from instalments) group by all),
s as (select loan_id, min(disbursed_on) as start from loans group by all),
w as (
  select i.*, start, coalesce(lag(due_date) over d, start) as since, count(*) over l as n, row_number() over d as k, sum(principal) over l as total,
    sum(principal) over l - coalesce(sum(principal) over (partition by loan_id order by due_date rows between unbounded preceding and 1 preceding), 0) as balance,
    coalesce(max(abs(principal)) over (partition by loan_id order by due_date rows unbounded preceding), 0) = 0 as before_first
  from i left join s using (loan_id) window d as (partition by loan_id order by due_date nulls last), l as (partition by loan_id)),
t as (
  select loan_id, bool_or(gap) as gap, any_value(n) as n, any_value(total) as total, count(*) filter (where before_first) as grace,
    bool_and(principal = 0 or k = n) as only_last, max(principal) filter (where not before_first) - min(principal) filter (where not before_first) <= 1 as equal,
    max(interest + principal) - min(interest + principal) <= 1 as level, cast(sum(interest) as double) as interest,
    sum(cast(balance as double) * (due_date - since)) as owed, bool_or(since is null) as no_start
  from w group by loan_id),
x as (
  select *, case when total = 0 then 'other' when n = 1 then 'single_payment' when only_last then 'interest_only' when equal then 'equal_principal'
    when level then 'level_payment' else 'other' end as shape from t)
select loan_id, case when not gap then shape end as schedule_shape, case when not gap then n end as n_instalments,
  case when not gap then case when shape = 'equal_principal' then grace else 0 end end as grace_instalments,
  case when not gap then cast(total as decimal(38,2)) end as principal,
  case when not gap and not no_start and owed <> 0 then 100 * interest / owed * 365 end as annual_rate_pct
from x
"""
