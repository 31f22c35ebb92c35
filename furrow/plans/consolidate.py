"""One cash ledger from the sub-ledgers, with each source's view and the fixed scenario.

Sources: budget lines (planned expense in their execution month), current invoice lines (actual expense in the
month they fall due), loan schedules (fixed expense of the stored cash out), loan disbursements (fixed income),
payroll (fixed expense of the employer cost) and hand-entered movements (their own direction, category and view).
Rows whose farm, period or amount cannot be found are left out. Each source is one projection; the union is
written partitioned by fiscal year so ledger reports prune to one year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import slash_date
from furrow.operators.crops import budget_costing
from furrow.operators.debt import loan_owners
from furrow.operators.invoices import live_lines, with_due_on
from furrow.operators.payroll import employee_pay_types, payroll_run
from furrow.sources.store import VersionedStore, new_version

COLUMNS = ["farm_id", "fiscal_year", "period", "direction", "category", "amount", "view_name", "scenario", "source"]
DEBT_CATEGORY = "Deuda bancaria"
DISBURSEMENT_CATEGORY = "Desembolso crédito"
PAYROLL_CATEGORY = "Nómina"


def _rows(df: DataFrame, direction, category, view, source: str) -> DataFrame:
    out = df.select(
        "farm_id",
        F.col("period"),
        (direction if not isinstance(direction, str) else F.lit(direction)).alias("direction"),
        (category if not isinstance(category, str) else F.lit(category)).alias("category"),
        F.col("amount").cast("decimal(38,2)").alias("amount"),
        (view if not isinstance(view, str) else F.lit(view)).alias("view_name"),
        F.lit("fixed").alias("scenario"),
        F.lit(source).alias("source"),
    )
    out = out.where(F.col("farm_id").isNotNull() & F.col("period").isNotNull() & F.col("amount").isNotNull())
    return out.withColumn("fiscal_year", F.substring("period", 1, 4).cast("int")).select(*COLUMNS)


def consolidate_ledger(
    budget: DataFrame,
    cycles: DataFrame,
    lines: DataFrame,
    instalments: DataFrame,
    loans: DataFrame,
    timesheets: DataFrame,
    employees: DataFrame,
    misc: DataFrame,
) -> DataFrame:
    farms = cycles.select("cycle_id", "farm_id")
    bud = budget_costing(budget, cycles).join(farms, "cycle_id").withColumnRenamed("total", "amount")
    current = live_lines(lines, ["cycle_id", "invoice_date", "due_date", "category", "amount"])
    inv = with_due_on(current).join(farms, "cycle_id").withColumn("period", F.date_format("due_on", "yyyy-MM"))
    owners = loan_owners(loans).select("loan_id", "farm_id")
    debt = instalments.join(owners, "loan_id").select(
        "farm_id", F.date_format("due_date", "yyyy-MM").alias("period"), F.col("cash_out").alias("amount")
    )
    disb = (
        loans.where(F.col("disbursed_amount") > 0)
        .groupBy("loan_id")
        .agg(
            F.min("farm_id").alias("farm_id"),
            F.min("disbursed_on").alias("d"),
            F.min("disbursed_amount").alias("amount"),
        )
        .withColumn("period", F.date_format("d", "yyyy-MM"))
    )
    farms_of = employee_pay_types(employees).select("employee_id", "farm_id")
    pay = payroll_run(timesheets, employees).join(farms_of, "employee_id")
    pay = pay.select("farm_id", F.col("pay_period").alias("period"), F.col("employer_cost").alias("amount"))
    m = misc.withColumn("_d", slash_date(F.col("entry_date"))).where(F.col("_d").isNotNull())
    m = m.withColumn("period", F.date_format("_d", "yyyy-MM"))
    parts = [
        _rows(bud, "expense", F.col("category"), "planned", "budget"),
        _rows(inv, "expense", F.col("category"), "actual", "invoices"),
        _rows(debt, "expense", DEBT_CATEGORY, "fixed", "instalments"),
        _rows(disb, "income", DISBURSEMENT_CATEGORY, "fixed", "disbursements"),
        _rows(pay, "expense", PAYROLL_CATEGORY, "fixed", "payroll"),
        _rows(m, F.col("direction"), F.col("category"), F.col("view_name"), "misc"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_consolidated(ledger: DataFrame, target: str) -> DataFrame:
    """Write the consolidated ledger as a new committed version partitioned by fiscal year; return it read back."""
    store = VersionedStore(ledger.sparkSession, target)
    version = new_version()
    store.write("ledger", ledger, version, partition_by=["fiscal_year"])
    store.commit(version, "consolidate_ledger")
    return store.read("ledger", version).select(*COLUMNS)


def _consolidate_sql() -> str:
    from furrow.operators.crops import BUDGET_COSTING_SQL
    from furrow.operators.payroll import PAYROLL_RUN_SQL

    return f"""
with bc as ({BUDGET_COSTING_SQL}),
pr as ({PAYROLL_RUN_SQL}),
cy as (select cycle_id, farm_id from crop_cycles),
o as (select loan_id, min(farm_id) as farm_id from loans group by loan_id),
em as (select employee_id, min(farm_id) as farm_id from employees group by employee_id),
v as (
  select * from (
    select *, row_number() over (partition by line_id order by updated_at desc) as _rn from invoice_lines)
  where _rn = 1 and record_status <> 'anulada'),
u as (
  select cy.farm_id, bc.period, 'expense' as direction, bc.category, bc.total as amount, 'planned' as view_name,
         'budget' as source
  from bc join cy using (cycle_id)
  union all
  select cy.farm_id, strftime(coalesce(v.due_date, v.invoice_date + interval 120 day), '%Y-%m'), 'expense',
         v.category, v.amount, 'actual', 'invoices'
  from v join cy using (cycle_id)
  union all
  select o.farm_id, strftime(i.due_date, '%Y-%m'), 'expense', 'Deuda bancaria', i.cash_out, 'fixed', 'instalments'
  from instalments i join o using (loan_id)
  union all
  select min(farm_id), strftime(min(disbursed_on), '%Y-%m'), 'income', 'Desembolso crédito', min(disbursed_amount),
         'fixed', 'disbursements'
  from loans where disbursed_amount > 0 group by loan_id
  union all
  select em.farm_id, pr.pay_period, 'expense', 'Nómina', pr.employer_cost, 'fixed', 'payroll'
  from pr join em using (employee_id)
  union all
  select farm_id, strftime(try_strptime(entry_date, '%Y/%m/%d'), '%Y-%m'), direction, category, amount, view_name, 'misc'
  from misc_entries
  where regexp_full_match(entry_date, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
    and try_strptime(entry_date, '%Y/%m/%d') is not null)
select farm_id, cast(substr(period, 1, 4) as int) as fiscal_year, period, direction, category,
       cast(amount as decimal(38,2)) as amount, view_name, 'fixed' as scenario, source
from u where farm_id is not null and period is not null and amount is not null
"""


CONSOLIDATE_LEDGER_SQL = _consolidate_sql()


def with_harvest_income(consolidated: DataFrame, harvest: DataFrame) -> DataFrame:
    """The consolidated ledger plus expected harvest income rows (fixed view, one row per income scenario)."""
    h = harvest.select(
        "farm_id",
        F.substring("period", 1, 4).cast("int").alias("fiscal_year"),
        "period",
        "direction",
        F.lit("Cosecha").alias("category"),
        F.col("amount").cast("decimal(38,2)").alias("amount"),
        "view_name",
        "scenario",
        F.lit("harvest").alias("source"),
    )
    return consolidated.unionByName(h)


def _consolidated_board_sql() -> str:
    from furrow.operators.crops import SCENARIO_INCOME_SQL
    from furrow.operators.ledger import CASH_BOARD_SQL

    board = CASH_BOARD_SQL.strip()
    if not board.startswith("with s as ("):
        raise ValueError("the cash board statement must start with its first CTE")
    return f"""
with cl as ({CONSOLIDATE_LEDGER_SQL}),
si as ({SCENARIO_INCOME_SQL}),
ledger_entries as (
  select farm_id, fiscal_year, period, direction, amount, view_name, scenario from cl
  union all
  select farm_id, cast(substr(period, 1, 4) as int), period, direction, amount, view_name, scenario from si),
{board[len("with "):]}
"""


CONSOLIDATED_CASH_BOARD_SQL = _consolidated_board_sql()
