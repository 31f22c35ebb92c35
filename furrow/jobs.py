"""Standard jobs: each reads the stored tables under a root folder and runs one report with its usual parameters.

Every job has the signature ``job(spark, root, **params) -> DataFrame``; ``root`` holds one Parquet dataset per
table (see ``furrow.sources.tables``). Parameters default to the business's reporting year 2026, the base income
scenario and the mid-year cut-off 2026-07-01, and can be overridden per call.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from furrow.operators import (
    audit, corrections, crops, debt, fieldwork, harvest, inherited_debt, inputs, invoices, ledger, loan_terms, payroll, people,
    postings, privacy, sampling, schedule_terms, timeliness,
)
from furrow.plans import anonymize, consolidate, deferral, forecast, payment_model, payments, scorecard
from furrow.session import work_dir
from furrow.sources import csv_io, jdbc, landing, sheets
from furrow.streaming import boards
from furrow.streaming.sources import export_stream
from furrow.streaming.upserts import LatestVersionTable, LedgerUpsert
from furrow.sources.tables import FARM_TABLES, Tables

YEAR = 2026
AS_OF = dt.date(2026, 7, 1)
FIELD_AS_OF = dt.date(2026, 7, 8)


def _ledger(spark, root):
    return Tables(spark, root).ledger_entries


def ledger_slice(spark, root, year=YEAR, view="actual", scenario="high"):
    """Rows of one year, view and scenario; fixed rows always included, planned and actual never mixed."""
    return ledger.ledger_slice(_ledger(spark, root), year, view, scenario)


def monthly_cash_flow(spark, root, year=YEAR, view="planned", scenario="base"):
    """Income, expense, net flow and running balance per farm and month."""
    return ledger.monthly_cash_flow(_ledger(spark, root), year, view, scenario)


def liquidity_summary(spark, root, year=YEAR, view="planned", scenario="base"):
    """Lowest balance and its month, negative-flow months, December balance and peak balance per farm."""
    return ledger.liquidity_summary(_ledger(spark, root), year, view, scenario)


def cash_board(spark, root, year=YEAR, scenario="base"):
    """Planned and actual monthly cash side by side per farm, with the balance deviation."""
    return ledger.cash_board(_ledger(spark, root), year, scenario)


def profitability(spark, root, year=YEAR, view="actual", scenario="base"):
    """Cash income, expense, profit and margin per farm."""
    return ledger.profitability(_ledger(spark, root), year, view, scenario)


def budget_execution(spark, root, year=YEAR, scenario="base"):
    """Actual against planned income and expense per farm, as percentages."""
    return ledger.budget_execution(_ledger(spark, root), year, scenario)


def cost_structure(spark, root, year=YEAR, view="planned", scenario="base"):
    """Expense per category and its share of the farm's expense."""
    return ledger.cost_structure(_ledger(spark, root), year, view, scenario)


def cost_structure_grouped(spark, root, year=YEAR, view="planned", scenario="base"):
    """Cost structure with categories under one percent merged into one bucket."""
    return ledger.cost_structure_grouped(_ledger(spark, root), year, view, scenario)


def financing_windows(spark, root, year=YEAR, view="planned", scenario="base"):
    """Runs of months with a negative balance and the bridge finance each needs."""
    return ledger.financing_windows(_ledger(spark, root), year, view, scenario)


def calendar_rollup(spark, root, year=YEAR, view="planned", scenario="base"):
    """Quarterly income, expense and net flow per farm, empty quarters as zero."""
    return ledger.quarterly_rollup(_ledger(spark, root), year, view, scenario)


def kpi_matrix(spark, root, year=YEAR):
    """Liquidity and profit figures per farm for every view and scenario combination."""
    return ledger.kpi_matrix(_ledger(spark, root), year)


def plan_vs_actual_by_category(spark, root, year=YEAR, scenario="base"):
    """Planned against actual expense per farm and category."""
    return ledger.plan_vs_actual_by_category(_ledger(spark, root), year, scenario)


def ledger_label_audit(spark, root):
    """Every invalid direction, view or scenario value with its row count and amount."""
    return ledger.ledger_label_audit(_ledger(spark, root))


def debt_service(spark, root, year=YEAR):
    """The year's debt cash out, interest, principal and largest instalment."""
    return debt.debt_service(Tables(spark, root).instalments, year)


def peak_instalment(spark, root, year=YEAR):
    """The year's single largest instalment and its month."""
    return debt.peak_instalment(Tables(spark, root).instalments, year)


def outstanding_debt(spark, root, as_of=AS_OF):
    """Principal due on or after a date and the number of instalments behind it."""
    return debt.outstanding_debt(Tables(spark, root).instalments, as_of)


def debt_maturity(spark, root, as_of=AS_OF):
    """Outstanding principal and instalments by year of maturity."""
    return debt.debt_maturity(Tables(spark, root).instalments, as_of)


def debt_coverage(spark, root, year=YEAR, view="planned", scenario="base"):
    """How many times the slice's income covers the year's debt service."""
    t = Tables(spark, root)
    return debt.debt_coverage(t.ledger_entries, t.instalments, year, view, scenario)


def instalment_enrich(spark, root):
    """Each instalment with the farm and holder of its loan."""
    t = Tables(spark, root)
    return debt.instalment_enrich(t.instalments, t.loans).select(
        "loan_id", "due_date", "bank", "memo", "interest", "principal", "fees", "cash_out", "farm_id", "holder"
    )


def amortization_schedule(spark, root):
    """Dated instalments of interest and principal projected from requested loans' terms."""
    return debt.amortization_schedule(Tables(spark, root).loans)


def farm_debt_service(spark, root, year=YEAR, view="planned", scenario="base"):
    """Debt service per farm and its coverage by the farm's income."""
    t = Tables(spark, root)
    return debt.farm_debt_service(t.instalments, t.loans, t.ledger_entries, year, view, scenario)


def debt_projection(spark, root, as_of=AS_OF):
    """Monthly debt cash out per farm: stored schedules plus projected schedules of requested loans."""
    t = Tables(spark, root)
    return debt.debt_projection(t.instalments, t.loans, as_of)


def loan_effective_rate(spark, root):
    """Effective annual cost of each disbursed loan from its stored cash outs."""
    t = Tables(spark, root)
    return debt.loan_effective_rate(t.loans, t.instalments)


def invoice_upsert_view(spark, root):
    """Current version of every invoice line, computed without writing (``invoice_upsert`` keeps it as a table)."""
    return invoices.current_lines(Tables(spark, root).invoice_lines)


def invoice_normalize(spark, root):
    """Invoice quantities in base units (kg or l) and each line's due date."""
    return invoices.invoice_normalize(Tables(spark, root).invoice_lines)


def payables_aging(spark, root, as_of=AS_OF):
    """Unpaid invoice lines per farm on a date, by days past due."""
    t = Tables(spark, root)
    return invoices.payables_aging(t.invoice_lines, t.crop_cycles, as_of)


def supplier_spend_top(spark, root, year=YEAR):
    """The five suppliers each farm spent most with in a year, names unified."""
    t = Tables(spark, root)
    return invoices.supplier_spend_top(t.invoice_lines, t.crop_cycles, year)


def supplier_concentration(spark, root, year=YEAR):
    """Each farm's dependence on its suppliers: top supplier's share of spend and the Herfindahl index."""
    t = Tables(spark, root)
    return invoices.supplier_concentration(t.invoice_lines, t.crop_cycles, year)


def payment_delay_by_supplier(spark, root):
    """Paid lines, mean days paid after the due date and share paid late, per supplier."""
    return invoices.payment_delay_by_supplier(Tables(spark, root).invoice_lines)


def invoice_ledger_reconciliation(spark, root):
    """Invoice spend against the ledger's invoice rows per farm and month."""
    t = Tables(spark, root)
    return invoices.invoice_ledger_reconciliation(t.invoice_lines, t.crop_cycles, t.ledger_entries)


def budget_costing(spark, root):
    """Cost per hectare and total of each budget line, honouring manual overrides."""
    t = Tables(spark, root)
    return crops.budget_costing(t.budget_lines, t.crop_cycles)


def cycle_cost(spark, root):
    """Budgeted against invoiced cost per crop cycle and category."""
    t = Tables(spark, root)
    return crops.cycle_cost(t.budget_lines, t.crop_cycles, t.invoice_lines)


def cost_per_hectare(spark, root):
    """Budgeted and invoiced cost per hectare of every crop cycle."""
    t = Tables(spark, root)
    return crops.cost_per_hectare(t.budget_lines, t.crop_cycles, t.invoice_lines)


def cost_per_ha_percentiles(spark, root):
    """Approximate quartiles of invoiced cost per hectare per crop and year."""
    t = Tables(spark, root)
    return crops.cost_per_ha_percentiles(t.budget_lines, t.crop_cycles, t.invoice_lines)


def scenario_income(spark, root):
    """Expected harvest income per cycle under each price scenario, as fixed ledger rows."""
    t = Tables(spark, root)
    return crops.scenario_income(t.crop_cycles, t.price_scenarios)


def break_even_price(spark, root):
    """Sale price per tonne at which each cycle's harvest pays its budget, against the base price."""
    t = Tables(spark, root)
    return crops.break_even_price(t.budget_lines, t.crop_cycles, t.price_scenarios)


def input_use_vs_budget(spark, root):
    """Inputs applied in the field against the budgeted quantities per cycle."""
    t = Tables(spark, root)
    return crops.input_use_vs_budget(t.budget_lines, t.crop_cycles, t.field_log)


def task_schedule(spark, root):
    """The twelve planned field tasks of every sown lot."""
    return fieldwork.task_schedule(Tables(spark, root).field_log)


def task_status(spark, root, as_of=FIELD_AS_OF):
    """Status, delay and crop age of every planned field task on a date."""
    return fieldwork.task_status(Tables(spark, root).field_log, as_of)


def lot_profitability(spark, root):
    """Cycle cost allocated to lots by area, against each lot's expected income."""
    t = Tables(spark, root)
    return fieldwork.lot_profitability(t.field_log, t.budget_lines, t.crop_cycles, t.invoice_lines, t.price_scenarios)


def conform_timesheets(spark, root):
    """Typed timesheet rows: month, day count and SI/NO flags parsed."""
    return payroll.conform_timesheets(Tables(spark, root).timesheets)


def payroll_run(spark, root):
    """Gross pay, contributions, accruals, deductions, net pay and employer cost per timesheet row."""
    t = Tables(spark, root)
    return payroll.payroll_run(t.timesheets, t.employees)


def provision_balances(spark, root):
    """Accrued, paid and owed amounts of four employee benefits per employee."""
    t = Tables(spark, root)
    return payroll.provision_balances(t.timesheets, t.employees, t.benefit_payments)


def payroll_cost_by_farm(spark, root):
    """Employer payroll cost and headcount per farm, month and view."""
    t = Tables(spark, root)
    return payroll.payroll_cost_by_farm(t.timesheets, t.employees)


def _farm_tables(spark, root, names=FARM_TABLES):
    t = Tables(spark, root)
    return {n: t[n] for n in names}


def schema_audit(spark, root):
    """Every column's type and nullability per table, with unparseable value counts."""
    return audit.schema_audit(spark, _farm_tables(spark, root))


INTEGRITY_TABLES = (
    "ledger_entries", "misc_entries", "loans", "instalments", "crop_cycles", "invoice_lines", "budget_lines",
    "employees", "timesheets", "field_log",
)
CONSTRAINT_TABLES = (
    "loans", "instalments", "crop_cycles", "invoice_lines", "budget_lines", "employees", "timesheets",
    "benefit_payments", "field_log", "misc_entries",
)


def integrity_audit(spark, root):
    """Unparseable values, orphan keys, repeated keys and critical NULLs as one findings table."""
    return audit.integrity_audit(spark, _farm_tables(spark, root, INTEGRITY_TABLES))


def constraint_violations(spark, root):
    """Type, key, not-null and foreign-key violations of the landing tables."""
    return audit.constraint_violations(_farm_tables(spark, root, CONSTRAINT_TABLES))


def misc_entry_rejects(spark, root):
    """Hand-entered movements that cannot be loaded, with the reason for each."""
    return audit.misc_entry_rejects(Tables(spark, root).misc_entries)


def audit_sample(spark, root, rate=0.05, seed=2026):
    """A reproducible random sample of each farm's hand-entered expenses for receipt review."""
    return sampling.audit_sample(Tables(spark, root).misc_entries, rate, seed)


def expense_amount_quantiles(spark, root, year=YEAR):
    """Approximate median and 90th percentile of single expense amounts per category."""
    return sampling.expense_amount_quantiles(Tables(spark, root).ledger_entries, year)


def distinct_counterparties_approx(spark, root):
    """Approximate number of distinct counterparties each farm pays by hand."""
    return sampling.distinct_counterparties_approx(Tables(spark, root).misc_entries)


def late_entry_report(spark, root):
    """Ledger rows entered after the month following their period, per farm and period."""
    return timeliness.late_entry_report(Tables(spark, root).ledger_entries)


def person_clusters(spark, root):
    """Employee records linked into one person through shared identity numbers or accounts."""
    return people.person_clusters(Tables(spark, root).employees)


def farm_scorecard(spark, root, year=YEAR, view="planned", scenario="base"):
    """One line per farm: cash, profit, debt service, coverage and largest cost category."""
    t = Tables(spark, root)
    return scorecard.farm_scorecard(t.ledger_entries, t.instalments, t.loans, year, view, scenario)


SECRET_ENV = "FURROW_PSEUDONYM_SECRET"


def _secret(secret):
    secret = secret or os.environ.get(SECRET_ENV)
    if not secret:
        raise KeyError(f"set {SECRET_ENV} (the pseudonymisation secret) or pass secret=")
    return secret


def csv_export_misc_entries(spark, root, target=None):
    """Export hand-entered movements to CSV and return the file read back (all columns as text)."""
    return csv_io.csv_round_trip(Tables(spark, root).misc_entries, target or work_dir(spark, "misc_entries_csv"))


def full_refresh_load(spark, root, target=None):
    """Validate and publish all farm tables from the landing tables under ``root``; returns the load report."""
    return landing.full_refresh_load(spark, root, target or work_dir(spark, "published"))


def import_movement_sheet(spark, root, target=None):
    """Hand-entered movements from the spreadsheet's own export; rows that cannot be read go to a quarantine."""
    sheet = Tables(spark, root).sheet_movements
    return sheets.import_sheet(sheet, sheets.MOVEMENTS, target or work_dir(spark, "movement_sheet"), "sheet_movements")


def import_task_sheet(spark, root, target=None):
    """Field tasks from the spreadsheet's own export, exact repeats once."""
    sheet = Tables(spark, root).sheet_tasks.distinct()
    return sheets.import_sheet(sheet, sheets.TASKS, target or work_dir(spark, "task_sheet"), "sheet_tasks")


def database_append(spark, root, run_id=None):
    """Append the validated farm tables to the database named by the FURROW_JDBC_* environment settings.

    A rerun with the same ``run_id`` skips the tables that were finished.
    """
    url, props, prefix = jdbc.settings_from_env()
    tables = landing.manifest_check(spark, root)
    good = {t: g for t, (g, _) in landing.validate(tables).items()}
    return jdbc.database_append(spark, good, url, props, prefix, run_id=run_id)


PRIVACY_TABLES = ("employees", "misc_entries", "invoice_lines", "loans", "instalments", "field_log")


def anonymize_dataset(spark, root, target=None, secret=None):
    """Write all farm tables, masked or not, under a new folder; returns the policy report."""
    tables = _farm_tables(spark, root)
    return anonymize.anonymize_dataset(spark, tables, target or work_dir(spark, "anonymized"), _secret(secret))


def pseudonymize_names(spark, root, secret=None):
    """Invented names for every person and company name, stable for a secret."""
    tables = _farm_tables(spark, root, PRIVACY_TABLES)
    cols = [(t, c, r) for t, c, r in anonymize.POLICY if r in ("person", "company")]
    return privacy.pseudonymize_names(tables, cols, _secret(secret))


def pseudonymize_banks(spark, root):
    """Fictitious labels for bank names, dealt round-robin in order of first appearance."""
    t = Tables(spark, root)
    return privacy.bank_labels([(t[name], order) for name, order in anonymize.BANK_ORDER])


def surrogate_loan_keys(spark, root):
    """Consecutive replacement loan ids, register first, so joins and orphans survive."""
    t = Tables(spark, root)
    return privacy.surrogate_loan_keys(t.loans, t.instalments)


def rewrite_sheet_names(spark, root):
    """Schedule sheet names rewritten to carry the replacement loan id."""
    t = Tables(spark, root)
    return privacy.rewrite_sheet_names(t.loans, privacy.surrogate_loan_keys(t.loans, t.instalments))


def mask_digits(spark, root, secret=None):
    """Identity and account numbers replaced with invented digits of the same length."""
    return privacy.mask_digits(Tables(spark, root).employees, _secret(secret))


def _ledger_upsert(spark, root, target, checkpoint):
    target = target or work_dir(spark, "current_ledger")
    up = LedgerUpsert(spark, target)
    up.run(export_stream(spark, root, "ledger_entries"), checkpoint or f"{target}/_checkpoint")
    return up


def ledger_upsert(spark, root, target=None, checkpoint=None):
    """Merge ledger exports under ``root`` into the current ledger (latest recorded version per entry)."""
    return _ledger_upsert(spark, root, target, checkpoint).current()


def monthly_totals_upsert(spark, root, target=None, checkpoint=None):
    """Ledger totals per farm, month, direction, view and scenario, maintained batch by batch."""
    return _ledger_upsert(spark, root, target, checkpoint).totals()


def invoice_upsert(spark, root, target=None, checkpoint=None):
    """Merge invoice-line exports into the current invoice table (latest version per line)."""
    target = target or work_dir(spark, "current_invoices")
    table = LatestVersionTable(spark, target, "line_id", "updated_at", "invoice_lines")
    table.run(export_stream(spark, root, "invoice_lines"), checkpoint or f"{target}/_checkpoint")
    return table.current()


def streaming_cash_board(spark, root, year=YEAR, scenario="base", target=None, checkpoint=None):
    """The cash board kept current from a stream of ledger exports, late rows included."""
    target = target or work_dir(spark, "cash_board")
    return boards.streaming_cash_board(
        spark, export_stream(spark, root, "ledger_entries"), year, scenario,
        target, checkpoint or f"{target}/_checkpoint",
    )


def streaming_invoice_status(spark, root, target=None, checkpoint=None):
    """Current payment status of every invoice line from a stream of line versions."""
    target = target or work_dir(spark, "invoice_status")
    return boards.streaming_invoice_status(
        spark, export_stream(spark, root, "invoice_lines"),
        target, checkpoint or f"{target}/_checkpoint",
    )


def late_entry_alerts(spark, root, target=None, checkpoint=None):
    """One alert per late ledger row from a stream of exports, emitted once."""
    target = target or work_dir(spark, "late_alerts")
    return boards.late_entry_alerts(
        spark, export_stream(spark, root, "ledger_entries"),
        target, checkpoint or f"{target}/_checkpoint",
    )


def consolidate_ledger(spark, root, target=None):
    """One cash ledger built from the sub-ledgers, written partitioned by fiscal year."""
    t = Tables(spark, root)
    led = consolidate.consolidate_ledger(
        t.budget_lines, t.crop_cycles, t.invoice_lines, t.instalments, t.loans, t.timesheets, t.employees,
        t.misc_entries,
    )
    return consolidate.write_consolidated(led, target or work_dir(spark, "consolidated_ledger"))


def consolidated_cash_board(spark, root, year=YEAR, scenario="base"):
    """Cash board over the ledger rebuilt from the sub-ledgers plus expected harvest income, to compare with the
    cash-flow sheet's own board."""
    t = Tables(spark, root)
    led = consolidate.consolidate_ledger(
        t.budget_lines, t.crop_cycles, t.invoice_lines, t.instalments, t.loans, t.timesheets, t.employees,
        t.misc_entries,
    )
    rows = consolidate.with_harvest_income(led, crops.scenario_income(t.crop_cycles, t.price_scenarios))
    return ledger.cash_board(rows, year, scenario)


# With a single year of history a calendar month counts half, and the series' own monthly mean the other half.
FORECAST_SHRINK = 1.0


def cash_flow_forecast(spark, root, cutoff=AS_OF, shrink=FORECAST_SHRINK):
    """Monthly net cash-flow forecast for the next twelve months per farm, view and scenario."""
    return forecast.cash_flow_forecast(Tables(spark, root).ledger_entries, cutoff, shrink=shrink)


def forecast_backtest(spark, root, cutoff=AS_OF, shrink=FORECAST_SHRINK):
    """Held-out error of the cash-flow forecast per farm, view and scenario over the twelve months before a date."""
    return forecast.forecast_backtest(Tables(spark, root).ledger_entries, cutoff, shrink=shrink)


def payment_delay_model(spark, root, as_of=AS_OF):
    """Predicted days late and payment date of every invoice line unpaid on a date."""
    t = Tables(spark, root)
    return payment_model.payment_delay_model(t.invoice_lines, t.crop_cycles, as_of)


def ledger_change_log(spark, root):
    """Every later correction of a ledger entry, with the amount before and after and the columns that changed."""
    return corrections.ledger_change_log(_ledger(spark, root))


def harvest_income_variance(spark, root):
    """Why each lot's harvest brought more or less than planned: tonnes or price."""
    t = Tables(spark, root)
    return harvest.harvest_income_variance(t.lot_sales, t.field_log, t.crop_cycles, t.price_scenarios)


def price_scenario_signal(spark, root):
    """The price scenario that the harvest sales of each product and month follow."""
    t = Tables(spark, root)
    return harvest.price_scenario_signal(t.lot_sales, t.price_scenarios)


def inherited_debt_release(spark, root, as_of=AS_OF):
    """Weight of the inherited-debt agreement in each farm's costs, its end and the cash that frees."""
    return inherited_debt.inherited_debt_release(_ledger(spark, root), as_of)


def loan_charge_audit(spark, root):
    """Interest charged on each loan against its agreed terms, and money taken that no column explains."""
    t = Tables(spark, root)
    return loan_terms.loan_charge_audit(t.instalments, t.loan_terms)


def early_repayment_plan(spark, root, as_of=AS_OF):
    """Extra income of the high-price scenario spent on each farm's dearest loans."""
    t = Tables(spark, root)
    return loan_terms.early_repayment_plan(t.ledger_entries, t.loans, t.loan_terms, t.instalments, as_of)


def supplier_deferral_plan(spark, root, as_of=AS_OF):
    """Open supplier invoices spread over up to three years, so that cash stays positive under low prices."""
    t = Tables(spark, root)
    return deferral.supplier_deferral_plan(t.invoice_lines, t.crop_cycles, t.ledger_entries, as_of)


def lot_cost_postings(spark, root):
    """Every supplier invoice line posted to the lots of its cycle, in whole cents."""
    t = Tables(spark, root)
    return postings.lot_cost_postings(t.invoice_lines, t.field_log)


def recover_loan_terms(spark, root):
    """Shape and yearly rate of every bank schedule, from its instalments alone."""
    t = Tables(spark, root)
    return schedule_terms.recover_loan_terms(t.instalments, t.loans)


def payment_calendar(spark, root, as_of=AS_OF):
    """What each farm must pay to banks and suppliers, week by week."""
    t = Tables(spark, root)
    return payments.payment_calendar(t.instalments, t.loans, t.invoice_lines, t.crop_cycles, as_of)


def year_end_headroom(spark, root, year=YEAR):
    """Cash left at the year's end once planned costs are paid, per farm and price scenario."""
    return payments.year_end_headroom(_ledger(spark, root), year)


def input_price_comparison(spark, root, year=YEAR):
    """What each farm pays for an input against all farms, and the cheapest supplier."""
    t = Tables(spark, root)
    return inputs.input_price_comparison(t.invoice_lines, t.crop_cycles, year)


def cost_yield_response(spark, root):
    """Whether spending more per hectare brings a bigger harvest, per crop and year."""
    t = Tables(spark, root)
    return inputs.cost_yield_response(t.crop_cycles, t.invoice_lines, t.field_log, t.lot_sales)
