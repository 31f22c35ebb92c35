"""Physical-plan checks over every job that builds its result lazily: the plans stay inside the JVM, never pair
rows with a cartesian or nested-loop join, aggregate map-side before shuffling, and push ledger filters to the scan."""

import os
import re

import pytest

from furrow import jobs

LAZY = [
    "ledger_slice", "monthly_cash_flow", "liquidity_summary", "cash_board", "profitability", "budget_execution",
    "cost_structure", "cost_structure_grouped", "financing_windows", "calendar_rollup", "kpi_matrix",
    "plan_vs_actual_by_category", "ledger_label_audit", "debt_service", "peak_instalment", "outstanding_debt",
    "debt_maturity", "debt_coverage", "instalment_enrich", "amortization_schedule", "farm_debt_service",
    "debt_projection", "loan_effective_rate", "invoice_normalize", "payables_aging", "supplier_spend_top",
    "payment_delay_by_supplier", "supplier_concentration", "invoice_ledger_reconciliation", "budget_costing", "cycle_cost", "cost_per_hectare",
    "cost_per_ha_percentiles", "scenario_income", "break_even_price", "input_use_vs_budget", "task_schedule",
    "task_status", "lot_profitability", "conform_timesheets", "payroll_run", "provision_balances",
    "payroll_cost_by_farm", "integrity_audit", "constraint_violations", "misc_entry_rejects", "audit_sample",
    "expense_amount_quantiles", "distinct_counterparties_approx", "late_entry_report", "farm_scorecard",
    "surrogate_loan_keys", "rewrite_sheet_names", "cash_flow_forecast", "consolidated_cash_board",
    "ledger_change_log", "harvest_income_variance", "price_scenario_signal", "inherited_debt_release", "loan_charge_audit",
    "early_repayment_plan", "supplier_deferral_plan",
]
LEDGER_REPORTS = [
    "monthly_cash_flow", "liquidity_summary", "cash_board", "profitability", "budget_execution", "cost_structure",
    "cost_structure_grouped", "financing_windows", "calendar_rollup", "kpi_matrix", "plan_vs_actual_by_category",
]


def _plan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_jvm_without_pairing_joins(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", LEDGER_REPORTS)
def test_ledger_reports_aggregate_before_shuffle_and_push_filters(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert "partial_sum" in plan
    pushed = re.findall(r"PushedFilters: \[([^\]\n]*)", plan)
    assert any("EqualTo(fiscal_year,2026)" in p for p in pushed)
