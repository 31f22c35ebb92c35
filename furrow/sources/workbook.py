"""Loads the ten spreadsheet exports of the farm workbooks, as they come, into typed and linked tables.

Each export is a CSV file under its sheet's own headers; the layouts below name the column that each header fills. Headers
that a layout does not name are ignored, and columns without a header stay NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.csv_io import csv_scan
from furrow.sources.landing import MissingLandingTables, publish, with_parents
from furrow.sources.sheets import MOVEMENTS, TASKS, Cell, layout, read_sheet, with_status
from furrow.sources.store import VersionedStore

DIRECTIONS = {"Ingreso": "income", "Egreso": "expense"}
VIEWS = {"Proyectado": "planned", "Ejecutado": "actual", "Fijo": "fixed"}
SCENARIOS = {"Bajo": "low", "Base": "base", "Alto": "high", "Fijo": "fixed"}

# Header of the sheet: column of the table.
HEADERS = {
    "ledger_entries": {
        "ID_Movimiento": "entry_id", "ID_Finca": "farm_id", "Anio": "fiscal_year", "Mes": "period", "Tipo": "direction", "Categoria": "category",
        "Valor": "amount", "Estado_movimiento": "view_name", "Escenario": "scenario", "Origen": "source_sheet", "Observaciones": "memo",
        "Fecha_registro": "recorded_at",
    },
    "loans": {
        "ID_Credito": "loan_id", "ID_Finca": "farm_id", "Banco": "bank", "Nombre_hoja_amortizacion": "sheet_name", "Titular": "holder",
        "Estado": "status", "Fecha_desembolso": "disbursed_on", "Monto_desembolso": "disbursed_amount", "Capital": "principal",
        "Tasa_anual": "annual_rate_pct", "Cuotas": "n_instalments", "Meses_entre_cuotas": "months_between", "Cuotas_gracia": "grace_instalments",
        "Tipo_amortizacion": "schedule_shape", "Primer_vencimiento": "first_due",
    },
    "instalments": {
        "ID_Credito": "loan_id", "Fecha": "due_date", "Banco": "bank", "Concepto": "memo", "Intereses": "interest", "Abono_capital": "principal",
        "FAG_seguros": "fees", "Salida_caja": "cash_out",
    },
    "invoice_lines": {
        "ID_Factura": "line_id", "ID_Cultivo": "cycle_id", "Numero_factura": "invoice_no", "Fecha_factura": "invoice_date", "Proveedor": "supplier",
        "Titular_factura": "holder", "Concepto": "item", "Categoria": "category", "Cantidad": "quantity", "Unidad_comercial": "pack_unit",
        "Valor_factura": "amount", "Fecha_vencimiento": "due_date", "Estado": "status", "Estado_registro": "record_status",
        "Fecha_pago_real": "paid_on", "Observaciones": "notes", "Fecha_actualizacion": "updated_at",
    },
    "budget_lines": {
        "ID_Costo": "cost_id", "ID_Cultivo": "cycle_id", "Actividad": "activity", "Subactividad": "subactivity", "Categoria": "category",
        "Insumo": "input_name", "Mes_ejecucion": "exec_month", "Unidad": "unit", "Dosis_ha": "dose_per_ha", "Costo_unitario": "unit_cost",
        "Costo_total": "total_override", "Forma_pago": "pay_terms", "Observaciones": "notes",
    },
    "employees": {
        "ID_Empleado": "employee_id", "ID_Finca": "farm_id", "Nombres": "first_names", "Apellidos": "last_names", "Nombre_completo": "full_name",
        "Documento": "id_number", "Fecha_ingreso": "hired_on", "Fecha_salida": "left_on", "Cuenta_bancaria": "bank_account",
        "Banco_asociado": "bank", "Tipo": "pay_type", "Nivel_riesgo": "risk_level",
    },
    "timesheets": {
        "ID_Empleado": "employee_id", "Mes_liquidado": "pay_month", "Contrato": "contract", "Cargo": "role", "Dias_trabajados": "days_worked",
        "Recibe_aux_trans": "transport_aid", "Recibe_parafiscales": "payroll_levy", "Recibe_prestaciones": "benefits", "Salario_base": "base_salary",
        "Horas_extra_diurna": "overtime_day_h", "Horas_extra_nocturna": "overtime_night_h", "Horas_dom_festivos": "sunday_holiday_h",
        "Estado": "view_name", "Observaciones": "notes",
    },
    "benefit_payments": {
        "ID_Pago": "payment_id", "ID_empleado": "employee_id", "Prestacion": "benefit", "Fecha_pago": "paid_on", "Valor": "amount", "Observaciones": "memo",
    },
}
_LABELS = {"direction": DIRECTIONS, "view_name": VIEWS, "scenario": SCENARIOS}
# The movement sheet's own columns beyond those of ``MOVEMENTS``.
_MORE_MOVEMENTS = {
    "Medio_pago": "pay_method", "Condicion_pago": "pay_terms", "Estado_pago": "pay_status", "Destinatario_o_emisor": "counterparty",
    "Observaciones": "notes", "Origen": "origin",
}

LAYOUTS: dict[str, tuple[Cell, ...]] = {t: layout(t, headers, _LABELS) for t, headers in HEADERS.items()} | {
    "sheet_movements": MOVEMENTS + tuple(Cell(h, n) for h, n in _MORE_MOVEMENTS.items()),
    "sheet_tasks": TASKS,
}
# The money column whose total shows whether all of it arrived.
CONTROL = {
    "ledger_entries": "amount", "loans": "disbursed_amount", "instalments": "cash_out", "invoice_lines": "amount", "budget_lines": "unit_cost",
    "timesheets": "base_salary", "benefit_payments": "amount", "sheet_movements": "amount",
}


def open_exports(spark: SparkSession, folder: str, files: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """All ten exports as text. ``files`` names files that are not called ``<table>.csv``. One error names all that are missing."""
    found, missing = {}, []
    for t in LAYOUTS:
        name = (files or {}).get(t, f"{t}.csv")
        try:
            found[t] = csv_scan(spark, f"{folder.rstrip('/')}/{name}")
        except AnalysisException:
            missing.append(name)
    if missing:
        raise MissingLandingTables("missing exports: " + ", ".join(missing))
    return found


def load_workbook(spark: SparkSession, folder: str, target: str, cycles: DataFrame, files: Mapping[str, str] | None = None, parallel: int = 4) -> DataFrame:
    """Load all ten exports under ``folder`` into ``target``; returns rows before, read and loaded and a control total per table.

    ``cycles`` (cycle_id) are the crop cycles that invoices and budgets must belong to. Rows that cannot be typed, or whose
    foreign key has no parent, are kept aside with all their cells (``landing.read_quarantine``). Tables are published as in a
    full refresh: those linked by keys together, and the numbers of a table that failed are NULL. Exact repeats of a field task
    load once.
    """
    typed = {}
    for t, sheet in open_exports(spark, folder, files).items():
        if t == "sheet_tasks":
            sheet = sheet.groupBy(*[F.col(f"`{c}`") for c in sheet.columns]).agg(F.count("*").alias("_copies"))
            rows = read_sheet(sheet, (*LAYOUTS[t], Cell("_copies", "_copies", "bigint")))
        else:
            rows = read_sheet(sheet, LAYOUTS[t])
        typed[t] = rows
    parents, flagged, counts = {"crop_cycles": cycles, **typed}, {}, {}
    for t, rows in typed.items():
        columns = rows.columns
        rows, orphans = with_parents(t, rows, parents)
        rows = rows.withColumn("reject_reason", F.coalesce("reject_reason", *orphans))
        flagged[t] = with_status(rows.select(*columns))
        if t in CONTROL:
            total = F.sum(F.when(F.col("load_status") == "loaded", F.col(CONTROL[t])))
            counts[t] = {"total": F.coalesce(total, F.lit(0)).cast("decimal(38,2)")}
    counts["sheet_tasks"] = {"read": F.coalesce(F.sum("_copies"), F.lit(0))}
    store = VersionedStore(spark, target)
    before = store.row_counts()
    done = publish(store, flagged, "workbook", counts, parallel)
    out = [(t, before.get(t, 0), *[(done[t] or {}).get(k) for k in ("read", "loaded", "total")], done[t] is not None) for t in LAYOUTS]
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_read bigint, rows_loaded bigint, control_total decimal(38,2), published boolean")
