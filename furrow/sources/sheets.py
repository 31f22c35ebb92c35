"""Typed tables from spreadsheet exports, with the sheets' own headers, labels, date and number formats.

Every cell of an export is text. A sheet is described by its columns: header, name and type here, and labels to
translate. A row with a cell that cannot be read is kept aside with the reason and all its cells as typed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import slash_date
from furrow.sources.specs import DECLARED, TEXT_KINDS, text_types_of, type_failure
from furrow.sources.store import VersionedStore, new_version

# Cells that mean "no value", exactly as spreadsheets and their tools write them.
MISSING = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class Cell:
    header: str
    name: str
    kind: str = "string"
    labels: dict[str, str] = field(default_factory=dict)
    required: bool = False


MOVEMENTS = (
    Cell("id_movimiento", "entry_code"),
    Cell("ID_Finca", "farm_id"),
    Cell("Fecha", "entry_date", "date"),
    Cell("Tipo", "direction", labels={"Ingreso": "income", "Egreso": "expense"}),
    Cell("Categoria", "category"),
    Cell("Concepto", "concept"),
    Cell("Valor", "amount", "decimal(18,2)"),
    Cell("Responsable", "responsible"),
    Cell("Estado_movimiento", "view_name", labels={"Proyectado": "planned", "Ejecutado": "actual", "Fijo": "fixed"}),
)
TASKS = (
    Cell("Labor_ID", "task_id", required=True),
    Cell("id_cultivo", "cycle_id", required=True),
    Cell("Lote_ID", "lot_id", required=True),
    Cell("Labor_tipo", "task_type", required=True),
    Cell("Orden_ciclo", "task_order", "int"),
    Cell("Dias_referencia", "ref_days", "int"),
    Cell("Fecha_programada", "planned_on", "date"),
    Cell("Fecha_ejecucion", "done_on", "date"),
    Cell("Insumo", "input_name"),
    Cell("Cantidad", "quantity", "decimal(18,4)"),
    Cell("Estado", "status", labels={"Ejecutada": "done", "Programada": "scheduled", "Vencida": "overdue"}),
)


def layout(table: str, headers: dict[str, str], labels: dict[str, dict[str, str]] | None = None) -> tuple[Cell, ...]:
    """The columns of a sheet that fills a declared table, from its headers and their names there."""
    types = dict(column.split(" ") for column in DECLARED[table].split(", ")) | dict(text_types_of(table))
    return tuple(Cell(header, name, types[name], (labels or {}).get(name, {})) for header, name in headers.items())


def _number(text: Column, kind: str) -> Column:
    """Plain digits with an optional sign and fraction, rounded half away from zero; NULL if it is no such number."""
    if kind in ("int", "bigint"):
        return F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), F.regexp_replace(text, r"\..*$", "").try_cast(kind))
    scale = int(kind.rstrip(")").split(",")[1])
    # Digits beyond the first one that is cut off cannot change the rounding, however many there are.
    short = F.regexp_replace(text, rf"^(-?[0-9]+\.[0-9]{{{scale + 1}}})[0-9]+$", "$1")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.round(short.try_cast(f"decimal(38,{scale + 1})"), scale).try_cast(kind))


def read_sheet(sheet: DataFrame, cells: tuple[Cell, ...]) -> DataFrame:
    """The typed columns, ``reject_reason`` (NULL if the row loads) and ``original``, every cell as typed (JSON)."""
    headers = {c.lower(): c for c in sheet.columns}
    typed, faults = [], []
    for cell in cells:
        text = F.col(f"`{headers[cell.header.lower()]}`").cast("string") if cell.header.lower() in headers else F.lit(None).cast("string")
        text = F.when(~text.isin(*MISSING), text)
        value = text
        if cell.kind in TEXT_KINDS:
            faults.append(F.when(type_failure(cell.kind, text), F.lit(f"{cell.kind}:{cell.header}")))
        elif cell.kind != "string":
            value = slash_date(text) if cell.kind == "date" else text.try_cast(cell.kind) if cell.kind == "timestamp_ntz" else _number(text, cell.kind)
            faults.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{cell.kind.split('(')[0]}:{cell.header}")))
        if cell.required:
            faults.append(F.when(text.isNull(), F.lit(f"missing:{cell.header}")))
        for label, name in cell.labels.items():
            value = F.when(text == label, F.lit(name)).otherwise(value)
        typed.append(value.alias(cell.name))
    original = F.to_json(F.struct(*[F.col(f"`{c}`") for c in sheet.columns]), {"ignoreNullFields": "false"})
    return sheet.select(*typed, F.coalesce(*faults, F.lit(None).cast("string")).alias("reject_reason"), original.alias("original"))


def with_status(rows: DataFrame) -> DataFrame:
    """``load_status`` from ``reject_reason``; only rejected rows keep their ``original`` cells."""
    bad = F.col("reject_reason").isNotNull()
    return rows.withColumn("original", F.when(bad, F.col("original"))).withColumn("load_status", F.when(bad, "rejected").otherwise("loaded"))


def import_sheet(sheet: DataFrame, cells: tuple[Cell, ...], target: str, name: str) -> DataFrame:
    """Write the sheet's typed rows and its quarantine as one committed version under ``target``; return the former."""
    store, version = VersionedStore(sheet.sparkSession, target), new_version()
    rows = read_sheet(sheet, cells)
    store.write(name, with_status(rows), version, ["load_status"])
    store.commit(version, "import_sheet")
    return store.read(name, version).where("load_status = 'loaded'").select(*[c.name for c in cells])


def quarantine(store: VersionedStore, name: str) -> DataFrame:
    """The rows of the current version that did not load: table_name, reason and original cells."""
    rows = store.read(name).where("load_status = 'rejected'")
    return rows.select(F.lit(name).alias("table_name"), F.col("reject_reason").alias("reason"), "original")
