"""Supplier invoice jobs: normalisation, current versions, payables aging, supplier spend and payment delays."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import money
from furrow.functions.text import name_key
from furrow.operators.versions import latest_versions

VOID = "anulada"
DEFAULT_TERM_DAYS = 120

# Commercial pack -> (size, base unit). Matched case-sensitively after trimming surrounding spaces.
PACK_SIZES = {
    "x50kg": (50, "kg"),
    "x25kg": (25, "kg"),
    "x20l": (20, "l"),
    "x4l": (4, "l"),
    "x1l": (1, "l"),
    "Litro": (1, "l"),
    "Kilogramo": (1, "kg"),
}


def _pack_lookup(unit: Column) -> tuple[Column, Column]:
    size = F.lit(None).cast("int")
    base = F.lit(None).cast("string")
    for name, (n, b) in PACK_SIZES.items():
        size = F.when(unit == name, F.lit(n)).otherwise(size)
        base = F.when(unit == name, F.lit(b)).otherwise(base)
    return size, base


def due_on(term_days: int = DEFAULT_TERM_DAYS) -> Column:
    """The stored due date, else the invoice date plus the payment term."""
    return F.coalesce(F.col("due_date"), F.date_add(F.col("invoice_date"), term_days))


def with_due_on(lines: DataFrame, term_days: int = DEFAULT_TERM_DAYS) -> DataFrame:
    return lines.withColumn("due_on", due_on(term_days))


def invoice_normalize(lines: DataFrame, term_days: int = DEFAULT_TERM_DAYS) -> DataFrame:
    """Quantities converted from commercial packs to base units, and each line's due date."""
    size, base = _pack_lookup(F.trim(F.col("pack_unit")))
    return lines.select(
        "line_id",
        "updated_at",
        (F.col("quantity") * size).cast("decimal(38,4)").alias("base_quantity"),
        base.alias("base_unit"),
        due_on(term_days).alias("due_on"),
    )


def current_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every invoice line (void lines kept).

    With ``columns``, only those (plus the key, version and record status) are carried through the aggregate, so
    the scan reads just them and long text such as notes never moves.
    """
    if columns:
        base = ["line_id", "updated_at", "record_status"]
        keep = base + [c for c in columns if c not in base]
        lines = lines.select(*keep)
    return latest_versions(lines, "line_id", "updated_at")


def live_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest versions that are not void."""
    return current_lines(lines, columns).where(F.col("record_status") != VOID)


def cycle_farms(cycles: DataFrame) -> DataFrame:
    return cycles.select("cycle_id", "farm_id")


def open_lines(lines: DataFrame, cycles: DataFrame, as_of: dt.date, columns: Sequence[str] = ()) -> DataFrame:
    """Current lines invoiced by ``as_of`` and not paid by then, with their farm (if found) and due date."""
    d = F.lit(as_of)
    cols = ["cycle_id", "invoice_date", "paid_on", "due_date", "amount", *columns]
    unpaid = with_due_on(live_lines(lines, cols)).where(
        (F.col("invoice_date") <= d) & (F.col("paid_on").isNull() | (F.col("paid_on") > d))
    )
    return unpaid.join(cycle_farms(cycles), "cycle_id", "left")


def payables_aging(lines: DataFrame, cycles: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid lines on ``as_of`` per farm and days-past-due bucket (not_due, 1-30, 31-60, 61-90, over_90)."""
    days = F.datediff(F.lit(as_of), F.col("due_on"))
    bucket = (
        F.when(days <= 0, "not_due")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("over_90")
    )
    return open_lines(lines, cycles, as_of).groupBy("farm_id", bucket.alias("bucket")).agg(
        F.count("*").alias("n_lines"), money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount")
    )


def supplier_spend_top(lines: DataFrame, cycles: DataFrame, year: int, top: int = 5) -> DataFrame:
    """The ``top`` suppliers by spend per farm in ``year``, supplier names unified by ``name_key``."""
    spend = supplier_spend(lines, cycles, year)
    w = Window.partitionBy("farm_id").orderBy(F.col("spend").desc_nulls_last(), F.col("supplier_key").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("farm_id", "rank", "supplier_key", "spend")


def supplier_spend(lines: DataFrame, cycles: DataFrame, year: int) -> DataFrame:
    """Current, non-void invoice spend of ``year`` per farm and unified supplier name."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = live_lines(lines, ["cycle_id", "invoice_date", "supplier", "amount"])
    rows = rows.where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
    rows = rows.join(cycle_farms(cycles), "cycle_id")
    return rows.groupBy("farm_id", name_key(F.col("supplier")).alias("supplier_key")).agg(
        money(F.sum("amount")).alias("spend")
    )


def supplier_concentration(lines: DataFrame, cycles: DataFrame, year: int) -> DataFrame:
    """How dependent each farm is on its suppliers: spend, supplier count, the top supplier and its share, and the
    Herfindahl index (sum of squared shares; 1 means a single supplier).

    One more aggregate over the per-(farm, supplier) spend, a small table. Only suppliers with a positive spend
    count. The index is the sum of squared spends over the squared total.
    """
    sp = supplier_spend(lines, cycles, year).where(F.col("spend") > 0)
    spend = F.col("spend").cast("double")
    agg = sp.groupBy("farm_id").agg(
        money(F.sum("spend")).alias("total_spend"),
        F.count("*").alias("n_suppliers"),
        F.min_by("supplier_key", F.struct(-F.col("spend"), F.col("supplier_key"))).alias("top_supplier_key"),
        F.max("spend").alias("_top"),
        F.sum(spend * spend).alias("_sq"),
    )
    total = F.col("total_spend").cast("double")
    return agg.select(
        "farm_id",
        "total_spend",
        "n_suppliers",
        "top_supplier_key",
        (F.col("_top").cast("double") / total).alias("top_share"),
        (F.col("_sq").cast("double") / (total * total)).alias("hhi"),
    )




def payment_delay_by_supplier(lines: DataFrame) -> DataFrame:
    """Paid line count, mean days paid after the due date, and the share paid late, per unified supplier."""
    paid = with_due_on(live_lines(lines, ["supplier", "invoice_date", "due_date", "paid_on"]))
    paid = paid.where(F.col("paid_on").isNotNull())
    late = F.datediff(F.col("paid_on"), F.col("due_on"))
    return paid.groupBy(name_key(F.col("supplier")).alias("supplier_key")).agg(
        F.count("*").alias("n_paid"),
        F.avg(late.cast("double")).alias("avg_days_late"),
        F.avg(F.when(late > 0, 1.0).otherwise(0.0)).alias("share_late"),
    )


def invoice_ledger_reconciliation(lines: DataFrame, cycles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Actual invoice spend per farm and month against the ledger rows exported from the invoice sheet."""
    inv = (
        live_lines(lines, ["cycle_id", "invoice_date", "amount"])
        .join(cycle_farms(cycles), "cycle_id")
        .groupBy("farm_id", F.date_format("invoice_date", "yyyy-MM").alias("period"))
        .agg(F.sum("amount").alias("invoice_amount"))
    )
    led = (
        ledger.where(
            (F.col("source_sheet") == "facturas") & (F.col("direction") == "expense") & (F.col("view_name") == "actual")
        )
        .groupBy("farm_id", "period")
        .agg(F.sum("amount").alias("ledger_amount"))
    )
    i, g = inv.alias("i"), led.alias("g")
    cond = F.col("i.farm_id").eqNullSafe(F.col("g.farm_id")) & F.col("i.period").eqNullSafe(F.col("g.period"))
    j = i.join(g, cond, "full")
    inv_amt = money(F.coalesce(F.col("invoice_amount"), F.lit(0)))
    led_amt = money(F.coalesce(F.col("ledger_amount"), F.lit(0)))
    return j.select(
        F.coalesce(F.col("i.farm_id"), F.col("g.farm_id")).alias("farm_id"),
        F.coalesce(F.col("i.period"), F.col("g.period")).alias("period"),
        inv_amt.alias("invoice_amount"),
        led_amt.alias("ledger_amount"),
        money(led_amt - inv_amt).alias("difference"),
    )


_LATEST_CTE = """
with v as (
  select * from (
    select *, row_number() over (partition by line_id order by updated_at desc) as _rn from invoice_lines)
  where _rn = 1),
live as (select * exclude (_rn), coalesce(due_date, invoice_date + interval 120 day)::date as due_on
         from v where record_status <> 'anulada')
"""

INVOICE_UPSERT_SQL = """
select * exclude (_rn) from (
  select *, row_number() over (partition by line_id order by updated_at desc) as _rn from invoice_lines)
where _rn = 1
"""

INVOICE_NORMALIZE_SQL = """
select line_id, updated_at,
  cast(quantity * case trim(pack_unit) when 'x50kg' then 50 when 'x25kg' then 25 when 'x20l' then 20
       when 'x4l' then 4 when 'x1l' then 1 when 'Litro' then 1 when 'Kilogramo' then 1 end as decimal(38,4))
    as base_quantity,
  case when trim(pack_unit) in ('x50kg', 'x25kg', 'Kilogramo') then 'kg'
       when trim(pack_unit) in ('x20l', 'x4l', 'x1l', 'Litro') then 'l' end as base_unit,
  coalesce(due_date, invoice_date + interval 120 day)::date as due_on
from invoice_lines
"""

PAYABLES_AGING_SQL = _LATEST_CTE + """,
o as (
  select c.farm_id, date '2026-07-01' - l.due_on as days, l.amount
  from live l left join crop_cycles c using (cycle_id)
  where l.invoice_date <= date '2026-07-01' and (l.paid_on is null or l.paid_on > date '2026-07-01'))
select farm_id,
  case when days <= 0 then 'not_due' when days <= 30 then '1-30' when days <= 60 then '31-60'
       when days <= 90 then '61-90' else 'over_90' end as bucket,
  cast(count(*) as bigint) as n_lines, cast(coalesce(sum(amount), 0) as decimal(38,2)) as amount
from o group by all
"""

SUPPLIER_SPEND_TOP_SQL = _LATEST_CTE + """,
s as (
  select c.farm_id, lower(regexp_replace(trim(l.supplier), '\\s+', ' ', 'g')) as supplier_key, sum(l.amount) as spend
  from live l join crop_cycles c using (cycle_id)
  where l.invoice_date >= date '2026-01-01' and l.invoice_date < date '2027-01-01'
  group by all),
r as (select *, row_number() over (partition by farm_id order by spend desc nulls last, supplier_key) as rank from s)
select farm_id, cast(rank as int) as rank, supplier_key, cast(spend as decimal(38,2)) as spend from r where rank <= 5
"""

PAYMENT_DELAY_BY_SUPPLIER_SQL = _LATEST_CTE + """
select lower(regexp_replace(trim(supplier), '\\s+', ' ', 'g')) as supplier_key, cast(count(*) as bigint) as n_paid,
       avg(cast(paid_on - due_on as double)) as avg_days_late,
       avg(case when paid_on - due_on > 0 then 1.0 else 0.0 end)::double as share_late
from live where paid_on is not null group by 1
"""

INVOICE_LEDGER_RECONCILIATION_SQL = _LATEST_CTE + """,
i as (
  select c.farm_id, strftime(l.invoice_date, '%Y-%m') as period, sum(l.amount) as a
  from live l join crop_cycles c using (cycle_id) group by all),
g as (
  select farm_id, period, sum(amount) as a from ledger_entries
  where source_sheet = 'facturas' and direction = 'expense' and view_name = 'actual' group by all)
select coalesce(i.farm_id, g.farm_id) as farm_id, coalesce(i.period, g.period) as period,
       cast(coalesce(i.a, 0) as decimal(38,2)) as invoice_amount, cast(coalesce(g.a, 0) as decimal(38,2)) as ledger_amount,
       cast(coalesce(g.a, 0) - coalesce(i.a, 0) as decimal(38,2)) as difference
from i full join g on i.farm_id is not distinct from g.farm_id and i.period is not distinct from g.period
"""

SUPPLIER_CONCENTRATION_SQL = _LATEST_CTE + """,
s as (
  select c.farm_id, lower(regexp_replace(trim(l.supplier), '\\s+', ' ', 'g')) as supplier_key, sum(l.amount) as spend
  from live l join crop_cycles c using (cycle_id)
  where l.invoice_date >= date '2026-01-01' and l.invoice_date < date '2027-01-01'
  group by all),
a as (
  select farm_id, sum(spend) as total_spend, count(*) as n_suppliers,
         arg_min(supplier_key, (-spend, supplier_key)) as top_supplier_key, max(spend) as top,
         sum(cast(spend as decimal(20,2)) * cast(spend as decimal(20,2))) as sq
  from s where spend > 0 group by farm_id)
select farm_id, cast(total_spend as decimal(38,2)) as total_spend, cast(n_suppliers as bigint) as n_suppliers,
       top_supplier_key, cast(top as double) / cast(total_spend as double) as top_share,
       cast(sq as double) / (cast(total_spend as double) * cast(total_spend as double)) as hhi
from a
"""
