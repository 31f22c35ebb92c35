"""What inputs cost and what they bring: prices between farms and suppliers, and spending against harvests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.money import _int_div, money
from furrow.functions.text import name_key
from furrow.operators.fieldwork import lot_areas
from furrow.operators.invoices import _LATEST_CTE, cycle_farms, invoice_normalize, live_lines


def _units(c: Column, scale: int) -> Column:
    """A decimal as a whole number of its smallest units."""
    return (c * 10**scale).cast("decimal(38,0)")


def input_price_comparison(lines: DataFrame, cycles: DataFrame, year: int) -> DataFrame:
    """Price per kilogram or litre that each farm paid for an input in a year, against all farms, and the cheapest supplier.

    Lines are summed by farm, input and supplier first; everything else comes from these few rows.
    """
    rows = live_lines(lines, ["cycle_id", "invoice_date", "supplier", "item", "quantity", "pack_unit", "amount", "due_date"])
    rows = rows.where(F.year("invoice_date") == year).where(F.col("amount").isNotNull())
    base = invoice_normalize(rows).select("line_id", "base_quantity", "base_unit").where(F.col("base_quantity") > 0)
    item = F.lower(F.regexp_replace("item", r"^\s+|\s+$", ""))
    rows = rows.select("line_id", "cycle_id", item.alias("item"), name_key(F.col("supplier")).alias("supplier"), "amount").join(base, "line_id")
    sums = rows.join(cycle_farms(cycles), "cycle_id").groupBy("farm_id", "item", "base_unit", "supplier").agg(
        F.sum("base_quantity").alias("quantity"), F.sum("amount").alias("spend")
    )
    totals = [F.sum("quantity").alias("quantity"), F.sum("spend").alias("spend")]
    # Whole units divide to the same double whenever two prices are equal.
    price = _units(F.col("spend"), 2).cast("double") / _units(F.col("quantity"), 4).cast("double")
    market = sums.groupBy("item", "base_unit", "supplier").agg(*totals).groupBy("item", "base_unit").agg(
        F.sum("quantity").alias("all_quantity"), F.sum("spend").alias("all_spend"), F.min(F.struct(price, "supplier")).alias("best")
    )
    out = sums.groupBy("farm_id", "item", "base_unit").agg(*totals).join(market, ["item", "base_unit"])
    own, paid, every, total = _units(F.col("quantity"), 4), _units(F.col("spend"), 2), _units(F.col("all_quantity"), 4), _units(F.col("all_spend"), 2)
    more = (paid * every).cast("decimal(38,0)") - (own * total).cast("decimal(38,0)")
    cents = _int_div(2 * F.abs(more) + every, 2 * every)
    return out.select(
        "farm_id", "item", "base_unit", F.col("quantity").cast("decimal(38,4)").alias("quantity"), money(F.col("spend")).alias("spend"),
        (F.col("spend").cast("double") / F.col("quantity").cast("double")).alias("price"),
        (F.col("all_spend").cast("double") / F.col("all_quantity").cast("double")).alias("market_price"),
        money(F.when(more < 0, -cents).otherwise(cents).cast("decimal(30,0)") / 100).alias("overpaid"),
        F.col("best.supplier").alias("cheapest_supplier"),
    )


def cost_yield_response(cycles: DataFrame, lines: DataFrame, field_log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per crop and year, how many tonnes a hectare brings for each further million spent on it, and how closely the two go together."""
    spent = live_lines(lines, ["cycle_id", "amount"]).groupBy("cycle_id").agg(F.sum("amount").alias("spent"))
    sold = tickets.distinct().where(F.col("tonnes").isNotNull()).groupBy("lot_id").agg(F.sum("tonnes").alias("tonnes"))
    harvest = lot_areas(field_log).join(sold, "lot_id").groupBy("cycle_id").agg(F.sum("tonnes").alias("tonnes"), F.sum("area_ha").alias("cut_ha"))
    rows = cycles.where(F.col("area_ha") != 0).join(spent, "cycle_id").join(harvest, "cycle_id").select(
        "crop", "fiscal_year", (F.col("spent").cast("double") / F.col("area_ha").cast("double")).alias("cost"),
        (F.col("tonnes").cast("double") / F.col("cut_ha").cast("double")).alias("yield"),
    )
    differ = {c: F.min(c) < F.max(c) for c in ("cost", "yield")}
    return rows.where(F.col("cost") > 0).groupBy("crop", "fiscal_year").agg(
        F.count("*").alias("n_cycles"), F.avg("cost").alias("avg_cost_per_ha"), F.avg("yield").alias("avg_yield_t_ha"),
        F.when(differ["cost"], F.regr_slope("yield", "cost") * 1_000_000).alias("extra_t_per_million"),
        F.when(differ["cost"] & differ["yield"], F.corr("yield", "cost")).alias("correlation"),
    )


INPUT_PRICE_COMPARISON_SQL = _LATEST_CTE + """,
p(pack, size, base_unit) as (values ('x50kg', 50, 'kg'), ('x25kg', 25, 'kg'), ('x20l', 20, 'l'), ('x4l', 4, 'l'), ('x1l', 1, 'l'), ('Litro', 1, 'l'), ('Kilogramo', 1, 'kg')),
r as (
  select c.farm_id, lower(trim(l.item)) as item, p.base_unit, lower(trim(regexp_replace(l.supplier, '\\s+', ' ', 'g'))) as supplier,
    l.quantity * p.size as q, l.amount as a
  from live l join crop_cycles c using (cycle_id) join p on trim(l.pack_unit) = p.pack
  where year(l.invoice_date) = 2026 and l.amount is not null and l.quantity > 0),
s as (
  select item, base_unit, supplier, cast(sum(a) * 100 as double) / cast(sum(q) * 10000 as double) as price from r group by all),
m as (select item, base_unit, cast(sum(q) * 10000 as hugeint) as mq, cast(sum(a) * 100 as hugeint) as ms from r group by all),
b as (select item, base_unit, arg_min(supplier, (price, supplier)) as cheapest from s group by all),
f as (select farm_id, item, base_unit, sum(q) as q, sum(a) as a from r group by all),
o as (select *, cast(a * 100 as hugeint) * mq - cast(q * 10000 as hugeint) * ms as more from f join m using (item, base_unit) join b using (item, base_unit))
select farm_id, item, base_unit, cast(q as decimal(38,4)) as quantity, cast(a as decimal(38,2)) as spend, cast(a as double) / cast(q as double) as price,
  (cast(ms as double) / 100) / (cast(mq as double) / 10000) as market_price,
  cast(cast(sign(more) * ((2 * abs(more) + mq) // (2 * mq)) as decimal(30,0)) / 100 as decimal(38,2)) as overpaid, cheapest as cheapest_supplier
from o
"""

COST_YIELD_RESPONSE_SQL = _LATEST_CTE + """,
d as (
  select *, case when regexp_full_match(done_on, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') then try_strptime(done_on, '%Y/%m/%d')::date end as dd
  from field_log where task_type = 'siembra'),
lots as (select lot_id, arg_min(cycle_id, (dd, cycle_id)) as cycle_id from d where dd is not null group by lot_id),
areas as (select lot_id, arg_min(lot_area_ha, (dd is null, dd, lot_area_ha)) as area from d where lot_area_ha > 0 group by lot_id),
t as (select lot_id, sum(tonnes) as t from (select distinct * from lot_sales) where tonnes is not null group by lot_id),
h as (select cycle_id, cast(sum(t) as double) / cast(sum(area) as double) as y from lots join areas using (lot_id) join t using (lot_id) group by cycle_id),
s as (select cycle_id, sum(amount) as spent from live group by cycle_id),
r as (
  select crop, fiscal_year, cast(spent as double) / cast(area_ha as double) as c, y
  from crop_cycles join s using (cycle_id) join h using (cycle_id) where area_ha <> 0 and spent / area_ha > 0)
select crop, fiscal_year, count(*) as n_cycles, avg(c) as avg_cost_per_ha, avg(y) as avg_yield_t_ha,
  case when min(c) < max(c) then regr_slope(y, c) * 1000000 end as extra_t_per_million,
  case when min(c) < max(c) and min(y) < max(y) then corr(y, c) end as correlation
from r group by all
"""
