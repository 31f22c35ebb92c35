"""Supplier invoices posted to the lots of their crop cycle, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.fieldwork import lot_areas
from furrow.operators.invoices import live_lines

_WHOLE = "decimal(38,0)"


def allocate(rows: DataFrame, key: str, part: str, amount: str, weight: str) -> DataFrame:
    """Split the ``amount`` of each ``key`` among its rows in proportion to ``weight``, so that the parts add up exactly.

    Largest remainders: every part is first cut to whole cents towards zero, and the cents then missing go one each to the parts
    that lost most, on a tie to the smaller ``part``. All of it is integer arithmetic; a key's rows hold the same amount.
    """
    own = Window.partitionBy(key)
    cents = F.abs((F.col(amount) * 100).cast(_WHOLE))
    shares = F.col(weight).cast("decimal(18,4)") * 10_000
    rows = rows.withColumn("_cents", cents).withColumn("_all", F.sum(shares.cast(_WHOLE)).over(own).cast(_WHOLE))
    exact = (F.col("_cents") * shares.cast("decimal(18,0)")).cast(_WHOLE)
    rows = rows.withColumn("_lost", exact % F.col("_all")).withColumn("_whole", ((exact - F.col("_lost")) / F.col("_all")).cast(_WHOLE))
    rows = rows.withColumn("_missing", F.col("_cents") - F.sum("_whole").over(own))
    rank = F.row_number().over(own.orderBy(F.col("_lost").desc(), F.col(part)))
    mine = F.col("_whole") + F.when(rank <= F.col("_missing"), 1).otherwise(0)
    signed = F.when(F.col(amount) < 0, -mine).otherwise(mine).cast("decimal(18,0)") / 100
    return rows.withColumn(amount, signed.cast("decimal(18,2)")).drop("_cents", "_all", "_lost", "_whole", "_missing")


def lot_cost_postings(lines: DataFrame, field_log: DataFrame) -> DataFrame:
    """One posting per current invoice line and lot of its cycle, by area; lines without such a lot stay whole, with no lot.

    Only lines that have lots are windowed, each among the lots of one cycle.
    """
    lines = live_lines(lines, ["cycle_id", "category", "amount"]).where(F.col("amount").isNotNull())
    lots = lot_areas(field_log).select("cycle_id", "lot_id", "area_ha")
    posted = lines.select("line_id", "cycle_id", "category", "amount").join(lots, "cycle_id", "left")
    columns = ["line_id", "lot_id", "category", "amount"]
    split = allocate(posted.where(F.col("lot_id").isNotNull()), "line_id", "lot_id", "amount", "area_ha")
    return split.select(columns).unionByName(posted.where(F.col("lot_id").isNull()).select(columns))


LOT_COST_POSTINGS_SQL = """
with d as (
  select *, case when regexp_full_match(done_on, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') then try_strptime(done_on, '%Y/%m/%d')::date end as dd
  from field_log where task_type = 'siembra'),
lots as (select lot_id, arg_min(cycle_id, (dd, cycle_id)) as cycle_id from d where dd is not null group by lot_id),
areas as (select lot_id, arg_min(lot_area_ha, (dd is null, dd, lot_area_ha)) as area from d where lot_area_ha > 0 group by lot_id),
l as (
  select * from (select *, row_number() over (partition by line_id order by updated_at desc) as rn from invoice_lines)
  where rn = 1 and record_status <> 'anulada' and amount is not null),
j as (
  select line_id, lot_id, category, amount, cast(abs(amount) * 100 as hugeint) as cents, cast(area * 100 as hugeint) as a,
    sum(cast(area * 100 as hugeint)) over (partition by line_id) as total
  from l join (select * from lots join areas using (lot_id)) using (cycle_id)),
s as (select *, cents * a // total as whole, cents * a % total as lost from j),
r as (
  select *, row_number() over (partition by line_id order by lost desc, lot_id) as place, cents - sum(whole) over (partition by line_id) as missing
  from s)
select line_id, lot_id, category, cast(sign(amount) * (whole + case when place <= missing then 1 else 0 end) / 100 as decimal(18,2)) as amount from r
union all
select line_id, null, category, amount from l where line_id not in (select line_id from j)
"""
