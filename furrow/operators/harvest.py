"""What the harvest really sold for: each lot against its plan, and each month against the price scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.money import money
from furrow.operators.crops import PRICE_CTE, base_price
from furrow.operators.fieldwork import lot_areas

# In the order in which they win a tie.
_SIGNALS = ("base", "low", "high")


def _sales(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with a weight and a price."""
    return tickets.distinct().where(F.col("tonnes").isNotNull() & F.col("price_per_t").isNotNull())


def harvest_income_variance(tickets: DataFrame, field_log: DataFrame, cycles: DataFrame, prices: DataFrame) -> DataFrame:
    """Sold against planned tonnes and income of every lot with a sale, split into a volume and a price effect.

    The plan is the sown area of the lot times its cycle's expected yield, at the base price. Quality deductions lower the
    actual income, so they fall under the price effect. Lots without a plan appear with their actual columns only.
    """
    income = F.col("tonnes") * F.col("price_per_t") - F.coalesce(F.col("deduction"), F.lit(0))
    sold = _sales(tickets).groupBy("lot_id").agg(F.sum("tonnes").alias("actual_t"), F.sum(income).alias("actual"))
    plan = (
        lot_areas(field_log)
        .select("lot_id", "cycle_id", "area_ha")
        .join(cycles.select("cycle_id", "expected_yield_t_ha"), "cycle_id", "left")
        .join(base_price(cycles, prices), "cycle_id", "left")
        .select("lot_id", (F.col("area_ha") * F.col("expected_yield_t_ha")).alias("expected_t"), "base_price")
    )

    def cents(c: Column) -> Column:
        return money(F.round(c, 2))

    return sold.join(plan, "lot_id", "left").select(
        "lot_id",
        F.col("actual_t").cast("decimal(38,4)").alias("actual_t"),
        F.col("expected_t").cast("decimal(38,4)").alias("expected_t"),
        cents(F.col("actual")).alias("actual_income"),
        cents(F.col("expected_t") * F.col("base_price")).alias("expected_income"),
        cents((F.col("actual_t") - F.col("expected_t")) * F.col("base_price")).alias("volume_effect"),
        cents(F.col("actual") - F.col("actual_t") * F.col("base_price")).alias("price_effect"),
    )


def price_scenario_signal(tickets: DataFrame, prices: DataFrame) -> DataFrame:
    """The price scenario that each product's average sale price of a month is nearest to.

    Sales are summed per product and month first, so only those few rows meet the price history. Distances are compared
    as exact decimals (price x tonnes against income), so ties are real ties: the base scenario wins them, then the low one.
    """
    product = F.lower(F.trim("product")).alias("product")
    sums = (
        _sales(tickets).where(F.col("sold_on").isNotNull())
        .groupBy(product, F.date_format("sold_on", "yyyy-MM").alias("period"))
        .agg(F.sum("tonnes").alias("t"), F.sum(F.col("tonnes") * F.col("price_per_t")).alias("income"))
    )
    known = prices.select(product, "scenario", "price_per_t", "valid_from", "price_id")
    in_force = known.valid_from <= F.to_date(F.concat("period", F.lit("-01")))
    choice = F.struct("valid_from", "price_id")
    priced = sums.join(known, (sums["product"] == known["product"]) & in_force, "left").groupBy(sums["product"], "period", "t", "income").agg(
        *[F.max_by(F.when(F.col("scenario") == s, F.col("price_per_t")), F.when(F.col("scenario") == s, choice)).alias(s) for s in _SIGNALS]
    )
    gaps = [
        F.when(F.col(s).isNotNull(), F.struct(F.abs(F.col(s) * F.col("t") - F.col("income")).alias("gap"), F.lit(i).alias("turn"), F.lit(s).alias("name")))
        for i, s in enumerate(_SIGNALS)
    ]
    return priced.select(
        "product",
        "period",
        F.col("t").cast("decimal(38,4)").alias("tonnes"),
        F.when(F.col("t") != 0, F.col("income").cast("double") / F.col("t").cast("double")).alias("avg_price_per_t"),
        *[F.col(s).alias(f"{s}_price") for s in ("low", "base", "high")],
        F.when(F.col("t") != 0, F.array_min(F.array(*gaps))["name"]).alias("signal"),
    )


HARVEST_INCOME_VARIANCE_SQL = PRICE_CTE + """,
d as (
  select *, case when regexp_full_match(done_on, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                 then try_strptime(done_on, '%Y/%m/%d')::date end as dd
  from field_log where task_type = 'siembra'),
lots as (select lot_id, arg_min(cycle_id, (dd, cycle_id)) as cycle_id from d where dd is not null group by lot_id),
areas as (
  select lot_id, arg_min(lot_area_ha, (dd is null, dd, lot_area_ha)) as area from d where lot_area_ha > 0 group by lot_id),
plan as (
  select lot_id, area * expected_yield_t_ha as t, price_per_t as p
  from lots join areas using (lot_id) left join crop_cycles using (cycle_id)
  left join (select cycle_id, price_per_t from pc where scenario = 'base') using (cycle_id)),
sold as (
  select lot_id, sum(tonnes) as t, sum(tonnes * price_per_t - coalesce(deduction, 0)) as income
  from (select distinct * from lot_sales) where tonnes is not null and price_per_t is not null group by lot_id)
select lot_id, cast(s.t as decimal(38,4)) as actual_t, cast(plan.t as decimal(38,4)) as expected_t,
       cast(round(income, 2) as decimal(38,2)) as actual_income, cast(round(plan.t * p, 2) as decimal(38,2)) as expected_income,
       cast(round((s.t - plan.t) * p, 2) as decimal(38,2)) as volume_effect,
       cast(round(income - s.t * p, 2) as decimal(38,2)) as price_effect
from sold s left join plan using (lot_id)
"""

PRICE_SCENARIO_SIGNAL_SQL = """
with s as (
  select lower(trim(product)) as product, strftime(sold_on, '%Y-%m') as period, sum(tonnes) as t, sum(tonnes * price_per_t) as v
  from (select distinct * from lot_sales)
  where sold_on is not null and tonnes is not null and price_per_t is not null group by all),
p as (
  select s.product, s.period, x.scenario, x.price_per_t as price,
         row_number() over (partition by s.product, s.period, x.scenario order by x.valid_from desc, x.price_id desc) as n
  from s join price_scenarios x on lower(trim(x.product)) = s.product and x.valid_from <= (s.period || '-01')::date),
w as (
  select s.*, (select price from p where n = 1 and scenario = 'low' and p.product = s.product and p.period = s.period) as low_price,
         (select price from p where n = 1 and scenario = 'base' and p.product = s.product and p.period = s.period) as base_price,
         (select price from p where n = 1 and scenario = 'high' and p.product = s.product and p.period = s.period) as high_price
  from s),
g as (select *, abs(low_price * t - v) as gl, abs(base_price * t - v) as gb, abs(high_price * t - v) as gh from w)
select product, period, cast(t as decimal(38,4)) as tonnes, case when t <> 0 then v::double / t::double end as avg_price_per_t,
       low_price, base_price, high_price,
       case when t = 0 then null when gb = least(gl, gb, gh) then 'base' when gl = least(gl, gb, gh) then 'low'
            when gh = least(gl, gb, gh) then 'high' end as signal
from g
"""
