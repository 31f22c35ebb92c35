"""Paying open supplier invoices over time, without letting a farm's cash fall below zero in a bad year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.dates import valid_period
from furrow.functions.labels import EXPENSE, INCOME, scenario_is, view_is
from furrow.operators.invoices import cycle_farms, live_lines, with_due_on
from furrow.operators.running import total_before

MONTHS = 36
_SLOTS = "array<struct<period: string, start: decimal(38,2), stop: decimal(38,2)>>"


def payment_room(ledger: DataFrame, as_of: dt.date, months: int = MONTHS) -> DataFrame:
    """(farm_id, slots): how much of a farm's open invoices, counted from the most urgent, each month can pay.

    The balance runs from January of ``as_of``'s year over planned cash under the low price scenario. By a given month a farm
    can have paid no more than the lowest balance from that month to the end, or a later month would end below zero.
    """
    end = as_of.year * 12 + as_of.month - 1 + months
    start, stop = f"{as_of:%Y-%m}", f"{end // 12:04d}-{end % 12 + 1:02d}"
    planned = view_is("planned") & scenario_is("low") & valid_period(F.col("period")) & (F.col("period") >= f"{as_of.year}-01") & (F.col("period") < stop)
    net = F.when(F.col("direction") == INCOME, F.col("amount")).when(F.col("direction") == EXPENSE, -F.col("amount"))
    flow = ledger.where(planned).groupBy("farm_id", "period").agg(F.coalesce(F.sum(net), F.lit(0)).alias("net"))
    farm = Window.partitionBy("farm_id").orderBy("period")
    balance = flow.withColumn("balance", F.sum("net").over(farm)).where(F.col("period") >= start)
    lowest = F.min("balance").over(farm.rowsBetween(0, Window.unboundedFollowing))
    room = balance.withColumn("stop", F.greatest(lowest, F.lit(0)).cast("decimal(38,2)"))
    room = room.withColumn("start", F.coalesce(F.lag("stop").over(farm), F.lit(0)).cast("decimal(38,2)"))
    return room.where("stop > start").groupBy("farm_id").agg(F.array_sort(F.collect_list(F.struct("period", "start", "stop"))).alias("slots"))


def supplier_deferral_plan(lines: DataFrame, cycles: DataFrame, ledger: DataFrame, as_of: dt.date, months: int = MONTHS) -> DataFrame:
    """When to pay each supplier invoice line that is open on ``as_of``: one row per line and month of payment.

    Lines are paid as early as the farm's cash allows, in the order of their due dates; a line may be split over months. What
    ``months`` months can't pay has no ``pay_period``, so a line's payments always add up to its amount. Open lines are taken
    as costs on top of the planned cash flow. Void lines, lines without a positive amount and lines whose cycle belongs to
    no farm are left out.
    """
    day = F.lit(as_of)
    current = with_due_on(live_lines(lines, ["cycle_id", "invoice_date", "paid_on", "due_date", "amount"]))
    owed = current.where((F.col("invoice_date") <= day) & (F.col("paid_on").isNull() | (F.col("paid_on") > day)) & (F.col("amount") > 0))
    owed = owed.join(cycle_farms(cycles), "cycle_id").where("farm_id is not null").select("farm_id", "line_id", "due_on", "amount")
    queue = total_before(owed, "farm_id", "due_on", [F.col("line_id")], "amount")
    queue = queue.join(payment_room(ledger, as_of, months), "farm_id", "left")
    slots = F.coalesce("slots", F.array().cast(_SLOTS))
    paid_in_time = F.coalesce(F.array_max(F.transform(slots, lambda s: s["stop"])), F.lit(0).cast("decimal(38,2)"))
    until = (F.col("amount_before") + F.col("amount")).cast("decimal(38,2)")
    rest = F.struct(F.lit(None).cast("string").alias("period"), paid_in_time.alias("start"), F.greatest(until, paid_in_time).alias("stop"))
    parts = F.transform(
        F.concat(slots, F.array(rest)),
        lambda s: F.struct(s["period"].alias("pay_period"), (F.least(s["stop"], until) - F.greatest(s["start"], F.col("amount_before"))).cast("decimal(38,2)").alias("payment")),
    )
    return queue.select("farm_id", "line_id", "due_on", "amount", F.explode(F.filter(parts, lambda p: p["payment"] > 0)).alias("part")).select(
        "farm_id", "line_id", "due_on", "amount", "part.pay_period", "part.payment"
    )
