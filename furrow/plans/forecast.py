"""Twelve-month net cash-flow forecast per farm, view and scenario from the ledger history.

Each (farm, view, scenario) series is the monthly net flow of its slice (fixed rows in every combination, as in the
KPI matrix). The forecast for a future month is the mean net flow of the same calendar month over the history
before the cut-off; with ``shrink`` = k > 0 it is pulled toward the series' overall monthly mean with weight
n / (n + k), for short histories. A calendar month never observed gets the overall mean. Months with no rows count
as 0 inside the history span. Everything is grouped aggregates and
joins on small per-series tables; the future months are generated per series row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import ACTUAL, FIXED, PLANNED
from furrow.operators.ledger import explode_axes

SERIES = ["farm_id", "view_name", "scenario"]


def monthly_net_series(
    ledger: DataFrame, views: Sequence[str] = (PLANNED, ACTUAL), scenarios: Sequence[str] = ("low", "base", "high")
) -> DataFrame:
    """Net flow per (farm, view, scenario, month) over valid periods, fixed rows added to every combination."""
    pre = (
        ledger.where(
            F.col("period").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
            & F.col("view_name").isin(*views, FIXED)
            & F.col("scenario").isin(*scenarios, FIXED)
            & F.col("direction").isin("income", "expense")
            & F.col("amount").isNotNull()
        )
        .groupBy("farm_id", "period", "view_name", "scenario")
        .agg(F.sum(F.when(F.col("direction") == "income", F.col("amount")).otherwise(-F.col("amount"))).alias("net"))
    )
    j = explode_axes(pre, views, scenarios)
    return j.groupBy("farm_id", "view_name", "scenario", "period").agg(F.sum("net").alias("net_flow"))


def cash_flow_forecast(ledger: DataFrame, cutoff: dt.date, horizon: int = 12, shrink: float = 0.0) -> DataFrame:
    """Forecast net flow for the ``horizon`` months starting at ``cutoff``'s month from the months before it."""
    start = dt.date(cutoff.year, cutoff.month, 1)
    series = monthly_net_series(ledger).withColumn("d", F.to_date(F.concat("period", F.lit("-01"))))
    # The monthly history is small (series x months) and feeds four branches: materialise it once in the session's
    # checkpoint folder rather than scanning the ledger per branch.
    hist = series.where(F.col("d") < F.lit(start)).checkpoint()
    span = hist.groupBy(*SERIES).agg(F.min("d").alias("first"))
    months = span.select(
        *SERIES,
        F.explode(F.sequence("first", F.lit(start - dt.timedelta(days=1)), F.expr("interval 1 month"))).alias("d"),
    )
    full = months.join(hist.select(*SERIES, "d", "net_flow"), [*SERIES, "d"], "left").withColumn(
        "net_flow", F.coalesce(F.col("net_flow"), F.lit(0)).cast("double")
    )
    overall = full.groupBy(*SERIES).agg(F.avg("net_flow").alias("overall"), F.count("*").alias("n_months"))
    seasonal = full.groupBy(*SERIES, F.month("d").alias("m")).agg(
        F.avg("net_flow").alias("season"), F.count("*").alias("n")
    )
    steps = F.array(
        *[F.struct(F.lit(i).alias("step"), F.lit(_add_months(start, i)).alias("d")) for i in range(horizon)]
    )
    grid = overall.withColumn("f", F.explode(steps)).select("*", "f.step", "f.d").drop("f")
    g = grid.withColumn("m", F.month("d")).join(seasonal, [*SERIES, "m"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    w = F.when(n > 0, n / (n + F.lit(shrink))).otherwise(F.lit(0.0))
    pred = w * F.coalesce(F.col("season"), F.lit(0.0)) + (1 - w) * F.col("overall")
    return g.select(
        *SERIES,
        F.date_format("d", "yyyy-MM").alias("period"),
        F.col("step").cast("int").alias("horizon_month"),
        F.round(pred, 2).alias("forecast_net_flow"),
        F.col("n_months").alias("history_months"),
    )


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def forecast_backtest(ledger: DataFrame, cutoff: dt.date, horizon: int = 12, shrink: float = 0.0) -> DataFrame:
    """Held-out error of the forecast per farm, view and scenario.

    The ``horizon`` months before ``cutoff`` are forecast from the history before them and compared with the
    series' own net flows (a month without rows counts as 0). Reports the mean absolute error, the bias, the error
    of the naive forecast "same month one year earlier", and skill (positive when the forecast beats the naive one).
    ``naive_mae`` and ``skill`` use only months that have a value one year earlier, and are NULL without any.
    """
    start = dt.date(cutoff.year, cutoff.month, 1)
    test_start = _add_months(start, -horizon)
    fc = cash_flow_forecast(ledger, test_start, horizon, shrink)
    series = monthly_net_series(ledger).select(*SERIES, "period", F.col("net_flow").cast("double").alias("actual"))
    j = fc.join(series, [*SERIES, "period"], "left").withColumn("actual", F.coalesce(F.col("actual"), F.lit(0.0)))
    last_year = series.select(
        *SERIES,
        F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 12), "yyyy-MM").alias("period"),
        F.col("actual").alias("naive"),
    )
    j = j.join(last_year, [*SERIES, "period"], "left")
    err = F.col("forecast_net_flow") - F.col("actual")
    out = j.groupBy(*SERIES).agg(
        F.count("*").alias("n_months"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
        F.avg(F.when(F.col("naive").isNotNull(), F.abs(err))).alias("_same"),
    )
    return out.withColumn("skill", F.when(F.col("naive_mae") > 0, 1 - F.col("_same") / F.col("naive_mae"))).drop("_same")
