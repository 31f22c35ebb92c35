"""Predict how many days after the due date an unpaid invoice line will be paid, learned from paid lines.

The model is additive with empirical-Bayes shrinkage: prediction = global mean + supplier effect + category effect
+ farm effect (the farm of the line's crop cycle), each fitted in turn on the residual of the previous ones as the
group's mean residual scaled by n / (n + k), so groups with few paid lines stay near the global mean. Training is
grouped aggregates over paid lines; scoring is joins to the (small) effect tables. ``evaluate`` reports the
held-out mean absolute error against the global-mean baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.hashing import uniform01
from furrow.functions.text import name_key
from furrow.operators.invoices import live_lines, with_due_on


def _features(lines: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    cols = ["cycle_id", "supplier", "category", "invoice_date", "due_date", "paid_on"]
    f = with_due_on(live_lines(lines, cols)).withColumn("supplier_key", name_key(F.col("supplier")))
    if cycles is None:
        return f.withColumn("farm_id", F.lit(None).cast("string"))
    return f.join(cycles.select("cycle_id", "farm_id"), "cycle_id", "left")


def labelled(lines: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Paid current lines with their days paid after the due date."""
    f = _features(lines, cycles).where(F.col("paid_on").isNotNull())
    return f.withColumn("days_late", F.datediff("paid_on", "due_on").cast("double"))


def fit(train: DataFrame, k: float = 5.0) -> dict:
    """Global mean (one number) and shrunken supplier and category effects (small tables)."""
    mu = train.agg(F.avg("days_late")).first()[0] or 0.0
    t = train.withColumn("mu", F.lit(mu))
    sup = t.groupBy("supplier_key").agg(
        (F.sum(F.col("days_late") - F.col("mu")) / (F.count("*") + F.lit(k))).alias("sup_effect")
    )
    t2 = t.join(sup, "supplier_key", "left").withColumn("r2", F.col("days_late") - F.col("mu") - F.col("sup_effect"))
    cat = t2.groupBy("category").agg((F.sum("r2") / (F.count("*") + F.lit(k))).alias("cat_effect"))
    t3 = t2.join(cat, "category", "left").withColumn("r3", F.col("r2") - F.col("cat_effect"))
    farm = t3.where(F.col("farm_id").isNotNull()).groupBy("farm_id").agg(
        (F.sum("r3") / (F.count("*") + F.lit(k))).alias("farm_effect")
    )
    return {"mu": mu, "supplier": sup, "category": cat, "farm": farm}


def predict(model: dict, rows: DataFrame) -> DataFrame:
    p = rows.withColumn("mu", F.lit(model["mu"]))
    p = p.join(model["supplier"], "supplier_key", "left").join(model["category"], "category", "left")
    p = p.join(model["farm"], "farm_id", "left")
    est = (
        F.col("mu")
        + F.coalesce(F.col("sup_effect"), F.lit(0.0))
        + F.coalesce(F.col("cat_effect"), F.lit(0.0))
        + F.coalesce(F.col("farm_effect"), F.lit(0.0))
    )
    return p.withColumn("predicted_days_late", est)


def payment_delay_model(lines: DataFrame, cycles: DataFrame | None, as_of: dt.date, k: float = 5.0) -> DataFrame:
    """Predicted days late and payment date of every line that is open on ``as_of``: invoiced by then and not yet paid.

    Only payments before that day are learned from. A line still open then cannot have been paid earlier, so no
    prediction lies before it.
    """
    known = _features(lines, cycles).checkpoint()
    paid = known.where(F.col("paid_on") < F.lit(as_of)).withColumn("days_late", F.datediff("paid_on", "due_on").cast("double"))
    p = predict(fit(paid, k), known.where(F.col("invoice_date") <= F.lit(as_of)).where(F.col("paid_on").isNull() | (F.col("paid_on") > F.lit(as_of))))
    p = p.withColumn("predicted_days_late", F.greatest("predicted_days_late", F.datediff(F.lit(as_of), "due_on").cast("double")))
    days = F.round(F.col("predicted_days_late"), 1)
    return p.select(
        "line_id",
        "farm_id",
        "supplier_key",
        "category",
        "due_on",
        days.alias("predicted_days_late"),
        F.date_add(F.col("due_on"), F.round(F.col("predicted_days_late")).cast("int")).alias("predicted_paid_on"),
    )


def evaluate(
    lines: DataFrame, cycles: DataFrame | None = None, holdout: float = 0.2, seed: int = 7, k: float = 5.0
) -> DataFrame:
    """Held-out MAE of the model and of the global-mean baseline (split by a keyed hash of line_id)."""
    data = labelled(lines, cycles).withColumn("_u", uniform01(seed, F.col("line_id")))
    train, test = data.where(F.col("_u") >= holdout), data.where(F.col("_u") < holdout)
    model = fit(train, k)
    scored = predict(model, test)
    return scored.agg(
        F.avg(F.abs(F.col("predicted_days_late") - F.col("days_late"))).alias("model_mae"),
        F.avg(F.abs(F.col("mu") - F.col("days_late"))).alias("baseline_mae"),
        F.count("*").alias("n_test"),
    )
