"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, group: str, step: str, ties: Sequence[Column], amount: str, descending: bool = False) -> DataFrame:
    """``df`` with ``amount_before`` and ``rows_before``: what precedes each row in its group.

    The order is by ``step`` (nulls last), then by ``ties``. Steps, such as dates or rates, are summed up first, so no task
    sorts a whole group: only the totals of its steps, and the rows of one step.
    """
    steps = df.groupBy(group, step).agg(F.sum(amount).alias("step_amount"), F.count("*").alias("step_rows"))
    order = F.col(step).desc_nulls_last() if descending else F.col(step).asc_nulls_last()
    earlier = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        F.col(group).alias("step_group"), F.col(step).alias("step_value"),
        F.coalesce(F.sum("step_amount").over(earlier), F.lit(0)).alias("amount_earlier"),
        F.coalesce(F.sum("step_rows").over(earlier), F.lit(0)).alias("rows_earlier"),
    )
    within = Window.partitionBy(group, step).orderBy(*ties).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("amount_within", F.coalesce(F.sum(amount).over(within), F.lit(0))).withColumn("rows_within", F.count(F.lit(1)).over(within))
    out = rows.join(steps, F.col(group).eqNullSafe(F.col("step_group")) & F.col(step).eqNullSafe(F.col("step_value")))
    return out.select(
        *df.columns,
        (F.col("amount_earlier") + F.col("amount_within")).cast("decimal(38,2)").alias("amount_before"),
        (F.col("rows_earlier") + F.col("rows_within")).alias("rows_before"),
    )
