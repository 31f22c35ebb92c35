"""Copying master attributes onto detail rows (the spreadsheet lookup), without ever multiplying detail rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_enrich(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``facts`` with ``columns`` of the ``dim`` row sharing ``key``; NULL when there is none.

    A key listed more than once in ``dim`` counts once (the smallest value of each column is taken), so a repeated
    master row can never double a detail row. The dimension is reduced to one row per key before the join, and the
    join strategy is left to adaptive execution (broadcast when the reduced dimension is small).
    """
    one = dim.groupBy(key).agg(*[F.min(c).alias(c) for c in columns])
    return facts.join(one, key, "left")
