"""Latest-version selection for tables exported repeatedly (ledger entries, invoice lines).

``latest_versions`` keeps, per key, the row with the greatest version timestamp. It is one aggregate with ``max_by``
over a struct of all columns: partial aggregation collapses repeats map-side before the shuffle, Spark runs it
sort-based (so it spills rather than failing on wide rows), and the result does not depend on partitioning because
rows equal in (key, timestamp) are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
