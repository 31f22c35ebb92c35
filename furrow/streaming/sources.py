"""Streaming sources over folders of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.sources.specs import DECLARED


def export_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of rows from Parquet files of ``table`` arriving in ``folder`` (declared schema, no inference).

    ``pattern`` names files or folders of part files in ``folder`` (default ``<table>*.parquet``: the table itself and
    any ``<table>-*.parquet`` batches).
    """
    reader = spark.readStream.schema(StructType.fromDDL(DECLARED[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{table}*.parquet'}")
