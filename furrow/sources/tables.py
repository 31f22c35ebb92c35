"""Reading the farm tables.

Tables are stored as Parquet, one dataset per table under a root folder (``<root>/<name>.parquet``). Reading is lazy;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FARM_TABLES = (
    "ledger_entries",
    "misc_entries",
    "loans",
    "instalments",
    "crop_cycles",
    "price_scenarios",
    "invoice_lines",
    "budget_lines",
    "employees",
    "timesheets",
    "benefit_payments",
    "field_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).ledger_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
