"""Versioned table storage with an atomic publish step.

A store is a folder. Each table version is written to ``<root>/<table>/version=<v>``; nothing there is visible to
readers until a commit record ``<root>/_commits/<v>`` is written, last. The current version is the greatest
committed one, so tables written in one run are published together or not at all, and a run that stops half-way
leaves the previous version current. A run may also commit group by group: such a record names its tables with their
row counts, and holds for these only. Version ids sort as text (UTC timestamps or zero-padded batch numbers) and end
in a random suffix, so every attempt writes new folders: nothing is ever overwritten or deleted, and a newer
version supersedes older ones instead of replacing their files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A fresh, text-sortable version id (UTC time plus a random suffix)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def batch_version(batch_id: int) -> str:
    """A version id for one micro-batch: the zero-padded batch number, then a random suffix per attempt."""
    return f"{batch_id:015d}-{uuid.uuid4().hex[:8]}"


def batch_of(version: str) -> int:
    return int(version.split("-", 1)[0])


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/version={version}"

    def write(self, table: str, df: DataFrame, version: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.table_path(table, version))

    _RECORD = "version string, note string, rows map<string, bigint>"

    def commit(self, version: str, note: str = "", rows: Mapping[str, int] | None = None) -> None:
        """Make ``version`` current: for the tables of ``rows`` (table: row count), or for all that it holds."""
        name = f"{version}.{min(rows)}" if rows else version
        rec = self.spark.createDataFrame([(version, note, dict(rows) if rows else None)], self._RECORD)
        rec.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{name}")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._RECORD).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return None

    def current(self, table: str | None = None) -> str | None:
        """The latest version, of one table or of any."""
        commits = self._commits()
        if commits is not None and table:
            commits = commits.where(F.col("rows").isNull() | F.map_contains_key("rows", F.lit(table)))
        return None if commits is None else commits.agg(F.max("version")).first()[0]

    def read_all(self, table: str) -> DataFrame | None:
        """The rows of every committed version together, for a table that each version adds to."""
        commits = self._commits()
        paths = [] if commits is None else [self.table_path(table, r["version"]) for r in commits.select("version").distinct().collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def row_counts(self) -> dict[str, int]:
        """Rows of each table that was committed with its count, at its current version."""
        commits = self._commits()
        if commits is None:
            return {}
        counts = commits.select("version", F.explode("rows").alias("t", "n")).groupBy("t").agg(F.max_by("n", "version").alias("n"))
        return {r["t"]: r["n"] for r in counts.collect()}

    def note(self, version: str | None) -> str | None:
        """The note that a version was committed with."""
        if version is None:
            return None
        return self.spark.read.schema(self._RECORD).json(f"{self.root}/_commits/{version}").first()["note"]

    def read(self, table: str, version: str | None = None, leaf: str | None = None) -> DataFrame | None:
        """The table at ``version`` (default: current); ``leaf`` names a partition folder to read alone."""
        v = version or self.current(table)
        if v is None:
            return None
        path = self.table_path(table, v) + (f"/{leaf}" if leaf else "")
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None
