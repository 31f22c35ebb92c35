"""Incremental upserts driven by a stream of exports: current ledger, monthly totals and invoice status.

Each micro-batch is written as plain Parquet and committed under its batch number; readers take the latest version of every
key over all committed batches, so a correction writes only itself.
The stream's checkpoint records which batches are done; a batch replayed after a stop finds its own commit and is
skipped, and one that stopped before committing is simply rewritten. Every commit also names its stream, since batch
numbers start again in a new checkpoint: a table refuses batches of any other stream than its own. Merging keeps the greatest version per key,
which is order-free and idempotent, so any split of the input into batches gives the same tables. Rows of one key and
version must be copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.money import money
from furrow.operators.versions import latest_versions
from furrow.sources.store import VersionedStore, batch_of, batch_version

TOTAL_KEYS = ["farm_id", "fiscal_year", "period", "direction", "view_name", "scenario"]


class ForeignStream(RuntimeError):
    """The checkpoint does not belong to the table's stream, so its batch numbers mean nothing here."""


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Structured Streaming keeps in a checkpoint folder."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def same_stream(known: str | None, own: str | None) -> None:
    if known and own and known != own:
        raise ForeignStream("this table was filled from another checkpoint; resume with that one")


def _run(stream: DataFrame, merge, checkpoint: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id, stream_id(batch.sparkSession, checkpoint))

    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def batch_committed(store: VersionedStore, batch_id: int, stream: str | None = None) -> bool:
    """True when this batch (or a later one) is already committed, as after a replay following a stop."""
    cur = store.current()
    same_stream(store.note(cur), stream)
    return cur is not None and batch_of(cur) >= batch_id


def _signed(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        *TOTAL_KEYS,
        money(F.coalesce(F.col("amount"), F.lit(0)) * F.lit(sign)).alias("_amt"),
        F.when(F.col("amount").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("_nn"),
        F.lit(sign).cast("bigint").alias("_n"),
    )


def sum_totals(parts: DataFrame) -> DataFrame:
    """Partial totals added up per group; groups that nothing is left of stay, as a later part may refer to them."""
    return parts.groupBy(*TOTAL_KEYS).agg(money(F.sum("_amt")).alias("_amt"), F.sum("_nn").alias("_nn"), F.sum("_n").alias("_n"))


def totals_view(stored: DataFrame) -> DataFrame:
    """Public shape of the totals table: amount NULL when no entry of the group has an amount."""
    return stored.where(F.col("_n") > 0).select(
        *TOTAL_KEYS,
        F.when(F.col("_nn") > 0, F.col("_amt")).cast("decimal(38,2)").alias("amount"),
        F.col("_n").alias("n_entries"),
    )


class LedgerUpsert:
    """Keeps the current ledger (latest recorded version per entry) and its monthly totals up to date.

    A batch adds its own entries to the ledger and, to the totals, the difference that they make to the groups they enter or
    leave. To find that difference, it reads the key, version and total columns of the entries stored before.
    """

    def __init__(self, spark: SparkSession, target_root: str):
        self.store = VersionedStore(spark, target_root)

    def merge(self, batch: DataFrame, batch_id: int, stream: str | None = None) -> None:
        if batch_committed(self.store, batch_id, stream):
            return
        version = batch_version(batch_id)
        self.store.write("ledger", latest_versions(batch, "entry_id", "recorded_at"), version)
        columns = ["entry_id", "recorded_at", "amount", *TOTAL_KEYS]
        new, stored = self.store.read("ledger", version).select(columns), self.store.read_all("ledger")
        parts = _signed(new, 1)
        if stored is not None:
            before = stored.select(columns).join(new.select("entry_id"), "entry_id", "left_semi")
            old = latest_versions(before, "entry_id", "recorded_at")
            times = old.select("entry_id", F.col("recorded_at").alias("known_at"))
            changed = new.join(times, "entry_id", "left").where("known_at is null or recorded_at > known_at")
            replaced = old.join(new.select("entry_id", F.col("recorded_at").alias("new_at")), "entry_id").where("new_at > recorded_at")
            parts = _signed(changed, 1).unionByName(_signed(replaced, -1))
        self.store.write("totals", sum_totals(parts), version)
        self.store.commit(version, stream or "")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream, self.merge, checkpoint)

    def current(self) -> DataFrame:
        return latest_versions(self.store.read_all("ledger"), "entry_id", "recorded_at")

    def totals(self) -> DataFrame:
        return totals_view(sum_totals(self.store.read_all("totals")))


class LatestVersionTable:
    """A table holding the latest version per key of a stream of row versions (e.g. invoice lines)."""

    def __init__(self, spark: SparkSession, target_root: str, key: str, version_col: str, name: str):
        self.name, self.key, self.version_col = name, key, version_col
        self.store = VersionedStore(spark, target_root)

    def merge(self, batch: DataFrame, batch_id: int, stream: str | None = None) -> None:
        if batch_committed(self.store, batch_id, stream):
            return
        version = batch_version(batch_id)
        self.store.write(self.name, latest_versions(batch, self.key, self.version_col), version)
        self.store.commit(version, stream or "")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream, self.merge, checkpoint)

    def current(self) -> DataFrame:
        return latest_versions(self.store.read_all(self.name), self.key, self.version_col)


# Plain-SQL statements of the tables these jobs maintain, over the full export tables.
LEDGER_UPSERT_SQL = """
select * exclude (_rn) from (
  select *, row_number() over (partition by entry_id order by recorded_at desc) as _rn from ledger_entries)
where _rn = 1
"""

MONTHLY_TOTALS_UPSERT_SQL = """
with cur as (
  select * exclude (_rn) from (
    select *, row_number() over (partition by entry_id order by recorded_at desc) as _rn from ledger_entries)
  where _rn = 1)
select farm_id, fiscal_year, period, direction, view_name, scenario, cast(sum(amount) as decimal(38,2)) as amount,
       cast(count(*) as bigint) as n_entries
from cur group by all
"""

INVOICE_STATUS_SQL = """
select line_id, status, paid_on, updated_at from (
  select *, row_number() over (partition by line_id order by updated_at desc) as _rn from invoice_lines)
where _rn = 1
"""
