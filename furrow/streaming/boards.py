"""Live reports over a ledger stream: the planned-versus-actual cash board and late-entry alerts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.labels import scenario_is
from furrow.operators.ledger import board_sums, board_from_sums
from furrow.operators.timeliness import days_late, is_late
from furrow.sources.store import VersionedStore, batch_version
from furrow.streaming.upserts import ForeignStream, LatestVersionTable, batch_committed, stream_id


def streaming_cash_board(
    spark: SparkSession, stream: DataFrame, year: int, scenario: str, target_root: str, checkpoint: str
) -> DataFrame:
    """Keep the cash board current as ledger rows arrive, late rows included; returns the final board.

    The stream is aggregated statefully to four sums per (farm, period) - a state that grows with farms x months,
    not with rows. After each batch the full set of sums (complete mode) is turned into the board with its
    running balances and published as a new committed version; no row is dropped for being late.
    """
    store = VersionedStore(spark, target_root)
    rows = stream.where((F.col("fiscal_year") == F.lit(year)) & scenario_is(scenario))
    sums = rows.groupBy("farm_id", "period").agg(*board_sums())

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = stream_id(spark, checkpoint)
        if batch_committed(store, batch_id, own):
            return
        v = batch_version(batch_id)
        store.write("cash_board", board_from_sums(batch), v)
        store.commit(v, own)

    q = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("cash_board")


def _exists(read, path: str) -> bool:
    try:
        read(path)
        return True
    except AnalysisException:
        return False


def late_entry_alerts(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """One alert per distinct late ledger row, emitted once even across restarts (exactly-once file sink).

    Late rows are filtered first, so the de-duplication state holds only late (entry_id, recorded_at) keys.
    """
    if _exists(spark.read.parquet, target) and not _exists(spark.read.text, f"{checkpoint}/metadata"):
        raise ForeignStream("alerts were written here from another checkpoint; resume with that one")
    alerts = (
        stream.where(is_late())
        .select("entry_id", "farm_id", "period", "recorded_at", "amount", days_late().cast("int").alias("days_late"))
        .dropDuplicates(["entry_id", "recorded_at"])
    )
    q = (
        alerts.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(target)


def streaming_invoice_status(spark: SparkSession, stream: DataFrame, target_root: str, checkpoint: str) -> DataFrame:
    """Current status, payment date and version time of every invoice line from out-of-order line versions."""
    table = LatestVersionTable(spark, target_root, "line_id", "updated_at", "invoice_status")
    table.run(stream.select("line_id", "status", "paid_on", "updated_at"), checkpoint)
    return table.current()


LATE_ENTRY_ALERTS_SQL = """
select distinct entry_id, farm_id, period, recorded_at, amount,
       cast(cast(recorded_at as date) - last_day(strptime(period || '-01', '%Y-%m-%d')::date) as int) as days_late
from ledger_entries
where regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
  and cast(recorded_at as date) > last_day(strptime(period || '-01', '%Y-%m-%d')::date + interval 1 month)
"""
