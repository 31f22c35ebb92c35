"""A uniform random shuffle into shards of exact size.

How many rows each block of the input sends to each shard is drawn first, from the block sizes alone, as it would come
out of one shuffle of the whole table (a hypergeometric communication matrix). Then each block deals its permuted rows
out by those numbers, and each shard permutes what it got. No step sorts or counts more than a block at a time.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.draws import deal, even

ROWS_PER_BLOCK = 20_000
MAX_BLOCKS = 20_000  # the plan of all blocks is drawn in one place, in about ten seconds for so many


def row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of all of a row's columns that can be hashed (maps can't)."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind])


def block_count(rows: int, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """How many blocks a table is cut into; very large tables get larger blocks, which Spark sorts on disk."""
    return 1 + rows // max(rows_per_block, rows // MAX_BLOCKS)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, a row's place in its shard (from 0, without gaps).

    Shard sizes differ by one at most. Every order of the rows is equally likely for a random seed, and the same rows
    and seed give the same result. Repeated rows are dealt out like others. Input columns named ``shard`` or ``slot``
    are replaced; nulls anywhere are fine, and an empty table stays empty.
    """
    spark, total = rows.sparkSession, rows.count()
    blocks = block_count(total, rows_per_block)
    cells = 1 + total // rows_per_block // shards
    key = row_hash(rows, seed)
    data = rows.select(F.struct("*").alias("row"), key.alias("key"), F.pmod(key, F.lit(blocks)).alias("block"))

    # One number for each block comes to the driver, and one for each block and shard goes back.
    sizes = sorted((r.block, r["count"]) for r in data.groupBy("block").count().collect())
    matrix = deal(random.Random(seed), [n for _, n in sizes], even(total, shards))
    plan = [(b, n, list(accumulate(own))) for (b, n), own in zip(sizes, matrix, strict=True)]
    plan = spark.createDataFrame(plan, "block long, size long, ends array<long>")

    shard = F.size(F.filter("ends", lambda end: end < F.col("turn")))
    cell = F.pmod(F.xxhash64(F.lit(seed + 1), "block", "turn"), F.lit(cells))
    turn = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 2), "key"), "key")).cast("long")
    dealt = data.withColumn("turn", turn).join(plan, "block").select("row", "block", "turn", shard.alias("shard"), cell.alias("cell"))

    # A row's cell follows from its block and turn, so cell sizes need no second look at the rows.
    turns = plan.select("block", "ends", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("turn"))
    filled = turns.select(shard.alias("shard"), cell.alias("cell")).groupBy("shard", "cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")
    filled = filled.select("shard", "cell", before.alias("before"))
    order = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "block", "turn"), "block", "turn")
    placed = dealt.withColumn("place", F.row_number().over(order)).join(filled, ["shard", "cell"])
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
