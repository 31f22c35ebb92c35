"""Mix sources in given proportions, repeating small ones and thinning out large ones.

Each source gets a target number of words. It is taken whole as often as fits, and the rest is drawn from its documents
in random order, by whole blocks where they fit. A splitting tree then says how many blocks of each source every output shard gets, as in one
big shuffle of all blocks; shards take disjoint blocks and are shuffled on their own.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.draws import deal, even
from furrow.llm.sharding import row_hash

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 32
DOCUMENTS_PER_BLOCK = 1_000
_SINGLY = 1_000
_CLOSE = 0.0005  # the share of a target that may stay open
_ROWS_PER_TASK = 25_000


def word_count(text: str) -> Column:
    """Words between ASCII white space, without building them; null: 0."""
    space, word = r"[\x20\x09-\x0D]*+", r"[^\x20\x09-\x0D]++"
    marks = F.regexp_replace(text, space + word, ".")
    return F.coalesce(F.length(F.regexp_replace(marks, r"[^.]+", "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (origin, source_size) with ``target``: the total shared by weight, at most ``max_repeats`` sizes each.

    Origins are weighed in code point order, the null source ('') last. What a full source leaves goes to the others by
    weight: all of them stop at one level per unit of weight, the highest that the total can pay for. One row for each
    source is sorted here, never the documents.
    """
    alone = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(alone.orderBy(F.col("origin") == "", "origin")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    most = F.col("source_size") * max_repeats
    by_need = alone.orderBy(F.col("most") / F.col("weight"), "origin")
    out = sizes.withColumn("weight", weight).withColumn("most", most)
    out = out.withColumn("spent", F.sum("most").over(by_need) - F.col("most"))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    out = out.withColumn("level", (F.sum("source_size").over(alone) - F.col("spent")) / rest)
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(alone)
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return out.select("origin", "source_size", target.alias("target"))


def _use_up(rests: DataFrame, blocks: DataFrame, documents: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The blocks taken whole (origin, block) and the single documents (origin, block, key) that use up each ``rest``.

    Documents are passed in random order, block by block, and each is taken if it still fits. Blocks that fit are taken
    by their word sums. From the first that does not, about ``_SINGLY`` documents are looked at one by one; behind them
    it goes on with what is left, until that is a small share of the target or no later block holds a document that fits.
    What is left is never more than one document, so large sources need few rounds.
    """
    spark = blocks.sparkSession
    source = Window.partitionBy("origin")
    order = source.orderBy("place")
    blocks = blocks.withColumn("place", F.row_number().over(source.orderBy(F.xxhash64(F.lit(seed), "block"), "block"))).checkpoint()
    full = blocks.select("origin", "block").limit(0)
    single = full.withColumn("key", F.lit(0).cast("long"))
    rests = rests.where("rest >= 1").collect()
    close = {r.origin: max(1, _CLOSE * r.target) for r in rests}
    left = [(r.origin, r.rest, 0) for r in rests]
    while left:
        ahead = blocks.join(spark.createDataFrame(left, "origin string, left double, passed int"), "origin")
        ahead = ahead.where("place > passed and shortest <= left").withColumn("upto", F.sum("words").over(order))
        ahead = ahead.withColumn("fits", F.col("upto") <= F.col("left"))
        singly = F.sum(F.when(~F.col("fits"), F.col("docs"))).over(order) - F.col("docs")
        ahead = ahead.withColumn("singly", singly).where(F.col("fits") | (F.col("singly") < _SINGLY))
        ahead = ahead.withColumn("left", F.col("left") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))).over(source), F.lit(0)))
        ahead = ahead.select("origin", "block", "place", "fits", "left").checkpoint()
        full = full.union(ahead.where("fits").select("origin", "block"))
        tight = ahead.where("not fits")
        stops = {r.origin: (r.left, r.place) for r in tight.groupBy("origin", "left").agg(F.max("place").alias("place")).collect()}
        if not stops:
            break
        spots = documents.join(tight, ["origin", "block"]).groupBy("origin", "left", "place", "block", "key").agg(F.sum("size").alias("size"))
        spot = F.struct("place", F.xxhash64(F.lit(seed), "key").alias("turn"), "block", "key", "size")
        spots = spots.where("size <= left").groupBy("origin", "left").agg(F.array_sort(F.collect_list(spot)).alias("docs"))
        taken = F.expr(
            "aggregate(docs, struct(left, cast(array() as array<struct<block: bigint, key: bigint>>) as docs), (s, d) -> "
            "if(d.size <= s.left, struct(s.left - d.size as left, concat(s.docs, array(struct(d.block, d.key))) as docs), s))"
        )
        spots = spots.select("origin", taken.alias("taken")).checkpoint()
        single = single.union(spots.select("origin", F.inline("taken.docs")))
        rest = {r.origin: r.left for r in spots.select("origin", "taken.left").collect()}
        left = [(o, rest.get(o, before), place) for o, (before, place) in stops.items() if rest.get(o, before) >= close[o]]
    return full, single


def plan_mixture(documents: DataFrame, size: Column, shards: int = SHARDS, seed: int = 29, documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """(row, size, source_size, target, shards): each document with the output shard of each copy that is taken.

    ``row`` holds the input columns, so their names cannot clash. ``shards`` is empty for documents left out; none is
    taken more than ``MAX_REPEATS`` times. A null source is a source of its own. Equal rows share their fate. The same
    rows and seed give the same mixture.
    """
    spark = documents.sparkSession
    total = documents.count()
    key = row_hash(documents, seed)
    rows = documents.select(
        F.struct("*").alias("row"), size.alias("size"), key.alias("key"), F.pmod(key, F.lit(1 + total // documents_per_block)).alias("block"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("origin"),
    )
    slim = rows.select("origin", "block", "key", "size").checkpoint()
    shortest = F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest")
    blocks = slim.groupBy("origin", "block").agg(F.sum("size").alias("words"), F.count("*").alias("docs"), shortest).checkpoint()
    goals = targets(blocks.groupBy("origin").agg(F.sum("words").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    full, single = _use_up(goals, blocks, slim, seed)
    more = full.withColumn("full", F.lit(True)).union(single.select("origin", "block", F.lit(False)).distinct())
    cut = blocks.join(goals, "origin").join(more, ["origin", "block"], "left").select("origin", "block", "whole", "full").checkpoint()
    picked = single.select("origin", "key", F.lit(True).alias("picked"))

    # One number for each source comes to the driver, and one for each source and shard goes back.
    source = Window.partitionBy("origin")
    units = cut.select("origin", "block", F.explode(F.sequence(F.lit(1), F.col("whole") + 1)).alias("copy"), F.col("full").isNotNull().alias("more"), "whole")
    units = units.where("copy <= whole or more")
    quotas = sorted((r.origin, r["count"]) for r in units.groupBy("origin").count().collect())
    matrix = deal(random.Random(seed), [n for _, n in quotas], even(sum(n for _, n in quotas), shards))
    ends = spark.createDataFrame([(o, list(accumulate(own))) for (o, _), own in zip(quotas, matrix, strict=True)], "origin string, ends array<long>")
    turn = F.row_number().over(source.orderBy(F.xxhash64(F.lit(seed + 1), "block", "copy"), "block", "copy"))
    shard = F.size(F.filter("ends", lambda end: end < F.col("turn")))
    units = units.withColumn("turn", turn).join(ends, "origin").groupBy("origin", "block").agg(F.array_sort(F.collect_list(F.struct("copy", shard.alias("shard")))).alias("copies"))
    plan = cut.join(goals, ["origin", "whole"]).join(units, ["origin", "block"], "left")

    out = rows.join(plan, ["origin", "block"]).join(picked, ["origin", "key"], "left")
    times = F.col("whole") + (F.coalesce("full", F.lit(False)) | F.coalesce("picked", F.lit(False))).cast("int")
    copies = F.coalesce(F.slice(F.col("copies.shard"), F.lit(1), times), F.array().cast("array<int>"))
    return out.select("row", "size", "source_size", "target", copies.alias("shards"))


def mix(documents: DataFrame, shards: int = SHARDS, seed: int = 29) -> DataFrame:
    """The mixture itself: the taken documents, repeats included, shard by shard and in random order within each."""
    groups = max(8, documents.count() // (shards * _ROWS_PER_TASK))
    taken = plan_mixture(documents, word_count("text"), shards, seed).select("row", F.posexplode("shards").alias("copy", "shard"))
    turn = F.xxhash64(F.lit(seed + 2), "copy", *[f"row.`{c}`" for c in documents.columns])
    return taken.repartition("shard", F.pmod(turn, F.lit(groups))).sortWithinPartitions("shard", turn).select("row.*")
