"""A training corpus from raw documents: clean, deduplicate, decontaminate, mix and shuffle.

Each stage takes (spark, docs, root) and returns the documents that it keeps; ``root`` holds the side tables. Between
stages documents are written as Parquet, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import queries
from furrow.llm.decontaminate import find_benchmark_passages
from furrow.llm.mixing import mix
from furrow.llm.sharding import shuffle_into_shards
from furrow.llm.simhash import near_duplicates
from furrow.session import work_dir
from furrow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below a half; the score is computed beside the row, without a join."""
    return queries.toxicity_model(spark, root).score(docs, keep=COLUMNS).where("score < 0.5").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, or any if none has one.

    Rows that share this doc_id are told apart by hashes of their text and then of their other columns.
    """
    key = [F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("key")]
    groups = near_duplicates(docs).select("part", F.struct(*key, "text_hash").alias("first"))
    kept = groups.groupBy("part").agg(F.min("first").alias("first")).select("first.*")
    others = [c for c in COLUMNS if c not in ("doc_id", "text")]
    other_hash = F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("other_hash")
    rows = docs.select(*key, F.xxhash64("text").alias("text_hash"), other_hash, *COLUMNS)
    same = ["nameless", "key", "text_hash"]
    kept = rows.groupBy(same).agg(F.min("other_hash").alias("other_hash")).join(kept, same)
    return rows.join(kept, [*same, "other_hash"]).distinct().select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with less than a twentieth of their words from benchmark passages."""
    return find_benchmark_passages(docs, read_table(spark, root, "benchmark"), keep=COLUMNS).where("not contaminated").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target proportions; documents of small sources may come up to three times."""
    return mix(docs.select(COLUMNS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in uniform random order, with their shard and slot."""
    return shuffle_into_shards(docs.select(COLUMNS), queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("source mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; returns the shuffled corpus with ``shard`` and ``slot``."""
    docs = read_table(spark, root, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
