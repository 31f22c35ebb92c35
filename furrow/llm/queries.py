"""One job per operator over the stored corpus tables; each takes (spark, folder) and covers whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontaminate, language, licenses, mixing, quality, sharding, simhash, substrings, topk, toxicity, wordpieces
from furrow.sources.tables import read_table

SHARDS = 24


def fold(doc_id: str, folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each document; a missing doc_id gives null."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document once passages of 20 words seen earlier are cut out; the text as a SHA-256."""
    out = substrings.remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document, by the vocabulary that TOKENIZER_DIR names."""
    return wordpieces.count_pieces(read_table(spark, root, "documents"), wordpieces.read_ranks())


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Fitted on four fifths of the labels; the fold with remainder 0 stays for tests."""
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(read_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, and whether its label was held out."""
    out = toxicity_model(spark, root).score(read_table(spark, root, "documents"))
    held = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return out.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in the benchmark too, and the items they come from."""
    out = decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.concat_ws(",", "items"), 256)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place after a uniform shuffle into 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    out = sharding.shuffle_into_shards(slim, SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, against all vectors."""
    vectors = read_table(spark, root, "embeddings")
    return topk.search(vectors, vectors.where("vec_id % 100 = 0"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by its text; the fold with remainder 2 is kept out of the fit."""
    documents = read_table(spark, root, "documents")
    out = language.fit_languages(documents.where(fold("doc_id", 4) != 2)).predict(documents)
    return out.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    out = simhash.near_duplicates(read_table(spark, root, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from each document, and its source's target."""
    slim = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    out = mixing.plan_mixture(slim, F.col("words"))
    return out.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scan_licenses(read_table(spark, root, "documents")).drop("detections")


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """Fitted on three quarters of the labels; the fold with remainder 2 stays for tests."""
    labels = read_table(spark, root, "labels").where(fold("doc_id", 4) != 2)
    return quality.fit_quality(read_table(spark, root, "documents"), labels, metadata=["n_chars"])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, and whether its label was held out."""
    out = quality_model(spark, root).score(read_table(spark, root, "documents"))
    held = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return out.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
