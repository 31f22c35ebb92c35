"""Names of people and companies inside free text, replaced by the pseudonyms that they have in their own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]+"
_SPACES = r"\s+"


def _plain(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, _SPACES, " "))


def _words(c: Column) -> Column:
    return F.regexp_extract_all(F.lower(c), F.lit(_WORD), F.lit(0))


def _known(names: DataFrame) -> DataFrame:
    """One row per way to write a name: its words, the key that a find is looked up by, an expression and the pseudonym."""
    name = F.regexp_replace("original", r"^\s+|\s+$", "")
    names = names.select(name.alias("name"), "pseudonym").where(F.col("name") != "")
    several = F.col("name").rlike(r"\s")
    quoted = F.regexp_replace("name", r"([^\p{L}\p{N}\s])", r"\\$1")
    find = F.when(several, F.concat(F.lit("(?iu:"), F.regexp_replace(quoted, _SPACES, r"\\s+"), F.lit(")"))).otherwise(quoted)
    names = names.select(_words(F.col("name")).alias("words"), F.when(several, _plain(F.col("name"))).otherwise(F.col("name")).alias("key"), find.alias("find"), "pseudonym")
    # Spellings that differ in case or spaces are found alike, so one of them stands for all.
    best = names.groupBy("key").agg(F.min(F.struct("pseudonym", "find", "words")).alias("n"))
    return best.select("key", "n.*").where(F.size("words") > 0)


def mask_names(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``rows`` with the names found in ``column`` replaced, and ``n_names``, how many there were (repeats included).

    ``names`` has an ``original`` and a ``pseudonym`` for each known name. A name is found where no letter or digit stands next to
    it. In names of several words neither case nor the kind and amount of white space matters; a single word must match exactly.
    At each place the longest name wins. A NULL text stays and has none.

    Runs of words of the text meet the names in a join on their hashes, so no task needs to know all names. Each text then gets
    its own few candidates, and one expression made of them decides.
    """
    known = _known(names).withColumn("run", F.xxhash64(F.array_join("words", " "))).checkpoint()
    lengths = [r[0] for r in known.select(F.size("words")).distinct().collect()]  # a handful: how many words names have
    text = F.col(column)
    words = F.col("words")

    def runs(n: int) -> Column:
        places = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.array_join(F.slice(words, i, n), " ")))

    # Repeats are dropped while texts are whole: the runs of all texts together are many times larger.
    texts = rows.select(text.alias("text")).where("text is not null").distinct()
    # Texts are told apart by hash alone: if two had the same one, each would only get some candidates that it does not hold.
    texts = texts.select(F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    found = texts.select("text_hash", F.explode(F.array_distinct(F.concat(*[runs(n) for n in lengths]))).alias("run")) if lengths else texts.select("text_hash", F.lit(0).cast("long").alias("run")).limit(0)
    found = found.join(known, "run").groupBy("text_hash").agg(F.collect_set(F.struct(F.length("key").alias("size"), "key", "find", "pseudonym")).alias("names"))
    found = found.withColumn("names", F.reverse(F.array_sort("names"))).withColumnRenamed("text_hash", "_hash")

    out = rows.join(found, F.xxhash64(text) == F.col("_hash"), "left")
    options = F.array_join(F.transform("names", lambda n: n["find"]), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), options, F.lit(r")(?![\p{L}\p{N}])"))
    finds = F.regexp_extract_all(text, pattern, F.lit(0))
    lookup = F.map_from_entries(F.transform("names", lambda n: F.struct(n["key"], n["pseudonym"])))
    new = F.transform("_finds", lambda f: F.coalesce(F.try_element_at("_lookup", f), F.try_element_at("_lookup", _plain(f))))
    out = out.withColumn("_finds", finds).withColumn("_lookup", lookup).withColumn("_between", F.split(text, pattern, -1))
    pieces = F.zip_with("_between", new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    some = F.coalesce(F.size("_finds") > 0, F.lit(False))
    return out.select(
        *[F.when(some, F.array_join(pieces, "")).otherwise(text).alias(c) if c == column else F.col(c) for c in rows.columns],
        F.when(some, F.size("_finds")).otherwise(0).alias("n_names"),
    )
