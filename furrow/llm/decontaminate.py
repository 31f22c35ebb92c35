"""Find passages of benchmark questions and answers in training documents.

All windows of the benchmark form one Aho-Corasick automaton, whose symbols are words after normalisation: lower-case
A-Z, digits and non-ASCII letters, everything else a separator. Each document is read once, whatever the number of
benchmark items, and matches are mapped back to the bytes of its own text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.text import PLAIN, slices, split_words, texts_of, word_hashes

WINDOW = 13
# Text of one automaton. A larger benchmark is split, and each part reads the documents in turn.
MAX_AUTOMATON_BYTES = 16 << 20


class _Automaton:
    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), PLAIN, lower=True)
        hashes = word_hashes(words)
        self.known = np.unique(hashes)
        symbols = (np.searchsorted(self.known, hashes) + 1).tolist()
        self.windows = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        self.shortest = window
        for (item, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            n = min(window, b - a)
            self.shortest = min(self.shortest, n or window)
            for i in range(a, b - n + 1) if n else ():
                key = tuple(symbols[i : i + n])
                if key not in self.windows:
                    self.windows.add_word(key, (n, set()))
                self.windows.get(key)[1].add(item)
        if len(self.windows):
            self.windows.make_automaton()

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """(first word, end, items) of each match; only stretches of benchmark words enter the automaton."""
        if not len(self.windows) or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[at] == hashes
        edge = known.copy()
        edge[1:] &= ~known[:-1]
        full = first[:-1][first[1:] > first[:-1]]
        edge[full] = known[full]
        starts = np.flatnonzero(edge)
        lengths = np.bincount(np.cumsum(edge)[known] - 1, minlength=len(starts))
        for a, n in zip(starts[lengths >= self.shortest].tolist(), lengths[lengths >= self.shortest].tolist(), strict=True):
            for last, (size, items) in self.windows.iter(tuple((at[a : a + n] + 1).tolist())):
                yield a + last + 1 - size, a + last + 1, items


_built: dict[str, _Automaton] = {}


def _automaton(name: str, items, window: int) -> _Automaton:
    """Built once in each Python worker, which goes on to other tasks."""
    if name not in _built:
        _built.clear()
        _built[name] = _Automaton(items.value, window)
    return _built[name]


def _scan(name: str, items, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, items, window)
        for whole in batches:
            for batch in slices(whole, "row.text"):
                words = split_words(texts_of(batch, "row.text"), PLAIN, lower=True)
                spans, found = batch.column("words").to_pylist(), batch.column("items").to_pylist()
                matched: dict[int, list[tuple[int, int]]] = {}
                for a, b, names in automaton.matches(word_hashes(words), words.first):
                    d = int(np.searchsorted(words.first, a, "right")) - 1
                    own = matched.setdefault(d, [(s["start"], s["stop"]) for s in spans[d]])
                    own.append((a - int(words.first[d]), b - int(words.first[d])))
                    found[d] = names.union(found[d])
                for d, own in matched.items():
                    merged = []
                    for a, b in sorted(own):
                        if merged and a <= merged[-1]["stop"]:
                            merged[-1]["stop"] = max(merged[-1]["stop"], b)
                        else:
                            merged.append({"start": a, "stop": b})
                    spans[d] = merged
                size = words.ends - words.starts
                passages = []
                for d, own in enumerate(spans):
                    f = int(words.first[d])
                    passages.append([{"start": int(words.origin[f + s["start"]]), "stop": int(words.origin[f + s["stop"] - 1] + size[f + s["stop"] - 1])} for s in own])
                span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
                found = [[x for x in names if x is not None] for names in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(np.diff(words.first)), pa.array(spans, span), pa.array(passages, span), pa.array(found, pa.list_(pa.string()))],
                    ["row", "n_words", "words", "passages", "items"],
                )

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_automaton_bytes: int = MAX_AUTOMATON_BYTES, keep: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The columns ``keep`` (``text`` among them), n_words, n_hit, items, passages and contaminated, for each document.

    ``n_hit`` words lie in ``window`` consecutive words of a benchmark item (the whole item, if it is shorter).
    ``items`` lists the item_ids as sorted strings, and ``passages`` the matched stretches as UTF-8 byte offsets into
    ``text``. A document is contaminated if at least a twentieth of its words are hit. Null and empty texts have no
    words. An item without item_id still counts as a hit but is not listed; items of one item_id are one item.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_automaton_bytes
    span = "array<struct<start: bigint, stop: bigint>>"
    out = documents.select(
        F.struct(*keep).alias("row"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(span).alias("words"), F.array().cast(span).alias("passages"), F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])
        out = out.mapInArrow(_scan(uuid.uuid4().hex, sent, window), out.schema)
    hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    out = out.withColumn("n_hit", hit).withColumn("items", F.array_sort("items"))
    return out.select("row.*", "n_words", "n_hit", "items", "passages", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
