"""Quality scores of documents by a factorisation machine.

A document is a sparse vector: its hashed words, the ranges that its structure statistics fall into (length, share of capitals,
of marks, of repeated words and so on) and ranges of numeric metadata columns. Besides a weight, every feature has a short
vector, and the product of two such vectors is the weight of the pair. The sum over all pairs is half of the squared sum less
the sum of squares, so a score takes time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from furrow.llm.text import PLAIN, SPACED, slices, split_words, text_bytes, word_hashes

MAX_LABELLED = 10_000
BUCKETS = 1 << 12  # for hashed words
FACTORS = 8
_RANGES = 16  # for each statistic
_STATISTICS = 12
_METADATA = 4  # at most so many columns
_WIDTH = BUCKETS + (_STATISTICS + _METADATA) * _RANGES

_KIND = np.zeros(256, np.int8)  # 0: ASCII marks, 1: A-Z, 2: digits, 3: white space, 4: other letters
_KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x09:0x0E], _KIND[0x20], _KIND[0x61:0x7B], _KIND[0x80:] = 1, 2, 3, 3, 4, 4


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _statistics(column: pa.Array) -> np.ndarray:
    """Structure statistics of each text, each from 0 to 1."""
    data, offsets = text_bytes(column)
    offsets = offsets - offsets[0]
    size = np.diff(offsets)
    kinds = np.stack([_per_text(_KIND[data] == k, offsets) for k in range(5)])
    spaced = split_words(column, SPACED, lower=False)
    words, doc = np.diff(spaced.first), np.repeat(np.arange(len(size)), np.diff(spaced.first))
    last = spaced.blob[np.maximum(spaced.ends - 1, 0)] if len(spaced.ends) else np.zeros(0, np.uint8)
    marked = np.bincount(doc, _KIND[last] == 0, len(size))
    stops = np.bincount(doc, np.isin(last, np.frombuffer(b".,!?;:", np.uint8)), len(size))
    pairs = np.unique(np.stack([doc.astype(np.uint64), word_hashes(spaced)]), axis=1) if len(doc) else np.zeros((2, 0), np.uint64)
    distinct = np.bincount(pairs[0].astype(np.int64), minlength=len(size))
    same = np.append(False, spaced.ends[1:] - spaced.starts[1:] == spaced.ends[:-1] - spaced.starts[:-1])[: len(doc)]
    lines = _per_text(data == 0x0A, offsets)
    some, many = np.maximum(size, 1), np.maximum(words, 1)
    return np.stack([
        np.log2(size + 1) / 32, *kinds / some, np.minimum(size / many / 16, 1), marked / many, stops / many,
        distinct / many, np.bincount(doc, same, len(size)) / many, np.minimum(lines / many * 4, 1),
    ], 1)


def _features(batch: pa.RecordBatch, metadata: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows as (document, feature, value); the values of a document have length 1 for words and for the rest."""
    column = batch.column("text")
    words = split_words(column, PLAIN, lower=True)
    doc = np.repeat(np.arange(len(batch)), np.diff(words.first))
    found, counts = np.unique(doc * BUCKETS + (word_hashes(words) % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    doc, value = found // BUCKETS, np.log1p(counts)
    value = value / np.sqrt(np.bincount(doc, value**2, len(batch)))[doc]
    dense = [_statistics(column)]
    for k in range(metadata):
        numbers = batch.column(f"m{k}").to_numpy(zero_copy_only=False)
        dense.append(np.where(np.isfinite(numbers), np.log2(np.abs(np.nan_to_num(numbers, posinf=0, neginf=0)) + 2) / 64, 0)[:, None])
    dense = np.concatenate(dense, 1)
    # Small shares tell more than large ones: the square root gives them more ranges.
    ranges = np.minimum((np.sqrt(np.clip(dense, 0, 1)) * _RANGES).astype(np.int64), _RANGES - 1)
    ranges += BUCKETS + np.arange(dense.shape[1]) * _RANGES
    docs = np.concatenate([doc, np.repeat(np.arange(len(batch)), dense.shape[1])])
    values = np.concatenate([value, np.full(ranges.size, 1 / np.sqrt(dense.shape[1]))])
    return docs, np.concatenate([found % BUCKETS, ranges.ravel()]), values


def _odds(docs: np.ndarray, at: np.ndarray, values: np.ndarray, n: int, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each document, and the sums of its feature vectors."""
    sums = np.stack([np.bincount(docs, values * f, n) for f in factors[at].T], 1)
    squares = np.bincount(docs, values**2 * (factors**2).sum(1)[at], n)
    return bias + np.bincount(docs, values * weights[at], n) + ((sums**2).sum(1) - squares) / 2, sums


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _metadata_columns(metadata: Sequence[str]) -> list:
    if len(metadata) > _METADATA:
        raise ValueError(f"at most {_METADATA} metadata columns")
    return [F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata)]


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` and ``score``, the chance that a whole text is good. A null text counts as an empty one."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    odds, _ = _odds(*_features(batch, len(self.metadata)), len(batch), self.bias, self.weights, self.factors)
                    yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(_sigmoid(odds))], ["row", "score"])

        rows = documents.select(F.struct(*keep).alias("row"), "text", *_metadata_columns(self.metadata))
        return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())])).select("row.*", "score")


def _train(docs: np.ndarray, at: np.ndarray, values: np.ndarray, good: np.ndarray, passes: int = 10, size: int = 64) -> tuple[float, np.ndarray, np.ndarray]:
    """Gradient steps over small groups of documents, each parameter with a step size of its own."""
    rng = np.random.default_rng(0)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    bias, weights, factors = float(np.log(share / (1 - share))), np.zeros(_WIDTH), rng.normal(0, 0.05, (_WIDTH, FACTORS))
    seen = [np.full(_WIDTH, 1e-2), np.full((_WIDTH, FACTORS), 1e-2)]
    first = np.searchsorted(docs, np.arange(len(good) + 1))
    for _ in range(passes):
        order = rng.permutation(len(good))
        for i in range(0, len(good), size):
            some = order[i : i + size]
            counts = first[some + 1] - first[some]
            rows = np.arange(counts.sum()) + np.repeat(first[some] - (np.cumsum(counts) - counts), counts)
            d, a, v = np.repeat(np.arange(len(some)), counts), at[rows], values[rows]
            odds, sums = _odds(d, a, v, len(some), bias, weights, factors)
            off = (_sigmoid(odds) - good[some]) / len(some)
            bias -= off.sum()
            used, back = np.unique(a, return_inverse=True)
            slope = np.bincount(back, off[d] * v) + 1e-5 * weights[used]
            pull = (off[d] * v)[:, None] * (sums[d] - v[:, None] * factors[a])
            pull = np.stack([np.bincount(back, p) for p in pull.T], 1) + 1e-4 * factors[used]
            for values_of, gradient, total in ((weights, slope, seen[0]), (factors, pull, seen[1])):
                total[used] += gradient**2
                values_of[used] -= 0.1 * gradient / np.sqrt(total[used])
    return bias, weights, factors


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` documents of ``labels`` (doc_id, quality), picked by a hash of the id.

    ``metadata`` names numeric columns of the documents that count as features; a null there is a range of its own. Rows without a
    label are ignored; a document labelled both ways counts as bad. Without labels of both classes every text gets the share of
    good labels, or 0 if there are none.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").cast("int").alias("good"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(max_labelled)  # max_labelled small rows
    columns, extra = _metadata_columns(metadata), len(metadata)
    sample = documents.select(F.col("doc_id").alias("id"), F.struct("text", *columns).alias("row")).join(F.broadcast(picked), "id")
    sample = sample.groupBy("id", "good").agg(F.min("row").alias("row")).select("good", "row.*")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                docs, at, values = _features(batch, extra)
                order = np.argsort(docs, kind="stable")
                offsets = pa.array(np.searchsorted(docs[order], np.arange(len(batch) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (at.astype(np.int16), values.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column("good"), *lists], ["good", "at", "value"])

    rows = sample.mapInArrow(features, "good int, at array<smallint>, value array<float>").toArrow()
    good = rows["good"].to_numpy().astype(float)
    if len(np.unique(good)) < 2:
        share = float(np.clip(good.mean() if len(good) else 0, 1e-9, 1 - 1e-9))
        return QualityModel(float(np.log(share / (1 - share))), np.zeros(_WIDTH), np.zeros((_WIDTH, FACTORS)), tuple(metadata))
    at, value = (rows[c].combine_chunks() for c in ("at", "value"))
    docs = np.repeat(np.arange(len(good)), at.value_lengths().to_numpy())
    return QualityModel(*_train(docs, at.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(float), good), tuple(metadata))
