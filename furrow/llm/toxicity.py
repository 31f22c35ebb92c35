"""Toxicity scores from many weak voters.

Some voters look for words, by lexicons written by hand or mined from a bounded sample of labelled rows; others look for
patterns: word sequences, spaced or masked spellings, repeated marks. A generative model then estimates, from how voters and labels agree on the sample, how often each is right and how
strongly they repeat each other. Its posterior labels train a linear classifier, which scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from furrow.llm.rudeness import LEXICONS, PATTERNS, find_patterns
from furrow.llm.text import PLAIN, Words, mix, slices, split_words, word_hashes

MAX_LABELLED = 20_000
MAX_TERMS = 1_000
_MINED_VOTERS = 12
_STEMS = (4, 5)
_CHANCE = 1e-5  # that a word unrelated to toxicity is mined
_PATTERN_TERMS = mix(np.arange(1, 1 + len(PATTERNS), dtype=np.uint64))  # each pattern counts as one more term


def _terms(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes, which inflected forms share."""
    out = [word_hashes(words)]
    for n in _STEMS:
        stems = Words(words.blob, words.starts, np.minimum(words.ends, words.starts + n), words.first, words.origin)
        long = words.ends - words.starts > n
        out.append(np.where(long, word_hashes(stems) ^ np.uint64(n), 0))
    return out


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a batch the number of documents that hold it, and of toxic ones among them."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words = split_words(batch.column("text"), PLAIN, lower=True)
            doc = np.repeat(np.arange(len(batch)), np.diff(words.first)).astype(np.uint64)
            terms = np.concatenate(_terms(words))
            doc = np.tile(doc, 1 + len(_STEMS))
            order = np.lexsort((doc, terms))
            terms, doc = terms[order], doc[order]
            new = np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))[: len(terms)]
            terms, toxic = terms[new], batch.column("toxic").to_numpy()[doc[new].astype(np.int64)]
            begin = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
            seen = np.diff(np.append(begin, len(terms)))
            hits = np.add.reduceat(toxic.astype(np.int64), begin) if len(begin) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(terms[begin].view(np.int64)), pa.array(seen), pa.array(hits)], ["term", "seen", "hits"])


def _find(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, index in the sorted ``terms``) of every word, stem or pattern that is a term."""
    words = split_words(column, PLAIN, lower=True)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    seen = np.zeros(1 << 16, bool)
    seen[terms >> np.uint64(48)] = True
    docs, found = [], []
    kinds = _terms(words)
    for hashes in kinds:
        maybe = np.flatnonzero(seen[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(terms, hashes[maybe]), len(terms) - 1)
        hit = terms[at] == hashes[maybe]
        docs.append(doc[maybe[hit]])
        found.append(at[hit])
    for term, texts in zip(_PATTERN_TERMS, find_patterns(column, words, kinds[0]), strict=True):
        docs.append(texts)
        found.append(np.full(len(texts), np.searchsorted(terms, term)))
    return np.concatenate(docs), np.concatenate(found)


def _presence(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                doc, at = _find(batch.column("text"), terms)
                held = [np.unique(x) for x in np.split(at[np.argsort(doc, kind="stable")], np.cumsum(np.bincount(doc, minlength=len(batch)))[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([x.tolist() for x in held], pa.list_(pa.int32()))], ["toxic", "held"])

    return run


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of label 1 for each row of 0/1 ``votes``, from a first guess ``start``.

    Expectation-maximisation over each voter's hit rate in both classes. A voter that repeats others within a class
    counts for less, by the sum of its squared correlations with them.
    """
    p = start.astype(float)
    for _ in range(rounds):
        w = np.stack([1 - p, p])
        total = w.sum(1, keepdims=True)
        rate = (w @ votes + 0.1) / (total + 1)
        weight = np.zeros(votes.shape[1])
        for c in range(2):
            centred = (votes - rate[c]) * np.sqrt(w[c])[:, None]
            cov = centred.T @ centred / (total[c] + 1)
            sd = np.sqrt(np.diag(cov)) + 1e-3
            weight += ((cov / np.outer(sd, sd)) ** 2).sum(1) - np.diag(cov) / sd**2
        evidence = votes @ (np.log(rate[1] / rate[0]) / (1 + weight / 2)) + (1 - votes) @ (np.log((1 - rate[1]) / (1 - rate[0])) / (1 + weight / 2))
        odds = evidence + np.log((total[1] + 1) / (total[0] + 1))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps.

    Terms are first scaled by their log ratio between the classes, so that rare but telling ones keep their weight.
    """
    ratio = np.log((x.T @ y + 0.5) / (y.sum() + 1)) - np.log((x.T @ (1 - y) + 0.5) / ((1 - y).sum() + 1))
    x = x * ratio.astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), np.float32(0)
    v, vb = w, b
    rate = 4 / (float((x * x).sum(1).mean()) + 1 + 4 * penalty)
    for k in range(steps):
        off = (1 / (1 + np.exp(-(x @ v + vb))) - y).astype(np.float32)
        new, new_b = v - rate * (x.T @ off / len(y) + penalty * v), vb - rate * off.mean()
        v, vb = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w * ratio, float(b)


@dataclass
class ToxicityModel:
    terms: np.ndarray  # sorted hashes of words, stems and patterns
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` and ``score``, for whole texts; a null or empty text has only the bias as evidence."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    doc, at = _find(batch.column("text"), self.terms)
                    pairs = np.unique(doc * len(self.terms) + at)
                    odds = self.bias + np.bincount(pairs // len(self.terms), self.weights[pairs % len(self.terms)], minlength=len(batch))
                    score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                    yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

        rows = documents.select(F.struct(*keep).alias("row"), "text")
        return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())])).select("row.*", "score")


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit on at most ``max_labelled`` documents of ``labels`` (doc_id, toxic), picked by a hash of the id.

    Rows without a label are ignored; a document labelled both ways counts as toxic. Without labels of both classes the
    model has no mined words, and every text gets the share of toxic labels, or 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    # ``picked`` has max_labelled small rows at most; repeated rows of one document count once.
    picked = known.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    sample = documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(picked), "id")
    sample = sample.groupBy("id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")

    counts = sample.mapInArrow(_count_terms, "term long, seen long, hits long").groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
    # Mostly toxic, even if two more documents without the label held it.
    strength = F.col("hits") * F.col("hits") / (F.col("seen") + 2)
    # Among very many rare words some stand in toxic documents only by chance: ask for more hits than chance would give.
    share = picked.agg(F.avg("toxic")).first()[0] or 0
    least = max(3, np.ceil(np.log(_CHANCE) / np.log(share))) if 0 < share < 1 else 3
    mined = counts.where("term <> 0 and hits >= 0.7 * (seen + 1)").where(F.col("hits") >= int(least)).orderBy(strength.desc(), "term").limit(max_terms)
    mined = np.array([r.term for r in mined.collect()], np.int64).view(np.uint64)
    written = [word_hashes(split_words(pa.array([line]), PLAIN, lower=True)) for line in LEXICONS.values()]
    terms = np.unique(np.concatenate([mined, *written, _PATTERN_TERMS]))

    rows = sample.mapInArrow(_presence(terms), "toxic int, held array<int>").collect()
    toxic = np.array([r.toxic for r in rows], np.float32)
    if len(set(toxic.tolist())) < 2:
        share = float(np.clip(toxic.mean() if len(toxic) else 0, 1e-9, 1 - 1e-9))
        return ToxicityModel(terms, np.zeros(len(terms)), float(np.log(share / (1 - share))))
    x = np.zeros((len(rows), len(terms)), np.float32)
    for i, r in enumerate(rows):
        x[i, r.held] = 1
    groups = [np.isin(terms, own) for own in [*written, *_PATTERN_TERMS[:, None]]]
    groups += [np.isin(terms, mined) & (terms % np.uint64(_MINED_VOTERS) == np.uint64(k)) for k in range(_MINED_VOTERS)]
    # Whoever set the labels is one more voter.
    votes = np.stack([*[x[:, g].any(1) for g in groups], toxic > 0], 1).astype(float)
    p = label_model(votes, 0.1 + 0.8 * toxic)
    weights, bias = _fit_linear(x, p.astype(np.float32))
    return ToxicityModel(terms, weights.astype(float), bias)
