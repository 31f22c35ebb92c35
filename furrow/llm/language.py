"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines, one for each pair of classes, over the frequencies of three-letter
pieces. A machine only ever has to tell two classes apart, which keeps closely related languages separable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.text import slices, text_bytes

MAX_DOCUMENTS = 3_000
_SIZE = 1 << 12
# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru pl cs sk uk bg sr hr sl mk be",
    "uralic": "fi et hu",
    "indic": "hi bn mr ne ur pa gu",
    "semitic": "ar he mt am",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[:128] = [c if chr(c).isalpha() else 0x20 for c in range(128)]


def _pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each three bytes in a row of the lower-cased letters, and where each text's pieces begin."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    data = _BLANK[data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    key = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    bucket = (key * np.uint32(2654435761)) >> np.uint32(20)
    keep = (data[1:-1] != 0x20) | ((data[:-2] != 0x20) & (data[2:] != 0x20))
    for cut in (offsets[1:-1] - 1, offsets[1:-1] - 2):  # pieces that reach into the next text
        keep[cut[(cut >= 0) & (cut < len(keep))]] = False
    ends = np.append(0, np.cumsum(keep))
    return bucket[keep], ends[np.minimum(offsets, len(keep))]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            pieces, first = _pieces(batch.column("text"))
            rows = [(np.bincount(pieces[a:b], minlength=_SIZE) / max(b - a, 1)).astype(np.float32) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "counts"])


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; y is 1 or -1, and both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), np.float32(0)
    v, vb = w, b
    rate = 1 / (2 * float((share[:, None] * x * x).sum() + 1) + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v + vb)) * y * share
        new, new_b = v + rate * (2 * (x.T @ slack) - penalty * v), vb + rate * 2 * slack.sum()
        v, vb = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w, float(b)


@dataclass
class _Vote:
    """One machine for each pair of classes; the class with the largest sum of (limited) margins wins."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> _Vote:
        classes = sorted(set(names.tolist()))
        pairs = [(x[(names == a) | (names == b)], np.where(names[(names == a) | (names == b)] == a, 1, -1).astype(np.float32)) for a, b in combinations(classes, 2)]
        fitted = [_separate(*p) for p in pairs]
        return cls(classes, np.array([w for w, _ in fitted], np.float32).reshape(-1, x.shape[1]), np.array([b for _, b in fitted]))

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row and how clearly it won, from 0 to 1."""
        sums = np.zeros((len(margins), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            m = np.tanh(margins[:, k])
            sums[:, a] += m
            sums[:, b] -= m
        best = sums.argmax(1)
        return best, np.clip(0.5 + sums.max(1) / (2 * max(len(self.classes) - 1, 1)), 0, 1) if len(self.classes) > 1 else np.ones(len(best))


@dataclass
class LanguageModel:
    scale: np.ndarray
    families: _Vote
    languages: dict[str, _Vote]

    def _margins(self, vote: _Vote, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        out = np.zeros((len(first) - 1, len(vote.bias)))
        full, count = first[1:] > first[:-1], np.maximum(np.diff(first), 1)
        for k, (w, b) in enumerate(zip(vote.weights * self.scale, vote.bias, strict=True)):
            if full.any():
                out[full, k] = np.add.reduceat(w[pieces], first[:-1][full], dtype=np.float64)
            out[:, k] = out[:, k] / count + b
        return out

    def predict(self, documents: DataFrame) -> DataFrame:
        """(doc_id, lang_pred, score) for whole texts; ``und`` and 0 if a text is null or has no letter."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    column = pc.fill_null(batch.column("text"), "")
                    lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
                    pieces, first = _pieces(column)
                    names, score = np.full(len(batch), "und", object), np.zeros(len(batch))
                    family, sure = self.families.decide(self._margins(self.families, pieces, first))
                    for f, name in enumerate(self.families.classes):
                        vote = self.languages[name]
                        best, own = vote.decide(self._margins(vote, pieces, first))
                        mine = lettered & (family == f)
                        names[mine], score[mine] = np.array(vote.classes, object)[best[mine]], (sure * own)[mine]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def fit_languages(documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Fit on at most ``max_documents`` rows of ``documents`` (doc_id, text, lang), as many of each language as possible.

    Rows without text or language are ignored. If none are left, every text is ``und``.
    """
    known = documents.where("lang is not null and text is not null").select(F.col("doc_id").alias("id"), "lang", "text")
    languages = max(1, known.select("lang").distinct().count())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    picked = known.select("id", "lang").where("id is not null").withColumn("turn", turn).where(F.col("turn") <= max(1, max_documents // languages)).select("id", "lang").distinct()
    # ``picked`` has max_documents small rows at most; repeated rows of one document count once.
    sample = known.join(F.broadcast(picked), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))
    rows = sample.select("lang", "text").mapInArrow(_frequencies, "lang string, counts binary").collect()
    x = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(-1, _SIZE)
    names = np.array([r.lang for r in rows] or [], object)
    scale = (1 / np.sqrt((x * x).mean(0) + 1e-6) / np.sqrt(_SIZE)).astype(np.float32) if len(x) else np.ones(_SIZE, np.float32)
    family = np.array([_FAMILY.get(n, n) for n in names], object)
    if not len(x):
        names = family = np.array(["und"], object)
        x = np.zeros((1, _SIZE), np.float32)
    x = x * scale
    return LanguageModel(scale, _Vote.fit(x, family), {f: _Vote.fit(x[family == f], names[family == f]) for f in set(family.tolist())})
