"""Spelling variants: words one edit apart, and the more common form that a rare word stands for.

A word is a point whose coordinates are its letter counts. One replaced letter moves it by two, one inserted or deleted
letter by one, so all near words lie in a small ball. For each pair of lengths a k-d tree over the points finds those in a
word's ball and leaves out every box that the ball does not touch; the order of letters then decides. Large vocabularies are
cut into cells by the tree's upper levels, and each word visits the cells that its ball touches.

Counts are kept as bits (one for "at least 1", one for "at least 2" and so on), which makes the distance between two points
the number of bits that differ, and the corners of a box an AND and an OR.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
CELL = 20_000
MAX_SAMPLE = 200_000
_LEAF = 64
_PAIRS = 1 << 20
_LETTERS, _STEPS = 32, 4  # coordinates (accented letters share the last six) and bits for each
_ALL = np.full(2, ~np.uint64(0))

Box = tuple[np.ndarray, np.ndarray, list]  # lowest corner, highest corner, and the two halves or none


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of the letters A-Z and À-ÿ in whole texts, with A-Z in lower case; a null text has none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pa.Array) -> list[bytes]:
    return [w.encode("latin-1") for w in words.to_pylist()]


def _points(words: list[bytes]) -> np.ndarray:
    """The letter counts of each word, as 128 bits."""
    blob = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    axis = np.where(blob < 0x80, blob - 0x61, 26 + blob % (_LETTERS - 26))
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * _LETTERS + axis, minlength=len(words) * _LETTERS).reshape(len(words), _LETTERS, 1)
    return np.packbits(counts > np.arange(_STEPS), axis=None, bitorder="little").view(np.uint64).reshape(len(words), 2)


def _off(low: np.ndarray, high: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each point from a box."""
    return np.bitwise_count(low & ~points).sum(1, dtype=np.int64) + np.bitwise_count(points & ~high).sum(1, dtype=np.int64)


def _halving(points: np.ndarray) -> tuple[int, np.ndarray]:
    """The bit, a letter and a count, that parts the points most evenly, and which points have it."""
    bits = np.unpackbits(points.view(np.uint8), axis=1, bitorder="little")
    best = int(np.argmin(np.abs(2 * bits.sum(0, dtype=np.int64) - len(points))))
    return best, bits[:, best] > 0


def _grow(sample: np.ndarray, cells: float, low: np.ndarray, high: np.ndarray) -> Box:
    """The upper levels of a tree with about ``cells`` leaves, which together cover the box."""
    if cells <= 1 or len(sample) < 2 or (sample == sample[0]).all():
        return low, high, []
    bit, inside = _halving(sample)
    letter, step = divmod(bit, _STEPS)
    least, most = np.zeros(128, np.uint8), np.ones(128, np.uint8)
    least[letter * _STEPS : bit + 1] = 1
    most[bit : (letter + 1) * _STEPS] = 0
    least, most = (np.packbits(b, bitorder="little").view(np.uint64) for b in (least, most))
    return low, high, [_grow(sample[~inside], cells / 2, low, high & most), _grow(sample[inside], cells / 2, low | least, high)]


def _visit(tree: Box, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf within ``radius`` of a point: its number, the points and their distances."""
    stack, leaf = [(tree, np.arange(len(points)))], 0
    while stack:
        (low, high, halves), rows = stack.pop()
        if halves:
            near = rows[_off(low, high, points[rows]) <= radius]
            stack += [(half, near) for half in halves]
        else:
            off = _off(low, high, points[rows])
            yield leaf, rows[off <= radius], off[off <= radius]
            leaf += 1


def _send(trees: dict[int, Box]):
    """Each word once for every cell that may hold a near word; in its own cell it is also one to be found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _letters(batch.column("word"))
            points, lengths = _points(words), np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                for other in (length - 1, length, length + 1):
                    for leaf, rows, off in _visit(trees.get(other, (0 * _ALL, _ALL, [])), points[own], 2 - abs(other - length)):
                        part = batch.take(pa.array(own[rows]))
                        cell = [np.full(len(rows), other), np.full(len(rows), leaf), (off == 0) & (other == length)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, cell), *part.columns], ["size", "leaf", "home", *part.schema.names])

    return run


def _in_ball(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) within ``radius``: the lower levels of the tree, halved as they are searched."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        p, q = stack.pop()
        low, high = np.bitwise_and.reduce(points[p]), np.bitwise_or.reduce(points[p])
        q = q[_off(low, high, queries[q]) <= radius]
        if len(q) and len(p) > _LEAF and (low != high).any():
            _, inside = _halving(points[p])
            stack += [(p[inside], q), (p[~inside], q)]
            continue
        step = max(1, _PAIRS // len(p))
        for part in (q[i : i + step] for i in range(0, len(q), step)):
            for some in (p[i : i + _PAIRS] for i in range(0, len(p), _PAIRS)):
                a, b = np.nonzero(np.bitwise_count(queries[part][:, None] ^ points[some]).sum(2) <= radius)
                yield part[a], some[b]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``a`` and ``b`` differ by exactly one letter replaced, inserted or deleted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= a.shape[1]


def _find(group: pa.Table) -> pa.Table:
    """Each word's near words in one cell: their number, and the most common one."""
    words = _letters(group["word"])
    points, lengths, n = _points(words), np.array([len(w) for w in words]), group["n"].to_numpy()
    home = np.flatnonzero(group["home"].to_numpy())
    home = home[sorted(range(len(home)), key=lambda i: words[home[i]])]
    size = group["size"][0].as_py()
    spelled = np.frombuffer(b"".join(words[i] for i in home), np.uint8).reshape(len(home), size)
    ours, theirs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(lengths).tolist() if len(home) else ():
        own = np.flatnonzero(lengths == length)
        own_spelled = np.frombuffer(b"".join(words[i] for i in own), np.uint8).reshape(len(own), length)
        for q, p in _in_ball(points[home], points[own], 2 - abs(length - size)):
            near = _one_edit(own_spelled[q], spelled[p])
            ours.append(own[q[near]])
            theirs.append(p[near])
    ours, theirs = np.concatenate(ours), np.concatenate(theirs)
    order = np.lexsort((theirs, -n[home[theirs]], ours))
    ours, theirs = ours[order], home[theirs[order]]
    first = np.flatnonzero(np.append(True, ours[1:] != ours[:-1])[: len(ours)])
    found = [group["word"].take(pa.array(ours[first])), pa.array(np.diff(np.append(first, len(ours)))), pa.array(-n[theirs[first]])]
    return pa.table([*found, group["word"].take(pa.array(theirs[first]))], ["word", "n_near", "rank", "near"])


def _cells(words: DataFrame, cell: int, max_sample: int) -> dict[int, Box]:
    """Trees for the lengths with more than one cell of words, from a sample of at most ``max_sample`` words."""
    total = words.count()
    if total <= cell:
        return {}
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(max_sample).toArrow()["word"]
    by_length = defaultdict(list)
    for w in _letters(sample):
        by_length[len(w)].append(w)
    share = total / len(sample) / cell
    return {size: _grow(_points(own), len(own) * share, 0 * _ALL, _ALL) for size, own in by_length.items() if len(own) * share > 1}


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from word to form end. Every round doubles the steps that are taken at once.

    A form is at least twice as common as its word, so no chain is longer than the logarithm of the largest count.
    """
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while roots.where("moved").limit(1).count():
        hop = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(hop, "root", "left")
        roots = step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return roots.select("word", "root")


def group_spellings(words: DataFrame, min_ratio: float = 2, cell: int = CELL, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct ``words`` (word, n) of the letters a-z and À-ÿ.

    ``n_near`` counts the words one edit away. ``form`` is the most common of them, the first in code-point order on a tie,
    if it is at least ``min_ratio`` (over 1) times as common as the word, else null. ``root`` is where the forms lead to: the
    word itself if it has none. The sample places only the borders of cells; every word is searched for and found.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    sent = words.mapInArrow(_send(_cells(words, cell, max_sample)), "size long, leaf long, home boolean, word string, n long")
    found = sent.groupBy("size", "leaf").applyInArrow(_find, "word string, n_near long, rank long, near string")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    form_n = -F.col("best.rank")
    common = form_n >= min_ratio * F.col("n")
    out = words.join(found, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, form_n).alias("form_n")
    ).checkpoint()
    roots = _follow(out.where("form is not null"))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
