"""Remove passages that an earlier place of the corpus already holds, down to the single word.

A passage is ``window`` words in a row. The suffixes that start at its words are split by prefix into groups that fit
in memory, and each group gets its own suffix tree; nodes ``window`` words deep with two or more leaves are repeats.

Only suffixes that can repeat are sent to the trees:

1. Every window is named by the smallest hash among the ``PREFIX``-word prefixes of the suffixes inside it. Equal
   windows have equal names, and neighbouring windows mostly share one, so a name stands for a run of windows. Names
   whose prefix stands at one place of the corpus cannot hold a repeat and are dropped.
2. The remaining runs travel as text, grouped by that short prefix. A prefix with more than ``GROUP_RUNS`` runs is
   lengthened to the whole window, so that a common phrase with many continuations spreads over many groups.
3. Equal runs that meet in one batch are merged before the shuffle, so a passage that a third of the corpus holds
   reaches its group once per batch and not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.text import SPACED, run_hashes, slices, split_words, word_hashes

WINDOW = 20
PREFIX = 6
GROUP_RUNS = 100_000
_TREE_ROWS = 40_000
_NO_ID = -(1 << 63)


def _runs(batch: pa.RecordBatch, window: int, prefix: int):
    """(document, first word, windows, name, places) of each run of neighbouring windows with one name.

    ``places`` says how often the prefix behind the name stands in the run: a run can repeat itself from two on.
    """
    words = split_words(batch.column("text"), SPACED, lower=False)
    n = len(words.starts)
    size = np.diff(words.first)
    if not (size >= window).any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    prefixes = run_hashes(word_hashes(words), prefix)
    least, width, need = prefixes, 1, window - prefix + 1
    while width < need:
        step = min(width, need - width)
        least = np.minimum(least, np.roll(least, -step))
        width += step
    doc = np.repeat(np.arange(len(size)), size)
    at = np.flatnonzero(np.arange(n) + window <= words.first[doc + 1])
    name, doc = least[at], doc[at]
    new = np.ones(len(at), bool)
    new[1:] = (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])
    new = np.flatnonzero(new)
    count = np.diff(np.append(new, len(at)))
    places = np.add.reduceat(prefixes[at] == name, new, dtype=np.int64)
    last = at[new] + count - 1
    for step in range(1, need):  # prefixes that start after the first word of the last window
        places += prefixes[last + step] == name[new]
    return doc[new], at[new] - words.first[doc[new]], count, name[new], places


def _name_runs(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                doc, start, count, name, places = _runs(batch, window, prefix)
                keys = [batch.column(c).take(pa.array(doc)) for c in ("doc", "digest")]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(start << 31 | count), pa.array(name.view(np.int64)), pa.array(places)],
                    ["doc", "digest", "run", "name", "places"],
                )

    return run


_SENT = "name long, doc long, digest long, start int, stop int, words binary"


def _send_runs(window: int):
    """The text of each run that may repeat; a copy of an earlier run of its batch is settled here (no text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            best: dict[tuple[int, bytes], tuple] = {}
            settled = []
            for batch in slices(whole, "text"):
                words = split_words(batch.column("text"), SPACED, lower=False)
                blob = words.blob.tobytes()
                docs, digests = batch.column("doc").to_pylist(), batch.column("digest").to_pylist()
                for d, runs in enumerate(batch.column("runs").to_pylist()):
                    for packed, name, common in ((r["run"], r["name"], r["common"]) for r in runs or ()):
                        start, count = packed >> 31, packed & (1 << 31) - 1
                        for s, c in ((k, 1) for k in range(start, start + count)) if common else ((start, count),):
                            a, b = words.joined(words.first[d] + s, words.first[d] + s + c + window - 1)
                            text = blob[a:b]
                            if common:
                                name = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)
                            row = (docs[d], digests[d], s, s + c + window - 1)
                            old = best.setdefault((name, text), row)
                            if row[:3] < old[:3]:
                                best[name, text], old, row = row, row, old
                            if row[:3] > old[:3]:
                                settled.append(row)
            rows = [(n, *row, t) for (n, t), row in best.items()] + [(row[0] ^ row[1], *row, None) for row in settled]
            for i in range(0, len(rows), 50_000):
                columns = zip(*rows[i : i + 50_000], strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["name", "doc", "digest", "start", "stop", "words"])

    return run


def _deep_nodes(runs: pa.Table, window: int) -> pa.RecordBatch:
    """Build the suffix tree of whole groups down to ``window`` words; return the stretches that repeat an earlier one.

    A node of the tree is named level by level: the node 2k words deep on a suffix's path is the pair of the nodes k
    deep on the paths of that suffix and of the one k words on. The earliest leaf below a deep node stays.
    """
    runs = runs.combine_chunks()
    parts = pc.split_pattern(pc.cast(runs["words"], pa.string()), " ").combine_chunks()
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    code = parts.flatten().dictionary_encode()
    code = (code.combine_chunks() if isinstance(code, pa.ChunkedArray) else code).indices.to_numpy(zero_copy_only=False).astype(np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        code = pd.factorize(code * (len(code) + 1) + np.roll(code, -step))[0].astype(np.int64)
        depth += step
    run = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    offset = np.arange(len(run)) - first[run]
    leaf = np.flatnonzero(offset + window <= lengths[run])
    run, offset, code = run[leaf], offset[leaf], code[leaf]
    doc, digest = runs["doc"].to_numpy(), runs["digest"].to_numpy()
    order = np.lexsort((digest, doc))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(np.append(0, (doc[order][1:] != doc[order][:-1]) | (digest[order][1:] != digest[order][:-1])))
    start = runs["start"].to_numpy()[run] + offset
    when = place[run] << 32 | start
    earliest = np.full(int(code.max()) + 1 if len(code) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, code, when)
    again = np.flatnonzero(when > earliest[code])
    run, start = run[again], start[again]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(new[1:], True)[: len(run)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[run[new]]), pa.array(digest[run[new]]), pa.array(start[new].astype(np.int32)), pa.array((start[last] + window).astype(np.int32))],
        ["doc", "digest", "start", "stop"],
    )


def _grow_trees(window: int):
    """Read rows sorted by group and grow the trees of as many whole groups at a time as fit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column("words")))
            yield settled.select(["doc", "digest", "start", "stop"])
            batch = batch.filter(pc.is_valid(batch.column("words")))
            if not len(batch):
                continue
            names = batch.column("name").to_numpy()
            cut = int(np.searchsorted(names, names[-1]))  # the last group may go on in the next batch
            if sum(map(len, held)) + cut >= _TREE_ROWS and (cut or held[-1].column("name")[-1].as_py() != names[0]):
                yield _deep_nodes(pa.Table.from_batches([*held, batch.slice(0, cut)]), window)
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield _deep_nodes(pa.Table.from_batches(held), window)

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words = split_words(batch.column("text"), SPACED, lower=False)
            blob = words.blob.tobytes()
            removed, kept = [], []
            for d, spans in enumerate(batch.column("spans").to_pylist()):
                a, b = int(words.first[d]), int(words.first[d + 1])
                pieces, at, gone = [], a, 0
                for start, stop in sorted((s["start"] + a, s["stop"] + a) for s in spans or ()):
                    if start > at:
                        pieces.append((at, start))
                    gone += max(0, stop - max(at, start))
                    at = max(at, stop)
                if b > at:
                    pieces.append((at, b))
                removed.append(gone)
                kept.append(b" ".join(blob[slice(*words.joined(*p))] for p in pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, prefix: int = PREFIX, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words of passages that also start earlier.

    "Earlier" is a smaller doc_id, or an earlier word of the same document; passages are judged on the input, not on
    what is left of it. Words are split at ASCII white space and compared exactly. ``kept`` joins the words that stay
    by single spaces. Null and empty texts have no words, and nothing is removed from texts shorter than ``window``.
    A missing doc_id counts as the smallest. Rows with one doc_id and the same text are one document and get equal
    results; with different texts they are ordered by a hash of the text. Other columns are not read.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("digest"), "text"
    )
    runs = texts.mapInArrow(_name_runs(window, prefix), "doc long, digest long, run long, name long, places long")
    weight = F.least("places", F.lit(2))
    names = runs.groupBy("name").agg(F.sum(weight).alias("n")).where("n > 1").select("name", (F.col("n") > group_runs).alias("common"))
    suspects = runs.join(names, "name").groupBy("doc", "digest").agg(F.collect_set(F.struct("run", "name", "common")).alias("runs"))
    sent = texts.join(suspects, ["doc", "digest"]).mapInArrow(_send_runs(window), _SENT)
    grouped = sent.repartition("name").sortWithinPartitions("name")
    repeats = grouped.mapInArrow(_grow_trees(window), "doc long, digest long, start int, stop int")
    spans = repeats.groupBy("doc", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    out = texts.join(spans, ["doc", "digest"], "left").mapInArrow(_cut_out, "doc long, n_words long, n_removed long, kept string")
    return out.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept")
