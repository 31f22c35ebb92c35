"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``2 r`` bits share a third one within ``r`` bits of both. So every fingerprint stands for all
its variants with up to ``r`` flipped bits, variants meet in a shuffle, and fingerprints that share one are linked.

A fingerprint has 2,081 variants for r = 2. They are not sent one by one: a variant's group is a few parity bits of
it, so flipping two bits can only lead to a known handful of groups. The fingerprint goes once to each of these, and
the group's task writes out the variants that belong to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import smallest_reachable
from furrow.llm.text import SPACED, slices, split_words

SHINGLE = 4
MAX_BITS = 4
_GROUP_VARIANTS = 1 << 23
_PIECES = 1 << 17


def _fingerprints(shingle: int, seed: int = 42):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                words = split_words(batch.column("text"), SPACED, lower=True)
                blob, size = words.blob.tobytes(), np.diff(words.first)
                count = np.where(size, np.maximum(size - shingle + 1, 1), 0)
                end = np.cumsum(count)
                out, digest = np.zeros((len(size), 64), np.int64), xxhash.xxh64_intdigest
                for i in range(0, int(count.sum()), _PIECES):  # bits are added up part by part, so a long text needs little memory
                    piece = np.arange(i, min(i + _PIECES, int(end[-1])))
                    doc = np.searchsorted(end, piece, "right")
                    at = words.first[doc] + piece - (end - count)[doc]
                    last = np.minimum(at + shingle, words.first[doc + 1]) - 1
                    spans = zip(words.starts[at].tolist(), words.ends[last].tolist(), strict=True)
                    hashes = np.array([digest(blob[a:b], seed) for a, b in spans], np.uint64)
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
                    out[doc[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
                prints = np.packbits(2 * out > count[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints)], ["doc_id", "text_hash", "print"])

    return run


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, print): the SimHash of each text's ``shingle``-word pieces as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer words is one piece; without words
    (null, empty) its fingerprint is 0.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(_fingerprints(shingle), "doc_id long, text_hash long, print long")


def _flips(radius: int, width: int) -> dict[int, np.ndarray]:
    """All sets of up to ``radius`` flipped bits, by the change that they make to the group number."""
    by: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(64), n):
            change = 0
            for b in bits:
                change ^= 1 << b % width
            by.setdefault(change, []).append(sum(1 << b for b in bits))
    return {change: np.array(masks, np.uint64) for change, masks in by.items()}


def _parities(prints: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(len(prints), np.uint64)
    for k in range(0, 64, width):
        out ^= prints >> np.uint64(k)
    return out & np.uint64((1 << width) - 1)


def _meet(radius: int, width: int):
    flips = _flips(radius, width)

    def run(group: pa.Table) -> pa.Table:
        """Links between the fingerprints of one group: a spanning star or chain, never all pairs."""
        order = np.argsort(group["node"].to_numpy())
        prints = group["print"].to_numpy()[order].view(np.uint64)
        nodes = group["node"].to_numpy()[order]
        change = _parities(prints, width) ^ np.uint64(group["bucket"][0].as_py())
        parts = [(np.flatnonzero(change == np.uint64(c)), masks) for c, masks in flips.items()]
        variants = np.concatenate([(prints[i][:, None] ^ masks).ravel() for i, masks in parts])
        variants.sort()
        shared = np.unique(variants[1:][variants[1:] == variants[:-1]])
        del variants
        found, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, masks in parts if len(shared) else []:
            own = (prints[i][:, None] ^ masks).ravel()
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            hit = np.flatnonzero(shared[at] == own)
            found.append(at[hit])
            owner.append(i[hit // len(masks)])
        found, owner = np.concatenate(found), np.concatenate(owner)
        least = np.full(len(shared), len(prints))
        np.minimum.at(least, found, owner)
        pairs = np.unique(least[found] * len(prints) + owner)
        a, b = pairs // max(len(prints), 1), pairs % max(len(prints), 1)
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= 2 * radius)
        a, b = a[near], b[near]
        label = np.arange(len(prints))
        while True:  # one link per fingerprint is enough: to the smallest one that it reaches here
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            new = new[new]
            if (new == label).all():
                break
            label = new
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    return run


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_bits`` (even) bits, directly or through others.

    ``nodes`` has one row (node long, print long) for each fingerprint.
    """
    radius = max_bits // 2
    variants = len(sum((m.tolist() for m in _flips(radius, 64).values()), []))
    width = max(1, (nodes.count() * variants // _GROUP_VARIANTS).bit_length())
    bucket = F.col("print")
    for k in range(width, 64, width):
        bucket = bucket.bitwiseXOR(F.shiftrightunsigned("print", k))
    reach = F.explode(F.array(*[F.lit(c).cast("long") for c in _flips(radius, width)]))
    sent = nodes.select("node", "print", bucket.bitwiseAND((1 << width) - 1).alias("own"), reach.alias("change"))
    sent = sent.select("node", "print", F.col("own").bitwiseXOR(F.col("change")).alias("bucket"))
    return sent.groupBy("bucket").applyInArrow(_meet(radius, width), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id, text_hash, part): a document's fingerprint and the smallest doc_id that links lead to.

    Documents link if their fingerprints differ in at most ``max_bits`` bits (an even number); texts without words have
    fingerprint 0 and link like any other. Equal fingerprints are compared once, whatever their number. Each input row
    gives one row; rows that share a doc_id are one document, which links all its texts. A row without doc_id gets a component like the others but never names one; a component of such rows
    alone is null. ``part`` is never null and differs between any two components.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    # Fingerprints held only by rows without a doc_id still link others, under a negative number of their own.
    nameless = -F.abs(F.xxhash64("print").bitwiseAND((1 << 62) - 1)) - (1 << 62)
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node")).withColumn("named", F.col("node").isNotNull())
    nodes = nodes.select("print", "named", F.coalesce("node", nameless).alias("node"))
    links = link_fingerprints(nodes.select("node", "print"), max_bits)
    parts = smallest_reachable(links)
    found = nodes.join(parts, "node", "left").select("print", "named", "node", F.coalesce("component", "node").alias("part"))
    names = found.where("named").groupBy("part").agg(F.min("node").alias("component_id"))
    return prints.join(found.join(names, "part", "left").select("print", "component_id", "part"), "print").select("doc_id", "print", "component_id", "text_hash", "part")
