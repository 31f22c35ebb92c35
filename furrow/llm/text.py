"""Words of many texts at once, found with numpy in Arrow's text buffers.

A text is UTF-8, and every separator is an ASCII byte, so words can be cut and hashed on bytes without decoding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to a word. SPACED: all but the space and \t \n \v \f \r. PLAIN: digits, a-z, non-ASCII.
SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
PLAIN = np.zeros(256, bool)
PLAIN[0x30:0x3A] = PLAIN[0x61:0x7B] = PLAIN[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


@dataclass
class Words:
    """Words of a batch of texts, each followed by one space in ``blob``.

    Word w is ``blob[starts[w]:ends[w]]``; text d has the words ``first[d]`` to ``first[d + 1]``. ``origin`` is the byte
    at which a word starts in its text.
    """

    blob: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    origin: np.ndarray

    def joined(self, a: int, b: int) -> tuple[int, int]:
        """Where in ``blob`` the words a to b (exclusive) stand, joined by single spaces."""
        return (int(self.starts[a]), int(self.ends[b - 1])) if b > a else (0, 0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each text; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, kind: np.ndarray, lower: bool) -> Words:
    """Maximal runs of ``kind`` bytes in each text, A-Z lower-cased first if asked."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = kind[data]
    begins, full = inside.copy(), offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[1:] &= ~inside[:-1]
    begins[full] = inside[full]
    starts = np.flatnonzero(begins)
    word = np.cumsum(begins, dtype=np.int32)[inside] - 1
    blob = np.full(len(word) + len(starts), 0x20, np.uint8)
    blob[np.arange(len(word)) + word] = data[inside]
    lengths = np.bincount(word, minlength=len(starts))
    ends = np.cumsum(lengths + 1) - 1
    first = np.searchsorted(starts, offsets)
    return Words(blob, ends - lengths, ends, first, starts - np.repeat(offsets[:-1], np.diff(first)))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: equal words have equal hashes in every batch and task."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):  # a stretch of about a megabyte at a time keeps the 8-byte sums small
        j = max(i + 1, int(np.searchsorted(words.ends, words.starts[i] + _CHUNK)))
        lo, hi = int(words.starts[i]), int(words.ends[j - 1])
        n = _CHUNK + 1 if hi - lo < _CHUNK + 1 else 1 << (hi - lo + 1).bit_length()
        power, inverse = _powers(n)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((words.blob[lo:hi].astype(np.uint64) + np.uint64(1)) * power[: hi - lo], out=sums[1:])
        a, b = words.starts[i:j] - lo, words.ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each word on (the last n - 1 places wrap and mean nothing)."""
    out = np.zeros_like(hashes)
    for k in range(n):
        out = out * np.uint64(_BASE) + np.roll(hashes, -k)
    return mix(out)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A column, or the field of a struct column as in ``row.text``."""
    name, _, field = column.partition(".")
    return pc.struct_field(batch.column(name), field) if field else batch.column(name)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Parts of a batch with about ``most_bytes`` of text each, so that work arrays stay small beside long texts."""
    _, offsets = text_bytes(texts_of(batch, column))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
