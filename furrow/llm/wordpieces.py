"""Token counts by greedy longest match over a piece vocabulary, in time linear in the text.

The vocabulary is a trie. When a word cannot go on from a node, the pieces that longest match would have cut off by
then are known from the node alone, so each node stores their number and the node to go on from. A word is read once,
byte by byte, and no piece is ever built. All words of a batch take each step together.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.text import SPACED, slices, split_words, word_hashes


def read_ranks(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file: base64 and a number on each line. Default: byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


@dataclass
class PieceCounter:
    """Edges as sorted keys (node * 256 + byte) with their targets; node 0 is the root."""

    keys: np.ndarray
    targets: np.ndarray
    back: np.ndarray  # node to go on from when a node has no edge
    popped: np.ndarray  # pieces that are complete by then

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> PieceCounter:
        """``pieces`` must hold every single byte that can occur; missing ones are added."""
        pieces = {bytes([b]) for b in range(256)} | {p for p in pieces if p}
        edges: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for b in piece:
                if b not in edges[node]:
                    edges[node][b] = len(edges)
                    edges.append({})
                node = edges[node][b]
            whole.add(node)
        back, popped = [0] * len(edges), [0] * len(edges)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for b, child in edges[node].items():
                queue.append(child)
                if child in whole:
                    popped[child] = 1
                    continue
                # The longest piece on the way to ``child`` ended earlier: cut it off and bring the rest along.
                at, count = back[node], popped[node]
                while b not in edges[at]:
                    count += popped[at]
                    at = back[at]
                back[child], popped[child] = edges[at][b], count
        flat = sorted((node * 256 + b, child) for node, own in enumerate(edges) for b, child in own.items())
        return cls(np.array([k for k, _ in flat]), np.array([t for _, t in flat]), np.array(back), np.array(popped))

    def count(self, blob: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, read as a space followed by the word."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that the words still read come first
        starts, lengths = starts[order], (ends - starts)[order]
        node, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        live = len(starts)
        for step in range(-1, int(lengths[0]) if len(lengths) else -1):
            live = int(np.searchsorted(-lengths[:live], -step, "left")) if step >= 0 else live
            byte = blob[starts[:live] + step] if step >= 0 else np.full(live, 0x20)
            todo = np.arange(live)
            while len(todo):
                key = node[todo] * 256 + byte[todo]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                node[todo[found]] = self.targets[at[found]]
                todo = todo[~found]
                count[todo] += self.popped[node[todo]]
                node[todo] = self.back[node[todo]]
        while node.any():
            count += self.popped[node]
            node = self.back[node]
        out = np.empty_like(count)
        out[order] = count
        return out


def count_pieces(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens): pieces of each whole text by greedy longest match from left to right.

    Words are split at ASCII white space, and each is matched with one space before it, as byte-level vocabularies
    mark where words begin. Bytes outside the vocabulary count one each. Null and empty texts have no tokens. The
    vocabulary is sent to every executor; it does not grow with the documents.
    """
    sent = documents.sparkSession.sparkContext.broadcast(PieceCounter.build(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sent.value
        for whole in batches:
            for batch in slices(whole, "text"):
                words = split_words(batch.column("text"), SPACED, lower=False)
                same, distinct = pd.factorize(word_hashes(words))
                one = np.empty(len(distinct), np.int64)
                one[same] = np.arange(len(same))
                sums = np.append(0, np.cumsum(counter.count(words.blob, words.starts[one], words.ends[one])[same]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first]))], ["doc_id", "n_words", "n_tokens"]
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
