import os
import random
import re

import pytest

from furrow.llm.wordpieces import count_pieces, read_ranks


def greedy(text, pieces):
    n = 0
    for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()):
        word, longest = b" " + word, max(map(len, pieces))
        while word:
            size = next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in pieces or k == 1)
            word, n = word[size:], n + 1
    return n


def check(spark, rows, pieces):
    df = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, n_tokens int")
    got = sorted((r.doc_id, r.n_tokens) for r in count_pieces(df, pieces).collect())
    assert got == sorted((i, greedy(t, set(pieces))) for i, t in rows)


def test_matches_greedy_cutting(spark):
    rng = random.Random(8)
    pieces = {bytes(rng.choices(b" abc", k=1) + rng.choices(b"abc", k=rng.randrange(6))) for _ in range(80)}
    rows = [(i, "".join(rng.choices("abc \n", k=rng.choice([1, 20, 300])))) for i in range(40)]
    check(spark, [*rows, (1, rows[1][1]), (50, None), (51, ""), (52, "é" * 500)], pieces)
    assert count_pieces(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_public_vocabulary(spark):
    check(spark, [(1, "The quick brown fox, naïve café 日本語 antidisestablishmentarianism"), (2, "x" * 40)], read_ranks())
