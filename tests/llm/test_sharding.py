import random
from collections import Counter

import pytest

from furrow.llm.draws import deal, even, hypergeometric
from furrow.llm.sharding import MAX_BLOCKS, block_count, shuffle_into_shards


def test_hypergeometric_law():
    rng = random.Random(1)
    drawn = Counter(hypergeometric(rng, 5, 7, 4) for _ in range(20_000))
    want = {0: 35, 1: 175, 2: 210, 3: 70, 4: 5}  # of 495
    assert all(abs(drawn[k] / 20_000 - n / 495) < 0.015 for k, n in want.items())
    assert abs(hypergeometric(rng, 10**10, 2 * 10**10, 3 * 10**9) - 10**9) < 10**6


def test_deal_keeps_both_sums():
    counts, room = [0, 7, 30, 100, 1], even(138, 7)
    matrix = deal(random.Random(2), counts, room)
    assert [sum(r) for r in matrix] == counts and [sum(c) for c in zip(*matrix, strict=True)] == room


@pytest.mark.parametrize("block", [20_000, 40])
def test_shards_are_exact_and_slots_have_no_gaps(spark, block):
    rows = [(i, None if i % 9 == 0 else f"t{i % 50}", i) for i in range(500)] + [(7, "same", 7)] * 60 + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    out = shuffle_into_shards(df, 7, rows_per_block=block)
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sorted(map(str, got)) == sorted(map(str, shuffle_into_shards(df.repartition(2), 7, rows_per_block=block).collect()))


def test_every_place_is_equally_likely(spark):
    df = spark.range(8)
    seen = Counter((r.id, r.shard) for seed in range(60) for r in shuffle_into_shards(df, 2, seed * 10, rows_per_block=3).collect())
    assert all(12 <= seen[i, 0] <= 48 for i in range(8))


def test_empty(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long"), 3).count() == 0


def test_blocks_are_bounded():
    assert [block_count(n) for n in (0, 19_999, 20_000, 10**6)] == [1, 1, 2, 51]
    assert all(block_count(10**k) <= MAX_BLOCKS + 1 for k in range(6, 14))
