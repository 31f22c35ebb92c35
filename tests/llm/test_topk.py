import math
import random

import numpy as np

from furrow.llm import topk
from furrow.llm.topk import search, served

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, queries, k):
    ok = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted({i for i, _ in queries} & set(ok)):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v, strict=True)), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
        scores = [(s, i) for s, i in scores if abs(s) < 1 << 63]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    rows = []
    for i in range(700):
        length = rng.choice([0.1, 1, 1, 8, 50])
        centre = [rng.choice([-1, 1]) * (8 if d == i % 3 else 0.2) for d in range(6)]
        rows.append((i, [round((c + rng.gauss(0, 0.3)) * length / 8 * 64) / 64 for c in centre]))
    rows += [(1000 + i, rows[20][1]) for i in range(30)]  # ties
    rows += [(1100, None), (1101, [1.0, None] * 3), (1102, [math.nan] * 6), (1103, [math.inf] * 6), (1104, [0.0] * 6), (1105, [1.0, 2.0]), (1106, []), (None, [1.0] * 6), (20, rows[20][1])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(4)
    queries = [r for r in rows if r[0] is not None and r[0] % 7 == 0 or r[0] in (20, 1104, 1105, 1106)]
    monkeypatch.setattr(topk, "BUCKET", 64)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    got = search(df, df.where("vec_id % 7 = 0 or vec_id in (20, 1104, 1105, 1106)"), k=10)
    assert sorted(map(tuple, got.collect())) == brute(rows, queries, 10)


def test_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, empty).count() == 0
    two = spark.createDataFrame([(1, [1.0], 0), (2, [-3.0], 0)], SCHEMA)
    assert [tuple(r) for r in search(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2, -3 * 1024 * 1024)]


def test_very_long_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [3_000_000.0, 0.0]), (3, [5.0, 1.0]), (4, [3e37, 0.0]), (5, [-3e37, 2.0]), (6, [0.0, 4e12]), (7, [0.0, 0.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = sorted(map(tuple, search(df, df).collect()))
    assert got == brute(rows, rows, 10)
    assert (1, 1, 2, 3_000_000 * 1024 * 1024) in got


def test_buckets_go_only_where_they_can_serve():
    needs, keys = np.array([0.0, 10.0, 20.0]), np.array([7, 8, 9])
    assert [served(x, needs, keys) for x in (5.0, 10.0, 30.0)] == [[7], [7, 8], [7, 8, 9]]


def test_few_long_vectors_among_short_ones(spark, monkeypatch):
    rng = random.Random(8)
    monkeypatch.setattr(topk, "BUCKET", 50)
    rows = [(i, [rng.gauss(0, 1) * (100 if i < 50 else 1) for _ in range(4)]) for i in range(1000)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    out = search(df, df.where("vec_id % 10 = 0"), k=3)
    assert sorted(map(tuple, out.collect())) == brute([(i, [float(np.float32(x)) for x in v]) for i, v in rows], [r for r in rows if r[0] % 10 == 0], 3)
