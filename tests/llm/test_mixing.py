import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from furrow.llm.mixing import mix, plan_mixture, word_count


def fill(sizes):
    """Share the total by weight; what is above three times a source goes to the others, until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
            full.add(s)


def test_targets_and_what_is_taken(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["a\n"] * rng.choice([0, 1, 5, 40, 300])), rng.choice(["big"] * 20 + ["É", "a", "b", None, ""])) for i in range(1500)]
    rows += [(2000, None, "none"), (2001, "", "none"), (3, rows[3][1], rows[3][2]), (None, "x y", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    out = plan_mixture(df, word_count("text"), documents_per_block=100).select("row.*", "size", "source_size", "target", "shards").collect()
    assert len(out) == len(rows) and all(r.size == len((r.text or "").split()) for r in out)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        assert len(r.shards) <= 3
    want = fill(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
    for s, t in want.items():
        assert abs(taken[s] - t) <= max(5, 0.01 * t), (s, taken[s], t)
    mixed = Counter(r.doc_id for r in mix(df).collect())
    assert mixed.total() > 0 and max(mixed.values()) <= 6


def test_one_long_document_leaves_no_gap(spark):
    # Source "a" gets half of its words; one of its documents holds a quarter of them and fits only if it comes early.
    rng = random.Random(4)
    sizes = [("a", rng.randrange(20, 60)) for _ in range(3000)]
    sizes += [("a", sum(n for _, n in sizes) // 3), ("b", sum(n for _, n in sizes) // 3 * 2)]
    sizes[-1:] = [("b", sizes[-1][1] // 2000)] * 2000
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, n long").repartition(4).cache()
    skipped = 0
    for seed in range(6):
        out = plan_mixture(df, F.col("n"), seed=seed, documents_per_block=100).where("row.source = 'a'").select("size", "target", "shards").collect()
        taken = sum(r.size * len(r.shards) for r in out)
        assert out[0].target - 60 < taken <= out[0].target, (seed, taken, out[0].target)
        skipped += not max(out, key=lambda r: r.size).shards
    assert skipped


def test_empty_and_wordless(spark):
    schema = "doc_id long, text string, source string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    out = plan_mixture(spark.createDataFrame([(1, None, None)], schema), F.lit(0).cast("long")).collect()
    assert [(r.target, r.shards) for r in out] == [(0.0, [])]


def test_rounds_do_not_grow_with_the_source(spark, monkeypatch):
    """Long documents leave a gap that only a few very short ones fit."""

    def rounds_for(n):
        rng, made = random.Random(1), []
        real = spark.createDataFrame

        def counted(data, schema, *more):
            made.append(schema == "origin string, left double, passed int")
            return real(data, schema, *more)

        sizes = [("a", 1 if rng.random() < 0.02 else rng.randrange(9_000, 11_000)) for _ in range(n)] + [("b", 5_000)] * n
        df = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(sizes)], "doc_id long, source string, n long").repartition(4)
        monkeypatch.setattr(type(spark), "createDataFrame", lambda self, *a: counted(*a))
        out = plan_mixture(df, F.col("n"), documents_per_block=100).groupBy("row.source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target")).collect()
        monkeypatch.undo()
        assert all(abs(r.taken - r.target) < 0.01 * r.target for r in out)
        return sum(made)

    rounds = [rounds_for(n) for n in (3_000, 12_000)]
    assert 1 <= min(rounds) and rounds[1] <= rounds[0] + 1 and max(rounds) <= 6, rounds
