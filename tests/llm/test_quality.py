import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from furrow.llm.quality import _WIDTH, FACTORS, _features, _odds, fit_quality


def made_up(rng, good):
    """Invented words; bad texts are shouted, cut by marks or repeat themselves."""
    words = ["".join(rng.choices("aeiounrstl", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 60))]
    if good:
        return " ".join(words) + "."
    return rng.choice([lambda: "!! ".join(words).upper(), lambda: "$$$ ".join(words), lambda: " ".join([words[0]] * 50)])()


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    batch = pa.record_batch({"text": ["one two two three", None, "", "ONE!! é"], "m0": [1.0, None, 5.0, float("inf")]})
    docs, at, values = _features(batch, 1)
    weights, factors = rng.normal(size=_WIDTH), rng.normal(size=(_WIDTH, FACTORS))
    odds, _ = _odds(docs, at, values, 4, 0.5, weights, factors)
    for d in range(4):
        a, v = at[docs == d], values[docs == d]
        pairs = sum(factors[a[i]] @ factors[a[j]] * v[i] * v[j] for i in range(len(a)) for j in range(i))
        assert np.isclose(odds[d], 0.5 + weights[a] @ v + pairs)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 3 > 0), i % 3 > 0, 1.0) for i in range(900)]
    rows += [(900, None, None, None), (901, "", None, None), (902, "lorem ipsum dolor sit amet. " * 200_000, None, 3.0), (899, rows[-1][1], None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean, size double").repartition(4)
    labels = docs.where("doc_id < 600").select("doc_id", F.col("score").cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int"))
    model = fit_quality(docs, labels, metadata=["size"])
    got = model.score(docs).collect()
    assert len(got) == 904 and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got if 600 <= r.doc_id < 900]
    assert sum(held) / len(held) > 0.97
    assert len({r.score for r in got if r.doc_id == 899}) == 1


def test_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    ones = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(r.score > 0.999 for r in fit_quality(docs, ones).score(docs).collect())
    assert all(r.score < 0.001 for r in fit_quality(docs, ones.limit(0)).score(docs).collect())
    assert fit_quality(docs, ones).score(docs.limit(0)).count() == 0
