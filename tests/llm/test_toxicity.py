import random

import numpy as np
import pyarrow as pa

from furrow.llm.rudeness import PATTERNS, find_patterns
from furrow.llm.text import PLAIN, split_words, word_hashes
from furrow.llm.toxicity import fit_toxicity, label_model


def test_label_model_finds_the_good_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.stack([rng.random(4000) < np.where(truth, hit, miss) for hit, miss in [(0.8, 0.02), (0.7, 0.05), (0.75, 0.03), (0.2, 0.2)]], 1)
    votes = np.concatenate([votes, votes[:, 3:]], 1).astype(float)  # a voter that only repeats another
    p = label_model(votes, votes[:, :4].mean(1))
    assert ((p > 0.5) == truth).mean() > 0.95


def test_held_out_documents(spark):
    # The rude words are made up for this test.
    rng = random.Random(2)
    rude = ["zorgen", "zorgel", "blarp", "blarpy", "idiot", "scum"]
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([10, 60, 400]))]
        toxic = i % 6 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude).upper())
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame([*rows, (600, "", None), (601, None, None), (None, "w1", None)], "doc_id long, text string, toxic int")
    labels = df.select("doc_id", "toxic")
    model = fit_toxicity(df.select("doc_id", "text", "toxic"), labels.where("doc_id < 400"))
    score = {r.doc_id: r.score for r in model.score(df).collect()}
    assert sum((score[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 400) >= 198
    assert max(score[600], score[601], score[None]) < 0.5


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "you idiot"), (1, "you idiot")], "doc_id long, text string")
    model = fit_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [0 <= r.score < 0.01 for r in model.score(df).collect()] == [True, True]
    assert model.score(df.limit(0)).count() == 0


def test_patterns():
    # The rude texts are made up for this test; each shows one pattern that no single word gives away.
    texts = ["Go to  HELL now", "you i d i o t, s.c.u.m", "what an 1d10t", "such sh*t and i***t", "why?!!", None, "", "go to", "hell", "i d", "i o t", "a!!", "!", "route 4a, b2b, 5* hotel, $40, ver***", "idiot", "é" * 9]
    column = pa.array(texts)
    words = split_words(column, PLAIN, lower=True)
    found = find_patterns(column, words, word_hashes(words))
    assert dict(zip(PATTERNS, (f.tolist() for f in found), strict=True)) == {"phrases": [0], "spaced spellings": [1], "masked spellings": [2, 3], "repeated marks": [4]}
    for few in ([], [None], ["!"], ["a"]):
        words = split_words(pa.array(few, pa.string()), PLAIN, lower=True)
        assert not np.concatenate(find_patterns(pa.array(few, pa.string()), words, word_hashes(words))).size
