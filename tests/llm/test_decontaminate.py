import random
import re

import pytest

from furrow.llm.decontaminate import find_benchmark_passages


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, t in items:
        own = words_of(t)
        n = min(window, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("limit", [1 << 20, 400])
def test_matches_brute_force(spark, limit):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "日本", "7"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 9, 30])))) for i in range(20)]
    items += [(20, ""), (21, None), (22, " ?!"), (None, "w1 w2 w3"), (3, "w4 w5 w6"), (23, items[0][1])]
    rows = [(0, None), (1, ""), (2, "--"), (3, items[3][1]), (3, items[3][1])]
    for i in range(4, 60):
        words = rng.choices(vocabulary, k=rng.choice([1, 10, 80]))
        own = words_of(rng.choice(items)[1])
        at = rng.randrange(max(1, len(own)))
        words[5:5] = own[at : at + rng.randrange(12)]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in words)))
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, items string").repartition(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = find_benchmark_passages(docs, bench, window=6, max_automaton_bytes=limit).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in out) == sorted((i, *brute(t, items, 6)) for i, t in rows)
    for r in out:
        assert sum(len(words_of(r.text.encode()[p.start : p.stop].decode())) for p in r.passages) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, none).collect()] == [0]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
