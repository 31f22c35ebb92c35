import random
import re

from furrow.llm.substrings import remove_repeated_passages


def brute(rows, window):
    seen, out = set(), []
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - window + 1):
            w = tuple(words[s : s + window])
            if w in seen:
                gone |= set(range(s, s + window))
            seen.add(w)
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def check(spark, rows, **options):
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, doc string").repartition(3)
    got = sorted(map(tuple, remove_repeated_passages(df, **options).collect()))
    assert got == brute(rows, options.get("window", 20))


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "É", "d\x00e", "ff", " ", "日本"] + [f"w{i}" for i in range(40)]
    base = [rng.choice(vocabulary) for _ in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 150)]
    for i in range(4, 60):
        words = []
        while len(words) < rng.choice([3, 20, 60, 300]):
            at = rng.randrange(380)
            words += base[at : at + rng.randrange(5, 60)] if rng.random() < 0.5 else rng.choices(vocabulary, k=9)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    return rows + [(i + 100, t) for i, t in rows[10:20]]


def test_matches_brute_force(spark):
    check(spark, corpus(1))


def test_common_prefixes_are_lengthened(spark):
    check(spark, corpus(2), window=8, prefix=3, group_runs=2)


def test_short_periods_in_one_document(spark):
    for times in range(21, 35):  # one document each, so that nothing else makes its windows repeat
        check(spark, [(1, "word " * times)])
    line = "the same short line comes again and "
    check(spark, [(1, line * 4), (2, "before it " + "this one has eight words and comes thrice " * 3 + "after"), (3, " ".join(f"w{i}" for i in range(40)))])


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0
    text = " ".join(f"w{i}" for i in range(25))
    rows = spark.createDataFrame([(5, text), (5, text), (6, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(rows).collect()) == [(-1, 0), (5, 0), (5, 0), (6, 25)]
