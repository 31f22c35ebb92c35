import random

from furrow.llm.spelling import count_words, group_spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_matches_all_pairs_in_one_cell_and_in_many(spark):
    rng = random.Random(3)
    counts = {"été" * 2: 4, "ÉtéétÉ": 9, "a" * 5000: 3, "a" * 5001: 7, "aaaaaaa": 3, "aaaaaaaa": 3, "aaaaaaaaa": 30, "thère": 3, "there": 90, "thêre": 6}
    for _ in range(900):
        syllables = rng.choices(["an", "na", "é", "è", "to", "ot", "s", "er"], k=rng.randint(3, 6))
        w = "".join(syllables)
        if len(w) >= 5:
            counts[w] = rng.choice([3, 4, 5, 8, 8, 20, 60])
    words = spark.createDataFrame([(1, w, n) for w, n in counts.items()], "near int, word string, n long").repartition(3)
    want = expected(counts)
    assert sorted(map(tuple, group_spellings(words).collect()), key=lambda r: r[0]) == want
    assert sorted(map(tuple, group_spellings(words, cell=40, max_sample=300).collect()), key=lambda r: r[0]) == want
    assert any(r[2] not in (r[0], r[1]) for r in want)


def test_counts_whole_texts(spark):
    rows = [(1, "Hello, HELLO hello2hello ÀÉÎÕÜ àéîõü"), (2, None), (3, ""), (4, "x" * 3_000_000 + " hello"), (4, "four ÀÉÎÕÜ ÀÉÎÕÜ")]
    docs = spark.createDataFrame(rows, "n int, text string")
    assert sorted(map(tuple, count_words(docs).collect())) == [("hello", 5), ("ÀÉÎÕÜ", 3)]
    assert group_spellings(count_words(docs.where("n = 2"))).collect() == []
