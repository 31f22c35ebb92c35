"""Names in remarks, all made up for these tests."""

import random
import re

from furrow.operators.free_text import mask_names

NAMES = {"Ana Ruiz": "P1", "ANA  RUIZ ": "P2", "Ana Ruiz Paz": "P3", "Sol": "P4", "Agro $ur S.A.S.": "P5", "José Íñigo": "P6", "Ruiz (hijo)": "P7", " ": " ", "Paz": "P8"}
LETTER = r"[^\W_]"


def brute(text):
    """Left to right, the longest name at each place."""
    out, n, i = "", 0, 0
    while i < len(text):
        best = None
        for name, new in sorted(NAMES.items(), key=lambda x: x[1]):
            words = name.split()
            if not words or (i and re.match(LETTER, text[i - 1])):
                continue
            m = re.compile(r"\s+".join(map(re.escape, words)), re.I if len(words) > 1 else 0).match(text, i)
            if m and not re.match(LETTER, text[m.end() :]) and (best is None or m.end() > best[0]):
                best = m.end(), new
        if best:
            out, n, i = out + best[1], n + 1, best[0]
        else:
            out, i = out + text[i], i + 1
    return out, n


def test_matches_brute_force(spark):
    rng = random.Random(1)
    parts = ["Ana Ruiz", "ana\truiz", "ANA RUIZ PAZ", "Ana", "Sol", "sol", "Soledad", "Agro $ur S.A.S.", "agro  $UR s.a.s", "JOSÉ íñigo", "Jose Iñigo", "ruiz (hijo)", "Paz", "9", "$1 \\ [x]"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "", "; ", "\n", "-", "_"]) for _ in range(rng.randint(1, 8))) for _ in range(300)]
    texts += ["", "Ana Ruiz " * 20_000]
    names = spark.createDataFrame(list(NAMES.items()), "original string, pseudonym string")
    df = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)] + [(None, -1, "y")], "note string, id int, words string")
    got = {r.id: (r.note, r.n_names) for r in mask_names(df, "note", names).collect()}
    assert got.pop(-1) == (None, 0)
    assert got == {i: brute(t) for i, t in enumerate(texts)}
    assert mask_names(df, "note", names.limit(0)).where("n_names = 0").count() == len(texts) + 1


def test_repeated_texts_are_dropped_before_they_are_split(spark):
    names = spark.createDataFrame(list(NAMES.items()), "original string, pseudonym string")
    texts = ["Ana Ruiz, Sol", "Ana Ruiz, Sol", "Ana Ruiz; ana ruiz", "", None, None, "Sol"]
    df = mask_names(spark.createDataFrame([(t,) for t in texts], "note string"), "note", names)
    got = sorted(((r.note, r.n_names) for r in df.collect()), key=str)
    assert got == sorted([brute(t) if t is not None else (None, 0) for t in texts], key=str)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[text#", plan) and not re.search(r"Aggregate \[text_hash#\d+L?, run#", plan)
