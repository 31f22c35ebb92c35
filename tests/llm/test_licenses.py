import random
import re

from furrow.llm.licenses import BASE_PHRASES, GATES, rules, scan_licenses


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        places += at
        labels |= {label} if at else set()
    line = f" {' '.join(words)} " if words else " "
    spans = {(m.start() + 1, m.end(), p, label) for label, _, e, p in rules() for m in re.finditer(f" (?:{e})(?= )", line)}
    kept = {s for s in spans if not any(o[0] <= s[0] and o[1] >= s[1] and o[2] > s[2] for o in spans)}
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | {s[3] for s in kept})))


def test_matches_brute_force(spark):
    rng = random.Random(11)
    notices = [
        "All rights reserved.", "CC-BY 4.0", "cc by cc by", "CC BY-NC-SA 3.0", "GNU General Public License, version 2", "under the Apache License, Version 2.0 (the",
        "GNU Lesser General Public License 2.1 or any later version", "The MIT License", "all rights", "general public license v3 only", "Copyright (c) 2019",
        "Creative Commons Attribution-ShareAlike 4.0", "3-clause BSD license", "cc", "by", "É", "Mozilla Public Licence 1.1", "scc by", "released into the public domain",
    ]
    rows = [(0, None), (1, ""), (2, " .-"), (3, "cc by " * 40), (4, "All Rights Reserved\n" * 30)]
    for i in range(5, 120):
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(rng.choice(notices + ["word", "and", "the", "7"]) for _ in range(rng.choice([1, 4, 30])))))
    df = spark.createDataFrame([(t, i, 0) for i, t in [*rows, rows[3]]], "text string, doc_id long, words int")
    out = {r.doc_id: r for r in scan_licenses(df).collect()}
    for i, t in rows:
        r = out[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == brute(t), t
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_rules_and_empty_table(spark):
    assert len(rules()) > 200 and all(re.compile(e) for _, _, e, _ in rules())
    assert all(any(g in e.replace("(?:", "") for g in GATES) for _, _, e, _ in rules())
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
