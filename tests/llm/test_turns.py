import hashlib
import itertools
import random

from furrow.llm.turns import Edits, repair_conversations, summarize_repairs

BLANKS = " \t\n\v\f\r"


def well_formed(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def brute(rows):
    """All edits with at most one insertion before each turn and one at the end: (cost, audit, repaired lines)."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    found = []
    for inserts in itertools.product(("", "u", "a"), repeat=len(rows) + 1):
        for edits in itertools.product(("K", "user", "assistant", "D"), repeat=len(rows)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
                continue
            cost, audit, lines = 0, "", []
            for i in range(len(rows) + 1):
                if inserts[i]:
                    cost, audit = cost + 3, audit + "I"
                    lines.append({"u": "user:", "a": "assistant:"}[inserts[i]])
                if i < len(rows):
                    e = edits[i]
                    audit += e if e in "KD" else "R"
                    cost += {"K": 0, "D": 4}.get(e, 3) + 3 * (e != "D" and faults[i] == "truncated")
                    if e != "D":
                        lines.append((rows[i][1] if e == "K" else e) + ":" + rows[i][2])
            if well_formed("".join(line[:1] for line in lines)):
                found.append((cost, audit, "\n".join(lines)))
    cost, audit, text = min(found)
    return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_matches_all_possible_edits(spark):
    # Made-up chat turns: short texts with and without an end, blank ones and repeats.
    rng = random.Random(4)
    talks = {}
    for c in range(150):
        n = rng.randint(1, 4)
        talks[c] = [(t, rng.choice(["system", "user", "assistant", "assistant", "tool"]), rng.choice(["Hi.", "Why?", "well", " \n", "No. ", "Ok! \t", "So.", "Yes."])) for t in range(n)]
    rows = [(c, t, r, x, 7) for c, talk in talks.items() for t, r, x in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(5)
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for r in summarize_repairs(repair_conversations(df)).collect()}
    assert got == {c: brute(talk) for c, talk in talks.items()}


def test_long_conversation_and_odd_rows(spark):
    # Made-up chat turns.
    long = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)] + [(1, 5000 + t, "user", "Same.") for t in range(2000)]
    odd = [(2, None, None, "Who?"), (2, None, "user", None), (2, 7, "user", "x" * 5_000_000 + "."), (2, 4, "user", "Four."), (2, 7, "assistant", "Seven.")]
    df = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    one, two = summarize_repairs(repair_conversations(df)).orderBy("conv_id").collect()
    assert one.audit == "K" * 3001 + "D" * 1999 + "I" and one.cost == 7999 and one.duplicate == 1999 and one.gaps == 2000 and one.illegal == 1999
    assert (two.audit, two.cost, two.gaps, two.blank, two.illegal) == ("DDKKKI", 11, 2, 1, 2)
    assert repair_conversations(df.where("conv_id = 3")).count() == 0


def test_first_difference_survives_equal_hashes():
    edits = Edits()
    ends = []
    for word in ("KKDKK", "KKDDK", "KKIKKK", "DK"):
        node = 0
        for c in word:
            node = edits.add(node, c)
        ends.append((word, node))
    edits.hash = [0] * len(edits.hash)
    for (a, x), (b, y) in itertools.permutations(ends, 2):
        assert edits.before(x, y) == (a < b)
