import random
import re

import xxhash

from furrow.llm.simhash import link_fingerprints, near_duplicates


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pieces = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """prints: {id: fingerprint}."""
    part = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    part[a] = part[b] = min(part[a], part[b])
    return part


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None), (3, ""), (9, " \n"), (4, "One two"), (5, "one  TWO"), (6, "É Á é"), (7, "a b c d"), (8, "a b c d e")]
    base = [f"w{i}" for i in range(300)]
    for i in range(10, 40):
        words = list(base) if i % 2 else rng.choices(base, k=rng.choice([3, 30, 200]))
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "X"
        rows.append((i, "\n".join(words)))
    rows += [(40, rows[12][1])]
    df = spark.createDataFrame([(t, i, 1) for i, t in rows + rows[-1:]], "text string, doc_id long, print int").repartition(3)
    prints = {i: fingerprint(t) for i, t in rows}
    part = components(prints, 4)
    want = sorted((i, signed(prints[i]), part[i]) for i in [*prints, 40])
    assert sorted(tuple(r)[:3] for r in near_duplicates(df).collect()) == want
    assert len(set(part.values())) < len(part) - 5


def test_links_reach_exactly_the_allowed_bits(spark):
    rng = random.Random(6)
    prints = {}
    for g in range(12):
        centre = rng.getrandbits(64)
        for k in range(12):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 5])):
                centre ^= 1 << b
            prints[g * 100 + k] = centre
    df = spark.createDataFrame([(i, signed(p)) for i, p in prints.items()], "node long, print long")
    part = {i: i for i in prints}
    links = link_fingerprints(df, 4).collect()
    for _ in prints:
        for r in links:
            part[r.a] = part[r.b] = min(part[r.a], part[r.b])
    assert part == components(prints, 4)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "x y"), (None, ""), (3, "")], "doc_id long, text string")
    assert sorted((r.print != 0, r.component_id) for r in near_duplicates(rows).collect()) == [(False, 3), (False, 3), (True, None)]
