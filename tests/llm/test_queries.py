"""The jobs over stored tables, column by column against plain Python."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from furrow.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LINES = [
    "All rights reserved. Copyright (c) 2019", "the quick brown fox jumps over the lazy dog and runs far away from here today with no shoes on at all",
    "GNU General Public License, version 2", "niño come pan", "CC BY 4.0", "what is the capital of the small island that lies north of the large one", "\x85 　 x",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with copies, near copies, nulls, empty texts and one text of several megabytes."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "THE", "a-b", "x\ty"]
    texts = [None, "", " \n", "one", "E", "long words of one text " * 120_000]
    while len(texts) < 150:
        own = [rng.choice(LINES) if rng.random() < 0.1 else rng.choice(words) for _ in range(rng.choice([2, 12, 30, 200]))]
        texts.append(" ".join(own))
        if rng.random() < 0.2:
            texts += [texts[-1]] * rng.randrange(1, 4)
            texts.append(texts[-1] + " end")
    texts.append(" ".join(LINES[5].upper().split()[:9]))
    order = list(range(3, 3 + 7 * len(texts), 7))
    rng.shuffle(order)
    documents = [(i, t, rng.choice(["en", "es", None]), rng.choice(["web", "news", "Web", "ñ", None]), len(t or "")) for i, t in zip(order, texts, strict=True)]
    benchmark = [("b10", LINES[5]), ("b9", LINES[1].upper()), ("b2", "quick brown"), ("b3", None), ("b4", " . "), ("b2", "not found anywhere")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in order[:120]]
    vectors = [(i, rng.choice([None, [float("nan"), 1.0], [1.0, None]]) if i % 17 == 5 else [rng.choice([-1, 1, 3000]) * rng.random(), rng.randrange(3) / 2]) for i in range(0, 900, 4)]
    root = str(tmp_path_factory.mktemp("run"))
    for name, rows, schema in [
        ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"), ("benchmark", benchmark, "item_id string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"), ("embeddings", vectors, "vec_id long, embedding array<float>"),
    ]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root, {d[0]: d[1] for d in documents}, {d[0]: d for d in documents}, benchmark, spark.read.parquet(f"{root}/embeddings.parquet").collect()


def rows(df):
    return sorted(map(tuple, df.collect()))


def held(i, folds, rest):
    return zlib.crc32(str(i).encode()) % folds == rest


def test_repeated_passages(spark, corpus):
    root, texts, *_ = corpus
    seen, want = set(), []
    for i in sorted(texts):
        words, gone = SPACED.findall(texts[i] or ""), set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows(queries.repeated_passages(spark, root)) == want


def test_token_counts(spark, corpus, monkeypatch, tmp_path):
    root, texts, *_ = corpus
    pieces = [bytes([b]) for b in range(256)] + [b" w", b" w1", b"12", b" the", b"one", b" of one", "日本".encode(), b" te"]
    (tmp_path / "byte_bpe_50k.tiktoken").write_text("".join(f"{base64.b64encode(p).decode()} {k}\n" for k, p in enumerate(pieces)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))

    def count(word):
        at = n = 0
        while at < len(word):
            at += max(len(p) for p in pieces if word.startswith(p, at))
            n += 1
        return n

    known = {w: count(b" " + w.encode()) for w in {w for t in texts.values() for w in SPACED.findall(t or "")}}
    own = {i: SPACED.findall(t or "") for i, t in texts.items()}
    assert rows(queries.token_counts(spark, root)) == sorted((i, len(w), sum(map(known.get, w))) for i, w in own.items())


def test_benchmark_passages(spark, corpus):
    root, texts, _, benchmark, _ = corpus
    windows = defaultdict(set)
    for item, text in benchmark:
        words = PLAIN.findall(lower(text))
        for s in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[s : s + 13])].add(item)
    want = []
    for i, text in texts.items():
        words, hit, items = PLAIN.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                found = windows.get(tuple(words[s : s + size]))
                if found:
                    hit.update(range(s, s + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.append((i, len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert rows(queries.benchmark_passages(spark, root)) == sorted(want)


def test_shards(spark, corpus):
    root, texts, *_ = corpus
    got = queries.shards(spark, root).collect()
    size = {i: len((t or "").encode()) + 8 for i, t in texts.items()}
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted((i, size[i], zlib.crc32((t or "").encode())) for i, t in texts.items())
    assert {(r.law, r.grown_shard) for r in got} == {("rows", None)}
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_nearest_vectors(spark, corpus):
    root, *_, vectors = corpus
    scaled = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for q in (i for i in scaled if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert rows(queries.nearest_vectors(spark, root)) == sorted(want)


def test_simhash_groups(spark, corpus):
    root, texts, *_ = corpus
    prints = {}
    for i, text in texts.items():
        words = SPACED.findall(lower(text))
        pieces = Counter(" ".join(words[s : s + 4]) for s in range(max(1, len(words) - 3) if words else 0))
        ones = [0] * 64
        for piece, n in pieces.items():
            h = xxhash.xxh64_intdigest(piece.encode(), seed=42)
            for b in range(64):
                ones[b] += n * (h >> b & 1)
        prints[i] = sum(1 << b for b in range(64) if 2 * ones[b] > pieces.total())
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed, group[i] = changed or least < group[i], min(group[i], least)
    assert rows(queries.simhash_groups(spark, root)) == sorted((i, f"{p:016x}", group[i]) for i, p in prints.items())


def test_source_mixture(spark, corpus):
    root, texts, documents, *_ = corpus
    size = {i: len(SPACED.findall(t or "")) for i, t in texts.items()}
    total = Counter()
    for i, d in documents.items():
        total[d[3]] += size[i]
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, free = {}, set(total)
    while free:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * total[s]}
        target |= {s: 3 * total[s] for s in above} or share
        free = free - above if above else set()
    got = queries.source_mixture(spark, root).collect()
    taken = Counter()
    for r in got:
        source = documents[r.doc_id][3]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[source]) and math.isclose(r.target, target[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert len(got) == len(texts)
    # The source with the very long text can miss by less than that text; no source exceeds its target.
    longest = {s: max(size[i] for i, d in documents.items() if d[3] == s) for s in total}
    assert all(target[s] - longest[s] <= taken[s] <= target[s] + 1 for s in total)
    assert rows(queries.source_mixture(spark, root)) == sorted(map(tuple, got))


def test_license_notices(spark, corpus):
    root, texts, *_ = corpus
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    want = []
    for i, text in texts.items():
        words = PLAIN.findall(lower(text))
        at = [(s, label) for p, label in phrases.items() for s in range(len(words)) if words[s : s + len(p.split())] == p.split()]
        starts = [s for s, _ in at]
        want.append((i, len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))))
    got = queries.license_notices(spark, root).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in got)
    assert all(0 <= r.score <= 1 and r.labels.split(",") == sorted(set(r.labels.split(","))) for r in got)


@pytest.mark.parametrize(("job", "folds", "rest", "least"), [(queries.toxicity_scores, 5, 0, 0.5), (queries.quality_scores, 4, 2, 0.7)])
def test_scores(spark, corpus, job, folds, rest, least):
    root, texts, *_ = corpus
    got = job(spark, root).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == sorted((i, held(i, folds, rest)) for i in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in got)


def test_languages(spark, corpus):
    root, texts, *_ = corpus
    got = queries.languages(spark, root).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == sorted((i, held(i, 4, 2)) for i in texts)
    for r in got:
        lettered = any(c.isalpha() for c in texts[r.doc_id] or "")
        assert r.lang_pred in (("en", "es") if lettered else ("und",)) and 0 <= r.score <= 1
