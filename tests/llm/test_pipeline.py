import random

import corpus_pipeline


def test_stages_keep_what_they_should(spark, scratch):
    # Rude words and benchmark questions are made up for this test.
    rng = random.Random(13)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [words(60) for _ in range(300)]
    toxic = {i for i in range(300) if i % 5 == 1}
    texts = [t + " idiot scum moron trash" if i in toxic else t for i, t in enumerate(texts)]
    question = words(30)
    texts[10], texts[20], texts[22], texts[30], texts[32] = texts[12], texts[12], texts[12] + " end", question, None
    rows = [(i, t, "en", f"s{i % 4}" if i % 40 else None, len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[40], (None, "alone here", None, None, None)], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        assert k == 4 or out.columns == docs.columns
        out.write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        ids.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    clean = sorted({-1, *range(300)} - toxic)
    assert sorted(set(ids[0])) == clean and len(ids[0]) == len(clean) + 1
    assert ids[1] == sorted(set(clean) - {12, 20, 22})
    assert ids[2] == sorted(set(ids[1]) - {30})
    assert set(ids[3]) <= set(ids[2]) and ids[4] == ids[3]
    assert corpus_pipeline.run(spark, scratch).count() == len(ids[4])


def test_one_document_of_each_group_without_or_with_repeated_ids(spark):
    rng = random.Random(5)
    a, b, c = (" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(3))
    rows = [(None, a, "en", "x"), (None, a + " end", "en", "x"), (None, a, "en", None), (None, a, None, "en")]
    rows += [(7, b, "en", "x"), (7, b + " end", "en", "x"), (7, b, "en", "y"), (9, b, "en", "x"), (None, b, "en", "x"), (None, c, "en", "x"), (-1, c, "en", "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert len(kept) == 3 and {(r.text[:20], r.doc_id) for r in kept} == {(a[:20], None), (b[:20], 7), (c[:20], -1)}
