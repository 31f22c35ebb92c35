import random

from furrow.llm.language import fit_languages

# Syllables typical of four languages; the words themselves are made up for this test.
SYLLABLES = {"en": "the ing tion and wh sh ou ed", "de": "sch ein und ich ung ä keit ü", "fr": "eau les ique é è aux oi ment", "es": "ción ñ ado que ll os mente í"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.choice([1, 2, 3]))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.choice([5, 50, 300])), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    rows = [(i, t.upper() if i % 7 == 0 else t, lang) for i, t, lang in rows]
    odd = [(900, None, "en"), (901, "", None), (902, " 12 --", "de"), (903, "ß", None), (None, "the thing", None), (5, "the", "en")]
    df = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string").repartition(3)
    model = fit_languages(df.where("doc_id < 200 or doc_id >= 900"))
    got = {r.doc_id: r for r in model.predict(df.where("doc_id <> 5 or doc_id is null")).collect()}
    held = [(i, lang) for i, _, lang in rows if i >= 200]
    assert sum(got[i].lang_pred == lang for i, lang in held) >= 0.98 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a word", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in fit_languages(df).predict(df).collect()] == ["und"]
    assert fit_languages(df.limit(0)).predict(df.limit(0)).count() == 0
    one = spark.createDataFrame([(1, "a word", "en"), (1, "a word", "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in fit_languages(one).predict(one).collect()] == ["en", "en"]
