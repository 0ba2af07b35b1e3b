import random

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import language

SYLLABLES = {
    "en": ["the", "ing", "and", "ough", "th", "wh", "ly", "ed"],
    "fr": ["eau", "ou", "ché", "que", "ment", "le", "ç", "oi"],
    "ru": ["при", "вет", "ов", "сть", "на", "не", "ий", "ра"],
}


def text_in(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(5)
    rows = [(i, text_in(lang, rng), lang, None, None) for i, lang in enumerate(["en", "fr", "ru"] * 60)]
    return language.learn(documents([*rows, (999, None, "en", None, None), (998, "text", None, None, None)]))


def test_held_out_texts(documents, model):
    rng = random.Random(6)
    rows = [(i, text_in(lang, rng, 8).capitalize(), lang, None, None) for i, lang in enumerate(["en", "fr", "ru"] * 50)]
    found = documents(rows).select("lang", language.identified(F.col("text"), model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_spans_of_mixed_text(model):
    rng = random.Random(7)
    parts = [text_in(lang, rng) for lang in ("fr", "ru", "en")]
    (name,), (score,), (spans,) = model.identify([". ".join(parts)])
    assert [s["lang"] for s in spans] == ["fr", "ru", "en"]
    starts = [0, len(parts[0]) + 2, len(parts[0]) + len(parts[1]) + 4]
    # A border may move by a word that fits both neighbours.
    assert all(abs(s["start"] - start) <= 12 for s, start in zip(spans, starts))
    assert 0.3 < score < 0.6


def test_viterbi_is_the_best_labelling(model):
    from itertools import product

    words = language.Words.of(["the eau вет wh que", "ing"])
    scores = model.word_scores(words)[:5]
    cost = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - model.switch_penalty * sum(
        a != b for a, b in zip(path, path[1:])
    )
    best = max(cost(path) for path in product(range(3), repeat=5))
    assert cost(model.labels(words)[:5].tolist()) == pytest.approx(best)


def test_odd_texts(documents, model):
    texts = [None, "", "123 ...", "漢字", "the " * 200_000, "İİİ the"]
    rows = documents(texts).withColumn("document", F.lit(1))
    found = {r.doc_id: r.f for r in rows.select("doc_id", language.identified(F.col("text"), model).alias("f")).collect()}
    assert [found[i].lang for i in range(3)] == ["und"] * 3
    assert found[3].lang in model.languages and found[4].lang == "en"
    assert found[4].spans[0].end == 799_999
    kept = language.in_some_language(rows, model)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {3, 4, 5}
    assert language.in_some_language(documents([]), model).count() == 0


def test_nothing_to_learn_from(documents):
    model = language.learn(documents([None]))
    rows = documents(["some text", "...", None])
    assert {r.f.lang for r in rows.select(language.identified(F.col("text"), model).alias("f")).collect()} == {"und"}
    assert [r.doc_id for r in language.in_some_language(rows, model).collect()] == [0]


def test_random_letters_and_symbols_go_and_missing_languages_are_named(spark, documents):
    rng = random.Random(6)
    english = "the weather in spring is often mild and the days are getting longer so people like to walk outside again ".split()
    german = "das wetter ist im frühling oft mild und die tage werden länger darum gehen viele menschen wieder gern spazieren ".split()
    prose = [(" ".join(rng.choices(words, k=60)), lang) for words, lang in ((english, "en"), (german, "de")) for _ in range(40)]
    rows = [(i, text, lang if i % 4 else None, "a", None) for i, (text, lang) in enumerate(prose)]
    # Made up for this test: letters and signs in no language, and a script that no labelled text uses.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)), "#!? 12 %% " * 20, None, ""]
    kept = ["Погода весной часто бывает мягкой, и люди снова гуляют на улице.", "short one"]
    rows += [(100 + i, text, None, "a", None) for i, text in enumerate(noise)] + [(200 + i, text, "xx", "a", None) for i, text in enumerate(kept)]
    docs = documents(rows).withColumn("found", F.lit(1))
    left = language.in_some_language(docs, language.learn(docs.filter("doc_id < 100")))
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {i: lang for i, (_, lang) in enumerate(prose)} | {200: "xx", 201: "xx"}
