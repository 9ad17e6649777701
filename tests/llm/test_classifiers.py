"""Held-out accuracy of the trained models on made-up texts, and odd rows."""

import random

import pytest

from made_up_texts import prose
from tessera.llm import language, quality, toxicity


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def labelled(spark, values, name):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_quality_finds_junk_in_part_of_a_text(spark, make_docs):
    texts, good = [], []
    for i in range(120):
        junk = i % 3 == 0
        texts.append(prose(i, 150) + (" " + "BUY NOW!! " * 120 if junk else " " + prose(i + 1000, 150)))
        good.append(0 if junk else 1)
    docs = make_docs(texts)
    model = quality.fit_quality(docs.where("doc_id < 80"), labelled(spark, good, "quality"))
    found = by_id(quality.score_quality(docs, model))
    assert sum((found[i]["score"] >= 0.5) == bool(good[i]) for i in range(80, 120)) >= 38


def test_toxicity_learns_terms_beyond_its_list(spark, make_docs):
    rng, texts, toxic = random.Random(5), [], []
    for i in range(400):
        words = prose(i, 60).split()
        bad = i % 4 == 0
        for _ in range(3 * bad):
            words.insert(rng.randrange(60), rng.choice(["idiot", "moron"] if i % 8 else ["zorgon", "blarfu"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = make_docs(texts)
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"), labelled(spark, toxic, "toxic"))
    assert {"zorgon", "blarfu"} <= model.learned
    found = by_id(toxicity.score_toxicity(docs, model))
    assert sum((found[i]["score"] >= 0.5) == bool(toxic[i]) for i in range(300, 400)) >= 97


def test_disguised_and_addressed_insults_are_features():
    values = dict(zip(toxicity.FEATURES, toxicity.text_features("You are an idiot, you 1d10t!", frozenset())))
    assert values["insults"] == 1 and values["near_second_person"] == 1 and values["disguised"] == 1


def test_language_on_held_out_texts(make_docs):
    syllables = {"aa": "ka lo mi ter un", "bb": "schu wer kla ung ein", "cc": "ción gar les que ndo"}
    langs = [("aa", "bb", "cc")[i % 3] for i in range(150)]
    docs = make_docs([prose(i, 40, syllables[x]) for i, x in enumerate(langs)], langs=langs)
    model = language.fit_language(docs.where("doc_id < 100"))
    found = by_id(language.identify_language(docs, model))
    assert all(found[i]["language"] == langs[i] and 0 < found[i]["score"] <= 1 for i in range(100, 150))
    assert (model.weights == 0).mean() > 0.5


def test_odd_texts_have_defined_scores(spark, odd_docs):
    labels = labelled(spark, [0, 1] * 5, "quality").selectExpr("doc_id", "quality", "quality toxic")
    for model in (None, quality.fit_quality(odd_docs, labels)):
        assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd_docs, model).collect())
    rows = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels)).collect()
    assert len(rows) == 10 and all(0 <= r["score"] <= 1 for r in rows)
    found = by_id(language.identify_language(odd_docs, language.fit_language(odd_docs)))
    assert [found[i]["language"] for i in range(4)] == ["und"] * 4 and found[5]["language"] == "en"


@pytest.mark.parametrize("fit, score", [(quality.fit_quality, quality.score_quality),
                                        (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_empty_tables(spark, odd_docs, fit, score):
    empty, labels = odd_docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fit(empty, labels) is None
    assert score(empty, None).count() == 0


def test_language_of_empty_table(odd_docs):
    assert language.fit_language(odd_docs.limit(0)) is None
    assert language.identify_language(odd_docs.limit(0), None).count() == 0
