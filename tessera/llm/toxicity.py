"""Toxicity by boosted trees over a few dense features of each text.

The features are densities of insulting words (a fixed list, and terms
learned from labelled documents), how close such words stand to the second
person, capitals, punctuation and disguised spellings.  Spark's
gradient-boosted trees score them and isotonic regression turns the scores
into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import stored, training_sample

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
arrogant ass asshole bastard bitch brainless bullshit clown coward crap creep cretin crybaby
degenerate dimwit dirtbag disgusting dork douche dumb dumbass fool freak garbage hypocrite idiot
idiotic imbecile jerk kill liar loser lunatic maggot moron moronic nasty parasite pathetic pig
prick psycho repulsive retard ridiculous scum scumbag shit shut sick sleazy slut stupid sucker
thug trash twat ugly useless vermin vile weirdo whore worthless wretch
abschaum arschloch blöd depp dumm hässlich idiotin trottel versager wertlos widerlich
abruti con connard crétin débile imbécile minable ordure pauvre salaud stupide
asqueroso basura cabrón estúpido gilipollas idiota imbécil inútil mierda patético tonto
""".split())
#: Second-person pronouns of the same languages.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta
vous votre tú ti tus usted vosotros""".split())
#: Characters often written in place of letters.
DISGUISES = str.maketrans("013457@$", "oieastas")
EDGES = ".,;:!?\"'()[]*%#&$|-_…«»¡¿"
NEARBY_WORDS = 5
FEATURES = ["insults", "insult_density", "learned", "learned_density", "near_second_person",
            "second_person", "capitals", "shouted_words", "exclamations", "punctuation", "disguised", "length"]


def text_features(text: str | None, learned: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all zero without text."""
    if not text or text.isspace():
        return [0.0] * len(FEATURES)
    words = text.split()
    plain = [w.strip(EDGES) for w in text.lower().split()]
    hits = [i for i, w in enumerate(plain) if w in INSULTS]
    learned_hits = sum(map(learned.__contains__, plain)) if learned else 0
    persons = [i for i, w in enumerate(plain) if w in SECOND_PERSON]
    near = 0
    if hits and persons:
        at = np.searchsorted(persons, hits)
        padded = np.array([-10**9, *persons, 10**9])
        near = int((np.minimum(np.array(hits) - padded[at], padded[at + 1] - np.array(hits))
                    <= NEARBY_WORDS).sum())
    disguised = sum(w.translate(DISGUISES) in INSULTS for w in plain if not w.isalpha()) if re.search(
        r"[013457@$]", text) else 0
    n, size = len(words), len(text)
    letters = sum(map(str.isupper, words))
    return [float(len(hits)), len(hits) / n, float(learned_hits), learned_hits / n, float(near), len(persons) / n,
            len(re.findall(r"[A-Z]", text)) / size, letters / n, text.count("!") / n,
            len(re.findall(r"[!-/:-@\[-`{-~]", text)) / size, float(disguised), float(np.log1p(n))]


def add_features(docs: DataFrame, learned: frozenset[str], id_col: str, text_col: str,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """(id, extra columns, features) per row."""
    kinds = {c: docs.schema[c].dataType.simpleString() for c in (id_col, *extra)}
    keep = list(kinds)

    def compute(batches):
        for batch in batches:
            values = np.array([text_features(t, learned) for t in batch[text_col]]).reshape(-1, len(FEATURES))
            yield pd.concat([batch[keep], pd.DataFrame(values, columns=FEATURES, index=batch.index)], axis=1)

    schema = ", ".join([f"`{c}` {k}" for c, k in kinds.items()] + [f"{f} double" for f in FEATURES])
    return docs.select(*keep, text_col).mapInPandas(compute, schema)


def learned_terms(texts: DataFrame, least_documents: int = 5, purity: float = 0.8,
                  most_terms: int = 2000) -> list[frozenset[str]]:
    """Words found almost only in toxic texts of (text, label, half).

    Returns those learned from half 0, from half 1 and from all texts.  At most
    ``most_terms`` are kept, those in the most toxic texts first.
    """
    words = (texts.select("label", "half", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).where("word != ''"))
    found = []
    for half in ("half = 0", "half = 1", "true"):
        own = F.expr(half)
        found.append((F.sum(F.when(own, F.col("label"))), F.count(F.when(own, 1))))
    counted = words.groupBy("word").agg(*[x.alias(f"{name}{i}") for i, pair in enumerate(found)
                                          for name, x in zip(("toxic", "n"), pair)])
    pure = [(F.col(f"toxic{i}") >= least_documents) & (F.col(f"toxic{i}") >= purity * F.col(f"n{i}")) for i in range(3)]
    rows = (counted.where(pure[0] | pure[1] | pure[2]).select("word", "toxic2", *[p.alias(f"pure{i}") for i, p in enumerate(pure)])
            .orderBy(F.desc("toxic2"), "word").limit(most_terms).collect())
    return [frozenset(r["word"] for r in rows if r[f"pure{i}"]) for i in range(3)]


@dataclass
class ToxicityModel:
    learned: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _raw_scores(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    """Adds ``raw``, the trees' own probability of class 1."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    return trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", training_rows: int = 20_000) -> ToxicityModel | None:
    """Learn toxicity from labelled documents.

    At most ``training_rows`` labelled documents, chosen by a hash of their
    id, are used.  Terms are learned from each half of them to describe the
    other half, so the trees see how well terms work on new texts; a third is
    kept from the trees for the calibration.  Rows with a null id or label
    are left out.  Without both classes in each part there is no model.
    """
    chosen = training_sample(labels.where(F.col(label).isNotNull())
                             .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")),
                             "id", training_rows)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .withColumn("half", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(2)))
            .withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit(6)), F.lit(3)) == 0))
    rows = stored(rows, "labelled-texts")
    from_first, from_second, learned = learned_terms(rows)
    features = (add_features(rows.where("half = 1"), from_first, "id", "text", ("label", "calibrates"))
                .union(add_features(rows.where("half = 0"), from_second, "id", "text", ("label", "calibrates")))
                .toPandas().sort_values(["id", "length"]))
    if features.groupby("calibrates")["label"].nunique().reindex([True, False]).fillna(0).min() < 2:
        return None
    positive = features["label"].mean()
    features["weight"] = np.where(features["label"] == 1, 0.5 / positive, 0.5 / (1 - positive))
    known = docs.sparkSession.createDataFrame(features.drop(columns="id")).coalesce(1)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.where("not calibrates"))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=15, maxDepth=3, stepSize=0.3,
                          seed=3).fit(assembled)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(
        _raw_scores(known.where("calibrates"), trees).select("raw", "label"))
    return ToxicityModel(learned, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``; the features come along as further columns.

    ``score`` is the calibrated chance that the text is toxic.  Null and
    empty texts are scored as texts without any of the signs.  Without a
    model every score is the share of insulting words.
    """
    features = add_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                            model.learned if model else frozenset(), "id", "text")
    if model is None:
        scored = features.withColumn("score", F.least(F.col("insult_density"), F.lit(1.0)))
    else:
        scored = (model.calibration.setPredictionCol("score").transform(_raw_scores(features, model.trees)))
    return scored.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"),
                         *[F.col(f).alias(f"sign_{f}") for f in FEATURES])
