"""Language identification by sparse logistic regression on character n-grams.

N-grams of one to three characters are hashed into a fixed number of
buckets and weighted by TF-IDF, with document frequencies counted over all
training documents.  The weights are learned one document at a time by the
follow-the-regularised-leader rule, whose L1 penalty leaves most of them
zero; one temperature then calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import training_sample

BUCKET_BITS = 14
UNDETERMINED = "und"


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts per bucket of the 1- to 3-grams of a whole text, in lower case, digits as one."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where((codes >= 48) & (codes <= 57), np.uint32(48), codes)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    combined = np.zeros(len(codes), np.uint32)
    for n in range(3):
        if len(codes) <= n:
            break
        combined = (combined[:len(codes) - n] + codes[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        counts += np.bincount((combined ^ (combined >> np.uint32(15))) * np.uint32(0x85EBCA77)
                              >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(buckets, values) of the unit-length TF-IDF vector."""
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        at, values = self.features(counts)
        return _softmax((values @ self.weights[at] + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_ftrl(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray,
             passes: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> None:
    """Follow the regularised leader with per-coordinate rates and an elastic-net penalty."""
    shape = model.weights.shape
    lead, squares = np.zeros(shape), np.zeros(shape)
    bias_squares = np.ones(shape[1])
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            w = -(np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - l1, 0)
                  / ((1 + np.sqrt(squares[at])) / rate + l2))
            error = _softmax(values @ w + model.bias)
            error[target[i]] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
            bias_squares += error ** 2
            model.bias -= rate / np.sqrt(bias_squares) * error * 0.1
    model.weights = -(np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
                      / ((1 + np.sqrt(squares)) / rate + l2))


def fit_language(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                 training_rows: int = 6000) -> LanguageModel | None:
    """Learn the languages of ``docs`` from texts with a known language.

    Document frequencies cover every such text.  ``training_rows`` bounds the
    texts, chosen by a hash of their id, from which weights are learned; a
    fifth of them sets the temperature.  Without any there is no model.
    """
    known = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))

    def frequencies(batches):
        seen, documents = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text) > 0
            documents += len(batch)
        yield pd.DataFrame({"bucket": np.arange(-1, len(seen)), "documents": np.append(documents, seen)})

    counted = (known.select("text").mapInPandas(frequencies, "bucket int, documents long")
               .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas().set_index("bucket")["documents"])
    total = int(counted.get(-1, 0))
    if not total:
        return None
    idf = np.log((1 + total) / (1 + counted.reindex(range(1 << BUCKET_BITS), fill_value=0).to_numpy())) + 0.1

    def count(batches):
        for batch in batches:
            rows = [ngram_counts(t) for t in batch["text"]]
            at = [np.flatnonzero(r) for r in rows]
            yield pd.DataFrame({"id": batch["id"].astype(str), "lang": batch["lang"],
                                "buckets": [a.astype(np.int32).tobytes() for a in at],
                                "counts": [r[a].astype(np.int32).tobytes() for r, a in zip(rows, at)]})

    chosen = training_sample(known.select("id"), "id", training_rows)
    rows = (known.join(chosen.distinct(), "id")
            .mapInPandas(count, "id string, lang string, buckets binary, counts binary")
            .toPandas().sort_values(["id", "lang", "buckets"]))
    languages = sorted(rows["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages))), np.zeros(len(languages)))
    examples = []
    for buckets, counts in zip(rows["buckets"], rows["counts"]):
        at, n = np.frombuffer(buckets, np.int32), np.frombuffer(counts, np.int32)
        values = np.log1p(n) * idf[at]
        examples.append((at, values / (np.linalg.norm(values) or 1.0)))
    target = np.searchsorted(languages, rows["lang"])
    held = np.arange(len(examples)) % 5 == 4
    fit_ftrl(model, [e for e, h in zip(examples, held) if not h], target[~held])
    logits = np.array([v @ model.weights[at] + model.bias for (at, v), h in zip(examples, held) if h])
    if len(logits):
        steps = np.geomspace(0.02, 5, 40)
        loss = [-np.mean([np.log(_softmax(x / t)[y] + 1e-12) for x, y in zip(logits, target[held])])
                for t in steps]
        model.temperature = float(steps[int(np.argmin(loss))])
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, language, score) per row of ``docs``.

    ``score`` is the calibrated probability of the language.  Texts that are
    null or have no letter, and all texts when there is no model, get
    ``und`` with a score of 0.  Equal probabilities go to the language first
    in the alphabet.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def identify(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                if model is None or not text or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0))
                else:
                    p = model.probabilities(ngram_counts(text))
                    found.append((model.languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame({"id": batch["id"], "language": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(identify, f"id {id_type}, language string, score double")
            .withColumnRenamed("id", id_col))
