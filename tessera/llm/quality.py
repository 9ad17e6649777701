"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label.  Every
passage is encoded from its character classes and word statistics, a gated
attention layer learns how much each passage counts, and the weighted mean
of the encoded passages gives the score.  Junk in one part of a long text
can therefore decide its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import training_sample

PASSAGE_CHARS = 600
CHARACTER_CLASSES = 8


def _character_class(code: int) -> int:
    char = chr(code)
    if char == "\n":
        return 0
    if char.isspace():
        return 1
    if char.isupper():
        return 2
    if char.isalpha():
        return 3
    if char.isdigit():
        return 4
    if char in ".,;:'\"()-":
        return 5
    return 6 if char in "!?" else 7


CLASS_OF = np.array([_character_class(code) for code in range(0x3000)], np.uint8)


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage of a whole text; an empty text has one row of zeros."""
    if not text:
        return np.zeros((1, CHARACTER_CLASSES + 4), np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.where(codes < len(CLASS_OF), CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)], 3)
    passages = -(-len(text) // PASSAGE_CHARS)
    counts = np.bincount(classes + CHARACTER_CLASSES * (np.arange(len(text)) // PASSAGE_CHARS),
                         minlength=CHARACTER_CLASSES * passages).reshape(passages, -1)
    words = np.zeros((passages, 4))
    for i in range(passages):
        found = text[i * PASSAGE_CHARS:(i + 1) * PASSAGE_CHARS].split()
        if found:
            n = len(found)
            words[i] = (len(set(found)) / n, sum(map(str.__eq__, found, found[1:])) / n,
                        sum(map(len, found)) / n / 10, min(n / 100, 2))
    return np.hstack([np.sqrt(counts / counts.sum(1, keepdims=True)), words]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Encoder, gated attention and output weights, with the feature scaling."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for bags of passages that begin at ``starts``."""
        w, out = self.weights, {}
        out["x"] = (features - self.mean) / self.scale
        out["bag"] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        out["h"] = np.tanh(out["x"] @ w["encode"] + w["encode_bias"])
        out["value"] = np.tanh(out["h"] @ w["value"])
        out["gate"] = _sigmoid(out["h"] @ w["gate"])
        strength = (out["value"] * out["gate"]) @ w["attend"]
        strength = np.exp(strength - np.maximum.reduceat(strength, starts)[out["bag"]])
        out["attention"] = strength / np.add.reduceat(strength, starts)[out["bag"]]
        out["document"] = np.add.reduceat(out["attention"][:, None] * out["h"], starts)
        out["score"] = _sigmoid(out["document"] @ w["output"] + w["output_bias"])
        return out

    def gradients(self, out: dict, starts: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        w, bag, attention = self.weights, out["bag"], out["attention"]
        from_document = (error[:, None] * w["output"])[bag]
        pull = attention * (from_document * out["h"]).sum(1)
        strength = pull - attention * np.add.reduceat(pull, starts)[bag]
        value = strength[:, None] * w["attend"] * out["gate"] * (1 - out["value"] ** 2)
        gate = strength[:, None] * w["attend"] * out["value"] * out["gate"] * (1 - out["gate"])
        h = attention[:, None] * from_document + value @ w["value"].T + gate @ w["gate"].T
        h *= 1 - out["h"] ** 2
        return {"encode": out["x"].T @ h, "encode_bias": h.sum(0),
                "value": out["h"].T @ value, "gate": out["h"].T @ gate,
                "attend": (out["value"] * out["gate"]).T @ strength,
                "output": out["document"].T @ error, "output_bias": error.sum(keepdims=True)}


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16,
                  steps: int = 400, rate: float = 0.02, decay: float = 1e-4,
                  seed: int = 7) -> PassageAttention | None:
    """Fit by Adam on the log loss, both classes weighing the same; None without two classes."""
    if len(set(labels)) < 2:
        return None
    features = np.vstack(bags).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]])
    rng = np.random.default_rng(seed)
    shapes = {"encode": (features.shape[1], hidden), "encode_bias": (hidden,), "value": (hidden, hidden),
              "gate": (hidden, hidden), "attend": (hidden,), "output": (hidden,), "output_bias": (1,)}
    model = PassageAttention(features.mean(0), features.std(0) + 1e-3,
                             {k: rng.normal(0, 0.3, s) for k, s in shapes.items()})
    balance = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels != 1).sum())
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        out = model.forward(features, starts)
        for k, g in model.gradients(out, starts, (out["score"] - labels) * balance).items():
            g = g + decay * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g ** 2
            model.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)
                                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", training_rows: int = 8000) -> PassageAttention | None:
    """Learn quality from labelled documents.

    ``training_rows`` bounds how many labelled documents (chosen by a hash
    of their id) reach the driver as passage features.  Rows with a null id
    or label are left out.  Without rows of both classes there is no model.
    """
    chosen = training_sample(labels.where(F.col(label).isNotNull())
                             .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")),
                             "id", training_rows)

    def encode(batches):
        for batch in batches:
            bags = [passage_features(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"],
                                "features": [b.tobytes() for b in bags]})

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .mapInPandas(encode, "id string, label int, features binary").toPandas()
            .sort_values(["id", "features"]))
    width = CHARACTER_CLASSES + 4
    return fit_attention([np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["features"]],
                         rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: PassageAttention | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, score, attention) per row of ``docs``.

    ``score`` is the chance that the document is good; ``attention`` is the
    largest weight that one passage got.  Null and empty texts are scored as
    one empty passage.  Without a model every score is 0.5.  Other columns
    of ``docs`` are neither read nor returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        for batch in batches:
            result = batch[[id_col]].assign(score=0.5, attention=1.0)
            if model is not None and len(batch):
                bags = [passage_features(t) for t in batch[text_col]]
                starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(np.intp)
                out = model.forward(np.vstack(bags), starts)
                result["score"] = out["score"]
                result["attention"] = np.maximum.reduceat(out["attention"], starts)
            yield result

    return docs.select(id_col, text_col).mapInPandas(
        score, f"`{id_col}` {id_type}, score double, attention double")
