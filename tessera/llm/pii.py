"""Personal data in texts: exact patterns, and a linear-chain CRF for the rest.

The patterns find e-mail addresses, IPv4 addresses, card numbers that pass
the Luhn check and international phone numbers.  The conditional random
field reads the shapes of words and their neighbours and adds what the
patterns don't describe: local phone numbers, IPv6 addresses, secrets.  It
labels runs of words that hold a digit or an ``@``; any other word is
outside all spans by definition, so runs are independent of each other and
the labelling of a whole text is exact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.pii_examples import EXAMPLES

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = ["outside", *KINDS]
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
EDGES = "\"'`,;!?()[]{}<>#%&*$|="


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, leftmost and non-overlapping per kind.

    An address is looked for around each ``@`` and a digit run is entered at
    its first digit only, so that the time stays linear in the text.
    """
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


def word_shape(word: str) -> str:
    """Letters as ``a`` or ``A``, digits as ``9``, run lengths in steps: ``B42`` is ``A1 91``."""
    kinds = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word[:200]))
    return " ".join(f"{m[1]}{min(len(m[0]), 5) if len(m[0]) < 8 else 8 if len(m[0]) < 16 else 16}"
                    for m in re.finditer(r"(.)\1*", kinds, re.S))


def word_features(word: str, before: str, after: str) -> list[str]:
    """Names of the active features of a word, seen with its neighbours."""
    def context(w: str) -> str:
        w = w.strip(".:" + EDGES).lower()
        return word_shape(w) if TELLING.search(w) else w

    core = word.strip(EDGES)
    digits, letters = sum(map(str.isdigit, core)), sum(map(str.isalpha, core))
    mixed = "mixed" if digits > 1 and letters > 1 and core.isalnum() else "plain"
    return ["bias", f"shape {word_shape(core)}", f"before {context(before)}", f"after {context(after)}",
            f"digits {min(digits, 20)}", f"{mixed} {min(len(core) // 8, 4)}", f"colons {min(core.count(':'), 3)}",
            f"at {'@' in core[1:]}", f"dots {min(core.count('.'), 3)}", f"dashes {min(core.count('-'), 3)}"]


def telling_runs(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """Runs of adjacent words that hold a digit or ``@``: (start, end, features) per word."""
    runs, last_end = [], -1
    for hit in TELLING.finditer(text):
        if hit.start() < last_end:
            continue
        start = hit.start()
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, hit.start()).end()
        gap = text[last_end:start] if last_end >= 0 else "x"
        if not gap.isspace():
            runs.append([])
        runs[-1].append((start, end))
        last_end = end
    described = []
    for run in runs:
        before = text[max(0, run[0][0] - 40):run[0][0]].split()
        before = next((w for w in reversed(before) if w.strip(".:" + EDGES)), "")
        after = (text[run[-1][1]:run[-1][1] + 40].split() or [""])[0]
        words = [before, *(text[s:e] for s, e in run), after]
        described.append([(s, e, word_features(words[i + 1], words[i], words[i + 2]))
                          for i, (s, e) in enumerate(run)])
    return described


@dataclass
class ShapeField:
    """Weights per feature and label, and between neighbouring labels."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS), len(LABELS))))

    def emissions(self, names: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.features[n] for n in word if n in self.features]].sum(0)
                         for word in names]).reshape(-1, len(LABELS))

    def decode(self, runs: list[np.ndarray], cells: int = 200_000) -> list[np.ndarray]:
        """Best label path of each run (Viterbi), many runs of similar length at a time."""
        paths: list[np.ndarray] = [np.empty(0, np.int64)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        while order:
            longest = len(runs[order[-1]])
            block = [order.pop() for _ in range(min(len(order), max(1, cells // longest)))]
            lengths = np.array([len(runs[i]) for i in block])
            emit = np.zeros((len(block), longest, len(LABELS)))
            for row, i in enumerate(block):
                emit[row, :len(runs[i])] = runs[i]
            best, back = emit[:, 0], np.zeros(emit.shape, np.int64)
            for t in range(1, longest):
                options = best[:, :, None] + self.move
                back[:, t] = options.argmax(1)
                best = np.where((t < lengths)[:, None], options.max(1) + emit[:, t], best)
            label = best.argmax(1)
            path = np.zeros((len(block), longest), np.int64)
            for t in range(longest - 1, -1, -1):
                path[:, t] = label
                label = np.where(t < lengths, back[np.arange(len(block)), t, label], label) if t else label
            for row, i in enumerate(block):
                paths[i] = path[row, :len(runs[i])]
        return paths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def labelled_runs(examples: str) -> list[tuple[list[list[str]], np.ndarray]]:
    """Word features and labels of every run in a labelled table."""
    rows = []
    for line in filter(str.strip, examples.splitlines()):
        text, spans = "", []
        for part in re.split(r"(\[[a-z]+:[^\]]*\])", line):
            marked = re.fullmatch(r"\[([a-z]+):([^\]]*)\]", part)
            if marked:
                spans.append((len(text), len(text) + len(marked[2]), LABELS.index(marked[1])))
            text += marked[2] if marked else part
        for run in telling_runs(text):
            rows.append(([names for *_, names in run],
                         np.array([next((k for s, e, k in spans if s <= start < e), 0) for start, _, _ in run])))
    return rows


def fit_shape_field(examples: str = EXAMPLES, steps: int = 150, rate: float = 0.1,
                    penalty: float = 0.01) -> ShapeField:
    """Fit by gradient steps on the penalised likelihood of the labelled runs."""
    rows = labelled_runs(examples)
    names = sorted({n for words, _ in rows for word in words for n in word})
    model = ShapeField({n: i for i, n in enumerate(names)}, np.zeros((len(names), len(LABELS))))
    moments = [np.zeros_like(model.emit), np.zeros_like(model.move)]
    for _ in range(steps):
        slopes = [penalty * model.emit, penalty * model.move]
        for words, labels in rows:
            emit = model.emissions(words)
            ahead, behind = emit.copy(), np.zeros_like(emit)
            for t in range(1, len(emit)):
                ahead[t] += _log_sum(ahead[t - 1][:, None] + model.move, 0)
            for t in range(len(emit) - 2, -1, -1):
                behind[t] = _log_sum(model.move + emit[t + 1] + behind[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            chance = np.exp(ahead + behind - total)
            chance[np.arange(len(labels)), labels] -= 1
            for word, slope in zip(words, chance):
                slopes[0][[model.features[n] for n in word]] += slope
            for t in range(1, len(emit)):
                slopes[1] += np.exp(ahead[t - 1][:, None] + model.move + emit[t] + behind[t] - total)
                slopes[1][labels[t - 1], labels[t]] -= 1
        for weights, slope, moment in zip((model.emit, model.move), slopes, moments):
            moment += slope ** 2
            weights -= rate * slope / (np.sqrt(moment) + 1e-8) * 3
    return model


def find_spans(texts: list[str | None], model: ShapeField) -> list[list[dict]]:
    """All spans of each text, by kind and start; those of the patterns are marked."""
    found = [[(k, s, e, True) for k, s, e in pattern_spans(t)] if t else [] for t in texts]
    owners, runs = [], []
    for i, text in enumerate(texts):
        for run in telling_runs(text) if text else []:
            owners.append((i, run))
            runs.append(model.emissions([names for *_, names in run]))
    for (i, run), path in zip(owners, model.decode(runs)):
        t = 0
        while t < len(run):
            last = t
            while last + 1 < len(run) and path[last + 1] == path[t]:
                last += 1
            if path[t]:
                start, end = run[t][0], run[last][1]
                piece = texts[i][start:end]
                start += len(piece) - len(piece.lstrip(EDGES.replace("(", "")))
                end -= len(piece) - len(piece.rstrip(EDGES + "."))
                if start < end and not any(s < end and start < e for _, s, e, by_pattern in found[i] if by_pattern):
                    found[i].append((LABELS[path[t]], start, end, False))
            t = last + 1
    return [[dict(zip(("kind", "start", "end", "pattern"), s))
             for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))] for spans in found]


def find_personal_data(docs: DataFrame, model: ShapeField, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``: kind, start and end in code points, and whether a pattern found it.

    Spans of the model that touch one of a pattern are left out.  Null and
    empty texts have no spans.  Other columns are neither read nor returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches):
        for batch in batches:
            yield pd.DataFrame({id_col: batch[id_col], "spans": find_spans(list(batch[text_col]), model)})

    return docs.select(id_col, text_col).mapInPandas(search, f"`{id_col}` {id_type}, spans {SPANS_TYPE}")
