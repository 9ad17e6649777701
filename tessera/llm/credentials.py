"""Credentials in texts: exact patterns, and formats learned from labelled examples.

The patterns find values assigned to a telling name, access keys and long
hexadecimal strings.  Other formats are inferred: the examples of a kind form
a tree of prefixes, and states of the tree that go on alike, as far as their
counts can tell, are merged.  What remains is a probabilistic automaton of the
format, with loops where text is random.  Every run of credential characters
in a text is scored by all automata; it is a credential if one of them
explains it much better than the automaton of ordinary strings does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.credential_examples import ORDINARY, labelled_strings

PATTERNS = ["assign", "access", "hex"]
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean,score:double>>"
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")


class Automaton:
    """The format of some strings, inferred by merging states of their prefix tree.

    A state is known by the endings that followed it.  Two states are merged
    unless the share of some next character, or of the end, differs by more
    than chance allows at level ``alpha`` (Hoeffding's bound), in them or in
    the states up to ``ahead`` characters later.
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05, ahead: int = 2):
        self.slack, self.ahead = np.sqrt(0.5 * np.log(2 / alpha)), ahead
        self.endings: list[list[str]] = [[]]
        self.moves: list[dict[str, int]] = [{}]
        self.arrive(0, strings)
        while True:
            waiting = [(n, state, c) for state, endings in enumerate(self.endings)
                       for c, n in Counter(e[:1] for e in endings).items() if c and c not in self.moves[state]]
            if not waiting:
                break
            _, state, c = max(waiting)
            following = [e[1:] for e in self.endings[state] if e[:1] == c]
            same = [i for i, endings in enumerate(self.endings) if self.alike(endings, following, ahead)]
            if not same:
                self.endings.append([])
                self.moves.append({})
            target = max(same, key=lambda i: self.likelihood(i, following)) if same else len(self.moves) - 1
            self.moves[state][c] = target
            self.arrive(target, following)

    def arrive(self, state: int, endings: Iterable[str]) -> None:
        """Add endings to a state and to all that they lead to."""
        pending = [(state, e) for e in endings]
        while pending:
            state, ending = pending.pop()
            self.endings[state].append(ending)
            if ending[:1] in self.moves[state]:
                pending.append((self.moves[state][ending[0]], ending[1:]))

    def alike(self, some: list[str], others: list[str], ahead: int) -> bool:
        n, m = Counter(e[:1] for e in some), Counter(e[:1] for e in others)
        allowed = self.slack * (len(some) ** -0.5 + len(others) ** -0.5)
        if any(abs(n[c] / len(some) - m[c] / len(others)) > allowed for c in n | m):
            return False
        return ahead == 0 or all(self.alike([e[1:] for e in some if e[:1] == c], [e[1:] for e in others if e[:1] == c],
                                            ahead - 1) for c in n & m if c)

    def likelihood(self, state: int, endings: list[str]) -> float:
        """The log-likelihood of the next characters of ``endings`` in a state."""
        shares = log_shares(self.endings[state])
        return sum(shares[symbol(e)] for e in endings)


def symbol(ending: str) -> int:
    """The number of the next character; the end has the last one."""
    return SYMBOLS.index(ending[0]) if ending else len(SYMBOLS)


def log_shares(endings: list[str]) -> np.ndarray:
    """Logarithms of the shares of each next character, with one further, evenly spread observation."""
    counts = np.bincount([symbol(e) for e in endings], minlength=len(SYMBOLS) + 1)
    return np.log((counts + 1 / len(counts)) / (len(endings) + 1))


@dataclass
class Formats:
    """All automata in one table: the next state and the log-likelihood by state and symbol.

    A character that never followed a state leads to a state of its
    automaton that knows only how frequent characters are, and halves the
    likelihood with each, as the text no longer follows the format.
    """

    kinds: list[str]
    ordinary: np.ndarray
    first: np.ndarray
    next: np.ndarray
    log: np.ndarray

    def score(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of the likeliest credential format, its lead over ordinary strings) per run."""
        likelihood = self.likelihoods(runs)
        secret = np.where(self.ordinary, -np.inf, likelihood)
        return secret.argmax(1), secret.max(1) - likelihood[:, self.ordinary].max(1)

    def likelihoods(self, runs: list[str]) -> np.ndarray:
        """The log-likelihood of each run by kind, stepping through all runs at a time."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        lengths = np.array([len(runs[i]) for i in order])
        codes = np.frombuffer("".join(runs[i] for i in order).encode(), np.uint8)
        starts, number = np.cumsum(lengths) - lengths, np.zeros(128, np.int64)
        number[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
        state = np.tile(self.first, (len(runs), 1))
        total = np.zeros(state.shape)
        active = len(runs)
        for t in range(lengths[0] if active else 0):
            while lengths[active - 1] <= t:
                active -= 1
            at = state[:active], number[codes[starts[:active] + t]][:, None]
            total[:active] += self.log[at]
            state[:active] = self.next[at]
        out = np.empty_like(total)
        out[order] = total + self.log[state, -1]
        return out


def infer_formats(labelled: Iterable[tuple[str, str]] | None = None, ordinary: Iterable[str] = tuple(ORDINARY)) -> Formats:
    """Learn one automaton per kind from (kind, string) rows, by default the built-in made-up ones.

    The kinds in ``ordinary`` are those of strings that are no credentials.
    The table is small; it is learned on the driver.  Characters that
    credentials don't hold part a string in two.
    """
    by_kind: dict[str, list[str]] = {}
    for kind, text in labelled or labelled_strings():
        by_kind.setdefault(kind, []).extend(re.findall(r"[A-Za-z0-9+/_.=-]+", text))
    first, moves, logs = [], [], []
    for strings in by_kind.values():
        automaton, base = Automaton(strings), len(moves)
        unknown = base + len(automaton.moves)
        first.append(base)
        for endings, known in zip(automaton.endings, automaton.moves):
            moves.append([base + known[c] if c in known else unknown for c in SYMBOLS])
            logs.append(log_shares(endings))
        moves.append([unknown] * len(SYMBOLS))
        logs.append(log_shares([s[i:] for s in strings for i in range(len(s) + 1)]) - np.log(2))
    return Formats(list(by_kind), np.isin(list(by_kind), list(ordinary)), np.array(first), np.array(moves), np.array(logs))


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) in code points, leftmost and non-overlapping per kind."""
    spans, lower = [], text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        spans = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    for run in RUN.finditer(text):
        for kind, pattern, least in (("access", ACCESS, 16), ("hex", HEX, 32)):
            spans += [(kind, run.start() + m.start(), run.start() + m.end(), m[0])
                      for m in pattern.finditer(run[0]) if m.end() - m.start() >= least]
    return spans


def find_spans(texts: list[str | None], formats: Formats, least_score: float) -> list[list[dict]]:
    """All spans of each text by start, then kind, those of the patterns first."""
    found = [pattern_spans(t) if t else [] for t in texts]
    rows = [(i, *span, True) for i, spans in enumerate(found) for span in spans]
    for i, text in enumerate(texts):
        rows += [(i, "", *m.span(), m[0], False) for m in RUN.finditer(text or "")
                 if not any(s < m.end() and m.start() < e for _, s, e, _ in found[i])]
    out: list[list[dict]] = [[] for _ in texts]
    for (i, kind, start, end, _, pattern), best, score in zip(rows, *formats.score([r[4] for r in rows])):
        if pattern or score >= least_score:
            out[i].append({"kind": kind or formats.kinds[best], "start": start, "end": end, "pattern": pattern,
                           "score": float(score)})
    return [sorted(spans, key=lambda s: (s["start"], not s["pattern"], PATTERNS.index(s["kind"]) if s["pattern"] else 0))
            for spans in out]


def find_credentials(docs: DataFrame, formats: Formats, id_col: str = "doc_id", text_col: str = "text",
                     least_score: float = 10.0) -> DataFrame:
    """(id, spans) per row of ``docs``: kind, start and end in code points, whether a pattern found it, and a score.

    The score is how much likelier the best format makes the value than
    ordinary strings are, as a logarithm.  Runs of at least 16 credential
    characters count from ``least_score`` on; those that touch a span of a
    pattern are left out, and spans of patterns count at any score.  Null and
    empty texts have no spans.  Other columns are neither read nor returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch[id_col], "spans": find_spans(list(batch[text_col]), formats, least_score)})

    return docs.select(id_col, text_col).mapInPandas(search, f"`{id_col}` {id_type}, spans {SPANS_TYPE}")
