"""Credentials in made-up texts; all keys and passwords are invented."""

import re

import pytest
from hypothesis import given, settings, strategies as st

from made_up_texts import prose
from tessera.llm import credentials
from tessera.llm.credential_examples import LAYOUTS, labelled_strings


@pytest.fixture(scope="module")
def formats():
    return credentials.infer_formats()


def plainly(text):
    """The same patterns, searched the slow and obvious way."""
    for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text):
        if len(m[2]) >= 8:
            yield "assign", *m.span()
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
        yield from ((kind, *m.span()) for m in re.finditer(pattern, text) if len(m[0]) >= least)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["token", "API_key", "passwd", "Secret", " ", "=", ":", '"', "é", "K", "abcdef", "0123456789", "AKIA",
                                 "AB12CD34EF56", "aa" * 16, "-", "x", "\n"]), max_size=14).map("".join))
def test_patterns_equal_a_plain_search(text):
    assert sorted(s[:3] for s in credentials.pattern_spans(text)) == sorted(plainly(text))


def test_new_credentials_are_told_from_ordinary_strings(formats):
    kinds, texts = zip(*labelled_strings(100, seed=3))
    best, score = formats.score(list(texts))
    assert [s >= 10 for s in score] == [kind in LAYOUTS for kind in kinds]
    right = [formats.kinds[b] == kind for b, kind in zip(best, kinds) if kind in LAYOUTS]
    assert sum(right) > 0.95 * len(right)


def test_inferred_automaton_keeps_the_fixed_part_and_loops_over_the_rest():
    automaton = credentials.Automaton([f"ab-{n:08d}" for n in range(0, 99_999_999, 1_234_567)])
    state = 0
    for c in "ab-":
        assert list(automaton.moves[state]) == [c]
        state = automaton.moves[state][c]
    assert len(automaton.moves) < 10 and set("0123456789") <= set().union(*automaton.moves[state:])


def test_scores_equal_a_walk_through_the_table(formats):
    runs = ["AKIA" * 5, "x", "0a" * 40, "", "mother-in-law"]
    for run, found in zip(runs, formats.likelihoods(runs)):
        for first, score in zip(formats.first, found):
            total, state = 0.0, first
            for c in run:
                total += formats.log[state, credentials.symbol(c)]
                state = formats.next[state, credentials.symbol(c)]
            assert total + formats.log[state, -1] == pytest.approx(score)


def test_spans(formats):
    key = next(text for kind, text in labelled_strings(1, seed=5) if kind == "personal_token")
    text = f'Été: use {key}, or token = "0123abcd" and {"0f" * 20}.'
    spans = credentials.find_spans([text], formats, 10.0)[0]
    assert [(s["kind"], text[s["start"]:s["end"]], s["pattern"]) for s in spans] == [
        ("personal_token", key, False), ("assign", 'token = "0123abcd', True), ("hex", "0f" * 20, True)]


def test_odd_rows(odd_docs, make_docs, formats):
    rows = credentials.find_credentials(odd_docs, formats).collect()
    assert len(rows) == 10 and all(r["spans"] == [] for r in rows)
    assert credentials.find_credentials(odd_docs.limit(0), formats).count() == 0
    assert credentials.find_credentials(make_docs([prose(i, 500) for i in range(20)]), formats).where("size(spans) > 0").count() == 0
