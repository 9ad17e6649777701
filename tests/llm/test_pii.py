"""Personal data in made-up texts; all names, numbers and keys are invented."""

import re

import pytest
from hypothesis import given, settings, strategies as st

from tessera.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly(text):
    """The same patterns, searched the slow and obvious way."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


@settings(max_examples=400, deadline=None)
@given(st.text("0129.@+-() aé%", max_size=60))
def test_patterns_equal_a_plain_search(text):
    assert sorted(pii.pattern_spans(text)) == sorted(plainly(text))


@pytest.fixture(scope="module")
def model():
    return pii.fit_shape_field()


def test_model_adds_what_patterns_miss(model):
    text = 'Mail é@x ana@example.org or phone 555-0177; token = "1f2e3d4c5b6a79880716253443526170a1b2c3d4" since 2019.'
    found = [(s["kind"], text[s["start"]:s["end"]], s["pattern"]) for s in pii.find_spans([text], model)[0]]
    assert found == [("email", "ana@example.org", True), ("phone", "555-0177", False),
                     ("secret", "1f2e3d4c5b6a79880716253443526170a1b2c3d4", False)]


def test_decoding_is_the_best_path(model):
    import itertools
    import numpy as np
    emit = np.random.default_rng(2).normal(size=(4, len(pii.LABELS)))
    best = max(itertools.product(range(len(pii.LABELS)), repeat=4), key=lambda p: sum(
        emit[i, k] for i, k in enumerate(p)) + sum(model.move[a, b] for a, b in zip(p, p[1:])))
    assert [p.tolist() for p in model.decode([emit, emit[:1]])] == [list(best), [int(emit[0].argmax())]]


def test_odd_rows(odd_docs, model):
    rows = pii.find_personal_data(odd_docs, model).collect()
    assert len(rows) == 10 and all(r["spans"] == [] for r in rows)
    assert pii.find_personal_data(odd_docs.limit(0), model).count() == 0
