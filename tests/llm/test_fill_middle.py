"""Fill-in-the-middle examples against a plain version over Python strings."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from made_up_texts import prose
from tessera.llm.fill_middle import TextBytes, fill_in_middle, restore_texts


def plain_example(doc_id, text):
    text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(k % (len(text) + 1) for k in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    rows = restore_texts(fill_in_middle(docs)).collect()
    wanted = [(r["doc_id"], len(r["text"] or ""), *plain_example(r["doc_id"], r["text"])) for r in docs.collect()]
    assert sorted(rows, key=str) == sorted([(*w, t["text"] or "") for w, t in zip(wanted, docs.collect())], key=str)
    return {r["form"] for r in rows}


def test_examples_equal_plain_ones(make_docs):
    letters = ["a", "é", "中", "\U0001f600", "<", "S", ">", "\n", " ", "P<"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(letters, rng.integers(30))) for _ in range(400)] + ["x<P>y", "<S", prose(1, 300)]
    assert check(make_docs(texts).repartition(3)) == {"plain", "psm", "spm"}


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert fill_in_middle(odd_docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(max_size=12), max_size=8), st.integers(0, 3))
def test_index_converts_every_cut(texts, skipped):
    column = pa.array(texts, pa.string())[skipped:]
    index, texts = TextBytes(column), [t or "" for t in texts[skipped:]]
    whole = "".join(texts)
    byte_cuts = np.array([len(whole[:i].encode()) for i in range(len(whole) + 1)])
    assert (index.bytes(np.arange(len(whole) + 1)) == byte_cuts).all()
    assert (index.chars(byte_cuts) == np.arange(len(whole) + 1)).all()
