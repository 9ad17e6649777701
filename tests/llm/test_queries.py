"""The corpus jobs over stored tables, each checked against a plain version of what it returns."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import queries
from tessera.llm.pii import passes_luhn

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    return {r["doc_id"]: r for r in queries.read_table(spark, TABLES, "documents").collect()}


def rows_of(job, spark):
    rows = job(spark, TABLES).collect()
    return {r["doc_id"]: r for r in rows}, len(rows)


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("job, label, parts, part", [(queries.quality_scores, "quality", 3, 1), (queries.toxicity_scores, "toxic", 5, 0)])
def test_scores_of_held_out_documents(spark, docs, job, label, parts, part):
    rows, n = rows_of(job, spark)
    assert n == len(docs) and rows.keys() == docs.keys()
    for r in rows.values():
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) and r["held_out"] == (crc(r["doc_id"]) % parts == part)
    labels = {r["doc_id"]: r[label] for r in queries.read_table(spark, TABLES, "labels").collect()}
    known = [r["predicted"] == labels[i] for i, r in rows.items() if r["held_out"] and labels.get(i) is not None]
    assert np.mean(known) > 0.75


def test_languages_of_held_out_documents(spark, docs):
    rows, n = rows_of(queries.document_languages, spark)
    assert n == len(docs)
    held_out = [r for r in rows.values() if r["held_out"]]
    assert {r["doc_id"] for r in held_out} == {i for i in docs if crc(i) % 5 == 0}
    assert np.mean([r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in held_out if r["lang_pred"] != "und"]) > 0.9
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, docs[i]["text"] or ""))) for i, r in rows.items())


def check_spans(rows, docs, find, by_start):
    """Pattern counts, the digest of the patterns' spans, and that the listed spans hold them."""
    for i, r in rows.items():
        spans = [s for s in find(docs[i]["text"] or "")]
        kinds = [c[2:] for c in r.__fields__ if c.startswith("n_")]
        spans.sort(key=lambda s: (s[1], kinds.index(s[0])) if by_start else (kinds.index(s[0]), s[1]))
        listed = [":".join(map(str, s)) for s in spans]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert r["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))


def test_personal_data(spark, docs):
    def find(text):
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("card", r"[0-9]([ -]?[0-9])+"),
                              ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    yield kind, *m.span()
    check_spans(rows_of(queries.personal_data, spark)[0], docs, find, by_start=False)


def test_credentials(spark, docs):
    def find(text):
        for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text):
            if len(m[2]) >= 8:
                yield "assign", *m.span()
        for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
            yield from ((kind, *m.span()) for m in re.finditer(pattern, text) if len(m[0]) >= least)
    check_spans(rows_of(queries.credential_spans, spark)[0], docs, find, by_start=True)


def test_near_duplicate_groups(spark, docs):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(r["text"]) for i, r in docs.items()}
    group = {i: i for i in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows, n = rows_of(queries.near_duplicate_groups, spark)
    assert n == len(docs)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in docs}


def test_token_checksums(spark, docs):
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    rows, n = rows_of(queries.token_checksums, spark)
    assert n == len(docs)
    for i in sorted(docs):
        ids = np.array([*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_neighbours_found_of_all(spark):
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in queries.read_table(spark, TABLES, "embeddings").collect()}
    ids = np.array(sorted(vectors))
    matrix, found, wanted = np.array([vectors[i] for i in ids]), {}, 0
    for r in queries.embedding_neighbours(spark, TABLES).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert found.keys() == {i for i in vectors if i % 20 == 0}
    for q in found:
        order = [i for i in ids[np.lexsort((ids, -(matrix @ vectors[q])))] if i != q][:20]
        assert len(found[q]) == len(order)
        wanted += len(found[q] & set(order)) / len(order)
    assert wanted / len(found) >= 0.9


def test_tampered_documents(spark, docs):
    rows, n = rows_of(queries.tampered_documents, spark)
    assert n == len(docs) and len({r["root"] for r in rows.values()}) == 1
    for i, r in rows.items():
        changed = crc(i) % 3 == 0 and re.search("[A-Z]", docs[i]["text"] or "")
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not changed)


def test_restored_texts(spark, docs):
    rows, n = rows_of(queries.fill_middle_checksums, spark)
    assert n == len(docs)
    assert all(r["restored_sha256"] == sha256((docs[i]["text"] or "").encode()).hexdigest() for i, r in rows.items())
