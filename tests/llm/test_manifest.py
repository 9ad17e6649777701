"""The Merkle manifest against a plain one, built in a few lines of Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest
from tessera.llm.manifest import build_manifest, check_leaves, leaf_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """(last node, siblings per leaf)."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, k in enumerate(at):
            run = level[k // 8 * 8:k // 8 * 8 + 8]
            paths[i] += run[:k % 8] + run[k % 8 + 1:]
            at[i] = k // 8
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


@pytest.mark.parametrize("sizes", [[1], [9], [1, 1], [700, 1, 8, 65], [3] * 20])
def test_manifest_equals_a_plain_one(spark, make_docs, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 16)
    langs = [None if k == 0 else f"l{k:02}" for k, n in enumerate(sizes) for _ in range(n)]
    docs = make_docs([f"Text é {i}" if i % 7 else None for i in range(len(langs))], langs=langs).repartition(5)
    rows = docs.withColumn("leaf", leaf_digest()).withColumn(
        "claimed", F.when(F.col("doc_id") % 3 == 0, leaf_digest(["doc_id", "source", "lang", "n_chars", F.lower("text")]))
        .otherwise(F.col("leaf")))
    found = {r["doc_id"]: r for r in check_leaves(build_manifest(rows, claimed_col="claimed")).collect()}
    by_lang = {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        by_lang.setdefault(r["lang"], []).append(r)
    trees = {lang: plain_tree([plain_leaf([r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]]) for r in group])
             for lang, group in by_lang.items()}
    root, upper = plain_tree([top for top, _ in trees.values()])
    assert len(found) == len(langs)
    for (lang, group), over in zip(by_lang.items(), upper):
        for r, path in zip(group, trees[lang][1]):
            row = found[r["doc_id"]]
            assert (row["root"], row["subroot"], row["proof"]) == (root, trees[lang][0], "".join(path + over))
            assert row["verified"] == (row["folded_root"] == root) == (r["doc_id"] % 3 > 0 or r["text"] is None)


def test_odd_rows(spark, odd_docs):
    rows = odd_docs.withColumn("leaf", leaf_digest())
    found = check_leaves(build_manifest(rows)).collect()
    assert len(found) == 10 and all(r["verified"] for r in found)
    assert check_leaves(build_manifest(rows.limit(0))).count() == 0
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") != "-1"
