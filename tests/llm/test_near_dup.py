"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from made_up_texts import prose
from tessera.llm import near_dup
from tessera.llm.components import connected_components
from tessera.llm.sketches import shingle_hashes, similarity_sketch


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def all_pairs_components(texts, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(make_docs, percent):
    texts, base = [], [prose(i, 120 + 40 * i) for i in range(6)]
    for i, text in enumerate(base):
        texts += [edited(text, n, 31 * i + n) for n in (0, 0, 1, 1, 2, 3, 4, 6, 9)]
    # A chain: each text is close to the next, the ends are far apart.
    chain = prose(99, 300)
    for i in range(8):
        texts.append(chain := edited(chain, 3, i))
    texts += [None, "", "one two", "One  two", "three", prose(7, 40) + " " + base[0], base[1].upper()]
    docs = make_docs(texts)
    wanted, sets = all_pairs_components(dict(enumerate(texts)), percent)
    found = {r["doc_id"]: r for r in near_dup.near_duplicates(docs, percent=percent).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == wanted
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = {r["doc_id"] for r in near_dup.drop_near_duplicates(docs, percent=percent).collect()}
    assert kept == set(wanted.values())


def test_pairs_of_a_busy_document_are_each_compared_once(spark):
    sets = spark.createDataFrame([(i, [1, 2, 3, 4] + ([5] if i % 2 else [i + 10, i + 1000])) for i in range(700)],
                                 "id long, shingles array<long>")
    hub = spark.createDataFrame([(-1, [1, 2, 3, 4, 5])], sets.schema)
    pairs = spark.range(700).selectExpr("id a", "-1L b").union(spark.range(0, 700, 3).selectExpr("-1L a", "id b"))
    found = near_dup.confirmed(pairs, sets.union(hub), 80).collect()
    assert sorted(map(tuple, found)) == sorted([(i, -1) for i in range(1, 700, 2)] + [(-1, i) for i in range(3, 700, 6)])


def test_pipeline_drops_pairs_from_80_percent_on(spark, make_docs):
    words = prose(5, 124).split()
    # 120 shingles each, of which 108 are common to both: 108 / 132, or 82 percent.
    docs = make_docs([" ".join(words), " ".join(words[12:] + [f"end{i}" for i in range(12)])])
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [0]


def test_bands_miss_few_pairs():
    assert near_dup.bands_for(85) == 20
    for percent in range(30, 101):
        bands = near_dup.bands_for(percent)
        assert (1 - (percent / 100) ** (near_dup.SKETCH_SIZE // bands)) ** bands < 1e-4


def test_sketch_agreement_estimates_similarity():
    a = np.arange(1000, dtype=np.uint64) * np.uint64(7919)
    agreement = similarity_sketch(a, 600) == similarity_sketch(a[200:], 600)
    assert 0.74 < agreement.mean() < 0.86
    assert (similarity_sketch(a[:1], 64) < 2**64 - 1).all()


def test_odd_rows(odd_docs):
    rows = near_dup.near_duplicates(odd_docs).collect()
    assert len(rows) == 10
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i for i in range(6)} | {6: 6, 8: 6, None: None}
    assert sorted(r["doc_id"] or -1 for r in near_dup.drop_near_duplicates(odd_docs).collect()) == [-1, -1, 1, 2, 3, 4, 5, 6]
    assert near_dup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_long_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(100, 180)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in [*range(100, 180), 1000]}


def test_one_shingle_for_short_texts():
    assert len(shingle_hashes("a b")) == 1 and shingle_hashes("A b") == shingle_hashes("a\x0bb") and not len(shingle_hashes(None))


def test_shingle_sets_of_long_texts_are_returned_a_few_at_a_time():
    texts = [" ".join(f"w{i}x{k}" for k in range(60_000)) for i in range(20)] + [None, ""]
    frames = list(near_dup.set_frames(iter([pd.DataFrame({"id": range(22), "text": texts})]), 5))
    assert [i for frame in frames for i in frame["id"]] == list(range(22))
    assert max(sum(map(len, frame["shingles"])) for frame in frames) < near_dup.SHINGLES_AT_ONCE + 60_000
    for text, found in zip(texts, [s for frame in frames for s in frame["shingles"]], strict=True):
        assert np.array_equal(found.view(np.uint64), shingle_hashes(text))
