"""Placement, mixing, contamination, token blocks and neighbours on small tables."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from made_up_texts import prose
from tessera.llm import contamination, mixing, neighbours, placement, queries, token_blocks
from tessera.llm.common import stored
from tessera.session import new_output_dir


def test_placement_is_even_and_moves_little():
    shards = [f"s{i}" for i in range(10)]
    before, after = placement.fill_table(shards, 10_007), placement.fill_table(shards[:-1], 10_007)
    assert max(Counter(before.tolist()).values()) - min(Counter(before.tolist()).values()) <= 1
    stayed = before != 9
    assert (before[stayed] == after[stayed]).mean() > 0.7
    with pytest.raises(ValueError):
        placement.fill_table(shards, 100)


def test_placement_and_written_shards(spark, odd_docs):
    shards = ["a", "b", "c"]
    rows = placement.place(odd_docs, shards, size=101).collect()
    assert len(rows) == 10 and len({r["shard"] for r in rows if r["doc_id"] == 6}) == 1
    assert placement.place(odd_docs.limit(0), shards, size=101).count() == 0
    path = new_output_dir(spark, "shards")
    placement.write_shards(odd_docs.where("doc_id is not null"), path, shards, size=101)
    assert spark.read.parquet(path).count() == 9


def test_mixing_reaches_target_weights(make_docs):
    docs = make_docs([prose(i, 20) for i in range(3000)], sources=["big"] * 2700 + ["small"] * 300)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()
    size = Counter()
    for r in mixed:
        size[r["source"]] += len(r["text"])
    assert 0.45 < size["small"] / sum(size.values()) < 0.55
    assert mixed == mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()
    ids = [r["doc_id"] for r in mixed]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1


def test_mixing_draws_for_each_text_without_an_id(spark, make_docs):
    docs = make_docs([prose(i, 20) for i in range(400)], ids=[None] * 400, sources=["web"] * 200 + ["book"] * 200)
    counts = Counter(r["text"] for r in mixing.mix_sources(docs).collect())
    assert 300 < sum(counts.values()) < 500 and 200 < len(counts) < 320


def test_repeated_windows_of_numbers(spark, make_docs):
    numbers = " ".join(map(str, range(1000, 1060)))
    item = "How many of these numbers are prime and how many are even: " + numbers
    docs = make_docs([" ".join(map(str, range(4000))), f"{prose(1, 40)} {item}"])
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert [r["doc_id"] for r in contamination.find_contamination(docs, items).collect()] == [1]


def test_poisson_steps(spark):
    from math import exp, factorial
    got = spark.range(1).select(mixing.poisson_steps(mixing.F.lit(2.5))).first()[0]
    assert np.allclose(got[:8], np.cumsum([exp(-2.5) * 2.5 ** k / factorial(k) for k in range(8)]))


def test_mixing_odd_rows(odd_docs):
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(odd_docs, {}).where("length(text) > 0").count() == 0
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_contamination_with_other_values(spark, make_docs):
    item = ("A train leaves the old station at 9 and travels 120 km before the driver Anna stops, "
            "then it travels 120 km more and the driver Anna rests")
    changed = item.replace("120", "75").replace("Anna", "Omar").replace("at 9", "at 11")
    mangled = item.replace("120 km before", "75 km before").replace("driver Anna stops", "driver Omar stops")
    docs = make_docs([prose(1, 30) + " " + item + " " + prose(2, 30), "So " + changed + ".", mangled, prose(3, 400),
                      item.upper(), " ".join(item.split()[:6])])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(4, 30))], "item_id int, text string")
    found = {r["doc_id"]: r for r in contamination.find_contamination(docs, items).collect()}
    assert set(found) >= {0, 1} and not set(found) & {2, 3, 5} and {r["item_id"] for r in found.values()} == {1}
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, items).collect()} >= {2, 3, 5}


def test_contamination_with_parallel_clauses_and_several_copies(spark, make_docs):
    clauses = [f"{name} buys {n} red apples" for name, n in zip(("Tom", "Ann", "Ben", "Eva", "Max", "Ida"), range(3, 15, 2))]
    parallel = " and ".join(clauses) + ". How many apples do they buy?"
    route = ("A train leaves the old station at 9 and travels 120 km before the driver Anna stops, "
             "then it travels 120 km more and the driver Anna rests")
    changed = route.replace("120", "75").replace("Anna", "Omar").replace("at 9", "at 11")
    longer = [t.replace("old station", "old and very grey station").replace("km more", "km or so more") for t in (route, changed)]
    docs = make_docs([parallel, f"{prose(1, 30)} {parallel} {prose(2, 30)}", f"{route}. {prose(3, 20)} {changed}.",
                      parallel.replace("and Eva", "and then Eva"), f"{longer[0]}. {prose(4, 20)} {longer[1]}."])
    items = spark.createDataFrame([(1, parallel), (2, route)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in contamination.find_contamination(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 2), (3, 1), (4, 2)}
    assert found[0, 1]["share"] == found[0, 1]["consistency"] == found[2, 2]["consistency"] == 1


def test_contamination_odd_rows(odd_docs):
    items = odd_docs.selectExpr("doc_id item_id", "text").where("length(text) < 1000")
    found = contamination.find_contamination(odd_docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(a, b) for a in (6, 8) for b in (6, 8)}
    assert contamination.find_contamination(odd_docs, items.limit(0)).count() == 0
    assert contamination.find_contamination(odd_docs.limit(0), items).count() == 0


def test_coded_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.zipf(1.3, 5001) % 70_000, np.arange(70_000), np.zeros(3, int), np.array([], int)):
        coded = token_blocks.encode_ids(ids.astype(np.uint32))
        assert (token_blocks.decode_ids(*coded, len(ids)) == ids).all()


def test_token_blocks_round_trip(spark, make_docs):
    from tokenizers import Tokenizer
    texts = [None, "", " a", "a  b \n\t c", "it's, don't. é.\nñ, 中. <|endoftext|>", "a.\n\n B", *(prose(i, 60) for i in range(40))]
    path = new_output_dir(spark, "blocks")
    token_blocks.write_token_blocks(make_docs(texts).repartition(3), path, queries.tokenizer_file(), block_ids=500,
                                    part_chars=4000)
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    rows = sorted(token_blocks.read_token_blocks(spark, path).collect())
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_blocks.END_ID]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["start"] == start
        start += len(ids)


def test_pipeline_tokens_keep_the_mixed_order(spark, make_docs):
    docs = make_docs([prose(i, 20) for i in range(300)])
    mixed = stored(mixing.mix_sources(docs).repartition(3, "text"), "mixed")
    in_order = [r["doc_id"] for r in mixed.orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    tokens = corpus_pipeline.encode_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in tokens] == in_order != sorted(in_order)


def test_token_digest_of_odd_rows(odd_docs):
    rows = token_blocks.token_digest(odd_docs, queries.tokenizer_file()).collect()
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert len(rows) == 10 and {r["doc_id"] for r in rows if r["ids_crc32"] == end} == {0, 1}
    assert token_blocks.token_digest(odd_docs.limit(0), queries.tokenizer_file()).count() == 0


def test_exact_neighbours_with_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 60)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) * rng.uniform(0.5, 2, (200, 1))).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 6, 1), (202, [1.0, None] * 3, 1), (203, [float("nan")] * 6, 1), (204, [1.0], 1),
           (205, [1.0] * 7, 1),
           (None, [1.0] * 6, 1), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest_neighbours(table, "id % 10 = 0", k=5, factor=1.0).collect()
    exact = vectors.astype(float)
    for q in range(0, 200, 10):
        products = (exact * exact[q]).sum(1)
        wanted = [i for i in np.lexsort((np.arange(200), -products)) if i != q][:5]
        assert [r["vec_id"] for r in sorted(found) if r["query_id"] == q] == wanted
    assert neighbours.nearest_neighbours(table.limit(0), "id % 10 = 0").count() == 0


def test_pipeline_over_stored_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.read_table(spark, tables, "documents")
    result = corpus_pipeline.run(spark, tables)
    assert 0 < result.count() and result.join(docs, "doc_id", "left_anti").count() == 0


def test_word_encoder_equals_direct_encoding_of_odd_texts():
    from tokenizers import Tokenizer
    pieces = ["a", "Bc", " ", "  ", "\n", "\t", "\r", ".", ",", "'s", "12", "é", "́", "\xa0", "　", "中", "Ġ",
              "<|endoftext|>", "\U0001f600", "\x00", "\x1c", "-", " word", " été", "%%%", "\n\n", "ª"]
    rng = np.random.default_rng(4)
    texts = [None, *("".join(rng.choice(pieces, rng.integers(12))) for _ in range(6000))]
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for cache_words in (50, 10_000):
        encoder = token_blocks.WordEncoder(content, cache_words)
        found = [ids for i in range(0, len(texts), 300) for ids in encoder.encode(texts[i:i + 300])]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted
