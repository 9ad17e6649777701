"""Faulty and unusual deliveries; all file contents are made up for the tests."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera import session
from tessera.operators import association, summarize
from tessera.plans import census_stats, sales
from tessera.sources.sales_csv import sales_rows_from_lines
from tessera.sources.sales_json import records_from_files, unparsable_files


def test_json_files_that_are_not_one_array(spark):
    record = {"region": "East", "category": None, "amount": 5, "month": "2024-01", "note": "x" * 100}
    good = json.dumps([record, record | {"amount": "1,234"}])
    contents = {"good": good, "named": f" sales = {good}\n", "junk": good + " junk", "two": good + good,
                "cut": good[:-20], "object": json.dumps(record), "empty": "[]",
                "more": good + ', "k": 1', "other": f'{good}, "records": {good}', "pair": f"{good}, {good}",
                "closed": good + "]} junk"}
    files = spark.createDataFrame(list(contents.items()), "file string, content string")
    rows = records_from_files(files).orderBy("file", "position").collect()
    assert [(r.file, r.position, r.amount) for r in rows] == [
        ("good", 1, 5.0), ("good", 2, None), ("named", 1, 5.0), ("named", 2, None)]
    assert {r.file for r in unparsable_files(files).collect()} == {
        "junk", "two", "cut", "object", "more", "other", "pair", "closed"}


def test_json_file_beyond_the_size_of_one_variant(spark):
    record = '{"region":"East","amount":1,"month":"2024-01","note":"' + "x" * 1000 + '"}'
    files = spark.range(1).select(F.lit("large").alias("file"), F.concat(
        F.lit("["), F.repeat(F.lit(record + ","), 140_000), F.lit(record + "]")).alias("content"))
    assert records_from_files(files).count() == 140_001


def test_a_value_on_a_decile_edge_stays_below_it(spark):
    bins = {r.x: r.bin for r in summarize.quantile_bin(spark.range(1, 92).selectExpr("id x"), "x").collect()}
    assert bins == {x: max(0, -(-(x - 1) // 9) - 1) for x in range(1, 92)}


def test_statistics_without_a_second_class_or_any_value(spark):
    one_class = spark.range(40).selectExpr("id fnlwgt", "1 income_target")
    bins = census_stats.fnlwgt_analysis(one_class).collect()
    assert len(bins) == 10 and {b.t_stat for b in bins} == {None}
    table = spark.range(9).selectExpr("cast(id % 3 as string) a", "cast(null as string) b", "cast(id % 2 as string) y")
    ranked = association.rank_associations(table, ["b", "a"], "y").orderBy("rank").collect()
    assert [(r.column, r.v is None) for r in ranked] == [("a", False), ("b", True)]
    assert association.cramers_v_matrix(table, ["a", "b", "y"]).count() == 9
    assert association.chi_square(table, "a", "b").first().n == 0


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getConf = staticmethod(lambda: {})
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_base(Session)
