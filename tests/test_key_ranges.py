"""Tables stored by key range: an update writes only what it changes."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from table_checks import sf_dir
from tessera.plans import sales
from tessera.sources.ranges import merge_into_ranges, replace_changed_ranges

SCHEMA = "id long, v string, w string"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="tessera-ranges-")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_changed_sale_rewrites_one_range(spark):
    latest = sales.latest_records(sales.clean_sales(sales.sales_records(spark, sf_dir("sf0.001"))))
    table = fresh()
    first = replace_changed_ranges(latest, table, "record_id", bits=7)
    assert rows_of(first) == rows_of(latest) and len(first.inputFiles()) > 2
    assert set(replace_changed_ranges(latest, table, "record_id", bits=7).inputFiles()) == set(first.inputFiles())
    one = latest.agg(F.max("record_id")).first()[0]
    changed = latest.withColumn("amount", F.when(F.col("record_id") == one, -1.0).otherwise(F.col("amount")))
    second = replace_changed_ranges(changed, table, "record_id", bits=7)
    assert len(set(second.inputFiles()) - set(first.inputFiles())) == 1
    assert rows_of(second) == rows_of(changed)


def test_moved_nulls_lost_ranges_and_missing_keys_are_seen(spark):
    table = fresh()
    states = [[(1, "a", None), (-5, "b", "b"), (None, "c", None), (900, "d", "d")],
              [(1, None, "a"), (-5, "b", "b"), (None, "c", None), (900, "d", "d")],
              [(1, None, "a"), (None, None, "c")],
              []]
    for state in states:
        replace_changed_ranges(spark.createDataFrame(state, SCHEMA), table, "id", bits=4)
        again = replace_changed_ranges(spark.createDataFrame(state, SCHEMA), table, "id", bits=4)
        assert rows_of(again) == sorted(state, key=str)


def test_a_repeated_merge_changes_nothing(spark):
    table = fresh()

    def newest(stored, rows):
        return stored.unionByName(rows).groupBy("id").agg(F.max("v").alias("v"), F.max("w").alias("w"))

    def merge(version, state):
        return rows_of(merge_into_ranges(spark.createDataFrame(state, SCHEMA), table, version, "id", SCHEMA, newest, bits=4))

    assert merge(0, [(1, "a", "a"), (100, "a", "a")]) == [(1, "a", "a"), (100, "a", "a")]
    # Only the touched range comes back, with the rows it held before.
    assert merge(1, [(2, "b", "b")]) == [(1, "a", "a"), (2, "b", "b")]
    assert merge(1, [(2, "z", "z")]) == [(1, "a", "a"), (2, "b", "b")]
    assert merge(2, []) == []
