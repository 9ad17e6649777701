"""Jobs without one fixed result: splits by group, scores of deliveries, column importance, run comparison."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from tessera.plans import  people, predictions
from tessera.plans.census import CENSUS_COLUMNS, census_strict_load


def check_split(rows, key):
    """No group is split; the parts of each class miss their shares by no more than its largest group."""
    places = defaultdict(set)
    for r in rows:
        places[key(r)].add((r.split, r.fold))
        assert (r.fold is None) == (r.split == "test")
    assert all(len(p) == 1 for p in places.values())
    for label in {r.income_target for r in rows}:
        here = [r for r in rows if r.income_target == label]
        largest = max(Counter(map(key, here)).values())
        sizes = Counter((r.split, r.fold) for r in here)
        train = len(here) - sizes["test", None]
        assert abs(sizes["test", None] - 0.2 * len(here)) <= largest
        assert all(abs(sizes["train", k] - train / 3) <= largest for k in range(3))


def test_copies_of_a_person_stay_together(spark):
    strict = census_strict_load(spark, sf_dir("sf0.01"))
    rows = people.copy_safe_split(strict, "income_target").collect()
    check_split(rows, lambda r: tuple(r[c] for c in CENSUS_COLUMNS))
    again = people.copy_safe_split(strict.repartition(5), "income_target").collect()
    assert {(r.row_id, r.split, r.fold) for r in rows} == {(r.row_id, r.split, r.fold) for r in again}


def test_one_person_may_hold_half_the_rows(spark):
    df = spark.range(400).selectExpr("id row_id", "if(id % 2 = 0, 1, id) age", "cast(null as string) sex",
                                     "int(id % 2 = 0 or id < 100) income_target")
    check_split(people.copy_safe_split(df, "income_target", ("age", "sex", "income_target")).collect(), lambda r: (r.age, r.income_target))
    assert people.copy_safe_split(df.limit(0), "income_target", ("age",)).count() == 0


def test_comparison_of_runs(spark):
    # Right in: both 5 times, only "a" 10 times, only "b" twice; "c" scored other people.
    rows = [(run, i, 1, int(right)) for i in range(17) for run, right in (("a", i < 15), ("b", i < 5 or i >= 15))]
    df = spark.createDataFrame([*rows, ("c", 99, 1, 1)], "run_id string, row_id long, label int, predicted int")
    found = {(r.run_a, r.run_b): r for r in predictions.run_comparison(df).collect()}
    row = found["a", "b"]
    assert (row.rows, row.only_a, row.only_b, row.better) == (17, 10, 2, "a")
    assert row.statistic == pytest.approx(49 / 12) and row.p_value == pytest.approx(0.043308, abs=1e-6)
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")} and tuple(found["a", "c"])[2:] == (0, 0, 0, 0.0, 1.0, None)


def test_comparison_equals_a_plain_count(spark):
    rows = predictions.distinct_predictions(spark, sf_dir("sf0.001")).collect()
    right = defaultdict(dict)
    for r in rows:
        right[r.run_id][r.row_id] = r.label == r.predicted
    for r in predictions.prediction_run_comparison(spark, sf_dir("sf0.001")).collect():
        a, b = right[r.run_a], right[r.run_b]
        assert (r.only_a, r.only_b) == (sum(a[i] and not b[i] for i in a.keys() & b.keys()), sum(b[i] and not a[i] for i in a.keys() & b.keys()))
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.statistic / 2)))


def test_audit_joins_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = predictions.prediction_group_audit(spark, sf_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
        executed = predictions.prediction_group_audit(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in executed[executed.index("SortMergeJoin"):]
