"""Edge cases of the operators on small tables built here, checked against
values worked out by hand or with numpy."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from tessera.operators import association as assoc
from tessera.operators import summarize
from tessera.operators.clean import (MissingColumnsError, UnmappedLabelsError, check_labels,
                                     clean_strings, require_columns)
from tessera.functions.text import nfc, trim_unicode
from tessera.plans import census
from tessera.plans.census import lenient_load, strict_load

CENSUS = ("age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
          "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
          "hours_per_week", "native_country", "income")
SCHEMA = ("row_id bigint, age bigint, workclass string, fnlwgt bigint, education string, "
          "education_num bigint, marital_status string, occupation string, "
          "relationship string, race string, sex string, capital_gain bigint, "
          "capital_loss bigint, hours_per_week bigint, native_country string, income string")


def person(row_id, workclass="Private", income="<=50K", country="Here", age=30):
    return (row_id, age, workclass, 100, "Bachelor", 13, "Wed", "Crafts", "Spouse", "A", "M",
            0, 0, 40, country, income)


def test_missing_markers_become_null(spark):
    df = spark.createDataFrame([("?",), ("NA",), ("None",), ("",), (" ? ",), ("\tx\t",),
                                ("n/a",), ("-nan",), ("keep",), (None,)], "v string")
    got = [r[0] for r in clean_strings(df, ["v"]).collect()]
    assert got == [None, None, None, None, None, "x", None, None, "keep", None]


def test_unicode_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("　a ",), ("\t b \r\n",)], "v string")
    assert [r[0] for r in clean_strings(df, ["v"]).collect()] == ["a", "b"]


def test_trim_set_is_unicode_white_space(spark):
    # Expected set derived independently: Java's ASCII \s, NEXT LINE and the
    # Unicode separator categories.
    def is_ws(ch):
        return ch in " \t\n\x0b\x0c\r\x85" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")

    chars = [chr(c) for c in range(0x3001)] + ["\u200b", "\ufeff", "\u180e"]
    rows = [(ch + "a" + ch + ch,) for ch in chars]
    got = [r[0] for r in spark.createDataFrame(rows, "v string")
           .select(trim_unicode("v")).collect()]
    want = [v.strip("".join(c for c in set(v) if is_ws(c))) for (v,) in rows]
    assert got == want


def test_nfc_composes_and_passes_ascii(spark):
    rows = [("plain ascii",), ("\u1100\u1161",), ("e\u0301",), ("Seoul \uc11c\uc6b8",),
            (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(nfc("v")).collect()]
    assert got == [None if v is None else unicodedata.normalize("NFC", v) for (v,) in rows]


def test_strict_and_lenient_labels(spark):
    raw = spark.createDataFrame([person(1, income=">50K."), person(2, income=" <=50K"),
                                 person(3, income=">50K", country="?")], SCHEMA)
    strict = {r.row_id: r.income_target for r in strict_load(raw).collect()}
    assert strict == {1: 1, 2: 0, 3: 1}
    lenient = {r.row_id: r.income_bin for r in lenient_load(raw).collect()}
    assert lenient == {1: 0, 2: 0}


def test_strict_load_lists_sorted_unknown_labels(spark):
    raw = spark.createDataFrame([person(1, income="maybe"), person(2, income="?"),
                                 person(3, income="Unknown")], SCHEMA)
    with pytest.raises(UnmappedLabelsError, match=r"\[None, 'Unknown', 'maybe'\]"):
        strict_load(raw)


def test_missing_columns_are_listed_sorted(spark):
    df = spark.createDataFrame([(1, 2)], "b long, a long")
    with pytest.raises(MissingColumnsError, match=r"\['c', 'd'\]"):
        require_columns(df, ["a", "d", "c"])


def test_null_group_key_forms_no_group(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("a", 0)], "k string, y int")
    got = summarize.rate_by_group(df, "k", "y").collect()
    assert [(r.k, r.rate, r.rows) for r in got] == [("a", 0.5, 2)]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x long")
    r = summarize.describe_numeric(df, ["x"], decimals=None).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r.std == pytest.approx(np.std([1, 2, 3, 10], ddof=1))


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 6)], "row_id long, x long")
    edges = summarize.quantile_edges(df, "x", probs=(0, 0.5, 1))
    binned = summarize.quantile_bin(df, "x", edges=edges).orderBy("x")
    assert [r.bin for r in binned.collect()] == [0, 0, 0, 1, 1]


def test_bins_merge_repeated_edges_and_keep_nulls(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(5,), (None,)], "x long")
    edges = summarize.quantile_edges(df, "x")
    assert edges == pytest.approx([0.0, 1.0, 5.0])
    bins = [r.bin for r in summarize.quantile_bin(df, "x", edges=edges).collect()]
    assert bins.count(0) == 8 and bins.count(1) == 1 and bins.count(None) == 1


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (9.0, None)],
                               "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in assoc.corr_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] == pytest.approx(1.0) and rows[("b", "a")] == pytest.approx(1.0)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in assoc.corr_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "b")] is None and rows[("a", "a")] == 1.0


def test_chi_square_without_correction(spark):
    table = [[5, 0, 2], [0, 4, 1], [3, 3, 0]]
    rows = [(f"r{i}", f"c{j}") for i, row in enumerate(table) for j, n in enumerate(row)
            for _ in range(n)]
    df = spark.createDataFrame(rows, "a string, b string")
    assert assoc.chi_square(df, "a", "b").first().chi2 == pytest.approx(10.125)


def test_chi_square_two_by_two_uses_yates(spark):
    a, b, c, d = 10, 20, 30, 15
    rows = [("x", "p")] * a + [("x", "q")] * b + [("y", "p")] * c + [("y", "q")] * d
    df = spark.createDataFrame(rows, "s string, t string")
    n = a + b + c + d
    want = n * max(abs(a * d - b * c) - n / 2, 0) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert assoc.chi_square(df, "s", "t").first().chi2 == pytest.approx(want)


def test_cramers_v_single_level_is_null(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q")], "s string, t string")
    assert assoc.cramers_v(df, "s", "t").first().v is None


def test_welch_matches_formula(spark):
    hi, lo = [5.0, 7.0, 9.0, 11.0], [1.0, 2.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(x, 1) for x in hi] + [(x, 0) for x in lo], "x double, y int")
    r = assoc.welch_ttest(df, "x", "y").first()
    s1, s0 = np.var(hi, ddof=1) / 4, np.var(lo, ddof=1) / 5
    t = (np.mean(hi) - np.mean(lo)) / math.sqrt(s1 + s0)
    dof = (s1 + s0) ** 2 / (s1 ** 2 / 3 + s0 ** 2 / 4)
    assert r.t == pytest.approx(t) and r.df == pytest.approx(dof)
    assert 0 < r.p < 0.05


def test_check_labels_passes_clean_labels(spark):
    df = spark.createDataFrame([("<=50K",), (">50K",)], "income string")
    check_labels(df, "income", {"<=50K": 0, ">50K": 1})


def test_exact_quantiles_over_many_parts(spark):
    rng = np.random.default_rng(5)
    spread, ties = rng.normal(size=3001), rng.integers(0, 4, 3001)
    df = spark.createDataFrame([(float(a), int(b) if b else None, None) for a, b in zip(spread, ties)],
                               "spread double, ties int, nothing double").repartition(5)
    probs = [0, 0.1, 0.25, 0.5, 0.77, 1]
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalescing)
    spark.conf.set(coalescing, "false")
    found = summarize.exact_quantiles(df, ["spread", "ties", "nothing"], probs)
    spark.conf.set(coalescing, before)
    assert found["spread"] == pytest.approx(np.quantile(spread, probs).tolist())
    assert found["ties"] == pytest.approx(np.quantile(ties[ties > 0], probs).tolist())
    assert found["nothing"] == []


def test_census_headers_with_spaces_and_hyphens_load_alike(spark):
    strict = census.strict_load(census.persons(spark, sf_dir("sf0.001")))
    raw = census.persons(spark, sf_dir("sf0.001"))
    renamed = raw.toDF(*[c if c == "row_id" else f" {c.replace('_', '-')}\t" for c in raw.columns])
    assert census.strict_load(renamed).exceptAll(strict).isEmpty()
