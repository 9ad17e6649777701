"""Census loading and profiling jobs.

Two loaders feed every census job:

* the strict load keeps every row, cleans text, strips label dots, encodes
  ``income_target`` and fails on any label that maps to no class;
* the lenient load drops rows without a country, keeps missing work class
  and occupation as ``Unknown`` and flags exact ``>50K`` labels in
  ``income_bin`` (so ``>50K.`` counts as 0).

Text rule (both loaders): trim surrounding Unicode white space, tabs
included, then the empty string, ``?`` and the usual NA spellings become
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import MISSING_MARKERS, WHITE_SPACE_CLASS, trim_unicode
from tessera.operators import summarize
from tessera.operators.clean import (binarize, check_labels, clean_strings, drop_missing,
                                     fill_missing, label_expr, normalize_columns, require_columns,
                                     strip_suffix, unmapped_labels)
from tessera.plans.census_sql import (LENIENT_CTE, STRICT_CTE, TEXT_COLUMNS, duck_trim,
                                      sql_list)
from tessera.sources.tables import read_table

# Census columns in file order.
CENSUS_COLUMNS = ("age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "relationship", "race", "sex",
                  "capital_gain", "capital_loss", "hours_per_week", "native_country",
                  "income")
MEASURES = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
            "hours_per_week")
# The five measures of the statistical report.
REPORT_MEASURES = ("age", "education_num", "hours_per_week", "capital_gain", "capital_loss")
INCOME_CLASSES = {"<=50K": 0, ">50K": 1}
# Files write some names with hyphens.
HEADER_NAMES = {c.replace("_", "-"): c for c in CENSUS_COLUMNS if "_" in c}
TEXT_AND_LABEL = TEXT_COLUMNS + ("income",)
LOADED_COLUMNS = ("row_id",) + CENSUS_COLUMNS


def persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "persons")


def clean_census_text(df: DataFrame) -> DataFrame:
    """Apply the text rule to the nine text columns; income keeps its dots."""
    return clean_strings(df, list(TEXT_AND_LABEL), MISSING_MARKERS)


def strict_load(raw: DataFrame, check: bool = True) -> DataFrame:
    """Strictly loaded census rows with ``income_target``.

    Raises ``MissingColumnsError`` when a census column is absent and, with
    ``check``, ``UnmappedLabelsError`` listing the sorted unknown labels.
    """
    raw = require_columns(normalize_columns(raw, HEADER_NAMES), CENSUS_COLUMNS)
    df = strip_suffix(clean_census_text(raw), "income", ".")
    df = df.select(*[F.col(c) for c in LOADED_COLUMNS],
                   label_expr("income", INCOME_CLASSES).alias("income_target"))
    if check:
        check_labels(df, "income", INCOME_CLASSES)
    return df


def lenient_load(raw: DataFrame) -> DataFrame:
    """Leniently loaded census rows with ``income_bin``."""
    raw = require_columns(normalize_columns(raw, HEADER_NAMES), CENSUS_COLUMNS)
    df = drop_missing(clean_census_text(raw), ["native_country"])
    df = fill_missing(df, ["workclass", "occupation"], "Unknown")
    return binarize(df.select(*LOADED_COLUMNS), "income", ">50K", "income_bin")


def census_strict_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict load of the persons table; fails on unknown labels."""
    return strict_load(persons(spark, base_dir))


def census_lenient_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient load of the persons table."""
    return lenient_load(persons(spark, base_dir))


def census_clean_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """row_id and the nine text columns under the text rule (dots kept)."""
    raw = persons(spark, base_dir)
    return clean_census_text(raw).select("row_id", *TEXT_AND_LABEL)


def repeated_people(raw: DataFrame) -> DataFrame:
    """Rows whose fifteen census values occur under another row_id as well.

    Groups are counted with a map-side phase and joined back, so a person
    stored very often is never gathered in one task.
    """
    rows = strip_suffix(clean_census_text(raw), "income", ".").select(
        "row_id", F.struct(*CENSUS_COLUMNS).alias("person"))
    groups = (rows.groupBy("person").agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
                  .filter(F.col("copies") > 1))
    return rows.join(groups, "person").select("row_id", "first_row_id", "copies")


def census_repeated_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People stored more than once under different row ids."""
    return repeated_people(persons(spark, base_dir))


def quality_report(raw: DataFrame, cols=TEXT_AND_LABEL) -> DataFrame:
    """Per raw text column: rows, nulls, missing markers, padded values and
    values with a trailing dot.  One aggregate for all columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    pad = rf"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$"
    for c in cols:
        x = F.col(c)
        t = trim_unicode(x)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"),
                 F.count_if(t.isin(*MISSING_MARKERS)).alias(f"{c}__markers"),
                 F.count_if(x.rlike(pad)).alias(f"{c}__padded"),
                 F.count_if(t.endswith(".")).alias(f"{c}__dotted")]
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"),
                     F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__markers").alias("markers"),
                     F.col(f"{c}__padded").alias("padded"),
                     F.col(f"{c}__dotted").alias("dotted")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def census_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts of the raw census text columns."""
    return quality_report(persons(spark, base_dir))


def census_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the strictly loaded table."""
    return summarize.table_shape(census_strict_load(spark, base_dir))


def census_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the census columns that have nulls after strict cleaning."""
    return summarize.null_counts(census_strict_load(spark, base_dir), list(CENSUS_COLUMNS))


def census_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every non-null value of each text column and income."""
    return summarize.value_counts(census_strict_load(spark, base_dir), list(TEXT_AND_LABEL))


def census_positive_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and percent of people with income above 50K."""
    return summarize.positive_rate(census_strict_load(spark, base_dir), "income_target")


def census_cohort_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each measure per income class."""
    return summarize.cohort_means(census_strict_load(spark, base_dir), list(MEASURES),
                                  "income_target")


def load_profile(strict: DataFrame) -> DataFrame:
    """Shape, null counts and label counts of a strictly loaded table as
    ``(metric, name, value)`` rows."""
    shape = summarize.table_shape(strict)
    shape_rows = shape.select(F.inline(F.array(
        F.struct(F.lit("rows").alias("metric"), F.lit("").alias("name"),
                 F.col("rows").alias("value")),
        F.struct(F.lit("columns").alias("metric"), F.lit("").alias("name"),
                 F.col("columns").alias("value")))))
    nulls = summarize.null_counts(strict, list(CENSUS_COLUMNS)).select(
        F.lit("nulls").alias("metric"), F.col("column").alias("name"),
        F.col("nulls").alias("value"))
    labels = (strict.groupBy("income").agg(F.count(F.lit(1)).alias("value"))
              .select(F.lit("label").alias("metric"), F.col("income").alias("name"), "value"))
    return shape_rows.unionByName(nulls).unionByName(labels)


def census_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the strictly loaded table (fails like the strict load)."""
    return load_profile(census_strict_load(spark, base_dir))


def census_rate_by_all_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-income share of every level of every text column, one shuffle."""
    return summarize.rate_by_levels(census_lenient_load(spark, base_dir),
                                    list(TEXT_COLUMNS), "income_bin")


def income_rate_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-income share per education level, lowest first."""
    return summarize.rate_by_group(census_lenient_load(spark, base_dir), "education",
                                   "income_bin")


def top_education_by_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The education level with the highest high-income share."""
    return summarize.top_group(income_rate_by_education(spark, base_dir), "education")


def census_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education against marital status with zero cells."""
    return summarize.crosstab(census_lenient_load(spark, base_dir), "education",
                              "marital_status")


def census_unmapped_from_rows(rows: DataFrame) -> DataFrame:
    """Unmapped income labels of scanned census rows with their row counts.

    The label is trimmed, ``?`` or empty becomes null and trailing dots are
    removed; anything but the two classes, null included, is unmapped.
    """
    t = trim_unicode(F.col("income"))
    label = F.rtrim(F.when(~t.isin("?", ""), t), F.lit("."))
    return unmapped_labels(rows.select(label.alias("income")), "income", INCOME_CLASSES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the jobs above.

CENSUS_STRICT_LOAD_SQL = f"WITH {STRICT_CTE} SELECT * FROM strict"

CENSUS_LENIENT_LOAD_SQL = f"WITH {LENIENT_CTE} SELECT * FROM lenient"

CENSUS_REPEATED_PEOPLE_SQL = f"""
WITH {STRICT_CTE},
g AS (SELECT row_id, min(row_id) OVER p AS first_row_id, count(*) OVER p AS copies
      FROM strict WINDOW p AS (PARTITION BY {", ".join(CENSUS_COLUMNS)}))
SELECT * FROM g WHERE copies > 1
"""

CENSUS_CLEAN_STRINGS_SQL = f"""
WITH {STRICT_CTE}
SELECT row_id, {", ".join(TEXT_COLUMNS)}, s.income FROM strict_clean s
"""


def _quality_branch(c: str) -> str:
    t = duck_trim(c)
    pad = r"'^[\s\p{Z}\x{0B}\x{85}]|[\s\p{Z}\x{0B}\x{85}]$'"
    return (f"SELECT '{c}' AS column, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {t} IN ({sql_list(MISSING_MARKERS)})) AS markers, "
            f"count(*) FILTER (WHERE regexp_matches({c}, {pad})) AS padded, "
            f"count(*) FILTER (WHERE ends_with({t}, '.')) AS dotted FROM persons")


CENSUS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_branch(c) for c in TEXT_AND_LABEL)

CENSUS_TABLE_SHAPE_SQL = f"WITH {STRICT_CTE} SELECT count(*) AS rows, 17::BIGINT AS columns FROM strict"

CENSUS_NULL_COUNTS_SQL = f"""
WITH {STRICT_CTE}, n AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM strict" for c in CENSUS_COLUMNS)})
SELECT "column", nulls FROM n WHERE nulls > 0
"""

CENSUS_VALUE_COUNTS_SQL = f"""
WITH {STRICT_CTE}, m AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column, {c} AS value FROM strict" for c in TEXT_AND_LABEL)})
SELECT "column", value, count(*) AS count FROM m WHERE value IS NOT NULL
GROUP BY "column", value ORDER BY "column", count DESC, value
"""

CENSUS_POSITIVE_RATE_SQL = f"""
WITH {STRICT_CTE} SELECT count(*) AS rows, 100 * avg(income_target) AS positive_pct FROM strict
"""

CENSUS_COHORT_MEANS_SQL = f"""
WITH {STRICT_CTE}
SELECT income_target, count(*) AS rows, {", ".join(f"avg({c}) AS {c}" for c in MEASURES)}
FROM strict GROUP BY income_target
"""

CENSUS_LOAD_PROFILE_SQL = f"""
WITH {STRICT_CTE}, n AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS name, count(*) FILTER (WHERE {c} IS NULL) AS value FROM strict" for c in CENSUS_COLUMNS)})
SELECT 'rows' AS metric, '' AS name, count(*) AS value FROM strict
UNION ALL SELECT 'columns', '', 17
UNION ALL SELECT 'nulls', name, value FROM n WHERE value > 0
UNION ALL SELECT 'label', income, count(*) FROM strict GROUP BY income
"""

CENSUS_RATE_BY_ALL_CATEGORIES_SQL = f"""
WITH {LENIENT_CTE}, m AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column, {c} AS value, income_bin FROM lenient" for c in TEXT_COLUMNS)})
SELECT "column", value, avg(income_bin) AS rate, count(*) AS rows
FROM m WHERE value IS NOT NULL GROUP BY "column", value
"""

INCOME_RATE_BY_EDUCATION_SQL = f"""
WITH {LENIENT_CTE}
SELECT education, avg(income_bin) AS rate, count(*) AS rows FROM lenient
WHERE education IS NOT NULL GROUP BY education ORDER BY rate, education
"""

TOP_EDUCATION_BY_RATE_SQL = f"""
WITH {LENIENT_CTE}, r AS (
  SELECT education, avg(income_bin) AS rate FROM lenient
  WHERE education IS NOT NULL GROUP BY education)
SELECT education, rate FROM r ORDER BY rate DESC, education LIMIT 1
"""

CENSUS_CROSSTAB_SQL = f"""
WITH {LENIENT_CTE}, b AS (
  SELECT education, marital_status FROM lenient
  WHERE education IS NOT NULL AND marital_status IS NOT NULL),
  ea AS (SELECT DISTINCT education FROM b), mb AS (SELECT DISTINCT marital_status FROM b),
  cnt AS (SELECT education, marital_status, count(*) AS n FROM b GROUP BY ALL)
SELECT ea.education, mb.marital_status, coalesce(cnt.n, 0) AS count
FROM ea CROSS JOIN mb
LEFT JOIN cnt ON cnt.education = ea.education AND cnt.marital_status = mb.marital_status
"""
