"""Projections, filters and cleaning of raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import MISSING_MARKERS, clean_text, strip_trailing


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; lists them sorted."""


class UnmappedLabelsError(ValueError):
    """Raised when label values map to no class; lists them sorted."""


def q(name: str) -> Column:
    """Column by name, safe for names with hyphens or dots."""
    return F.col(f"`{name}`")


def normalize_columns(df: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Strip white space from column names, then apply ``rename``."""
    df = df.toDF(*[c.strip() for c in df.columns])
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise listing the sorted missing names."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"missing columns: {missing}")
    return df


def clean_strings(df: DataFrame, cols: Sequence[str] | None = None,
                  markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Trim Unicode white space from text columns and null missing markers.

    ``cols`` defaults to every string column.  One projection, so the whole
    cleaning runs in a single code-generated stage.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    markers = list(markers)
    return df.withColumns({c: clean_text(q(c), markers) for c in cols})


def strip_suffix(df: DataFrame, col: str, chars: str = ".") -> DataFrame:
    """Remove all trailing ``chars`` (by default dots) from ``col``."""
    return df.withColumn(col, strip_trailing(q(col), chars))


def label_expr(col: str | Column, mapping: Mapping[str, int]) -> Column:
    """Integer class of a label text through ``mapping``; unmapped is null."""
    c = q(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("int")
    for text, value in mapping.items():
        expr = F.when(c == text, F.lit(value)).otherwise(expr)
    return expr.cast("int")


def unmapped_labels(df: DataFrame, col: str, mapping: Mapping[str, int]) -> DataFrame:
    """Distinct values of ``col`` that map to no class (null included), with
    their row counts, ordered by value with null first."""
    c = q(col)
    return (df.filter(~c.isin(*mapping.keys()) | c.isNull())
              .groupBy(c.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
              .orderBy(F.col("label").asc_nulls_first()))


def check_labels(df: DataFrame, col: str, mapping: Mapping[str, int]) -> None:
    """Raise ``UnmappedLabelsError`` when any value of ``col`` is unmapped.

    Only the distinct offending values reach the driver.
    """
    bad = [r["label"] for r in unmapped_labels(df, col, mapping).select("label").collect()]
    if bad:
        shown = sorted(bad, key=lambda v: (v is not None, v or ""))
        raise UnmappedLabelsError(f"unmapped labels in {col}: {shown}")


def binarize(df: DataFrame, col: str, positive: str, out: str) -> DataFrame:
    """1 where ``col`` equals ``positive`` exactly, otherwise 0 (null too)."""
    return df.withColumn(out, q(col).eqNullSafe(F.lit(positive)).cast("int"))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any column of ``subset`` is null."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & q(c).isNotNull()
    return df.filter(cond)


def fill_missing(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace nulls in ``cols`` with ``value``, keeping missingness a level."""
    return df.withColumns({c: F.coalesce(q(c), F.lit(value)) for c in cols})


def select_cohort(df: DataFrame, predicate: Column, cols: Sequence[str]) -> DataFrame:
    """Rows satisfying ``predicate``, projected to ``cols``."""
    return df.filter(predicate).select(*[q(c) for c in cols])
