"""Row validation: rule violations and the status of each row.

A rule is a field name, an error type and a column expression that is true
when the row breaks it.  All rules of a row are evaluated in one projection;
a bad row never stops the job, it only lands on the reject side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.clean import q


@dataclass(frozen=True)
class Rule:
    field: str
    error_type: str
    broken: Column

    @property
    def code(self) -> str:
        return f"{self.field}:{self.error_type}"


def error_text(rules: Sequence[Rule]) -> Column:
    """The codes of the broken rules joined by '; ' in rule order; null when
    no rule is broken."""
    joined = F.concat_ws("; ", *[F.when(r.broken, F.lit(r.code)) for r in rules])
    return F.when(joined != "", joined)


def validate_rows(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str],
                  inputs: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per violation: ``keys..., field, error_type, input_value``.

    ``inputs`` gives the original text of each field for ``input_value``.
    """
    inputs = inputs or {}
    items = [F.when(r.broken, F.struct(
        F.lit(r.field).alias("field"), F.lit(r.error_type).alias("error_type"),
        inputs.get(r.field, F.lit(None)).cast("string").alias("input_value")))
        for r in rules]
    return df.select(*[q(k) for k in keys],
                     F.inline(F.array_compact(F.array(*items))))


def with_status(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``error`` (null when valid) and ``status`` ('valid'/'rejected')."""
    df = df.withColumn("error", error_text(rules))
    return df.withColumn("status", F.when(F.col("error").isNull(), F.lit("valid"))
                         .otherwise(F.lit("rejected")))
