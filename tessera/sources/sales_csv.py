"""Sales CSV: UTF-8 files with a byte-order mark, CRLF line ends and the
header ``month,region,amount,category``.

``sales_rows_from_lines`` parses stored physical lines ``(file, line,
text)``; ``scan_csv_bom`` reads such files on any Hadoop path with Spark's CSV
reader.  Fields are split on commas outside double quotes, so a quoted amount
like ``"1,250"`` stays one field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import empty_to_null
from tessera.operators.positions import line_chunk, positions

SALES_FIELDS = ("month", "region", "amount", "category")
SALES_TEXT_SCHEMA = "month string, region string, amount string, category string"
BOM = "\ufeff"


def strip_line(text: Column, line: Column, all_cr: bool = False) -> Column:
    """Remove the byte-order mark from line 1 and the trailing carriage
    return (all of them with ``all_cr``)."""
    no_bom = F.when(line == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    return F.regexp_replace(no_bom, r"\r+\z" if all_cr else r"\r\z", "")


def split_fields(text: Column) -> Column:
    """The fields of a line without their quotes, split on commas outside double
    quotes, wherever in a field these stand.

    Every second piece between quotes lies inside them.  Its commas are set
    aside as line ends, which no line holds.
    """
    pieces = F.transform(F.split(text, '"'), lambda p, i: F.when(i % 2 == 1, F.translate(p, ",", "\n")).otherwise(p))
    return F.transform(F.split(F.array_join(pieces, ""), ","), lambda field: F.translate(field, "\n", ","))


def sales_rows_from_lines(lines: DataFrame, all_cr: bool = False) -> DataFrame:
    """``(file, row, month, region, amount, category)`` text rows.

    Line 1 (the header) and empty lines give no row; the remaining lines are
    numbered 1, 2, ... per file in line order, with a skew-safe positional
    rank so a huge file is not ranked by one task.
    """
    text = strip_line(F.col("text"), F.col("line"), all_cr)
    data = lines.select("file", "line", text.alias("__t")).filter(
        (F.col("line") != 1) & (F.col("__t") != ""))
    numbered = positions(data, ["file"], [F.col("line")], line_chunk(F.col("line")), "row")
    parsed = numbered.select("file", "row", "line", split_fields(F.col("__t")).alias("f"))
    return parsed.select("file", "row", "line",
                         *[empty_to_null(F.get("f", F.lit(i))).alias(c) for i, c in enumerate(SALES_FIELDS)])


def scan_csv_bom(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Sales CSV files on any Hadoop path as text records.

    Spark's CSV reader drops the byte-order mark, accepts CRLF and reads an
    empty field as null; every column stays text.
    """
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .schema(SALES_TEXT_SCHEMA).csv(paths))
