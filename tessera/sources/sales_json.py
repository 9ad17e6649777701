"""JSON sales files: an array of ``{region, category, amount, month}``
objects, sometimes written after a Python-style ``name =`` assignment.

The text is never evaluated: the assignment prefix is removed with a
pattern and the rest is parsed as JSON.  ``amount`` is taken only when it
is a JSON number and a string such as ``"1,234"`` gives null.  Files that do not
parse as a JSON array give no rows and are reported separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An identifier (Unicode letters allowed) followed by optional spaces and '='.
ASSIGNMENT_PREFIX = r"^[\s\p{Z}]*[\p{L}_][\p{L}\p{N}_]*[ \t]*="
ARRAY_START = r"^[\s\p{Z}]*\["
RECORDS_SCHEMA = ("arrays array<array<struct<region: string, category: string, amount: variant, "
                  "month: string>>>, complete boolean")
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def json_body(content: Column) -> Column:
    """The content with an optional assignment prefix removed."""
    return F.regexp_replace(content, ASSIGNMENT_PREFIX, "")


def is_assignment(content: Column) -> Column:
    return content.rlike(ASSIGNMENT_PREFIX)


def is_plain_array(content: Column) -> Column:
    return content.rlike(ARRAY_START)


def parsed_files(files: DataFrame) -> DataFrame:
    """``(file, records)``: the array of records, or null when the file is no
    JSON array of objects.

    The text is wrapped as the only element of an array, followed by a mark.
    So text before or after the array makes it invalid, adds an element or
    hides the mark.  Only ``amount`` keeps its JSON type, as a VARIANT; a
    whole file as one VARIANT would be limited in size.
    """
    wrapped = F.concat(F.lit('{"arrays":['), json_body(F.col("content")), F.lit('],"complete":true}'))
    parsed = F.from_json(wrapped, RECORDS_SCHEMA)
    return files.select("file", parsed.alias("parsed")).select("file", F.when(
        F.col("parsed.complete") & (F.size("parsed.arrays") == 1), F.get("parsed.arrays", F.lit(0))).alias("records"))


def json_number(v: Column) -> Column:
    """A VARIANT's value as a double when it is a JSON number, else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double"))


def records_from_files(files: DataFrame) -> DataFrame:
    """One row per array element: ``file, position, region, category,
    amount, month``; position is 1-based.  Each file is one task's work,
    and files are spread over all tasks."""
    records = parsed_files(files).select("file", F.posexplode("records").alias("pos", "r"))
    return records.select("file", (F.col("pos") + 1).cast("bigint").alias("position"), "r.region",
                          "r.category", json_number(F.col("r.amount")).alias("amount"), "r.month")


def unparsable_files(files: DataFrame) -> DataFrame:
    """Names of the files that are not a JSON array (after the prefix)."""
    return parsed_files(files).filter(F.col("records").isNull()).select("file")


def read_json_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file, content)`` of whole JSON files on any Hadoop path, one row
    per file, read in parallel across files."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.input_file_name().alias("file"), F.col("value").alias("content")))


def scan_json_array(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Records of plain JSON array files."""
    files = read_json_files(spark, paths)
    return records_from_files(files.filter(is_plain_array(F.col("content"))))


def scan_json_assignment(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Records of files whose JSON array follows a ``name =`` assignment."""
    files = read_json_files(spark, paths)
    return records_from_files(files.filter(is_assignment(F.col("content"))))
