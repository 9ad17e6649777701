"""Access to the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    The scan is lazy: Catalyst prunes the columns and pushes filters of the
    query that uses it down to the Parquet reader.
    """
    return spark.read.parquet(table_path(base_dir, name))
