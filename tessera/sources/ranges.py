"""Keyed tables stored by key range, so that an update rewrites only the ranges it changes.

A range holds the rows whose integer key agrees in all but the lowest bits.
It is a Parquet folder that is never changed; an update writes new folders for
the ranges it replaces.  Every version of a table is a small list with one row
per range: its folder, the version that wrote it, its row count and a checksum.
Only this list, never a row of the table, reaches the driver.  Keys handed out
in sequence fill their ranges; for widely scattered keys, pass more ``bits``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.sources import finished_batch, latest_batch, next_batch_id, write_batch_once

#: A range spans 2**22 keys: some hundred MB of narrow rows.
RANGE_BITS = 22
RANGE = "key_range"
#: The range of rows without a key; no key reaches it by shifting.
NO_KEY = -(1 << 62)
VERSION_SCHEMA = f"{RANGE} long, folder string, version long, rows long, checksum long"


def key_range(key: str, bits: int = RANGE_BITS) -> Column:
    return F.coalesce(F.shiftright(F.col(key).cast("long"), bits), F.lit(NO_KEY))


def checksums(rows: DataFrame) -> DataFrame:
    """(key_range, rows, checksum) of rows with a ``key_range``, whatever their order."""
    columns = [c for c in rows.columns if c != RANGE]
    # The hash skips nulls, so where they stand is hashed as well.
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    return rows.groupBy(RANGE).agg(F.count("*").alias("rows"), F.bit_xor(row_hash).alias("checksum"))


def read_version(spark: SparkSession, path: str | None) -> DataFrame:
    """The list of ranges stored at ``path``; without a path, an empty one."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path) if path else spark.createDataFrame([], VERSION_SCHEMA)


def read_ranges(ranges: DataFrame, schema) -> DataFrame:
    """The rows of the listed ranges."""
    folders = [r.folder for r in ranges.select("folder").collect()]
    spark = ranges.sparkSession
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_ranges(rows: DataFrame, table: str, version: int, key: str, kept: DataFrame) -> str:
    """Write ``rows``, which have a ``key_range``, and a version that lists them beside the ``kept`` ranges."""
    folder = f"{table}/rows/{uuid.uuid4().hex}"
    rows.repartition(RANGE).sortWithinPartitions(RANGE, key).write.partitionBy(RANGE).parquet(folder)
    schema = rows.select(*[c for c in rows.columns if c != RANGE], RANGE).schema
    written = checksums(rows.sparkSession.read.schema(schema).parquet(folder)).select(
        RANGE, F.concat(F.lit(f"{folder}/{RANGE}="), RANGE).alias("folder"), F.lit(version).cast("long").alias("version"),
        "rows", "checksum")
    return write_batch_once(kept.unionByName(written).coalesce(1), f"{table}/versions", version)


def merge_into_ranges(rows: DataFrame, table: str, version: int, key: str, schema: str,
                      merge: Callable[[DataFrame, DataFrame], DataFrame], bits: int = RANGE_BITS) -> DataFrame:
    """Merge ``rows`` into the ranges that they touch; returns the new rows of these ranges.

    ``merge(stored, rows)`` gives the new content (of ``schema``) of the
    touched ranges.  A version that is finished already is not written again,
    so a repeated call returns the same rows.
    """
    spark = rows.sparkSession
    done = finished_batch(spark, f"{table}/versions", version)
    if done is None:
        before = read_version(spark, latest_batch(spark, f"{table}/versions"))
        touched = [r[0] for r in rows.select(key_range(key, bits)).distinct().collect()]
        stored = read_ranges(before.where(F.col(RANGE).isin(touched)), schema)
        merged = merge(stored, rows).withColumn(RANGE, key_range(key, bits))
        done = write_ranges(merged, table, version, key, before.where(~F.col(RANGE).isin(touched)))
    return read_ranges(read_version(spark, done).where(F.col("version") == version), schema)


def replace_changed_ranges(rows: DataFrame, table: str, key: str, bits: int = RANGE_BITS) -> DataFrame:
    """Make ``rows`` the content of ``table``, writing only ranges whose checksum differs; returns the table.

    Without a difference nothing is written.
    """
    spark = rows.sparkSession
    ranged = rows.withColumn(RANGE, key_range(key, bits))
    latest = latest_batch(spark, f"{table}/versions")
    before = kept = read_version(spark, latest)
    if latest:
        now = checksums(ranged).select(RANGE, F.struct("rows", "checksum").alias("now"))
        both = before.select(RANGE, F.struct("rows", "checksum").alias("before")).join(now, RANGE, "full")
        changed = [r[0] for r in both.where(~F.col("before").eqNullSafe(F.col("now"))).select(RANGE).collect()]
        if not changed:
            return read_ranges(before, rows.schema)
        ranged = ranged.where(F.col(RANGE).isin(changed))
        kept = before.where(~F.col(RANGE).isin(changed))
    done = write_ranges(ranged, table, next_batch_id(latest), key, kept)
    return read_ranges(read_version(spark, done), rows.schema)
