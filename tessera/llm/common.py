"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import new_output_dir

#: Rows of a few numbers each that may be sent to every executor (tens of MB).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then depend on files all executors can read, not on the
    computation before them.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is counted to be small; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df


def training_sample(labels: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` keys of ``labels``, chosen by a hash of the key, ready to broadcast."""
    known = labels.where(F.col(key).isNotNull())
    return F.broadcast(known.orderBy(F.xxhash64(key), key).limit(rows))
