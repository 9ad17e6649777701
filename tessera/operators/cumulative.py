"""Running sums over large groups without ordering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_output_dir


def in_ranges(df: DataFrame, keys: Sequence[str], out: str = "range") -> DataFrame:
    """``df`` stored in ``keys`` order over many tasks, with the number of each row's range."""
    path = new_output_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*keys).withColumn(out, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sums(df: DataFrame, groups: Sequence[str], order: str, chunk: str, sums: dict[str, str]) -> DataFrame:
    """Add the sum of each column of ``sums`` up to and including a row, under its new name.

    Rows add up first inside the chunks of their group; the totals of earlier
    chunks, one small row each, are then added.  ``order`` must be unique in a
    group and ``chunk`` must follow it.
    """
    inside = Window.partitionBy(*groups, chunk).orderBy(order)
    earlier = Window.partitionBy(*groups).orderBy(chunk)
    totals = df.groupBy(*groups, chunk).agg(*[F.sum(c).alias(f"__{out}") for c, out in sums.items()])
    before = totals.select(*groups, chunk, *[(F.sum(f"__{out}").over(earlier) - F.col(f"__{out}")).alias(f"__{out}")
                                             for out in sums.values()])
    added: dict[str, Column] = {out: F.sum(c).over(inside) + F.col(f"__{out}") for c, out in sums.items()}
    return df.join(before, [*groups, chunk]).withColumns(added).drop(*[f"__{out}" for out in sums.values()])
