"""Even placement of rows on shards that barely moves when shards change.

Every shard has its own preference order of the slots of a prime-sized
table.  Shards take turns claiming their next free slot until all are taken,
so each owns an equal share; when a shard is added or removed, almost all
other slots keep their owner.  A row's key hashes to a slot, and the small
table, sent to every executor, gives the shard in constant time.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number owning each slot; ``size`` must be a prime above the shard count."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be present and distinct")
    if size <= len(shards) or size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} is not a prime above the number of shards")
    offset = [xxhash.xxh3_64_intdigest(s, seed=1) % size for s in shards]
    skip = [xxhash.xxh3_64_intdigest(s, seed=2) % (size - 1) + 1 for s in shards]
    owner, free, turn = np.full(size, -1), size, 0
    while free:
        shard = turn % len(shards)
        while owner[offset[shard]] >= 0:
            offset[shard] = (offset[shard] + skip[shard]) % size
        owner[offset[shard]] = shard
        free, turn = free - 1, turn + 1
    return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """(slot, shard) for each slot."""
    return spark.createDataFrame([(i, shards[s]) for i, s in enumerate(fill_table(shards, size).tolist())],
                                 "slot int, shard string")


def place(df: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """(key, slot, shard) per row of ``df``.

    Equal keys share a shard.  Rows with a null key have no identity and are
    spread by a random slot, so that they don't pile up on one shard.  Other
    columns are neither read nor returned.  The table has ``size`` rows
    whatever the input, so it is broadcast.
    """
    slot = F.when(F.col(key).isNull(), F.floor(F.rand(11) * size)).otherwise(
        F.pmod(F.xxhash64(F.col(key)), F.lit(size)))
    return (df.select(F.col(key), slot.cast("int").alias("slot"))
            .join(F.broadcast(lookup_table(df.sparkSession, shards, size)), "slot")
            .select(df[key], "slot", "shard"))


def write_shards(df: DataFrame, path: str, shards: list[str], key: str = "doc_id",
                 size: int = TABLE_SIZE, files_per_shard: int = 8) -> None:
    """Write whole rows to one folder per shard, each in a few files of about equal size."""
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    table = lookup_table(df.sparkSession, shards, size)
    (df.withColumn("__slot", slot)
     .join(F.broadcast(table.select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))), "__slot")
     .repartition(len(shards) * files_per_shard, "__shard", F.col("__slot") % files_per_shard)
     .drop("__slot").write.partitionBy("__shard").parquet(path))
