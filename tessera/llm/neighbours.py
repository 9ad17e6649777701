"""Nearest neighbours by inner product with vantage-point trees.

One more component gives all vectors the same length, which turns the
largest inner product into the smallest distance.  Vectors are dealt over
shards of bounded size and every shard has a vantage-point tree.  A subtree
is skipped when the triangle inequality, relaxed by a factor, says that it
holds nothing nearer than what a query has found.  With a factor of one the
search is exact; larger factors skip more.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.common import stored

SHARD_ROWS = 8192
QUERY_BLOCK = 2048
LEAF_ROWS = 256


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, seed: int = 1) -> dict:
    """Nested nodes: a vantage point, and two halves with the range of their distances to it."""
    if rows is None:
        rows = np.arange(len(points))
    if len(rows) <= LEAF_ROWS:
        return {"rows": rows}
    vantage = points[rows[np.random.default_rng(seed + len(rows)).integers(len(rows))]]
    distance = np.linalg.norm(points[rows] - vantage, axis=1)
    order = np.argsort(distance, kind="stable")
    halves = np.array_split(order, 2)
    return {"vantage": vantage, "halves": [(distance[h].min(), distance[h].max(),
                                            build_tree(points, rows[h], 2 * seed + i)) for i, h in enumerate(halves)]}


class Search:
    """The ``k`` best rows of one shard for each of a block of queries."""

    def __init__(self, shard: dict, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        self.shard, self.queries, self.query_ids, self.k, self.factor = shard, queries, query_ids, k, factor
        self.padded = np.hstack([queries, np.zeros((len(queries), 1))])
        self.squares = (queries ** 2).sum(1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.visit(shard["tree"], np.arange(len(queries)))

    def reach(self, active: np.ndarray) -> np.ndarray:
        """Distance to the worst of the best so far; infinite while there are fewer than ``k``."""
        return np.sqrt(np.maximum(self.squares[active] + self.shard["square"] - 2 * self.scores[active, -1], 0))

    def visit(self, node: dict, active: np.ndarray) -> None:
        if not len(active):
            return
        if "rows" in node:
            self.compare(node["rows"], active)
            return
        distance = np.linalg.norm(self.padded[active] - node["vantage"], axis=1)
        below = np.array([np.maximum(low - distance, distance - high) for low, high, _ in node["halves"]])
        nearer = below.argmin(0)
        for turn in (0, 1):
            for half in (0, 1):
                due = nearer == (half if turn == 0 else 1 - half)
                due &= self.factor * below[half] <= self.reach(active) + 1e-9
                self.visit(node["halves"][half][2], active[due])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Merge a leaf; equal scores go to the smaller id."""
        found = np.einsum("qd,rd->qr", self.queries[active], self.shard["vectors"][rows])
        found[self.query_ids[active][:, None] == self.shard["ids"][rows]] = -np.inf
        scores = np.hstack([self.scores[active], found])
        places = np.hstack([self.rows[active], np.broadcast_to(rows, found.shape)])
        ids = np.where(places >= 0, self.shard["ids"][places], np.iinfo(np.int64).max)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[active] = np.take_along_axis(scores, best, 1)
        self.rows[active] = np.take_along_axis(places, best, 1)

    def result(self) -> pd.DataFrame:
        query, place = np.nonzero(np.isfinite(self.scores))
        row = self.rows[query, place]
        exact = (self.queries[query] * self.shard["vectors"][row]).sum(1)
        return pd.DataFrame({"query_id": self.query_ids[query], "vec_id": self.shard["ids"][row], "score": exact})


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and a finite vector other than zero, in doubles."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)))


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 20, factor: float = 1.3,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each query row.

    ``is_query`` is a condition on ``id`` that picks the queries; all usable
    rows but the query's own are candidates.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do vectors of
    another length than the most frequent one.  Rows that repeat an id with the same
    vector count once.  Of equal vectors, only the ``k + 1`` with the
    smallest ids can be among the nearest, so no more are indexed.
    """
    vectors = stored(usable_vectors(table, id_col, vector_col).distinct(), "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)).alias("square"))
    usual = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return table.sparkSession.createDataFrame([], schema)
    width, square = usual["width"], usual["square"]
    vectors = vectors.where(F.size("vector") == width)
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    n_shards = vectors.count() // SHARD_ROWS + 1
    n_blocks = vectors.where(is_query).count() // QUERY_BLOCK + 1

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        points = np.vstack(rows["vector"])
        padded = np.hstack([points, np.sqrt(np.maximum(square - (points ** 2).sum(1), 0))[:, None]])
        shard = {"ids": rows["id"].to_numpy(), "vectors": points, "square": square, "tree": build_tree(padded)}
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "content": [pickle.dumps(shard)]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["id"].to_numpy().tobytes()],
                             "queries": [np.vstack(rows["vector"]).tobytes()]})

    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                yield Search(pickle.loads(row.content), np.frombuffer(row.queries).reshape(-1, width),
                             np.frombuffer(row.ids, np.int64), k, factor).result()

    shards = stored(indexed.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int"))
                    .select("shard", "id", "vector").groupBy("shard")
                    .applyInPandas(index, "shard int, content binary"), "shards")
    blocks = stored(vectors.where(is_query)
                    .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int"))
                    .groupBy("block").applyInPandas(pack, "block int, ids binary, queries binary"), "queries")
    visits = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    found = (visits.repartition(n_shards * n_blocks, "shard", "block").join(shards, "shard")
             .select("ids", "queries", "content")
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
