"""A Merkle manifest of a corpus: one digest that vouches for every row.

Each row becomes a leaf, the digest of its columns.  Within a group, eight
consecutive nodes at a time are digested into a parent, until one is left;
the groups' last nodes are digested likewise into the root.  The tree is kept
as a table of node rows that point to their parents.

To check leaves, a recursive query climbs from each of them to the root,
collects the siblings on its way, and digests the leaf in question with them.
Whoever knows the root can so tell whether a row is unchanged.  Eight leaves
with the same parent share all siblings above it, so they climb in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import broadcast_if_small, stored

#: Nodes under one parent.
WIDTH = 8
#: So many node rows, a few hundred bytes each, may be sent to every executor.
BROADCAST_NODES = 100_000
#: A node with more leaves below is stored in several copies, among which climbing leaves are dealt.
LEAVES_PER_COPY = 4096
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Bytes of a digest.  A run of nodes is kept as their digests in a row.
BYTES = 32

CLIMB_SQL = f"""
WITH RECURSIVE climb (tree, run, folded, proof, parent, copy, slot) AS (
  SELECT tree, run, folded, proof, parent, copy, slot FROM {{runs}}
  UNION ALL
  SELECT tree, run, transform(folded, f -> unhex(sha2(lower(hex(before || f || after)), 256))), proof || before || after,
         parent, pmod(run, parent_copies), slot
  FROM (SELECT c.tree, c.run, c.folded, c.proof, n.parent, n.parent_copies, n.slot,
               substring(n.children, 1, {BYTES} * c.slot) AS before, substring(n.children, {BYTES} * c.slot + {BYTES + 1}) AS after
        FROM climb c JOIN {{nodes}} n ON c.parent = n.node AND c.copy = n.copy)
)
SELECT tree, run, folded, proof FROM climb WHERE parent IS NULL
"""


def joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda run, digest: F.concat(run, digest))


def as_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def digest_of(run: Column) -> Column:
    """The digest of a run of digests, which count as hexadecimal text."""
    return F.unhex(F.sha2(as_hex(run), 256))


def leaf_digest(columns: Sequence[str | Column] = COLUMNS) -> Column:
    """The SHA-256 of a row: ``-`` for each null, else the byte count, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the position of each row in its group from 0 on, and ``n``, the group's size.

    Rows are sorted over all tasks; one row per task and group then tells
    how many come before.  ``group`` must not be null.
    """
    ordered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("__row", F.monotonically_increasing_id())
                     .withColumn("__task", F.shiftrightunsigned("__row", 33)), "ordered")
    pieces = ordered.groupBy(group, "__task").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)
    before = F.sum("__rows").over(whole.orderBy("__task")) - F.col("__rows")
    pieces = pieces.select(group, "__task", (before - F.col("__first")).alias("__shift"),
                           F.sum("__rows").over(whole).alias("n"))
    return (ordered.join(broadcast_if_small(pieces), [group, "__task"])
            .withColumn("at", F.col("__row") + F.col("__shift")).drop("__row", "__task", "__first", "__shift"))


def name(tree: Column, level: Column | int, at: Column) -> Column:
    """The name of a node: its tree (0 joins the groups), its height over the leaves and its position."""
    return F.concat_ws("/", tree, F.lit(level) if isinstance(level, int) else level, at.cast("long"))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level over (tree, at, n, digest, leaves), of trees that have more than one node."""
    return (nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"))
            .agg(joined(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]).alias("children"),
                 F.sum("leaves").alias("leaves"))
            .withColumn("digest", digest_of(F.col("children"))))


@dataclass
class Manifest:
    """``root``; ``subroots`` (tree, group, subroot); ``nodes`` linked to their parents; ``runs`` of up to eight leaves."""

    root: str | None
    subroots: DataFrame
    nodes: DataFrame
    runs: DataFrame


def levels_over(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All levels over ``nodes``, from which the largest tree has ``most``."""
    levels = []
    while most > 1:
        nodes = stored(parents(nodes), "tree-level")
        levels.append(nodes.withColumn("level", F.lit(len(levels) + 1)))
        most = -(-most // WIDTH)
    return levels


def all_of(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def build_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                   claimed_col: str | None = None) -> Manifest:
    """The manifest of ``leaves``, which hold an id, a group and a digest per row.

    Leaves ascend by id, equal ids by digest; a null id comes first, and null
    is a group like any other.  A group with one leaf has that leaf as its
    last node.  ``claimed_col`` may name digests to check against the manifest
    instead of the leaves' own.  An empty table has no root.
    """
    rows = stored(leaves.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.unhex(leaf_col).alias("leaf"),
                                F.unhex(claimed_col or leaf_col).alias("claimed")), "leaves")
    groups = numbered(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    groups = stored(groups.select(F.col("group").alias("__group"), (F.col("at") + 1).alias("tree"), F.col("n").alias("trees")), "groups")
    rows = rows.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("__group"))).drop("group", "__group")
    rows = numbered(rows, "tree", ["id", "leaf", "claimed"])

    item = F.struct("at", "id", "leaf", "claimed")
    runs = stored(rows.groupBy("tree", "trees", "n", F.floor(F.col("at") / WIDTH).alias("run"))
                  .agg(F.array_sort(F.collect_list(item)).alias("leaves")), "leaf-runs")
    first = runs.select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), F.size("leaves").cast("long").alias("leaves"),
                        F.when(F.col("n") == 1, F.col("leaves")[0]["leaf"])
                        .otherwise(digest_of(joined(F.col("leaves.leaf")))).alias("digest"))
    sizes = runs.agg(F.max("n"), F.max("trees")).first()
    lower = levels_over(first, -(-(sizes[0] or 0) // WIDTH))
    tops = all_of([df.select("tree", "n", "digest", "leaves") for df in [first, *lower]]).where("n = 1")
    tops = stored(tops.join(broadcast_if_small(groups), "tree"), "subroots")
    top = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.col("trees").alias("n"), "digest", "leaves")
    upper = levels_over(top, sizes[1] or 0)
    root = (upper[-1] if upper else top).select(as_hex(F.col("digest"))).first()

    # Level 1 of the groups' trees is left out: runs of leaves start there.
    over_runs = [df.withColumn("level", F.col("level") + 1) for df in lower]
    link = F.when(F.col("n") > 1, F.struct(name(F.col("tree"), F.col("level") + 1, F.floor(F.col("at") / WIDTH)).alias("parent"),
                                           (F.col("at") % WIDTH).cast("int").alias("slot")))
    into_upper = F.struct(name(F.lit(0), 1, F.floor((F.col("tree") - 1) / WIDTH)).alias("parent"),
                          ((F.col("tree") - 1) % WIDTH).cast("int").alias("slot"))
    link = link.when((F.col("tree") > 0) & F.lit((sizes[1] or 0) > 1), into_upper)
    runs = runs.withColumnsRenamed({"n": "all_leaves"}).withColumns(
        {"n": F.ceil(F.col("all_leaves") / WIDTH), "at": F.col("run"), "level": F.lit(1)}).withColumn("link", link)
    columns = "node string, parent string, slot int, children binary, below long"
    nodes = leaves.sparkSession.createDataFrame([], columns)
    if over_runs or upper:
        nodes = all_of([df.select("tree", "at", "n", "level", "children", "leaves") for df in [*over_runs, *upper]])
        nodes = nodes.select(name(F.col("tree"), F.col("level"), F.col("at")).alias("node"), link.alias("link"), "children",
                             F.col("leaves").alias("below")).select("node", "link.*", "children", "below")
    copies = nodes.select(F.col("node").alias("parent"), F.ceil(F.col("below") / LEAVES_PER_COPY).alias("parent_copies"))
    nodes = (nodes.join(copies, "parent", "left")
             .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("below") / LEAVES_PER_COPY) - 1))))
    runs = runs.select("tree", "run", "leaves", "all_leaves", "link.*").join(copies, "parent", "left")
    return Manifest(root[0] if root else None,
                    tops.select("tree", F.col("__group").alias("group"), as_hex(F.col("digest")).alias("subroot")),
                    stored(nodes, "nodes"), stored(runs, "linked-runs"))


def climb(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Run the recursive query; its result is stored, so that its setting isn't needed later."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes), "climbed")
    finally:
        spark.conf.set(setting, before)


def check_leaves(manifest: Manifest, id_col: str = "doc_id") -> DataFrame:
    """(id, leaf, subroot, root, proof, folded_root, verified) per leaf of the manifest.

    ``proof`` joins the siblings from the leaf up to the root.  ``folded_root``
    is the root that the claimed digest gives with them; ``verified`` tells
    whether it is the manifest's.
    """
    runs = manifest.runs
    claims = F.transform("leaves", lambda one: F.when(F.col("all_leaves") == 1, one["claimed"]).otherwise(
        digest_of(joined(F.transform("leaves", lambda other: F.when(other["at"] == one["at"], one["claimed"])
                                     .otherwise(other["leaf"]))))))
    start = runs.select("tree", "run", claims.alias("folded"), F.lit(b"").alias("proof"), "parent",
                        F.pmod("run", "parent_copies").alias("copy"), "slot")
    leaf = F.col("item.leaves")
    own = joined(F.transform(F.filter("leaves", lambda x: x["at"] != leaf["at"]), lambda x: x["leaf"]))
    nodes = broadcast_if_small(manifest.nodes, BROADCAST_NODES)
    return (climb(runs.sparkSession, start, nodes).join(runs.select("tree", "run", "leaves"), ["tree", "run"])
            .withColumn("item", F.explode(F.arrays_zip("leaves", "folded")))
            .join(broadcast_if_small(manifest.subroots), "tree")
            .select(leaf["id"].alias(id_col), as_hex(leaf["leaf"]).alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                    as_hex(F.concat(own, "proof")).alias("proof"), as_hex(F.col("item.folded")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
