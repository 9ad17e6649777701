"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

1. Every whole text becomes its set of word shingles, a sketch of it and one
   key per band of the sketch.  Texts with equal sets form one class, which
   goes on as a single member, however many copies it has.
2. In each bucket of equal band keys, every member is compared with the
   bucket's hub, the member that shares most buckets with others.  Edited
   copies of one text nearly always link to it.
3. Members of a bucket that still differ in their hub could be linked past
   it.  They are compared by a prefix join: two sets as similar as asked
   must share one of their rarest shingles.  This finds every remaining link
   without listing the pairs of a bucket.
4. The links, all confirmed on full sets, are contracted to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.common import broadcast_if_small, stored
from tessera.llm.components import connected_components
from tessera.llm.sketches import band_keys, shingle_hashes, similarity_sketch

WIDTH = 5
SKETCH_SIZE = 120
#: The greatest chance that a pair just as similar as asked shares no band.
MISSED = 1e-4
#: A document's set is copied once for so many pairs.
PAIRS_A_COPY = 100
#: A task returns its shingle sets whenever they hold so many shingles (4 MB).
SHINGLES_AT_ONCE = 500_000


def bands_for(percent: int) -> int:
    """The fewest bands of a sketch with which pairs of this similarity are not missed."""
    return next((bands for bands in range(1, SKETCH_SIZE) if SKETCH_SIZE % bands == 0
                 and (1 - (percent / 100) ** (SKETCH_SIZE // bands)) ** bands < MISSED), SKETCH_SIZE)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, n_bands: int, width: int = WIDTH) -> DataFrame:
    """(id, n_shingles, content, bands) per row; ``content`` is a digest of the shingle set."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            sizes, contents, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text, width)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(band_keys(similarity_sketch(shingles, SKETCH_SIZE), n_bands)
                             if len(shingles) else np.empty(0, np.int64))
            yield pd.DataFrame({"id": batch["id"], "n_shingles": sizes, "content": contents, "bands": bands})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(sketch, f"id {id_type}, n_shingles long, content binary, bands array<long>"))


def set_frames(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """(id, shingles) of each (id, text), in frames small enough for a worker's memory, however long the texts are."""
    for batch in batches:
        start, sets, held = 0, [], 0
        for end, text in enumerate(batch["text"], 1):
            sets.append(shingle_hashes(text, width).view(np.int64))
            held += len(sets[-1])
            if held >= SHINGLES_AT_ONCE or end == len(batch):
                yield pd.DataFrame({"id": batch["id"].iloc[start:end], "shingles": sets})
                start, sets, held = end, [], 0


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int = WIDTH) -> DataFrame:
    """(id, shingles) per row."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(lambda batches: set_frames(batches, width), f"id {id_type}, shingles array<long>"))


def prefix_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, hub) of different hubs that may be similar enough.

    The shingles of a set are ordered from the rarest on.  When the first
    common shingle of two sets stands at positions ``i`` and ``j``, they have
    no more in common than what follows there.  Only pairs that can still
    reach the similarity are returned, so none that does is missed.
    """
    elements = members.join(sets, "id").select("id", "hub", F.size("shingles").alias("n"),
                                               F.explode("shingles").alias("shingle"))
    common = elements.groupBy("shingle").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("id", "hub", "n").orderBy("holders", "shingle")) - 1
    prefixes = (elements.join(common, "shingle").withColumn("place", place)
                .where(F.col("place") * 100 <= F.col("n") * (100 - percent)))
    across = (prefixes.groupBy("shingle").agg(F.min("hub").alias("low"), F.max("hub").alias("high"))
              .where("low <> high").select("shingle"))
    prefixes = stored(prefixes.join(across, "shingle").select("id", "hub", "n", "shingle", "place"), "prefixes")
    a, b = prefixes.alias("a"), prefixes.alias("b")
    reachable = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.hub") != F.col("b.hub"))
                   & (reachable * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are as similar as ``percent``.

    The set of a document in many pairs is copied, so that its pairs spread over tasks.
    """
    pairs = compared = stored(pairs, "pairs")
    for end in ("a", "b"):
        busy = pairs.groupBy(end).agg(F.ceil(F.count("*") / PAIRS_A_COPY).alias("copies")).where("copies > 1")
        busy = broadcast_if_small(stored(busy, "busy"))
        copies = (sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}")).join(busy, end, "left")
                  .withColumn("copy", F.expr("explode(sequence(0L, coalesce(copies, 1L) - 1L))")).drop("copies"))
        dealt = F.coalesce(F.pmod(F.xxhash64("a", "b"), "copies"), F.lit(0).cast("long"))
        compared = (compared.join(busy, end, "left").withColumn("copy", dealt).drop("copies")
                    .join(copies, [end, "copy"]).drop("copy"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return compared.where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    width: int = WIDTH) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of ``docs``.

    Documents are linked when ``100 * common >= percent * all`` of their
    distinct ``width``-word shingles.  ``component_id`` is the smallest id
    reachable over links.  Texts without words are linked with nothing.  Rows
    that repeat an id each follow their own text; rows with a null id are
    alone, with a null component, and kept.  Other columns of ``docs`` are
    neither read nor returned.  From 30 percent on, a pair just as similar as
    asked stays unseen with a chance below one in 10,000.
    """
    sketches = stored(sketch_documents(docs, id_col, text_col, bands_for(percent), width), "sketches")
    classes = stored(sketches.where("n_shingles > 0 and id is not null").groupBy("content")
                     .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
                     .select("content", "first.*"), "classes")
    keys = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(buckets, "band"), "buckets")
    texts = docs.join(broadcast_if_small(members.select(F.col("id").alias(id_col)).distinct()), id_col, "left_semi")
    sets = stored(shingle_sets(texts, id_col, text_col, width), "sets")

    weights = members.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = (members.join(weights, "id").groupBy("band")
            .agg(F.max(F.struct("weight", "id", "n_shingles")).alias("hub")))
    fits = (F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * percent)
    to_hub = (members.join(hubs, "band").where((F.col("id") != F.col("hub.id")) & fits)
              .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct())
    hub_links = stored(confirmed(to_hub, sets, percent), "hub-links")

    # Members with the same hub are connected already.
    own_hub = (hub_links.join(weights, hub_links["b"] == weights["id"])
               .groupBy("a").agg(F.max(F.struct("weight", "b"))["b"].alias("hub")))
    sided = (members.join(own_hub, members["id"] == own_hub["a"], "left")
             .select("band", "id", F.coalesce("hub", "id").alias("hub")))
    mixed = (sided.groupBy("band").agg(F.min("hub").alias("low"), F.max("hub").alias("high"))
             .where("low <> high").select("band"))
    unsettled = stored(sided.join(mixed, "band").select("id", "hub").distinct(), "unsettled")
    links = hub_links.union(confirmed(prefix_pairs(unsettled, sets, percent), sets, percent))

    component = classes.select("content", F.col("id").alias("node")).join(
        connected_components(links), "node", "left").select("content", F.coalesce("component", "node").alias("found"))
    return (sketches.join(component, "content", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("id")))
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.col("component_id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept.

    Of rows that repeat an id, one stays.  Rows with a null id all stay.
    """
    fate = (near_duplicates(docs, id_col, text_col, percent).where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")))
    fate = stored(fate.where("not kept or rows > 1"), "not-kept")
    repeated = docs.join(broadcast_if_small(fate.where("kept")), id_col, "left_semi").dropDuplicates([id_col])
    return docs.join(broadcast_if_small(fate), id_col, "left_anti").unionByName(repeated)
