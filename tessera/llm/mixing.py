"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the corpus over its
present share.  A document appears as often as a Poisson variable with that
mean, inverted from a hash of its id, so the same document always gets the
same count and no random state is kept.  The copies are then dealt out in a
global random order.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import stored

SOURCE, ID, TEXT = "source", "doc_id", "text"


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                 source_col: str = SOURCE, text_col: str = TEXT) -> DataFrame:
    """(source, characters, weight, rate) per source.

    ``weights`` gives target shares by source; sources that it doesn't name
    get none, and zero or negative weights count as zero.  Without it, shares
    are proportional to the source's size to the power ``temperature``,
    which raises small sources.  Null is a source like any other.  Sources
    without any text keep a rate of 1.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("characters"))
    if weights is None:
        wanted = F.pow(F.col("characters").cast("double"), F.lit(float(temperature)))
    elif weights:
        wanted = F.coalesce(F.create_map(*[F.lit(x) for name, share in weights.items()
                                           for x in (str(name), max(float(share), 0.0))])
                            [F.col("source").cast("string")], F.lit(0.0))
    else:
        wanted = F.lit(0.0)
    sizes = stored(sizes.withColumn("wanted", F.when(F.col("characters") > 0, wanted).otherwise(0.0)),
                   "source-sizes")
    total = sizes.agg(F.sum("wanted").alias("wanted"), F.sum("characters").alias("characters")).first()
    weight = F.col("wanted") / F.lit(total["wanted"] or 1.0)
    return sizes.select("source", "characters", weight.alias("weight"),
                        F.when(F.col("characters") == 0, 1.0)
                        .otherwise(weight * F.lit(total["characters"]) / F.col("characters")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution as an array, to where doubles reach its end.

    Terms are computed from their logarithms, so that high rates don't
    underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_terms = F.aggregate(
        F.sequence(F.lit(1), last), F.array((-rate).cast("double")),
        lambda terms, k: F.concat(terms, F.array(F.element_at(terms, -1) + F.log(rate) - F.log(k))))
    return F.when(rate <= 0, F.array(F.lit(1.0))).otherwise(F.aggregate(
        log_terms, F.array().cast("array<double>"),
        lambda sums, t: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0))
                                               + F.exp(t)))))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                seed: int = 17, id_col: str = ID, source_col: str = SOURCE, text_col: str = TEXT,
                partitions: int | None = None) -> DataFrame:
    """All columns of ``docs``, each row repeated by its Poisson count, in global random order.

    Rows with equal ids get equal counts; of rows with a null id, those with
    equal texts do.  A number of repetitions of zero leaves the row out, as sampling does.
    ``weights`` and ``temperature`` are those of :func:`source_rates`.
    """
    steps = (source_rates(docs, weights, temperature, source_col, text_col)
             .select(F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps")))
    identity = [F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
    position = (F.xxhash64(F.lit(seed), *identity).cast("double") / F.lit(2.0 ** 64)) + 0.5
    times = F.size(F.filter("__steps", lambda below: below <= F.col("__position")))
    copies = (docs.withColumn("__position", position)
              .join(steps, docs[source_col].eqNullSafe(F.col("__source")))
              .withColumn("__times", times).where("__times > 0")
              .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times")))
              .withColumn("__order", F.xxhash64(F.lit(seed + 1), *identity, F.col("__copy"))))
    dealt = (copies.repartition(partitions, "__order") if partitions else copies.repartition("__order"))
    return dealt.sortWithinPartitions("__order").select(*[F.col(f"`{c}`") for c in docs.columns])
