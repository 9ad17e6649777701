"""Profiles and grouped summaries.

Every operator is a hash aggregate with a partial (map-side) and a final
phase, so a hot key is combined inside each task before the shuffle and
never lands whole in one task.  Operators over several columns melt the
columns into ``(column, value)`` rows first and shuffle once for all of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.clean import q
from tessera.session import new_output_dir

QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(k / 10 for k in range(11))
# Rank error of approximate quantiles is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000


def melt(df: DataFrame, cols: Sequence[str], name_col: str = "column",
         value_col: str = "value", value_type: str = "string",
         keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per input row and column: ``(name_col, value_col)``."""
    items = [F.struct(F.lit(c).alias(name_col), q(c).cast(value_type).alias(value_col))
             for c in cols]
    keep_cols = [q(k) if isinstance(k, str) else k for k in keep]
    return df.select(*keep_cols, F.inline(F.array(*items)))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("bigint"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count of each column of ``cols`` that has at least one null."""
    wide = df.agg(*[F.count_if(q(c).isNull()).alias(c) for c in cols])
    return (melt(wide, cols, "column", "nulls", "bigint")
            .filter(F.col("nulls") > 0))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every non-null value of every column of ``cols``,
    ordered by column, count descending, then value."""
    return (melt(df, cols).filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("column", F.desc("count"), "value"))


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """Row count and percent of rows whose 0/1 ``label`` is 1."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  (F.avg(q(label)) * 100).alias("positive_pct"))


def cohort_means(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Row count and mean of each column per class of ``label``."""
    return (df.groupBy(q(label).alias(label))
              .agg(F.count(F.lit(1)).alias("rows"),
                   *[F.avg(q(c)).alias(c) for c in cols]))


def quantile_expr(c: str | Column, probs: Sequence[float], approx: bool = False,
                  frequency: Column | None = None) -> Column:
    """Aggregate returning the array of quantiles ``probs`` of ``c``.

    Exact quantiles interpolate linearly between order statistics; the
    approximate ones are values whose rank error is at most n/10000.
    """
    c = (q(c) if isinstance(c, str) else c).cast("double")
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if approx:
        return F.percentile_approx(c, arr, APPROX_ACCURACY)
    if frequency is not None:
        return F.call_function("percentile", c, arr, frequency)
    return F.call_function("percentile", c, arr)


def describe_numeric(df: DataFrame, cols: Sequence[str], decimals: int | None = 2,
                     approx: bool = False) -> DataFrame:
    """Mean, sample standard deviation and quartiles of each column.

    One aggregate computes all columns.  With ``decimals`` the values are
    rounded half to even.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(q(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_samp(q(c).cast("double")).alias(f"{c}__std"),
                 quantile_expr(c, QUARTILES, approx).alias(f"{c}__q")]
    wide = df.agg(*aggs)

    def rnd(x: Column) -> Column:
        return F.bround(x, decimals) if decimals is not None else x

    rows = [F.struct(F.lit(c).alias("measure"),
                     rnd(F.col(f"{c}__mean")).alias("mean"),
                     rnd(F.col(f"{c}__std")).alias("std"),
                     rnd(F.col(f"{c}__q")[0]).alias("q25"),
                     rnd(F.col(f"{c}__q")[1]).alias("q50"),
                     rnd(F.col(f"{c}__q")[2]).alias("q75")) for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def rate_by_group(df: DataFrame, key: str, label: str) -> DataFrame:
    """Mean of the 0/1 ``label`` and row count per non-null ``key``,
    lowest rate first, then by key."""
    return (df.filter(q(key).isNotNull())
              .groupBy(q(key).alias(key))
              .agg(F.avg(q(label).cast("double")).alias("rate"),
                   F.count(F.lit(1)).alias("rows"))
              .orderBy("rate", key))


def rate_by_levels(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``rate_by_group`` for several columns in one shuffle."""
    return (melt(df, cols, keep=[q(label).cast("double").alias("__label")])
            .filter(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.avg("__label").alias("rate"), F.count(F.lit(1)).alias("rows")))


def top_group(rates: DataFrame, key: str, rate: str = "rate") -> DataFrame:
    """The group with the highest rate; ties go to the smallest key.

    ``rates`` has one row per group, so the sort is over groups only.
    """
    return rates.orderBy(F.desc(rate), F.asc(key)).limit(1).select(key, rate)


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of observed levels of ``a`` and ``b`` (rows
    where both are non-null), with 0 for pairs that never occur."""
    both = df.filter(q(a).isNotNull() & q(b).isNotNull()).select(
        q(a).alias("__a"), q(b).alias("__b"))
    levels_b = [r[0] for r in both.select("__b").distinct().orderBy("__b").collect()]
    wide = both.groupBy("__a").pivot("__b", levels_b).count().na.fill(0)
    names = [f"__b{i}" for i in range(len(levels_b))]
    wide = wide.toDF("__a", *names)
    items = [F.struct(F.lit(v).alias(b), F.col(n).cast("bigint").alias("count"))
             for v, n in zip(levels_b, names)]
    return wide.select(F.col("__a").alias(a), F.inline(F.array(*items)))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: str,
                out: str = "total") -> DataFrame:
    """Sum of ``measure`` per combination of ``keys``, largest first."""
    return (df.groupBy(*[q(k).alias(k) for k in keys])
              .agg(F.sum(q(measure)).alias(out))
              .orderBy(F.desc(out), *keys))


def box_stats(df: DataFrame, key: str, col: str, approx: bool = False) -> DataFrame:
    """Box-plot statistics of ``col`` per ``key``.

    Quartiles, whiskers at the furthest values within 1.5 IQR of the
    quartiles, outlier count and row count.  The rows are first reduced to a
    histogram of (key, value) counts, so the second pass for the whiskers
    reads the histogram, not the rows.  With ``approx`` the quartiles come
    from ``percentile_approx`` over the rows; whiskers and outliers still
    follow exactly from the reported quartiles.
    """
    rows = df.filter(q(key).isNotNull() & q(col).isNotNull()).select(
        q(key).alias(key), q(col).cast("double").alias("__x"))
    hist = rows.groupBy(key, "__x").agg(F.count(F.lit(1)).alias("__w"))
    if approx:
        quart = rows.groupBy(key).agg(quantile_expr("__x", QUARTILES, True).alias("__q"))
    else:
        quart = hist.groupBy(key).agg(
            quantile_expr("__x", QUARTILES, frequency=F.col("__w")).alias("__q"))
    quart = quart.select(key, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    return (hist.join(quart, key)
                .groupBy(key, "q1", "median", "q3")
                .agg(F.min(F.when(F.col("__x") >= lo, F.col("__x"))).alias("lower_whisker"),
                     F.max(F.when(F.col("__x") <= hi, F.col("__x"))).alias("upper_whisker"),
                     F.sum(F.when((F.col("__x") < lo) | (F.col("__x") > hi), F.col("__w"))
                           .otherwise(0)).cast("bigint").alias("outliers"),
                     F.sum("__w").cast("bigint").alias("rows")))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Interpolated quantiles ``probs`` of each column; an empty list for a column without values.

    Rows are reduced to counts per distinct value, which are written in value
    order over many parts.  The row count of each part tells which parts hold
    the wanted ranks, and only those are read again, so no task holds all
    distinct values.  The parts' counts and the values found reach the driver.
    """
    if not cols:
        return {}
    spark = df.sparkSession
    path = new_output_dir(spark, "value_counts")
    (melt(df, cols, value_type="double").filter(F.col("value").isNotNull())
     .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
     .repartitionByRange("column", "value").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    counts = spark.read.schema("column string, value double, rows bigint, part int").parquet(path)
    parts = defaultdict(list)
    for column, part, rows in (counts.groupBy("column", "part").agg(F.sum("rows"))
                               .orderBy("column", "part").collect()):
        parts[column].append((part, rows))

    sizes = {c: sum(rows for _, rows in parts[c]) for c in cols}

    def rank_of(c: str, p: float) -> Fraction:
        # In floating point, a rank that is whole could come out just below.
        return (sizes[c] - 1) * Fraction(str(p))

    wanted = []
    for c in cols:
        ranks = {f(rank_of(c, p)) for p in probs for f in (math.floor, math.ceil)} if sizes[c] else ()
        for rank in ranks:
            before = 0
            for part, rows in parts[c]:
                if rank < before + rows:
                    wanted.append((c, part, rank, rank - before))
                    break
                before += rows
    if not wanted:
        return {c: [] for c in cols}
    upto = F.sum("rows").over(Window.partitionBy("column", "part").orderBy("value"))
    places = F.broadcast(spark.createDataFrame(wanted, "column string, part int, rank bigint, place bigint"))
    found = {(r["column"], r["rank"]): r["value"] for r in (
        counts.filter(F.col("part").isin(sorted({w[1] for w in wanted}))).withColumn("upto", upto)
        .join(places, ["column", "part"])
        .filter((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("rows")))
        .select("column", "rank", "value").collect())}

    def quantile(c: str, p: float) -> float:
        rank = rank_of(c, p)
        low, high = found[c, math.floor(rank)], found[c, math.ceil(rank)]
        if low == high:
            return low
        return float(Fraction(low) + (Fraction(high) - Fraction(low)) * (rank % 1))

    return {c: [quantile(c, p) for p in probs] if sizes[c] else [] for c in cols}


def quantile_edges(df: DataFrame, col: str, probs: Sequence[float] = DECILES,
                   approx: bool = False) -> list[float]:
    """Distinct quantile edges of non-null ``col``, ascending.

    The edges are a fitted parameter of at most ``len(probs)`` numbers.
    """
    if approx:
        return sorted(set(df.agg(quantile_expr(col, probs, approx=True)).first()[0] or []))
    return multi_quantile_edges(df, [col], probs)[col]


def multi_quantile_edges(df: DataFrame, cols: Sequence[str],
                         probs: Sequence[float] = DECILES) -> dict[str, list[float]]:
    """Exact ``quantile_edges`` of several columns at once."""
    return {c: sorted(set(edges)) for c, edges in exact_quantiles(df, cols, probs).items()}


def bin_expr(x: Column, edges: Sequence[float]) -> Column:
    """0-based bin of ``x`` among right-closed bins (e_k, e_k+1]; the first
    bin also holds the minimum.  Values beyond the edges fall in the end
    bins; a null stays null.  With a single edge every value is bin 0."""
    x = x.cast("double")
    if len(edges) <= 2:
        return F.when(x.isNotNull(), F.lit(0))
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for k in range(len(edges) - 2):
        expr = expr.when(x <= F.lit(float(edges[k + 1])), F.lit(k))
    return expr.otherwise(F.lit(len(edges) - 2)).cast("int")


def edge_lookup(bin_col: Column, edges: Sequence[float], upper: bool) -> Column:
    """Lower or upper edge of a bin number."""
    if len(edges) == 0:
        return F.lit(None).cast("double")
    if len(edges) == 1:
        return F.when(bin_col.isNotNull(), F.lit(float(edges[0])))
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.when(bin_col.isNotNull(), F.element_at(arr, bin_col + (2 if upper else 1)))


def quantile_bin(df: DataFrame, col: str, probs: Sequence[float] = DECILES,
                 approx: bool = False, edges: Sequence[float] | None = None) -> DataFrame:
    """Add ``bin``, ``lower`` and ``upper`` for equal-frequency bins of
    ``col``; repeated edges are merged."""
    if edges is None:
        edges = quantile_edges(df, col, probs, approx)
    b = bin_expr(q(col), edges)
    return df.withColumn("bin", b).withColumns({
        "lower": edge_lookup(F.col("bin"), edges, upper=False),
        "upper": edge_lookup(F.col("bin"), edges, upper=True)})


def binned_rate(df: DataFrame, col: str, label: str, probs: Sequence[float] = DECILES,
                edges: Sequence[float] | None = None) -> DataFrame:
    """Per non-empty bin: mean of ``col``, percent of positive ``label`` and
    row count.  Null values of ``col`` are left out."""
    binned = quantile_bin(df.filter(q(col).isNotNull()), col, probs, edges=edges)
    return (binned.groupBy("bin")
                  .agg(F.avg(q(col).cast("double")).alias("mean"),
                       (F.avg(q(label).cast("double")) * 100).alias("high_income_rate"),
                       F.count(F.lit(1)).alias("sample_count")))


def binned_rate_many(df: DataFrame, cols: Sequence[str], label: str,
                     probs: Sequence[float] = DECILES) -> DataFrame:
    """``binned_rate`` for several measures: one aggregate for the edges and
    one shuffle for all bins."""
    edges = multi_quantile_edges(df, cols, probs)
    items = [F.struct(F.lit(c).alias("measure"), q(c).cast("double").alias("x"),
                      bin_expr(q(c), edges[c]).alias("bin")) for c in cols]
    melted = df.select(q(label).cast("double").alias("__y"), F.inline(F.array(*items)))
    return (melted.filter(F.col("x").isNotNull())
                  .groupBy("measure", "bin")
                  .agg(F.avg("x").alias("measure_mean"),
                       (F.avg("__y") * 100).alias("high_income_rate"),
                       F.count(F.lit(1)).alias("sample_count")))


def distinct_levels(df: DataFrame, cols: Sequence[str], relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++).

    The columns are melted and grouped by name, so each group carries one
    sketch; tasks merge partial sketches before the shuffle.
    """
    return (melt(df, cols).groupBy("column")
              .agg(F.approx_count_distinct("value", relative_error).alias("levels")))
