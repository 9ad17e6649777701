"""Association measures and hypothesis tests.

Spark reduces the rows to moments (one wide aggregate for all columns) or to
contingency cells (one shuffle for all column pairs); the statistics are
column expressions over those small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import (correlation, point_biserial_p, welch)
from tessera.operators.clean import q


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` (diagonal included) over
    pairwise-complete rows.  One aggregate computes the upper triangle; the
    lower triangle mirrors it.  Undefined correlations are null."""
    aggs, rows = [], []
    for i, a in enumerate(cols):
        aggs.append(F.regr_count(q(a).cast("double"), q(a).cast("double")).alias(f"n{i}"))
        aggs.append(F.var_pop(q(a).cast("double")).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(correlation(a, cols[j]).alias(f"r{i}_{j}"))
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"v{i}") > 0), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.col(f"r{lo}_{hi}")
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 r.cast("double").alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def welch_moments(df: DataFrame, cols: Sequence[str], label: str,
                  group_a: int, group_b: int) -> DataFrame:
    """One row holding count, mean and sample variance of each column in
    both groups of ``label``; nulls of a column are skipped for it."""
    aggs = []
    for c in cols:
        x = q(c).cast("double")
        for tag, g in (("a", group_a), ("b", group_b)):
            xg = F.when(q(label) == g, x)
            aggs += [F.count(xg).alias(f"{c}__n{tag}"), F.avg(xg).alias(f"{c}__m{tag}"),
                     F.var_samp(xg).alias(f"{c}__v{tag}")]
    return df.agg(*aggs)


def welch_table(df: DataFrame, cols: Sequence[str], label: str,
                group_a: int = 1, group_b: int = 0) -> DataFrame:
    """Welch test of group ``a`` minus group ``b`` for every column:
    ``measure, n_a, n_b, mean_a, mean_b, t, df, p`` from one aggregate."""
    wide = welch_moments(df, cols, label, group_a, group_b)
    rows = []
    for c in cols:
        na, ma, va = F.col(f"{c}__na"), F.col(f"{c}__ma"), F.col(f"{c}__va")
        nb, mb, vb = F.col(f"{c}__nb"), F.col(f"{c}__mb"), F.col(f"{c}__vb")
        w = welch(na, ma, va, nb, mb, vb)
        rows.append(F.struct(F.lit(c).alias("measure"), na.alias("n_a"), nb.alias("n_b"),
                             ma.alias("mean_a"), mb.alias("mean_b"),
                             w["t"].cast("double").alias("t"),
                             w["df"].cast("double").alias("df"),
                             w["p"].alias("p")))
    return wide.select(F.inline(F.array(*rows)))


def welch_ttest(df: DataFrame, col: str, label: str, group_a: int = 1,
                group_b: int = 0) -> DataFrame:
    """Welch test of one column; see ``welch_table``."""
    return welch_table(df, [col], label, group_a, group_b)


def point_biserial(df: DataFrame, col: str, label: str) -> DataFrame:
    """Pearson r of ``col`` against the 0/1 ``label`` over rows where ``col``
    is non-null, with the two-sided p of ``r*sqrt((n-2)/(1-r^2))``."""
    rows = df.filter(q(col).isNotNull() & q(label).isNotNull())
    stats = rows.agg(F.count(F.lit(1)).alias("n"), correlation(label, col).alias("r"))
    return stats.select("n", "r", point_biserial_p(F.col("r"), F.col("n")).alias("p"))


def pair_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Contingency counts ``(pair, a, b, o)`` of every column pair, over rows
    where both columns are non-null.  All pairs share one scan and one
    shuffle; the map-side partial aggregate combines hot cells locally."""
    items = [F.struct(F.lit(i).alias("pair"), q(a).cast("string").alias("a"),
                      q(b).cast("string").alias("b")) for i, (a, b) in enumerate(pairs)]
    return (df.select(F.inline(F.array(*items)))
              .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
              .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("o")))


def chi_square_cells(cells: DataFrame) -> DataFrame:
    """Chi-square statistic per pair from its cells.

    2x2 tables get Yates' correction, n*max(|ad-bc| - n/2, 0)^2/(r1 r2 c1 c2);
    other tables use n*(sum O^2/(r c) - 1), clamped at 0.  Empty cells need
    not exist.  The input is already aggregated, so the windows run over
    cells, not rows.
    """
    o = F.col("o").cast("double")
    with_margins = cells.withColumns({
        "r": F.sum(o).over(Window.partitionBy("pair", "a")),
        "c": F.sum(o).over(Window.partitionBy("pair", "b")),
        "n": F.sum(o).over(Window.partitionBy("pair")),
    })
    per_pair = with_margins.groupBy("pair").agg(
        F.first("n").alias("n"),
        F.size(F.collect_set("a")).cast("bigint").alias("levels_a"),
        F.size(F.collect_set("b")).cast("bigint").alias("levels_b"),
        F.sum(o * o / (F.col("r") * F.col("c"))).alias("s"),
        F.max(F.abs(o * F.col("n") - F.col("r") * F.col("c"))).alias("ad_bc"),
        F.max(F.col("r") * (F.col("n") - F.col("r"))).alias("rr"),
        F.max(F.col("c") * (F.col("n") - F.col("c"))).alias("cc"),
    )
    n = F.col("n")
    yates = n * F.pow(F.greatest(F.col("ad_bc") - n / 2, F.lit(0.0)), 2) / (
        F.col("rr") * F.col("cc"))
    plain = F.greatest(n * (F.col("s") - 1), F.lit(0.0))
    chi2 = F.when((F.col("levels_a") == 2) & (F.col("levels_b") == 2), yates).otherwise(plain)
    return per_pair.select("pair", n.cast("bigint").alias("n"), "levels_a", "levels_b",
                           chi2.cast("double").alias("chi2"))


def cramers_v_expr(chi2, n, levels_a, levels_b):
    k = F.least(levels_a, levels_b) - 1
    return F.when(k > 0, F.sqrt(chi2 / (n * k))).cast("double")


def pair_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``pair, col_a, col_b, n, levels_a, levels_b, chi2, v`` for every pair.

    A pair without complete rows has a count of 0 and no statistics.
    """
    stats = chi_square_cells(pair_cells(df, pairs))
    named = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                            "pair int, col_a string, col_b string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "levels_a", "levels_b")]
    return named.join(stats, "pair", "left").select(
        "pair", "col_a", "col_b", *counts, "chi2",
        cramers_v_expr(F.col("chi2"), F.col("n"), F.col("levels_a"),
                       F.col("levels_b")).alias("v"))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square independence statistic of ``a`` against ``b``."""
    return pair_statistics(df, [(a, b)]).select("n", "levels_a", "levels_b", "chi2")


def cramers_v(df: DataFrame, a: str, b: str) -> DataFrame:
    """Cramér's V of ``a`` and ``b`` without bias correction."""
    return pair_statistics(df, [(a, b)]).select("n", "v")


def cramers_v_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """V of every ordered pair of ``cols``; the diagonal is 1.0.

    Only the upper triangle is computed (one shuffle for all pairs); the
    lower triangle mirrors it.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    both = mirrored(pair_statistics(df, pairs), "col_a", "col_b", "v")
    diag = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols],
                                           "col_a string, col_b string, v double")
    return both.unionByName(diag)


def mirrored(df: DataFrame, a: str, b: str, value: str) -> DataFrame:
    """Each ``(a, b, value)`` row and its mirror ``(b, a, value)``, from one
    pass over ``df``."""
    return df.select(F.inline(F.array(
        F.struct(F.col(a).alias(a), F.col(b).alias(b), F.col(value).alias(value)),
        F.struct(F.col(b).alias(a), F.col(a).alias(b), F.col(value).alias(value)))))


def rank_associations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """V of each column against ``target``, ranked weakest first; ties keep
    list order and a null V ranks last."""
    stats = pair_statistics(df, [(c, target) for c in cols])
    order = Window.orderBy(F.col("v").asc_nulls_last(), F.col("pair"))
    return stats.select(F.col("col_a").alias("column"), "v",
                        F.row_number().over(order).cast("int").alias("rank"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Slope and intercept of the unweighted least-squares line of ``y`` on
    ``x`` and the number of points; null with fewer than two points."""
    xx, yy = q(x).cast("double"), q(y).cast("double")
    return df.agg(F.regr_slope(yy, xx).alias("slope"),
                  F.regr_intercept(yy, xx).alias("intercept"),
                  F.regr_count(yy, xx).alias("bins"))
