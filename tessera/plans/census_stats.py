"""Census statistics jobs: descriptive statistics, correlations, tests,
contingency measures, box plots, quantile bins and the two combined reports.

Each job reduces the rows to moments or cells with one wide aggregate or one
shuffle; quantile bins need one extra aggregate for the edges, which are the
only numbers that reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.stats import correlation, welch
from tessera.operators import association as assoc
from tessera.operators import summarize
from tessera.plans.census import (MEASURES, REPORT_MEASURES, census_lenient_load,
                                  census_strict_load)
from tessera.plans.census_sql import LENIENT_CTE, STRICT_CTE, duck_t_p
from tessera.session import new_output_dir
from tessera.sources.sinks import write_table

# Category columns compared pairwise in the redundancy matrix.
PAIR_COLUMNS = ("workclass", "education", "marital_status", "occupation", "relationship",
                "race", "sex")
# Category columns ranked by their association with income, in report order.
INCOME_ASSOCIATION_COLUMNS = ("relationship", "marital_status", "education", "occupation",
                              "sex", "workclass", "race", "native_country")
DISTINCT_COLUMNS = ("workclass", "education", "marital_status", "occupation",
                    "relationship", "race", "sex", "native_country", "income")


def census_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample std and interpolated quartiles of the report measures,
    rounded to two places half to even."""
    return summarize.describe_numeric(census_lenient_load(spark, base_dir),
                                      list(REPORT_MEASURES), decimals=2)


def approx_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``census_describe_numeric`` with approximate quartiles, unrounded."""
    return summarize.describe_numeric(census_lenient_load(spark, base_dir),
                                      list(REPORT_MEASURES), decimals=None, approx=True)


def census_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of report measures."""
    return assoc.corr_matrix(census_lenient_load(spark, base_dir), list(REPORT_MEASURES))


def census_welch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test per report measure, high minus low income, report rounding."""
    t = assoc.welch_table(census_lenient_load(spark, base_dir), list(REPORT_MEASURES),
                          "income_bin", 1, 0)
    return t.select("measure", F.bround("t", 2).alias("t"), "p",
                    F.bround("mean_a", 1).alias("mean_high"),
                    F.bround("mean_b", 1).alias("mean_low"),
                    (F.col("p") < 0.05).alias("significant"))


def census_strict_with_fnlwgt(spark: SparkSession, base_dir: str) -> DataFrame:
    return census_strict_load(spark, base_dir).filter(F.col("fnlwgt").isNotNull())


def fnlwgt_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test of fnlwgt, low minus high income, with a verdict."""
    t = assoc.welch_table(census_strict_with_fnlwgt(spark, base_dir), ["fnlwgt"],
                          "income_target", 0, 1)
    return t.select(F.col("n_a").alias("n_low"), F.col("n_b").alias("n_high"),
                    F.col("mean_a").alias("mean_low"), F.col("mean_b").alias("mean_high"),
                    "t", "df", "p", (F.col("p") < 0.05).alias("significant"))


def fnlwgt_point_biserial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-biserial r of fnlwgt and the income target with its p-value."""
    return assoc.point_biserial(census_strict_with_fnlwgt(spark, base_dir), "fnlwgt",
                                "income_target")


def sex_income_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yates-corrected chi-square of sex against the income label."""
    return assoc.chi_square(census_lenient_load(spark, base_dir), "sex", "income")


def education_income_cramers_v(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V of education and the income label."""
    return assoc.cramers_v(census_lenient_load(spark, base_dir), "education", "income")


def census_cramers_v_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V of every pair of the seven category columns."""
    return assoc.cramers_v_matrix(census_lenient_load(spark, base_dir), list(PAIR_COLUMNS))


def income_association_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category columns ranked by Cramér's V with income, weakest first."""
    return assoc.rank_associations(census_lenient_load(spark, base_dir),
                                   list(INCOME_ASSOCIATION_COLUMNS), "income")


def hours_box_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of weekly hours per sex."""
    return summarize.box_stats(census_lenient_load(spark, base_dir), "sex", "hours_per_week")


def approx_hours_box_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of weekly hours per sex from approximate quartiles."""
    return summarize.box_stats(census_lenient_load(spark, base_dir), "sex", "hours_per_week",
                               approx=True)


def fnlwgt_decile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile bin of fnlwgt for every person, with the bin's edges."""
    strict = census_strict_load(spark, base_dir)
    return summarize.quantile_bin(strict, "fnlwgt").select(
        "row_id", "fnlwgt", "bin", "lower", "upper")


def income_rate_by_age_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-income percent and mean age per age decile."""
    b = summarize.binned_rate(census_strict_load(spark, base_dir), "age", "income_target")
    return b.select("bin", F.col("mean").alias("age_mean"), "high_income_rate",
                    "sample_count")


def census_binned_rate_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-income percent per decile bin of each of the six measures."""
    return summarize.binned_rate_many(census_strict_load(spark, base_dir), list(MEASURES),
                                      "income_target")


def binned_trends(strict: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    """Bins of every measure with the trend line over them, the correlation of
    the measure with ``label`` and the overall rate."""
    figures = strict.agg((F.avg(label) * 100).alias("overall_rate"),
                         *[correlation(label, c).alias(f"r_{c}") for c in measures]).first()
    of_measure = Window.partitionBy("measure")
    enough = F.count(F.lit(1)).over(of_measure) >= 2
    line = {"slope": F.regr_slope("high_income_rate", "measure_mean").over(of_measure),
            "intercept": F.regr_intercept("high_income_rate", "measure_mean").over(of_measure)}
    r = F.create_map(*[F.lit(x).cast(kind) for c in measures
                       for x, kind in ((c, "string"), (figures[f"r_{c}"], "double"))])
    return (summarize.binned_rate_many(strict, list(measures), label)
            .withColumns({name: F.when(enough, value) for name, value in line.items()})
            .select("measure", "bin", "measure_mean", "high_income_rate", "sample_count", "slope", "intercept",
                    (F.col("slope") * F.col("measure_mean") + F.col("intercept")).alias("trend_value"),
                    r[F.col("measure")].alias("r"), F.lit(figures["overall_rate"]).cast("double").alias("overall_rate")))


def census_binned_trend_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile bins, trend line and overall rate of each of the six measures."""
    return binned_trends(census_strict_load(spark, base_dir), MEASURES, "income_target")


def approx_fnlwgt_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate fnlwgt deciles: edges, people and high-income percent per bin."""
    rows = census_strict_with_fnlwgt(spark, base_dir)
    edges = summarize.quantile_edges(rows, "fnlwgt", approx=True)
    binned = summarize.quantile_bin(rows, "fnlwgt", edges=edges)
    return (binned.groupBy("bin", "lower", "upper")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       (F.avg(F.col("income_target").cast("double")) * 100)
                       .alias("high_income_rate")))


def fnlwgt_analysis(strict: DataFrame) -> DataFrame:
    """Bins of fnlwgt with their high-income percent, the trend line over the
    bins, the overall rate, the point-biserial r and the Welch test (target
    0 minus 1), repeated on every bin row.

    After the edges, one shuffle reduces the rows to moments per (bin,
    class); everything else is computed from those few rows.  Moments of
    several groups are combined with the parallel variance formula.
    """
    edges = summarize.quantile_edges(strict, "fnlwgt")
    x = F.col("fnlwgt").cast("double")
    g = (strict.withColumn("bin", summarize.bin_expr(F.col("fnlwgt"), edges))
               .groupBy("bin", "income_target")
               .agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"),
                    F.avg(x).alias("m"),
                    F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias("m2")))
    everything = Window.partitionBy()
    binned = F.col("bin").isNotNull()
    is1 = F.col("income_target") == 1
    n = F.col("n").cast("double")

    def over_class(expr: Column, cls: Column) -> Column:
        return F.sum(F.when(binned & cls, expr).otherwise(0.0)).over(everything)

    g = g.withColumns({
        "overall_rate": 100 * F.sum(F.when(is1, F.col("rows")).otherwise(0)).over(everything)
        / F.sum("rows").over(everything),
        "n1": over_class(n, is1), "n0": over_class(n, ~is1),
        "s1": over_class(n * F.col("m"), is1), "s0": over_class(n * F.col("m"), ~is1),
    })
    g = g.withColumns({"mean1": F.try_divide("s1", "n1"), "mean0": F.try_divide("s0", "n0")})
    own_mean = F.when(is1, F.col("mean1")).otherwise(F.col("mean0"))
    dev = F.col("m2") + n * (F.col("m") - own_mean) * (F.col("m") - own_mean)
    g = g.withColumns({"M2_1": over_class(dev, is1), "M2_0": over_class(dev, ~is1)})
    n0, n1 = F.col("n0"), F.col("n1")
    tot = n0 + n1
    diff = F.col("mean1") - F.col("mean0")
    m2_all = F.col("M2_0") + F.col("M2_1") + n0 * n1 / tot * diff * diff
    r = F.when((m2_all > 0) & (n0 > 0) & (n1 > 0),
               diff * F.sqrt(n0 * n1) / (tot * F.sqrt(m2_all / tot)))
    w = welch(n0, F.col("mean0"), F.try_divide(F.col("M2_0"), n0 - 1),
              n1, F.col("mean1"), F.try_divide(F.col("M2_1"), n1 - 1))
    g = g.withColumns({"r": r.cast("double"), "t_stat": w["t"].cast("double"),
                       "p_value": w["p"]})
    per_bin = Window.partitionBy("bin")
    bins = (g.filter(binned)
             .withColumns({
                 "sample_count": F.sum("n").over(per_bin),
                 "fnlwgt_mean": F.sum(n * F.col("m")).over(per_bin) / F.sum(n).over(per_bin),
                 "high_income_rate": 100 * F.sum(F.when(is1, n).otherwise(0.0)).over(per_bin)
                 / F.sum(n).over(per_bin),
                 "__first": F.row_number().over(per_bin.orderBy("income_target"))})
             .filter(F.col("__first") == 1))
    line = Window.partitionBy()
    bins = bins.withColumns({
        "slope": F.regr_slope("high_income_rate", "fnlwgt_mean").over(line),
        "intercept": F.regr_intercept("high_income_rate", "fnlwgt_mean").over(line)})
    return bins.select(
        "bin", "fnlwgt_mean", "high_income_rate", F.col("sample_count").cast("bigint"),
        (F.col("slope") * F.col("fnlwgt_mean") + F.col("intercept")).alias("trend_value"),
        "overall_rate", "r", "t_stat", "p_value")


def fnlwgt_income_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """fnlwgt against high income: bins, trend, overall rate and tests."""
    return fnlwgt_analysis(census_strict_load(spark, base_dir))


def fnlwgt_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of high-income percent on mean fnlwgt over the bins."""
    bins = summarize.binned_rate(census_strict_load(spark, base_dir), "fnlwgt",
                                 "income_target")
    return assoc.linear_trend(bins, "mean", "high_income_rate")


def approx_distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct values of each text column."""
    return summarize.distinct_levels(census_strict_load(spark, base_dir),
                                     list(DISTINCT_COLUMNS))


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _row(section: str, item, stat, value: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), _as_col(item).alias("item"),
                    _as_col(stat).alias("stat"), value.cast("double").alias("value"))


def statistical_report(lenient: DataFrame) -> DataFrame:
    """Figures of the census statistical report as ``(section, item, stat,
    value)`` rows, unrounded.

    Overview, descriptive statistics, correlations and Welch tests come from
    one wide aggregate; the education rates from one grouped shuffle.
    """
    m = list(REPORT_MEASURES)
    aggs = [F.count(F.lit(1)).alias("rows"), (F.avg("income_bin") * 100).alias("pos")]
    for c in m:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 summarize.quantile_expr(c, summarize.QUARTILES).alias(f"{c}__q")]
        for tag, cls in (("h", 1), ("l", 0)):
            xc = F.when(F.col("income_bin") == cls, x)
            aggs += [F.count(xc).alias(f"{c}__n{tag}"), F.avg(xc).alias(f"{c}__m{tag}"),
                     F.var_samp(xc).alias(f"{c}__v{tag}")]
    for i, a in enumerate(m):
        for b in m[i + 1:]:
            aggs.append(correlation(a, b).alias(f"{a}__r__{b}"))
        aggs.append(F.var_pop(F.col(a).cast("double")).alias(f"{a}__vp"))
    wide = lenient.agg(*aggs)
    rows = [_row("overview", "rows", "count", F.col("rows")),
            _row("overview", "income", "positive_pct", F.col("pos"))]
    for c in m:
        rows += [_row("describe", c, "mean", F.col(f"{c}__mean")),
                 _row("describe", c, "std", F.col(f"{c}__std"))]
        rows += [_row("describe", c, s, F.col(f"{c}__q")[k])
                 for k, s in enumerate(("q25", "q50", "q75"))]
        w = welch(F.col(f"{c}__nh"), F.col(f"{c}__mh"), F.col(f"{c}__vh"),
                  F.col(f"{c}__nl"), F.col(f"{c}__ml"), F.col(f"{c}__vl"))
        rows += [_row("ttest", c, "t", w["t"]), _row("ttest", c, "p", w["p"]),
                 _row("ttest", c, "mean_high", F.col(f"{c}__mh")),
                 _row("ttest", c, "mean_low", F.col(f"{c}__ml"))]
    for i, a in enumerate(m):
        for j, b in enumerate(m):
            if i == j:
                r = F.when((F.col(f"{a}__vp") > 0) & (F.col("rows") >= 2), F.lit(1.0))
            else:
                lo, hi = (a, b) if i < j else (b, a)
                r = F.col(f"{lo}__r__{hi}")
            rows.append(_row("corr", a, b, r))
    figures = wide.select(F.inline(F.array(*rows)))
    rates = summarize.rate_by_group(lenient, "education", "income_bin")
    edu = rates.select(F.struct(F.lit("education_rate").alias("section"),
                                F.col("education").alias("item"), F.lit("rate").alias("stat"),
                                F.col("rate").alias("value")).alias("r")).select("r.*")
    top = summarize.top_group(rates, "education").select(
        F.lit("top").alias("section"), F.col("education").alias("item"),
        F.lit("rate").alias("stat"), F.col("rate").alias("value"))
    return figures.unionByName(edu).unionByName(top)


def census_statistical_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The census statistical report figures, written as a table and read from it."""
    path = new_output_dir(spark, "census_statistical_report")
    return spark.read.parquet(write_table(statistical_report(census_lenient_load(spark, base_dir)), path))


def relationship_overview_rows(lenient: DataFrame) -> DataFrame:
    """Correlations, V against income, pairwise V and hours box statistics
    per sex as ``(section, item, other, value)`` rows.

    All 29 contingency tables share one shuffle.
    """
    corr = assoc.corr_matrix(lenient, list(REPORT_MEASURES)).select(
        F.lit("corr").alias("section"), F.col("col_a").alias("item"),
        F.col("col_b").alias("other"), F.col("r").alias("value"))
    inc = [(c, "income") for c in INCOME_ASSOCIATION_COLUMNS]
    pairs = [(a, b) for i, a in enumerate(PAIR_COLUMNS) for b in PAIR_COLUMNS[i + 1:]]
    stats = assoc.pair_statistics(lenient, inc + pairs)
    n_inc = len(inc)
    is_income = F.col("pair") < n_inc
    contingency = stats.select(F.inline(F.array(
        F.struct(F.when(is_income, "income").otherwise("pair").alias("section"),
                 F.col("col_a").alias("item"), F.col("col_b").alias("other"),
                 F.col("v").alias("value")),
        F.struct(F.when(is_income, None).otherwise("pair").alias("section"),
                 F.col("col_b").alias("item"), F.col("col_a").alias("other"),
                 F.col("v").alias("value"))))).filter(F.col("section").isNotNull())
    diag = lenient.sparkSession.createDataFrame(
        [("pair", c, c, 1.0) for c in PAIR_COLUMNS],
        "section string, item string, other string, value double")
    box = summarize.box_stats(lenient, "sex", "hours_per_week")
    box_rows = box.select(F.inline(F.array(*[
        F.struct(F.lit("box").alias("section"), F.col("sex").alias("item"),
                 F.lit(s).alias("other"), F.col(s).cast("double").alias("value"))
        for s in ("q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")])))
    return corr.unionByName(contingency).unionByName(diag).unionByName(box_rows)


def relationship_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relationships among census variables in one long table."""
    return relationship_overview_rows(census_lenient_load(spark, base_dir))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Chi-square here is the textbook sum over the full
# grid of (|O - E| - correction)^2 / E, an independent route to the same value.


_MS = list(REPORT_MEASURES)


def _duck_corr(a: str, b: str, src: str) -> str:
    sxx, syy, sxy = (f"regr_sxx({b}::DOUBLE, {a}::DOUBLE)", f"regr_syy({b}::DOUBLE, {a}::DOUBLE)",
                     f"regr_sxy({b}::DOUBLE, {a}::DOUBLE)")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {sxx} > 0 AND {syy} > 0 "
            f"THEN {sxy} / sqrt({sxx} * {syy}) END AS r FROM {src}")


def _duck_pair(a: str, b: str, src: str, tag: str) -> str:
    """CTEs named {tag}_* computing n, levels, chi2 and V of one pair."""
    return f"""
{tag}_b AS (SELECT {a}::VARCHAR AS a, {b}::VARCHAR AS b FROM {src}
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
{tag}_o AS (SELECT a, b, count(*)::DOUBLE AS o FROM {tag}_b GROUP BY ALL),
{tag}_r AS (SELECT a, count(*)::DOUBLE AS r FROM {tag}_b GROUP BY a),
{tag}_c AS (SELECT b, count(*)::DOUBLE AS c FROM {tag}_b GROUP BY b),
{tag}_k AS (SELECT (SELECT count(*) FROM {tag}_r) AS la, (SELECT count(*) FROM {tag}_c) AS lb,
                   (SELECT count(*)::DOUBLE FROM {tag}_b) AS n),
{tag}_g AS (SELECT coalesce(o.o, 0) AS o, r.r * c.c / k.n AS e, k.la, k.lb, k.n
            FROM {tag}_r r CROSS JOIN {tag}_c c CROSS JOIN {tag}_k k
            LEFT JOIN {tag}_o o ON o.a = r.a AND o.b = c.b),
{tag} AS (SELECT '{a}' AS col_a, '{b}' AS col_b, max(n)::BIGINT AS n, max(la) AS levels_a,
                 max(lb) AS levels_b,
                 CASE WHEN max(la) = 2 AND max(lb) = 2
                      THEN sum(power(greatest(abs(o - e) - 0.5, 0), 2) / e)
                      ELSE sum(power(o - e, 2) / e) END AS chi2
          FROM {tag}_g),
{tag}_v AS (SELECT *, CASE WHEN least(levels_a, levels_b) > 1
                       THEN sqrt(chi2 / (n * (least(levels_a, levels_b) - 1))) END AS v
            FROM {tag})"""


def _duck_bins(col: str, src: str, tag: str) -> str:
    # Ranks are in tenths, so that whole ones stay whole.
    rank = "k * (n - 1)"
    edge = f"(v[{rank} // 10 + 1] * (10 - {rank} % 10) + v[least({rank} // 10 + 2, n)] * ({rank} % 10)) / 10"
    return f"""
{tag}_e AS (SELECT list_sort(list_distinct(list_transform(range(11), lambda k: {edge}))) AS edges
            FROM (SELECT list({col}::DOUBLE ORDER BY {col}) AS v, count(*) AS n FROM {src} WHERE {col} IS NOT NULL)),
{tag} AS (SELECT s.*, CASE WHEN {col} IS NULL THEN NULL
                 ELSE greatest(len(list_filter(edges, lambda x: x < {col})) - 1, 0) END AS bin,
                 edges FROM {src} s, {tag}_e)"""


def _duck_welch(cols, src: str, label: str, a: int, b: int) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS measure, count({c}) FILTER (WHERE {label} = {a}) AS n_a, "
        f"avg({c}) FILTER (WHERE {label} = {a}) AS m_a, "
        f"var_samp({c}) FILTER (WHERE {label} = {a}) AS v_a, "
        f"count({c}) FILTER (WHERE {label} = {b}) AS n_b, "
        f"avg({c}) FILTER (WHERE {label} = {b}) AS m_b, "
        f"var_samp({c}) FILTER (WHERE {label} = {b}) AS v_b FROM {src}" for c in cols)
    return f"""
wm AS ({parts}),
ws AS (SELECT *, v_a / n_a AS s_a, v_b / n_b AS s_b FROM wm),
wt AS (SELECT *, (m_a - m_b) / sqrt(s_a + s_b) AS tv,
              power(s_a + s_b, 2) / (power(s_a, 2) / (n_a - 1) + power(s_b, 2) / (n_b - 1)) AS dof
       FROM ws),
welch AS (SELECT *, {duck_t_p('tv', 'dof')} AS p FROM wt)"""


CENSUS_DESCRIBE_NUMERIC_SQL = f"""
WITH {LENIENT_CTE}, d AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS measure, avg({c}) AS mean, stddev_samp({c}) AS std, quantile_cont({c}::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM lenient" for c in _MS)})
SELECT measure, round_even(mean, 2), round_even(std, 2), round_even(q[1], 2),
       round_even(q[2], 2), round_even(q[3], 2) FROM d
"""

CENSUS_CORR_MATRIX_SQL = f"""
WITH {LENIENT_CTE}
{" UNION ALL ".join(_duck_corr(a, b, "lenient") for a in _MS for b in _MS)}
"""

CENSUS_WELCH_TABLE_SQL = f"""
WITH {LENIENT_CTE}, {_duck_welch(_MS, "lenient", "income_bin", 1, 0)}
SELECT measure, round_even(tv, 2) AS t, p, round_even(m_a, 1) AS mean_high,
       round_even(m_b, 1) AS mean_low, p < 0.05 AS significant FROM welch
"""

FNLWGT_WELCH_TEST_SQL = f"""
WITH {STRICT_CTE}, sf AS (SELECT * FROM strict WHERE fnlwgt IS NOT NULL),
{_duck_welch(["fnlwgt"], "sf", "income_target", 0, 1)}
SELECT n_a AS n_low, n_b AS n_high, m_a AS mean_low, m_b AS mean_high, tv AS t, dof AS df, p,
       p < 0.05 AS significant FROM welch
"""

FNLWGT_POINT_BISERIAL_SQL = f"""
WITH {STRICT_CTE},
s AS (SELECT count(*) AS n,
             CASE WHEN regr_sxx(fnlwgt, income_target) > 0 AND regr_syy(fnlwgt, income_target) > 0
             THEN regr_sxy(fnlwgt, income_target)
                  / sqrt(regr_sxx(fnlwgt, income_target) * regr_syy(fnlwgt, income_target)) END AS r
      FROM strict WHERE fnlwgt IS NOT NULL),
tt AS (SELECT n, r, r * sqrt((n - 2) / (1 - r * r)) AS tv, (n - 2)::DOUBLE AS dof FROM s)
SELECT n, r, {duck_t_p('tv', 'dof')} AS p FROM tt
"""

SEX_INCOME_CHI_SQUARE_SQL = f"""
WITH {LENIENT_CTE}, {_duck_pair("sex", "income", "lenient", "p0")}
SELECT n, levels_a, levels_b, chi2 FROM p0
"""

EDUCATION_INCOME_CRAMERS_V_SQL = f"""
WITH {LENIENT_CTE}, {_duck_pair("education", "income", "lenient", "p0")}
SELECT n, v FROM p0_v
"""

_PAIRS = [(a, b) for i, a in enumerate(PAIR_COLUMNS) for b in PAIR_COLUMNS[i + 1:]]

CENSUS_CRAMERS_V_MATRIX_SQL = f"""
WITH {LENIENT_CTE}, {", ".join(_duck_pair(a, b, "lenient", f"p{i}") for i, (a, b) in enumerate(_PAIRS))},
up AS ({" UNION ALL ".join(f"SELECT col_a, col_b, v FROM p{i}_v" for i in range(len(_PAIRS)))})
SELECT col_a, col_b, v FROM up
UNION ALL SELECT col_b, col_a, v FROM up
UNION ALL {" UNION ALL ".join(f"SELECT '{c}', '{c}', 1.0" for c in PAIR_COLUMNS)}
"""

INCOME_ASSOCIATION_RANK_SQL = f"""
WITH {LENIENT_CTE}, {", ".join(_duck_pair(c, "income", "lenient", f"p{i}") for i, c in enumerate(INCOME_ASSOCIATION_COLUMNS))},
allv AS ({" UNION ALL ".join(f"SELECT {i} AS pos, col_a AS column, v FROM p{i}_v" for i in range(len(INCOME_ASSOCIATION_COLUMNS)))})
SELECT "column", v, (row_number() OVER (ORDER BY v ASC NULLS LAST, pos))::INTEGER AS rank FROM allv
"""

HOURS_BOX_BY_SEX_SQL = f"""
WITH {LENIENT_CTE},
b AS (SELECT sex, hours_per_week::DOUBLE AS h FROM lenient
      WHERE sex IS NOT NULL AND hours_per_week IS NOT NULL),
q AS (SELECT sex, quantile_cont(h, 0.25) AS q1, quantile_cont(h, 0.5) AS med,
             quantile_cont(h, 0.75) AS q3, count(*) AS rows FROM b GROUP BY sex)
SELECT q.sex, q1, med, q3,
       min(h) FILTER (WHERE h >= q1 - 1.5 * (q3 - q1)),
       max(h) FILTER (WHERE h <= q3 + 1.5 * (q3 - q1)),
       count(*) FILTER (WHERE h < q1 - 1.5 * (q3 - q1) OR h > q3 + 1.5 * (q3 - q1)),
       q.rows
FROM b JOIN q ON b.sex = q.sex GROUP BY q.sex, q1, med, q3, q.rows
"""

FNLWGT_DECILE_BINS_SQL = f"""
WITH {STRICT_CTE}, {_duck_bins("fnlwgt", "strict", "fb")}
SELECT row_id, fnlwgt, bin::INTEGER, edges[bin + 1] AS lower,
       coalesce(edges[bin + 2], edges[bin + 1]) AS upper FROM fb
"""

INCOME_RATE_BY_AGE_DECILE_SQL = f"""
WITH {STRICT_CTE}, {_duck_bins("age", "strict", "ab")}
SELECT bin::INTEGER, avg(age) AS age_mean, 100 * avg(income_target) AS high_income_rate,
       count(*) AS sample_count FROM ab WHERE age IS NOT NULL GROUP BY bin
"""

CENSUS_BINNED_RATE_ALL_MEASURES_SQL = f"""
WITH {STRICT_CTE}, {", ".join(_duck_bins(c, "strict", f"b_{c}") for c in MEASURES)}
{" UNION ALL ".join(f"SELECT '{c}' AS measure, bin::INTEGER AS bin, avg({c}) AS measure_mean, 100 * avg(income_target) AS high_income_rate, count(*) AS sample_count FROM b_{c} WHERE {c} IS NOT NULL GROUP BY bin" for c in MEASURES)}
"""

CENSUS_BINNED_TREND_ALL_MEASURES_SQL = f"""
WITH {STRICT_CTE}, {", ".join(_duck_bins(c, "strict", f"b_{c}") for c in MEASURES)},
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS measure, bin::INTEGER AS bin, avg({c}) AS measure_mean, 100 * avg(income_target) AS high_income_rate, count(*) AS sample_count FROM b_{c} WHERE {c} IS NOT NULL GROUP BY bin" for c in MEASURES)}),
l AS (SELECT measure, regr_slope(high_income_rate, measure_mean) AS slope,
             regr_intercept(high_income_rate, measure_mean) AS intercept FROM m GROUP BY measure),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS measure, corr(income_target, {c}) AS r FROM strict" for c in MEASURES)})
SELECT m.*, slope, intercept, slope * measure_mean + intercept AS trend_value, r,
       (SELECT 100 * avg(income_target) FROM strict) AS overall_rate
FROM m JOIN l USING (measure) JOIN r USING (measure)
"""

_FNLWGT_BINS_CTE = f"""
{STRICT_CTE}, {_duck_bins("fnlwgt", "strict", "fb")},
bins AS (SELECT bin::INTEGER AS bin, avg(fnlwgt) AS fnlwgt_mean,
                100 * avg(income_target) AS high_income_rate, count(*) AS sample_count
         FROM fb WHERE fnlwgt IS NOT NULL GROUP BY bin)"""

FNLWGT_RATE_TREND_SQL = f"""
WITH {_FNLWGT_BINS_CTE}
SELECT regr_slope(high_income_rate, fnlwgt_mean) AS slope,
       regr_intercept(high_income_rate, fnlwgt_mean) AS intercept, count(*) AS bins FROM bins
"""

FNLWGT_INCOME_ANALYSIS_SQL = f"""
WITH {_FNLWGT_BINS_CTE},
line AS (SELECT regr_slope(high_income_rate, fnlwgt_mean) AS slope,
                regr_intercept(high_income_rate, fnlwgt_mean) AS intercept FROM bins),
overall AS (SELECT 100 * avg(income_target) AS overall_rate FROM strict),
sf AS (SELECT * FROM strict WHERE fnlwgt IS NOT NULL),
pb AS (SELECT regr_sxy(fnlwgt, income_target)
              / sqrt(regr_sxx(fnlwgt, income_target) * regr_syy(fnlwgt, income_target)) AS r
       FROM sf),
{_duck_welch(["fnlwgt"], "sf", "income_target", 0, 1)}
SELECT bin, fnlwgt_mean, high_income_rate, sample_count,
       slope * fnlwgt_mean + intercept AS trend_value, overall_rate, r, tv AS t_stat, p AS p_value
FROM bins, line, overall, pb, welch
"""

CENSUS_STATISTICAL_REPORT_SQL = f"""
WITH {LENIENT_CTE}, {_duck_welch(_MS, "lenient", "income_bin", 1, 0)},
d AS ({" UNION ALL ".join(f"SELECT '{c}' AS m, avg({c}) AS mean, stddev_samp({c}) AS std, quantile_cont({c}::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM lenient" for c in _MS)}),
c AS ({" UNION ALL ".join(_duck_corr(a, b, "lenient") for a in _MS for b in _MS)}),
e AS (SELECT education, avg(income_bin) AS rate FROM lenient WHERE education IS NOT NULL
      GROUP BY education)
SELECT 'overview' AS section, 'rows' AS item, 'count' AS stat, count(*)::DOUBLE AS value FROM lenient
UNION ALL SELECT 'overview', 'income', 'positive_pct', 100 * avg(income_bin) FROM lenient
UNION ALL SELECT 'describe', m, 'mean', mean FROM d
UNION ALL SELECT 'describe', m, 'std', std FROM d
UNION ALL SELECT 'describe', m, 'q25', q[1] FROM d
UNION ALL SELECT 'describe', m, 'q50', q[2] FROM d
UNION ALL SELECT 'describe', m, 'q75', q[3] FROM d
UNION ALL SELECT 'corr', col_a, col_b, r FROM c
UNION ALL SELECT 'ttest', measure, 't', tv FROM welch
UNION ALL SELECT 'ttest', measure, 'p', p FROM welch
UNION ALL SELECT 'ttest', measure, 'mean_high', m_a FROM welch
UNION ALL SELECT 'ttest', measure, 'mean_low', m_b FROM welch
UNION ALL SELECT 'education_rate', education, 'rate', rate FROM e
UNION ALL (SELECT 'top', education, 'rate', rate FROM e ORDER BY rate DESC, education LIMIT 1)
"""

_INC = list(INCOME_ASSOCIATION_COLUMNS)

RELATIONSHIP_OVERVIEW_SQL = f"""
WITH {LENIENT_CTE},
{", ".join(_duck_pair(c, "income", "lenient", f"i{i}") for i, c in enumerate(_INC))},
{", ".join(_duck_pair(a, b, "lenient", f"p{i}") for i, (a, b) in enumerate(_PAIRS))},
c AS ({" UNION ALL ".join(_duck_corr(a, b, "lenient") for a in _MS for b in _MS)}),
up AS ({" UNION ALL ".join(f"SELECT col_a, col_b, v FROM p{i}_v" for i in range(len(_PAIRS)))}),
b AS (SELECT sex, hours_per_week::DOUBLE AS h FROM lenient
      WHERE sex IS NOT NULL AND hours_per_week IS NOT NULL),
q AS (SELECT sex, quantile_cont(h, 0.25) AS q1, quantile_cont(h, 0.5) AS med,
             quantile_cont(h, 0.75) AS q3 FROM b GROUP BY sex),
bx AS (SELECT q.sex, q1, med, q3,
              min(h) FILTER (WHERE h >= q1 - 1.5 * (q3 - q1)) AS lw,
              max(h) FILTER (WHERE h <= q3 + 1.5 * (q3 - q1)) AS uw,
              count(*) FILTER (WHERE h < q1 - 1.5 * (q3 - q1) OR h > q3 + 1.5 * (q3 - q1)) AS o
       FROM b JOIN q ON b.sex = q.sex GROUP BY q.sex, q1, med, q3)
SELECT 'corr' AS section, col_a AS item, col_b AS other, r AS value FROM c
UNION ALL {" UNION ALL ".join(f"SELECT 'income', col_a, 'income', v FROM i{i}_v" for i in range(len(_INC)))}
UNION ALL SELECT 'pair', col_a, col_b, v FROM up
UNION ALL SELECT 'pair', col_b, col_a, v FROM up
UNION ALL {" UNION ALL ".join(f"SELECT 'pair', '{c}', '{c}', 1.0" for c in PAIR_COLUMNS)}
UNION ALL SELECT 'box', sex, 'q1', q1 FROM bx
UNION ALL SELECT 'box', sex, 'median', med FROM bx
UNION ALL SELECT 'box', sex, 'q3', q3 FROM bx
UNION ALL SELECT 'box', sex, 'lower_whisker', lw FROM bx
UNION ALL SELECT 'box', sex, 'upper_whisker', uw FROM bx
UNION ALL SELECT 'box', sex, 'outliers', o::DOUBLE FROM bx
"""
