"""Statistical formulas as column expressions.

Spark reduces the data to counts and moments; these helpers turn those
aggregates into test statistics.  Spark SQL has no distribution functions,
so the Student t tail comes from the regularised incomplete beta function of
Apache Commons Math, which ships with Spark, called through ``try_reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of ``t`` on ``df`` degrees of freedom.

    p = I_x(df/2, 1/2) with x = df / (df + t^2).  An infinite ``t`` gives 0;
    a null or non-positive ``df`` gives null.  Tiny values underflow to 0.
    """
    x = df / (df + t * t)
    beta = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), (df / 2).cast("double"), F.lit(0.5).cast("double"),
    ).cast("double")
    return (
        F.when(t.isNull() | df.isNull() | (df <= 0) | F.isnan(df), F.lit(None))
        .when(F.isnan(t), F.lit(None))
        .when(F.abs(t) == float("inf"), F.lit(0.0))
        .otherwise(beta)
        .cast("double")
    )


def chi_square_one_p(statistic: Column) -> Column:
    """Probability that a chi-square variable with one degree of freedom is at least ``statistic``."""
    return F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           F.sqrt(statistic / 2)).cast("double")


def welch(n_a: Column, mean_a: Column, var_a: Column,
          n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """Welch's unequal-variance t-test of group a minus group b.

    Returns the statistic ``t``, the Welch-Satterthwaite degrees of freedom
    ``df`` and the two-sided ``p``.  Undefined quantities are null.
    """
    s_a = F.try_divide(var_a, n_a)
    s_b = F.try_divide(var_b, n_b)
    se = F.sqrt(s_a + s_b)
    t = F.try_divide(mean_a - mean_b, se)
    dof = F.try_divide(
        (s_a + s_b) * (s_a + s_b),
        F.try_divide(s_a * s_a, n_a - 1) + F.try_divide(s_b * s_b, n_b - 1),
    )
    return {"t": t, "df": dof, "p": student_t_two_sided_p(t, dof)}


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moments; null when either side has no spread."""
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).cast("double")


def correlation(a: str | Column, b: str | Column) -> Column:
    """Pearson r over rows where both columns are non-null (an aggregate)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    a, b = a.cast("double"), b.cast("double")
    return pearson_from_moments(F.regr_sxy(b, a), F.regr_sxx(b, a), F.regr_syy(b, a))


def point_biserial_p(r: Column, n: Column) -> Column:
    """Two-sided p of Pearson ``r`` on ``n - 2`` degrees of freedom."""
    dof = (n - 2).cast("double")
    one_minus = F.lit(1.0) - r * r
    t = F.when(one_minus > 0, r * F.sqrt(dof / one_minus)).when(
        r.isNotNull(), F.signum(r) * float("inf"))
    return student_t_two_sided_p(t, dof)
