"""People compared with their like: splits that keep copies together, the income gap, attribute combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.clean import select_cohort, strip_suffix
from tessera.operators.cumulative import running_sums
from tessera.operators.split import class_counts
from tessera.operators.summarize import melt
from tessera.plans.census import CENSUS_COLUMNS, census_strict_load, clean_census_text, persons
from tessera.plans.census_sql import STRICT_CTE, TEXT_COLUMNS
from tessera.session import new_output_dir
from tessera.sources.sinks import write_table

#: Traits that the income gap is adjusted for, one at a time and all together.
TRAITS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "native_country", "age",
          "hours_per_week")


def copy_safe_split(df: DataFrame, label: str, columns: tuple[str, ...] = CENSUS_COLUMNS, test_size: float = 0.2,
                    folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``split`` and ``fold``; rows that are equal in ``columns`` get the same.

    Each distinct row has a hash, and the classes are cut at hashes: the
    holdout takes the lowest, then come the folds.  A few cut points per class
    decide for every row by itself, so a person stored very often is no
    burden.  Each part misses its share of a class by less than the largest
    group of copies.
    """
    spark = df.sparkSession
    hashed = df.withColumn("__hash", F.md5(F.concat(F.lit(f"{seed}:"), F.to_json(F.struct(*columns)))))
    groups = hashed.groupBy(label, "__hash").agg(F.count("*").alias("rows")).withColumn("chunk", F.substring("__hash", 1, 4))
    upto = spark.read.parquet(write_table(running_sums(groups, [label], "__hash", "chunk", {"rows": "upto"}),
                                          new_output_dir(spark, "copy_groups")))
    before = F.col("upto") - F.col("rows")
    sizes = class_counts(df, label)

    def cuts(shares: dict) -> dict:
        """Per class the first hash, and the rows before it, from which on so many rows have passed."""
        found = upto.groupBy(label).agg(*[F.min(F.when(before >= F.create_map(*[F.lit(x) for c, s in shares.items() for x in (c, s[i])])[
            F.col(label)], F.struct("__hash", before.alias("rows")))) for i in range(len(next(iter(shares.values()))))]).collect()
        return {r[0]: [(x["__hash"], x["rows"]) if x else ("g", sizes[r[0]]) for x in r[1:]] for r in found}

    if not sizes:
        return df.withColumns({"split": F.lit("test"), "fold": F.lit(None).cast("int")})
    test = cuts({c: [test_size * n] for c, n in sizes.items()})
    ends = {c: first[0][1] for c, first in test.items()}
    inner = cuts({c: [ends[c] + (n - ends[c]) * k / folds for k in range(1, folds)] for c, n in sizes.items()})
    split, fold = F.lit("train"), F.lit(None).cast("int")
    for c in sizes:
        here = F.col(label) == c
        split = F.when(here & (F.col("__hash") < test[c][0][0]), "test").otherwise(split)
        number = sum(((F.col("__hash") >= cut).cast("int") for cut, _ in inner[c]), F.lit(0))
        fold = F.when(here & (F.col("__hash") >= test[c][0][0]), number).otherwise(fold)
    return hashed.withColumns({"split": split, "fold": fold}).drop("__hash")


def census_copy_safe_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """A holdout and three folds that never part copies of one person."""
    return copy_safe_split(census_strict_load(spark, base_dir), "income_target").select("row_id", "income_target", "split", "fold")


def labelled_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned people with a known income class, and ``high`` for the upper one."""
    people = strip_suffix(clean_census_text(persons(spark, base_dir)), "income", ".")
    return people.filter(F.col("income").isin("<=50K", ">50K")).withColumn("high", (F.col("income") == ">50K").cast("long"))


def income_gap(people: DataFrame) -> DataFrame:
    """The weighted difference of the high-income shares of men and women within strata of equal traits."""
    def stratum(name: str, columns: tuple[str, ...]) -> Column:
        # JSON leaves nulls out, so a null is a value of its own.
        return F.struct(F.lit(name).alias("adjusted_for"), F.to_json(F.struct(F.lit(0).alias("_"), *columns)).alias("stratum"))

    strata = [stratum("none", ()), *[stratum(c, (c,)) for c in TRAITS], stratum("all", TRAITS)]
    man, woman = (F.col("sex") == s for s in ("Male", "Female"))
    counts = (select_cohort(people, man | woman, ["sex", "high", *TRAITS]).select("sex", "high", F.inline(F.array(*strata))).groupBy("adjusted_for", "stratum")
              .agg(F.count_if(man).alias("m"), F.count_if(woman).alias("w"), F.sum(F.when(man, F.col("high"))).alias("m_high"),
                   F.sum(F.when(woman, F.col("high"))).alias("w_high")))
    compared = (F.col("m") > 0) & (F.col("w") > 0)
    weight = F.col("m") * F.col("w") / (F.col("m") + F.col("w"))
    gap = F.col("m_high") / F.col("m") - F.col("w_high") / F.col("w")
    found = counts.filter(compared).groupBy("adjusted_for").agg(
        F.count("*").alias("strata"), F.sum(F.col("m") + F.col("w")).alias("people"), (100 * F.sum(weight * gap) / F.sum(weight)).alias("gap"))
    names = people.sparkSession.createDataFrame([(n,) for n in ("none", *TRAITS, "all")], "adjusted_for string")
    return names.join(found, "adjusted_for", "left").fillna(0, ["strata", "people"])


def income_gap_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of the income gap between men and women who are alike in other traits."""
    return income_gap(labelled_people(spark, base_dir))


def attribute_rules(people: DataFrame, least_percent: int = 1) -> DataFrame:
    """Every combination of attributes that at least ``least_percent`` of people hold, with its high-income rate.

    A combination with a rare value is rare itself, so rare values are blanked
    first.  People are then counted per distinct row, and only these few rows
    are counted again for each subset of the columns.
    """
    n, high = people.agg(F.count("*"), F.sum("high")).first()
    common: dict[str, list[str]] = {c: [] for c in TEXT_COLUMNS}
    for r in (melt(people, TEXT_COLUMNS).filter("value is not null").groupBy("column", "value").agg(F.count("*").alias("rows"))
              .filter(F.col("rows") * 100 >= n * least_percent).collect()):
        common[r["column"]].append(r["value"])
    kinds = people.select("high", *[F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in TEXT_COLUMNS])
    kinds = kinds.groupBy(*TEXT_COLUMNS).agg(F.count("*").alias("rows"), F.sum("high").alias("high"))
    part = [F.when(F.grouping(c) == 0, F.concat(F.lit(f"{c}="), F.col(c))) for c in TEXT_COLUMNS]
    blank = [(F.grouping(c) == 0) & F.col(c).isNull() for c in TEXT_COLUMNS]
    counted = kinds.cube(*TEXT_COLUMNS).agg(
        F.sum("rows").alias("n"), F.sum("high").alias("n_high"), F.concat_ws(" & ", *part).alias("combination"),
        sum(((F.grouping(c) == 0).cast("int") for c in TEXT_COLUMNS), F.lit(0)).alias("attributes"),
        F.greatest(*blank).alias("has_blank"))
    rate = F.col("n_high") / F.col("n")
    return (counted.filter((F.col("attributes") > 0) & ~F.col("has_blank") & (F.col("n") * 100 >= n * least_percent))
            .select("combination", "attributes", F.col("n").alias("rows"), rate.alias("rate"),
                    F.try_divide(rate, F.lit((high or 0) / n if n else 0.0)).alias("lift")))


def income_attribute_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common attribute combinations and how strongly they go with high income."""
    return attribute_rules(labelled_people(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PEOPLE = f"{STRICT_CTE}, people AS (SELECT *, income_target AS high FROM strict WHERE income_target IS NOT NULL)"


def _gap(name: str, columns: tuple[str, ...]) -> str:
    by = f"GROUP BY {', '.join(columns)}" if columns else ""
    return f"""SELECT '{name}' AS adjusted_for, count(*) AS strata, coalesce(sum(m + w), 0)::BIGINT AS people,
       100 * sum(d * m * w / (m + w)) / sum(m * w / (m + w)) AS gap
FROM (SELECT count(*) FILTER (sex = 'Male') AS m, count(*) FILTER (sex = 'Female') AS w,
             avg(high) FILTER (sex = 'Male') - avg(high) FILTER (sex = 'Female') AS d FROM people {by}) WHERE m > 0 AND w > 0"""


INCOME_GAP_BY_SEX_SQL = f"WITH {_PEOPLE} " + " UNION ALL ".join(
    [_gap("none", ()), *[_gap(c, (c,)) for c in TRAITS], _gap("all", TRAITS)])

INCOME_ATTRIBUTE_RULES_SQL = f"""
WITH {_PEOPLE}, t AS (SELECT count(*) AS n, avg(high) AS base FROM people),
g AS (SELECT concat_ws(' & ', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}=' || {c} END" for c in TEXT_COLUMNS)}) AS combination,
             8 - ({" + ".join(f"grouping({c})" for c in TEXT_COLUMNS)}) AS attributes, count(*) AS rows, avg(high) AS rate,
             {" OR ".join(f"(grouping({c}) = 0 AND {c} IS NULL)" for c in TEXT_COLUMNS)} AS has_null
      FROM people GROUP BY CUBE ({", ".join(TEXT_COLUMNS)}))
SELECT combination, attributes::INT AS attributes, rows, rate, CASE WHEN base > 0 THEN rate / base END AS lift
FROM g, t WHERE attributes > 0 AND NOT has_null AND rows * 100 >= n
"""
