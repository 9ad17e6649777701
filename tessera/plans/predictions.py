"""Evaluation of stored holdout predictions of income classifiers.

Exact repeated prediction rows count once, so ``(run_id, row_id)``
identifies a prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.stats import chi_square_one_p
from tessera.operators import metrics
from tessera.operators.summarize import melt
from tessera.plans.census import clean_census_text, persons
from tessera.plans.census_sql import CLEAN_PERSONS_SQL, TEXT_COLUMNS
from tessera.sources.sinks import write_buckets
from tessera.sources.tables import read_table

#: A bucket of small rows stays well within a task's memory.
ROWS_PER_BUCKET = 2_000_000


def distinct_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions with repeated rows removed (map-side combined)."""
    return read_table(spark, base_dir, "predictions").dropDuplicates(["run_id", "row_id"])


def prediction_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted class per run, zero cells included."""
    return metrics.confusion_matrix(distinct_predictions(spark, base_dir), "label",
                                    "predicted", ["run_id"])


def prediction_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run precision, recall, F1, support, accuracy and averages."""
    return metrics.classification_report(distinct_predictions(spark, base_dir), "label",
                                         "predicted", ["run_id"])


def prediction_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, positive-class F1 and mean score per run, best run marked."""
    return metrics.run_summary(distinct_predictions(spark, base_dir), "label", "predicted",
                               "score")


def threshold_choice(predictions: DataFrame) -> DataFrame:
    """Per run the score threshold with the best F1, that F1, the F1 at 0.5 and the AUC.

    Labels are counted per score, and the counts at or above a score add up
    first over 4,096 ranges of scores and then inside each range, so no task
    orders all scores of a run.
    """
    counts = predictions.groupBy("run_id", "score").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")).withColumn(
        "range", F.floor(F.col("score") * 4096))
    inside = Window.partitionBy("run_id", "range").orderBy(F.desc("score"))
    over = Window.partitionBy("run_id").orderBy(F.desc("range"))
    ranges = counts.groupBy("run_id", "range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    above = ranges.select("run_id", "range", *[(F.sum(c).over(over) - F.col(c)).alias(f"{c}_above") for c in "pn"])
    totals = ranges.groupBy("run_id").agg(F.sum("p").alias("all_pos"), F.sum("n").alias("all_neg"))
    tp = F.sum("pos").over(inside) + F.col("p_above")
    fp = F.sum("neg").over(inside) + F.col("n_above")
    points = (counts.join(above, ["run_id", "range"]).join(totals, "run_id").withColumns({"tp": tp, "fp": fp})
              .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("all_pos")),
                                           F.lit(0.0))))
    ranked = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    return points.groupBy("run_id").agg(
        F.max(F.struct("f1", "score")).alias("best"),
        F.coalesce(F.min_by("f1", F.when(F.col("score") >= 0.5, F.col("score"))), F.lit(0.0)).alias("default_f1"),
        F.try_divide(ranked, F.first("all_pos") * F.first("all_neg")).alias("auc")).select(
        "run_id", F.col("best.score").alias("threshold"), F.col("best.f1").alias("best_f1"), "default_f1", "auc")


def prediction_threshold_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best threshold and the ranking quality of every stored run."""
    return threshold_choice(distinct_predictions(spark, base_dir))


def group_audit(predictions: DataFrame, people: DataFrame) -> DataFrame:
    """Error rates of every run per level of every category in ``people``.

    Both tables are stored in matching buckets by person, so the join reads
    them side by side without a shuffle, and so does any further audit.
    """
    joined = predictions.join(people, "row_id")
    label, predicted = F.col("label"), F.col("predicted")

    def share(part: Column, of: Column) -> Column:
        return F.coalesce(F.try_divide(F.sum(part), F.sum(of)), F.lit(0.0))

    one = F.lit(1)
    return (melt(joined, TEXT_COLUMNS, keep=["run_id", "label", "predicted"]).filter("value is not null")
            .groupBy("run_id", "column", "value").agg(
                F.count("*").alias("rows"), share(label, one).alias("actual_rate"), share(predicted, one).alias("predicted_rate"),
                share((label == predicted).cast("int"), one).alias("accuracy"), share(label * predicted, label).alias("recall"),
                share((1 - label) * predicted, 1 - label).alias("false_positive_rate")))


def prediction_group_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each stored run treats the people of every census category."""
    raw = read_table(spark, base_dir, "predictions")
    people = clean_census_text(persons(spark, base_dir)).select("row_id", *TEXT_COLUMNS)
    buckets = -(-raw.count() // ROWS_PER_BUCKET)
    # Copies of a prediction share a person, so they meet in its bucket.
    predictions = raw.select("run_id", "row_id", "label", "predicted").repartition(buckets, "row_id").dropDuplicates(["row_id", "run_id"])
    return group_audit(write_buckets(predictions, "row_id", buckets, "audited_predictions"),
                       write_buckets(people.repartition(buckets, "row_id"), "row_id", buckets, "audited_people"))


def run_comparison(predictions: DataFrame) -> DataFrame:
    """McNemar's test with continuity correction for every two runs, over the rows that both scored.

    Rows are counted by which runs got them right; pairs of runs are formed
    from these few patterns, not from the rows.
    """
    run = F.struct("run_id", (F.col("label") == F.col("predicted")).alias("right"))
    patterns = (predictions.groupBy("row_id").agg(F.array_sort(F.collect_set(run)).alias("runs"))
                .groupBy("runs").agg(F.count("*").alias("rows")))
    first = patterns.select("rows", "runs", F.explode("runs").alias("a"))
    pairs = first.select("rows", "a", F.explode("runs").alias("b")).filter("a.run_id < b.run_id")
    wins = [F.sum(F.when(F.col(f"{x}.right") & ~F.col(f"{y}.right"), F.col("rows")).otherwise(0)).alias(f"only_{x}") for x, y in ("ab", "ba")]
    counts = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(F.sum("rows").alias("rows"), *wins)
    names = predictions.select("run_id").distinct()
    every = names.withColumnRenamed("run_id", "run_a").join(names.withColumnRenamed("run_id", "run_b"), F.col("run_a") < F.col("run_b"))
    apart = F.greatest(F.abs(F.col("only_a") - F.col("only_b")) - 1, F.lit(0))
    statistic = F.coalesce(F.try_divide(apart * apart, F.col("only_a") + F.col("only_b")), F.lit(0.0))
    winner = F.when(F.col("only_a") > F.col("only_b"), F.col("run_a")).otherwise(F.col("run_b"))
    return (every.join(counts, ["run_a", "run_b"], "left").fillna(0, ["rows", "only_a", "only_b"])
            .withColumn("statistic", statistic).withColumn("p_value", chi_square_one_p(F.col("statistic")))
            .withColumn("better", F.when(F.col("p_value") < 0.05, winner)))


def prediction_run_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one of two stored runs is really more accurate."""
    return run_comparison(distinct_predictions(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PREDICTION_GROUP_AUDIT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM predictions),
j AS (SELECT p.run_id, p.label, p.predicted, {", ".join(f"c.{c}" for c in TEXT_COLUMNS)}
      FROM p JOIN ({CLEAN_PERSONS_SQL}) c ON c.row_id = p.row_id),
m AS (SELECT * FROM j UNPIVOT (value FOR "column" IN ({", ".join(TEXT_COLUMNS)})))
SELECT run_id, "column", value, count(*) AS rows, avg(label) AS actual_rate, avg(predicted) AS predicted_rate,
       avg((label = predicted)::INT) AS accuracy, coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
       coalesce(avg(predicted) FILTER (label = 0), 0) AS false_positive_rate
FROM m GROUP BY run_id, "column", value
"""

_COUNTS_CTE = """
p AS (SELECT DISTINCT * FROM predictions),
c AS (SELECT run_id,
             count(*) FILTER (WHERE label = 1 AND predicted = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label = 0 AND predicted = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0)::DOUBLE AS fn,
             count(*) FILTER (WHERE label = 0 AND predicted = 0)::DOUBLE AS tn,
             count(*) AS n, avg(score) AS mean_score
      FROM p GROUP BY run_id),
s AS (SELECT *,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
      FROM s)
"""

PREDICTION_CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions),
runs AS (SELECT DISTINCT run_id FROM p),
grid AS (SELECT run_id, a.v AS actual, b.v AS predicted FROM runs,
         (VALUES (0), (1)) a(v), (VALUES (0), (1)) b(v)),
cnt AS (SELECT run_id, label, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT g.run_id, g.actual, g.predicted, coalesce(cnt.n, 0) AS count FROM grid g
LEFT JOIN cnt ON cnt.run_id = g.run_id AND cnt.label = g.actual AND cnt.predicted = g.predicted
"""

PREDICTION_CLASSIFICATION_REPORT_SQL = f"""
WITH {_COUNTS_CTE}
SELECT run_id, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1,
       (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT run_id, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted', (p0 * (tn + fp) + p1 * (tp + fn)) / n,
       (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f0 * (tn + fp) + f1 * (tp + fn)) / n, n FROM f
"""

PREDICTION_RUN_SUMMARY_SQL = f"""
WITH {_COUNTS_CTE}
SELECT run_id, n AS rows, (tp + tn) / n AS accuracy, f1, mean_score,
       row_number() OVER (ORDER BY f1 DESC, run_id) = 1 AS best FROM f
"""

PREDICTION_THRESHOLD_CHOICE_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions),
s AS (SELECT run_id, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM p GROUP BY run_id, score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY run_id) AS all_pos,
             sum(neg) OVER (PARTITION BY run_id) AS all_neg
      FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)),
f AS (SELECT *, 2 * tp / (tp + fp + all_pos) AS f1 FROM c)
SELECT run_id, max_by(score, (f1, score)) AS threshold, max(f1) AS best_f1,
       coalesce(min_by(f1, score) FILTER (WHERE score >= 0.5), 0) AS default_f1,
       sum(neg * (tp - pos / 2)) / nullif(any_value(all_pos) * any_value(all_neg), 0) AS auc
FROM f GROUP BY run_id
"""
