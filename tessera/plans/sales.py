"""Sales ingest jobs over the raw ``sales_records`` table.

Cleaning rule: month, region and category are trimmed of surrounding
Unicode white space, region and category are NFC-normalised (so decomposed
Hangul spellings of one name meet), and empty results become null.  The
amount becomes a double only when its trimmed text is a plain decimal
number.  Exact repeated rows count once; ``(record_id, loaded_at)``
identifies a delivered row.

Rules, in field order: month required, region required, amount numeric,
amount above 0.  A sale's current version is its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import empty_to_null, nfc, parse_decimal, trim_unicode
from tessera.operators.summarize import sum_by_keys
from tessera.operators.validate import Rule, validate_rows, with_status
from tessera.plans.census_sql import DUCK_TRIM
from tessera.session import new_output_dir, work_base
from tessera.sources.ranges import replace_changed_ranges
from tessera.sources.sinks import write_rejects_json, write_table, write_valid_csv
from tessera.sources.tables import read_table

ROW_KEY = ("record_id", "loaded_at")
SALES_COLUMNS = ("record_id", "loaded_at", "source_file", "row_no", "month", "region",
                 "amount", "category")


def sales_rules() -> list[Rule]:
    """The sales validation rules in field order."""
    return [Rule("month", "value_error", F.col("month").isNull()),
            Rule("region", "value_error", F.col("region").isNull()),
            Rule("amount", "float_parsing", F.col("amount").isNull()),
            Rule("amount", "greater_than", F.col("amount") <= 0)]


def clean_sales(raw: DataFrame, keep_raw: bool = False, dedup: bool = True) -> DataFrame:
    """Deduplicated, cleaned sales rows.

    Copies are exact repeats sharing ``(record_id, loaded_at)``.  They are
    removed with ``distinct`` over the whole row: its keys are the columns
    themselves, so it runs as a hash aggregate with a map-side phase (a huge
    group of copies collapses inside each task before the shuffle), where
    keeping one row per key would aggregate string columns with ``first``
    and fall back to sorting every row.  On a stream the copies are removed
    by streaming deduplication on the row key instead, so the state store
    keeps two columns per delivered row rather than the whole row.
    """
    if dedup:
        rows = raw.dropDuplicates(list(ROW_KEY)) if raw.isStreaming else raw.distinct()
    else:
        rows = raw
    cleaned = {
        "month": empty_to_null(trim_unicode("month")),
        "region": empty_to_null(nfc(trim_unicode("region"))),
        "amount": parse_decimal("amount"),
        "category": empty_to_null(nfc(trim_unicode("category"))),
    }
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in ("month", "region", "amount")] \
        if keep_raw else []
    return rows.select("record_id", "loaded_at", "source_file", "row_no",
                       *[v.alias(k) for k, v in cleaned.items()], *raw_cols
                       ).select(*SALES_COLUMNS, *[f"raw_{c}" for c in ("month", "region",
                                                                        "amount") if keep_raw])


def validated_sales(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``error`` and ``status``."""
    return with_status(clean_sales(raw), sales_rules())


def latest_records(cleaned: DataFrame) -> DataFrame:
    """The latest delivery of every record_id plus its delivery count.

    One aggregate keyed by record_id: ``max_by`` keeps the row with the
    greatest ``loaded_at`` and combines partially inside each task, so a
    record re-delivered very often does not load one task.
    """
    payload = [c for c in SALES_COLUMNS if c != "record_id"]
    latest = (cleaned.groupBy("record_id")
                     .agg(F.max_by(F.struct(*payload), F.col("loaded_at")).alias("r"),
                          F.count(F.lit(1)).alias("deliveries")))
    return latest.select("record_id", *[F.col(f"r.{c}").alias(c) for c in payload],
                         "deliveries")


def sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_records")


def sales_coerce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales rows cast to the sales record schema."""
    return clean_sales(sales_records(spark, base_dir))


def sales_violations_of(raw: DataFrame) -> DataFrame:
    rows = clean_sales(raw, keep_raw=True)
    return validate_rows(rows, sales_rules(), list(ROW_KEY),
                         {"month": F.col("raw_month"), "region": F.col("raw_region"),
                          "amount": F.col("raw_amount")})


def sales_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule violation of the raw rows with the original field text."""
    return sales_violations_of(sales_records(spark, base_dir))


def sales_valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows that break no rule."""
    v = validated_sales(sales_records(spark, base_dir))
    return v.filter(F.col("status") == "valid").select(*SALES_COLUMNS)


def sales_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that break a rule, with all their violations."""
    return write_sales_validation(sales_records(spark, base_dir),
                                  new_output_dir(spark, "sales_rejected_rows"))


def write_sales_validation(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows as CSV (``valid``) and rejects as JSON Lines (``rejects``)
    under ``out_dir``; returns the rejects.

    The validated rows are written once and all outputs read that table.
    """
    checked = raw.sparkSession.read.parquet(write_table(validated_sales(raw), f"{out_dir}/checked"))
    rejects = checked.filter(F.col("status") == "rejected").select(
        "record_id", "loaded_at", "source_file", "row_no", "error")
    write_valid_csv(checked.filter(F.col("status") == "valid").select(*SALES_COLUMNS), f"{out_dir}/valid")
    write_rejects_json(rejects, f"{out_dir}/rejects")
    return rejects


def sales_latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every sale, from the table that keeps them.

    Only key ranges in which a sale changed are written again.
    """
    latest = latest_records(clean_sales(sales_records(spark, base_dir)))
    return replace_changed_ranges(latest, f"{work_base(spark)}/sales_latest_records", "record_id")


def current_valid_sales(raw: DataFrame) -> DataFrame:
    """Latest delivery of each sale, kept only when it breaks no rule.

    Copies of a row cannot change which delivery is the latest, so they are
    not removed first.  Only the latest deliveries are cleaned.
    """
    latest = clean_sales(latest_records(raw), dedup=False)
    return with_status(latest, sales_rules()).filter(F.col("status") == "valid")


def sales_month_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount and number of sales per month and region."""
    cur = current_valid_sales(sales_records(spark, base_dir))
    return cur.groupBy("month", "region").agg(F.sum("amount").alias("total"),
                                              F.count(F.lit(1)).alias("records"))


def sales_region_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount per region and category, largest first."""
    cur = current_valid_sales(sales_records(spark, base_dir))
    return sum_by_keys(cur.filter(F.col("category").isNotNull()), ["region", "category"], "amount")


def sales_region_category_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount per region, category and month, for grouped bars by period."""
    cur = current_valid_sales(sales_records(spark, base_dir))
    return (cur.filter(F.col("category").isNotNull())
               .groupBy("region", "category", "month").agg(F.sum("amount").alias("total")))


def record_history(cleaned: DataFrame) -> DataFrame:
    """Every version of a sale's values with the time span in which it was current.

    A delivery opens a version when its values differ from those of the
    delivery before it.  A sale has few deliveries, so ordering them per
    record is bounded work.
    """
    values = ["month", "region", "amount", "category"]
    by_time = Window.partitionBy("record_id").orderBy("loaded_at")
    state = F.struct(*values)
    before = F.lag(state).over(by_time)
    opens = F.when(before.isNull() | ~state.eqNullSafe(before), 1).otherwise(0)
    versions = (cleaned.withColumn("opens", opens)
                .withColumn("version", F.sum("opens").over(by_time).cast("int"))
                .groupBy("record_id", "version")
                .agg(F.min("loaded_at").alias("valid_from"), F.count(F.lit(1)).alias("deliveries"),
                     F.min_by(state, "loaded_at").alias("v")))
    until = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("version"))
    return versions.withColumn("valid_to", until).select(
        "record_id", "version", "valid_from", "valid_to", *[f"v.{c}" for c in values], "deliveries")


def sales_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of every sale."""
    return record_history(clean_sales(sales_records(spark, base_dir)))


def total_revisions(cleaned: DataFrame) -> DataFrame:
    """The total of each month and region as it was known at the end of every load month.

    Each sale adds its latest delivery of a load month and takes back the one
    that it replaces.  These changes are summed per month, region and load
    month; the running sums over load months, of which there are few, follow
    from that small table.
    """
    loaded = F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM")
    checked = with_status(cleaned, sales_rules()).withColumn("load_month", loaded)
    value = F.struct("month", "region", "amount", (F.col("status") == "valid").alias("valid"))
    latest = checked.groupBy("record_id", "load_month").agg(F.max_by(value, "loaded_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("record_id").orderBy("load_month"))
    changes = latest.withColumn("before", before).select("load_month", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("sale")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sale")))))
    changes = changes.filter("sale.valid").select("load_month", "sale.month", "sale.region", "sign", "sale.amount")
    # A pair is listed from its first valid delivery on, even one replaced in the same load month.
    seen = checked.filter("status = 'valid'").select("load_month", "month", "region", F.lit(0).alias("sign"), F.lit(0.0).alias("amount"))
    sums = changes.unionByName(seen).groupBy("month", "region", "load_month").agg(
        F.sum(F.col("sign") * F.col("amount")).alias("total"), F.sum("sign").alias("records"))
    first = sums.groupBy("month", "region").agg(F.min("load_month").alias("first"))
    months = checked.select("load_month").distinct()
    pairs = first.join(months, F.col("load_month") >= F.col("first")).drop("first")
    upto = Window.partitionBy("month", "region").orderBy("load_month")
    known = pairs.join(sums, ["month", "region", "load_month"], "left").select(
        "load_month", "month", "region", F.sum("total").over(upto).alias("total"), F.sum("records").over(upto).alias("records"))
    known = known.withColumn("total", F.when(F.col("records") > 0, F.col("total")).otherwise(0.0))
    return known.withColumn("final_total", F.last("total").over(upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))


def sales_total_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the totals of each month and region moved as late rows and corrections arrived."""
    return total_revisions(sales_coerce_types(spark, base_dir))


def sales_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per field and error type, with the rows carrying them."""
    v = sales_violations(spark, base_dir)
    return v.groupBy("field", "error_type").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("record_id", "loaded_at").alias("rows"))


def sales_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, valid rows, rejected rows and load times per source file."""
    v = validated_sales(sales_records(spark, base_dir))
    return v.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DEC_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _t(c: str) -> str:
    return f"regexp_replace({c}, {DUCK_TRIM}, '', 'g')"


SALES_CLEAN_CTE = f"""
dedup AS (SELECT DISTINCT * FROM sales_records),
clean AS (
  SELECT record_id, loaded_at, source_file, row_no,
         nullif({_t('month')}, '') AS month,
         nullif(nfc_normalize({_t('region')}), '') AS region,
         CASE WHEN regexp_full_match({_t('amount')}, {_DEC_RE})
                   AND isfinite(TRY_CAST({_t('amount')} AS DOUBLE))
              THEN TRY_CAST({_t('amount')} AS DOUBLE) END AS amount,
         nullif(nfc_normalize({_t('category')}), '') AS category,
         month AS raw_month, region AS raw_region, amount AS raw_amount
  FROM dedup),
checked AS (
  SELECT *, nullif(concat_ws('; ',
           CASE WHEN month IS NULL THEN 'month:value_error' END,
           CASE WHEN region IS NULL THEN 'region:value_error' END,
           CASE WHEN amount IS NULL THEN 'amount:float_parsing' END,
           CASE WHEN amount <= 0 THEN 'amount:greater_than' END), '') AS error
  FROM clean),
latest AS (
  SELECT c.*, count(*) OVER (PARTITION BY record_id) AS deliveries FROM checked c
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1)
"""

SALES_COERCE_TYPES_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT record_id, loaded_at, source_file, row_no, month, region, amount, category FROM clean
"""

_VIOLATIONS_BODY = """
SELECT record_id, loaded_at, 'month' AS field, 'value_error' AS error_type,
       raw_month AS input_value FROM clean WHERE month IS NULL
UNION ALL SELECT record_id, loaded_at, 'region', 'value_error', raw_region FROM clean
  WHERE region IS NULL
UNION ALL SELECT record_id, loaded_at, 'amount', 'float_parsing', raw_amount FROM clean
  WHERE amount IS NULL
UNION ALL SELECT record_id, loaded_at, 'amount', 'greater_than', raw_amount FROM clean
  WHERE amount <= 0
"""

SALES_VIOLATIONS_SQL = f"WITH {SALES_CLEAN_CTE} {_VIOLATIONS_BODY}"

SALES_VALID_ROWS_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT record_id, loaded_at, source_file, row_no, month, region, amount, category
FROM checked WHERE error IS NULL
"""

SALES_REJECTED_ROWS_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT record_id, loaded_at, source_file, row_no, error FROM checked WHERE error IS NOT NULL
"""

SALES_LATEST_RECORDS_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT record_id, loaded_at, source_file, row_no, month, region, amount, category, deliveries
FROM latest
"""

SALES_MONTH_REGION_TOTALS_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT month, region, sum(amount) AS total, count(*) AS records FROM latest
WHERE error IS NULL GROUP BY month, region
"""

SALES_REGION_CATEGORY_TOTALS_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT region, category, sum(amount) AS total FROM latest
WHERE error IS NULL AND category IS NOT NULL GROUP BY region, category
ORDER BY total DESC, region, category
"""

SALES_REGION_CATEGORY_MONTHLY_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT region, category, month, sum(amount) AS total FROM latest
WHERE error IS NULL AND category IS NOT NULL GROUP BY region, category, month
"""

SALES_RECORD_HISTORY_SQL = f"""
WITH {SALES_CLEAN_CTE},
v AS (SELECT *, {{month: month, region: region, amount: amount, category: category}} AS v FROM checked),
o AS (SELECT *, CASE WHEN row_number() OVER t > 1 AND lag(v) OVER t IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS opens
      FROM v WINDOW t AS (PARTITION BY record_id ORDER BY loaded_at)),
n AS (SELECT *, (sum(opens) OVER (PARTITION BY record_id ORDER BY loaded_at))::INTEGER AS version FROM o),
g AS (SELECT record_id, version, min(loaded_at) AS valid_from, any_value(v) AS v, count(*) AS deliveries
      FROM n GROUP BY record_id, version)
SELECT record_id, version, valid_from, lead(valid_from) OVER (PARTITION BY record_id ORDER BY version) AS valid_to,
       v.month, v.region, v.amount, v.category, deliveries FROM g
"""

SALES_TOTAL_REVISIONS_SQL = f"""
WITH {SALES_CLEAN_CTE},
dated AS (SELECT *, strftime(loaded_at, '%Y-%m') AS load_month FROM checked),
months AS (SELECT DISTINCT load_month AS l FROM dated),
known AS (SELECT l, record_id, max_by(struct_pack(month, region, amount, error), loaded_at) AS s
          FROM months JOIN dated ON load_month <= l GROUP BY l, record_id),
pairs AS (SELECT DISTINCT l, month, region FROM months JOIN dated ON load_month <= l WHERE error IS NULL),
t AS (SELECT p.l AS load_month, p.month, p.region, coalesce(sum(s.amount), 0) AS total, count(s) AS records
      FROM pairs p LEFT JOIN known k ON k.l = p.l AND k.s.error IS NULL AND k.s.month = p.month AND k.s.region = p.region
      GROUP BY ALL)
SELECT *, last_value(total) OVER (PARTITION BY month, region ORDER BY load_month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_total FROM t
"""

SALES_REJECT_SUMMARY_SQL = f"""
WITH {SALES_CLEAN_CTE}, v AS ({_VIOLATIONS_BODY})
SELECT field, error_type, count(*) AS violations,
       count(DISTINCT (record_id, loaded_at)) AS rows FROM v GROUP BY field, error_type
"""

SALES_FILE_REPORT_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE error IS NULL) AS valid,
       count(*) FILTER (WHERE error IS NOT NULL) AS rejected, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM checked GROUP BY source_file
"""
