"""Streaming sales jobs: validation routing and running totals.

Both read ``sales_records`` as a stream of arriving files.  Progress lives
in a checkpoint under the session's shared work folder, and every sink write
is tied to its micro-batch id, so a stop and restart neither loses nor
double-counts a row.

Totals follow the latest delivery of each sale.  The delivery that counts is
kept in a table stored by ranges of record_id.  A batch reads and replaces only
the ranges it touches, then takes the old contribution of every changed sale
from the totals and adds the new one.  A later invalid delivery therefore
removes the sale from the totals, and late months are updated like any other.
A sale delivered very often is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.sales import SALES_CLEAN_CTE, SALES_COLUMNS, clean_sales, sales_rules
from tessera.operators.validate import with_status
from tessera.session import new_output_dir
from tessera.sources.ranges import RANGE_BITS, merge_into_ranges
from tessera.streaming.sources import (read_appended, read_latest_version, run_to_end,
                                       table_stream, write_batch_once)

VALID_SCHEMA = ("record_id bigint, loaded_at timestamp_ntz, source_file string, row_no bigint, "
                "month string, region string, amount double, category string")
REJECT_SCHEMA = ("record_id bigint, loaded_at timestamp_ntz, source_file string, row_no bigint, "
                 "error string")
SALE_TYPE = "struct<month: string, region: string, category: string, amount: double, valid: boolean>"
COUNTED_SCHEMA = f"record_id bigint, loaded_at timestamp_ntz, sale {SALE_TYPE}, before {SALE_TYPE}"
REGION_CATEGORY_SCHEMA = "region string, category string, total double, records bigint"
MONTH_REGION_SCHEMA = "month string, region string, total double, records bigint"


# --- validation --------------------------------------------------------------

def start_validation(rows: DataFrame, out_dir: str, checkpoint: str):
    """Route each distinct delivered row to the valid or the reject table.

    Exact repeats are removed by streaming deduplication on (record_id,
    loaded_at), whose keys live in the state store; no watermark is used,
    so a row is never dropped for arriving late.
    """
    checked = with_status(clean_sales(rows), sales_rules())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_once(batch.filter(F.col("status") == "valid").select(*SALES_COLUMNS),
                         f"{out_dir}/valid", batch_id)
        write_batch_once(batch.filter(F.col("status") == "rejected").select(
            "record_id", "loaded_at", "source_file", "row_no", "error"),
            f"{out_dir}/rejects", batch_id)
        batch.unpersist()

    return (checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``record_id, loaded_at, status, error, amount`` of both tables."""
    valid = read_appended(spark, f"{out_dir}/valid", VALID_SCHEMA).select(
        "record_id", "loaded_at", F.lit("valid").alias("status"),
        F.lit(None).cast("string").alias("error"), "amount")
    rejects = read_appended(spark, f"{out_dir}/rejects", REJECT_SCHEMA).select(
        "record_id", "loaded_at", F.lit("rejected").alias("status"), "error",
        F.lit(None).cast("double").alias("amount"))
    return valid.unionByName(rejects)


def stream_sales_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate arriving sales rows into a valid and a reject table; returns
    the routed rows once every available file is processed."""
    work = new_output_dir(spark, "stream_sales_validation")
    run_to_end(start_validation(table_stream(spark, base_dir, "sales_records"),
                                f"{work}/tables", f"{work}/checkpoint"))
    return validation_result(spark, f"{work}/tables")


# --- running totals ----------------------------------------------------------

def merge_deliveries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The delivery of each sale that counts now, and the one that counted before this batch."""
    known = stored.select("record_id", "loaded_at", "sale", F.col("sale").alias("before"))
    both = known.unionByName(arrived, allowMissingColumns=True)
    return both.groupBy("record_id").agg(F.max("loaded_at").alias("loaded_at"), F.max_by("sale", "loaded_at").alias("sale"),
                                         F.max("before").alias("before"))


def contribution_changes(sales: DataFrame) -> DataFrame:
    """What the sales whose counted values changed add to the totals and take from them."""
    changed = sales.where(~F.col("sale").eqNullSafe(F.col("before")))
    signed = changed.select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), "sale"),
                                             F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sale")))))
    return signed.where("sale.valid").select("sale.month", "sale.region", "sale.category",
                                             (F.col("sign") * F.col("sale.amount")).alias("d_total"),
                                             F.col("sign").alias("d_records"))


def merge_totals(spark: SparkSession, base: str, deltas: DataFrame, keys: list[str],
                 schema: str, batch_id: int) -> None:
    """New version of a totals table: the previous version plus this
    batch's changes; groups whose sales all left are dropped."""
    prev = read_latest_version(spark, base, schema)
    change = deltas.groupBy(*keys).agg(F.sum("d_total").alias("total"),
                                       F.sum("d_records").alias("records"))
    merged = (prev.unionByName(change).groupBy(*keys)
                  .agg(F.sum("total").alias("total"), F.sum("records").alias("records"))
                  .filter(F.col("records") > 0))
    write_batch_once(merged, base, batch_id)


def start_totals(rows: DataFrame, out_dir: str, checkpoint: str, range_bits: int = RANGE_BITS):
    """Maintain totals per (region, category) and per (month, region).

    Repeated rows cannot change which delivery is the latest, so they are not
    removed first.
    """
    cleaned = with_status(clean_sales(rows, dedup=False), sales_rules())
    arrived = cleaned.select("record_id", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), F.struct(
        "month", "region", "category", "amount", (F.col("status") == "valid").alias("valid")).alias("sale"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sales = merge_into_ranges(batch, f"{out_dir}/sales", batch_id, "record_id", COUNTED_SCHEMA,
                                  merge_deliveries, range_bits)
        changes = contribution_changes(sales)
        merge_totals(batch.sparkSession, f"{out_dir}/region_category", changes.filter(
            F.col("category").isNotNull()), ["region", "category"], REGION_CATEGORY_SCHEMA,
            batch_id)
        merge_totals(batch.sparkSession, f"{out_dir}/month_region", changes, ["month", "region"],
                     MONTH_REGION_SCHEMA, batch_id)

    return (arrived.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_totals(spark: SparkSession, base_dir: str) -> str:
    work = new_output_dir(spark, "stream_sales_totals")
    run_to_end(start_totals(table_stream(spark, base_dir, "sales_records"),
                            f"{work}/tables", f"{work}/checkpoint"))
    return f"{work}/tables"


def stream_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per region and category after all rows arrived."""
    tables = run_totals(spark, base_dir)
    return read_latest_version(spark, f"{tables}/region_category",
                               REGION_CATEGORY_SCHEMA).select("region", "category", "total")


def stream_sales_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per month and region after all rows arrived."""
    tables = run_totals(spark, base_dir)
    return read_latest_version(spark, f"{tables}/month_region", MONTH_REGION_SCHEMA)


# Reference SQL (DuckDB) of the routed rows.
STREAM_SALES_VALIDATION_SQL = f"""
WITH {SALES_CLEAN_CTE}
SELECT record_id, loaded_at, CASE WHEN error IS NULL THEN 'valid' ELSE 'rejected' END AS status,
       error, CASE WHEN error IS NULL THEN amount END AS amount
FROM checked
"""
