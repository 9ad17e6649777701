"""Streaming ingest of census CSV files as they land.

Lines arrive in any order and in any number of Parquet files, or as whole
text files in a landing folder.  Each micro-batch parses its lines and
appends them; a line that was seen before, because its file landed again, is
left out by streaming deduplication.  Whether a file has a header is known
from its first line, which may arrive last, so that is joined when the rows
are read.  Progress is checkpointed and every write is tied to its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ingest import CENSUS_LINES_CTE
from tessera.session import new_output_dir
from tessera.sources.census_csv import (CENSUS_FIELDS, drop_one_cr, is_header_line,
                                        parse_census_line)
from tessera.streaming.sources import read_appended, run_to_end, table_stream, write_batch_once

ROW_COLUMNS = ("file", "line", "has_header") + CENSUS_FIELDS
ROW_SCHEMA = ("file string, line bigint, has_header boolean, age bigint, workclass string, "
              "fnlwgt bigint, education string, education_num bigint, marital_status string, "
              "occupation string, relationship string, race string, sex string, "
              "capital_gain bigint, capital_loss bigint, hours_per_week bigint, "
              "native_country string, income string")
LINE_SCHEMA = ROW_SCHEMA.replace("has_header", "is_header") + ", is_empty boolean"


def lines_of_text_files(files: DataFrame) -> DataFrame:
    """``(file, line, text)`` from whole-file rows ``(file, content)``."""
    exploded = files.select("file", F.posexplode(F.split("content", "\n")).alias("i", "text"))
    return exploded.select("file", (F.col("i") + 1).cast("bigint").alias("line"), "text")


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str):
    """Ingest arriving census lines into ``out_dir/lines``."""
    text = drop_one_cr(F.col("text"))
    parsed = lines.dropDuplicates(["file", "line"]).select(
        "file", "line", F.coalesce((F.col("line") == 1) & is_header_line(text), F.lit(False)).alias("is_header"),
        *parse_census_line(text), (text == "").alias("is_empty"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{out_dir}/lines", batch_id)

    return (parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def landing_folder_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream of lines of census CSV text files landing in ``landing_dir``."""
    files = (spark.readStream.text(landing_dir, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("value").alias("content")))
    return lines_of_text_files(files)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of all files whose first line has arrived, without header and empty lines."""
    lines = read_appended(spark, f"{out_dir}/lines", LINE_SCHEMA)
    headers = lines.filter("line = 1").select("file", F.col("is_header").alias("has_header"))
    return lines.filter("not is_header and not is_empty").join(headers, "file").select(*ROW_COLUMNS)


def stream_census_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed census rows of every delivered file, ingested as a stream."""
    work = new_output_dir(spark, "stream_census_file_ingest")
    run_to_end(start_ingest(table_stream(spark, base_dir, "census_lines"),
                            f"{work}/tables", f"{work}/checkpoint"))
    return ingested_rows(spark, f"{work}/tables")


# Reference SQL (DuckDB): the union of both scans with the header flag.
STREAM_CENSUS_FILE_INGEST_SQL = f"""
WITH {CENSUS_LINES_CTE}
SELECT file, line, has_header, {", ".join(CENSUS_FIELDS)} FROM rows
"""
