"""From raw documents to token blocks: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the rows that the one before it kept, and all but the last
return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import contamination, mixing, near_dup, quality, token_blocks
from tessera.llm.common import broadcast_if_small, stored
from tessera.llm.queries import tokenizer_file
from tessera.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = stored(quality.score_quality(docs, model).where("score < 0.5").select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_dup.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources get a larger share."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token blocks; returns position, length and checksum per document.

    The blocks keep the order in which the mixed documents are stored, so
    ``docs`` must be read from Parquet files.
    """
    stored_order = F.struct("_metadata.file_name", "_metadata.row_index")
    return token_blocks.token_digest(docs, tokenizer_file(), order=stored_order)


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
