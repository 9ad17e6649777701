"""Jobs over the stored corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import (contamination, credentials, fill_middle, language, manifest, mixing, near_dup, neighbours, pii,
                         placement, quality, token_blocks, toxicity)
from tessera.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def scored(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.withColumn("held_out", is_held_out).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")).select("doc_id", "held_out", "score", "predicted",
                                                                *[c for c in scores.columns[2:]])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    return scored(quality.score_quality(docs, quality.fit_quality(docs, labels)), held_out(3, 1))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern and all spans in one text."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"), pii.fit_shape_field())
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return placement.place(read_table(spark, tables_dir, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0))
    return scored(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), held_out(5, 0))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 85 percent."""
    return near_dup.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token blocks and give the position, length and checksum of each document."""
    return token_blocks.token_digest(read_table(spark, tables_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(~held_out(5, 0)))
    return (language.identify_language(docs, model).withColumn("held_out", held_out(5, 0))
            .select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources mixed to flatter shares, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern and all spans in one text."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents"), credentials.infer_formats())
    by_pattern = F.filter("spans", lambda s: s["pattern"])
    counts = [F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in credentials.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def fill_middle_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every document for filling in its middle; checksums of the example and of the text restored from it."""
    examples = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return fill_middle.restore_texts(examples).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))


def tampered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against the corpus manifest, a third of them with their text put in lower case."""
    docs = read_table(spark, tables_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = manifest.leaf_digest([lower if c == "text" else c for c in manifest.COLUMNS])
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"), F.when(held_out(3, 0), changed).alias("changed"))
    leaves = leaves.withColumn("claimed", F.coalesce("changed", "leaf"))
    return (manifest.check_leaves(manifest.build_manifest(leaves, claimed_col="claimed"))
            .withColumn("proof_sha256", F.sha2("proof", 256)).drop("proof"))
