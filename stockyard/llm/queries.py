"""One job per corpus operator: ``(spark, tables_dir)`` to a DataFrame over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import chunks, decontaminate, divergence, minhash, mixing, negatives, quality, similar, templates, tokens, topk, toxicity
from stockyard.llm.labelled import held_out
from stockyard.llm.shared import table


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: each document's group and its number of similar documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar.similar_groups(docs).select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels that are not held out, with its offending sentences."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"),
        "offending",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, table(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= quality.GOOD).cast("int").alias("predicted"),
    )


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines whose template recurs in other texts."""
    return templates.without_recurring_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document: its source's size and target, and the words taken."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.with_copies(docs, mixing.source_targets(docs))
    size = mixing.text_size()
    return taken.select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in each document, with a digest of the items they come from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth vector."""
    vectors = topk.whole_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return topk.nearest(vectors, F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages that also stand elsewhere, and the bytes removed."""
    return chunks.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.with_token_counts(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with the label of every seventh moved on by one class.

    The moved labels stand for wrong annotations, which mining has to cope with.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates by three-word shingles: each document's component, of which the smallest id is kept."""
    found = minhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language by their use of terms, and the terms that set each apart."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))
