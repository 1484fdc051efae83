"""From crawled documents to a training mix, in five stages.

Each stage takes the documents that its predecessor kept, applies one corpus
operator to all of them, and returns the columns of ``documents``. ``run``
writes every stage's result as Parquet in the shared folder, so that a lost
executor never costs more than the stage at hand.

Null and empty texts pass the first two stages; as they are alike, one of them
stays. They hold no benchmark passage and no words, so the mix takes each once at
most. An empty table gives an empty mix, and columns beyond those of ``documents``
pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import decontaminate, mixing, similar, templates, toxicity
from stockyard.llm.shared import table
from stockyard.session import new_work_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from the labels calls toxic go."""
    return toxicity.without_toxic(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across different texts stay in one document only.

    A document that would lose more than half of its text is left whole: it is
    likely a near copy, and the next stage can only recognise it as a whole.
    """
    kept = templates.without_recurring_lines(docs.withColumn("whole_text", F.col("text")))
    text = F.when(F.length("text") * 2 < F.length("whole_text"), F.col("whole_text")).otherwise(F.col("text"))
    kept = kept.withColumn("text", text)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return similar.one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    return decontaminate.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or thinned until each source has its share."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", keep_one_of_similar_documents),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
