"""Prepare a corpus for training: filter, de-duplicate, decontaminate and mix.

``run`` applies the stages of STAGES in order.  Each takes a session, the
documents that its predecessor kept and the folder of tables, and returns the
documents with all their columns; the last one adds how many words of each
document the mix takes.  Between stages the documents are written as Parquet,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm import decontamination, mixing, near_duplicates, suffix_dedup, toxicity
from razao.llm.queries import table
from razao.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that a model learned from the labels finds harmless."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that occur elsewhere too."""
    return suffix_dedup.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark question."""
    return decontamination.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: their words in it, repeats counted."""
    mix = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"))
    return (docs.join(mix.withColumnRenamed("doc_id", "mixed_id"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .drop("mixed_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the results lie in the work folder of the session."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
