"""Corpus jobs over a folder of tables, each with its production parameters.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``, and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from razao.llm import (decontamination, langid, line_dedup, mixing, near_duplicates, ngram_model, quality,
                       suffix_dedup, token_lengths, toxicity, whitening, wrappers)
from razao.llm.toxicity import remainder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, repetition and stop-word measures and the verdict on them."""
    return quality.quality_report(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    found = langid.identify_languages(docs, langid.train(docs))
    return found.withColumn("held_out", remainder(found["doc_id"], 5) == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    found = toxicity.score_documents(docs, model)
    return found.withColumn("held_out", remainder(found["doc_id"], 5) == 0)


def token_length_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit would cut, by the exact histogram of encoded lengths."""
    histogram = token_lengths.length_histogram(table(spark, tables_dir, "documents"),
                                               token_lengths.load_ranks())
    return token_lengths.context_limits(histogram)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder(docs["doc_id"], 7) == 2
    scores = ngram_model.score_texts(docs, ~held_out)
    return scores.withColumn("held_out", remainder(scores["doc_id"], 7) == 2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return suffix_dedup.repeat_report(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other details."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"),
                                      table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that is kept."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(table(spark, tables_dir, "pages"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines held by ten documents or more are dropped."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, each scaled to unit variance."""
    return whitening.whitened_embeddings(table(spark, tables_dir, "embeddings"))
