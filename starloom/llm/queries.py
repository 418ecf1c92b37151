"""Jobs over the document tables: each reads its tables and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    main_text,
    mixing,
    packing,
    personal_data,
    quality_ratio,
    secret_scan,
    similar_documents,
    top_products,
    toxicity,
    url_filter,
)
from starloom.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes."""
    return mixing.mixing_report(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_ratio.quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extracted_pages(read_table(spark, data_dir, "pages"))


def best_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products.top_products(vectors, F.col("id") % 50 == 0, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies after packing."""
    return packing.packing_report(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-copy group of every document."""
    return similar_documents.similar_documents(read_table(spark, data_dir, "documents"))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept out of training."""
    labels = toxicity.learning_labels(read_table(spark, data_dir, "labels"))
    scores = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.url_verdicts(read_table(spark, data_dir, "pages"))
