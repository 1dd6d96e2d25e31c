"""Corpus preprocessing pipeline: quality filtering, language ID, near-deduplication and sequence packing.

Each stage takes the previous stage's output and fits any models it needs on those documents. The quality rules
drop null and empty texts, near-deduplication removes duplicate rows, and an empty input produces an empty
result. Extra columns pass through the three filters unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from wayclock.llm import language_id, near_duplicates, quality
from wayclock.llm.queries import pack_documents, read_table
from wayclock.sources.storage import materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and the rules fitted on the dataset's labels."""
    return quality.filter_by_quality(
        docs, quality.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, with or without a language label."""
    return language_id.filter_by_language(
        docs, language_id.fit_language_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return near_duplicates.deduplicate_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the segments of the packed training sequences, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
