"""Queries that run the operators with production settings on the full tables of a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<name>.parquet``. Large
outputs are returned as digests.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, sha2, size

from wayclock.llm import (
    byte_bpe,
    language_id,
    licences,
    lm_scoring,
    near_duplicates,
    neighbours,
    packing,
    quality,
    ragged,
    subwords,
    token_counts,
    warc,
)
from wayclock.llm.vocabularies import get_vocabulary_path
from wayclock.sources.storage import create_scratch_folder, materialize_as_parquet

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using a CRC32 of its id so any engine can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``ids`` and their ``ids_crc32``."""
    tokenized_df = subwords.tokenize(
        docs_df, get_vocabulary_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    return packing.pack_into_pieces(tokenized_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 80% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(
        docs_df, in_fold(5, 1), get_vocabulary_path("piece_bpe_32k.model")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.flatten(id_lists)
        rows = np.split(ids.to_numpy(), offsets[1:-1])
        return pa.array(
            (hashlib.sha256(row.astype(subwords.ID_TYPE)).hexdigest() for row in rows),
            pa.string(),
        )

    ranks = byte_bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded_df = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    encoded_df = encoded_df.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "ids_sha256": hash_token_ids("ids")}
    )
    return (
        byte_bpe.decode(encoded_df, ranks)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family declared in each document, if any."""
    docs_df = read_table(spark, data_dir, "documents")
    licences_df = licences.scan_licences(
        docs_df, licences.fit_licence_classifier(docs_df)
    )
    summary_cols = {
        "families": array_join("families", ","),
        "n_findings": size("findings"),
    }
    return licences_df.withColumns(summary_cols).drop("findings")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs_df, quality.fit_rules(docs_df, read_table(spark, data_dir, "labels"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector among all vectors."""
    return neighbours.find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 50 == 0
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path("piece_bpe_32k.model"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.resolve_revisits(
        materialize_as_parquet(
            warc.read_archives(spark, archive_dir).drop("payload"), "warc-index"
        )
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions_df = language_id.predict_languages(
        docs_df, language_id.fit_language_classifier(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
