"""Document scoring with a word unigram baseline and a self-attention language model over subword ids.

A single shuffle of the distinct words computes each word's training count and subword ids. The attention model
is then trained on every token of the training documents using parameter averaging: in each round, every task
takes gradient steps on its own partition and the resulting weights are averaged. Attention model scores therefore
vary slightly with the partitioning, while baseline scores do not. Only model-sized vectors are collected to the
driver.
"""

import copy
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from wayclock.llm import ragged, word_shuffle
from wayclock.llm.attention import (
    CONTEXT_BUCKETS,
    Adam,
    Architecture,
    AttentionModel,
    count_contexts,
    iter_context_windows,
)
from wayclock.llm.texts import as_list, select_id_and_text, split_words
from wayclock.llm.workers import WorkerSingleton
from wayclock.sources.storage import materialize_as_parquet

_ID_TYPE = np.dtype("<u2")
_COUNT_TYPE = np.dtype(np.int64)
_SCORING_BATCH_SIZE = 512
_DOCUMENT_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, log_counts double, vocabulary_share double, "
    "ids binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training schedule for one epoch, repeated ``epochs`` times.

    ``shares`` and ``rates`` give each round's fraction of the documents and its learning rate. Early rounds are
    short so that the tasks' weights do not diverge far before they are first averaged.
    """

    shares: tuple[float, ...] = (0.02, 0.08, 0.3, 0.6)
    rates: tuple[float, ...] = (0.03, 0.02, 0.015, 0.008)
    windows_per_step: int = 256
    epochs: int = 1


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sentencepiece_file: str | Path,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train both models on the rows that are not ``held_out``, then score the full text of every row.

    Text is lowercased (ASCII only) and split on whitespace; a document's tokens are its words plus an EOS token.
    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the
    corpus-wide ``train_tokens``, and two log10 probabilities: ``base_score`` from the unigram model with add-0.5
    smoothing, and ``score`` from the attention model over the document's ``n_subwords`` subwords.

    Null text is treated as empty, so it has only the EOS token. Duplicate rows are counted and scored separately.
    Rows where ``held_out`` is null are excluded from training. With no training rows, the attention model is
    uniform. Other columns are ignored.
    """
    model_proto = Path(sentencepiece_file).read_bytes()
    vocab_size = len(SentencePieceProcessor(model_proto=model_proto))
    if vocab_size > np.iinfo(_ID_TYPE).max + 1:
        raise ValueError("the model takes vocabularies of at most 65,536 subwords")
    texts = select_id_and_text(docs, coalesce(~held_out, lit(False)).alias("trains"))
    encoded = materialize_as_parquet(
        _count_and_encode(texts, model_proto), "subword-ids"
    )

    train_docs = encoded.filter("trains")
    n_tokens, n_distinct = train_docs.agg(
        F.sum("n_tokens"), F.sum("vocabulary_share")
    ).first()
    n_tokens = n_tokens or 0
    n_distinct = round(n_distinct or 0)
    model = train(train_docs, vocab_size, architecture, training)

    log_total = float(np.log10(n_tokens + 0.5 * (n_distinct + 1)))
    return score(encoded, model).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
        "n_subwords",
    )


def train(
    encoded: DataFrame,
    vocab_size: int,
    architecture: Architecture,
    training: TrainingConfig,
) -> AttentionModel:
    """Fit the attention model on the ``ids`` column, which holds 16-bit subword ids terminated by EOS."""

    def count_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((vocab_size, CONTEXT_BUCKETS))
        for ids, _ in map(_unpack_token_ids, batches):
            counts += count_contexts(ids, vocab_size)
        yield _to_sparse_entries(counts.ravel())

    totals = _sum_sparse_entries(
        encoded.select("ids").mapInArrow(
            count_partition_contexts, "index bigint, value double"
        ),
        vocab_size * CONTEXT_BUCKETS,
    )
    model = AttentionModel(totals.reshape(vocab_size, CONTEXT_BUCKETS), architecture)
    bounds = list(
        itertools.pairwise(
            [
                0.0,
                *(np.cumsum(training.shares) / sum(training.shares))[:-1].tolist(),
                1.0,
            ]
        )
    )
    for epoch in range(training.epochs):
        hash_fraction = pmod(
            xxhash64(lit(epoch), "doc_id", octet_length("ids")), lit(1 << 20)
        ) / (1 << 20)
        for (low, high), learning_rate in zip(bounds, training.rates, strict=True):
            round_docs = encoded.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).select("ids")
            model = _train_round(
                round_docs, model, learning_rate, training.windows_per_step
            )
    return model


def score(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace ``ids`` with the subword count (``n_subwords``) and log10 probability (``score``)."""
    shared_model = WorkerSingleton(encoded.sparkSession, lambda: model)
    window = model.architecture.window
    overlap = model.architecture.overlap

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, (ids, offsets) = shared_model.get(), _unpack_token_ids(batch)
            scores = np.zeros(len(batch))
            for windows in iter_context_windows(
                ids, offsets, window, overlap, _SCORING_BATCH_SIZE
            ):
                np.add.at(
                    scores, windows.docs, model.log_probabilities(windows).sum(axis=1)
                )
            output_batch = batch.drop_columns("ids").append_column(
                "n_subwords", pa.array(np.diff(offsets), pa.int64())
            )
            yield output_batch.append_column("score", pa.array(scores / np.log(10)))

    score_columns = {
        "n_subwords": lit(None).cast("bigint"),
        "score": lit(None).cast("double"),
    }
    return encoded.mapInArrow(
        score_batches, encoded.drop("ids").withColumns(score_columns).schema
    )


def _count_and_encode(texts: DataFrame, model_proto: bytes) -> DataFrame:
    """Encode each document as subword ids and aggregate the token statistics needed by the baseline.

    Each occurrence of a training token adds ``1 / count`` to ``vocabulary_share``, so summing that column over
    all training documents gives the number of distinct tokens.
    """
    processor = WorkerSingleton(
        texts.sparkSession, lambda: SentencePieceProcessor(model_proto=model_proto)
    )
    eos_count = texts.filter("trains").count()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].dictionary_encode()
            ids = ragged.pack_numbers(
                processor.get().encode(as_list(words.dictionary), num_threads=1),
                _ID_TYPE,
            )
            counts = ragged.from_bytes(
                batch["n"].to_numpy(), np.arange(len(batch) + 1) * _COUNT_TYPE.itemsize
            )
            yield batch.append_column(
                "answer",
                pc.binary_join_element_wise(counts, ids.take(words.indices), b""),
            )

    def assemble_documents(
        block: word_shuffle.Block, payloads: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        word_counts, _ = ragged.unpack_numbers(
            pc.binary_slice(payloads, 0, _COUNT_TYPE.itemsize), _COUNT_TYPE
        )
        subword_ids = pc.binary_replace_slice(payloads, 0, _COUNT_TYPE.itemsize, b"")
        # Treat EOS as an extra word at the end of the block's dictionary.
        counts = np.append(word_counts, eos_count)
        subword_ids = pa.concat_arrays(
            [subword_ids, ragged.pack_numbers([[processor.get().eos_id()]], _ID_TYPE)]
        )
        word_stats = {
            "n_known": counts > 0,
            "log_counts": np.log10(counts + 0.5),
            "vocabulary_share": 1 / counts.clip(1),
        }
        for part in block.parts():
            word_indices = np.insert(
                part.slots.astype(np.intp), part.offsets[1:], len(payloads)
            )
            offsets = part.offsets + np.arange(len(part.offsets))
            metadata = {
                "doc_id": part.rows["doc_id"],
                "trains": part.rows["trains"],
                "n_tokens": np.diff(offsets),
            }
            doc_stats = {
                name: ragged.row_sums(values[word_indices], offsets)
                for name, values in word_stats.items()
            }
            yield pa.record_batch(
                metadata
                | doc_stats
                | {
                    "ids": ragged.concatenate_rows(
                        subword_ids.take(word_indices), offsets
                    )
                }
            )

    blocks = word_shuffle.build_word_blocks(texts, _split_lowercase_words)
    # Skew is bounded: a word has at most one row per block, however frequent it is.
    counted_words = word_shuffle.explode_words(blocks, "trains").withColumn(
        "n", F.sum("n").over(Window.partitionBy("word"))
    )
    payloads = word_shuffle.map_words(counted_words, encode_words)
    return word_shuffle.reassemble_blocks(
        blocks, payloads, assemble_documents, _DOCUMENT_SCHEMA
    )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return words.dictionary_encode(), offsets


def _train_round(
    encoded: DataFrame,
    model: AttentionModel,
    learning_rate: float,
    windows_per_step: int,
) -> AttentionModel:
    """Train on each partition independently and average the parameter updates, weighted by token count."""
    shared_model = WorkerSingleton(encoded.sparkSession, lambda: model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = shared_model.get()
        optimiser = Adam(initial_model.parameters, learning_rate)
        rng = np.random.default_rng(0)
        n_tokens = 0
        for ids, offsets in map(_unpack_token_ids, batches):
            n_tokens += len(ids)
            for windows in iter_context_windows(
                ids,
                offsets,
                initial_model.architecture.window,
                0,
                windows_per_step,
                rng,
            ):
                optimiser.step(initial_model.gradient(optimiser.parameters, windows))
        yield _to_sparse_entries(
            np.append(optimiser.parameters - initial_model.parameters, 1.0) * n_tokens
        )

    totals = _sum_sparse_entries(
        encoded.mapInArrow(train_partition, "index bigint, value double"),
        len(model.parameters) + 1,
    )
    trained = copy.copy(model)
    trained.parameters = model.parameters + (totals[:-1] / max(totals[-1], 1)).astype(
        np.float32
    )
    return trained


def _unpack_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return ragged.unpack_numbers(batch["ids"], _ID_TYPE)


def _to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"index": np.flatnonzero(vector), "value": vector[vector != 0]}
    )


def _sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    totals = entries.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["index"].to_numpy(), totals["value"].to_numpy(), size)
