"""Tests for the attention model's numerics and for corpus scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    read_table_rows,
)
from wayclock.llm import attention, lm_scoring, queries, ragged
from wayclock.llm.attention import (
    Architecture,
    AttentionModel,
    WindowBatch,
    iter_context_windows,
)
from wayclock.llm.vocabularies import get_vocabulary_path

TINY_ARCHITECTURE = Architecture(width=4, window=6, overlap=2, n_classes=5)


def make_random_model() -> AttentionModel:
    rng = np.random.default_rng(0)
    model = AttentionModel(
        rng.integers(0, 9, (12, 4)) ** 3 * (np.arange(12) < 10)[:, None],
        TINY_ARCHITECTURE,
    )
    model.parameters = rng.normal(0, 0.6, len(model.parameters)).astype(np.float32)
    return model


def expected_baseline_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    tokenized_docs = [[*split_lowercase_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training_doc(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = (
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    )
    known_counts = (
        sum(token in counts for token in tokens) for tokens in tokenized_docs
    )
    return sorted(
        (len(tokens), n_known, counts.total(), score)
        for tokens, n_known, score in zip(tokenized_docs, known_counts, scores)
    )


def assert_baseline_scores(scored_rows: list, expected: list[tuple]) -> None:
    actual = sorted(
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-9)


def test_windows_score_each_token_once_with_preceding_context():
    docs = [
        [*range(100 * n + 1, 100 * n + length), 0]
        for n, length in enumerate([1, 6, 7, 10, 11, 2, 25])
    ]
    scored_tokens = [[] for _ in docs]
    for batch in iter_context_windows(
        np.concatenate(docs),
        ragged.lengths_to_offsets([len(doc) for doc in docs]),
        6,
        2,
        3,
    ):
        for doc_index, inputs, targets, score_mask in zip(
            batch.docs, batch.inputs, batch.targets, batch.scored
        ):
            for position in np.flatnonzero(score_mask):
                context = inputs[: len(inputs) - len(targets) + position + 1].tolist()
                assert (
                    len(context) > min(2, len(scored_tokens[doc_index]))
                    and context == [0, *scored_tokens[doc_index]][-len(context) :]
                )
                scored_tokens[doc_index].append(targets[position])
    assert scored_tokens == docs


def test_model_is_causal_and_probabilities_sum_to_one():
    inputs = np.tile([3, 1, 4, 1, 5, 9], (12, 1))
    inputs[:, 4:] = np.arange(12)[:, None]
    batch = WindowBatch(
        np.arange(12),
        inputs,
        np.tile(np.arange(12)[:, None], 6),
        np.ones((12, 6), bool),
    )
    totals = np.exp(make_random_model().log_probabilities(batch)).sum(axis=0)
    assert totals[:4] == pytest.approx(1) and totals[4] != pytest.approx(1)


def test_fast_exp_approximation_is_close_and_bounded():
    logits = np.linspace(-25, 25, 10_001, dtype=np.float32)
    assert attention._exp(logits - 1, np.float32(1)) == pytest.approx(
        np.exp(logits), rel=0.04, abs=0
    )
    assert attention._exp(np.float32([-1e30, 1e30]), np.float32(0)).tolist() == [
        2.0**-40,
        2.0**40,
    ]


def test_gradient_matches_finite_differences(monkeypatch):
    # Finite differences need a smooth function, but the fast exp approximation is piecewise linear.
    monkeypatch.setattr(attention, "_exp", lambda logits, bias: np.exp(logits + bias))
    model = make_random_model()
    ids = np.random.default_rng(1).integers(0, 12, 23)
    batch = next(iter_context_windows(ids, np.array([0, 9, 23]), 6, 0, 100))
    base_parameters = model.parameters.astype(float)

    def loss(parameters: np.ndarray) -> float:
        model.parameters = parameters
        return -model.log_probabilities(batch).sum()

    expected = [
        (loss(base_parameters + step) - loss(base_parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(base_parameters))
    ]
    assert model.gradient(base_parameters, batch) == pytest.approx(expected, abs=1e-5)


def test_attention_learns_dependencies_beyond_previous_token(spark):
    # Each document alternates two tokens, so every token equals the one two positions earlier.
    rng = np.random.default_rng(0)
    rows = [
        (n, np.array([*np.tile(rng.integers(1, 9, 2), 15), 0], "<u2").tobytes())
        for n in range(6000)
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids binary").repartition(2)
    training_config = lm_scoring.TrainingConfig(windows_per_step=16)
    model = lm_scoring.train(
        encoded_df.filter("doc_id >= 100"), 9, Architecture(), training_config
    )
    mean_score = (
        lm_scoring.score(encoded_df.filter("doc_id < 100"), model)
        .agg(avg("score"))
        .first()[0]
    )
    assert mean_score > 30 * math.log10(1 / 8) / 4


def test_corpus_scores_match_reference_baseline_and_beat_untrained_model(
    spark, medium_dataset
):
    def is_training_doc(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scored_rows = queries.language_model_scores(spark, medium_dataset).collect()
    assert all(row.held_out != is_training_doc(row.doc_id) for row in scored_rows)
    assert_baseline_scores(
        scored_rows,
        expected_baseline_scores(
            read_table_rows(medium_dataset, "documents", "doc_id", "text"),
            is_training_doc,
        ),
    )

    docs = queries.read_table(spark, medium_dataset, "documents")
    model_file = get_vocabulary_path("piece_bpe_32k.model")
    untrained_config = lm_scoring.TrainingConfig(epochs=0)
    unigram_df = lm_scoring.score_documents(
        docs, queries.in_fold(5, 1), model_file, training=untrained_config
    )
    unigram_total = unigram_df.filter("held_out").agg(F.sum("score")).first()[0]
    assert sum(row.score for row in scored_rows if row.held_out) > 0.85 * unigram_total


@pytest.mark.parametrize("first_trained", [5, 1000])
def test_scores_edge_case_rows_with_or_without_training_data(spark, first_trained):
    held_out = col("doc_id") < first_trained
    model_file = get_vocabulary_path("piece_bpe_32k.model")
    scored_rows = lm_scoring.score_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), held_out, model_file
    ).collect()
    assert_baseline_scores(
        scored_rows,
        expected_baseline_scores(
            EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) >= first_trained
        ),
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens
        for row in scored_rows
    )


def test_empty_input_returns_no_scores(spark):
    model_file = get_vocabulary_path("piece_bpe_32k.model")
    assert (
        lm_scoring.score_documents(
            make_documents_df(spark, []), lit(False), model_file
        ).collect()
        == []
    )
