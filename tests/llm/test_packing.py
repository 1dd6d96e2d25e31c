"""Tests for sequence packing: the NNLS solver, the packing plan, and reconstructing documents from pieces."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_table_rows
from wayclock.llm import packing, packing_plan, queries, subwords
from wayclock.llm.least_squares import non_negative_least_squares
from wayclock.llm.vocabularies import get_vocabulary_path
from wayclock.llm.workers import WordCache


def expected_ids(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("word_bpe_49k.json")))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4").tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def validate_and_compute_padding_ratio(pieces: list, window: int) -> float:
    """Assert that every sequence is contiguous and fits the window, then return the padding ratio."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return 1 - sequence_lengths.total() / (window * len(sequence_lengths))


def make_docs_with_lengths(spark, lengths: list[int]):
    rows = [
        (n, np.full(length, n + 1, "<u4").tobytes()) for n, length in enumerate(lengths)
    ]
    return (
        make_documents_df(spark, rows, "doc_id bigint, tokens binary")
        .drop("ids")
        .withColumnRenamed("tokens", "ids")
    )


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    members = rng.integers(0, 30, (25, 3))
    target = rng.integers(0, 100, 30)
    weights = rng.uniform(0, 1, 30)
    matrix = np.array([np.bincount(column, minlength=30) for column in members]).T
    solution = non_negative_least_squares(members, target, weights)
    gradient = matrix.T @ (weights**2 * (matrix @ solution - target))
    assert (solution >= 0).all() and 0 < np.count_nonzero(solution) < 25
    assert gradient.min() > -1e-6 and np.abs(gradient[solution > 0]).max() < 1e-6


def test_least_squares_finds_optimal_packing_missed_by_greedy():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert packing_plan.plan_patterns(histogram, 100) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }
    assert packing_plan.plan_patterns(histogram, 100, depth=1).total() == 1100


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.integers(1, 49), st.integers(1, 10**12)),
    st.sampled_from([7, 16, 50]),
)
def test_plan_assigns_each_piece_exactly_once(histogram, n_classes):
    assigned_counts = Counter()
    for pattern, repeats in packing_plan.plan_patterns(
        histogram, 50, n_classes=n_classes
    ).items():
        assert sum(pattern) <= 50 and repeats > 0
        assigned_counts.update(
            {length: n * repeats for length, n in Counter(pattern).items()}
        )
    assert assigned_counts == Counter(histogram)


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(lambda words: pa.array(map(len, words), pa.int64()), capacity=3)
    for words in (["a", "bb", "a"], [], ["ccc", "bb", "dddd", "eeeee"], ["a", "eeeee"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            len(word) for word in words
        ]


def test_corpus_is_split_losslessly_and_packed_with_low_padding(spark, medium_dataset):
    pieces = queries.packed_pieces(spark, medium_dataset).collect()
    ids = dict(
        expected_ids(read_table_rows(medium_dataset, "documents", "doc_id", "text"))
    )
    tokens_seen = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        tokens_seen[piece.doc_id] += piece.length
    assert tokens_seen == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids.items()
    }
    assert validate_and_compute_padding_ratio(pieces, 2048) < 0.01


def test_packing_preserves_token_ids_for_edge_case_rows(spark):
    pieces = queries.pack_documents(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    validate_and_compute_padding_ratio(pieces, 2048)

    def explode_tokens(doc_id: int | None, start: int, ids: bytes) -> list[tuple]:
        return [
            (doc_id, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    actual = itertools.chain(
        *(explode_tokens(piece.doc_id, piece.start, piece.ids) for piece in pieces)
    )
    expected = itertools.chain(
        *(
            explode_tokens(doc_id, 0, ids)
            for doc_id, ids in expected_ids(EDGE_CASE_ROWS)
        )
    )
    assert Counter(actual) == Counter(expected)


def test_poorly_fitting_documents_are_split_only_to_meet_max_padding(spark):
    docs = make_docs_with_lengths(spark, [33] * 300 + [64, 128, 0])
    assert (
        validate_and_compute_padding_ratio(
            packing.pack_into_pieces(docs, 64).collect(), 64
        )
        < 0.01
    )
    assert Counter(
        piece.length
        for piece in packing.pack_into_pieces(docs, 64, max_padding=1).collect()
    ) == {33: 300, 64: 3}


def test_assemble_sequences_concatenates_pieces_and_pads(spark):
    tokens_per_doc = defaultdict(int)
    for row in packing.assemble_sequences(
        packing.pack_into_pieces(make_docs_with_lengths(spark, [5, 11, 20, 3]), 16), 16
    ).collect():
        ids = [
            doc_id + 1
            for doc_id, length in zip(row.doc_ids, row.lengths)
            for _ in range(length)
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [0] * (16 - len(ids))
        for doc_id, length in zip(row.doc_ids, row.lengths):
            tokens_per_doc[doc_id] += length
    assert tokens_per_doc == {0: 5, 1: 11, 2: 20, 3: 3}


def test_empty_input_returns_no_pieces(spark):
    assert queries.pack_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        subwords.tokenize(
            make_documents_df(spark, []), get_vocabulary_path("byte_bpe_50k.json"), 1
        )
