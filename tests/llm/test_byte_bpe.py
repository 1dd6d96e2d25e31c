"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wayclock.llm import byte_bpe, queries, ragged
from wayclock.llm.vocabularies import get_vocabulary_path

TRICKY_TEXTS = st.text(
    "aab ''stl  \n\t\r\x1c\x85\xa0\u2003\u3000é漢1²!.🙂", max_size=40
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_pre_tokenization_and_merges_match_tiktoken(ranks, library, texts):
    words, offsets = byte_bpe.pre_tokens(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        doc_words = words[start:end].to_pylist()
        assert doc_words == regex.findall(byte_bpe.SPLIT_PATTERN, text)
        assert [
            token_id
            for word in doc_words
            for token_id in byte_bpe.merge_bytes(word.encode(), ranks)
        ] == library.encode_ordinary(text)


def test_only_long_words_fall_back_to_per_word_merging(ranks, library, monkeypatch):
    # Random words over a small alphabet produce many ties between identical pairs.
    rng = np.random.default_rng(0)
    long_word = "thing" * 20
    texts = [
        "".join(rng.choice(list("aaeehnt\xe9漢"), size))
        for size in rng.integers(1, 20, 3000)
    ]
    texts[5:5] = [long_word, "a" * 64, " the"]
    fallback_words = []
    original_merge = byte_bpe.merge_bytes
    monkeypatch.setattr(
        byte_bpe,
        "merge_bytes",
        lambda word, ranks: fallback_words.append(word) or original_merge(word, ranks),
    )
    packed = byte_bpe.MergeTable(ranks).packed_ids(
        pa.array(texts).cast(pa.binary()), np.dtype("u2")
    )
    ids, offsets = ragged.unpack_numbers(packed, np.dtype("u2"))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library.encode_ordinary(text) for text in texts
    ]
    assert fallback_words == [long_word.encode()]


def test_vocabulary_word_is_single_token_even_if_unreachable_by_merges():
    merge_table = byte_bpe.MergeTable({b"a": 0, b"b": 1, b"c": 2, b"abc": 3})
    assert merge_table.packed_ids(
        pa.array([b"abc", b"abca"]), np.dtype("u1")
    ).to_pylist() == [b"\3", b"\0\1\2\0"]


def test_edge_case_rows_round_trip_across_many_blocks(spark, ranks, library):
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, EDGE_CASE_ROWS), ranks, block_bytes=150
    )
    rows = byte_bpe.decode(
        encoded_df.withColumn("position", encoded_df["ids"]), ranks
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, tuple(library.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    )
    assert (
        Counter((row.doc_id, tuple(row.position), bytes(row.decoded)) for row in rows)
        == expected
    )


def test_encoding_is_correct_when_blocks_are_recomputed(spark, ranks, library):
    # Without exchange reuse, blocks are computed to list their words and recomputed to attach ids, as after executor loss.
    rows = [(n, generate_text(30, n)) for n in range(60)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        encoded_rows = byte_bpe.encode(
            make_documents_df(spark, rows), ranks, block_bytes=1000
        ).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(map(tuple, encoded_rows)) == [
        (n, library.encode_ordinary(text)) for n, text in rows
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        (1, None),
        (2, []),
        (3, [ranks[b"a"], 10**6]),
        (4, [None]),
        (5, [ranks[b"\xc3"], ranks[b"b"]]),
    ]
    decoded_df = byte_bpe.decode(make_df(spark, rows, "id int, ids array<int>"), ranks)
    assert collect_sorted_tuples(decoded_df) == [
        (1, b""),
        (2, b""),
        (3, None),
        (4, None),
        (5, b"\xc3b"),
    ]


def test_corpus_digests_match_tiktoken_and_reuse_exchange(
    spark, small_dataset, library
):
    expected = []
    for doc_id, text in read_table_rows(small_dataset, "documents", "doc_id", "text"):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    digests_df = queries.byte_bpe_round_trip(spark, small_dataset)
    assert sorted(map(tuple, digests_df.collect())) == expected
    assert (
        "ReusedExchange" in digests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )
