"""Tests for token counts, using the Unigram model from the tokenizers library as the reference."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.building import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_table_rows
from wayclock.llm import queries, token_counts
from wayclock.llm.vocabularies import get_vocabulary_path


def make_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    special_tokens = [
        "<unk>",
        *(f"<0x{code:02X}>" for code in range(256) if byte_fallback),
    ]
    return Unigram(
        [*((piece, 0.0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )


def expected_counts(rows: list[tuple]) -> Counter:
    processor = SentencePieceProcessor(
        model_file=str(get_vocabulary_path("piece_bpe_32k.model"))
    )
    model = make_reference_model(token_counts.read_piece_scores(processor), True)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (doc_id, len(text.encode()), len(model.tokenize(processor.normalize(text))))
        for doc_id, text in texts
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -0.1]),
        min_size=1,
    ),
    st.text("aabé漢", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference(scores, text, byte_fallback):
    expected = len(make_reference_model(scores, byte_fallback).tokenize(text))
    assert token_counts.PieceCounter(scores, byte_fallback).count(text) == expected


def test_words_are_counted_independently_only_if_no_piece_spans_words():
    assert token_counts.PieceCounter(
        {"▁": -1, "▁▁": -1, "▁a": -1}, True
    ).words_are_apart
    assert not token_counts.PieceCounter({"▁": -1, "▁a▁b": -1}, True).words_are_apart


def test_edge_case_counts_match_reference(spark):
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS),
        get_vocabulary_path("piece_bpe_32k.model"),
    )
    assert Counter(collect_sorted_tuples(counts_df)) == expected_counts(EDGE_CASE_ROWS)


def test_corpus_counts_match_reference(spark, small_dataset):
    expected = expected_counts(
        read_table_rows(small_dataset, "documents", "doc_id", "text")
    )
    assert (
        Counter(
            collect_sorted_tuples(queries.unigram_token_counts(spark, small_dataset))
        )
        == expected
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        token_counts.count_tokens(
            make_documents_df(spark, []), get_vocabulary_path("piece_bpe_32k.model")
        ).collect()
        == []
    )
