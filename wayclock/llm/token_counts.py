"""Count tokens under a unigram vocabulary with a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds all vocabulary matches in one pass over a text. Each position stores only the
score of the best path to it and the number of pieces on that path.

Tie-breaking follows the unigram model of the ``tokenizers`` library. Scores are summed in double precision, and
a later path must score strictly higher, so ties go to the longest final piece. An out-of-vocabulary character
scores 10 below the lowest-scoring piece. It counts as one token per UTF-8 byte if the vocabulary has byte
fallback; otherwise a run of such characters counts as one unknown token.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from wayclock.llm import ragged
from wayclock.llm.texts import (
    as_list,
    split_texts_at,
    select_id_and_text,
    split_batches_by_size,
)
from wayclock.llm.workers import WorkerSingleton, WordCache

# The marker that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_BLOCK_BYTES = 8 << 20


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation, given a score for each piece."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.scores = scores
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # Words can be counted independently if no piece spans a word and the following space.
        self.words_are_apart = SPACE_MARK in scores and all(
            SPACE_MARK not in p.lstrip(SPACE_MARK) for p in scores
        )

    def count(self, text: str) -> int:
        """Return the number of pieces in a normalised text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        # Matches are ordered by end position, longest first, which is the tie-breaking order.
        matches = self.automaton.iter(text)
        if unknown_matches := [
            (end, (1, None))
            for end, character in enumerate(text)
            if character not in self.scores
        ]:
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        unknown_ends = set()
        for last_index, (length, score) in matches:
            start, end = last_index + 1 - length, last_index + 1
            if score is not None:
                if best_scores[start] + score > best_scores[end]:
                    best_scores[end], counts[end] = (
                        best_scores[start] + score,
                        counts[start] + 1,
                    )
            elif best_scores[start] + self.unknown_score > best_scores[end]:
                n_pieces = (
                    len(text[start].encode())
                    if self.byte_fallback
                    else start not in unknown_ends
                )
                best_scores[end], counts[end] = (
                    best_scores[start] + self.unknown_score,
                    counts[start] + n_pieces,
                )
                unknown_ends.add(end)
        return counts[-1]


def read_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return a SentencePiece model's piece scores, excluding control, unknown, byte and unused pieces."""
    special_predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(processor))
        if not any(is_special(piece_id) for is_special in special_predicates)
    )
    return {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }


def count_tokens(docs_df: DataFrame, sentencepiece_file: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    The model file supplies the normalisation, pieces and scores. A null or empty text has no tokens.
    Returns one row per input row, even for null or duplicate ids. Other columns are ignored.
    """
    model_proto = Path(sentencepiece_file).read_bytes()
    token_counter = WorkerSingleton(
        docs_df.sparkSession,
        lambda: _make_token_counter(SentencePieceProcessor(model_proto=model_proto)),
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(token_counter.get()(batch["text"]))
            )

    texts_df = select_id_and_text(docs_df).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    return texts_df.mapInArrow(
        add_token_counts, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _make_token_counter(
    processor: SentencePieceProcessor,
) -> Callable[[pa.Array], np.ndarray]:
    counter = PieceCounter(
        read_piece_scores(processor), any(map(processor.is_byte, range(len(processor))))
    )
    count_tokens_per_word = WordCache(
        lambda words: pa.array(map(counter.count, words), pa.int64())
    )

    def count_tokens_per_text(texts: pa.Array) -> np.ndarray:
        data, offsets = ragged.to_bytes(
            pa.array(map(processor.normalize, as_list(texts)), pa.string())
        )
        words, word_offsets = split_texts_at(
            data,
            offsets,
            _find_word_starts(data) if counter.words_are_apart else offsets,
        )
        return ragged.row_sums(count_tokens_per_word(words).to_numpy(), word_offsets)

    return count_tokens_per_text


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of space markers starts."""
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
