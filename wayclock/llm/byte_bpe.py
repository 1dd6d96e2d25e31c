"""Byte-level BPE encoding and decoding, using a global shuffle to deduplicate words.

Texts are split into pre-tokens, which are exploded with their positions and repartitioned by word. Each
distinct word in the corpus is encoded once. Its token ids are joined back to every occurrence and
reassembled by position. Decoding joins the ids against an id-to-bytes lookup table.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wayclock.llm import ragged, word_shuffle
from wayclock.llm.texts import as_list, split_texts_at, select_id_and_text

# Pre-tokenisation pattern for byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]

_IDS_PER_BATCH = 250_000

# Chunks that are a single match of the split pattern.
_PLAIN_WORD = r"\A ?(?:[A-Za-z]+|[0-9]+)\z"

# Vectorised merging rescans a word on every merge, so longer words are encoded individually.
_SHORT_WORD_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file. A token's rank is both its id and its merge priority."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Ranks, block_bytes: int = word_shuffle.BLOCK_BYTES
) -> DataFrame:
    """Encode each row's full text, returning its ``doc_id`` and token ``ids``.

    Null or empty text produces no ids, and special-token strings are treated as ordinary text. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    merge_table = docs.sparkSession.sparkContext.broadcast(MergeTable(ranks))
    id_dtype = np.min_scalar_type(max(ranks.values()))

    def encode_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows are sorted by word, so a word is only re-encoded if it spans a batch boundary.
            words = batch["word"].cast(pa.binary()).dictionary_encode()
            yield batch.append_column(
                "answer",
                merge_table.value.packed_ids(words.dictionary, id_dtype).take(
                    words.indices
                ),
            )

    def assemble_doc_ids(
        block: word_shuffle.Block, word_token_ids: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for part in block.parts():
            ids, offsets = ragged.unpack_numbers(
                word_token_ids.take(part.slots), id_dtype
            )
            yield part.rows.append_column(
                "ids",
                pa.ListArray.from_arrays(offsets[part.offsets], ids.astype(np.int32)),
            )

    blocks = word_shuffle.build_word_blocks(
        select_id_and_text(docs), pre_tokens, block_bytes
    )
    sorted_words = (
        word_shuffle.explode_words(blocks)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    encoded_words = word_shuffle.map_words(sorted_words, encode_distinct_words)
    return word_shuffle.reassemble_blocks(
        blocks, encoded_words, assemble_doc_ids, "doc_id bigint, ids array<int>"
    )


def decode(encoded_docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with a binary ``decoded`` column, preserving all other columns.

    Null and empty lists decode to empty bytes. A list containing a null or unknown id decodes to null. The lookup
    table is only vocabulary-sized, so it is broadcast and joined within each task to avoid exploding the ids.
    """
    tokens = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(ranks.keys(), pa.binary()),
    }
    token_table = encoded_docs.sparkSession.sparkContext.broadcast(
        pa.record_batch(tokens)
    )

    def join_token_bytes(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.flatten(id_lists)
        token_bytes = token_table.value["bytes"].take(
            pc.index_in(ids, value_set=token_table.value["id"])
        )
        n_unknown = ragged.row_sums(
            token_bytes.is_null().to_numpy(zero_copy_only=False), offsets
        )
        return pc.if_else(
            n_unknown > 0,
            None,
            ragged.concatenate_rows(token_bytes.fill_null(b""), offsets),
        )

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        row_slices = ragged.iter_row_slices(ragged.flatten(id_lists)[1], _IDS_PER_BATCH)
        return pa.concat_arrays(
            [join_token_bytes(id_lists[rows]) for rows in row_slices]
        )

    return encoded_docs.withColumn("decoded", decode_ids("ids")).drop("ids")


def pre_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded ``SPLIT_PATTERN`` matches in all texts, and the offsets of each text's matches.

    A new match always starts at a space preceding a non-whitespace character, and after a run of letters. Texts are
    split at these boundaries first, so the pattern only runs on distinct chunks that are not plain words.
    """
    (chunks, chunk_offsets), find_all = (
        _split_into_chunks(texts),
        regex.compile(SPLIT_PATTERN).findall,
    )
    is_plain = pc.match_substring_regex(chunks.dictionary, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    plain_chunks = chunks.dictionary.filter(is_plain)
    regex_chunks = chunks.dictionary.filter(~is_plain)
    regex_matches = (
        pa.array(
            map(find_all, as_list(regex_chunks.slice(start, 50_000))),
            pa.list_(pa.string()),
        )
        for start in range(0, len(regex_chunks) + 1, 50_000)
    )
    plain_matches = pa.ListArray.from_arrays(
        np.arange(len(plain_chunks) + 1), plain_chunks
    )
    matches, match_offsets = ragged.flatten(
        _interleave_by_mask(is_plain, plain_matches, pa.concat_arrays(regex_matches))
    )
    words = matches.dictionary_encode()
    indices, word_offsets = ragged.flatten(
        pa.ListArray.from_arrays(match_offsets, words.indices).take(chunks.indices)
    )
    return (
        pa.DictionaryArray.from_arrays(indices, words.dictionary),
        word_offsets[chunk_offsets],
    )


class MergeTable:
    """A lookup table from token id pairs to merged token ids, for vectorised BPE over a batch of words."""

    def __init__(self, ranks: Ranks):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._merged_ids = np.array([*pair_ranks.values(), _NO_MERGE])

    def packed_ids(self, words: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Encode non-empty binary words. Equivalent to ``merge_bytes`` on each word, then ``ragged.pack_numbers``."""
        data, offsets = ragged.to_bytes(words)
        is_token = np.fromiter(map(self._ranks.__contains__, as_list(words)), bool)
        use_scalar = (
            is_token
            | (np.diff(offsets) > _SHORT_WORD_BYTES)
            | (self._byte_ids[data] < 0).any()
        )
        scalar_words = as_list(words.filter(use_scalar))
        ids = [
            (
                [self._ranks[word]]
                if word in self._ranks
                else merge_bytes(word, self._ranks)
            )
            for word in scalar_words
        ]
        vectorised_ids = self._side_by_side(words.filter(~use_scalar), id_dtype)
        return _interleave_by_mask(
            use_scalar, ragged.pack_numbers(ids, id_dtype), vectorised_ids
        )

    def _side_by_side(self, words: pa.Array, id_dtype: np.dtype) -> pa.Array:
        """Run vectorised BPE, one merge per word per pass. Finished words store each id at its token's byte offset."""
        data, offsets = ragged.to_bytes(words)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        final_ids = np.full(len(data), -1)
        pair_ranks = self._merged(ids, np.roll(ids, -1))
        pair_ranks[offsets[1:] - 1] = _NO_MERGE
        while len(lengths):
            bounds = ragged.lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, lengths)
            left = best_pairs[can_merge] & 0xFFFFFFFF
            final_ids[positions[~is_active]] = ids[~is_active]
            ids[left], is_active[left + 1] = pair_ranks[left], False
            pair_ranks[left] = _NO_MERGE
            with_prev = left[left > bounds[:-1][can_merge]]
            with_next = left[left + 2 < bounds[1:][can_merge]]
            pair_ranks[with_prev - 1] = self._merged(ids[with_prev - 1], ids[with_prev])
            pair_ranks[with_next] = self._merged(ids[with_next], ids[with_next + 2])
            active = np.flatnonzero(is_active)
            ids = ids[active]
            positions = positions[active]
            pair_ranks = pair_ranks[active]
            lengths = lengths[can_merge] - 1
        starts = np.flatnonzero(final_ids >= 0)
        return ragged.from_bytes(
            final_ids[starts].astype(id_dtype),
            np.searchsorted(starts, offsets) * id_dtype.itemsize,
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged_ids[self._pairs.get_indexer(left << 32 | right)]


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    n_bytes, get_rank = len(word), ranks.get
    # The token starting at byte i ends at ends[i], which is set to 0 once it is merged into the previous token.
    ends = [*range(1, n_bytes + 1), 0]
    prev_starts = list(range(-1, n_bytes))
    heap = [
        (rank, i, i + 2)
        for i in range(n_bytes - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < n_bytes and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = ragged.to_bytes(texts)
    is_boundary = _letter_boundary_mask(data)
    is_boundary[_find_spaces_before_words(data, offsets)] = True
    chunks, chunk_offsets = split_texts_at(data, offsets, is_boundary)
    del is_boundary
    return chunks.dictionary_encode(), chunk_offsets


def _letter_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking ASCII non-letters that directly follow an ASCII letter."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_letter[:-1], is_letter[1:], out=is_boundary[1:-1])
    is_boundary[:-1] &= data < 0x80
    return is_boundary


def _find_spaces_before_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_inner_space = data == ord(" ")
    is_inner_space[offsets[offsets > 0] - 1] = False
    spaces = np.flatnonzero(is_inner_space)
    return spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
