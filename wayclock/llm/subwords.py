"""Tokenize full documents with a ``tokenizers`` library tokenizer that discards whitespace."""

import itertools
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wayclock.llm import ragged
from wayclock.llm.texts import (
    split_texts_at,
    select_id_and_text,
    split_batches_by_size,
    split_words,
)
from wayclock.llm.workers import WorkerSingleton, WordCache

# Token ids are stored as little-endian uint32, the format that trainers memory-map.
ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 8 << 20
_WORDS_PER_CALL = 200


def tokenize(docs_df: DataFrame, tokenizer_file: str | Path, eos_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: all its token ids followed by ``eos_id``, as ``ID_TYPE`` bytes.

    Null text is treated as empty. Each worker caches encodings per word, which is exact as long as no token spans
    whitespace or a letter-to-punctuation boundary. Raises ``ValueError`` if the tokenizer does not split there.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_word_tokenizer(Tokenizer.from_str(tokenizer_json))

    def build_word_cache() -> WordCache:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return WordCache(lambda words: _encode_words(tokenizer, words))

    word_cache = WorkerSingleton(docs_df.sparkSession, build_word_cache)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            words, word_offsets = split_words(batch["text"])
            words = words.dictionary_encode()
            parts, part_offsets = _split_trailing_punctuation(words.dictionary)
            part_ids, part_id_offsets = ragged.flatten(word_cache.get()(parts))
            ids_per_word = pa.ListArray.from_arrays(
                part_id_offsets[part_offsets], part_ids
            )
            ids, id_offsets = ragged.flatten(ids_per_word.take(words.indices))
            offsets = id_offsets[word_offsets]
            ids_with_eos = np.insert(
                ids.to_numpy().astype(ID_TYPE, copy=False), offsets[1:], eos_id
            )
            packed_ids = ragged.from_bytes(
                ids_with_eos, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    return select_id_and_text(docs_df).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split off trailing periods and commas that follow a letter, reducing the distinct word count by a third."""
    data, offsets = ragged.to_bytes(words)
    split_points = (
        offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, ".,")).to_numpy()
    )
    return split_texts_at(
        data,
        offsets,
        split_points[
            np.isin(data[split_points - 1], list(string.ascii_letters.encode()))
        ],
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    ids = [np.zeros(0, np.uint32)]
    lengths = [np.zeros(0, int)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(word_batch))
        )
    return pa.ListArray.from_arrays(
        ragged.lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _require_word_tokenizer(tokenizer: Tokenizer) -> None:
    text = "One word,  then\nanother.\t2"
    parts = ["One", "word", ",", "then", "another", ".", "2"]
    ids_per_part = (
        tokenizer.encode(part, add_special_tokens=False).ids for part in parts
    )
    if tokenizer.encode(text, add_special_tokens=False).ids != list(
        itertools.chain(*ids_per_part)
    ):
        raise ValueError(
            "this tokenizer does not split at white space and punctuation; see byte_bpe.encode"
        )
