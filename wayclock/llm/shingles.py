"""Convert texts to sets of 64-bit word shingle hashes."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayclock.llm import ragged
from wayclock.llm.texts import as_list, split_words

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of all word shingles in each text, and the per-text offsets.

    Only ASCII letters are lowercased. A text under ``shingle_size`` words has one shingle, or none if it is blank.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.dictionary)),
        np.uint64,
        len(words.dictionary),
    )

    # Zero-pad short texts to one full shingle.
    lengths = np.diff(word_offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    padded_hashes = np.insert(
        dictionary_hashes[words.indices.to_numpy()],
        np.repeat(word_offsets[1:], pad_lengths),
        0,
    )
    shingle_hashes = np.zeros(max(len(padded_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * _HASH_MULTIPLIER
            + padded_hashes[i : i + len(shingle_hashes)]
        )

    shingle_sets = [np.zeros(0, np.uint64)]
    for start, end in itertools.pairwise(
        ragged.lengths_to_offsets(lengths + pad_lengths).tolist()
    ):
        hashes = np.sort(shingle_hashes[start : max(start, end - shingle_size + 1)])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return np.concatenate(shingle_sets), np.cumsum(
        [len(hashes) for hashes in shingle_sets]
    )
