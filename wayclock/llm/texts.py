"""Text and word helpers for Spark columns and for Arrow arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from wayclock.llm import ragged

# Assumed per-row overhead, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 64


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid collisions with internal column names."""
    return docs_df.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return contiguous, balanced row slices of up to roughly ``block_bytes``. Oversized texts are not split."""
    return ragged.iter_row_slices(
        ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES),
        block_bytes,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound a task's working memory."""
    return release_memory_per_batch(
        batch[row_slice]
        for batch in batches
        for row_slice in block_ranges(batch["text"], block_bytes)
    )


def release_memory_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow pool memory after each batch; otherwise it is retained even while the worker is idle."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the per-text offsets."""
    parts, offsets = ragged.flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the given byte positions, returning the non-empty parts and the per-text offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return ragged.from_bytes(data, starts, pa.string()), np.searchsorted(
        starts, offsets
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
