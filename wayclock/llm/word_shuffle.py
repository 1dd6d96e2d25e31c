"""Process the distinct words of a corpus and map the results back to each word's positions.

One row per occurrence would shuffle many times the size of the corpus and cause skew, since all occurrences of
a common word go to one task. Instead, documents are first grouped into *blocks* of bounded size. Each block is
dictionary-encoded: it stores each distinct word once, at an index called its *slot*, plus a compressed array with
the slot at every position. Only one row per block and distinct word is shuffled by word, regardless of frequency.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wayclock.llm import ragged
from wayclock.llm.texts import split_batches_by_size, release_memory_per_batch

BLOCK_BYTES = 32 << 20

Splitter = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]

_RESULTS_PER_BATCH = 500_000


@dataclass(frozen=True)
class Block:
    """Document rows without their text, the ``slots`` of their words, and per-document ``offsets`` into ``slots``."""

    rows: pa.RecordBatch
    slots: np.ndarray
    offsets: np.ndarray

    def parts(self, n_words: int = 250_000) -> Iterator["Block"]:
        """Yield smaller blocks with the same slot numbering, for outputs that are larger than their input."""
        for row_slice in ragged.iter_row_slices(self.offsets, n_words):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield Block(
                self.rows[row_slice],
                self.slots[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )


def build_word_blocks(
    docs: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split documents into words with ``splitter`` and encode them as blocks. ``text`` must not be null.

    Blocks are built from sorted rows and identified by chained hashes, so a retried task produces the same
    blocks. The output is partitioned by block id, so exploding and reassembling reuse the same shuffle.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId()
        for batch in split_batches_by_size(batches, block_bytes):
            encoded = _encode_block(
                batch.drop_columns("text"), *splitter(batch["text"])
            )
            block_id = xxhash.xxh3_64_intdigest(encoded["words"], seed=block_id) >> 1
            yield pa.record_batch(
                {"block": [block_id]}
                | {column: [value] for column, value in encoded.items()}
            )

    schema = "block bigint, rows binary, words binary, slots binary"
    return (
        docs.sortWithinPartitions(*docs.columns)
        .mapInArrow(encode_partition, schema)
        .repartition("block")
    )


def explode_words(blocks: DataFrame, count_flag_column: str | None = None) -> DataFrame:
    """Return one row per ``block`` and distinct ``word``, with the word's ``slot`` in that block.

    If ``count_flag_column`` names a boolean document column, ``n`` is the word's count in documents where it is true.
    """

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_per_batch(batches):
            for row in batch.to_pylist():
                words = _deserialize_table(row["words"])["word"]
                slots = np.arange(len(words), dtype=np.int32)
                columns = {
                    "word": words,
                    "block": np.full(len(words), row["block"]),
                    "slot": slots,
                }
                if count_flag_column:
                    block = _decode_block(row)
                    mask = np.repeat(
                        block.rows[count_flag_column].to_numpy(zero_copy_only=False),
                        np.diff(block.offsets),
                    )
                    columns["n"] = np.bincount(block.slots[mask], minlength=len(words))
                yield from pa.table(columns).to_batches(100_000)

    return blocks.mapInArrow(
        explode_partition,
        "word string, block bigint, slot int"
        + (", n bigint" if count_flag_column else ""),
    )


def reassemble_blocks(
    blocks: DataFrame,
    results: DataFrame,
    assemble: Callable[[Block, pa.Array], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Join the packed results of ``map_words`` back to their blocks and build the output rows with ``assemble``.

    ``assemble`` receives each block and the results for its words in slot order.
    """

    def reassemble_block(block_table: pa.Table, packed_results: pa.Table) -> pa.Table:
        slots, values = _unpack_results(packed_results)
        if (
            len(block_table) != 1
            or len(slots)
            != pq.read_metadata(
                pa.BufferReader(block_table["words"][0].as_buffer())
            ).num_rows
        ):
            raise RuntimeError("a block changed while its words were being worked on")
        return pa.Table.from_batches(
            release_memory_per_batch(
                assemble(
                    _decode_block(block_table.to_pylist()[0]),
                    values.take(np.argsort(slots)),
                )
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(reassemble_block, schema)
    )


def map_words(
    words: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` to add a binary ``answer`` column to exploded words, and pack the results for reassembly.

    A task's buffered results for the same block are packed into one compressed blob, a third of their size as rows.
    """

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result_batches = (
            batch.select(["block", "slot", "answer"]) for batch in func(batches)
        )
        for results in release_memory_per_batch(_coalesce_batches(result_batches)):
            yield _pack_results(
                results.take(np.argsort(results["block"].to_numpy(), kind="stable"))
            )

    return words.mapInArrow(
        map_and_pack, "block bigint, n_answers bigint, parcel binary"
    )


def _pack_results(results: pa.RecordBatch) -> pa.RecordBatch:
    """Pack each block's results into a compressed blob: slots, then result sizes, then result bytes."""
    block_ids, starts, counts = np.unique(
        results["block"].to_numpy(), return_index=True, return_counts=True
    )
    slots, (data, offsets) = results["slot"].to_numpy(), ragged.to_bytes(
        results["answer"]
    )
    sizes = np.diff(offsets)
    compress = zstandard.ZstdCompressor().compress
    contents = (
        [slots[start:end], sizes[start:end], data[offsets[start] : offsets[end]]]
        for start, end in zip(starts, starts + counts)
    )
    return pa.record_batch(
        {
            "block": block_ids,
            "n_answers": counts,
            "parcel": [compress(b"".join(c)) for c in contents],
        }
    )


def _unpack_results(packed_results: pa.Table) -> tuple[np.ndarray, pa.Array]:
    headers = [np.zeros((2, 0), np.int32)]
    data = bytearray()
    decompress = zstandard.ZstdDecompressor().decompress
    for count, content in zip(
        packed_results["n_answers"].to_pylist(),
        map(decompress, packed_results["parcel"].to_pylist()),
    ):
        headers.append(np.frombuffer(content, np.int32, 2 * count).reshape(2, count))
        data += content[headers[-1].nbytes :]
    slots, sizes = np.hstack(headers)
    return slots, ragged.from_bytes(
        np.frombuffer(data, np.uint8), ragged.lengths_to_offsets(sizes)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= _RESULTS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def _encode_block(
    rows: pa.RecordBatch, words: pa.DictionaryArray, offsets: np.ndarray
) -> dict[str, bytes]:
    """Serialize a block, with its dictionary sorted by descending frequency and then by word.

    Frequent words get low slots, whose high bytes compress well, and equally frequent words share prefixes.
    """
    indices = words.indices.to_numpy()
    dictionary = words.dictionary.cast(pa.string())
    word_counts = pa.table(
        {"n": np.bincount(indices, minlength=len(dictionary)), "word": dictionary}
    )
    order = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    return {
        "rows": _serialize_table(
            pa.table(rows).append_column("n_words", pa.array(np.diff(offsets))), "PLAIN"
        ),
        "words": _serialize_table(
            pa.table({"word": dictionary.take(order)}), "DELTA_BYTE_ARRAY"
        ),
        "slots": _serialize_table(
            pa.table({"slot": np.argsort(order).astype(np.int32)[indices]}),
            "BYTE_STREAM_SPLIT",
        ),
    }


def _decode_block(row: dict) -> Block:
    rows = _deserialize_table(row["rows"]).combine_chunks().to_batches()[0]
    slots = _deserialize_table(row["slots"])["slot"].to_numpy()
    return Block(
        rows.drop_columns("n_words"),
        slots,
        ragged.lengths_to_offsets(rows["n_words"].to_numpy()),
    )


def _serialize_table(table: pa.Table, encoding: str) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encoding
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
