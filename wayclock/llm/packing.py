"""Pack tokenized documents into fixed-length training sequences.

Each document is split into full-length chunks and one remainder. Only the histogram of remainder lengths is
collected to the driver. ``packing_plan`` turns it into patterns with repeat counts, and each remainder's position
is then computed arithmetically from its rank among remainders of the same length.
"""

import itertools
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from wayclock.functions.numbers import integer_divide
from wayclock.llm.packing_plan import Pattern, plan_patterns
from wayclock.llm.subwords import ID_TYPE
from wayclock.llm.workers import small_batches
from wayclock.session import get_target_parallelism
from wayclock.sources.storage import materialize_as_parquet

_RUN_COLUMNS = [
    "remainder",
    "first_rank",
    "end_rank",
    "first_place",
    "in_a_row",
    "stride",
]


def pack_into_pieces(
    tokenized_df: DataFrame,
    seq_len: int = 2048,
    depth: int = 4,
    max_padding: float = 0.03,
) -> DataFrame:
    """Split each row's ``ids`` (binary, from ``subwords.tokenize``) into pieces and assign them to sequences.

    Returns one row per piece with its ``doc_id``, ``start`` within the document, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Every token belongs to exactly one piece,
    and offsets are contiguous from 0. Sequence ids are unique but not consecutive.

    A remainder is not split unless the padding fraction of its planned sequence exceeds ``max_padding``, e.g.
    when most documents share a length that packs poorly. Such remainders are concatenated and split at sequence
    boundaries; set ``max_padding=1`` to disable this.

    Rows with null or empty ``ids`` are dropped. Duplicate rows and rows with a null ``doc_id`` are packed
    normally. Other columns are ignored.
    """
    n_tokens = integer_divide(octet_length("ids").cast("bigint"), ID_TYPE.itemsize)
    row_id = monotonically_increasing_id().alias("row_no")
    docs_df = tokenized_df.filter(n_tokens > 0).select(
        "doc_id", "ids", n_tokens.alias("doc_tokens"), row_id
    )
    with small_batches(docs_df.sparkSession):
        docs_df = materialize_as_parquet(docs_df, "token-ids")
    docs_df = docs_df.withColumns(
        {
            "n_whole": integer_divide(docs_df.doc_tokens, seq_len),
            "remainder": docs_df.doc_tokens % seq_len,
        }
    )

    histogram = dict(docs_df.groupBy("remainder").count().collect())
    patterns = plan_patterns(
        {length: n for length, n in histogram.items() if length}, seq_len, depth
    )
    runs, n_planned = _compute_layout(patterns, seq_len, max_padding)
    runs = docs_df.sparkSession.createDataFrame(runs).withColumnRenamed(
        "remainder", "run_length"
    )
    join_condition = (col("remainder") == col("run_length")) & (
        col("rank") >= col("first_rank")
    )
    assigned_df = _rank_by_remainder_length(docs_df, histogram).join(
        broadcast(runs), join_condition & (col("rank") < col("end_rank")), "left"
    )

    bytes_per_id = ID_TYPE.itemsize
    piece_ids = col("ids").substr(
        (col("start") * bytes_per_id + 1).cast("int"),
        (col("length") * bytes_per_id).cast("int"),
    )
    return (
        assigned_df.select(
            "doc_id",
            "ids",
            "doc_tokens",
            inline(_split_into_pieces(seq_len, n_planned)),
        )
        .filter(col("length") > 0)
        .select(
            "doc_id",
            "start",
            "length",
            piece_ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, seq_len: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``seq_len`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, seq_len * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _compute_layout(
    patterns: Counter[Pattern], seq_len: int, max_padding: float
) -> tuple[pa.Table, int]:
    """Return a table mapping each length's rank ranges (runs) to global token positions, and the sequence count.

    A run's pieces are laid out in groups of ``in_a_row`` adjacent pieces, one group every ``stride`` tokens.
    """
    runs = []
    next_rank = Counter()
    fallback_counts = Counter()
    position = 0

    def add_run(
        length: int, n_pieces: int, start_position: int, group_size: int, stride: int
    ) -> None:
        runs.append(
            (
                length,
                next_rank[length],
                next_rank[length] + n_pieces,
                start_position,
                group_size,
                stride,
            )
        )
        next_rank[length] += n_pieces

    for pattern, repeats in sorted(patterns.items(), reverse=True):
        if seq_len - sum(pattern) > max_padding * seq_len:
            fallback_counts.update(
                {length: n * repeats for length, n in Counter(pattern).items()}
            )
            continue
        offset = 0
        for length, group in itertools.groupby(pattern):
            group_size = len(list(group))
            add_run(
                length, group_size * repeats, position + offset, group_size, seq_len
            )
            offset += group_size * length
        position += repeats * seq_len
    for length, n_pieces in sorted(fallback_counts.items()):
        add_run(length, n_pieces, position, 1, length)
        position += n_pieces * length
    schema = pa.schema([(name, pa.int64()) for name in _RUN_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_RUN_COLUMNS, run)) for run in runs], schema
    ), -(-position // seq_len)


def _rank_by_remainder_length(
    docs_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add each document's ``rank`` per remainder length and ``first_whole``, the index of its first full chunk.

    Frequent lengths are salted into buckets to avoid skew. There is at most one bucket per length plus eight per
    task, which bounds the size of the bucket offset table.
    """
    spark = docs_df.sparkSession
    rows_per_bucket = sum(histogram.values()) // (8 * get_target_parallelism(spark)) + 1
    n_buckets = pa.array(
        [-(-count // rows_per_bucket) for count in histogram.values()], pa.int64()
    )
    bucket_counts_df = spark.createDataFrame(
        pa.table(
            {"remainder": pa.array(histogram.keys(), pa.int64()), "n_lanes": n_buckets}
        )
    )
    salt = pmod(xxhash64("row_no"), col("n_lanes"))
    docs_df = docs_df.join(broadcast(bucket_counts_df), "remainder").withColumn(
        "lane", salt
    )
    bucket_keys = ["remainder", "lane"]

    preceding_buckets = Window.orderBy("lane").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        docs_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("n_docs"), F.sum("n_whole").alias("n_whole"))
        .select(
            *bucket_keys,
            zeroifnull(
                F.sum("n_docs").over(preceding_buckets.partitionBy("remainder"))
            ).alias("lane_rank"),
            zeroifnull(
                F.sum("n_whole").over(preceding_buckets.orderBy(*bucket_keys))
            ).alias("lane_whole"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return docs_df.join(broadcast(offsets_df), bucket_keys).withColumns(
        {
            "rank": col("lane_rank") + row_number().over(cumulative_window) - 1,
            "first_whole": col("lane_whole")
            + F.sum("n_whole").over(cumulative_window)
            - col("n_whole"),
        }
    )


def _split_into_pieces(seq_len: int, n_planned: int) -> Column:
    """Build an array of a document's full chunks and two remainder pieces, the second almost always empty."""

    def make_piece(start: Column, length: Column, position: Column) -> Column:
        fields = {
            "start": start,
            "length": length,
            "sequence_id": integer_divide(position, seq_len),
            "offset": position % seq_len,
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    full_chunks = transform(
        array_repeat(lit(seq_len), col("n_whole").cast("int")),
        lambda length, i: make_piece(
            i * seq_len, length, (n_planned + col("first_whole") + i) * seq_len
        ),
    )
    start = col("n_whole") * seq_len
    length = col("remainder")
    index_in_run = col("rank") - col("first_rank")
    group_size = col("in_a_row")
    position = (
        col("first_place")
        + integer_divide(index_in_run, group_size) * col("stride")
        + index_in_run % group_size * length
    )
    head_length = least(length, seq_len - position % seq_len)
    return concat(
        full_chunks,
        array(
            make_piece(start, head_length, position),
            make_piece(
                start + head_length, length - head_length, position + head_length
            ),
        ),
    )
