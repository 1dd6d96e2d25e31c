"""Window operations on skewed data, where a few groups may hold a large share of the rows.

A window processes each group in a single task. That is the cheapest plan for typical groups, but it does not scale
to a hot key, such as a device id shared by a third of the traffic. ``split_skewed`` first counts the rows per group.
Light groups, which are within the row limit, use a regular window. Heavy (skewed) groups are range-partitioned into
blocks that are processed in parallel and combined using one summary row per block. Both paths give the same exact
result, and the heavy path is omitted from the plan when no group needs it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    last,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType

from wayclock.sources.storage import materialize

BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 32 << 20
WINDOW_ROW_LIMIT = 250_000
TASK_ROWS = 250_000

# Heavy groups are tracked by hash bucket, which caps the collected list at this many integers.
_BUCKETS = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame within the row limit; otherwise leave it to a shuffle join."""
    return broadcast(rows) if n_rows <= BROADCAST_ROW_LIMIT else rows


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate as a lookup table to join back to its large source table.

    Spark's size estimates are unreliable after an explode, so the aggregate is materialized and measured.
    It is broadcast only if it is within both the row and byte limits.
    """
    rows = materialize(rows)
    var_width_cols = (
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | DateType)
    )
    row_bytes = 8 * len(rows.columns) + octet_length(
        concat_ws("", *(rows[c].cast("string") for c in var_width_cols))
    )
    n_rows, n_bytes = rows.agg(count("*"), zeroifnull(F.sum(row_bytes))).collect()[0]
    return broadcast_if_small(rows, n_rows) if n_bytes <= BROADCAST_BYTE_LIMIT else rows


def repartition_small_scan(rows: DataFrame, sequence_col: str) -> DataFrame:
    """Repartition a scan that has too few splits for the available cores, ahead of expensive per-row work.

    Consecutive rows are shuffled in batches, which largely preserves their order. A large scan is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() >= n_cores:
        return rows
    return rows.repartition(n_cores, shiftright(sequence_col, 12))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, using ``n_rows`` to target at most about ``TASK_ROWS`` rows per partition.

    Spark sizes partitions by compressed bytes, which greatly understates what downstream sorts and aggregations need.
    """
    if n_rows <= TASK_ROWS:
        return rows.repartition(*keys)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores * math.ceil(n_rows / (TASK_ROWS * n_cores)), *keys)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Apply ``repartition_by_row_count`` ahead of an aggregation if the input exceeds ``TASK_ROWS``.

    Smaller inputs are left for Spark to partially aggregate and shuffle.
    """
    return repartition_by_row_count(rows, keys, n_rows) if n_rows > TASK_ROWS else rows


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into light (non-skewed) and heavy (skewed) groups."""

    light: DataFrame
    heavy: DataFrame | None

    def apply(
        self, transform: Transform, heavy_transform: Transform | None = None
    ) -> "Groups":
        """Apply ``transform`` to both parts, using ``heavy_transform`` for the heavy part instead if given."""
        return Groups(
            transform(self.light),
            None if self.heavy is None else (heavy_transform or transform)(self.heavy),
        )

    def together(self) -> DataFrame:
        """Union the light and heavy parts into one DataFrame."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def with_running_totals(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        measures: Mapping[str, Column],
    ) -> "Groups":
        """Add each measure's inclusive running total, ``<name>_so_far``, and its group total, ``<name>_total``."""

        def add_window_totals(rows: DataFrame) -> DataFrame:
            running_window = _frame(keys, order_by, 0)
            full_window = _frame(keys, order_by, Window.unboundedFollowing)
            return rows.select(
                "*",
                *(
                    F.sum(measure).over(running_window).alias(f"{name}_so_far")
                    for name, measure in measures.items()
                ),
                *(
                    F.sum(measure).over(full_window).alias(f"{name}_total")
                    for name, measure in measures.items()
                ),
            )

        return self.apply(
            add_window_totals,
            lambda rows: running_totals_by_block(rows, keys, order_by, measures),
        )

    def with_previous(
        self, keys: Sequence[str], order_by: Sequence[str], value: Column
    ) -> "Groups":
        """Add ``previous``: the last non-null ``value`` among the preceding rows of the group."""
        return self.apply(
            lambda rows: rows.withColumn(
                "previous", _last_before(value, keys, order_by)
            ),
            lambda rows: previous_by_block(rows, keys, order_by, value),
        )


def split_skewed(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Groups:
    """Split the input into light groups and heavy groups of more than ``max_rows`` rows. Runs one count job."""
    group_counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return split_by_key_hashes(
        rows, keys, group_counts.filter(col("count") > (max_rows or WINDOW_ROW_LIMIT))
    )


def split_and_shuffle(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Groups:
    """Split like ``split_skewed`` and repartition the light groups by row count, using one count job for both."""
    groups, n_light = split_and_count(rows, keys, max_rows)
    return Groups(repartition_by_row_count(groups.light, keys, n_light), groups.heavy)


def split_and_count(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[Groups, int]:
    """Split like ``split_skewed`` and also return the number of rows in the light groups."""
    group_counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    heavy_bucket = when(
        col("count") > (max_rows or WINDOW_ROW_LIMIT), pmod("key_hash", lit(_BUCKETS))
    )
    bucket_counts = dict(
        group_counts.groupBy(heavy_bucket).agg(F.sum("count")).collect()
    )
    n_light = bucket_counts.pop(None, 0)
    return _split_buckets(rows, keys, list(bucket_counts)), n_light


def split_by_counts(
    rows: DataFrame, keys: Sequence[str], group_counts: DataFrame
) -> Groups:
    """Split like ``split_skewed``, using a precomputed ``count`` per group."""
    heavy_keys = group_counts.filter(col("count") > WINDOW_ROW_LIMIT)
    return split_by_key_hashes(
        rows, keys, heavy_keys.select(xxhash64(*keys).alias("key_hash"))
    )


def split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], heavy_hashes: DataFrame
) -> Groups:
    """Split out the groups listed in ``heavy_hashes`` by ``key_hash``, the ``xxhash64`` of their keys.

    A light group that shares a hash bucket with a heavy group is treated as heavy, which only affects performance.
    """
    bucket = pmod("key_hash", lit(_BUCKETS)).alias("heavy_bucket")
    return _split_buckets(
        rows,
        keys,
        [row.heavy_bucket for row in heavy_hashes.select(bucket).distinct().collect()],
    )


def _split_buckets(
    rows: DataFrame, keys: Sequence[str], heavy_buckets: list[int]
) -> Groups:
    if not heavy_buckets:
        return Groups(rows, None)
    bucket_lookup = broadcast(
        rows.sparkSession.createDataFrame(pa.table({"heavy_bucket": heavy_buckets}))
    )
    is_heavy = pmod(xxhash64(*keys), lit(_BUCKETS)) == col("heavy_bucket")
    return Groups(
        rows.join(bucket_lookup, is_heavy, "left_anti"),
        rows.join(bucket_lookup, is_heavy, "left_semi"),
    )


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``block``, a range partition id that divides each group into contiguous, roughly task-sized blocks.

    Boundaries are sampled from the data, so they adapt to any distribution. The result is materialized because
    recomputing it could produce different boundaries.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )


def running_totals_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute ``Groups.with_running_totals`` block-wise, to support groups of any size."""
    blocks = with_range_blocks(rows, keys, order_by)
    block_keys = [*keys, "block"]
    block_sums = blocks.groupBy(*block_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    preceding_window = _frame(keys, ["block"], -1)
    full_window = _frame(keys, ["block"], Window.unboundedFollowing)
    offsets = block_sums.select(
        *block_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )
    block_window = _frame(block_keys, order_by, 0)
    return blocks.join(offsets, block_keys).select(
        *rows.columns,
        *(
            (col(f"{name}_offset") + F.sum(measure).over(block_window)).alias(
                f"{name}_so_far"
            )
            for name, measure in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def previous_by_block(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Compute ``Groups.with_previous`` block-wise, to support groups of any size."""
    blocks = with_range_blocks(rows, keys, order_by)
    block_keys = [*keys, "block"]
    last_value = max_by(value, when(value.isNotNull(), struct(*order_by)))
    carry_forward = (
        blocks.groupBy(*block_keys)
        .agg(last_value.alias("last_value"))
        .select(
            *block_keys,
            _last_before(col("last_value"), keys, ["block"]).alias("carried"),
        )
    )
    previous = coalesce(_last_before(value, block_keys, order_by), col("carried"))
    return blocks.join(carry_forward, block_keys).select(
        *rows.columns, previous.alias("previous")
    )


def _last_before(value: Column, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return last(value, ignorenulls=True).over(_frame(keys, order_by, -1))


def _frame(keys: Sequence[str], order_by: Sequence[str], end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )
