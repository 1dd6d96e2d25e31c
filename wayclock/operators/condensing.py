"""Exact order statistics over sets of pairs that are too large to enumerate.

A percentile needs individual travel times only near its own value. A *crowded* (extremely skewed) device-day can
have billions of pairs, so its departures and arrivals are packed into small blocks, where binary search counts the
pairs up to any travel time. A few passes narrow each requested statistic to its exact value. The pairs between two
such cut points are then aggregated into one row with their count and sum, which leaves the statistic unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wayclock.functions.arrays import collect_sorted
from wayclock.functions.clock import DAY_US, HOUR_US, hour_of_day
from wayclock.functions.dates import month_start
from wayclock.functions.numbers import integer_divide
from wayclock.operators import matching
from wayclock.operators.keys import DEVICE_DAY_KEY, EDGE_KEY, EDGE_DAY_KEY
from wayclock.operators.skew import Groups, as_lookup, with_range_blocks, split_skewed
from wayclock.session import get_target_parallelism
from wayclock.sources.storage import materialize

# Pairs are never enumerated for a device-day with more distinct detections than this.
CROWDED_DEVICE_DAY_ROWS = 10_000

# Columns that statistics can be grouped by.
LABEL_COLUMNS = [*EDGE_DAY_KEY, "month_start", "hour_of_day", "slot"]

_BLOCK_COLUMNS = ["start_us", "opening_us", "up_copies", "down_time_us", "down_copies"]
_BLOCK_ROWS = 4096
_CANDIDATES_PER_PASS = 48


@dataclass(frozen=True)
class OrderStatisticSearch:
    """Finds order statistics for the groups in crowded ``blocks``, including the enumerated pairs in ``listed``."""

    blocks: DataFrame
    listed: DataFrame
    longest_us: int

    def percentiles(
        self, keys: list[str], percents: Sequence[int], centres: DataFrame | None = None
    ) -> DataFrame:
        """Return ``value_us`` per group and percent, of travel time or its absolute deviation from ``centre_us``."""
        blocks = self._blocks_of_all_pairs(keys)
        lower_us = array_min(
            zip_with("opening_us", "start_us", lambda opening, start: opening - start)
        )
        ranges = blocks.groupBy(*keys).agg(
            F.min(lower_us).alias("above"), lit(self.longest_us).alias("value_us")
        )
        if centres is not None:
            max_deviation = col("value_us") - col("above")
            ranges = ranges.join(centres, keys).withColumns(
                {"above": lit(-1), "value_us": max_deviation}
            )
        ranges = ranges.withColumns(
            {"percent": explode(lit(list(percents))), "n_pairs": lit(0).cast("bigint")}
        )
        ranges = as_lookup(ranges)
        width = ranges.agg(F.max(col("value_us") - col("above"))).collect()[0][0] or 0
        while width > 1:
            ranges = as_lookup(self._narrowed(ranges, blocks, keys))
            width = (width - 1) // _CANDIDATES_PER_PASS + 1
        return ranges

    def _narrowed(
        self, ranges: DataFrame, blocks: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Split each range ``(above, value_us]`` into equal parts and keep the one containing the target rank."""
        step = (
            integer_divide(col("value_us") - col("above") - 1, _CANDIDATES_PER_PASS) + 1
        )

        def get_candidate(index: Column) -> Column:
            return least(col("above") + step * index, col("value_us"))

        limits = transform(sequence(lit(1), lit(_CANDIDATES_PER_PASS)), get_candidate)
        if "centre_us" in ranges.columns:
            # The count within a deviation is the count up to its upper bound minus the count below its lower bound.
            centre = col("centre_us")
            upper = transform(
                limits,
                lambda deviation: least(centre + deviation, lit(self.longest_us)),
            )
            limits = concat(
                upper, transform(limits, lambda deviation: centre - deviation - 1)
            )
        counts = pandas_udf(_counts_up_to, "array<bigint>")(
            struct(*_BLOCK_COLUMNS, limits.alias("limits"))
        )
        signed_count = when(col("pos") < _CANDIDATES_PER_PASS, col("count")).otherwise(
            -col("count")
        )
        # The last candidate of the first pass covers all of a group's pairs.
        n_pairs = greatest(
            "n_pairs", F.max("n_within").over(Window.partitionBy(*keys, "percent"))
        )
        return (
            blocks.join(ranges, keys)
            .select(*ranges.columns, posexplode(counts).alias("pos", "count"))
            .groupBy(*ranges.columns, (col("pos") % _CANDIDATES_PER_PASS).alias("part"))
            .agg(F.sum(signed_count).alias("n_within"))
            .withColumn("n_pairs", n_pairs)
            .where(
                (col("n_within") > 0)
                & (col("n_within") * 100 >= col("n_pairs") * col("percent"))
            )
            .groupBy(*ranges.columns)
            .agg(F.min("part").alias("part"))
            .withColumns(
                {
                    "above": get_candidate(col("part")),
                    "value_us": get_candidate(col("part") + 1),
                }
            )
            .drop("part")
        )

    def _blocks_of_all_pairs(self, keys: list[str]) -> DataFrame:
        """Union the blocks with the enumerated pairs, packed as a departure at time 0 with travel times as arrivals."""
        listed_pairs = self.listed.join(
            as_lookup(self.blocks.select(*keys).distinct()), keys, "left_semi"
        )
        counts = listed_pairs.groupBy(
            *keys, col("travel_us").alias("down_time_us")
        ).agg(F.sum("n_pairs").alias("down_copies"))
        departure = {
            "start_us": lit(0),
            "opening_us": get("down_time_us", 0) - 1,
            "up_copies": lit(1),
        }
        packed = _pack_sorted_arrays(
            counts, keys, ["down_time_us", "down_copies"]
        ).withColumns(
            {name: array(value.cast("bigint")) for name, value in departure.items()}
        )
        return self.blocks.select(*keys, *_BLOCK_COLUMNS).unionByName(
            materialize(packed)
        )


# Takes a search and returns the values of a report's statistics, as DataFrames of group keys and ``value_us``.
CutPointFinder = Callable[[OrderStatisticSearch], Sequence[DataFrame]]


def percentile_cut_points(*specs: tuple[list[str], Sequence[int]]) -> CutPointFinder:
    """Build a cut point finder for percentiles. Each spec is a tuple of group keys and percents."""
    return lambda search: [
        search.percentiles(keys, percents) for keys, percents in specs
    ]


def condense_pairs(
    devices: Groups,
    edges: DataFrame,
    limits: matching.TravelLimits,
    find_cut_points: CutPointFinder,
) -> DataFrame:
    """Summarize all pairs as rows of ``LABEL_COLUMNS``, ``travel_us``, ``n_pairs`` and ``total_us``.

    Counts and sums are exact. ``travel_us`` is exact at the cut points, and otherwise on the correct side of each.
    """
    crowded = None
    if devices.heavy is not None:
        skewed = split_skewed(devices.heavy, DEVICE_DAY_KEY, CROWDED_DEVICE_DAY_ROWS)
        devices = Groups(devices.light, skewed.light)
        crowded = skewed.heavy
    columns = [*LABEL_COLUMNS, "travel_us", "n_pairs", "total_us"]
    listed = _with_labels(
        matching.with_total(matching.pairs(devices, edges, limits))
    ).select(*columns)
    if crowded is None:
        return listed

    search = OrderStatisticSearch(
        _build_blocks(crowded, edges, limits), materialize(listed), limits.longest_us
    )
    blocks = search.blocks.withColumn(
        "limits", array(lit(limits.longest_us).cast("bigint"))
    )
    for cut_points in find_cut_points(search):
        keys = [name for name in cut_points.columns if name in LABEL_COLUMNS]
        cuts = cut_points.withColumn(
            "cut", explode(array(col("value_us") - 1, "value_us"))
        )
        cuts = (
            cuts.where(col("cut") < limits.longest_us)
            .groupBy(*keys)
            .agg(collect_set("cut").alias("cuts"))
        )
        merged_limits = sort_array(array_union("limits", coalesce("cuts", array())))
        blocks = (
            blocks.join(as_lookup(cuts), keys, "left")
            .withColumn("limits", merged_limits)
            .drop("cuts")
        )
    totals_udf = pandas_udf(
        _totals_between,
        "array<struct<travel_us bigint, n_pairs bigint, total_us decimal(38, 0)>>",
    )
    condensed = blocks.select(
        *LABEL_COLUMNS, inline(totals_udf(struct(*_BLOCK_COLUMNS, "limits")))
    )
    return search.listed.unionByName(condensed)


def _build_blocks(
    crowded: DataFrame, edges: DataFrame, limits: matching.TravelLimits
) -> DataFrame:
    """Join each slot's departures to each reachable hour's arrivals, packed as the arrays in ``_BLOCK_COLUMNS``."""

    def to_hour_bucket(time_us: Column) -> Column:
        return integer_divide(greatest(time_us, lit(-DAY_US)), HOUR_US)

    departures = _with_labels(
        matching.get_departures(crowded, edges, limits)
    ).withColumn("start_us", col("up_time_us") - col("up_dwell_us"))
    hours = sequence(
        to_hour_bucket(array_min("opening_us")),
        to_hour_bucket(array_max("deadline_us")),
    )
    up_blocks = _pack_sorted_arrays(
        departures,
        ["mac_id", *LABEL_COLUMNS],
        ["start_us", "opening_us", "deadline_us", "up_copies"],
    )
    join_keys = [*DEVICE_DAY_KEY, "to_node", "hour"]
    arrivals = matching.arrivals(crowded).withColumn(
        "hour", to_hour_bucket(col("down_time_us"))
    )
    down_blocks = _pack_sorted_arrays(
        arrivals, join_keys, ["down_time_us", "down_copies"]
    )
    blocks = (
        up_blocks.withColumn("hour", explode(hours))
        .join(down_blocks.hint("merge"), join_keys)
        .select(*LABEL_COLUMNS, *_BLOCK_COLUMNS)
    )
    return materialize(
        blocks.repartition(
            get_target_parallelism(crowded.sparkSession), *EDGE_KEY, F.hash("start_us")
        )
    )


def _with_labels(rows: DataFrame) -> DataFrame:
    labels = {
        "month_start": month_start(col("service_date")),
        "hour_of_day": hour_of_day(col("up_time_us")),
    }
    return matching.with_slot(rows).withColumns(labels)


def _pack_sorted_arrays(
    rows: DataFrame, keys: list[str], fields: list[str]
) -> DataFrame:
    """Pack each group's fields into short sorted arrays. Large groups are range-partitioned and packed in parallel."""
    blocks = with_range_blocks(rows.select(*keys, *fields), keys, fields)
    block_keys = [*keys, "block"]
    chunk = integer_divide(
        row_number().over(Window.partitionBy(*block_keys).orderBy(*fields)) - 1,
        _BLOCK_ROWS,
    )
    chunks = (
        blocks.withColumn("chunk", chunk)
        .groupBy(*block_keys, "chunk")
        .agg(collect_sorted(*fields).alias("rows"))
    )
    return chunks.select(*keys, *(col("rows")[field].alias(field) for field in fields))


def _find_match_ranges(block: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each departure's matching arrivals, and their end index for each limit."""
    starts = np.searchsorted(block.down_time_us, block.opening_us, "right")
    return starts, np.searchsorted(
        block.down_time_us, block.limits[:, None] + block.start_us, "right"
    ).clip(starts)


def _sum_over_matches(
    block: tuple, arrival_values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumulative_sum(arrival_values, include_initial=True)
    return (prefix_sums[ends] - prefix_sums[starts]) @ block.up_copies.astype(
        prefix_sums.dtype
    )


def _counts_up_to(blocks: pd.DataFrame) -> pd.Series:
    return pd.Series(
        [
            _sum_over_matches(block, block.down_copies, *_find_match_ranges(block))
            for block in blocks.itertuples()
        ]
    )


def _totals_between(blocks: pd.DataFrame) -> pd.Series:
    def compute_totals(block: tuple) -> list[dict]:
        # Microsecond sums can overflow 64 bits, so use Python integers.
        copies = block.down_copies.astype(object)
        ranges = _find_match_ranges(block)
        start_weighted = block._replace(
            up_copies=block.up_copies * block.start_us.astype(object)
        )
        sums = _sum_over_matches(
            block, copies * block.down_time_us, *ranges
        ) - _sum_over_matches(start_weighted, copies, *ranges)
        rows = zip(
            block.limits,
            np.diff(_sum_over_matches(block, copies, *ranges), prepend=0),
            np.diff(sums, prepend=0),
        )
        return [
            {"travel_us": limit, "n_pairs": n, "total_us": Decimal(total)}
            for limit, n, total in rows
            if n
        ]

    return pd.Series([compute_totals(block) for block in blocks.itertuples()])
