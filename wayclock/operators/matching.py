"""Re-identification of devices at consecutive sensors.

A *pair* is a detection at an edge's upstream sensor and a strictly later one of the same device and day at
its downstream sensor. Its travel time is the time between them plus the upstream dwell, and it is valid if
that is at most an hour. All valid pairs are included, not only the nearest.

The number of pairs is quadratic in a device's detections. Pairs are enumerated for unskewed device-days, whose size
is known to be bounded. Counts and means of skewed ones use running totals instead; for percentiles, see ``condensing``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    try_add,
    try_subtract,
    when,
)

from wayclock.functions.clock import DAY_US, HOUR_US, MINUTE_US, mean_hours, to_slot
from wayclock.functions.numbers import integer_divide, to_wide_decimal
from wayclock.operators.keys import DEVICE_DAY_KEY, EDGE_KEY, EDGE_DAY_KEY
from wayclock.operators.skew import (
    Groups,
    as_lookup,
    previous_by_block,
    running_totals_by_block,
    repartition_if_large,
)
from wayclock.session import get_target_parallelism

# Skewed device-days are joined in time buckets of this length, so that no join key covers a whole day.
_TIME_BUCKET_US = 15 * MINUTE_US
LANE_ROWS = 1000

_DEPARTURE_KEY = [*DEVICE_DAY_KEY, *EDGE_KEY, "up_time_us", "up_dwell_us"]


@dataclass(frozen=True)
class TravelLimits:
    """Inclusive bounds on valid travel times. By default, negative ones (from negative dwells) are allowed."""

    longest_us: int = HOUR_US
    shortest_us: int | None = None

    def admit(self, travel_us: Column) -> Column:
        """Check whether a travel time is within the bounds."""
        if self.shortest_us is None:
            return travel_us <= self.longest_us
        return travel_us.between(self.shortest_us, self.longest_us)

    def opening_us(self) -> Column:
        """Return the exclusive start of the match window for the detection in ``time_us`` and ``dwell_us``."""
        return (
            col("time_us")
            if self.shortest_us is None
            else _clamped_arrival_time(self.shortest_us - 1)
        )

    def deadline_us(self) -> Column:
        """Return the inclusive end of the match window for the detection in ``time_us`` and ``dwell_us``."""
        return _clamped_arrival_time(self.longest_us)


def pairs(
    devices: Groups, edges: DataFrame, limits: TravelLimits = TravelLimits()
) -> DataFrame:
    """Return the pairs on every edge, with ``up_time_us``, ``down_time_us``, ``up_dwell_us`` and ``travel_us``.

    Each row represents ``n_pairs`` identical pairs. ``devices`` comes from ``detections.group_by_device_day``.
    """
    return devices.apply(
        lambda unskewed: _match_unskewed_pairs(unskewed, edges, limits),
        lambda skewed: _match_skewed_pairs(skewed, edges, limits),
    ).together()


def match_unweighted_pairs(
    devices: Groups, edges: DataFrame, limits: TravelLimits = TravelLimits()
) -> DataFrame:
    """Like ``pairs``, but return one row per pair instead of an ``n_pairs`` weight."""
    return devices.apply(
        lambda unskewed: _match_unskewed_pairs(unskewed, edges, limits).drop("n_pairs"),
        lambda skewed: _explode_weighted_pairs(
            _match_skewed_pairs(skewed, edges, limits)
        ),
    ).together()


def pair_totals(
    devices: Groups, edges: DataFrame, limits: TravelLimits = TravelLimits()
) -> DataFrame:
    """Return rows of ``n_pairs`` and their summed ``total_us``, by edge, device, day and ``up_time_us``."""
    total_us = to_wide_decimal(col("travel_us")).alias("total_us")
    return devices.apply(
        lambda unskewed: _match_unskewed_pairs(unskewed, edges, limits).select(
            *_DEPARTURE_KEY, "n_pairs", total_us
        ),
        lambda skewed: sweep_pair_totals(skewed, skewed, edges, limits),
    ).together()


def sweep_pair_totals(
    upstream: DataFrame,
    downstream: DataFrame,
    edges: DataFrame,
    limits: TravelLimits = TravelLimits(),
) -> DataFrame:
    """Compute ``pair_totals`` between two sets of detections, in time proportional to their size.

    A departure matches the arrivals after its match window starts, minus those after it ends. A single
    reverse-chronological sweep keeps a running count and sum of arrival times; each departure adds the
    running totals at the start of its window and subtracts those at the end.
    """
    window_bounds = get_departures(upstream, edges, limits).select(
        *_DEPARTURE_KEY,
        inline(
            array(
                struct(
                    col("opening_us").alias("time_us"), col("up_copies").alias("weight")
                ),
                struct(
                    col("deadline_us").alias("time_us"),
                    (-col("up_copies")).alias("weight"),
                ),
            )
        ),
        lit(0).alias("copies"),
    )
    arrival_events = downstream.join(edges, col("node_id") == col("to_node"))
    events = window_bounds.unionByName(
        arrival_events.select(*DEVICE_DAY_KEY, *EDGE_KEY, "time_us", "copies"),
        allowMissingColumns=True,
    ).withColumn("backwards", -col("time_us"))
    # Window bounds have zero copies, so they sort first on ties and count only strictly later arrivals.
    running_totals = running_totals_by_block(
        events,
        [*DEVICE_DAY_KEY, *EDGE_KEY],
        ["backwards", "copies"],
        {
            "arrivals": col("copies"),
            "arrival_us": to_wide_decimal(col("time_us")) * col("copies"),
        },
    )
    start_us = to_wide_decimal(col("up_time_us")) - col("up_dwell_us")
    travel_us = col("arrival_us_so_far") - start_us * col("arrivals_so_far")
    return (
        running_totals.filter(col("weight").isNotNull())
        .groupBy(*_DEPARTURE_KEY)
        .agg(
            F.sum(col("weight") * col("arrivals_so_far")).alias("n_pairs"),
            F.sum(col("weight") * travel_us).alias("total_us"),
        )
        .filter(col("n_pairs") > 0)
    )


def aggregate_mean_travel(
    totals: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate pair totals into ``n_pairs``, ``total_us`` and ``mean_h`` per key, plus any ``extra_aggs``."""
    return (
        totals.groupBy(*keys)
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("total_us").alias("total_us"),
            *extra_aggs,
        )
        .withColumn("mean_h", mean_hours(col("total_us"), col("n_pairs")))
    )


def slot_means(
    totals: DataFrame, *extra_aggs: Column, n_detections: int = 0
) -> DataFrame:
    """Apply ``aggregate_mean_travel`` per edge, day and slot, scaling the partition count with ``n_detections``."""
    keys = [*EDGE_DAY_KEY, "slot"]
    return aggregate_mean_travel(
        repartition_if_large(with_slot(totals), keys, n_detections), keys, *extra_aggs
    )


def with_slot(matches: DataFrame) -> DataFrame:
    """Add ``slot``. A pair belongs to the slot of its upstream detection."""
    return matches.withColumn("slot", to_slot(col("up_time_us")))


def with_total(weighted_pairs: DataFrame) -> DataFrame:
    """Convert rows of ``travel_us`` and ``n_pairs`` to pair totals by adding ``total_us``."""
    return weighted_pairs.withColumn(
        "total_us", to_wide_decimal(col("travel_us")) * col("n_pairs")
    )


def find_first_arrivals(devices: Groups, edges: DataFrame) -> Groups:
    """Return each departure on an edge with ``down_time_us``, the device's next detection time downstream.

    Travel limits are not applied yet. Detections are deduplicated by device, sensor and time, keeping the
    largest dwell.
    """

    def match_unskewed(unskewed: DataFrame) -> DataFrame:
        forward_pairs = _find_candidate_pairs(unskewed, edges).filter(
            col("down_time_us") > col("up_time_us")
        )
        return forward_pairs.groupBy(*DEVICE_DAY_KEY, *EDGE_KEY, "up_time_us").agg(
            F.max("up_dwell_us").alias("up_dwell_us"),
            F.min("down_time_us").alias("down_time_us"),
        )

    def match_skewed(skewed: DataFrame) -> DataFrame:
        deduped = skewed.groupBy(*DEVICE_DAY_KEY, "node_id", "time_us").agg(
            F.max("dwell_us").alias("up_dwell_us")
        )
        events = deduped.join(edges, col("node_id") == col("from_node")).union(
            deduped.join(edges, col("node_id") == col("to_node"))
        )
        # In reverse time order, a departure sorts before an arrival with the same timestamp, so they don't match.
        order = {
            "backwards": -col("time_us"),
            "is_arrival": col("node_id") == col("to_node"),
        }
        arrival_us = when(col("is_arrival"), col("time_us"))
        return (
            previous_by_block(
                events.withColumns(order),
                [*DEVICE_DAY_KEY, *EDGE_KEY],
                list(order),
                arrival_us,
            )
            .filter(~col("is_arrival") & col("previous").isNotNull())
            .withColumnsRenamed({"time_us": "up_time_us", "previous": "down_time_us"})
            .select(*_DEPARTURE_KEY, "down_time_us")
        )

    return devices.apply(match_unskewed, match_skewed)


def nearest_pair_totals(
    devices: Groups, edges: DataFrame, limits: TravelLimits = TravelLimits()
) -> DataFrame:
    """Return pair totals of one-to-one matches, keeping the latest of the departures that share a first arrival."""
    matches = find_first_arrivals(devices, edges).apply(
        lambda df: df.groupBy(*DEVICE_DAY_KEY, *EDGE_KEY, "down_time_us").agg(
            F.max("up_time_us").alias("up_time_us"),
            max_by("up_dwell_us", "up_time_us").alias("up_dwell_us"),
        )
    )
    return with_total(
        _filter_by_travel_limits(matches.together(), limits).withColumn(
            "n_pairs", lit(1)
        )
    )


def get_departures(
    detections: DataFrame, edges: DataFrame, limits: TravelLimits
) -> DataFrame:
    """Return the detections at each edge's upstream sensor, with the time window for matching arrivals."""
    return detections.join(edges, col("node_id") == col("from_node")).select(
        *DEVICE_DAY_KEY,
        *EDGE_KEY,
        col("time_us").alias("up_time_us"),
        col("dwell_us").alias("up_dwell_us"),
        col("copies").alias("up_copies"),
        limits.opening_us().alias("opening_us"),
        limits.deadline_us().alias("deadline_us"),
    )


def arrivals(detections: DataFrame) -> DataFrame:
    """Aggregate detections into arrivals: ``down_copies`` per device-day, ``to_node`` and ``down_time_us``."""
    downstream = detections.withColumnsRenamed(
        {"node_id": "to_node", "time_us": "down_time_us"}
    )
    return downstream.groupBy(*DEVICE_DAY_KEY, "to_node", "down_time_us").agg(
        F.sum("copies").alias("down_copies")
    )


def _match_unskewed_pairs(
    unskewed: DataFrame, edges: DataFrame, limits: TravelLimits
) -> DataFrame:
    return _filter_by_travel_limits(
        _find_candidate_pairs(unskewed, edges), limits
    ).withColumn("n_pairs", lit(1).cast("bigint"))


def _find_candidate_pairs(unskewed: DataFrame, edges: DataFrame) -> DataFrame:
    """Sort each unskewed device-day by sensor, and look up only the downstream sensor's times in it.

    Unlike a self-join, this shuffles and sorts each detection once.
    """
    by_sensor = Window.partitionBy(*DEVICE_DAY_KEY).orderBy("node_id")
    device_day_window = by_sensor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_arrays = unskewed.select(
        *DEVICE_DAY_KEY,
        col("node_id").alias("from_node"),
        col("time_us").alias("up_time_us"),
        col("dwell_us").alias("up_dwell_us"),
        collect_list("node_id").over(device_day_window).alias("nodes"),
        collect_list("time_us").over(device_day_window).alias("times"),
    )
    start_pos = array_position("nodes", col("to_node")).cast("int")
    count = size("nodes") - size(array_remove("nodes", col("to_node")))
    down_time_us = explode(when(start_pos > 0, F.slice("times", start_pos, count)))
    return with_arrays.join(edges, "from_node").select(
        *_DEPARTURE_KEY, down_time_us.alias("down_time_us")
    )


def _match_skewed_pairs(
    skewed: DataFrame, edges: DataFrame, limits: TravelLimits
) -> DataFrame:
    """Join each departure to the arrivals in the time buckets that overlap its match window.

    The join is salted: each bucket's salt count scales with its departures, and arrivals are replicated for every
    salt, so that a burst of any size is spread across tasks.
    """
    bucket_keys = [*DEVICE_DAY_KEY, "to_node", "stretch"]
    join_keys = [*bucket_keys, "lane"]
    buckets = sequence(
        _time_bucket(col("opening_us")), _time_bucket(col("deadline_us"))
    )
    departures = get_departures(skewed, edges, limits).withColumn(
        "stretch", explode(buckets)
    )
    salt_counts = as_lookup(
        departures.groupBy(*bucket_keys).agg(
            ceil(F.count("*") / LANE_ROWS).alias("n_lanes")
        )
    )
    salted_departures = (
        departures.join(salt_counts, bucket_keys)
        .withColumn("lane", pmod(F.hash(*_DEPARTURE_KEY), col("n_lanes")))
        .repartition(get_target_parallelism(skewed.sparkSession), *join_keys)
    )
    salted_arrivals = (
        arrivals(skewed)
        .withColumn("stretch", _time_bucket(col("down_time_us")))
        .join(salt_counts, bucket_keys)
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    )
    candidates = salted_departures.join(salted_arrivals.hint("merge"), join_keys)
    n_pairs = col("up_copies") * col("down_copies")
    return _filter_by_travel_limits(
        candidates.select(*_DEPARTURE_KEY, "down_time_us", n_pairs.alias("n_pairs")),
        limits,
    )


def _explode_weighted_pairs(weighted_pairs: DataFrame) -> DataFrame:
    """Repeat each row ``n_pairs`` times. Large counts are first split into chunks and spread across tasks."""
    chunk_size = 1 << 16
    chunks = weighted_pairs.withColumn(
        "start", explode(sequence(lit(1), "n_pairs", lit(chunk_size)))
    )
    indices = sequence("start", least(col("start") + (chunk_size - 1), col("n_pairs")))
    repartitioned = chunks.repartition(
        get_target_parallelism(chunks.sparkSession), *_DEPARTURE_KEY, "start"
    )
    return repartitioned.withColumn("number", explode(indices)).drop(
        "n_pairs", "start", "number"
    )


def _clamped_arrival_time(travel_us: int) -> Column:
    """Return the arrival time for ``travel_us``, clamped between the departure and the end of the following day."""
    arrival_us = to_wide_decimal(col("time_us")) + travel_us - col("dwell_us")
    return least(greatest(arrival_us, col("time_us")), lit(2 * DAY_US)).cast("bigint")


def _filter_by_travel_limits(candidates: DataFrame, limits: TravelLimits) -> DataFrame:
    travel_us = try_add(try_subtract("down_time_us", "up_time_us"), "up_dwell_us")
    forward_pairs = candidates.filter(col("down_time_us") > col("up_time_us"))
    return forward_pairs.withColumn("travel_us", travel_us).filter(
        limits.admit(col("travel_us"))
    )


def _time_bucket(time_us: Column) -> Column:
    return integer_divide(greatest(time_us, lit(-DAY_US)), _TIME_BUCKET_US)
