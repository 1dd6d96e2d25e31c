"""Per-device movement analytics: trips across the network and end-to-end journeys along routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    first,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wayclock.functions.clock import HOUR_US, MINUTE_US, mean_hours
from wayclock.functions.dates import weekday_name
from wayclock.functions.numbers import integer_divide
from wayclock.operators.keys import DEVICE_DAY_KEY, EDGE_KEY, ROUTE_KEY
from wayclock.operators.matching import find_first_arrivals
from wayclock.operators.series import flag_holidays
from wayclock.operators.skew import Groups, as_lookup, broadcast_if_small
from wayclock.operators.topology import RoadNetwork
from wayclock.sources.storage import materialize

# Session timeout: a longer gap between a device's detections ends its trip.
MAX_TRIP_GAP_US = 30 * MINUTE_US
MAX_JOURNEY_STEP_US = HOUR_US


def add_previous_sensor(devices: Groups, max_gap_us: int = MAX_TRIP_GAP_US) -> Groups:
    """Add ``came_from``: the previous detection's sensor, or null for the first detection of a trip."""
    previous_node = when(
        col("time_us") <= col("previous.time_us") + max_gap_us, col("previous.node_id")
    )
    lagged = devices.with_previous(
        DEVICE_DAY_KEY, ["time_us", "node_id"], struct("time_us", "node_id")
    )
    return lagged.apply(
        lambda df: df.withColumn("came_from", previous_node).drop(
            "previous", "dwell_us"
        )
    )


def sessionize_trips(devices: Groups, max_gap_us: int = MAX_TRIP_GAP_US) -> DataFrame:
    """Sessionize each device-day into numbered trips with their origin, destination and ``node_path``."""
    is_trip_start = col("came_from").isNull()
    numbered = add_previous_sensor(devices, max_gap_us).with_running_totals(
        DEVICE_DAY_KEY,
        ["time_us", "node_id", "came_from"],
        {"trips": is_trip_start.cast("int")},
    )
    detection = struct("time_us", "node_id")
    # Collect only sensor changes, so the aggregated list is no longer than the output path.
    sensor_changes = collect_list(
        when(~col("came_from").eqNullSafe(col("node_id")), detection)
    )
    return numbered.apply(
        lambda df: df.groupBy(
            *DEVICE_DAY_KEY, col("trips_so_far").cast("int").alias("trip_no")
        ).agg(
            F.min("time_us").alias("start_us"),
            F.max("time_us").alias("end_us"),
            F.max(when(is_trip_start, col("node_id"))).alias("origin_node"),
            F.max(detection).node_id.alias("destination_node"),
            sort_array(sensor_changes).node_id.alias("node_path"),
            F.sum("copies").alias("n_detections"),
        )
    ).together()


def build_origin_destination_matrix(
    device_trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate trips between each pair of distinct sensors by ``day_type``: holiday, weekend or workday."""
    day_type = (
        when(col("holiday") == 1, "holiday")
        .when(weekday_name(col("service_date")).isin("Sat", "Sun"), "weekend")
        .otherwise("workday")
    )
    flows = (
        flag_holidays(
            device_trips.filter(col("origin_node") != col("destination_node")), calendar
        )
        .groupBy(day_type.alias("day_type"), "origin_node", "destination_node")
        .agg(
            count("*").alias("n_trips"),
            count_distinct("mac_id").alias("n_devices"),
            mean_hours(
                F.sum((col("end_us") - col("start_us")).cast("double")), count("*")
            ).alias("mean_h"),
        )
    )
    origin_total = F.sum("n_trips").over(Window.partitionBy("day_type", "origin_node"))
    return flows.withColumn("origin_share", col("n_trips") / origin_total)


def build_journeys(
    devices: Groups, network: RoadNetwork, max_step_us: int = MAX_JOURNEY_STEP_US
) -> DataFrame:
    """Trace each departure from a route's first sensor to its last, using the earliest later detection at each.

    All single-link legs are computed at once. Adjacent legs are then joined pairwise, which halves their
    number on each pass, so a route of *n* links takes log2 *n* passes instead of *n*.
    """
    links = network.stops.select(
        *ROUTE_KEY,
        col("node_id").alias("from_node"),
        col("next_node").alias("to_node"),
        (col("stop_no") - 1).alias("leg_no"),
        (col("n_sensors") - 2).alias("last_leg_no"),
    )
    max_leg_no = links.agg(F.max("last_leg_no")).collect()[0][0] or 0

    def chain_legs(arrivals: DataFrame, is_skewed: bool = False) -> DataFrame:
        steps = arrivals.filter(col("down_time_us") <= col("up_time_us") + max_step_us)
        legs = steps.join(
            broadcast_if_small(links, network.max_links), EDGE_KEY
        ).select(
            *DEVICE_DAY_KEY,
            *ROUTE_KEY,
            "leg_no",
            "last_leg_no",
            array("up_time_us", "down_time_us").alias("times"),
        )
        for _ in range(max_leg_no.bit_length()):
            legs = _join_adjacent_legs(legs, is_skewed)
        return legs

    times = col("times")
    step_us = transform(
        F.slice(times, 2, size(times)), lambda arrival, i: arrival - times[i]
    )
    journeys = find_first_arrivals(devices, network.edges).apply(
        chain_legs, lambda df: chain_legs(df, is_skewed=True)
    )
    return journeys.together().select(
        *ROUTE_KEY,
        "service_date",
        "mac_id",
        times[0].alias("depart_us"),
        element_at(times, -1).alias("arrive_us"),
        step_us.alias("step_us"),
    )


def _join_adjacent_legs(legs: DataFrame, is_skewed: bool) -> DataFrame:
    """Merge each even-numbered leg with the odd-numbered leg that departs at its arrival time.

    An unmatched even leg is dropped unless it is the route's last leg.

    Non-skewed device-days are matched with a window, without a shuffle. In a skewed one any number of departures
    can share an arrival, so the odd leg is looked up with a join, which Spark can distribute.
    """
    times = col("times")
    next_times = col("onward")
    is_even = col("leg_no") % 2 == 0
    boundary_us = when(is_even, element_at(times, -1)).otherwise(times[0])
    legs = legs.withColumns(
        {"meeting_us": boundary_us, "couple_no": integer_divide(col("leg_no"), 2)}
    )
    keys = [*DEVICE_DAY_KEY, "meeting_us", *ROUTE_KEY, "couple_no"]
    odd_leg_times = when(~is_even, F.slice(times, 2, size(times)))
    if is_skewed:
        legs = materialize(legs)
        paired = legs.join(
            as_lookup(
                legs.filter(~is_even).select(*keys, odd_leg_times.alias("onward"))
            ),
            keys,
            "left",
        )
    else:
        paired = legs.withColumn(
            "onward",
            first(odd_leg_times, ignorenulls=True).over(Window.partitionBy(*keys)),
        )
    return paired.filter(
        is_even & (next_times.isNotNull() | (col("leg_no") == col("last_leg_no")))
    ).select(
        *DEVICE_DAY_KEY,
        *ROUTE_KEY,
        integer_divide(col("leg_no"), 2).alias("leg_no"),
        integer_divide(col("last_leg_no"), 2).alias("last_leg_no"),
        concat(times, coalesce(next_times, array())).alias("times"),
    )
