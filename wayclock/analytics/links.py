"""Link-level travel time, speed and reliability metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
    zip_with,
)

from wayclock.functions.arrays import array_argmax
from wayclock.functions.clock import (
    DAY_US,
    FIRST_DAYTIME_SLOT,
    LAST_DAYTIME_SLOT,
    SLOTS_PER_DAY,
    mean_hours,
)
from wayclock.functions.geo import great_circle_km
from wayclock.functions.numbers import to_wide_decimal
from wayclock.operators import matching
from wayclock.operators.condensing import OrderStatisticSearch, percentile_cut_points
from wayclock.operators.detections import filter_identified
from wayclock.operators.keys import (
    DEVICE_DAY_KEY,
    EDGE_KEY,
    EDGE_DAY_KEY,
    LINK_KEY,
    LINK_DAY_KEY,
    ROUTE_KEY,
)
from wayclock.operators.percentiles import (
    MEDIAN,
    REPORTED_PERCENTS,
    percentiles,
    materialize_travel_times,
    with_percentile,
)
from wayclock.operators.skew import as_lookup, broadcast_if_small, split_skewed
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.sources.storage import materialize

FREE_FLOW_PERCENTILE = 10
OUTLIER_DEVIATIONS = 4.5
N_BOTTLENECKS = 10
MAX_LAG_SLOTS = 6
MIN_CORRELATION_POINTS = 3

_FREE_FLOW = (EDGE_KEY, [FREE_FLOW_PERCENTILE])


def get_link_traversals(traffic: Traffic) -> DataFrame:
    """Return one row per matched pair and link."""
    pairs_df = matching.match_unweighted_pairs(
        traffic.devices, traffic.network.edges, traffic.limits
    )
    return traffic.network.on_links(matching.with_slot(pairs_df)).select(
        *LINK_KEY,
        *EDGE_KEY,
        "service_date",
        "mac_id",
        "slot",
        "up_time_us",
        "down_time_us",
        "up_dwell_us",
        "travel_us",
    )


def measured_means(traffic: Traffic) -> DataFrame:
    """Compute pair count, distinct device count and mean travel time per link, day and slot with matched pairs."""
    n_devices = count_distinct("mac_id").alias("n_devices")
    means_df = matching.slot_means(
        traffic.pair_totals(), n_devices, n_detections=traffic.census.n_detections
    )
    return traffic.network.on_links(means_df).select(
        *LINK_DAY_KEY, "slot", *EDGE_KEY, "n_pairs", "n_devices", "mean_h"
    )


def nearest_match_means(traffic: Traffic) -> DataFrame:
    """Compute mean travel time per link, day and slot, using only one-to-one matches."""
    matches_df = matching.nearest_pair_totals(
        traffic.devices, traffic.network.edges, traffic.limits
    )
    means_df = matching.slot_means(matches_df, n_detections=traffic.census.n_detections)
    return traffic.network.on_links(means_df).select(
        *LINK_DAY_KEY, "slot", col("n_pairs").alias("n_matches"), "mean_h"
    )


def compute_overnight_means(traffic: Traffic) -> DataFrame:
    """Compute mean travel time per link and day for pairs that span midnight, which same-day matching misses.

    Only detections near midnight can match, so all others are filtered out before the first shuffle.
    The cutoffs are computed per night because negative times and dwells widen the range.
    """
    network = traffic.network
    detections_df = network.at_listed_sensors(filter_identified(traffic.valid))
    time_us = col("time_us")
    service_date = col("service_date")
    deadline_us = traffic.limits.deadline_us()
    daily_bounds_df = as_lookup(
        detections_df.groupBy(service_date).agg(
            F.max(deadline_us).alias("last"), F.min(time_us).alias("first")
        )
    )
    next_day_df = daily_bounds_df.select(
        date_sub(service_date, 1).alias("service_date"),
        col("first").alias("next_first_us"),
    )
    previous_day_df = daily_bounds_df.select(
        date_add(service_date, 1).alias("service_date"),
        col("last").alias("last_deadline_us"),
    )
    can_match_next_day = deadline_us >= col("next_first_us") + DAY_US
    can_match_previous_day = time_us + DAY_US <= col("last_deadline_us")
    near_midnight_df = materialize(
        detections_df.join(next_day_df, "service_date", "left")
        .join(previous_day_df, "service_date", "left")
        .withColumns({"departs": can_match_next_day, "arrives": can_match_previous_day})
        .filter(col("departs") | col("arrives"))
        .groupBy(
            *DEVICE_DAY_KEY, "node_id", "time_us", "dwell_us", "departs", "arrives"
        )
        .agg(F.count("*").alias("copies"))
    )
    departures_df = near_midnight_df.filter("departs")
    arrivals_df = near_midnight_df.filter("arrives")
    shifted_arrivals_df = arrivals_df.withColumns(
        {"service_date": date_sub(service_date, 1), "time_us": time_us + DAY_US}
    )
    totals_df = matching.sweep_pair_totals(
        departures_df, shifted_arrivals_df, network.edges, traffic.limits
    )
    means_df = matching.aggregate_mean_travel(
        totals_df, EDGE_DAY_KEY, count_distinct("mac_id").alias("n_devices")
    )
    return network.on_links(means_df).select(
        *LINK_DAY_KEY, "n_pairs", "n_devices", "mean_h"
    )


def compute_match_rates(traffic: Traffic) -> DataFrame:
    """Compute device counts at each end and the share of upstream devices matched downstream, per link and day."""
    network = traffic.network
    devices_df = traffic.devices.apply(
        lambda df: df.select(*DEVICE_DAY_KEY, "node_id").distinct()
    ).together()
    endpoint_counts_df = (
        devices_df.groupBy("node_id", "service_date")
        .count()
        .join(network.edge_ends, "node_id")
    )
    device_counts_df = endpoint_counts_df.groupBy(*EDGE_DAY_KEY).agg(
        F.sum(when(col("is_departure"), col("count")).otherwise(0)).alias("n_upstream"),
        F.sum(when(~col("is_departure"), col("count")).otherwise(0)).alias(
            "n_downstream"
        ),
    )
    match_counts_df = (
        traffic.pair_totals()
        .groupBy(*EDGE_DAY_KEY)
        .agg(
            count_distinct("mac_id").alias("n_matched"),
            F.sum("n_pairs").alias("n_pairs"),
        )
    )
    link_counts_df = network.on_links(
        device_counts_df.join(match_counts_df, EDGE_DAY_KEY, "left").fillna(
            0, ["n_matched", "n_pairs"]
        )
    )
    return link_counts_df.select(
        *LINK_DAY_KEY,
        *("n_upstream", "n_downstream", "n_matched", "n_pairs"),
        try_divide("n_matched", "n_upstream").alias("match_rate"),
    )


def compute_slot_coverage(link_days_df: DataFrame) -> DataFrame:
    """Count measured slots per link-day and find the longest gap. Ties resolve to the earliest gap."""
    slots, gaps = col("slots"), col("gaps")
    gap_starts = concat(array(lit(0)), transform(slots, lambda slot: slot + 1))
    gap_ends = concat(slots, array(lit(SLOTS_PER_DAY)))
    daytime_slots = F.filter(
        slots, lambda slot: slot.between(FIRST_DAYTIME_SLOT, LAST_DAYTIME_SLOT)
    )
    n_pairs = aggregate(
        "measured.n_pairs", lit(0).cast("bigint"), lambda total, count: total + count
    )
    return (
        link_days_df.withColumn("slots", coalesce("measured.slot", array()))
        .withColumn(
            "gaps", zip_with(gap_starts, gap_ends, lambda start, end: end - start)
        )
        .select(
            *LINK_DAY_KEY,
            size(slots).alias("n_measured"),
            size(daytime_slots).alias("n_measured_daytime"),
            coalesce(n_pairs, lit(0)).alias("n_pairs"),
            array_max(gaps).alias("longest_gap"),
            when(array_max(gaps) > 0, gap_starts[array_argmax(gaps)]).alias(
                "gap_start"
            ),
        )
    )


def compute_daily_speeds(traffic: Traffic) -> DataFrame:
    """Compute speed per link and day as great-circle distance divided by the mean of positive travel times."""
    network = traffic.network
    totals_df = matching.pair_totals(
        traffic.devices, network.edges, replace(traffic.limits, shortest_us=1)
    )
    means_df = network.on_links(matching.aggregate_mean_travel(totals_df, EDGE_DAY_KEY))
    for endpoint in ("from", "to"):
        means_df = means_df.join(
            network.places.toDF(f"{endpoint}_node", f"{endpoint}_place"),
            f"{endpoint}_node",
            "left",
        )
    length_km = great_circle_km(col("from_place"), col("to_place"))
    return means_df.select(
        *LINK_DAY_KEY,
        "n_pairs",
        length_km.alias("length_km"),
        "mean_h",
        (length_km / col("mean_h")).alias("speed_kmh"),
    )


def reliability(traffic: Traffic) -> DataFrame:
    """Compute exact percentiles and the planning time index (p95 / free-flow time) per link and hour of day."""
    keys = [*EDGE_KEY, "hour_of_day"]
    travel_times_df = materialize_travel_times(
        traffic.travel_times(
            percentile_cut_points((keys, REPORTED_PERCENTS), _FREE_FLOW)
        ),
        keys,
    )
    percentile_columns = {f"p{percent}_us": percent for percent in REPORTED_PERCENTS}
    hourly_df = matching.aggregate_mean_travel(travel_times_df, keys).join(
        percentiles(travel_times_df, keys, percentile_columns), keys
    )
    planning_index = when(col("free_flow_us") > 0, col("p95_us") / col("free_flow_us"))
    return traffic.network.on_links(
        hourly_df.join(_compute_free_flow_times(travel_times_df), EDGE_KEY)
    ).select(
        *LINK_KEY,
        *(
            "hour_of_day",
            "n_pairs",
            "mean_h",
            "p50_us",
            "p85_us",
            "p95_us",
            "free_flow_us",
        ),
        planning_index.alias("planning_index"),
    )


def compute_robust_hourly_means(traffic: Traffic) -> DataFrame:
    """Compute mean travel time per link, day and hour, with and without median absolute deviation (MAD) outliers."""
    keys = [*EDGE_DAY_KEY, "hour_of_day"]

    def compute_mad_cut_points(search: OrderStatisticSearch) -> list[DataFrame]:
        medians_df = search.percentiles(keys, [MEDIAN]).select(
            *keys, col("value_us").alias("centre_us")
        )
        mad_us = col("value_us")
        threshold_us = floor(OUTLIER_DEVIATIONS * col("value_us"))
        offsets = explode(array(-threshold_us, -mad_us, lit(0), mad_us, threshold_us))
        offsets_df = search.percentiles(keys, [MEDIAN], medians_df).withColumn(
            "offset_us", offsets
        )
        return [
            offsets_df.select(
                *keys, (col("centre_us") + col("offset_us")).alias("value_us")
            )
        ]

    groups = split_skewed(
        materialize_travel_times(traffic.travel_times(compute_mad_cut_points), keys),
        keys,
    )
    deviation_groups = with_percentile(
        groups, keys, "travel_us", MEDIAN, "median_us"
    ).apply(
        lambda df: df.withColumn(
            "deviation_us", F.abs(col("travel_us") - col("median_us"))
        )
    )
    with_mad_df = with_percentile(
        deviation_groups, keys, "deviation_us", MEDIAN, "mad_us"
    ).together()
    is_inlier = (col("mad_us") == 0) | (
        col("deviation_us") <= OUTLIER_DEVIATIONS * col("mad_us")
    )
    n_inliers = F.sum(when(is_inlier, col("n_pairs")))
    means_df = matching.aggregate_mean_travel(
        with_mad_df,
        [*keys, "median_us", "mad_us"],
        (F.sum("n_pairs") - n_inliers).alias("n_outliers"),
        mean_hours(F.sum(when(is_inlier, col("total_us"))), n_inliers).alias(
            "robust_mean_h"
        ),
    )
    return traffic.network.on_links(means_df).select(
        *LINK_DAY_KEY,
        "hour_of_day",
        "n_pairs",
        "n_outliers",
        "median_us",
        "mad_us",
        "mean_h",
        "robust_mean_h",
    )


def find_bottlenecks(traffic: Traffic, top: int = N_BOTTLENECKS) -> DataFrame:
    """Return the ``top`` edges per month, ranked by total delay relative to free-flow travel time."""
    travel_times_df = materialize_travel_times(
        traffic.travel_times(percentile_cut_points(_FREE_FLOW)),
        [*EDGE_KEY, "month_start"],
    )
    delay_us = greatest(
        col("total_us") - to_wide_decimal(col("free_flow_us")) * col("n_pairs"), lit(0)
    )
    delays_df = (
        travel_times_df.join(_compute_free_flow_times(travel_times_df), EDGE_KEY)
        .groupBy("month_start", *EDGE_KEY, "free_flow_us")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum(delay_us).cast("bigint").alias("delay_us"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("delay_us"), *EDGE_KEY)
    )
    return delays_df.select(
        "month_start",
        rank.alias("delay_rank"),
        *EDGE_KEY,
        "free_flow_us",
        "n_pairs",
        "delay_us",
    ).filter(col("delay_rank") <= top)


def compute_lag_correlations(
    slot_means_df: DataFrame, network: RoadNetwork, max_lag: int = MAX_LAG_SLOTS
) -> DataFrame:
    """Correlate each link's measured travel times with those of the next link, 0 to ``max_lag`` slots earlier."""
    edge_pair_key = [*EDGE_KEY, "next_node"]
    lags = explode(sequence(lit(0), lit(max_lag)))
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("link_no")
    link_pairs_df = network.links.withColumn(
        "next_node", lead("to_node").over(route_window)
    ).dropna(subset="next_node")
    means_df = materialize(slot_means_df.select(*EDGE_DAY_KEY, "slot", "mean_h"))
    downstream_df = means_df.toDF(
        "to_node", "next_node", "service_date", "slot_ahead", "ahead_h"
    )
    points_df = (
        means_df.join(
            broadcast_if_small(
                link_pairs_df.select(*edge_pair_key).distinct(), network.max_links
            ),
            EDGE_KEY,
        )
        .withColumn("lag_slots", lags)
        .withColumn("slot_ahead", col("slot") - col("lag_slots"))
        .join(downstream_df, ["to_node", "next_node", "service_date", "slot_ahead"])
    )
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_POINTS)
        & (F.min("mean_h") < F.max("mean_h"))
        & (F.min("ahead_h") < F.max("ahead_h"))
    )
    pearson = try_divide(
        covar_pop("mean_h", "ahead_h"), stddev_pop("mean_h") * stddev_pop("ahead_h")
    )
    correlations_df = points_df.groupBy(*edge_pair_key, "lag_slots").agg(
        F.count("*").alias("n_points"), when(is_defined, pearson).alias("correlation")
    )
    return (
        link_pairs_df.withColumn("lag_slots", lags)
        .join(correlations_df, [*edge_pair_key, "lag_slots"], "left")
        .select(
            *LINK_KEY,
            "lag_slots",
            coalesce("n_points", lit(0)).alias("n_points"),
            "correlation",
        )
    )


def _compute_free_flow_times(travel_times_df: DataFrame) -> DataFrame:
    return as_lookup(
        percentiles(travel_times_df, EDGE_KEY, {"free_flow_us": FREE_FLOW_PERCENTILE})
    )
