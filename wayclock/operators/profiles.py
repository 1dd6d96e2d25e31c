"""Daily travel-time profiles of links and routes.

From this stage on, data size is independent of traffic volume: a link-day has at most 289 slots. Each link-day is
kept as one row with an array column (a *curve*) and is exploded to one row per slot only in the final step.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    get,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    transform,
    try_element_at,
    zip_with,
)

from wayclock.functions.arrays import array_mean, collect_sorted
from wayclock.functions.clock import LAST_SLOT, SLOTS_PER_DAY, slot_grid
from wayclock.functions.dates import weekday_number
from wayclock.operators.keys import EDGE_DAY_KEY, LINK_DAY_KEY, ROUTE_KEY, ROUTE_DAY_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.session import get_target_parallelism

PROFILE_SCHEMA = (
    "corridor string, direction string, service_date date, slot int, total_h double, n_links_missing int, "
    "day_of_week int"
)


def link_days(
    slot_means: DataFrame, route_days: DataFrame, network: RoadNetwork
) -> DataFrame:
    """Return one row per link of each route-day, with the slots that have matched pairs.

    ``measured`` is a sorted array of ``slot``, ``n_pairs`` and ``mean_h`` structs, and ``fill_h`` is the mean of
    the slot means. Both are null for a *missing* link, meaning one with no pairs.
    """
    measured = slot_means.groupBy(*EDGE_DAY_KEY).agg(
        collect_sorted("slot", "n_pairs", "mean_h").alias("measured")
    )
    return (
        route_days.join(network.links, ROUTE_KEY)
        .join(measured.hint("merge"), EDGE_DAY_KEY, "left")
        .select(
            *LINK_DAY_KEY,
            "link_name",
            "measured",
            array_mean(col("measured.mean_h")).alias("fill_h"),
        )
    )


def link_profiles(link_days_df: DataFrame) -> DataFrame:
    """Explode each link-day into one row per slot, with ``travel_h``, ``n_pairs`` and ``is_imputed``."""
    with_slot_map = link_days_df.withColumn(
        "by_slot", map_from_arrays("measured.slot", "measured")
    )
    measurement = try_element_at("by_slot", col("slot"))
    return with_slot_map.withColumn("slot", explode(slot_grid())).select(
        *LINK_DAY_KEY,
        "slot",
        "link_name",
        coalesce(measurement.mean_h, "fill_h").alias("travel_h"),
        coalesce(measurement.n_pairs, lit(0)).alias("n_pairs"),
        (measurement.isNull() & col("fill_h").isNotNull()).alias("is_imputed"),
    )


def mean_filled_curve() -> Column:
    """Build a link-day's curve, imputing empty slots with the mean of its slot means."""
    return _build_curve(
        lambda prev_value, next_value, gap_size: array_repeat("fill_h", gap_size)
    )


def interpolated_curve() -> Column:
    """Build a link-day's curve by linear interpolation, filling leading and trailing gaps with the nearest value."""

    def interpolate_gap(
        prev_value: Column, next_value: Column, gap_size: Column
    ) -> Column:
        start = coalesce(prev_value, next_value)
        end = coalesce(next_value, prev_value)
        return transform(
            array_repeat(start, gap_size),
            lambda value, index: value + (end - value) * (index + 1) / (gap_size + 1),
        )

    return _build_curve(interpolate_gap)


def route_curves(link_days_df: DataFrame, curve: Column | None = None) -> DataFrame:
    """Return one row per route-day, with ``links`` in travel order, ``total_curve`` and ``n_links_missing``.

    The total is the element-wise sum of the link curves. Missing links are skipped, so it underestimates
    the travel time unless ``n_links_missing`` is 0.
    """
    curve = mean_filled_curve() if curve is None else curve
    links = collect_sorted(
        "link_no",
        "link_name",
        curve.alias("curve"),
        col("measured.slot").alias("slots"),
    )
    non_null_curves = array_compact("links.curve")
    total_curve = aggregate(
        non_null_curves,
        array_repeat(lit(0.0), SLOTS_PER_DAY),
        lambda acc, link_curve: zip_with(
            acc, link_curve, lambda total_h, link_h: total_h + link_h
        ),
    )
    return (
        link_days_df.repartition(
            get_target_parallelism(link_days_df.sparkSession), *ROUTE_DAY_KEY
        )
        .groupBy(*ROUTE_DAY_KEY)
        .agg(links.alias("links"))
        .withColumns(
            {
                "total_curve": total_curve,
                "n_links_missing": size("links") - size(non_null_curves),
            }
        )
    )


def filter_complete(route_days: DataFrame) -> DataFrame:
    """Keep the curves or profile rows that have no missing links."""
    return route_days.filter(col("n_links_missing") == 0)


def route_profiles(curves: DataFrame) -> DataFrame:
    """Explode each route-day into one row per slot, matching ``PROFILE_SCHEMA``."""
    # Curves are never empty. With a non-outer explode, Spark would evaluate each one twice more to check that.
    return curves.select(
        *ROUTE_DAY_KEY,
        posexplode_outer("total_curve").alias("slot", "total_h"),
        "n_links_missing",
        weekday_number(col("service_date")).alias("day_of_week"),
    )


def wide_profile(
    curves: DataFrame, network: RoadNetwork, corridor: str, direction: str
) -> DataFrame:
    """Pivot one route to a row per day and ``slot``, with a travel-time column (hours) per link in travel order.

    The last columns are ``total_h``, ``service_date`` and ``day_of_week``. A missing link is null for the whole day.
    """
    route_filter = (col("corridor") == corridor) & (col("direction") == direction)
    link_names = [
        link.link_name
        for link in network.links.filter(route_filter).orderBy("link_no").collect()
    ]
    link_cols = (
        col("links")[index].curve[col("slot")].alias(name)
        for index, name in enumerate(link_names)
    )
    slots = curves.filter(route_filter).select(
        "service_date", "links", posexplode("total_curve").alias("slot", "total_h")
    )
    service_date = col("service_date")
    return slots.select(
        "slot",
        *link_cols,
        "total_h",
        service_date,
        weekday_number(service_date).alias("day_of_week"),
    )


def _build_curve(fill_gap: Callable[[Column, Column, Column], Column]) -> Column:
    """Build a curve from the measured values, filling gaps with ``fill_gap(prev_value, next_value, gap_size)``."""
    measured = col("measured")

    def build_segment(point: Column, index: Column) -> Column:
        prev_point = get(measured, index - 1)
        gap_size = point.slot - coalesce(prev_point.slot, lit(-1)) - 1
        return concat(
            fill_gap(prev_point.mean_h, point.mean_h, gap_size), array(point.mean_h)
        )

    last_point = element_at(measured, -1)
    trailing_fill = fill_gap(last_point.mean_h, lit(None), LAST_SLOT - last_point.slot)
    return concat(flatten(transform(measured, build_segment)), trailing_fill)
