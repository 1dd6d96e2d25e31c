"""Route-level reports derived from daily travel time curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_remove,
    avg,
    col,
    count,
    flatten,
    get,
    inline,
    lit,
    median,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wayclock.functions.arrays import array_mean, with_pushdown_barrier
from wayclock.functions.clock import (
    HOUR_US,
    LAST_SLOT,
    SLOT_US,
    to_slot,
    to_hours,
    to_micros,
)
from wayclock.functions.dates import weekday_name
from wayclock.operators import profiles
from wayclock.operators.keys import ROUTE_KEY, ROUTE_DAY_KEY
from wayclock.operators.series import flag_holidays

# The first and last slot of each half of the day.
DAY_HALVES = {"am": (0, LAST_SLOT // 2), "pm": (LAST_SLOT // 2 + 1, LAST_SLOT)}
PEAK_SLOTS = HOUR_US // SLOT_US

# Imputed slots produce many windows whose sums differ only by floating-point error.
_PEAK_TIE_TOLERANCE_H = 1e-9

# Floating-point error can leave a mean just below an exact half microsecond; this factor makes it round up.
_ROUNDING_GUARD = 1 + 1e-14


def compute_typical_day_profiles(
    curves_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute mean, median and maximum travel time per route, slot and ``day_type`` (weekday name or ``Holiday``)."""
    day_type = when(col("holiday") == 1, "Holiday").otherwise(
        weekday_name(col("service_date"))
    )
    return (
        flag_holidays(profiles.filter_complete(curves_df), calendar_df)
        .select(
            *ROUTE_KEY,
            day_type.alias("day_type"),
            posexplode("total_curve").alias("slot", "total_h"),
        )
        .groupBy(*ROUTE_KEY, "day_type", "slot")
        .agg(
            count("*").cast("int").alias("n_days"),
            avg("total_h").alias("mean_h"),
            median("total_h").alias("median_h"),
            F.max("total_h").alias("max_h"),
        )
    )


def find_peak_hours(curves_df: DataFrame) -> DataFrame:
    """Find the AM and PM hours with the highest mean travel time per route-day. Ties resolve to the earliest."""
    day_halves = array(
        *(struct(lit(name), *map(lit, slots)) for name, slots in DAY_HALVES.items())
    )
    window_starts = sequence("first_slot", col("last_slot") - (PEAK_SLOTS - 1))
    rolling_means = transform(
        window_starts,
        lambda start: array_mean(F.slice("total_curve", start + 1, PEAK_SLOTS)),
    )
    is_peak = transform(
        "means", lambda mean: mean >= col("highest") - _PEAK_TIE_TOLERANCE_H
    )
    return (
        profiles.filter_complete(curves_df)
        .select(
            *ROUTE_DAY_KEY,
            "total_curve",
            inline(day_halves).alias("day_half", "first_slot", "last_slot"),
        )
        .withColumn("means", with_pushdown_barrier(rolling_means))
        .withColumn("highest", with_pushdown_barrier(array_max("means")))
        .withColumn("offset", array_position(is_peak, True).cast("int") - 1)
        .select(
            *ROUTE_DAY_KEY,
            "day_half",
            (col("first_slot") + col("offset")).alias("start_slot"),
            get("means", "offset").alias("peak_h"),
            array_mean(col("total_curve")).alias("day_mean_h"),
        )
    )


def interpolate_profiles(link_days_df: DataFrame) -> DataFrame:
    """Build route profiles, interpolating gaps from neighbouring measured slots instead of using the daily mean."""
    curves_df = profiles.route_curves(link_days_df, profiles.interpolated_curve())
    measured_slots = col("measured_slots")
    return (
        curves_df.withColumn("measured_slots", flatten(array_compact("links.slots")))
        .select(
            *ROUTE_DAY_KEY,
            measured_slots,
            "n_links_missing",
            posexplode("total_curve").alias("slot", "total_h"),
        )
        .select(
            *ROUTE_DAY_KEY,
            "slot",
            "total_h",
            (
                size(measured_slots) - size(array_remove(measured_slots, col("slot")))
            ).alias("n_links_measured"),
            "n_links_missing",
        )
    )


def compute_experienced_travel_times(curves_df: DataFrame) -> DataFrame:
    """Compute route travel time per departure slot, using each link's travel time when the vehicle reaches it."""

    def traverse_link(acc: Column, curve: Column) -> Column:
        slot = to_slot(acc.clock_us)
        link_us = to_micros(curve[slot] * _ROUNDING_GUARD, HOUR_US)
        return struct((acc.clock_us + link_us).alias("clock_us"), slot.alias("slot"))

    departure_us = col("slot").cast("bigint") * SLOT_US
    arrival_state = aggregate(
        "curves", struct(departure_us.alias("clock_us"), "slot"), traverse_link
    )
    return (
        profiles.filter_complete(curves_df)
        .withColumn("curves", col("links.curve"))
        .select(
            *ROUTE_DAY_KEY,
            "curves",
            posexplode("total_curve").alias("slot", "same_slot_h"),
        )
        .withColumn("trip", with_pushdown_barrier(arrival_state))
        .select(
            *ROUTE_DAY_KEY,
            "slot",
            to_hours(col("trip.clock_us") - departure_us).alias("experienced_h"),
            col("trip.slot").alias("last_link_slot"),
            "same_slot_h",
        )
    )
