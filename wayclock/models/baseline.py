"""The median daily profile of each series, used as the naive baseline that models must beat."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    try_subtract,
)

from wayclock.functions.arrays import absolute_differences, array_argmax, array_mean
from wayclock.functions.clock import DAYTIME_POINTS, HOUR_US, to_hours, to_micros
from wayclock.functions.numbers import integer_divide, to_wide_decimal
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.operators.series import is_training_day

# A point is slow if it exceeds this multiple of its baseline value.
SLOW_FACTOR = Fraction(5, 4)


def compute_baselines(split_days: DataFrame) -> DataFrame:
    """Return each series' last training date and ``typical_us``, the per-position lower median of its training days."""

    def median_at(pos: Column) -> Column:
        values = sort_array(transform("days", lambda day: day[pos]))
        return to_micros(values[integer_divide(size("days") - 1, 2)], HOUR_US)

    typical_us = transform(sequence(lit(0), lit(DAYTIME_POINTS - 1)), median_at)
    return (
        split_days.filter(is_training_day())
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("service_date").alias("last_training_date"),
            collect_list("observed_h").alias("days"),
        )
        .select(*SERIES_KEY, "last_training_date", typical_us.alias("typical_us"))
    )


def point_errors(split_days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per day and ``pos`` with ``travel_us``, the baseline ``predicted_us`` and absolute ``error_us``."""
    return (
        split_days.join(baselines, SERIES_KEY)
        .select(
            *SERIES_DAY_KEY,
            "split",
            "typical_us",
            posexplode("observed_h").alias("pos", "travel_h"),
        )
        .select(
            *SERIES_DAY_KEY,
            "pos",
            "split",
            to_micros(col("travel_h"), HOUR_US).alias("travel_us"),
            get("typical_us", "pos").alias("predicted_us"),
        )
        .withColumn("error_us", F.abs(try_subtract("travel_us", "predicted_us")))
    )


def compute_deviations(days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``mae_h``, ``worst_pos`` and ``n_slow`` against the baseline for each full day after the training period."""

    def is_slow(travel_us: Column, pos: Column) -> Column:
        return (
            to_wide_decimal(travel_us) * SLOW_FACTOR.denominator
            > to_wide_decimal(get("typical_us", pos)) * SLOW_FACTOR.numerator
        )

    errors_us = col("errors_us")
    return (
        days.join(baselines, SERIES_KEY)
        .filter(col("service_date") > col("last_training_date"))
        .withColumn(
            "observed_us",
            transform("observed_h", lambda hours: to_micros(hours, HOUR_US)),
        )
        .withColumn(
            "errors_us", absolute_differences(col("observed_us"), col("typical_us"))
        )
        .select(
            *SERIES_DAY_KEY,
            to_hours(array_mean(errors_us)).alias("mae_h"),
            array_argmax(errors_us).alias("worst_pos"),
            size(F.filter("observed_us", is_slow)).alias("n_slow"),
        )
    )
