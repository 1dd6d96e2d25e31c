"""Calendar-based reports on route series: daily completeness, holiday effects and monthly trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lead,
    month,
    posexplode,
    sequence,
    try_divide,
    when,
    year,
)

from wayclock.functions.arrays import array_mean
from wayclock.functions.clock import DAYTIME_POINTS
from wayclock.functions.dates import month_start, weekday_name
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY


def audit_day_completeness(parsed_lines_df: DataFrame) -> DataFrame:
    """Classify each day of a series as ``full``, ``short``, ``long`` or ``missing``, and flag weekday mismatches.

    A day is missing if it falls on the series' weekday between its first and last date and has no lines.
    """
    keyed_lines_df = parsed_lines_df.filter(
        (col("route_id") != "") & col("service_date").isNotNull()
    )
    daily_counts_df = keyed_lines_df.groupBy(*SERIES_DAY_KEY).agg(
        count("*").alias("n_lines"), count_if(col("reason").isNull()).alias("n_usable")
    )
    observed_date = col("found_date")
    next_observed_date = col("next_found")
    next_expected_date = call_function("next_day", observed_date, col("weekday"))
    missing_dates = when(
        next_expected_date < next_observed_date,
        sequence(next_expected_date, next_observed_date - 1, expr("INTERVAL 7 DAYS")),
    )
    is_observed = col("service_date") == observed_date
    status = (
        when(~is_observed, "missing")
        .when(col("n_usable") < DAYTIME_POINTS, "short")
        .when(col("n_usable") > DAYTIME_POINTS, "long")
        .otherwise("full")
    )
    return (
        daily_counts_df.withColumnRenamed("service_date", "found_date")
        .withColumn(
            "next_found",
            lead(observed_date).over(
                Window.partitionBy(*SERIES_KEY).orderBy(observed_date)
            ),
        )
        .withColumn(
            "service_date",
            explode(concat(array(observed_date), coalesce(missing_dates, array()))),
        )
        .select(
            *SERIES_DAY_KEY,
            when(is_observed, col("n_lines")).otherwise(0).alias("n_lines"),
            when(is_observed, col("n_usable")).otherwise(0).alias("n_usable"),
            status.alias("status"),
            (weekday_name(col("service_date")) != col("weekday")).alias(
                "wrong_weekday"
            ),
        )
    )


def compute_holiday_effect(flagged_days_df: DataFrame) -> DataFrame:
    """Compare mean travel time on holidays and non-holidays at each ``pos``, for series that have both."""
    is_holiday = col("holiday") == 1
    return (
        flagged_days_df.select(
            *SERIES_KEY, "holiday", posexplode("observed_h").alias("pos", "travel_h")
        )
        .groupBy(*SERIES_KEY, "pos")
        .agg(
            count_if(is_holiday).cast("int").alias("n_holidays"),
            count_if(~is_holiday).cast("int").alias("n_ordinary"),
            avg(when(is_holiday, col("travel_h"))).alias("holiday_h"),
            avg(when(~is_holiday, col("travel_h"))).alias("ordinary_h"),
        )
        .filter((col("n_holidays") > 0) & (col("n_ordinary") > 0))
        .withColumn("ratio", try_divide("holiday_h", "ordinary_h"))
    )


def compute_monthly_trend(days_df: DataFrame) -> DataFrame:
    """Compute each route's monthly mean over all days of the week, with month-over-month and year-over-year ratios."""
    monthly_df = days_df.groupBy(
        "route_id", month_start(col("service_date")).alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_days"),
        avg(array_mean(col("observed_h"))).alias("mean_h"),
        avg(array_max("observed_h")).alias("mean_peak_h"),
    )
    month_window = Window.partitionBy("route_id").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def ratio_to_prior_month(months_ago: int) -> Column:
        return try_divide(
            "mean_h",
            F.max("mean_h").over(month_window.rangeBetween(-months_ago, -months_ago)),
        )

    return monthly_df.withColumns(
        {
            "vs_last_month": ratio_to_prior_month(1),
            "vs_last_year": ratio_to_prior_month(12),
        }
    )
