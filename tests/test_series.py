"""Tests for splitting, scaling and error distributions, using hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.building import (
    make_calendar_df,
    make_days_df,
    make_df,
    make_days_with_peak,
    nth_saturday,
    collect_sorted_tuples,
)
from wayclock.functions.clock import HOUR_US
from wayclock.operators import series
from wayclock.plans import modelling
from wayclock.sources.tables import load_table

SERIES_KEY_SCHEMA = "route_id string, weekday string"


def make_lines_df(spark, *lines_per_day: int):
    rows = [
        ("2", "Sat", nth_saturday(week), 0, line_id, 0.2)
        for week, n in enumerate(lines_per_day)
        for line_id in range(n)
    ]
    return make_df(
        spark,
        rows,
        f"{SERIES_KEY_SCHEMA}, service_date date, second_of_day int, line_id bigint, travel_time double",
    )


def make_errors_df(spark, *errors_h: float):
    return make_df(
        spark,
        [("2", "Sat", round(error_h * HOUR_US)) for error_h in errors_h],
        f"{SERIES_KEY_SCHEMA}, error_us bigint",
    )


def test_first_28_days_are_used_for_training_and_validation(spark):
    sequences_df = series.build_sequences(
        make_days_df(spark, make_days_with_peak("2", 32)),
        make_calendar_df(spark, date(2017, 4, 15)),
    )
    splits = ["train"] * 22 + ["validation"] * 6 + ["test"] * 4
    assert collect_sorted_tuples(sequences_df, "day_index", "split", "holiday") == [
        (n, splits[n], int(n == 14)) for n in range(32)
    ]


def test_short_and_long_days_are_excluded_and_reported(spark, output):
    sequences_df = modelling.prepare_sequences(
        make_lines_df(spark, 179, 180, 181, 5000), make_calendar_df(spark), output
    )
    assert collect_sorted_tuples(sequences_df, "service_date") == [(nth_saturday(1),)]
    excluded_days = collect_sorted_tuples(
        load_table(spark, output, "reports/partial_days"), "service_date", "status"
    )
    assert excluded_days == [
        (nth_saturday(0), "short"),
        (nth_saturday(2), "long"),
        (nth_saturday(3), "long"),
    ]
    assert collect_sorted_tuples(load_table(spark, output, "scalers")) == [
        ("2", "Sat", 0.2, 0.2)
    ]


def test_scaler_is_fit_on_training_days_only_and_is_invertible(spark):
    values = {
        "rising": [[0.25, 0.5], [0.75, 0.5], [1.0, 0.0]],
        "stuck": [[0.5, 0.5], [0.5, 0.5], [0.5, 0.75]],
    }
    days = [
        (route, "Sat", nth_saturday(week), day)
        for route in values
        for week, day in enumerate(values[route])
    ]
    sequences_df = series.build_sequences(
        make_days_df(spark, days), make_calendar_df(spark), training_days=2
    )
    scaled = [
        row[-1]
        for row in collect_sorted_tuples(sequences_df, "route_id", "service_date", "x")
    ]
    assert scaled == [[0, 0.5], [1, 0.5], [1.5, -0.5], [0, 0], [0, 0], [0, 0.25]]
    assert (
        sequences_df.filter(
            series.inverse_min_max_scale(col("x")) != col("observed_h")
        ).count()
        == 0
    )


def test_random_split_assigns_all_lines_of_a_day_to_same_split(spark, output):
    days_df = modelling.store_random_split(make_lines_df(spark, 1, 2, 3, 4), output)
    expected = [
        (nth_saturday(0), "test", 1),
        *((nth_saturday(week), "train", week + 1) for week in (1, 2, 3)),
    ]
    assert (
        collect_sorted_tuples(days_df, "service_date", "split", "n_lines") == expected
    )
    assert (
        collect_sorted_tuples(
            load_table(spark, output, "random_split/lines")
            .groupBy("service_date", "split")
            .count()
        )
        == expected
    )
