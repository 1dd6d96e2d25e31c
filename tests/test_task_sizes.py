"""Tests that shuffle partition counts scale with input size. All device ids and values are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.building import (
    SATURDAY,
    make_calendar_df,
    make_df,
    make_detection_rows,
    make_traffic,
    collect_sorted_tuples,
)
from wayclock.analytics import links, trips
from wayclock.functions.clock import HOUR_US
from wayclock.operators import series, skew
from wayclock.operators.detections import group_by_device_day
from wayclock.operators.traffic import Traffic


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(skew, "TASK_ROWS", 30)


@pytest.fixture
def traffic(spark) -> Traffic:
    """Return 600 detections: 200 devices, each passing three consecutive sensors."""
    detections = [
        (f"D{device}", 101 + step, 8.0 + step / 8, 0.0)
        for device in range(200)
        for step in range(3)
    ]
    return make_traffic(spark, make_detection_rows(SATURDAY, detections))


def count_fixed_shuffle_partitions(df: DataFrame, key: str) -> int:
    """Return the largest partition count among shuffles on ``key`` that AQE cannot coalesce, or 1 if none."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        ),
        default=1,
    )


def test_journey_partitions_scale_with_input(traffic):
    journeys_df = trips.build_journeys(traffic.devices, traffic.network)
    assert count_fixed_shuffle_partitions(journeys_df, "mac_id") >= 600 / 30
    assert (
        collect_sorted_tuples(journeys_df, "step_us") == [([HOUR_US // 8] * 2,)] * 200
    )


def test_nearest_match_partitions_scale_with_input(traffic):
    means_df = links.nearest_match_means(traffic)
    assert count_fixed_shuffle_partitions(means_df, "mac_id") >= 600 / 30
    assert collect_sorted_tuples(means_df, "n_matches", "mean_h") == [(200, 0.125)] * 2


@pytest.mark.parametrize(
    "means_of", [links.nearest_match_means, links.measured_means, Traffic.slot_means]
)
def test_slot_aggregation_partitions_scale_with_input(traffic, means_of):
    means_df = means_of(traffic)
    assert count_fixed_shuffle_partitions(means_df, "from_node") >= 600 / 30
    assert collect_sorted_tuples(means_df, "slot", "mean_h") == [
        (96, 0.125),
        (98, 0.125),
    ]


def test_trip_sessionization_partitions_scale_with_input(spark, traffic):
    matrix_df = trips.build_origin_destination_matrix(
        trips.sessionize_trips(group_by_device_day(traffic.valid)),
        make_calendar_df(spark),
    )
    assert count_fixed_shuffle_partitions(matrix_df, "mac_id") >= 600 / 30
    assert collect_sorted_tuples(
        matrix_df, "origin_node", "destination_node", "n_trips", "n_devices"
    ) == [(101, 103, 200, 200)]


def test_pack_days_scales_partitions_and_sorts_only_skewed_days_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "WINDOW_ROW_LIMIT", 300)
    row_counts = {"full": 180, "huge": 400, "long": 241, "short": 179}
    rows = [
        (route_id, "Sat", SATURDAY, n // 2, n, float(n))
        for route_id, n_rows in row_counts.items()
        for n in range(n_rows)
    ]
    schema = "route_id string, weekday string, service_date date, second_of_day int, line_id bigint, travel_time double"
    days_df = series.pack_days(make_df(spark, rows[::-1], schema))
    assert count_fixed_shuffle_partitions(days_df, "route_id") >= 600 / 30
    assert (
        days_df._jdf.queryExecution().executedPlan().toString().count("181, Partial")
        == 1
    )
    expected = [
        ("full", "full", 180),
        ("huge", "long", 181),
        ("long", "long", 181),
        ("short", "short", 179),
    ]
    assert collect_sorted_tuples(days_df, "route_id", "status", "observed_h") == [
        (*day, list(range(n))) for *day, n in expected
    ]
