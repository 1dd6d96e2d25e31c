"""Tests for building route profiles from detections, using one day with hand-computed results."""

import numpy as np
import pytest

from tests.building import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    make_df,
    make_detection_rows,
    make_single_trip_rows,
    make_traffic,
    collect_sorted_tuples,
)
from wayclock.analytics.links import reliability
from wayclock.functions.clock import HOUR_US
from wayclock.operators import profiles
from wayclock.operators.topology import RoadNetwork
from wayclock.queries.dataset import SCHEMAS

DETECTIONS = [
    # Starts on a five-minute slot boundary, with dwell time added to each link.
    ("A", 101, 8.00, 36.0),
    ("A", 102, 8.10, 72.0),
    ("A", 103, 8.30, 0.0),
    # Detected twice downstream, producing two pairs.
    ("B", 101, 8.01, 0.0),
    ("B", 102, 8.21, 0.0),
    ("B", 102, 8.41, 0.0),
    # Exactly at the travel time and dwell time limits.
    ("C", 101, 9.00, 0.0),
    ("C", 102, 10.00, 3600.0),
    # Exceeds one hour once dwell time is added.
    ("D", 101, 9.00, 36.0),
    ("D", 102, 10.00, 0.0),
    # The downstream detection is not strictly later.
    ("E", 101, 11.00, 0.0),
    ("E", 102, 11.00, 0.0),
    # In the last slot.
    ("H", 101, 23.95, 0.0),
    ("H", 102, 23.98, 0.0),
    # Valid but unmatched.
    (None, 101, 13.00, 0.0),
    (None, 102, 13.10, 0.0),
    ("J", 103, -0.50, 0.0),
    ("G", 999, 12.00, 0.0),
    # Invalid.
    ("F", 101, 12.00, 3601.0),
    ("F", 102, 24.00, 0.0),
    ("I", 101, 14.00, None),
]


def get_route_totals(traffic, direction: str) -> tuple[list[float], int]:
    (row,) = traffic.route_curves().filter(f"direction = '{direction}'").collect()
    return row.total_curve, row.n_links_missing


def test_cleaning_drops_only_invalid_rows(spark):
    assert (
        make_traffic(spark, make_detection_rows(SATURDAY, DETECTIONS)).valid.count()
        == len(DETECTIONS) - 3
    )


@pytest.mark.parametrize("copies", [1, 2, 600])
def test_gaps_are_imputed_with_mean_of_slot_means_regardless_of_duplicates(
    spark, copies
):
    measured = {96: 0.11 + 0.22, 97: 0.30 + 0.22, 108: 1.00 + 0.22, 288: 0.03 + 0.22}
    expected = [measured.get(slot, 0.36 + 0.22) for slot in range(289)]
    assert get_route_totals(
        make_traffic(spark, make_detection_rows(SATURDAY, DETECTIONS) * copies), "left"
    ) == (pytest.approx(expected), 0)


def test_route_without_pairs_has_zero_total_and_reports_missing_links(spark):
    assert get_route_totals(
        make_traffic(spark, make_detection_rows(SATURDAY, DETECTIONS)), "right"
    ) == ([0.0] * 289, 2)


def test_imputed_slots_are_flagged(spark):
    slots_df = profiles.link_profiles(
        make_traffic(spark, make_detection_rows(SATURDAY, DETECTIONS)).link_days()
    )
    selected_df = slots_df.filter(
        "link_name IN ('101_102', '102_101') AND slot IN (97, 98)"
    )
    assert collect_sorted_tuples(
        selected_df, "link_name", "slot", "travel_h", "n_pairs", "is_imputed"
    ) == [
        ("101_102", 97, pytest.approx(0.30), 2, False),
        ("101_102", 98, pytest.approx(0.36), 0, True),
        ("102_101", 97, None, 0, False),
        ("102_101", 98, None, 0, False),
    ]


def test_computes_mean_and_percentiles_without_materializing_a_billion_pairs(spark):
    n, step_us = 32_000, 3600
    departures = [("SHARED", 101, 8.01 + step / 1e6, 0.0) for step in range(n)]
    arrivals = [("SHARED", 102, 8.26 + step / 1e6, 0.0) for step in range(n)]
    traffic = make_traffic(spark, make_detection_rows(SATURDAY, departures + arrivals))
    assert collect_sorted_tuples(traffic.slot_means(), "slot", "n_pairs", "mean_h") == [
        (97, n * n, 0.25)
    ]

    lags = np.arange(1 - n, n)
    expected = np.percentile(
        HOUR_US // 4 + lags * step_us,
        [10, 50, 95],
        weights=n - abs(lags),
        method="inverted_cdf",
    )
    assert collect_sorted_tuples(
        reliability(traffic), "free_flow_us", "p50_us", "p95_us"
    ) == [tuple(expected)]


def test_coverage_distinguishes_silent_sensors_from_missing_days(spark):
    sunday_rows = make_detection_rows(
        SUNDAY, [(None, 102, 9.0, 0.0), ("A", 101, 25.0, 0.0)]
    )
    coverage_df = make_traffic(
        spark, make_single_trip_rows(SATURDAY) + sunday_rows
    ).coverage()
    assert collect_sorted_tuples(
        coverage_df.filter("direction = 'right'"),
        "service_date",
        "status",
        "silent_nodes",
    ) == [
        (SATURDAY, "ok", []),
        (SUNDAY, "silent_node", [103, 101]),
        (MONDAY, "no_data", [103, 102, 101]),
    ]


def test_unranked_sensors_are_appended_only_for_configured_corridors(spark):
    ranks = [(3, 1.0), (1, None), (2, 1.0), (2, 7.0)]
    rows = [
        (corridor, node, None, None, None, rank, None)
        for corridor in "MC"
        for node, rank in ranks
    ]
    links_df = RoadNetwork(make_df(spark, rows, SCHEMAS["corridor_nodes"])).links
    assert collect_sorted_tuples(
        links_df, "corridor", "direction", "link_no", "link_name"
    ) == [
        ("C", "left", 1, "2_3"),
        ("M", "left", 1, "2_3"),
        ("M", "left", 2, "3_1"),
        ("M", "right", 1, "1_2"),
        ("M", "right", 2, "2_3"),
    ]
