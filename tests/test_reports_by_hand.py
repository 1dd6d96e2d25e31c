"""Boundary tests for every report, using small inputs with hand-computed results.

Times are given in minutes. All device IDs are synthetic.
"""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from tests.building import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    make_calendar_df,
    make_days_df,
    make_df,
    make_detection_rows,
    nth_saturday,
    make_three_sensor_network,
    collect_sorted_tuples,
)
from wayclock.analytics import (
    congestion,
    devices,
    links,
    routes,
    seasons,
    sensors,
    trips,
)
from wayclock.functions.clock import MINUTE_US
from wayclock.operators.detections import group_by_device_day
from wayclock.operators.series import flag_holidays
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.queries.dataset import SCHEMAS
from wayclock.sources.series_files import parse_series_lines

MICROSECOND_IN_MINUTES = 1 / MINUTE_US

# Sensors 101 and 102 are 0.1 degrees apart on the equator; 103 has no known location.
LINK_KM = 6371 * math.radians(0.1)


@pytest.fixture(scope="module")
def road(spark) -> RoadNetwork:
    longitude = when(col("node_id") < 103, (col("node_id") - 101) / 10)
    return RoadNetwork(
        make_three_sensor_network(spark).corridors.withColumns(
            {"longitude": longitude, "latitude": lit(0.0)}
        )
    )


@pytest.fixture
def traffic(spark, road):
    period = Period(SATURDAY, date(2017, 2, 28))
    return lambda rows: Traffic(
        make_df(spark, rows, SCHEMAS["detections"]), road, period
    )


def make_device_rows(
    device: str | None, *stops: tuple, day: date = SATURDAY
) -> list[tuple]:
    """Build raw detection rows from (sensor, minute[, dwell minutes]) tuples. Dwell time defaults to zero."""
    return make_detection_rows(
        day,
        [
            (device, node, minute / 60, 60.0 * sum(dwell))
            for node, minute, *dwell in stops
        ],
    )


def make_traversal_rows(
    start_minute: float, *durations: float, link: int = 1, day: date = SATURDAY
) -> list[tuple]:
    """Build detection rows for one device per duration, all entering a left-direction link at the same minute."""
    traversals = (
        ((100 + link, start_minute), (101 + link, start_minute + duration))
        for duration in durations
    )
    return [
        row
        for n, stops in enumerate(traversals)
        for row in make_device_rows(f"{link}/{start_minute}/{n}", *stops, day=day)
    ]


def collect_left_direction(report_df, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(report_df.filter("direction = 'left'"), *columns)


def test_slot_is_congested_only_above_150_percent_of_median(traffic):
    rows = (
        make_traversal_rows(100, *[2] * 7)
        + make_traversal_rows(105, 3)
        + make_traversal_rows(110, 3 + MICROSECOND_IN_MINUTES)
        + make_traversal_rows(115, 4, 8)
        + make_traversal_rows(125, 9)
    )
    actual = collect_sorted_tuples(
        congestion.find_congestion_episodes(traffic(rows)),
        "start_slot",
        "end_slot",
        "n_pairs",
        "peak_h",
        "usual_us",
    )
    assert actual == [(22, 23, 3, 0.1, 2 * MINUTE_US), (25, 25, 1, 0.15, 2 * MINUTE_US)]


def test_jams_merge_downstream_links_within_one_slot_but_not_reverse_links(spark):
    episodes = [
        (1, 2, 10, 12),
        (2, 3, 13, 13),
        (3, 4, 8, 12),
        (2, 3, 15, 15),
        (2, 1, 10, 10),
    ]
    episodes_df = make_df(
        spark, episodes, "from_node long, to_node long, start_slot int, end_slot int"
    )
    jams_df = congestion.merge_episodes_into_jams(
        episodes_df.withColumn("service_date", lit(SATURDAY))
    ).drop("service_date")
    assert collect_sorted_tuples(jams_df) == [
        (8, 3, 4, 13, 9, 3),
        (10, 2, 1, 10, 1, 1),
        (15, 2, 3, 15, 1, 1),
    ]


def test_stationary_device_requires_dwell_over_one_hour_on_three_dates(traffic):
    def make_dwell_rows(
        device: str, dwell_minutes: float, *day_offsets: int
    ) -> list[tuple]:
        return [
            row
            for offset in day_offsets
            for row in make_device_rows(
                device, (101, 2000, dwell_minutes), day=SATURDAY + timedelta(offset)
            )
        ]

    rows = (
        make_dwell_rows("A", 90, 0, 0, 2, 3)
        + make_dwell_rows("B", 90, 0, 1)
        + make_dwell_rows("B", 60, 2)
        + make_dwell_rows(None, 90, 0, 1, 2)
    )
    actual = collect_sorted_tuples(devices.find_stationary_devices(traffic(rows).dated))
    assert actual == [("A", 101, 3, 3, 4.5, SATURDAY, date(2017, 1, 10), 2)]


def test_id_is_flagged_as_cloned_above_200_kmh(traffic, road):
    # At 200 km/h the link takes 3.336 minutes.
    rows = (
        make_device_rows("SLOW", (101, 0), (102, 3.34))
        + make_device_rows("FAST", (101, 0), (103, 1), (102, 3.33), (101, 4)) * 2
    )
    rows += make_device_rows("FAST", (101, 7), (102, 7), day=SUNDAY)
    rows += make_device_rows("LATE", (101, 1439)) + make_device_rows(
        "LATE", (102, 0), day=SUNDAY
    )
    assert collect_sorted_tuples(
        devices.find_cloned_ids(traffic(rows).valid, road)
    ) == [("FAST", 3, 2, approx(LINK_KM))]


def test_typical_day_profiles_separate_holidays_and_exclude_incomplete_days(
    spark, traffic
):
    totals = enumerate([6, 12, 18, 48, 30])
    rows = [
        row
        for week, total in totals
        for row in make_device_rows(
            "A", (101, 0), (102, 1), (103, total), day=nth_saturday(week)
        )
    ]
    rows += make_traversal_rows(0, 50, day=nth_saturday(5)) + make_device_rows(
        "B", (103, 9), day=nth_saturday(5)
    )
    profiles_df = routes.compute_typical_day_profiles(
        traffic(rows).route_curves(), make_calendar_df(spark, nth_saturday(4))
    ).filter("slot = 288")
    actual = collect_sorted_tuples(
        profiles_df, "day_type", "n_days", "mean_h", "median_h", "max_h"
    )
    assert actual == [
        approx(("Holiday", 1, 0.5, 0.5, 0.5)),
        approx(("Sat", 4, 0.35, 0.25, 0.8)),
    ]


def test_peak_hour_breaks_ties_by_earliest_start_and_stays_within_half_day(traffic):
    # Slot 144 takes 18 + 6 minutes and slot 200 takes 6 + 6. All others are imputed as 12 + 6.
    rows = (
        make_traversal_rows(720, 18)
        + make_traversal_rows(1000, 6)
        + make_traversal_rows(0, 6, link=2)
    )
    actual = collect_sorted_tuples(
        routes.find_peak_hours(traffic(rows).route_curves()),
        "day_half",
        "start_slot",
        "peak_h",
        "day_mean_h",
    )
    assert actual == [
        approx(("am", 133, 18.5 / 60, 0.3)),
        approx(("pm", 145, 0.3, 0.3)),
    ]


def test_gaps_use_linear_interpolation_and_edges_use_nearest_value(traffic):
    rows = (
        make_traversal_rows(50, 6)
        + make_traversal_rows(65, 24)
        + make_device_rows("B", (103, 0))
    )
    profile_df = routes.interpolate_profiles(traffic(rows).link_days())
    totals = [0.1] * 11 + [0.2, 0.3] + [0.4] * 276
    expected = [
        approx((slot, total, int(slot in (10, 13)), 1))
        for slot, total in enumerate(totals)
    ]
    assert (
        collect_left_direction(
            profile_df, "slot", "total_h", "n_links_measured", "n_links_missing"
        )
        == expected
    )


def test_experienced_travel_time_uses_arrival_slot_of_each_link(traffic):
    rows = (
        make_traversal_rows(50, 10)
        + make_traversal_rows(55, 5 + MICROSECOND_IN_MINUTES)
        + make_traversal_rows(60, 2, link=2)
        + make_traversal_rows(65, 10, link=2)
    )
    travel_times_df = routes.compute_experienced_travel_times(
        traffic(rows).route_curves()
    ).filter("slot in (10, 11, 288)")
    assert collect_sorted_tuples(
        travel_times_df, "slot", "last_link_slot", "experienced_h", "same_slot_h"
    ) == [
        approx((10, 12, 12 / 60, 16 / 60)),
        approx((11, 13, 15 / 60, 11 / 60)),
        approx((288, 288, 13.5 / 60, 13.5 / 60)),
    ]


def test_full_day_requires_exactly_180_valid_lines(spark):
    values = [("7/1/2017", 1.0)] * 179 + [("07/01/2017", 0.0), ("7/1/2017", math.nan)]
    values += (
        [("21/1/2017", 1.0)] * 181
        + [("22/1/2017", 1.0)] * 179
        + [("22/1/2017", None), ("soon", 1.0)]
    )
    lines = [
        (n, "Sat/route_1_Sat.csv", day, "6", value)
        for n, (day, value) in enumerate(values)
    ]
    audit_df = seasons.audit_day_completeness(
        parse_series_lines(make_df(spark, lines, SCHEMAS["route_series"]))
    )
    assert collect_sorted_tuples(audit_df.drop("route_id", "weekday")) == [
        (nth_saturday(0), 181, 180, "full", False),
        (nth_saturday(1), 0, 0, "missing", False),
        (nth_saturday(2), 181, 181, "long", False),
        (date(2017, 1, 22), 180, 179, "short", True),
    ]


def test_holiday_effect_requires_both_holidays_and_regular_days(spark):
    days = [
        ("a", "Sat", nth_saturday(week), [level - 2.0, level])
        for week, level in enumerate([1.0, 3.0, 5.0])
    ]
    flagged_df = flag_holidays(
        make_days_df(spark, [*days, ("b", *days[0][1:])]),
        make_calendar_df(spark, nth_saturday(2)),
    )
    actual = collect_sorted_tuples(seasons.compute_holiday_effect(flagged_df))
    assert actual == [
        ("a", "Sat", 0, 1, 2, 3, 0, None),
        ("a", "Sat", 1, 1, 2, 5, 2, 2.5),
    ]


def test_monthly_trend_lags_by_exactly_one_and_twelve_calendar_months(spark):
    days = [
        ("Sat", date(2017, 1, 31), [1.0, 3.0]),
        ("Sun", date(2017, 1, 31), [5.0, 7.0]),
    ]
    days += [
        ("Sat", date(2017, 2, 1), [0.0]),
        ("Sat", date(2017, 3, 1), [1.0]),
        ("Sat", date(2018, 1, 6), [2.0]),
    ]
    trend_df = seasons.compute_monthly_trend(
        make_days_df(spark, [("a", *day) for day in days])
    )
    assert [row[2:] for row in collect_sorted_tuples(trend_df)] == [
        (2, 4, 5, None, None),
        (1, 0, 0, 0, None),
        (1, 1, 1, None, None),
        (1, 2, 2, None, 0.5),
    ]


def test_rejected_rows_are_counted_under_first_failed_rule(traffic, road):
    invalid_time_rows = [("A", 999, 24.0, None), ("A", 101, math.nan, 0.0)]
    valid_time_rows = [
        ("A", 999, 1.0, math.inf),
        ("A", 999, 1.0, 3600.5),
        ("A", None, 1.0, 0.0),
        (None, 101, -1.0, 3600.0),
    ]
    rows = make_detection_rows(SATURDAY, invalid_time_rows + valid_time_rows)
    rows += [rows[1], (*rows[-1][:3], "2017-1-7", *rows[-1][4:])]
    report_df = sensors.compute_file_quality_metrics(traffic(rows).raw, road).drop(
        "source_file"
    )
    assert collect_sorted_tuples(report_df) == [(SATURDAY, 8, 3, 1, 1, 1, 2, 2, 1, 1)]


def test_hourly_volumes_split_on_the_hour_and_count_new_devices_once(traffic):
    rows = (
        make_device_rows("A", (7, -5, 1), (7, 60 - MICROSECOND_IN_MINUTES, 3), (7, 60))
        + make_device_rows("a", (7, 61))
        + make_device_rows(None, (7, 62, 3))
    )
    volumes_df = sensors.compute_hourly_volumes(traffic(rows).valid).drop(
        "node_id", "service_date"
    )
    assert collect_sorted_tuples(volumes_df) == [
        (0, 2, 1, 1, 120, 0.4),
        (1, 3, 2, 1, 60, 0.6),
    ]


def test_days_without_logs_do_not_end_or_extend_outages(traffic, road):
    rows = (
        make_device_rows(None, (101, 0), (102, 0))
        + make_device_rows("A", (999, 0), day=SUNDAY)
        + make_device_rows("A", (101, 1440), day=MONDAY)
    )
    rows += make_device_rows("A", (999, 0), day=nth_saturday(1)) + make_device_rows(
        "A", (101, 0), day=nth_saturday(2)
    )
    assert collect_sorted_tuples(sensors.find_outages(traffic(rows).valid, road)) == [
        (101, SUNDAY, nth_saturday(1), 2, 2, False),
        (102, SUNDAY, nth_saturday(2), 3, 2, True),
        (103, SATURDAY, nth_saturday(2), 4, 2, True),
    ]


def test_trips_split_on_gaps_over_thirty_minutes_and_at_midnight(traffic):
    rows = make_device_rows(
        "A",
        (9, 1379),
        (7, 1379),
        (9, 1409),
        (9, 1409),
        (8, 1439 + MICROSECOND_IN_MINUTES),
    )
    rows += make_device_rows("A", (5, 0), day=SUNDAY)
    trips_df = trips.sessionize_trips(group_by_device_day(traffic(rows).valid)).drop(
        "mac_id"
    )
    assert collect_sorted_tuples(trips_df) == [
        (SATURDAY, 1, 1379 * MINUTE_US, 1409 * MINUTE_US, 7, 9, [7, 9], 4),
        (SATURDAY, 2, 1439 * MINUTE_US + 1, 1439 * MINUTE_US + 1, 8, 8, [8], 1),
        (SUNDAY, 1, 0, 0, 5, 5, [5], 1),
    ]


def test_od_matrix_excludes_round_trips_and_prioritizes_holidays_over_weekends(
    spark, traffic
):
    rows = make_device_rows(
        "A", (1, 0), (2, 6), (1, 100), (2, 118), (1, 200), (3, 203)
    ) + make_device_rows("B", (1, 0), (2, 1), (1, 2))
    rows += make_device_rows("A", (1, 0), (2, 30), day=SUNDAY) + make_device_rows(
        "A", (1, 0), (2, 15), day=MONDAY
    )
    matrix_df = trips.build_origin_destination_matrix(
        trips.sessionize_trips(group_by_device_day(traffic(rows).valid)),
        make_calendar_df(spark, SUNDAY),
    )
    assert collect_sorted_tuples(matrix_df) == [
        ("holiday", 1, 2, 1, 1, 0.5, 1),
        ("weekend", 1, 2, 2, 1, 0.2, 2 / 3),
        ("weekend", 1, 3, 1, 1, 0.05, 1 / 3),
        ("workday", 1, 2, 1, 1, 0.25, 1),
    ]


def test_journey_step_durations_are_positive_and_at_most_one_hour(traffic, road):
    rows = make_device_rows(
        "A",
        (101, 0, 30),
        (101, 0),
        (101, 5),
        (101, 60),
        (102, 60),
        (103, 60),
        (103, 61),
        (103, 62),
    )
    rows += make_device_rows(
        "B", (101, 0), (102, 1), (103, 61 + MICROSECOND_IN_MINUTES)
    )
    journeys_df = trips.build_journeys(traffic(rows).devices, road)
    expected = [
        ("A", start * MINUTE_US, [(60 - start) * MINUTE_US, MINUTE_US])
        for start in (0, 5)
    ]
    assert (
        collect_sorted_tuples(journeys_df, "mac_id", "depart_us", "step_us") == expected
    )


def test_nearest_match_pairs_only_mutually_nearest_detections_using_max_dwell(traffic):
    rows = make_device_rows(
        "A", (101, 1), (101, 4, 1), (101, 4, 3), (102, 4), (102, 7), (102, 9)
    )
    rows += make_device_rows("B", (101, 10, 1), (102, 69)) + make_device_rows(
        "C", (101, 18), (101, 20, 59), (102, 22)
    )
    # A matches from minute 1 to 4 and from 4 to 7. C's nearest match exceeds the time limit, with no fallback match.
    actual = collect_left_direction(
        links.nearest_match_means(traffic(rows)), "slot", "n_matches", "mean_h"
    )
    assert actual == [(1, 2, (3 + 6) / 2 / 60), (2, 1, 1.0)]


def test_overnight_pairs_end_on_next_date_within_one_hour(traffic):
    rows = make_device_rows(
        "A", (101, 1410), (101, 1410), (102, 1420)
    ) + make_device_rows("B", (101, 1430))
    rows += make_device_rows(
        "A",
        (102, -30),
        (102, 0),
        (102, 30),
        (102, 30 + MICROSECOND_IN_MINUTES),
        day=SUNDAY,
    )
    rows += make_device_rows("B", (102, 5), day=MONDAY)
    assert collect_sorted_tuples(links.compute_overnight_means(traffic(rows))) == [
        ("M", "left", 1, SATURDAY, 4, 1, 0.75)
    ]


def test_match_rate_counts_devices_not_pairs(traffic):
    rows = (
        make_device_rows("A", (101, 0), (101, 0), (102, 60))
        + make_device_rows("a", (101, 0), (102, 61))
        + make_device_rows("B", (102, 0), (101, 0))
    )
    rows += make_device_rows("C", (101, 0)) + make_device_rows(None, (101, 0), (102, 1))
    rates_df = (
        links.compute_match_rates(traffic(rows))
        .filter("link_no = 1")
        .drop("corridor", "link_no", "service_date")
    )
    assert collect_sorted_tuples(rates_df) == [
        ("left", 4, 3, 1, 2, 0.25),
        ("right", 0, 3, 0, 0, None),
    ]


def test_slot_coverage_reports_earliest_longest_gap(traffic):
    rows = [
        row
        for slot in (72, 73, 146, 180, 252, 253)
        for row in make_traversal_rows(5 * slot, 1, 2)
    ] + make_device_rows("B", (103, 0))
    columns = (
        "link_no",
        "n_measured",
        "n_measured_daytime",
        "n_pairs",
        "longest_gap",
        "gap_start",
    )
    assert collect_left_direction(
        links.compute_slot_coverage(traffic(rows).link_days()), *columns
    ) == [(1, 6, 4, 12, 72, 0), (2, 0, 0, 0, 289, 0)]


def test_speed_is_length_divided_by_mean_of_positive_travel_times(traffic):
    rows = (
        make_traversal_rows(0, 6, 18)
        + make_device_rows("ZERO", (101, 0, -5), (102, 5))
        + make_traversal_rows(0, 3, link=2)
    )
    actual = collect_left_direction(
        links.compute_daily_speeds(traffic(rows)),
        "link_no",
        "n_pairs",
        "length_km",
        "mean_h",
        "speed_kmh",
    )
    assert actual == [
        approx((1, 2, LINK_KM, 0.2, 5 * LINK_KM)),
        (2, 1, None, 0.05, None),
    ]


def test_outliers_are_strictly_more_than_four_and_a_half_mads_from_median(traffic):
    rows = make_traversal_rows(
        0, 8, 9, 10, 12, 19, 19 + MICROSECOND_IN_MINUTES
    ) + make_traversal_rows(60, 3, 3, 48)
    columns = (
        "hour_of_day",
        "n_outliers",
        "median_us",
        "mad_us",
        "mean_h",
        "robust_mean_h",
    )
    assert collect_sorted_tuples(
        links.compute_robust_hourly_means(traffic(rows)), *columns
    ) == [
        approx((0, 1, 10 * MINUTE_US, 2 * MINUTE_US, 77 / 360, 58 / 300)),
        approx((1, 0, 3 * MINUTE_US, 0, 0.3, 0.3)),
    ]


def test_bottlenecks_are_ranked_by_delay_relative_to_full_period_free_flow(traffic):
    # On link 1, exactly 10% of all pairs take 2 minutes or less.
    rows = (
        make_traversal_rows(0, 1, *[3] * 18)
        + make_traversal_rows(0, 2, day=date(2017, 2, 1))
        + make_traversal_rows(0, 5, 23, link=2)
    )
    actual = collect_sorted_tuples(
        links.find_bottlenecks(traffic(rows)).drop("to_node")
    )
    assert actual == [
        (date(2017, 1, 1), 1, 101, 2 * MINUTE_US, 19, 18 * MINUTE_US),
        (date(2017, 1, 1), 2, 102, 5 * MINUTE_US, 2, 18 * MINUTE_US),
        (date(2017, 2, 1), 1, 101, 2 * MINUTE_US, 1, 0),
    ]
    assert links.find_bottlenecks(traffic(rows), top=1).count() == 2


def test_lag_correlation_peaks_at_queue_propagation_delay(traffic, road):
    downstream_rows = [
        row
        for n, minutes in enumerate([1, 3, 2])
        for row in make_traversal_rows(50 + 5 * n, minutes, link=2)
    ]
    upstream_rows = [
        row
        for n, minutes in enumerate([4, 4, 4, 8, 6])
        for row in make_traversal_rows(50 + 5 * n, minutes)
    ]
    actual = collect_left_direction(
        links.compute_lag_correlations(
            traffic(downstream_rows + upstream_rows).slot_means(), road
        )
    )
    expected = [
        (3, None),
        (3, approx(0)),
        (3, approx(1)),
        (2, None),
        (1, None),
        (0, None),
        (0, None),
    ]
    assert [row[-2:] for row in actual] == expected
