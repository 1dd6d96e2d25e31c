"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.building import SATURDAY, make_single_trip_rows, make_traffic
from wayclock.operators.profiles import route_profiles
from wayclock.queries.catalog import discover_queries
from wayclock.queries.dataset import Dataset


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_dataset, plan_of
):
    plan = plan_of(Dataset(spark, small_dataset).traffic.slot_means())
    assert (
        "LessThan(time_h,24.0)" in plan and "LessThanOrEqual(duration_s,3600.0)" in plan
    )
    assert "date_text" not in plan and "record_id" not in plan


def test_matching_shuffles_detections_once(spark, small_dataset, plan_of):
    plan = plan_of(Dataset(spark, small_dataset).traffic.pair_totals())
    assert re.findall(r"Arguments: hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [
        ("mac_id", "service_date")
    ]


def test_route_curve_is_summed_once(spark, plan_of):
    plan = plan_of(
        route_profiles(
            make_traffic(spark, make_single_trip_rows(SATURDAY)).route_curves()
        )
    )
    assert plan.count("zip_with(") == 1


def test_oversized_days_are_truncated_before_shuffle(spark, small_dataset, plan_of):
    assert "row_number(), 181, Partial" in plan_of(
        Dataset(spark, small_dataset).full_days()
    )


@pytest.mark.parametrize(
    "name",
    [
        "link_profiles",
        "route_day_coverage",
        "sensor_outages",
        "route_journeys",
        "approx_corridor_overlap",
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    spark, small_dataset, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        plan_of(discover_queries()[name](spark, small_dataset)),
    )
