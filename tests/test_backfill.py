"""Tests for backfilling stored profiles after a corridor definition changes."""

from pathlib import Path

import pytest

from tests.building import (
    LONG_WEEKEND,
    MONDAY,
    SATURDAY,
    SUNDAY,
    list_data_files,
    make_df,
    make_detection_rows,
    make_single_trip_rows,
    make_traffic,
    collect_sorted_tuples,
)
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.plans import backfill, corridors, extraction
from wayclock.queries.dataset import SCHEMAS
from wayclock.sources.corridor_lists import HEADER_NAMES
from wayclock.sources.tables import DatePartitionedTable

# Corridor A is bidirectional over sensors 101 to 103; corridor B is one-way from 201 to 202.
CORRIDORS = [
    *(("A", 101 + step, None, None, None, 1.0 + step, 3.0 - step) for step in range(3)),
    *(("B", 201 + step, None, None, None, 1.0 + step, None) for step in range(2)),
]


@pytest.fixture
def survey(spark, output):
    """Store initial profiles and return a function that backfills them from a new sensor list for corridor A.

    The detections cover a full trip on A on Saturday, a partial trip on A on Sunday and a trip on B on Monday.
    """
    rows = (
        make_single_trip_rows(SATURDAY)
        + make_single_trip_rows(SUNDAY)[:2]
        + make_detection_rows(MONDAY, [("C", 201, 8.0, 0.0), ("C", 202, 8.5, 0.0)])
    )
    detections = make_df(spark, rows, SCHEMAS["detections"])
    network = RoadNetwork(
        corridors.store_corridors(
            make_df(spark, CORRIDORS, SCHEMAS["corridor_nodes"]), output
        )
    )
    extraction.extract_profiles(Traffic(detections, network, LONG_WEEKEND), output)

    def run_backfill(*records: str) -> list[tuple]:
        csv_text = "\n".join([",".join(HEADER_NAMES.values()), *records])
        files = make_df(
            spark, [("Corridor_A.csv", csv_text)], SCHEMAS["corridor_files"]
        )
        return collect_sorted_tuples(
            backfill.backfill_routes(files, detections, LONG_WEEKEND, output)
        )

    return run_backfill


def read_stored_rows(spark, output: str) -> list[tuple]:
    return collect_sorted_tuples(
        extraction.summarize_stored_route_days(spark, output),
        "corridor",
        "direction",
        "service_date",
        "max_total_h",
    )


def stop(*arguments):
    raise InterruptedError


def profile_files(output: str) -> set[Path]:
    return list_data_files(f"{output}/route_profiles")


def test_removing_silent_sensor_backfills_only_affected_route(spark, output, survey):
    monday_files = list_data_files(
        extraction.profile_table(spark, output).folder_of(MONDAY)
    )
    records = ("101,,,,1,30", "102,,,,2,20", "103,,,,,10")
    assert survey(*records) == [("A", "left")]
    assert read_stored_rows(spark, output) == [
        ("A", "left", SATURDAY, 0.125),
        ("A", "left", SUNDAY, 0.125),
        ("A", "right", SATURDAY, 0.0),
        ("B", "left", MONDAY, 0.5),
    ]
    files = profile_files(output)
    assert monday_files and monday_files < files
    assert survey(*records) == [] and profile_files(output) == files


def test_retry_of_interrupted_backfill_removes_stale_routes_and_days(
    spark, output, survey, monkeypatch
):
    records = ("101,,,,1,", "102,,,,2,", "999,,,,3,")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "overwrite_partitions", stop)
        survey(*records)
    assert survey(*records) == [("A", "left"), ("A", "right")]
    assert read_stored_rows(spark, output) == [("B", "left", MONDAY, 0.5)]


def test_interrupted_revision_does_not_overwrite_later_extraction(
    spark, output, monkeypatch
):
    table = extraction.profile_table(spark, output)
    stale_df = make_df(
        spark,
        [("M", "left", day, 0, 9.0, 0, 0, None) for day in (SATURDAY, SUNDAY)],
        table.schema,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "overwrite_partitions", stop)
        table.revise([SATURDAY, SUNDAY], lambda df: stale_df)
    extraction.write_profile_days(
        make_traffic(spark, make_single_trip_rows(SATURDAY)), [SATURDAY], output
    )
    table.finish_revision()
    assert read_stored_rows(spark, output)[:2] == [
        ("M", "left", SATURDAY, 0.25),
        ("M", "left", SUNDAY, 9.0),
    ]
