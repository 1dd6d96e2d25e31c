"""Tests for extraction job reruns, restarts and late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from tests.building import (
    LONG_WEEKEND,
    MONDAY,
    SATURDAY,
    SUNDAY,
    list_data_files,
    make_df,
    make_detection_rows,
    make_single_trip_rows,
    make_three_sensor_network,
    make_traffic,
    collect_sorted_tuples,
)
from wayclock.functions.file_names import log_file_date, log_file_name
from wayclock.operators import detections
from wayclock.operators.profiles import wide_profile
from wayclock.period import Period
from wayclock.plans import corridors, extraction, late_uploads
from wayclock.queries.dataset import SCHEMAS
from wayclock.sources.corridor_lists import HEADER_NAMES
from wayclock.sources.profile_files import read_profile_files, write_profile_files
from wayclock.sources.tables import load_table

THREE_DAYS = (
    make_single_trip_rows(SATURDAY)
    + make_single_trip_rows(SUNDAY)
    + make_single_trip_rows(MONDAY)
)


def read_stored_rows(spark, output: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        extraction.summarize_stored_route_days(spark, output).filter(
            "direction = 'left'"
        ),
        "service_date",
        *columns,
    )


def make_late_detections_df(spark, rows: list[tuple], hour: int = 0):
    return make_df(
        spark,
        [(*row, datetime(2017, 2, 1, hour)) for row in rows],
        SCHEMAS["late_detections"],
    )


def test_rerun_overwrites_only_partitions_in_its_period(spark, output):
    extraction.extract_profiles(make_traffic(spark, THREE_DAYS), output)
    weekend = Period(SATURDAY, SUNDAY)
    extraction.extract_profiles(
        make_traffic(
            spark,
            make_single_trip_rows(SATURDAY, 0.25) + make_single_trip_rows(SUNDAY)[:2],
            weekend,
        ),
        output,
    )
    assert read_stored_rows(spark, output, "n_slots", "max_total_h") == [
        (SATURDAY, 289, 0.5),
        (MONDAY, 289, 0.25),
    ]
    skipped_df = load_table(spark, output, f"reports/coverage/{weekend}").filter(
        "status != 'ok'"
    )
    assert (
        collect_sorted_tuples(skipped_df, "service_date", "silent_nodes")
        == [(SUNDAY, [103])] * 2
    )


def test_restart_resumes_from_first_uncommitted_day(spark, output, monkeypatch):
    traffic = make_traffic(spark, THREE_DAYS[:6])
    original_write = extraction.write_profile_days
    table = extraction.profile_table(spark, output)

    def interrupt_sunday_write(traffic, days, output, run_no):
        original_write(traffic, days, output, run_no)
        if days == [SUNDAY]:
            table.replace(table.read(days).filter("slot < 100"), days)
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extraction, "write_profile_days", interrupt_sunday_write)
        extraction.extract_resumably(traffic, output, days_per_commit=1)
    saturday_files = list_data_files(table.folder_of(SATURDAY))

    assert extraction.extract_resumably(traffic, output) == [SUNDAY, MONDAY]
    assert read_stored_rows(spark, output, "n_slots", "run_no") == [
        (SATURDAY, 289, 1),
        (SUNDAY, 289, 2),
    ]
    assert list_data_files(table.folder_of(SATURDAY)) == saturday_files

    all_files = list_data_files(output)
    assert extraction.extract_resumably(traffic, output) == []
    assert list_data_files(output) == all_files


def test_merge_is_idempotent_and_handles_out_of_order_uploads(spark, output):
    late_uploads.store_detections(
        make_df(spark, THREE_DAYS, SCHEMAS["detections"]), output
    )
    table = late_uploads.detection_table(spark, output)
    sunday_files = list_data_files(table.folder_of(SUNDAY))
    newer_df = make_late_detections_df(
        spark,
        make_detection_rows(SATURDAY, [("NEW", 103, 9.0, 0.0)] * 2, first_record=3),
        hour=2,
    )
    older_df = make_late_detections_df(
        spark,
        [
            *make_detection_rows(SATURDAY, [("OLD", 103, 9.0, 0.0)], first_record=3),
            (None, *THREE_DAYS[3][1:]),
        ],
    )
    for batch_df in (newer_df, newer_df, older_df):
        assert late_uploads.merge_uploads(batch_df, output) == [SATURDAY]
        assert collect_sorted_tuples(
            table.read([SATURDAY]), "record_id", "mac_id", "merge_action"
        ) == [
            (1, "A", "kept"),
            (2, "A", "kept"),
            (3, "NEW", "updated"),
            (4, "NEW", "inserted"),
        ]
    assert list_data_files(table.folder_of(SUNDAY)) == sunday_files
    assert (
        load_table(spark, output, "quarantine/uploads/2017-02-01_00-00-00").count() == 1
    )


def test_store_and_merge_parse_file_names_once_per_file(spark, output, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(name):
        n_parsed.add(1)
        return name

    monkeypatch.setattr(
        detections, "log_file_date", lambda name: log_file_date(count_calls(name))
    )
    rows = make_detection_rows(SATURDAY, [("A", 101, 8.0, 0.0)] * 200)
    undated_row = (*rows[0][:-1], "notes.csv")
    late_uploads.store_detections(
        make_df(spark, [*rows, undated_row], SCHEMAS["detections"]), output
    )
    assert n_parsed.value == 2

    late_uploads.merge_uploads(make_late_detections_df(spark, rows[:1]), output)
    assert n_parsed.value == 4
    action_counts = (
        late_uploads.detection_table(spark, output)
        .read()
        .groupBy("service_date", "merge_action")
        .count()
    )
    assert set(action_counts.collect()) == {
        (None, "kept", 1),
        (SATURDAY, "kept", 199),
        (SATURDAY, "updated", 1),
    }


def test_refresh_adds_and_removes_route_days(spark, output):
    traffic = make_traffic(spark, THREE_DAYS[1:])
    extraction.extract_profiles(traffic, output)
    late_uploads.store_detections(traffic.raw, output)
    monday_dir = extraction.profile_table(spark, output).folder_of(MONDAY)
    monday_files = list_data_files(monday_dir)
    assert read_stored_rows(spark, output) == [(SUNDAY,), (MONDAY,)]

    late_df = make_late_detections_df(
        spark, THREE_DAYS[:1] + make_detection_rows(SUNDAY, [("A", 101, 25.0, 0.0)])
    )
    assert late_uploads.refresh_profiles(
        late_df, traffic.network, LONG_WEEKEND, output
    ) == [SATURDAY, SUNDAY]
    assert read_stored_rows(spark, output) == [(SATURDAY,), (MONDAY,)]
    assert list_data_files(monday_dir) == monday_files


def test_update_corridors_is_idempotent(spark, output):
    corridors.store_corridors(make_three_sensor_network(spark).corridors, output)
    Path(output, "corridors/000002").mkdir()
    csv_text = f"{','.join(HEADER_NAMES.values())}\n102,,,,1,1\n103,,,,2,2\n"
    files = make_df(
        spark,
        [("Corridor_M.csv", csv_text), ("Corridor_X.csv", "left\n1\n")],
        SCHEMAS["corridor_files"],
    )
    assert collect_sorted_tuples(
        corridors.update_corridors(files, output),
        "direction",
        "from_node",
        "to_node",
        "status",
    ) == [
        ("left", 101, 102, "removed"),
        ("left", 102, 103, "moved"),
        ("right", 102, 101, "removed"),
        ("right", 102, 103, "added"),
        ("right", 103, 102, "removed"),
    ]
    assert (
        collect_sorted_tuples(corridors.update_corridors(files, output), "status")
        == [("same",)] * 2
    )
    quarantined_df = load_table(spark, output, "quarantine/corridor_records")
    assert collect_sorted_tuples(quarantined_df) == [
        ("Corridor_X.csv", "left", "missing_column")
    ]


def test_incomplete_route_days_are_reported_and_exported_only_on_request(spark, output):
    profiles = extraction.extract_profiles(
        make_traffic(spark, make_single_trip_rows(SATURDAY)), output
    )
    export_dir = Path(extraction.export_series(profiles, output), "Sat")
    assert [file.name for file in export_dir.glob("[!.]*")] == ["route_M_left_Sat.csv"]
    assert collect_sorted_tuples(
        load_table(spark, output, "reports/incomplete_route_days")
    ) == [("M", "right", SATURDAY, 2)]

    extraction.export_series(profiles, output, first_slot=61, complete_only=False)
    first_lines = [
        file.read_text().splitlines()[1] for file in sorted(export_dir.glob("[!.]*"))
    ]
    assert first_lines == ["07/01/2017 05:05,6,0.25", "07/01/2017 05:05,6,0.0"]


def test_rerun_removes_stale_profile_files_only_in_its_period(spark, output):
    def export_and_count_rows(rows: list[tuple], period: Period) -> list[tuple]:
        curves = (
            make_traffic(spark, rows, period)
            .route_curves()
            .filter("direction = 'left'")
        )
        write_profile_files(
            curves.withColumn("corridor", lit("C:north")), output, period
        )
        return collect_sorted_tuples(
            read_profile_files(spark, output).groupBy("file_path").count()
        )

    expected = [(f"Corridor_C:north_left/01_0{day}_17.csv", 289) for day in (7, 8, 9)]
    assert export_and_count_rows(THREE_DAYS, LONG_WEEKEND) == expected
    assert (
        export_and_count_rows(THREE_DAYS[:5], Period(SATURDAY, SUNDAY)) == expected[::2]
    )


def test_wide_profile_has_one_column_per_link(spark):
    traffic = make_traffic(
        spark,
        make_detection_rows(
            SATURDAY,
            [("A", 101, 8.0, 0.0), ("A", 102, 8.25, 0.0), ("B", 103, 9.0, 0.0)],
        ),
    )
    wide_df = wide_profile(traffic.route_curves(), traffic.network, "M", "left")
    assert wide_df.columns == [
        "slot",
        "101_102",
        "102_103",
        "total_h",
        "service_date",
        "day_of_week",
    ]
    assert collect_sorted_tuples(wide_df) == [
        (slot, 0.25, None, 0.25, SATURDAY, 6) for slot in range(289)
    ]
    assert collect_sorted_tuples(
        extraction.wide_route_profile(traffic, "M", "left")
    ) == collect_sorted_tuples(wide_df)
    assert extraction.wide_route_profile(traffic, "nowhere", "left").isEmpty()
