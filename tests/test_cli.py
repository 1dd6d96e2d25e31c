"""Tests for running jobs from the CLI on raw input files. All file contents are synthetic."""

from pathlib import Path

import pytest

from tests.building import SATURDAY, nth_saturday, collect_sorted_tuples
from wayclock.cli import main
from wayclock.functions.file_names import log_file_name
from wayclock.sources.corridor_lists import HEADER_NAMES
from wayclock.sources.tables import load_table


def run_cli(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def delivery(spark, tmp_path) -> Path:
    input_dir = tmp_path / "delivery"
    (input_dir / log_file_name(SATURDAY)).parent.mkdir(parents=True)
    for week in range(3):
        (input_dir / log_file_name(nth_saturday(week))).write_text(
            f"1,A,101,,8,0\n2,A,102,,{8.25 + week / 8},0\n"
        )
    (input_dir / "Corridor_M.csv").write_text(
        f"{','.join(HEADER_NAMES.values())}\n101,,,,1,2\n102,,,,2,1\n"
    )
    (input_dir / "holidays.csv").write_text(
        "date_text,holiday_list,holiday_name\n14/01/2017,show,Made-up Show\n"
    )
    return input_dir


def test_extract_files_writes_one_wide_file_per_route_and_day(delivery, output):
    for _ in range(2):
        run_cli(
            "extract-files",
            logs=delivery,
            corridor_lists=delivery,
            start=SATURDAY,
            end=SATURDAY,
            output=output,
        )
    left, right = sorted(Path(output, "profile_files").glob("[!_]*/[!.]*"))
    assert left.relative_to(output) == Path(
        "profile_files/Corridor_M_left/01_07_17.csv"
    )
    assert left.read_text().splitlines() == [
        "slot,101_102,Total_travel_time,Date,Day",
        *(f"{slot},0.25,0.25,01/07/17,6" for slot in range(289)),
    ]
    assert right.read_text().splitlines()[:2] == [
        "slot,102_101,Total_travel_time,Date,Day",
        "0,,0.0,01/07/17,6",
    ]


def test_each_job_consumes_upstream_output(spark, delivery, output):
    period = {"start": SATURDAY, "end": nth_saturday(2)}
    run_cli("load-corridors", corridor_lists=delivery, output=output)
    run_cli("ingest-logs", logs=delivery, output=output, **period)
    run_cli(
        "extract", detections=f"{output}/landed_detections", output=output, **period
    )
    run_cli("export-series", output=output)
    inputs = {"series": f"{output}/series_files", "holidays": delivery / "holidays.csv"}
    run_cli("score", routes="M_left", max_epochs=2, output=output, **inputs)

    points = load_table(spark, output, "point_scores").filter("abs_error_h >= 0")
    assert collect_sorted_tuples(points.groupBy("travel_time", "holiday").count()) == [
        (0.25, 0, 180),
        (0.375, 1, 180),
        (0.5, 0, 180),
    ]
    expected_counts = {
        "loss_history": 2,
        "error_histograms": 21,
        "error_densities": 100,
        "cross_errors": 540,
    }
    assert {
        name: load_table(spark, output, name).count() for name in expected_counts
    } == expected_counts
    assert load_table(spark, output, "reports/missing_series").count() == 6


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["--list-queries"])
    assert "route_travel_times" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run_cli("query", name="nothing", data="anywhere")
    assert "invalid choice: 'nothing'" in capsys.readouterr().err
