"""Tests for importing series files with different headers and date formats. All file contents are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.building import SATURDAY, make_df, collect_sorted_tuples
from wayclock.cli import main
from wayclock.functions.dates import parse_day_first
from wayclock.sources.tables import load_table


def write_input_files(input_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)
    return str(input_dir)


def test_dates_are_parsed_day_first_and_require_consistent_separators(spark):
    valid_dates = {
        "7/1/2017": datetime(2017, 1, 7),
        "07-01-17 6:05": datetime(2017, 1, 7, 6, 5),
        "1.10.17 2:30:59": datetime(2017, 10, 1, 2, 30, 59),
        "12/11/99": datetime(2099, 11, 12),
        "29.2.00": datetime(2000, 2, 29),
    }
    invalid_dates = [
        None,
        "",
        "7/1-2017",
        "7/1/017",
        "1-13-17",
        "29.2.17",
        "2017-01-07",
        "7.1.17 6.05",
        "7.1.17 24:00",
    ]
    input_df = make_df(
        spark, [(text,) for text in [*valid_dates, *invalid_dates]], "text string"
    )
    assert (
        dict(input_df.select("text", parse_day_first(col("text"))).collect())
        == dict.fromkeys(invalid_dates) | valid_dates
    )
    with pytest.raises(ValueError, match="date forms"):
        parse_day_first(col("text"), ["m/d/yy"])


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, output):
    files = {
        "Sat/route_a_Sat.csv": '\ufeffTravel_time,Note,"Date",Day_of_week\r\n0.5,"x,y",7.1.17,6\r\n\r\n1d,,7.1.17\r\n1',
        "Sat/route_b_Sat.csv": "Date,Travel_time\n7.1.17,0.5\nDate,Travel_time\n",
        "Sat/route_c_Sat.csv": "Date,Day_of_week,Travel_time\n7/1/2017,6,0.5\n",
        "Sat/route_d_Sat.csv": "",
        "Sat/notes.csv": "Remark\nnone\n",
    }
    main(
        [
            "import-series",
            "--series",
            write_input_files(tmp_path / "in", files),
            "--output",
            output,
            "--date-forms",
            "d.m.yy",
        ]
    )
    assert collect_sorted_tuples(load_table(spark, output, "imported_series")) == [
        ("a", "Sat", 0, SATURDAY, 0, 0.5)
    ]
    assert collect_sorted_tuples(
        load_table(spark, output, "quarantine/series_exports"),
        "source_file",
        "line_no",
        "reason",
    ) == [
        ("Sat/notes.csv", 0, "file_name"),
        ("Sat/route_a_Sat.csv", 1, "value"),
        ("Sat/route_a_Sat.csv", 2, "date"),
        ("Sat/route_b_Sat.csv", 0, "header"),
        ("Sat/route_b_Sat.csv", 1, "header"),
        ("Sat/route_c_Sat.csv", 0, "date"),
    ]
