"""Boundary-value tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct, when

from tests.building import make_df
from wayclock.functions import clock, dates, file_names, geo, numbers
from wayclock.period import Period


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert (
        dict(
            zip(
                cases,
                (row[0] for row in input_df.select(column_fn(col("value"))).collect()),
            )
        )
        == cases
    )


def test_to_slot_rounds_up_to_five_minute_boundary(spark):
    cases = {
        -0.5: 0,
        0.0: 0,
        1 / 3600: 1,
        8.0: 96,
        8 + 1 / 3600: 97,
        485 / 60: 97,
        23.95: 288,
        23.99999999999: 288,
    }
    assert_maps(
        spark,
        lambda hours: clock.to_slot(clock.to_micros(hours, clock.HOUR_US)),
        "double",
        cases,
    )


def test_fits_micros_rejects_null_non_finite_and_overflowing_values(spark):
    cases = {
        None: False,
        math.nan: False,
        -math.inf: False,
        2.6e9: False,
        -2.5e9: True,
        0.0: True,
    }
    assert_maps(
        spark, lambda hours: clock.fits_micros(hours, clock.HOUR_US), "double", cases
    )


def test_slot_labels(spark):
    assert_maps(
        spark,
        clock.slot_label,
        "int",
        {0: "00:00", 73: "06:05", 252: "21:00", 288: "24:00"},
    )


def test_decimals_are_parsed_strictly(spark):
    valid = {"8.5": 8.5, " -.5 ": -0.5, "+5.": 5.0, "1.2E2": 120.0}
    invalid = [
        "",
        ".",
        "1e",
        "12d",
        "inf",
        "Infinity",
        "0x10",
        "1e999",
        "8,5",
        "\t8",
        "8\n",
        "٨",
    ]
    assert_maps(spark, numbers.parse_decimal, "string", valid | dict.fromkeys(invalid))


def test_integers_are_parsed_without_precision_loss(spark):
    valid = {
        "101": 101,
        " 101.00 ": 101,
        "1.01e2": 101,
        "1010E-1": 101,
        "-0.0": 0,
        "0e999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "101.5",
        "1e-30",
        "1e-999999999",
        "101." + "0" * 50 + "1",
        "9223372036854775808",
        "1e19",
        "N101",
    ]
    assert_maps(spark, numbers.parse_whole, "string", valid | dict.fromkeys(invalid))


def test_series_timestamps_are_parsed_day_first(spark):
    valid = {
        "7/1/2017": datetime(2017, 1, 7),
        "07/01/2017 6:05": datetime(2017, 1, 7, 6, 5),
        "1/10/2017 02:30:59": datetime(2017, 10, 1, 2, 30, 59),
    }
    invalid = [
        None,
        "",
        "7/1/17",
        "1/13/2017",
        "29/2/2017",
        "7/1/0000",
        "2017-01-07",
        "7/1/2017 24:00",
        "7/1/2017 ",
    ]
    assert_maps(spark, dates.parse_stamp, "string", valid | dict.fromkeys(invalid))


def test_holiday_dates_must_be_zero_padded(spark):
    cases = {
        "29/02/2016": date(2016, 2, 29),
        "4/3/2017": None,
        "21/01/2017 ": None,
        "31/04/2017": None,
    }
    assert_maps(spark, dates.parse_padded_date, "string", cases)


def test_log_file_date_parses_only_valid_file_names(spark):
    valid = {
        file_names.log_file_name(day): day
        for day in Period(date(2016, 1, 1), date(2016, 12, 31)).days()
    }
    invalid = [
        "2017_1_BTdata/Datajan07.csv",
        "2017_3_BTdata/Datajan2.csv",
        "2017_2_BTdata/Datafeb30.csv",
        "",
    ]
    assert "2016_1_BTdata/Datajan7.csv" in valid
    assert_maps(
        spark, file_names.log_file_date, "string", valid | dict.fromkeys(invalid)
    )


def test_series_file_suffix_must_match_weekday_directory(spark):
    cases = {
        "Sat/route_M_left_Sat.csv": "M_left",
        "Sun/route_2_Mon.csv": "",
        "Sat/route_2_Sat_old.csv": "",
    }
    assert_maps(spark, file_names.series_file_route, "string", cases)


def test_great_circle_distance(spark):
    def distance_from_origin(longitude):
        point = when(
            longitude.isNotNull(),
            struct(longitude.alias("longitude"), lit(0.0).alias("latitude")),
        )
        return geo.great_circle_km(
            struct(lit(0.0).alias("longitude"), lit(0.0).alias("latitude")), point
        )

    cases = {
        0.0: 0.0,
        180.0: pytest.approx(math.pi * 6371),
        -1.0: pytest.approx(111.19493),
        None: None,
    }
    assert_maps(spark, distance_from_origin, "double", cases)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2017, 1, 2), date(2017, 1, 1))
