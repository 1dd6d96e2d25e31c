"""Tests for table and text file I/O: round trips and partition-level overwrites on reruns."""

import csv
import io
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.building import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    list_data_files,
    make_days_df,
    make_df,
    make_days_with_peak,
    collect_sorted_tuples,
)
from wayclock.operators.series import full_days
from wayclock.sources import series_files, storage
from wayclock.sources.corridor_lists import (
    HEADER_NAMES,
    parse_corridor_files,
    read_corridor_files,
)
from wayclock.sources.quarantine import filter_accepted
from wayclock.sources.tables import DatePartitionedTable

SCHEMA = "service_date date, value int"


@pytest.fixture
def table(spark, output) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, output, SCHEMA)
    table.replace(
        make_df(spark, [(SATURDAY, 1), (SUNDAY, 2), (MONDAY, 3), (None, 4)], SCHEMA), []
    )
    return table


def test_missing_table_is_read_with_declared_schema(spark, output):
    assert DatePartitionedTable(spark, output, SCHEMA).read().dtypes == [
        ("service_date", "date"),
        ("value", "int"),
    ]


def test_replace_clears_listed_partitions_without_rows_and_preserves_others(
    spark, table
):
    monday_files = list_data_files(table.folder_of(MONDAY))
    table.replace(make_df(spark, [(SATURDAY, 10)], SCHEMA), [SATURDAY, SUNDAY, None])
    assert collect_sorted_tuples(table.read()) == [(SATURDAY, 10), (MONDAY, 3)]
    assert collect_sorted_tuples(
        spark.read.parquet(table.path), "service_date", "value"
    ) == [(SATURDAY, 10), (MONDAY, 3)]
    assert list_data_files(table.folder_of(MONDAY)) == monday_files


def test_interrupted_revision_is_recovered_by_next_revision(spark, table, monkeypatch):
    def fail_during_overwrite(self, df):
        monkeypatch.undo()
        table.replace(make_df(spark, [], SCHEMA), [SATURDAY])
        raise InterruptedError

    monkeypatch.setattr(
        DatePartitionedTable, "overwrite_partitions", fail_during_overwrite
    )
    with pytest.raises(InterruptedError):
        table.revise(
            [SATURDAY, SUNDAY], lambda df: df.withColumn("value", col("value") * 10)
        )
    table.revise([MONDAY], lambda df: df)
    assert collect_sorted_tuples(table.read(), "value") == [(3,), (4,), (10,), (20,)]


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert storage.create_scratch_folder(spark, "test").startswith(
        f"{storage.get_shared_folder(spark)}/test-"
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_spark)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\né', max_size=6), max_size=4), min_size=15, max_size=30
    )
)
def test_corridor_parser_round_trips_csv_writer_output(spark, street_lists):
    files, expected = [], []
    for file_index, streets in enumerate(street_lists):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, sorted(HEADER_NAMES.values(), reverse=file_index % 2 == 0)
        )
        writer.writeheader()
        for node_id, street in enumerate(streets):
            writer.writerow(
                {
                    HEADER_NAMES["node_id"]: node_id,
                    HEADER_NAMES["street_near_by"]: street,
                }
            )
            expected.append((f"{file_index:02d}", node_id, street or None, None))
        files.append((f"Corridor_{file_index:02d}.csv", buffer.getvalue()))
    parsed_df = parse_corridor_files(
        make_df(spark, files, "source_file string, file_text string")
    )
    assert (
        collect_sorted_tuples(
            parsed_df, "corridor", "node_id", "street_near_by", "reason"
        )
        == expected
    )


def test_parses_long_field_with_escaped_quotes(spark):
    street = 'a"' * 50_000
    text = f'\N{BYTE ORDER MARK}{",".join(HEADER_NAMES.values())}\n1,,,"{street.replace(chr(34), chr(34) * 2)}",,\n'
    parsed_df = parse_corridor_files(
        make_df(
            spark, [("Corridor_M.csv", text)], "source_file string, file_text string"
        )
    )
    assert collect_sorted_tuples(parsed_df, "street_near_by", "reason") == [
        (street, None)
    ]


def test_missing_corridor_folder_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        read_corridor_files(spark, output)


def test_series_files_round_trip(spark, output):
    days = make_days_with_peak("M_left", 3)
    series_files.write_series_files(make_days_df(spark, days), output)
    lines_df = filter_accepted(
        series_files.parse_series_lines(series_files.read_series_lines(spark, [output]))
    )
    assert collect_sorted_tuples(full_days(lines_df)) == days


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    values = [float(value * 37 % 180) for value in range(180)]
    (tmp_path / "Sat").mkdir()
    (tmp_path / "Sat/route_2_Sat.csv").write_text(
        series_files.HEADER + "".join(f"\n7/1/2017,6,{v}" for v in values)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)
    try:
        lines_df = series_files.read_series_lines(spark, [str(tmp_path)])
        assert lines_df.select(spark_partition_id()).distinct().count() > 5
        assert collect_sorted_tuples(
            full_days(series_files.parse_series_lines(lines_df)), "observed_h"
        ) == [(values,)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_series_columns_are_resolved_by_header_name(spark, tmp_path):
    assert series_files.read_series_lines(spark, []).count() == 0
    assert series_files.read_series_lines(spark, [str(tmp_path)]).count() == 0
    (tmp_path / "route_2_Sat.csv").write_text(
        "Travel_time,note,Day_of_week,Date\n0.25,wet,6,7/1/2017\n"
    )
    lines_df = series_files.read_series_lines(spark, [str(tmp_path)])
    assert collect_sorted_tuples(lines_df, "date_text", "travel_time") == [
        ("7/1/2017", 0.25)
    ]
