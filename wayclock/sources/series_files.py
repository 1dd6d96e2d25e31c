"""Model input files: one CSV file of travel times per route and weekday."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from wayclock.functions import csv_text
from wayclock.functions.arrays import with_pushdown_barrier
from wayclock.functions.clock import (
    FIRST_DAYTIME_SLOT,
    HOUR_US,
    fits_micros,
    slot_label,
)
from wayclock.functions.dates import (
    WEEKDAYS,
    parse_stamp,
    second_of_day,
    weekday_number,
)
from wayclock.functions.file_names import (
    source_file_name,
    series_file_name,
    series_file_route,
    series_file_weekday,
)
from wayclock.operators.skew import as_lookup
from wayclock.sources import storage
from wayclock.sources.exports import Export
from wayclock.sources.text_files import ANY_LOCAL_NAME

# Series file header, and the date format used when writing.
HEADER = "Date,Day_of_week,Travel_time"
DATE_FORMAT = "dd/MM/yyyy"

LINE_SCHEMA = "line_id bigint, source_file string, date_text string, day_of_week string, travel_time double"


@dataclass(frozen=True)
class SeriesSelection:
    """Requested files or folders, split into existing and missing paths."""

    paths: list[str]
    missing: list[str]


def select_series_files(
    spark: SparkSession,
    folder: str,
    routes: Sequence[str] | None = None,
    weekdays: Sequence[str] | None = None,
) -> SeriesSelection:
    """Find the files for the given routes and weekdays, defaulting to all files in the folder."""
    if unknown := set(weekdays or ()) - set(WEEKDAYS):
        raise ValueError(
            f"weekdays must be among {', '.join(WEEKDAYS)}, not {', '.join(sorted(unknown))}"
        )
    if routes is None and weekdays is None:
        requested_paths = [folder]
    elif routes is None:
        requested_paths = [f"{folder}/{weekday}" for weekday in weekdays]
    else:
        combinations = itertools.product(weekdays or WEEKDAYS, routes)
        requested_paths = [
            f"{folder}/{weekday}/route_{route}_{weekday}.csv"
            for weekday, route in combinations
        ]
    existing_paths = {path for path in requested_paths if storage.exists(spark, path)}
    return SeriesSelection(
        sorted(existing_paths), sorted(set(requested_paths) - existing_paths)
    )


def read_series_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the data lines of series files into the ``LINE_SCHEMA`` columns plus ``stray_text``.

    Columns are resolved by name from each file's header, so any order and extra columns are allowed. If a header
    lacks the date or travel time column, the file's lines are returned unparsed in ``stray_text``. Blank lines
    and repeated headers are skipped.

    When a file has no times, only line order identifies its data points. ``line_id`` is therefore assigned
    at scan time, as a struct that sorts in line order even when a file is split across tasks or is a folder
    of part files.
    """
    raw_lines = spark.read.options(**ANY_LOCAL_NAME).text(
        list(paths), pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    line_id = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    ).alias("line_id")
    line = col("value")
    column_names = HEADER.split(",")

    header_candidates = raw_lines.filter(line.contains(column_names[-1])).select(
        "_metadata.file_path", line_id, line
    )
    header_names = csv_text.fields(csv_text.without_byte_order_mark(col("header")))
    headers = (
        header_candidates.groupBy("file_path")
        .agg(min_by(line, "line_id").alias("header"))
        .withColumns(
            {
                name: array_position(header_names, name).cast("int") - 1
                for name in column_names
            }
        )
        .filter((col("Date") >= 0) & (col("Travel_time") >= 0))
    )
    date_text, day_of_week, travel_time = (
        csv_text.unquoted(get("fields", name)) for name in column_names
    )
    return (
        raw_lines.select(
            "_metadata.file_path",
            line_id,
            source_file_name().alias("source_file"),
            line,
        )
        .join(as_lookup(headers), "file_path", "left")
        .filter((trim(line) != "") & ~line.eqNullSafe(col("header")))
        .withColumn("fields", with_pushdown_barrier(csv_text.raw_fields(line)))
        .select(
            "line_id",
            "source_file",
            date_text.alias("date_text"),
            day_of_week.alias("day_of_week"),
            travel_time.try_cast("double").alias("travel_time"),
            when(col("header").isNull(), line).alias("stray_text"),
        )
    )


def parse_series_lines(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add ``route_id``, ``weekday``, ``service_date``, ``second_of_day`` and a rejection ``reason``.

    The reason is the first failed check among ``file_name``, ``header``, ``date`` and ``travel_time``, or null.
    Route and weekday are derived from the file name only. For ``date_format``, see ``dates.parse_stamp``.
    """
    source_file = col("source_file")
    timestamp = col("stamp")
    has_invalid_header = (
        col("stray_text").isNotNull() if "stray_text" in lines.columns else lit(False)
    )
    reason = (
        when(col("route_id") == "", "file_name")
        .when(has_invalid_header, "header")
        .when(timestamp.isNull(), "date")
        .when(~fits_micros(col("travel_time"), HOUR_US), "travel_time")
    )
    return (
        lines.withColumn(
            "route_id", with_pushdown_barrier(series_file_route(source_file))
        )
        .withColumn(
            "stamp", with_pushdown_barrier(parse_stamp(col("date_text"), date_format))
        )
        .select(
            *lines.columns,
            "route_id",
            series_file_weekday(source_file).alias("weekday"),
            timestamp.cast("date").alias("service_date"),
            second_of_day(timestamp).alias("second_of_day"),
            reason.alias("reason"),
        )
    )


def write_series_files(
    daily_series: DataFrame, folder: str, first_slot: int = FIRST_DAYTIME_SLOT
) -> int:
    """Export daytime values (one input row per day), replacing all current series files; return the file count."""
    day = col("service_date")

    def format_line(travel_h: Column, pos: Column) -> Column:
        timestamp = concat_ws(
            " ", F.date_format(day, DATE_FORMAT), slot_label(pos + first_slot)
        )
        return concat_ws(",", timestamp, weekday_number(day), travel_h)

    chunks = daily_series.select(
        series_file_name(col("route_id"), col("weekday")).alias("file_path"),
        day,
        concat_ws("\n", transform("observed_h", format_line)).alias("text"),
    )
    return Export(daily_series.sparkSession, folder).write(
        chunks, lit(True), ["service_date"], HEADER
    )


def read_exported_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_series_files`` as numbered data lines. Each file holds one day per week."""
    lines = array_remove(split(substr("file_text", lit(len(HEADER) + 1)), "\n"), "")
    fields = split("line", ",")
    return (
        Export(spark, folder)
        .read()
        .select("file_path", posexplode(lines).alias("line_no", "line"))
        .select(
            "file_path",
            col("line_no").cast("bigint"),
            fields[0].alias("date_text"),
            fields[1].alias("day_of_week"),
            fields[2].cast("double").alias("travel_time"),
        )
    )
