"""Reader for daily sensor logs: headerless lines of ``record_id,mac_id,node_id,date_text,time_h,duration_s``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, left, length, lit, nullif, size, split, when

from wayclock.functions.arrays import with_pushdown_barrier
from wayclock.functions.clock import HOUR_US, SECOND_US, fits_micros
from wayclock.functions.file_names import log_file_name, source_file_name
from wayclock.functions.numbers import is_malformed, parse_decimal, parse_whole
from wayclock.period import Period
from wayclock.sources import storage
from wayclock.sources.quarantine import filter_accepted, filter_rejected
from wayclock.sources.tables import empty_table

LOG_SCHEMA = (
    "service_date date, record_id string, mac_id string, node_id bigint, date_text string, time_h double, "
    "duration_s double"
)

_N_FIELDS = 6

# Fast path: nearly all lines match this pattern, and a match guarantees that the line is well-formed.
_SHORT_NUMBER_PATTERN = r"[0-9]{1,9}+(?:\.[0-9]*+)?+"
_VALID_LINE_FAST_PATTERN = rf"\A[^,]*+,[^,]*+,[0-9]{{1,18}}+,[^,]*+,{_SHORT_NUMBER_PATTERN},{_SHORT_NUMBER_PATTERN}\z"


def list_logged_days(spark: SparkSession, folder: str, period: Period) -> list[date]:
    """Return the days in a period that have a log file. Only the period's month folders are listed."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder of daily logs at {folder}")
    months = {log_file_name(day).partition("/")[0] for day in period.days()}
    existing_files = {
        f"{month}/{name}"
        for month in months
        for name in storage.list_names(spark, f"{folder}/{month}")
    }
    return [day for day in period.days() if log_file_name(day) in existing_files]


def read_log_lines(spark: SparkSession, folder: str, days: Iterable[date]) -> DataFrame:
    """Read the given days' logs as ``source_file`` and ``line_text``, in a single scan that splits large files.

    Lines may end in LF or CRLF. A log may also be a folder of part files under the log's name.
    """
    paths = [f"{folder}/{log_file_name(day)}" for day in days]
    if not paths:
        return empty_table(spark, "source_file string, line_text string")
    line = col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return spark.read.text(paths, lineSep="\n").select(
        source_file_name().alias("source_file"), line_text.alias("line_text")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with the ``LOG_SCHEMA`` columns added.

    ``lines`` must have ``line_text`` and its file's ``service_date``, which is null if the file name has no valid date.
    """
    return filter_accepted(_parse_lines(lines))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that fail validation, with ``n_fields`` and a rejection ``reason`` added.

    The reason is the first failed check among ``file_name``, ``field_count``, ``node_id``, ``time`` and ``duration``.
    """
    candidates = lines.filter(
        ~col("line_text").rlike(_VALID_LINE_FAST_PATTERN) | col("service_date").isNull()
    )
    return filter_rejected(_parse_lines(candidates)).select(
        *lines.columns, "n_fields", "reason"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-empty lines. Log fields are never quoted, so every comma is a delimiter."""
    record_id, mac_id, node, date_text, time, duration = (
        get("fields", i) for i in range(_N_FIELDS)
    )
    time_h = col("time_h")
    duration_s = col("duration_s")
    reason = (
        when(col("service_date").isNull(), "file_name")
        .when(size("fields") != _N_FIELDS, "field_count")
        .when(is_malformed(node, col("node_id")), "node_id")
        .when(is_malformed(time, when(fits_micros(time_h, HOUR_US), time_h)), "time")
        .when(
            is_malformed(
                duration, when(fits_micros(duration_s, SECOND_US), duration_s)
            ),
            "duration",
        )
    )
    str_cols = {"record_id": record_id, "mac_id": mac_id, "date_text": date_text}
    return (
        lines.filter(col("line_text") != "")
        .withColumn("fields", with_pushdown_barrier(split("line_text", ",")))
        .withColumn("node_id", with_pushdown_barrier(parse_whole(node)))
        .withColumn("time_h", with_pushdown_barrier(parse_decimal(time)))
        .withColumn("duration_s", with_pushdown_barrier(parse_decimal(duration)))
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumns(
            {name: nullif(c, lit("")) for name, c in str_cols.items()}
            | {"n_fields": size("fields")}
        )
        .drop("fields")
    )
