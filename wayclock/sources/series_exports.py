"""Reader for series files exported by other tools, with varying headers and date formats."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    first,
    get,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    trim,
    when,
)

from wayclock.functions import csv_text
from wayclock.functions.arrays import with_pushdown_barrier
from wayclock.functions.clock import HOUR_US, fits_micros
from wayclock.functions.dates import parse_day_first, second_of_day
from wayclock.functions.file_names import (
    source_file_name,
    series_file_route,
    series_file_weekday,
)
from wayclock.functions.numbers import parse_decimal
from wayclock.operators.skew import as_lookup
from wayclock.sources.series_files import HEADER
from wayclock.sources.storage import materialize_as_parquet
from wayclock.sources.text_files import ANY_LOCAL_NAME

# Identifies an input split: the byte range of a file that one task scans.
_SPLIT_KEY = ["source_file", "file_path", "file_block_start"]


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV data lines as ``source_file``, zero-based ``line_no``, ``line_text`` and ``places``.

    A file's first line is its header, and ``places`` holds the index of each required column in it, or -1 if
    missing. Blank lines are skipped, and multiline fields are not supported. A file may be a folder of part files.

    Lines are never shuffled, regardless of file size: one summary row per split provides the header and the
    split's line offset.
    """
    raw_lines = spark.read.options(**ANY_LOCAL_NAME).text(
        folder, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    non_blank_lines = raw_lines.filter(trim("value") != "").select(
        source_file_name().alias("source_file"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
        col("value").alias("line_text"),
    )
    lines = materialize_as_parquet(non_blank_lines, "exports")
    return (
        lines.join(as_lookup(_summarize_splits(lines)), _SPLIT_KEY)
        .filter(col("row") >= col("first_row"))
        .withColumn("line_no", col("lines_before") + col("row") - col("first_row"))
        .select("source_file", "line_no", "line_text", "places")
    )


def parse_export_lines(lines: DataFrame, date_formats: Collection[str]) -> DataFrame:
    """Add ``route_id``, ``weekday``, ``service_date``, ``second_of_day``, ``travel_time`` and a rejection ``reason``.

    The reason is the first failed check among ``file_name``, ``header``, ``date`` and ``value``, or null.
    """
    date_text, hours = (
        csv_text.unquoted(get("fields", col("places")[name]))
        for name in ("Date", "Travel_time")
    )
    timestamp = col("stamp")
    reason = (
        when(col("route_id") == "", "file_name")
        .when(least(*(col("places")[name] for name in HEADER.split(","))) < 0, "header")
        .when(timestamp.isNull(), "date")
        .when(~fits_micros(col("travel_time"), HOUR_US), "value")
    )
    return (
        lines.withColumn(
            "route_id", with_pushdown_barrier(series_file_route(col("source_file")))
        )
        .withColumn(
            "fields", with_pushdown_barrier(csv_text.raw_fields(col("line_text")))
        )
        .withColumn(
            "stamp", with_pushdown_barrier(parse_day_first(date_text, date_formats))
        )
        .withColumn("travel_time", with_pushdown_barrier(parse_decimal(hours)))
        .select(
            *("source_file", "line_no", "line_text", "route_id"),
            series_file_weekday(col("source_file")).alias("weekday"),
            timestamp.cast("date").alias("service_date"),
            second_of_day(timestamp).alias("second_of_day"),
            "travel_time",
            reason.alias("reason"),
        )
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ``first_row`` of data, line offset (``lines_before``) and column indexes (``places``)."""
    file_window = Window.partitionBy("source_file", "file_path").orderBy(
        "file_block_start"
    )
    series_window = Window.partitionBy("source_file").orderBy(
        "file_path", "file_block_start"
    )
    n_headers = (row_number().over(file_window) == 1).cast("int")
    header = csv_text.fields(csv_text.without_byte_order_mark(col("header")))
    column_indexes = (
        (array_position(header, name).cast("int") - 1).alias(name)
        for name in HEADER.split(",")
    )
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("row").alias("row"), count("*").alias("n_lines"))
        .transform(as_lookup)
        .join(lines, [*_SPLIT_KEY, "row"])
        .select(
            *_SPLIT_KEY,
            (col("row") + n_headers).alias("first_row"),
            (col("n_lines") - n_headers).alias("n_lines"),
            first("line_text").over(file_window).alias("header"),
        )
        .select(
            *_SPLIT_KEY,
            "first_row",
            (F.sum("n_lines").over(series_window) - col("n_lines")).alias(
                "lines_before"
            ),
            struct(*column_indexes).alias("places"),
        )
    )
