"""Profile exports: one wide CSV file per route and day, with a line per slot and a column per link."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    date_format,
    element_at,
    explode,
    lit,
    nullif,
    size,
    split,
    substring_index,
    transform,
)

from wayclock.functions.dates import weekday_number
from wayclock.functions.file_names import profile_file_name
from wayclock.period import Period
from wayclock.sources.exports import Export

# Header names that follow the link columns, and the format of the Date column.
TRAILING_HEADER = ("Total_travel_time", "Date", "Day")
DATE_FORMAT = "MM/dd/yy"


def write_profile_files(curves: DataFrame, folder: str, period: Period) -> int:
    """Export route curves, replacing the period's current files, and return the number of files.

    Link columns differ by route. They are kept in an array until each line is formatted, so that
    a single job can write all routes.
    """
    day = col("service_date")

    def format_line(total_h: Column, slot: Column) -> Column:
        link_hours = transform(
            "links", lambda link: coalesce(link.curve[slot].cast("string"), lit(""))
        )
        return concat_ws(",", slot, link_hours, total_h, col("labels"))

    header = concat_ws(
        ",", lit("slot"), col("links.link_name"), *map(lit, TRAILING_HEADER)
    )
    labelled = curves.withColumn(
        "labels", concat_ws(",", date_format(day, DATE_FORMAT), weekday_number(day))
    )
    files = labelled.select(
        profile_file_name(col("corridor"), col("direction"), day).alias("file_path"),
        concat_ws("\n", header, transform("total_curve", format_line)).alias("text"),
    )
    is_in_period = substring_index("file_path", "/", -1).isin(
        [f"{day:%m_%d_%y}.csv" for day in period.days()]
    )
    return Export(curves.sparkSession, folder).write(files, is_in_period)


def read_profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export as one row per data line, with link names and travel times as arrays."""

    def get_link_fields(fields: Column) -> Column:
        return F.slice(fields, 2, size(fields) - 1 - len(TRAILING_HEADER))

    lines = array_remove(split("file_text", "\n"), "")
    fields = split("line", ",")
    return (
        Export(spark, folder)
        .read()
        .select(
            "file_path",
            get_link_fields(split(lines[0], ",")).alias("link_names"),
            F.slice(lines, 2, size(lines)).alias("data_lines"),
        )
        .withColumn("line", explode("data_lines"))
        .select(
            "file_path",
            fields[0].cast("int").alias("slot"),
            "link_names",
            transform(
                get_link_fields(fields),
                lambda hours: nullif(hours, lit("")).cast("double"),
            ).alias("link_hours"),
            element_at(fields, -3).cast("double").alias("total_h"),
            element_at(fields, -2).alias("date_label"),
            element_at(fields, -1).alias("day_label"),
        )
    )
