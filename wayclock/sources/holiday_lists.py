"""Reader for the public, show and special holiday lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from wayclock.functions.dates import parse_padded_date, weekday_name
from wayclock.sources.quarantine import filter_accepted

HOLIDAY_SCHEMA = "date_text string, holiday_list string, holiday_name string"


def read_holiday_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read holiday entries from CSV files with the header ``date_text,holiday_list,holiday_name``."""
    return spark.read.csv(
        path, schema=HOLIDAY_SCHEMA, header=True, enforceSchema=False, escape='"'
    )


def parse_holiday_entries(entries: DataFrame) -> DataFrame:
    """Add ``holiday_date``, setting ``reason`` to ``date`` unless the text is a valid date in strict ``dd/mm/yyyy``."""
    parsed = entries.withColumn("holiday_date", parse_padded_date(col("date_text")))
    return parsed.withColumn("reason", when(col("holiday_date").isNull(), "date"))


def build_holiday_calendar(entries: DataFrame) -> DataFrame:
    """Return one row per ``holiday_date``, with its ``weekday``, source ``lists`` and ``n_entries``."""
    return (
        filter_accepted(parse_holiday_entries(entries))
        .groupBy("holiday_date", weekday_name(col("holiday_date")).alias("weekday"))
        .agg(
            sort_array(collect_set("holiday_list")).alias("lists"),
            count("*").alias("n_entries"),
        )
    )
