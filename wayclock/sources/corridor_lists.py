"""Reader for corridor lists: one small CSV export per corridor, each with its own header.

Column order and field count vary, so the files are read whole and parsed with regular expressions in a single job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    size,
    struct,
    when,
)

from wayclock.functions import csv_text
from wayclock.functions.arrays import with_pushdown_barrier
from wayclock.functions.file_names import parse_corridor_from_file_name
from wayclock.functions.numbers import is_malformed, parse_decimal, parse_whole
from wayclock.sources import storage
from wayclock.sources.text_files import read_whole_files

# Maps each required column to its header name in the exports.
HEADER_NAMES = {
    "node_id": "ExtendedData/Data/0/value",
    "longitude": "longitude",
    "latitude": "latitude",
    "street_near_by": "ExtendedData/Data/5/value",
    "left_rank": "left",
    "right_rank": "right",
}
CORRIDOR_COLUMNS = ["corridor", *HEADER_NAMES]


def read_corridor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each corridor list in a folder as a row of ``source_file`` and ``file_text``."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder of corridor lists at {folder}")
    return read_whole_files(spark, folder, "Corridor_*.csv")


def parse_corridor_files(files: DataFrame) -> DataFrame:
    """Parse each record into ``CORRIDOR_COLUMNS``, ``source_file``, ``record_text`` and a nullable ``reason``.

    A file missing a required column yields only its header, with the reason ``missing_column``. For an invalid
    record, the reason is ``field_count`` or the name of its first malformed numeric column.
    """
    corridor_files = (
        files.withColumn("corridor", parse_corridor_from_file_name(col("source_file")))
        .filter(col("corridor").isNotNull())
        .withColumn(
            "records", with_pushdown_barrier(csv_text.records(col("file_text")))
        )
        .withColumn(
            "header",
            with_pushdown_barrier(
                csv_text.fields(coalesce(get("records", 0), lit("")))
            ),
        )
    )
    is_missing_column = (
        size(array_except(lit(list(HEADER_NAMES.values())), "header")) > 0
    )
    records_to_validate = when(is_missing_column, array(get("records", 0))).otherwise(
        F.slice("records", 2, size("records"))
    )
    named_fields = (
        get("fields", array_position("header", header_name).cast("int") - 1).alias(
            column
        )
        for column, header_name in HEADER_NAMES.items()
    )
    records = (
        corridor_files.select(
            "source_file",
            "corridor",
            "header",
            explode(records_to_validate).alias("record_text"),
        )
        .withColumn(
            "fields", with_pushdown_barrier(csv_text.fields(col("record_text")))
        )
        .withColumn("field", with_pushdown_barrier(struct(*named_fields)))
    )

    field = col("field")
    numeric_cols = {"node_id": parse_whole(field.node_id)} | {
        name: parse_decimal(field[name])
        for name in ("longitude", "latitude", "left_rank", "right_rank")
    }
    reason = when(is_missing_column, "missing_column").when(
        size("fields") != size("header"), "field_count"
    )
    for name in numeric_cols:
        reason = reason.when(is_malformed(field[name], col(name)), name)
    return records.withColumns(
        numeric_cols | {"street_near_by": nullif(field.street_near_by, lit(""))}
    ).select(*CORRIDOR_COLUMNS, "source_file", "record_text", reason.alias("reason"))
