"""Service date assignment and cleaning of raw detections."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64, zeroifnull

from wayclock.functions.arrays import with_pushdown_barrier
from wayclock.functions.clock import HOUR_US, SECOND_US, fits_micros, to_slot, to_micros
from wayclock.functions.file_names import log_file_date, log_file_name
from wayclock.functions.numbers import nan_as_null
from wayclock.operators.keys import DEVICE_DAY_KEY, SENSOR_DAY_KEY
from wayclock.operators.skew import (
    Groups,
    as_lookup,
    broadcast_if_small,
    repartition_by_row_count,
    split_and_shuffle,
    split_by_key_hashes,
)
from wayclock.period import Period
from wayclock.sources.storage import materialize

RAW_COLUMNS = [
    "record_id",
    "mac_id",
    "node_id",
    "date_text",
    "time_h",
    "duration_s",
    "source_file",
]
RAW_SCHEMA = (
    "record_id bigint, mac_id string, node_id bigint, date_text string, time_h double, duration_s double, "
    "source_file string"
)

# A device that stays in range for longer than this is parked, not travelling.
MAX_DWELL_S = 3600

# Skew threshold. No vehicle is detected this often in a day; such IDs are shared or faulty, with unbounded row counts.
BUSY_DEVICE_DAY_ROWS = 500


def with_file_date(rows: DataFrame) -> DataFrame:
    """Add ``service_date`` parsed from ``source_file`` with no range check, or null if it can't be parsed."""
    return rows.withColumn(
        "service_date", with_pushdown_barrier(log_file_date(col("source_file")))
    )


def with_file_date_via_lookup(rows: DataFrame) -> DataFrame:
    """Like ``with_file_date``, but parse each distinct file name once. Suits large tables that are cheap to scan."""
    file_dates = as_lookup(with_file_date(rows.select("source_file").distinct()))
    return rows.drop("service_date").join(file_dates, "source_file", "left")


def filter_to_period(detections: DataFrame, period: Period) -> DataFrame:
    """Return the detections within a period, with their ``service_date``.

    A landed table already has that column. For raw rows it is derived from the daily file name, because the
    logger's own date is unreliable. A lookup join is far cheaper than parsing the name on every row, and
    lets Parquet skip the row groups of other days.
    """
    if "service_date" in detections.columns:
        return detections.filter(period.contains(col("service_date")))
    days = period.days()
    file_names = [log_file_name(day) for day in days]
    file_dates = detections.sparkSession.createDataFrame(
        pa.table({"source_file": file_names, "service_date": days})
    )
    candidates = detections.filter(
        col("source_file").between(min(file_names), max(file_names))
    )
    return candidates.join(broadcast_if_small(file_dates, len(days)), "source_file")


def has_valid_time() -> Column:
    """Check that ``time_h`` is before the end of the day. Negative times are accepted."""
    return (col("time_h") < 24) & fits_micros(col("time_h"), HOUR_US)


def has_valid_dwell() -> Column:
    """Check that ``duration_s`` can be converted to microseconds. Negative dwell times are accepted."""
    return fits_micros(col("duration_s"), SECOND_US)


def is_valid(max_dwell_s: float = MAX_DWELL_S) -> Column:
    """Check that a detection has a sensor, a valid time and a valid dwell time of at most ``max_dwell_s``."""
    return (
        col("node_id").isNotNull()
        & has_valid_time()
        & has_valid_dwell()
        & (col("duration_s") <= max_dwell_s)
    )


def valid_detections(
    detections: DataFrame, max_dwell_s: float = MAX_DWELL_S
) -> DataFrame:
    """Keep the valid detections and add ``time_us``, ``dwell_us`` and ``slot``."""
    return (
        detections.filter(is_valid(max_dwell_s))
        .withColumn("time_us", to_micros(col("time_h"), HOUR_US))
        .withColumn("dwell_us", to_micros(col("duration_s"), SECOND_US))
        .withColumn("slot", to_slot(col("time_us")))
    )


def filter_identified(valid_df: DataFrame) -> DataFrame:
    """Keep the detections with a non-null ``mac_id``."""
    return valid_df.filter(col("mac_id").isNotNull())


def with_corridor_details(valid_df: DataFrame, corridors: DataFrame) -> DataFrame:
    """Join each valid detection to every corridor row of its sensor, adding the location and rank columns."""
    numeric_columns = ("longitude", "latitude", "left_rank", "right_rank")
    details = corridors.withColumns(
        {name: nan_as_null(col(name)) for name in numeric_columns}
    )
    return valid_df.join(details, "node_id").select(
        *(
            "service_date",
            "record_id",
            "mac_id",
            "node_id",
            "time_us",
            "dwell_us",
            "slot",
        ),
        *(
            "corridor",
            "longitude",
            "latitude",
            "street_near_by",
            "left_rank",
            "right_rank",
        ),
    )


def group_by_device_day(valid_df: DataFrame, stats: "Census | None" = None) -> Groups:
    """Group detections by device and day for matching and ordering.

    Unskewed device-days are shuffled once into partitions of bounded size, and all later per-device-day
    operations reuse that partitioning. In skewed ones, duplicate detections are first aggregated into one row
    with a ``copies`` count. Finding the skewed keys takes an extra pass unless ``stats`` is provided.
    """
    columns = [*DEVICE_DAY_KEY, "node_id", "time_us", "dwell_us"]
    rows = filter_identified(valid_df).select(*columns)
    if stats is None:
        groups = split_and_shuffle(rows, DEVICE_DAY_KEY, BUSY_DEVICE_DAY_ROWS)
    else:
        split = split_by_key_hashes(rows, DEVICE_DAY_KEY, stats.busy)
        groups = Groups(
            repartition_by_row_count(split.light, DEVICE_DAY_KEY, stats.n_detections),
            split.heavy,
        )
    return groups.apply(
        lambda unskewed: unskewed.withColumn("copies", lit(1).cast("bigint")),
        lambda skewed: materialize(
            skewed.groupBy(*columns).agg(count("*").alias("copies"))
        ),
    )


@dataclass(frozen=True)
class Census:
    """Detection statistics collected in a single pass.

    ``heard`` holds each ``service_date`` and ``node_id`` with a valid detection, plus a null sensor for days
    with invalid rows. ``busy`` holds the key hashes of skewed device-days for ``group_by_device_day``, and
    ``volumes`` holds the daily ``count`` of valid detections at each sensor used for matching.
    """

    heard: DataFrame
    busy: DataFrame
    volumes: DataFrame

    @cached_property
    def n_detections(self) -> int:
        """Total number of valid detections at the sensors used for matching."""
        return self.volumes.agg(zeroifnull(F.sum("count"))).collect()[0][0]


def collect_detection_stats(
    detections: DataFrame, sensors: DataFrame, max_dwell_s: float = MAX_DWELL_S
) -> Census:
    """Count detections per sensor-day, and per device-day at the ``sensors`` used for matching, in one scan."""
    is_valid_row = is_valid(max_dwell_s)
    is_matchable = is_valid_row & col("mac_id").isNotNull() & col("is_listed")
    keyed = detections.join(
        sensors.withColumn("is_listed", lit(True)), "node_id", "left"
    ).select(
        "service_date",
        when(is_valid_row, col("node_id")).alias("node_id"),
        when(is_matchable, xxhash64(*DEVICE_DAY_KEY)).alias("key_hash"),
    )
    counts = keyed.groupingSets(
        [SENSOR_DAY_KEY, ["key_hash"]], *SENSOR_DAY_KEY, "key_hash"
    ).count()
    is_sensor_day = col("service_date").isNotNull()
    stats = materialize(
        counts.filter(is_sensor_day | (col("count") > BUSY_DEVICE_DAY_ROWS))
    )
    volumes = stats.join(sensors, "node_id", "left_semi").select(
        *SENSOR_DAY_KEY, "count"
    )
    return Census(
        stats.filter(is_sensor_day).select(*SENSOR_DAY_KEY),
        stats.select("key_hash").dropna(),
        volumes,
    )
