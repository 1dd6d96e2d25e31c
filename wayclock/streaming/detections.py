"""Streaming jobs that maintain live tables from log lines, detections and late uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import StructType

from wayclock.functions.arrays import collect_sorted
from wayclock.functions.clock import DAY_US, HOUR_US, SECOND_US, to_micros
from wayclock.functions.numbers import integer_divide
from wayclock.operators.corrections import check_uploads, get_latest_versions
from wayclock.operators.detections import (
    RAW_SCHEMA,
    filter_identified,
    filter_to_period,
    valid_detections,
    with_file_date,
)
from wayclock.operators.keys import DEVICE_DAY_KEY, SENSOR_DAY_KEY
from wayclock.operators.skew import (
    as_lookup,
    repartition_by_row_count,
    split_and_shuffle,
)
from wayclock.operators.topology import RoadNetwork
from wayclock.period import Period
from wayclock.sources.detection_logs import find_malformed_lines, parse_valid_lines
from wayclock.sources.quarantine import filter_accepted, filter_rejected
from wayclock.sources.storage import materialize
from wayclock.sources.tables import DatePartitionedTable
from wayclock.streaming.journal import (
    ChangeLog,
    Reach,
    file_batch,
    hour_zone,
    net_changes,
    read_earlier,
    slot_zone,
)
from wayclock.streaming.live_table import (
    LiveTable,
    absorb,
    for_each_batch,
    keep_current,
)

MAX_VISIT_GAP_US = 120 * SECOND_US

# Sensors are monitored from 06:00 to 21:00, when an hour without detections indicates a fault.
WATCH_START_US = 6 * HOUR_US
WATCH_END_US = 21 * HOUR_US
MAX_SILENCE_US = HOUR_US


def ingest_log_lines(lines: DataFrame, period: Period, output_path: str) -> LiveTable:
    """Parse streaming log lines, append valid detections to a table, and quarantine malformed lines."""
    spark = lines.sparkSession
    schema = (
        "line_id bigint, service_date date, mac_id string, node_id bigint, time_us bigint, dwell_us bigint, "
        "slot int"
    )
    table = DatePartitionedTable(spark, f"{output_path}/live/valid_detections", schema)
    quarantine_schema = "line_id bigint, source_file string, line_text string, reason string, service_date date"
    quarantine = DatePartitionedTable(
        spark, f"{output_path}/quarantine/live_log_lines", quarantine_schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_lines = with_file_date(batch_df)
        file_batch(quarantine, find_malformed_lines(dated_lines), batch_id)
        file_batch(
            table,
            valid_detections(parse_valid_lines(filter_to_period(dated_lines, period))),
            batch_id,
        )

    return for_each_batch(lines, table, process_batch)


def sensor_counts(detections: DataFrame, period: Period, output_path: str) -> LiveTable:
    """Maintain detection count, distinct device count and max dwell per sensor and slot, deduplicating resent rows."""
    schema = "node_id bigint, service_date date, slot int, n_detections bigint, n_devices bigint, max_dwell_us bigint"
    table = DatePartitionedTable(
        detections.sparkSession,
        f"{output_path}/live/sensor_counts",
        schema,
        even_dates=True,
    )
    sensor_slot_key = [*SENSOR_DAY_KEY, "slot"]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        # Duplicate rows share a sensor and slot, so one shuffle covers deduplication and the distinct device count.
        partitioned_df = repartition_by_row_count(
            df.drop("zone"), sensor_slot_key, df.count()
        )
        return (
            partitioned_df.distinct()
            .groupBy(*sensor_slot_key)
            .agg(
                count("*").alias("n_detections"),
                count_distinct("mac_id").alias("n_devices"),
                F.max(to_micros(col("duration_s"), SECOND_US)).alias("max_dwell_us"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = valid_detections(filter_to_period(batch_df, period)).drop(
            "source_file", "time_us", "dwell_us"
        )
        absorb(
            table,
            valid_df.withColumn("zone", slot_zone()),
            batch_id,
            aggregate_counts,
            unit=["service_date", "slot"],
        )

    return for_each_batch(detections, table, process_batch)


def sensor_visits(
    detections: DataFrame,
    period: Period,
    output_path: str,
    max_gap_us: int = MAX_VISIT_GAP_US,
) -> LiveTable:
    """Sessionize detections into visits per device and sensor. A late row can merge two visits.

    Each batch is merged, in one shuffle, with the stored visits still open at its event times, and only changed
    visits are written. To handle skew, detections from high-volume devices are pre-aggregated into time buckets of
    ``max_gap_us``. A bucket never spans two visits, and the bucket count is bounded regardless of detection volume.
    """
    session_key = [*DEVICE_DAY_KEY, "node_id"]
    output_schema = "mac_id string, node_id bigint, service_date date, start_us bigint, end_us bigint, n_detections bigint"
    changelog_schema = f"{output_schema}, last_us bigint, zone int, change bigint"
    changelog_table = DatePartitionedTable(
        detections.sparkSession, f"{output_path}/live/sensor_visits", changelog_schema
    )
    interval_aggs = [
        F.min("start_us").alias("start_us"),
        F.max("last_us").alias("last_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n_detections").alias("n_detections"),
    ]

    def aggregate_by_time_bucket(intervals: DataFrame) -> DataFrame:
        bucket_start_us = col("start_us") - pmod("start_us", lit(max_gap_us))
        return (
            intervals.groupBy(*session_key, "change", bucket_start_us.alias("cell"))
            .agg(*interval_aggs)
            .drop("cell")
        )

    def to_intervals(batch_df: DataFrame) -> DataFrame:
        time_us = col("time_us")
        end_us = time_us + greatest("dwell_us", lit(0))
        interval_cols = {
            "start_us": time_us,
            "last_us": time_us,
            "end_us": end_us,
            "n_detections": lit(1),
        }
        return (
            filter_identified(valid_detections(filter_to_period(batch_df, period)))
            .withColumns(interval_cols)
            .select(*session_key, *interval_cols)
        )

    def sessionize(intervals: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*session_key, "change").orderBy("start_us")
        prev_last_us = F.max("last_us").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_visit = coalesce(col("start_us") > prev_last_us + max_gap_us, lit(True))
        return (
            intervals.withColumn("starts_visit", starts_visit)
            .withColumn("visit_no", count_if("starts_visit").over(window_spec))
            .groupBy(*session_key, "change", "visit_no")
            .agg(*interval_aggs)
            .withColumn("zone", hour_zone(col("last_us")))
            .drop("visit_no")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = to_intervals(batch_df).withColumn("change", lit(1))
        affected_zones = sequence(
            hour_zone(greatest("start_us", lit(0)) - max_gap_us), hour_zone(lit(DAY_US))
        )
        read_scope = Reach.of(new_intervals, affected_zones)
        stored_changes = read_earlier(changelog_table, read_scope, batch_id)
        affected_keys = (
            new_intervals.filter(
                col("service_date").isin(changelog_table.dates(read_scope.dates))
            )
            .select(*session_key)
            .distinct()
        )
        existing_visits = net_changes(
            stored_changes.join(as_lookup(affected_keys), session_key, "left_semi")
        )
        # Existing visits are sessionized twice: with the new rows as inserts (+1), and alone as retractions (-1).
        intervals = new_intervals.unionByName(
            existing_visits.withColumn("change", explode(lit([1, -1]))).select(
                *new_intervals.columns
            )
        )
        visits = split_and_shuffle(intervals, DEVICE_DAY_KEY).apply(
            sessionize,
            lambda skewed_df: sessionize(aggregate_by_time_bucket(skewed_df)),
        )
        file_batch(changelog_table, visits.apply(net_changes).together(), batch_id)

    return for_each_batch(
        detections,
        ChangeLog(changelog_table, StructType.fromDDL(output_schema).names),
        process_batch,
    )


def sensor_silences(
    detections: DataFrame, network: RoadNetwork, period: Period, output_path: str
) -> LiveTable:
    """Maintain each corridor sensor's daytime detection gaps longer than an hour, updating them as late rows arrive.

    Such a gap can't fit within one clock hour, so only each hour's first and last detection times are needed.
    """
    clamped_time_us = least(greatest("time_us", lit(WATCH_START_US)), lit(WATCH_END_US))

    def aggregate_hourly_bounds(batch_df: DataFrame) -> DataFrame:
        return (
            network.at_listed_sensors(
                valid_detections(filter_to_period(batch_df, period))
            )
            .groupBy(
                *SENSOR_DAY_KEY,
                integer_divide(clamped_time_us, MAX_SILENCE_US).alias("hour"),
            )
            .agg(
                F.min(clamped_time_us).alias("first_us"),
                F.max(clamped_time_us).alias("last_us"),
            )
        )

    def find_gaps(hourly_bounds: DataFrame) -> DataFrame:
        gap_starts = concat(array(lit(WATCH_START_US)), "heard.last_us")
        gap_ends = concat("heard.first_us", array(lit(WATCH_END_US)))
        return (
            hourly_bounds.groupBy(*SENSOR_DAY_KEY, "hour")
            .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
            .groupBy(*SENSOR_DAY_KEY)
            .agg(collect_sorted("first_us", "last_us").alias("heard"))
            .select(
                *SENSOR_DAY_KEY,
                inline(arrays_zip(gap_starts, gap_ends)).alias("from_us", "to_us"),
            )
            .filter(col("to_us") - col("from_us") > MAX_SILENCE_US)
        )

    schema = "node_id bigint, service_date date, from_us bigint, to_us bigint"
    table = DatePartitionedTable(
        detections.sparkSession,
        f"{output_path}/live/sensor_silences",
        schema,
        even_dates=True,
    )
    return keep_current(detections, table, aggregate_hourly_bounds, find_gaps)


def latest_corrections(uploads: DataFrame, output_path: str) -> LiveTable:
    """Maintain the latest version of each uploaded record, regardless of arrival order."""
    spark = uploads.sparkSession
    schema = f"{RAW_SCHEMA}, uploaded_at timestamp_ntz, service_date date"
    table = DatePartitionedTable(
        spark, f"{output_path}/live/corrections", f"{schema}, n_uploads bigint"
    )
    quarantine = DatePartitionedTable(
        spark, f"{output_path}/quarantine/live_uploads", f"{schema}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_uploads = check_uploads(with_file_date(batch_df))
        file_batch(quarantine, filter_rejected(checked_uploads), batch_id)
        absorb(
            table,
            materialize(filter_accepted(checked_uploads)),
            batch_id,
            lambda df: with_file_date(get_latest_versions(df)),
        )

    return for_each_batch(uploads, table, process_batch)
