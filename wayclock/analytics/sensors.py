"""Sensor health reports: data quality of daily files, hourly volumes and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from wayclock.functions.clock import SECOND_US, hour_of_day
from wayclock.functions.file_names import log_file_date
from wayclock.operators.detections import (
    MAX_DWELL_S,
    RAW_COLUMNS,
    has_valid_dwell,
    has_valid_time,
)
from wayclock.operators.keys import SENSOR_DAY_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.sources.storage import materialize


def compute_file_quality_metrics(
    detections_df: DataFrame, network: RoadNetwork
) -> DataFrame:
    """Count rows dropped by each cleaning rule, duplicates, missing device ids and date mismatches per daily file.

    A row counts under the first rule that drops it, so the per-rule counts and ``n_kept`` add up to ``n_rows``.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    outcome_conditions = {
        "n_bad_time": ~has_valid_time(),
        "n_bad_dwell": ~has_valid_dwell(),
        "n_parked": col("duration_s") > MAX_DWELL_S,
        "n_off_corridor": col("is_listed").isNull(),
        "n_kept": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_conditions.items())
    )
    outcome_counts_df = (
        detections_df.groupBy(*RAW_COLUMNS)
        .count()
        .join(network.sensors.withColumn("is_listed", lit(True)), "node_id", "left")
        .groupBy(
            "source_file",
            "date_text",
            outcome.alias("fate"),
            isnull("mac_id").alias("lacks_device"),
        )
        .agg(F.sum("count").alias("copies"), count("*").alias("n_distinct"))
        .withColumn("service_date", log_file_date(col("source_file")))
    )
    matches_file_date = coalesce(
        col("date_text") == col("service_date").cast("string"), lit(False)
    )
    return outcome_counts_df.groupBy("source_file", "service_date").agg(
        F.sum("copies").alias("n_rows"),
        *(
            count_rows_where(col("fate") == name).alias(name)
            for name in outcome_conditions
        ),
        count_rows_where(col("lacks_device")).alias("n_no_device"),
        F.sum(col("copies") - col("n_distinct")).alias("n_repeats"),
        count_rows_where(~matches_file_date).alias("n_other_date"),
    )


def compute_hourly_volumes(valid_df: DataFrame) -> DataFrame:
    """Compute detections, distinct and first-seen devices, mean dwell and share of daily volume per sensor-day and hour."""
    device_hours_df = valid_df.groupBy(*SENSOR_DAY_KEY, "mac_id").agg(
        bit_or(call_function("shiftleft", lit(1), hour_of_day(col("time_us")))).alias(
            "hours"
        )
    )
    # Each device's hours form a bitmask, so identical masks can be aggregated before exploding by hour.
    bitmask_counts_df = (
        device_hours_df.filter(col("mac_id").isNotNull())
        .groupBy(*SENSOR_DAY_KEY, "hours")
        .count()
    )
    hour_bit = call_function("shiftleft", lit(1), col("hour_of_day"))
    is_first_hour = col("hours").bitwiseAND(hour_bit - 1) == 0
    device_counts_df = (
        bitmask_counts_df.withColumn("hour_of_day", explode(sequence(lit(0), lit(24))))
        .filter(col("hours").bitwiseAND(hour_bit) != 0)
        .groupBy(*SENSOR_DAY_KEY, "hour_of_day")
        .agg(
            F.sum("count").alias("n_devices"),
            F.sum(when(is_first_hour, col("count"))).alias("n_first_seen"),
        )
    )
    volumes_df = valid_df.groupBy(
        *SENSOR_DAY_KEY, hour_of_day(col("time_us")).alias("hour_of_day")
    ).agg(
        count("*").alias("n_detections"),
        (avg("dwell_us") / SECOND_US).alias("mean_dwell_s"),
    )
    day_total = F.sum("n_detections").over(Window.partitionBy(*SENSOR_DAY_KEY))
    return volumes_df.join(
        device_counts_df, [*SENSOR_DAY_KEY, "hour_of_day"], "left"
    ).select(
        *SENSOR_DAY_KEY,
        "hour_of_day",
        "n_detections",
        coalesce("n_devices", lit(0)).alias("n_devices"),
        coalesce("n_first_seen", lit(0)).alias("n_first_seen"),
        "mean_dwell_s",
        (col("n_detections") / day_total).alias("day_share"),
    )


def find_outages(valid_df: DataFrame, network: RoadNetwork) -> DataFrame:
    """Find runs of consecutive logged days on which a route's sensor had no valid detections.

    A day with no data from any sensor is not evidence of an individual outage, so it neither ends nor
    extends a run. ``is_open`` marks outages still ongoing on the last logged day.
    """
    active_days_df = materialize(valid_df.select(*SENSOR_DAY_KEY).distinct())
    logged_days = active_days_df.agg(sort_array(collect_set("service_date"))).scalar()
    outage_days_df = (
        network.stops.groupBy("node_id")
        .agg(count("*").cast("int").alias("n_routes"))
        .withColumn("logged_days", logged_days)
        .select("*", posexplode("logged_days").alias("day_no", "service_date"))
        .withColumn("is_last", col("day_no") == size("logged_days") - 1)
        .join(active_days_df, SENSOR_DAY_KEY, "left_anti")
    )
    run_id = col("day_no") - row_number().over(
        Window.partitionBy("node_id").orderBy("day_no")
    )
    return (
        outage_days_df.withColumn("run", run_id)
        .groupBy("node_id", "run")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            F.max("n_routes").alias("n_routes"),
            bool_or("is_last").alias("is_open"),
        )
        .drop("run")
    )
