"""Detect anomalous devices: stationary devices and cloned ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from wayclock.functions.clock import HOUR_US, SECOND_US, to_hours
from wayclock.functions.geo import great_circle_km
from wayclock.operators.detections import (
    MAX_DWELL_S,
    group_by_device_day,
    has_valid_dwell,
)
from wayclock.operators.keys import DEVICE_DAY_KEY
from wayclock.operators.topology import RoadNetwork

MIN_STATIONARY_DAYS = 3

# A move is impossible if it is too far to explain by overlapping sensor ranges and too fast for any vehicle.
MIN_JUMP_KM = 2.0
MAX_SPEED_KMH = 200.0


def find_stationary_devices(
    detections_df: DataFrame, min_days: int = MIN_STATIONARY_DAYS
) -> DataFrame:
    """Find devices over the dwell limit at one sensor on at least ``min_days`` days. Duplicate rows count once."""
    device_sensor_key = ["mac_id", "node_id"]
    long_dwells_df = (
        detections_df.filter((col("duration_s") > MAX_DWELL_S) & has_valid_dwell())
        .dropna(subset=device_sensor_key)
        .distinct()
    )
    daily_dwells_df = long_dwells_df.groupBy(*device_sensor_key, "service_date").agg(
        count("*").alias("n_stays"), F.sum("duration_s").alias("dwell_s")
    )
    date_window = Window.partitionBy(*device_sensor_key).orderBy("service_date")
    is_consecutive_day = date_diff(
        "service_date", lag("service_date").over(date_window)
    ).eqNullSafe(1)
    streak_start = F.max(when(~col("continues"), col("service_date"))).over(date_window)
    return (
        daily_dwells_df.withColumn("continues", is_consecutive_day)
        .withColumn("streak", date_diff("service_date", streak_start) + 1)
        .groupBy(*device_sensor_key)
        .agg(
            count("*").cast("int").alias("n_days"),
            F.sum("n_stays").alias("n_stays"),
            (F.sum("dwell_s") / (HOUR_US / SECOND_US)).alias("total_dwell_h"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.max("streak").alias("longest_streak"),
        )
        .filter(col("n_days") >= min_days)
    )


def find_cloned_ids(valid_df: DataFrame, network: RoadNetwork) -> DataFrame:
    """Find ids shared by multiple vehicles, based on impossible travel between consecutive detections."""
    device_days = group_by_device_day(
        valid_df.join(network.places, "node_id", "left_semi")
    )
    transitions = device_days.apply(
        lambda df: df.join(network.places, "node_id")
    ).with_previous(DEVICE_DAY_KEY, ["time_us", "node_id"], struct("time_us", "place"))
    elapsed_h = to_hours(col("time_us").cast("double") - col("previous.time_us"))
    return (
        transitions.together()
        .withColumn("km", great_circle_km(col("previous.place"), col("place")))
        .filter(col("km") > greatest(lit(MIN_JUMP_KM), MAX_SPEED_KMH * elapsed_h))
        .groupBy("mac_id")
        .agg(
            count("*").alias("n_jumps"),
            count_distinct("service_date").cast("int").alias("n_days"),
            F.max("km").alias("max_km"),
        )
    )
