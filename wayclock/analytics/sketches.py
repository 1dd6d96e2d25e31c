"""Approximate aggregations using mergeable, bounded-size sketches, for queries that are expensive to run exactly.

Distinct devices are counted with Theta sketches. The merged estimate depends only on the set of devices, not
on order or duplicates, and unlike HyperLogLog they support intersection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    date_format,
    explode,
    expr,
    inline,
    lit,
    log2,
    percentile_approx,
    sequence,
    size,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wayclock.operators.condensing import percentile_cut_points
from wayclock.operators.detections import filter_identified
from wayclock.operators.keys import EDGE_KEY, LINK_KEY
from wayclock.operators.percentiles import REPORTED_PERCENTS
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.sources.storage import materialize

SUMMARY_SCHEMA = (
    "node_id bigint, service_date date, n_detections bigint, devices binary"
)

# A sketch retains 2**13 hashes: about 64 KB, for a standard error of 1.1%.
_SKETCH_BITS = 13

# Every device id with at least this share of all detections is reported.
MIN_FREQUENT_SHARE = 0.001

# Travel times are summarized by this many evenly spaced quantiles, accurate to a quarter of a percentile.
_SUMMARY_POINTS = 200


def build_daily_device_summaries(valid_detections: DataFrame) -> DataFrame:
    """Aggregate detections into one ``SUMMARY_SCHEMA`` row per sensor and day."""
    return (
        filter_identified(valid_detections)
        .groupBy("node_id", "service_date")
        .agg(count("*").alias("n_detections"), _device_sketch().alias("devices"))
    )


def estimate_devices_per_period(summaries: DataFrame) -> DataFrame:
    """Estimate each sensor's distinct devices per month, and over ``all`` days, from daily summaries."""
    period_label = explode(array(date_format("service_date", "yyyy-MM"), lit("all")))
    return (
        summaries.withColumn("period_label", period_label)
        .groupBy("node_id", "period_label")
        .agg(
            F.sum("n_detections").alias("n_detections"),
            count("*").cast("int").alias("n_days"),
            theta_sketch_estimate(theta_union_agg("devices", _SKETCH_BITS)).alias(
                "n_devices"
            ),
        )
    )


def estimate_corridor_overlap(
    valid_detections: DataFrame, network: RoadNetwork
) -> DataFrame:
    """Estimate the number of shared devices for each pair of corridors with traffic.

    Detections are aggregated to one sketch per corridor before the pairwise join.
    """
    corridor_detections = network.at_listed_sensors(filter_identified(valid_detections))
    sketches = corridor_detections.groupBy("node_id").agg(
        _device_sketch().alias("devices")
    )
    corridors = materialize(
        network.corridors.select("corridor", "node_id")
        .distinct()
        .join(sketches, "node_id", "left")
        .groupBy("corridor")
        .agg(
            collect_set("node_id").alias("sensors"),
            theta_union_agg("devices", _SKETCH_BITS).alias("devices"),
        )
        .filter(theta_sketch_estimate("devices") > 0)
    )
    left, right = (
        corridors.toDF(*(f"{name}_{suffix}" for name in corridors.columns))
        for suffix in "ab"
    )
    names_after_a = F.filter("names", lambda name: name > col("corridor_a"))
    return (
        left.withColumn("names", corridors.agg(collect_list("corridor")).scalar())
        .withColumn("corridor_b", explode(names_after_a))
        .join(right, "corridor_b")
        .select(
            "corridor_a",
            "corridor_b",
            size(array_intersect("sensors_a", "sensors_b")).alias("n_shared_sensors"),
            theta_sketch_estimate("devices_a").alias("n_devices_a"),
            theta_sketch_estimate("devices_b").alias("n_devices_b"),
            theta_sketch_estimate(theta_intersection("devices_a", "devices_b")).alias(
                "n_shared_devices"
            ),
        )
    )


def find_frequent_devices(
    valid_detections: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find heavy hitters: device ids with at least ``min_share`` of all identified detections.

    The result may include false positives whose share is above half of ``min_share``.

    Each task builds a frequent-items sketch whose count error is below a quarter of ``min_share``, which
    avoids shuffling a row per device. Sketches are merged in two stages to parallelize the merge too.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    n_merge_groups = 256
    partial = (
        filter_identified(valid_detections)
        .groupBy((spark_partition_id() % n_merge_groups).alias("merger"))
        .agg(
            expr(f"approx_top_k_accumulate(mac_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    # Without a grouping key, Spark would try to merge the sketch of an empty partition, and fail.
    merged = partial.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_devices = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "mac_id", "n_detections"
    )
    return (
        merged.select("n_total", top_devices)
        .filter(col("n_detections") >= 0.75 * min_share * col("n_total"))
        .select("mac_id", "n_total", "n_detections")
    )


def estimate_monthly_percentiles(traffic: Traffic) -> DataFrame:
    """Estimate p50, p85 and p95 per link and month, each with a rank error of at most one percentile."""
    keys = [*EDGE_KEY, "month_start"]
    bounds = [
        0,
        *(percent + offset for percent in REPORTED_PERCENTS for offset in (-1, 1)),
        100,
    ]
    estimates = estimate_percentiles(
        traffic.travel_times(percentile_cut_points((keys, bounds))), keys
    )
    return traffic.network.on_links(estimates).select(
        *LINK_KEY, *estimates.drop(*EDGE_KEY).columns
    )


def estimate_percentiles(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute approximate percentiles of ``travel_us`` per key in one pass, with the exact count, min and max.

    Spark's quantile sketch does not support weights. Each row's ``n_pairs`` is therefore decomposed into powers
    of two: the row is added to one sketch per set bit, and that sketch's points are weighted by the bit's value.
    """
    bit_value = call_function("shiftleft", lit(1).cast("bigint"), col("bit"))
    probabilities = [(i + 0.5) / _SUMMARY_POINTS for i in range(_SUMMARY_POINTS)]
    summaries = (
        pairs.withColumn(
            "bit", explode(sequence(lit(0), ceil(log2("n_pairs")).cast("int")))
        )
        .filter(col("n_pairs").bitwiseAND(bit_value) != 0)
        .groupBy(*keys, "bit")
        .agg(
            F.sum(bit_value).alias("weight"),
            F.min("travel_us").alias("min_us"),
            F.max("travel_us").alias("max_us"),
            percentile_approx("travel_us", probabilities, 10 * _SUMMARY_POINTS).alias(
                "points"
            ),
        )
    )
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("weight").over(window.orderBy("point_us")) / F.sum(
        "weight"
    ).over(window)
    points = summaries.withColumn("point_us", explode("points")).withColumn(
        "share", cumulative_share
    )
    return points.groupBy(*keys).agg(
        expr(f"sum(weight) div {_SUMMARY_POINTS}").alias("n_pairs"),
        F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"),
        *(
            F.min(when(col("share") >= p / 100, col("point_us"))).alias(f"p{p}_us")
            for p in REPORTED_PERCENTS
        ),
    )


def _device_sketch() -> Column:
    """Aggregate device ids into a Theta sketch, hashing them first because sketches ignore empty strings."""
    return theta_sketch_agg(xxhash64("mac_id"), _SKETCH_BITS)
