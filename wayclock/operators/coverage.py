"""Daily sensor coverage of routes, which determines when their travel times can be computed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    when,
)

from wayclock.functions.arrays import collect_sorted
from wayclock.operators.keys import ROUTE_KEY, ROUTE_DAY_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.period import Period


def route_day_coverage(
    sensor_days: DataFrame, network: RoadNetwork, period: Period
) -> DataFrame:
    """Return one row per route and day of the period, with its ``silent_nodes`` in travel order and a ``status``.

    The status is ``no_data`` if nothing was logged that day, ``silent_node`` if one of the route's sensors
    has no valid detection, and otherwise ``ok``. ``sensor_days`` comes from ``detections.collect_detection_stats``.
    """
    logged_days = (
        sensor_days.select("service_date").distinct().withColumn("is_logged", lit(True))
    )
    routes = network.stops.groupBy(*ROUTE_KEY, "n_sensors").agg(
        collect_sorted("stop_no", "node_id").alias("stops")
    )
    active_nodes = (
        sensor_days.join(network.stops, "node_id")
        .groupBy(*ROUTE_DAY_KEY)
        .agg(collect_list("node_id").alias("heard"))
    )
    route_days = (
        routes.withColumn("service_date", explode(period.day_array()))
        .join(active_nodes, ROUTE_DAY_KEY, "left")
        .withColumn(
            "silent_nodes", array_except("stops.node_id", coalesce("heard", array()))
        )
    )
    status = (
        when(col("is_logged").isNull(), "no_data")
        .when(size("silent_nodes") > 0, "silent_node")
        .otherwise("ok")
    )
    return route_days.join(logged_days, "service_date", "left").select(
        *ROUTE_DAY_KEY, status.alias("status"), "n_sensors", "silent_nodes"
    )


def get_covered_route_days(sensor_days: DataFrame, network: RoadNetwork) -> DataFrame:
    """Return the route-days whose sensors all appear in ``sensor_days``, which must be deduplicated."""
    return (
        sensor_days.join(network.stops, "node_id")
        .groupBy(*ROUTE_DAY_KEY, "n_sensors")
        .count()
        .filter(col("count") == col("n_sensors"))
        .select(*ROUTE_DAY_KEY)
    )
