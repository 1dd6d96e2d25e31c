"""Graph analytics on the road network: shortest paths and sensor centrality."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wayclock.analytics.trips import add_previous_sensor
from wayclock.operators import graphs
from wayclock.operators.condensing import percentile_cut_points
from wayclock.operators.keys import EDGE_KEY
from wayclock.operators.percentiles import MEDIAN, percentiles, materialize_travel_times
from wayclock.operators.skew import Groups
from wayclock.operators.traffic import Traffic
from wayclock.sources.storage import materialize


def find_fastest_paths(traffic: Traffic) -> DataFrame:
    """Compute all-pairs shortest paths per month, weighting each edge by the median of its positive travel times."""
    keys = ["month_start", *EDGE_KEY]
    positive_time_traffic = replace(
        traffic, limits=replace(traffic.limits, shortest_us=1)
    )
    travel_times_df = materialize_travel_times(
        positive_time_traffic.travel_times(percentile_cut_points((keys, [MEDIAN]))),
        keys,
    )
    medians_df = percentiles(travel_times_df, keys, {"cost": MEDIAN})
    paths_df = graphs.shortest_paths(
        medians_df.toDF("month_start", "source", "target", "cost"), "month_start"
    )
    return paths_df.toDF(
        "month_start", "origin_node", "destination_node", "travel_us", "n_links"
    )


def compute_sensor_pagerank(device_days: Groups) -> DataFrame:
    """Compute each sensor's weighted in/out-degree and PageRank ``score`` in the graph of within-trip transitions."""
    transitions_df = materialize(
        add_previous_sensor(device_days)
        .together()
        .filter(col("came_from") != col("node_id"))
        .groupBy(col("came_from").alias("source"), col("node_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    degrees_df = (
        transitions_df.unpivot("weight", ["source", "target"], "end", "node_id")
        .groupBy("node_id")
        .agg(
            F.sum(when(col("end") == "target", col("weight")).otherwise(0)).alias(
                "n_in"
            ),
            F.sum(when(col("end") == "source", col("weight")).otherwise(0)).alias(
                "n_out"
            ),
        )
    )
    return degrees_df.join(
        graphs.page_rank(transitions_df).withColumnRenamed("node", "node_id"), "node_id"
    )
