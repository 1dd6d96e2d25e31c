"""Detect congestion episodes and merge adjacent episodes into traffic jams."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    monotonically_increasing_id,
    row_number,
    struct,
)

from wayclock.functions.numbers import to_wide_decimal
from wayclock.operators.components import connected_components
from wayclock.operators.condensing import percentile_cut_points
from wayclock.operators.keys import EDGE_KEY, EDGE_DAY_KEY
from wayclock.operators.matching import aggregate_mean_travel
from wayclock.operators.percentiles import MEDIAN, percentiles, materialize_travel_times
from wayclock.operators.skew import as_lookup
from wayclock.operators.traffic import Traffic
from wayclock.sources.storage import materialize

# A slot is congested if its mean is above this multiple of the edge's median travel time.
CONGESTION_FACTOR = Fraction(3, 2)


def find_congestion_episodes(
    traffic: Traffic, factor: Fraction = CONGESTION_FACTOR
) -> DataFrame:
    """Find runs of consecutive congested slots per edge and day. A slot with no matched pairs ends a run."""
    travel_times_df = materialize_travel_times(
        traffic.travel_times(percentile_cut_points((EDGE_KEY, [MEDIAN]))),
        [*EDGE_DAY_KEY, "slot"],
    )
    medians_df = as_lookup(percentiles(travel_times_df, EDGE_KEY, {"usual_us": MEDIAN}))
    slot_means_df = aggregate_mean_travel(
        travel_times_df, [*EDGE_DAY_KEY, "slot"]
    ).join(medians_df, EDGE_KEY)
    baseline_total_us = to_wide_decimal(col("usual_us")) * col("n_pairs")
    congested_df = slot_means_df.filter(
        col("total_us") * factor.denominator > baseline_total_us * factor.numerator
    )
    run_id = col("slot") - row_number().over(
        Window.partitionBy(*EDGE_DAY_KEY).orderBy("slot")
    )
    return (
        congested_df.withColumn("run", run_id)
        .groupBy(*EDGE_DAY_KEY, "usual_us", "run")
        .agg(
            F.min("slot").alias("start_slot"),
            F.max("slot").alias("end_slot"),
            F.sum("n_pairs").alias("n_pairs"),
            F.max("mean_h").alias("peak_h"),
        )
        .drop("run")
    )


def merge_episodes_into_jams(episodes_df: DataFrame) -> DataFrame:
    """Merge adjacent episodes into jams, each identified by its first slot and edge.

    Two episodes are adjacent if one edge leads into the other (excluding U-turns) and they are at most
    one slot apart. A *cell* is one congested slot of one edge.
    """
    columns = [*EDGE_DAY_KEY, "start_slot", "end_slot"]
    vertices_df = materialize(
        episodes_df.select(*columns, monotonically_increasing_id().alias("node"))
    )
    downstream_df = vertices_df.toDF(
        "to_node", "next_node", "service_date", "next_start", "next_end", "target"
    )
    adjacency_df = (
        vertices_df.withColumnRenamed("node", "source")
        .join(downstream_df, ["service_date", "to_node"])
        .filter(col("next_node") != col("from_node"))
        .filter(
            (col("next_start") <= col("end_slot") + 1)
            & (col("start_slot") <= col("next_end") + 1)
        )
    )
    return (
        vertices_df.join(
            connected_components(adjacency_df.repartition("service_date")),
            "node",
            "left",
        )
        .groupBy("service_date", coalesce("component", "node").alias("jam"))
        .agg(
            F.min(struct("start_slot", *EDGE_KEY)).alias("first_cell"),
            F.max("end_slot").alias("end_slot"),
            F.sum(col("end_slot") - col("start_slot") + 1).alias("n_cells"),
            count_distinct(*EDGE_KEY).cast("int").alias("n_links"),
        )
        .select("service_date", "first_cell.*", "end_slot", "n_cells", "n_links")
    )
