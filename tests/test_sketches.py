"""Compare sketch estimates with exact results when device cardinality exceeds sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import SATURDAY, make_df, nth_saturday, collect_sorted_tuples
from wayclock.analytics import sketches
from wayclock.operators.topology import RoadNetwork
from wayclock.queries.dataset import SCHEMAS


def make_detections_df(spark, device_ids: range, node_id: int, day=SATURDAY):
    return spark.range(device_ids.start, device_ids.stop).select(
        col("id").cast("string").alias("mac_id"),
        lit(node_id).cast("bigint").alias("node_id"),
        lit(day).alias("service_date"),
    )


def test_device_estimates_are_within_tolerance_and_unaffected_by_duplicates(spark):
    def collect_estimates(df) -> list[tuple]:
        estimates_df = sketches.estimate_devices_per_period(
            sketches.build_daily_device_summaries(df)
        )
        return collect_sorted_tuples(
            estimates_df, "node_id", "period_label", "n_days", "n_devices"
        )

    edge_case_ids_df = make_df(
        spark,
        [(mac_id, 2, SATURDAY) for mac_id in ("", None, "a", "A")],
        "m string, n bigint, d date",
    )
    valid_df = make_detections_df(spark, range(40_000), 1).union(
        make_detections_df(spark, range(30_000, 50_000), 1, nth_saturday(4))
    )
    assert collect_estimates(valid_df.union(edge_case_ids_df)) == [
        (1, "2017-01", 1, pytest.approx(40_000, rel=0.05)),
        (1, "2017-02", 1, pytest.approx(20_000, rel=0.05)),
        (1, "all", 2, pytest.approx(50_000, rel=0.05)),
        (2, "2017-01", 1, 3),
        (2, "all", 1, 3),
    ]
    assert collect_estimates(
        valid_df.union(valid_df).repartition(3)
    ) == collect_estimates(valid_df)


def test_corridor_overlap(spark):
    corridor_nodes = [
        ("A", 1),
        ("A", 1),
        ("A", 9),
        ("B", 2),
        ("B", 9),
        ("B", None),
        ("C", 3),
        ("unused", 9),
    ]
    network = RoadNetwork(make_df(spark, corridor_nodes, SCHEMAS["corridor_nodes"]))
    valid_df = make_detections_df(spark, range(40_000), 1).union(
        make_detections_df(spark, range(30_000, 50_000), 2)
    )
    actual = collect_sorted_tuples(
        sketches.estimate_corridor_overlap(
            valid_df.union(make_detections_df(spark, range(-5, 0), 3)), network
        )
    )
    approx_counts = {n: pytest.approx(n, rel=0.1) for n in (10_000, 20_000, 40_000)}
    assert actual == [
        (
            "A",
            "B",
            1,
            approx_counts[40_000],
            approx_counts[20_000],
            approx_counts[10_000],
        ),
        ("A", "C", 0, approx_counts[40_000], 5, 0),
        ("B", "C", 0, approx_counts[20_000], 5, 0),
    ]


def test_finds_frequent_devices_in_long_tailed_distribution(spark):
    row_id = col("id")
    mac_id = (
        when(row_id % 1000 == 1, "just frequent")
        .when(row_id % 2500 == 2, "rare")
        .when(row_id % 5 == 0, "hot")
    )
    valid_df = spark.range(400_000).select(
        mac_id.otherwise(row_id.cast("string")).alias("mac_id")
    )
    assert collect_sorted_tuples(sketches.find_frequent_devices(valid_df)) == [
        ("hot", 400_000, pytest.approx(80_000, abs=100)),
        ("just frequent", 400_000, pytest.approx(400, abs=100)),
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 7, 30_000])
def test_weighted_percentiles_are_within_one_percent_rank_error(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    travel_us = rng.lognormal(19, 0.6, n_rows).astype(int)
    n_pairs = rng.choice([1, 1, 2, 7, 64], n_rows)
    rows = [("link", *row) for row in zip(travel_us.tolist(), n_pairs.tolist())]
    pairs_df = make_df(spark, rows, "key string, travel_us bigint, n_pairs bigint")
    (actual,) = sketches.estimate_percentiles(pairs_df, ["key"]).collect()
    assert (actual.n_pairs, actual.min_us, actual.max_us) == (
        n_pairs.sum(),
        travel_us.min(),
        travel_us.max(),
    )
    for percent in (50, 85, 95):
        low, high = np.percentile(
            travel_us,
            [percent - 1, percent + 1],
            weights=n_pairs,
            method="inverted_cdf",
        )
        assert low <= actual[f"p{percent}_us"] <= high
