"""Check that skewed groups are distributed across tasks and give the same results as a plain window."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat

from tests.building import make_df, collect_sorted_tuples
from wayclock.operators import skew
from wayclock.operators.percentiles import percentiles


@pytest.fixture
def rows(spark):
    hot_key_rows = [
        ("hot", step, step % 7 if step % 150 == 20 else None) for step in range(400)
    ]
    return make_df(
        spark,
        [*hot_key_rows, ("a", 2, 5), ("a", 1, None), ("b", 1, 1)],
        "key string, step int, value int",
    )


def test_only_groups_exceeding_max_rows_are_treated_as_skewed(rows):
    groups = skew.split_skewed(rows, ["key"], max_rows=2)
    assert collect_sorted_tuples(groups.light.groupBy("key").count()) == [
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_tuples(groups.heavy.groupBy("key").count()) == [("hot", 400)]
    assert skew.split_skewed(rows, ["key"], max_rows=400).heavy is None


def test_skewed_group_is_split_into_contiguous_blocks(rows, tight_limits):
    hot_key_df = skew.with_range_blocks(rows, ["key"], ["step"]).filter("key = 'hot'")
    blocks = [block for _, block in collect_sorted_tuples(hot_key_df, "step", "block")]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 150


def test_blockwise_results_match_single_window(rows, tight_limits):
    def collect_window_results(groups: skew.Groups) -> list[tuple]:
        groups_with_totals = groups.with_running_totals(
            ["key"], ["step"], {"steps": col("step")}
        )
        return collect_sorted_tuples(
            groups_with_totals.with_previous(["key"], ["step"], col("value")).together()
        )

    assert collect_window_results(
        skew.split_skewed(rows, ["key"])
    ) == collect_window_results(skew.Groups(rows, None))


def test_percentiles_are_observed_values_and_respect_weights(spark):
    counts_df = make_df(
        spark,
        [("k", 10, 5), ("k", 20, 4), ("k", 30, 1)],
        "key string, travel_us bigint, n_pairs bigint",
    )
    assert collect_sorted_tuples(
        percentiles(counts_df, ["key"], {"p50": 50, "p51": 51, "p90": 90, "p91": 91})
    ) == [("k", 10, 20, 20, 30)]


def test_bucketed_percentiles_match_full_sort(spark):
    rng = np.random.default_rng(0)
    groups = {
        key: rng.integers(-spread, 3 * spread, 700)
        for key, spread in enumerate([5, 2**20, 10**9])
    }
    rows = [
        (key, int(value), 1 + int(value) % 3)
        for key, values in groups.items()
        for value in values
    ]
    percentile_levels = {f"p{percent}": percent for percent in (1, 10, 50, 95, 100)}
    sorted_groups = {
        key: np.sort(np.repeat(values, 1 + values % 3))
        for key, values in groups.items()
    }
    expected = [
        (
            key,
            *(
                sorted_values[-(-len(sorted_values) * p // 100) - 1]
                for p in percentile_levels.values()
            ),
        )
        for key, sorted_values in sorted_groups.items()
    ]
    assert (
        collect_sorted_tuples(
            percentiles(
                make_df(spark, rows, "key int, travel_us long, n_pairs long"),
                ["key"],
                percentile_levels,
            )
        )
        == expected
    )


def test_lookup_over_byte_limit_is_not_broadcast_despite_low_row_count(
    spark, monkeypatch
):
    def is_broadcast(n_characters: int) -> bool:
        lookup_df = skew.as_lookup(
            spark.range(10).withColumn("name", repeat(lit("x"), n_characters))
        )
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(skew, "BROADCAST_BYTE_LIMIT", 1000)
    assert is_broadcast(10) and not is_broadcast(100)
