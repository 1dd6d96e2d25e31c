"""Exact travel-time percentiles, computed without loading a whole group into memory.

Uses the nearest-rank method: percentile *p* is the smallest observed value with at least *p* % of the pairs at or
below it, so the median of an even count is the lower of the two middle values.

The first pass builds a histogram with buckets of about one second, using map-side aggregation, to find the bucket
containing each target rank. The second pass counts pairs by exact value within those buckets only. The size of both
aggregates is bounded by the value range, regardless of traffic volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, shiftright, when

from wayclock.operators.skew import Groups, as_lookup
from wayclock.sources.storage import materialize_as_parquet

MEDIAN = 50
REPORTED_PERCENTS = (MEDIAN, 85, 95)

_BUCKET_BITS = 20


def materialize_travel_times(travel_times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the keys, ``travel_us``, ``n_pairs`` and ``total_us`` without a shuffle, so matching runs once."""
    return materialize_as_parquet(
        travel_times.select(*keys, "travel_us", "n_pairs", "total_us"), "travel-times"
    )


def percentiles(
    pairs: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    value_col: str = "travel_us",
) -> DataFrame:
    """Return the named percentiles of ``value_col`` per key, weighted by ``n_pairs``. Scans the input twice."""
    bucketed = pairs.withColumn("bucket", shiftright(value_col, _BUCKET_BITS))
    bucket_keys = [*keys, "bucket"]
    histogram = _with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(F.sum("n_pairs").alias("n_pairs")),
        keys,
        "bucket",
    )
    pairs_before = col("pairs_so_far") - col("n_pairs")
    contains_rank = exists(
        lit(list(percents.values())),
        lambda percent: _reaches_percentile(percent)
        & ~_reaches_percentile(percent, pairs_before),
    )
    target_buckets = histogram.filter(contains_rank).select(
        *bucket_keys, pairs_before.alias("pairs_before"), "pairs_total"
    )

    bucket_running_count = F.sum(F.sum("n_pairs")).over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return (
        bucketed.join(as_lookup(target_buckets), bucket_keys)
        .groupBy(*target_buckets.columns, value_col)
        .agg((col("pairs_before") + bucket_running_count).alias("pairs_so_far"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(_reaches_percentile(percent), col(value_col))).alias(name)
                for name, percent in percents.items()
            )
        )
    )


def with_percentile(
    groups: Groups, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> Groups:
    """Add each group's percentile of ``value_col`` to all of its rows. Each light group is sorted in a single task."""
    percentile_value = F.min(when(_reaches_percentile(percent), col(value_col))).over(
        Window.partitionBy(*keys)
    )
    return groups.apply(
        lambda light: _with_cumulative_counts(light, keys, value_col).select(
            *light.columns, percentile_value.alias(output_col)
        ),
        lambda heavy: heavy.join(
            as_lookup(percentiles(heavy, keys, {output_col: percent}, value_col)),
            list(keys),
        ),
    )


def _with_cumulative_counts(
    light: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return (
        Groups(light, None)
        .with_running_totals(keys, [value_col], {"pairs": col("n_pairs")})
        .together()
    )


def _reaches_percentile(
    percent: Column | int, running_count: Column | None = None
) -> Column:
    return (
        col("pairs_so_far") if running_count is None else running_count
    ) * 100 >= col("pairs_total") * percent
