"""Catalog of available queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayclock.queries import extraction, modelling, reports, series, streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (extraction, reports, series, modelling, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
