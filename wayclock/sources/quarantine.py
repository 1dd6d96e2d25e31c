"""Quarantine filters. Readers flag invalid rows with a ``reason`` instead of failing or dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return parsed.filter(col("reason").isNotNull())
