"""Job that pre-aggregates daily summaries, so queries over long date ranges need not scan the detections."""

from pyspark.sql import DataFrame

from wayclock.analytics.sketches import SUMMARY_SCHEMA, build_daily_device_summaries
from wayclock.operators.detections import filter_to_period, valid_detections
from wayclock.period import Period
from wayclock.sources.tables import DatePartitionedTable


def store_device_summaries(
    detections: DataFrame, period: Period, output: str
) -> DataFrame:
    """Write a device sketch for each sensor and day in the period and return the full table."""
    table = DatePartitionedTable(
        detections.sparkSession,
        f"{output}/device_summaries",
        SUMMARY_SCHEMA,
        even_dates=True,
    )
    table.replace(
        build_daily_device_summaries(
            valid_detections(filter_to_period(detections, period))
        ),
        period.days(),
    )
    return table.read()
