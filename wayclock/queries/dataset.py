"""Access to a dataset folder, which holds one study's source data as Parquet tables."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wayclock.operators import detections, series
from wayclock.operators.skew import repartition_small_scan
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.sources import holiday_lists, series_files
from wayclock.sources.quarantine import filter_accepted
from wayclock.sources.storage import materialize_as_parquet

STUDY_PERIOD = Period(date(2017, 1, 1), date(2018, 1, 31))

SCHEMAS = {
    "detections": detections.RAW_SCHEMA,
    "late_detections": f"{detections.RAW_SCHEMA}, uploaded_at timestamp_ntz",
    "detection_lines": "line_id bigint, source_file string, line_text string",
    "corridor_nodes": (
        "corridor string, node_id bigint, longitude double, latitude double, street_near_by string, "
        "left_rank double, right_rank double"
    ),
    "corridor_files": "source_file string, file_text string",
    "route_series": series_files.LINE_SCHEMA,
    "holiday_dates": holiday_lists.HOLIDAY_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet`` and the derived views shared by most queries."""

    spark: SparkSession
    folder: str
    period: Period = STUDY_PERIOD

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def network(self) -> RoadNetwork:
        """The road network built from the current corridors."""
        return RoadNetwork(self.table("corridor_nodes"))

    @cached_property
    def traffic(self) -> Traffic:
        """The period's detections on the road network."""
        return Traffic(self.table("detections"), self.network, self.period)

    def dated_detections(self) -> DataFrame:
        """Return all detections in the period, including invalid ones."""
        return detections.filter_to_period(self.table("detections"), self.period)

    def valid_detections(self) -> DataFrame:
        """Return the period's valid detections across all sensors."""
        return detections.valid_detections(self.dated_detections())

    def calendar(self) -> DataFrame:
        """Return the holiday calendar."""
        return holiday_lists.build_holiday_calendar(self.table("holiday_dates"))

    def parsed_series_lines(self) -> DataFrame:
        """Return all parsed route series lines, including rejected ones."""
        return series_files.parse_series_lines(
            repartition_small_scan(self.table("route_series"), "line_id")
        )

    def series_lines(self) -> DataFrame:
        """Return the valid route series lines."""
        return filter_accepted(self.parsed_series_lines())

    def stored_series_lines(self) -> DataFrame:
        """Materialize ``series_lines`` as Parquet so that repeated reads avoid reparsing."""
        return materialize_as_parquet(
            self.series_lines().select(*series.LINE_COLUMNS), "series-lines"
        )

    def full_days(self) -> DataFrame:
        """Return the full days of the route series."""
        return series.full_days(self.stored_series_lines())
