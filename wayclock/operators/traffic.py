"""The pipeline from raw detections to route profiles, with each stage exposed as a property or method."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from wayclock.operators import condensing, coverage, detections, matching, profiles
from wayclock.operators.skew import Groups
from wayclock.operators.topology import RoadNetwork
from wayclock.period import Period


@dataclass(frozen=True)
class Traffic:
    """Detections for a period and road network, with the thresholds used to clean and match them.

    ``raw`` must contain ``mac_id``, ``node_id``, ``time_h``, ``duration_s``, and either ``service_date`` or a
    ``source_file`` to derive it from.
    """

    raw: DataFrame
    network: RoadNetwork
    period: Period
    max_dwell_s: float = detections.MAX_DWELL_S
    limits: matching.TravelLimits = matching.TravelLimits()

    @cached_property
    def dated(self) -> DataFrame:
        """All detections in the period, including invalid ones."""
        return detections.filter_to_period(self.raw, self.period)

    @cached_property
    def valid(self) -> DataFrame:
        """The detections that pass validation, across all sensors."""
        return detections.valid_detections(self.dated, self.max_dwell_s)

    @cached_property
    def census(self) -> detections.Census:
        """Detection statistics: the active sensors per day and the high-volume device-days."""
        return detections.collect_detection_stats(
            self.dated, self.network.sensors, self.max_dwell_s
        )

    @cached_property
    def devices(self) -> Groups:
        """Corridor sensor detections grouped by device-day. Other sensors' rows are dropped before the shuffle."""
        return detections.group_by_device_day(
            self.network.at_listed_sensors(self.valid), self.census
        )

    def travel_times(self, cut_point_finder: condensing.CutPointFinder) -> DataFrame:
        """Return each edge's matched pairs, condensed to preserve the order statistics ``cut_point_finder`` selects."""
        return condensing.condense_pairs(
            self.devices, self.network.edges, self.limits, cut_point_finder
        )

    def pair_totals(self) -> DataFrame:
        """Return counts and sums of the matched pairs, for outputs that only need these aggregates."""
        return matching.pair_totals(self.devices, self.network.edges, self.limits)

    def slot_means(self) -> DataFrame:
        """Return the measured mean travel time per edge, day and slot."""
        return matching.slot_means(
            self.pair_totals(), n_detections=self.census.n_detections
        )

    def coverage(self) -> DataFrame:
        """Return each route-day's coverage status: whether travel times can be computed and, if not, why."""
        return coverage.route_day_coverage(self.census.heard, self.network, self.period)

    def link_days(self, route_days: DataFrame | None = None) -> DataFrame:
        """Return each link's measured slots for ``route_days``, which defaults to all covered route-days."""
        if route_days is None:
            route_days = coverage.get_covered_route_days(
                self.census.heard, self.network
            )
        return profiles.link_days(self.slot_means(), route_days, self.network)

    def route_curves(self, route_days: DataFrame | None = None) -> DataFrame:
        """Return the gap-filled curves for ``route_days``, which defaults to all covered route-days."""
        return profiles.route_curves(self.link_days(route_days))
