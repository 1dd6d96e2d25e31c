"""Routes and links, derived from the corridor lists."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wayclock.functions.numbers import is_finite, nan_as_null
from wayclock.operators.keys import EDGE_KEY, ROUTE_KEY
from wayclock.operators.skew import broadcast_if_small
from wayclock.sources.storage import materialize

# Corridors whose unranked sensors are placed at the end of the route instead of being dropped.
KEEP_UNRANKED_CORRIDORS = ("M",)


@dataclass(frozen=True)
class RoadNetwork:
    """Lookup views derived from a corridor table, for use in joins.

    ``corridors`` has one row per listed sensor: ``corridor``, ``node_id``, ``longitude``, ``latitude``,
    ``street_near_by``, and its travel order in each direction, ``left_rank`` and ``right_rank``.
    If ``routes`` is set, the network is restricted to those routes.
    """

    corridors: DataFrame
    keep_unranked: tuple[str, ...] = KEEP_UNRANKED_CORRIDORS
    routes: DataFrame | None = None

    def limited_to(self, routes: DataFrame) -> "RoadNetwork":
        """Return a copy restricted to ``routes``, so jobs drop other corridors' detections before the shuffle."""
        return replace(
            self,
            corridors=materialize(self.corridors.join(routes, "corridor", "left_semi")),
            routes=routes,
        )

    @cached_property
    def stops(self) -> DataFrame:
        """Each route's sensors in travel order, with a 1-based ``stop_no``, ``next_node`` and ``n_sensors``.

        Sensors are deduplicated by keeping their minimum rank, and ties are broken by ``node_id``. Directions
        are ranked independently, and those with fewer than two sensors are dropped. When several routes
        share an edge, ``is_first_use`` is true for exactly one of them.
        """
        sensor_rows = self.corridors.filter(col("node_id").isNotNull()).repartition(
            "corridor"
        )
        ranks = sensor_rows.groupBy("corridor", "node_id").agg(
            F.min(nan_as_null(col("left_rank"))).alias("left"),
            F.min(nan_as_null(col("right_rank"))).alias("right"),
        )
        route_sensors = ranks.unpivot(
            ["corridor", "node_id"], ["left", "right"], "direction", "rank"
        ).filter(
            col("rank").isNotNull() | col("corridor").isin(list(self.keep_unranked))
        )
        if self.routes is not None:
            route_sensors = route_sensors.join(self.routes, ROUTE_KEY, "left_semi")
        route_window = Window.partitionBy(*ROUTE_KEY).orderBy(
            asc_nulls_last("rank"), "node_id"
        )
        full_window = route_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        stops = route_sensors.select(
            *ROUTE_KEY,
            row_number().over(route_window).alias("stop_no"),
            "node_id",
            lead("node_id").over(route_window).alias("next_node"),
            count("*").over(full_window).cast("int").alias("n_sensors"),
        ).filter(col("n_sensors") > 1)
        edge_row_number = row_number().over(
            Window.partitionBy("node_id", "next_node").orderBy(*ROUTE_KEY)
        )
        return materialize(stops.withColumn("is_first_use", edge_row_number == 1))

    @cached_property
    def links(self) -> DataFrame:
        """Each route's consecutive sensor pairs, with ``link_no``, ``from_node``, ``to_node`` and ``link_name``."""
        return self.stops.filter(col("next_node").isNotNull()).select(
            *ROUTE_KEY,
            col("stop_no").alias("link_no"),
            col("node_id").alias("from_node"),
            col("next_node").alias("to_node"),
            concat_ws("_", "node_id", "next_node").alias("link_name"),
        )

    @cached_property
    def lengths(self) -> DataFrame:
        """The number of links per route, as ``n_links``."""
        first_stops = self.stops.filter(col("stop_no") == 1)
        return broadcast_if_small(
            first_stops.select(*ROUTE_KEY, (col("n_sensors") - 1).alias("n_links")),
            self.max_links,
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The distinct (``from_node``, ``to_node``) pairs across all links."""
        return broadcast_if_small(self._edges(), self.max_links)

    @cached_property
    def edge_ends(self) -> DataFrame:
        """One row per edge endpoint, with its ``node_id``; ``is_departure`` marks the upstream endpoint."""
        endpoints = self._edges().withColumn(
            "is_departure", explode(lit([True, False]))
        )
        node_id = when(col("is_departure"), col("from_node")).otherwise(col("to_node"))
        return broadcast_if_small(
            endpoints.withColumn("node_id", node_id), 2 * self.max_links
        )

    @cached_property
    def sensors(self) -> DataFrame:
        """The distinct ``node_id`` values in the corridor table, including unranked sensors."""
        return broadcast_if_small(
            self.corridors.select("node_id").dropna().distinct(), self.n_rows
        )

    @cached_property
    def places(self) -> DataFrame:
        """Sensor coordinates as a ``place`` struct, averaged over the rows with a finite longitude and latitude."""
        geolocated = self.corridors.filter(
            is_finite(col("longitude")) & is_finite(col("latitude"))
        )
        mean_coords = struct(
            avg("longitude").alias("longitude"), avg("latitude").alias("latitude")
        )
        return broadcast_if_small(
            geolocated.groupBy("node_id").agg(mean_coords.alias("place")), self.n_rows
        )

    @cached_property
    def n_rows(self) -> int:
        """The row count of the corridor table, used to bound the size of each derived view."""
        return self.corridors.count()

    @property
    def max_links(self) -> int:
        """An upper bound on the number of links: a listed sensor starts at most one in each direction."""
        return 2 * self.n_rows

    def on_links(self, edge_results: DataFrame) -> DataFrame:
        """Join per-edge results to the links, fanning them out to every route that uses the edge."""
        return edge_results.join(
            broadcast_if_small(self.links, self.max_links), EDGE_KEY
        )

    def at_listed_sensors(self, detections: DataFrame) -> DataFrame:
        """Keep the detections whose ``node_id`` is in the corridor table, including unranked sensors."""
        sensor_ids = broadcast_if_small(self.corridors.select("node_id"), self.n_rows)
        return detections.join(sensor_ids, "node_id", "left_semi")

    def _edges(self) -> DataFrame:
        unique_edges = self.stops.filter(
            col("is_first_use") & col("next_node").isNotNull()
        )
        return unique_edges.select(
            col("node_id").alias("from_node"), col("next_node").alias("to_node")
        )
