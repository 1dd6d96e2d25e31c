"""Streaming jobs that maintain link and route travel times.

The two detections in a pair may arrive in either order, any number of batches apart, so all detections at corridor
sensors are retained as state. Each batch reads only the hours its rows can match, matches only its own devices, and
writes count and sum deltas per slot. Means and profiles are computed from these deltas, whose size doesn't grow with
traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from wayclock.functions.clock import MINUTE_US
from wayclock.operators import matching, profiles
from wayclock.operators.coverage import get_covered_route_days
from wayclock.operators.detections import (
    group_by_device_day,
    filter_identified,
    filter_to_period,
    valid_detections,
)
from wayclock.operators.keys import DEVICE_DAY_KEY, EDGE_DAY_KEY, SENSOR_DAY_KEY
from wayclock.operators.skew import Transform, as_lookup, repartition_if_large
from wayclock.operators.topology import RoadNetwork
from wayclock.period import Period
from wayclock.sources.storage import materialize
from wayclock.sources.tables import DatePartitionedTable
from wayclock.streaming.journal import (
    Reach,
    day_zone,
    file_batch,
    hour_zone,
    read_batch,
    read_earlier,
    slot_zone,
)
from wayclock.streaming.live_table import LiveTable, absorb, for_each_batch

_DETECTION_SCHEMA = "mac_id string, service_date date, node_id bigint, time_us bigint, dwell_us bigint, zone int"
_SLOT_KEY = [*EDGE_DAY_KEY, "slot"]

# A negative dwell extends a departure's match window. If it exceeds this limit, the row is stored in the all-day zone.
_TYPICAL_MATCH_WINDOW_US = 65 * MINUTE_US


def link_slot_means(
    detections: DataFrame, network: RoadNetwork, period: Period, output_path: str
) -> LiveTable:
    """Maintain the pair count and mean travel time per link and slot."""
    schema = "corridor string, direction string, link_no int, service_date date, slot int, n_pairs long, mean_h double"
    table = DatePartitionedTable(
        detections.sparkSession,
        f"{output_path}/live/link_slot_means",
        schema,
        even_dates=True,
    )

    def compute_link_means(deltas: DataFrame) -> DataFrame:
        return network.on_links(_compute_mean_travel_time_by_slot(deltas))

    return _maintain_from_deltas(
        detections,
        network,
        period,
        table,
        compute_link_means,
        unit=["service_date", "slot"],
    )


def route_profiles(
    detections: DataFrame, network: RoadNetwork, period: Period, output_path: str
) -> LiveTable:
    """Maintain route profiles over all rows received. A route-day appears once all of its sensors have reported.

    Gaps are filled with the daily mean, so one new pair can change every slot and each day is recomputed in full.
    """
    schema = "corridor string, direction string, service_date date, slot int, total_h double, n_links_missing int"

    def compute_profiles(deltas: DataFrame) -> DataFrame:
        route_days = get_covered_route_days(
            deltas.select(*SENSOR_DAY_KEY).distinct(), network
        )
        # An edge-day has at most one row per slot and batch. One shuffle covers the sum, array aggregation and join.
        link_days = profiles.link_days(
            _compute_mean_travel_time_by_slot(deltas.repartition(*EDGE_DAY_KEY)),
            route_days,
            network,
        )
        return profiles.route_profiles(profiles.route_curves(link_days))

    table = DatePartitionedTable(
        detections.sparkSession,
        f"{output_path}/live/route_profiles",
        schema,
        even_dates=True,
    )
    return _maintain_from_deltas(detections, network, period, table, compute_profiles)


def _maintain_from_deltas(
    detections: DataFrame,
    network: RoadNetwork,
    period: Period,
    table: DatePartitionedTable,
    transform: Transform,
    unit: Sequence[str] = (),
) -> LiveTable:
    """Maintain a table from per-batch deltas: slot totals, plus marker rows recording which sensors reported."""
    state_table = DatePartitionedTable(
        table.spark, f"{table.path}_sightings", _DETECTION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = network.at_listed_sensors(
            valid_detections(filter_to_period(batch_df, period))
        )
        detection_counts = materialize(
            valid_df.groupBy(*SENSOR_DAY_KEY, *_match_zone_bounds()).count()
        )
        n_rows = detection_counts.agg(zeroifnull(F.sum("count"))).collect()[0][0]
        read_scope = Reach.of(
            detection_counts,
            array_append(sequence("first_zone", "last_zone"), day_zone()),
        )
        existing_df = read_earlier(state_table, read_scope, batch_id)
        existing_dates = state_table.dates(read_scope.dates)
        file_batch(
            state_table,
            filter_identified(valid_df).withColumn("zone", _detection_zone()),
            batch_id,
        )
        if existing_dates:
            batch_devices = (
                read_batch(state_table, existing_dates, batch_id)
                .select(*DEVICE_DAY_KEY)
                .distinct()
            )
            existing_df = existing_df.join(
                as_lookup(batch_devices), DEVICE_DAY_KEY, "left_semi"
            )
        delta_totals = _compute_delta_totals(
            read_batch(state_table, read_scope.dates, batch_id),
            existing_df,
            network,
            n_rows,
        )
        deltas = delta_totals.unionByName(
            detection_counts.select(*SENSOR_DAY_KEY).distinct(),
            allowMissingColumns=True,
        )
        absorb(
            table,
            materialize(deltas.withColumn("zone", slot_zone())),
            batch_id,
            transform,
            unit,
        )

    return for_each_batch(detections, table, process_batch)


def _detection_zone() -> Column:
    exceeds_typical_window = (
        matching.TravelLimits().deadline_us()
        > col("time_us") + _TYPICAL_MATCH_WINDOW_US
    )
    return when(exceeds_typical_window, day_zone()).otherwise(hour_zone(col("time_us")))


def _match_zone_bounds() -> list[Column]:
    """Return the zones of the earliest departure and the latest arrival that a detection can match."""
    first_zone = hour_zone(greatest("time_us", lit(0)) - _TYPICAL_MATCH_WINDOW_US)
    return [
        first_zone.alias("first_zone"),
        hour_zone(matching.TravelLimits().deadline_us()).alias("last_zone"),
    ]


def _compute_delta_totals(
    new_df: DataFrame, existing_df: DataFrame, network: RoadNetwork, n_rows: int
) -> DataFrame:
    """Compute the change in slot totals from adding a batch of ``n_rows`` detections to ``existing_df``.

    The after and before versions of each device are matched in one pass by prefixing its ID with "+" or "-".
    """
    versions = new_df.withColumn("sign", lit("+")).unionByName(
        existing_df.withColumn("sign", explode(lit(["+", "-"])))
    )
    totals = matching.pair_totals(
        group_by_device_day(versions.withColumn("mac_id", concat("sign", "mac_id"))),
        network.edges,
    )
    signed_totals = matching.with_slot(totals).withColumn(
        "sign", when(col("mac_id").startswith("+"), 1).otherwise(-1)
    )
    return (
        repartition_if_large(signed_totals, _SLOT_KEY, n_rows)
        .groupBy(*_SLOT_KEY)
        .agg(
            *(
                F.sum(col("sign") * col(col_name)).alias(col_name)
                for col_name in ("n_pairs", "total_us")
            )
        )
        .filter(col("n_pairs") > 0)
    )


def _compute_mean_travel_time_by_slot(deltas: DataFrame) -> DataFrame:
    return matching.aggregate_mean_travel(
        deltas.filter(col("slot").isNotNull()), _SLOT_KEY
    )
