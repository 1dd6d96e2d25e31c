"""Sensor, device, link and route reports derived from the detections."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.analytics import (
    congestion,
    devices,
    links,
    network,
    routes,
    sensors,
    sketches,
    trips,
)
from wayclock.operators.detections import group_by_device_day
from wayclock.operators.keys import LINK_DAY_KEY
from wayclock.plans.summaries import store_device_summaries
from wayclock.queries.dataset import Dataset
from wayclock.sources.storage import create_scratch_folder


def detection_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by each cleaning rule, duplicates, missing device IDs and date mismatches per daily file."""
    dataset = Dataset(spark, data_dir)
    return sensors.compute_file_quality_metrics(
        dataset.table("detections"), dataset.network
    )


def sensor_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly detection counts, device counts and dwell time per sensor."""
    return sensors.compute_hourly_volumes(Dataset(spark, data_dir).valid_detections())


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which a route's sensor recorded no detections."""
    dataset = Dataset(spark, data_dir)
    return sensors.find_outages(dataset.valid_detections(), dataset.network)


def sensor_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's PageRank in the traffic flow graph."""
    return network.compute_sensor_pagerank(
        group_by_device_day(Dataset(spark, data_dir).valid_detections())
    )


def stationary_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that remain near a sensor over multiple days."""
    return devices.find_stationary_devices(Dataset(spark, data_dir).dated_detections())


def cloned_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs shared by multiple vehicles."""
    dataset = Dataset(spark, data_dir)
    return devices.find_cloned_ids(dataset.valid_detections(), dataset.network)


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's detections into trips across the sensor network."""
    return trips.sessionize_trips(
        group_by_device_day(Dataset(spark, data_dir).valid_detections())
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between each pair of sensors on workdays, weekends and holidays."""
    return trips.build_origin_destination_matrix(
        device_trips(spark, data_dir), Dataset(spark, data_dir).calendar()
    )


def link_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upstream/downstream detection pair per device and link, with its travel time."""
    return links.get_link_traversals(Dataset(spark, data_dir).traffic)


def link_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean measured travel time per link, day and slot."""
    return links.measured_means(Dataset(spark, data_dir).traffic)


def nearest_match_link_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link travel times from one-to-one detection matches."""
    return links.nearest_match_means(Dataset(spark, data_dir).traffic)


def overnight_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize link traversals that cross midnight."""
    return links.compute_overnight_means(Dataset(spark, data_dir).traffic)


def link_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of upstream devices matched downstream, per link and day."""
    return links.compute_match_rates(Dataset(spark, data_dir).traffic)


def profile_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measured slot coverage of each link's daily profile."""
    return links.compute_slot_coverage(Dataset(spark, data_dir).traffic.link_days())


def link_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's daily speed."""
    return links.compute_daily_speeds(Dataset(spark, data_dir).traffic)


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact travel-time percentiles and the planning time index per link and hour of day."""
    return links.reliability(Dataset(spark, data_dir).traffic)


def robust_link_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly link travel times, excluding outliers such as vehicles that stopped en route."""
    return links.compute_robust_hourly_means(Dataset(spark, data_dir).traffic)


def bottleneck_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten links by total delay in each month."""
    return links.find_bottlenecks(Dataset(spark, data_dir).traffic)


def link_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each link's travel times with the lagged travel times of the next link downstream."""
    dataset = Dataset(spark, data_dir)
    return links.compute_lag_correlations(dataset.traffic.slot_means(), dataset.network)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a link's travel time was well above its baseline."""
    dataset = Dataset(spark, data_dir)
    link_episodes = dataset.network.on_links(
        congestion.find_congestion_episodes(dataset.traffic)
    )
    return link_episodes.select(
        *LINK_DAY_KEY, "start_slot", "end_slot", "n_pairs", "peak_h", "usual_us"
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congested slots that are adjacent in space and time into traffic jams."""
    return congestion.merge_episodes_into_jams(
        congestion.find_congestion_episodes(Dataset(spark, data_dir).traffic)
    )


def fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between each pair of sensors per month."""
    return network.find_fastest_paths(Dataset(spark, data_dir).traffic)


def weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's typical daily profile per weekday, grouping holidays separately."""
    dataset = Dataset(spark, data_dir)
    return routes.compute_typical_day_profiles(
        dataset.traffic.route_curves(), dataset.calendar()
    )


def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's morning and afternoon peak hours by travel time."""
    return routes.find_peak_hours(Dataset(spark, data_dir).traffic.route_curves())


def interpolated_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build route profiles with gaps interpolated from the neighbouring measured slots."""
    return routes.interpolate_profiles(Dataset(spark, data_dir).traffic.link_days())


def experienced_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route travel time a vehicle would experience for each departure slot."""
    return routes.compute_experienced_travel_times(
        Dataset(spark, data_dir).traffic.route_curves()
    )


def route_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-to-end route travel times for individual devices."""
    dataset = Dataset(spark, data_dir)
    return trips.build_journeys(dataset.traffic.devices, dataset.network)


def approx_sensor_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per sensor and month from stored daily summaries."""
    dataset = Dataset(spark, data_dir)
    daily = store_device_summaries(
        dataset.table("detections"),
        dataset.period,
        create_scratch_folder(spark, "devices"),
    )
    return sketches.estimate_devices_per_period(daily)


def approx_link_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly travel-time percentiles per link."""
    return sketches.estimate_monthly_percentiles(Dataset(spark, data_dir).traffic)


def approx_frequent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter device IDs that are frequent enough to skew detection matching."""
    return sketches.find_frequent_devices(Dataset(spark, data_dir).valid_detections())


def approx_corridor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of corridors."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_corridor_overlap(
        dataset.valid_detections(), dataset.network
    )
