"""Queries that ingest source data, extract route profiles and incrementally update both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit

from wayclock.operators import profiles
from wayclock.operators.keys import ROUTE_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.plans import backfill, corridors, extraction, ingestion, late_uploads
from wayclock.queries.dataset import Dataset
from wayclock.sources import archives
from wayclock.sources.profile_files import read_profile_files
from wayclock.sources.series_files import read_exported_series
from wayclock.sources.storage import materialize, create_scratch_folder


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return gap-filled five-minute travel times for every route and day."""
    return extraction.extract_profiles(
        Dataset(spark, data_dir).traffic, create_scratch_folder(spark, "profiles")
    )


def extract_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wide CSV files from daily logs and corridor lists and return their lines."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "profile-files")
    archives.restore_logs(data.table("detection_lines"), f"{folder}/logs")
    archives.restore_corridor_lists(data.table("corridor_files"), f"{folder}/lists")
    export_dir = extraction.extract_files(
        spark, f"{folder}/logs", f"{folder}/lists", data.period, f"{folder}/output"
    )
    return read_profile_files(spark, export_dir)


def ingest_detection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the period's daily logs and return the well-formed records."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "logs")
    archives.restore_logs(data.table("detection_lines"), f"{folder}/logs")
    return ingestion.ingest_logs(
        spark, f"{folder}/logs", data.period, f"{folder}/output"
    )


def quarantine_detection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected log line with its rejection reason."""
    lines = Dataset(spark, data_dir).table("detection_lines")
    return ingestion.check_delivery(lines, create_scratch_folder(spark, "delivery"))


def load_corridor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corridor table from the exported corridor lists."""
    files = Dataset(spark, data_dir).table("corridor_files")
    return corridors.ingest_corridor_files(
        files, create_scratch_folder(spark, "corridors")
    )


def apply_corridor_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updated corridor lists to the corridor table and return the added, removed and moved links."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "corridors")
    corridors.store_corridors(data.table("corridor_nodes"), output)
    return corridors.update_corridors(data.table("corridor_files"), output)


def backfill_surveyed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill routes changed by the updated corridor lists and return all profiles with a ``rebuilt`` flag."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "backfill")
    corridors.store_corridors(data.table("corridor_nodes"), output)
    extraction.write_profile_days(data.traffic, data.period.days(), output)
    changed_df = backfill.backfill_routes(
        data.table("corridor_files"), data.table("detections"), data.period, output
    )
    return (
        extraction.profile_table(spark, output)
        .read()
        .drop("day_of_week", "run_no")
        .join(
            RoadNetwork(corridors.load_current_corridors(spark, output)).lengths,
            ROUTE_KEY,
            "left",
        )
        .join(changed_df.withColumn("rebuilt", lit(True)), ROUTE_KEY, "left")
        .fillna({"rebuilt": False})
    )


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid detections at corridor sensors, enriched with slot, sensor location and ranks."""
    return extraction.store_clean_detections(
        Dataset(spark, data_dir).traffic, create_scratch_folder(spark, "clean")
    )


def merge_late_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late uploads into the detection table and return the merged detections."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "merge")
    late_uploads.store_detections(data.table("detections"), output)
    late_uploads.merge_uploads(data.table("late_detections"), output)
    return late_uploads.detection_table(spark, output).read().drop("service_date")


def refresh_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the days with late uploads and return all profiles with a ``refreshed`` flag."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "refresh")
    extraction.write_profile_days(data.traffic, data.period.days(), output)
    late_uploads.store_detections(data.table("detections"), output)
    refreshed_days = late_uploads.refresh_profiles(
        data.table("late_detections"), data.network, data.period, output
    )
    profiles_df = (
        extraction.profile_table(spark, output).read().drop("day_of_week", "run_no")
    )
    return profiles_df.withColumn("refreshed", col("service_date").isin(refreshed_days))


def profiles_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the route profiles as model input files and return their lines."""
    curves = Dataset(spark, data_dir).traffic.route_curves()
    route_profiles = profiles.route_profiles(materialize(curves.drop("links")))
    return read_exported_series(
        spark,
        extraction.export_series(
            route_profiles, create_scratch_folder(spark, "series")
        ),
    )


def route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between consecutive sensors on every route."""
    return Dataset(spark, data_dir).network.links


def route_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a profile can be built for each route and day, and which sensors had no detections."""
    return Dataset(spark, data_dir).traffic.coverage()


def link_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full day of slots for every link, with gap-filled slots flagged."""
    return profiles.link_profiles(Dataset(spark, data_dir).traffic.link_days())


def wide_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of the route with the most days of coverage, with a column per link."""
    traffic = Dataset(spark, data_dir).traffic
    routes = (
        traffic.coverage()
        .groupBy(*ROUTE_KEY, "n_sensors")
        .agg(count_if(col("status") == "ok").alias("n_days"))
    )
    best_route = (
        routes.orderBy(desc("n_days"), desc("n_sensors"), *ROUTE_KEY)
        .select(*ROUTE_KEY)
        .first()
    )
    return extraction.wide_route_profile(traffic, *(best_route or ("", "")))
