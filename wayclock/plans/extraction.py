"""Jobs that turn detections into stored or exported route profiles."""

import logging
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from wayclock.functions.clock import FIRST_DAYTIME_SLOT
from wayclock.functions.file_names import series_file_route
from wayclock.operators import detections, profiles, series
from wayclock.operators.keys import ROUTE_DAY_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.plans.corridors import ingest_corridor_files
from wayclock.plans.ingestion import ingest_logs
from wayclock.sources import storage
from wayclock.sources.corridor_lists import read_corridor_files
from wayclock.sources.exports import Export
from wayclock.sources.profile_files import write_profile_files
from wayclock.sources.series_files import write_series_files
from wayclock.sources.tables import DatePartitionedTable, save_table

logger = logging.getLogger(__name__)

DAYS_PER_COMMIT = 31

_PROGRESS_SCHEMA = "service_date date, run_no int"


def profile_table(spark: SparkSession, output: str) -> DatePartitionedTable:
    """Return the route profile table. ``run_no`` is the resumable run that wrote a day, or null for other jobs."""
    schema = f"{profiles.PROFILE_SCHEMA}, run_no int"
    return DatePartitionedTable(
        spark, f"{output}/route_profiles", schema, even_dates=True
    )


def store_clean_detections(traffic: Traffic, output: str) -> DataFrame:
    """Write and return the period's valid detections at corridor sensors, enriched with slot, location and ranks."""
    clean_df = detections.with_corridor_details(
        traffic.valid, traffic.network.corridors
    )
    table = DatePartitionedTable(
        clean_df.sparkSession, f"{output}/clean_detections", clean_df.schema.toDDL()
    )
    table.replace(clean_df, traffic.period.days())
    return table.read(traffic.period.days())


def extract_profiles(traffic: Traffic, output: str) -> DataFrame:
    """Write and return the five-minute travel times for every route and day in the period.

    Only the period's partitions are overwritten. Route-days with no data, or with a sensor that has no
    detections, are skipped; ``reports/coverage`` lists them with the reason.
    """
    write_profile_days(traffic, traffic.period.days(), output)
    return (
        profile_table(traffic.raw.sparkSession, output)
        .read(traffic.period.days())
        .drop("run_no")
    )


def write_profile_days(
    traffic: Traffic, days: list[date], output: str, run_no: int | None = None
) -> None:
    """Compute the profiles for the given days and overwrite their partitions."""
    curves = _build_curves_and_report_coverage(traffic, days, output)
    profiles_df = profiles.route_profiles(curves).withColumn(
        "run_no", lit(run_no).cast("int")
    )
    table = profile_table(profiles_df.sparkSession, output)
    # Finish any interrupted backfill first, or its stale data would later be published over these newer rows.
    table.finish_revision()
    table.replace(profiles_df, days)


def extract_resumably(
    traffic: Traffic,
    output: str,
    days_per_commit: int = DAYS_PER_COMMIT,
    stop_after: date | None = None,
) -> list[date]:
    """Extract profiles for the days that no earlier run has completed and return the days processed.

    A day is marked complete only after its profiles are written, even if it produces no rows. Partial output
    from an interrupted run is overwritten. ``stop_after`` is the last date to process in this run.
    """
    spark = traffic.raw.sparkSession
    progress_path = f"{output}/finished_days"
    completed: dict[date, int] = {}
    if storage.exists(spark, progress_path):
        completed = dict(
            spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path).collect()
        )
    run_no = max(completed.values(), default=0) + 1
    pending = [
        day
        for day in traffic.period.days()
        if day not in completed and day <= (stop_after or date.max)
    ]
    for batch_start in range(0, len(pending), days_per_commit):
        days = pending[batch_start : batch_start + days_per_commit]
        write_profile_days(traffic, days, output, run_no)
        progress = spark.createDataFrame(pa.table({"service_date": days})).withColumn(
            "run_no", lit(run_no)
        )
        progress.write.mode("append").parquet(progress_path)
        logger.info("run %d has finished the days up to %s", run_no, days[-1])
    return pending


def summarize_stored_route_days(spark: SparkSession, output: str) -> DataFrame:
    """Summarize each stored route-day for validation: slot count, mean, peak, missing links and run number."""
    return (
        profile_table(spark, output)
        .read()
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            count("*").cast("int").alias("n_slots"),
            avg("total_h").alias("mean_total_h"),
            F.max("total_h").alias("max_total_h"),
            F.max("n_links_missing").alias("n_links_missing"),
            F.min("run_no").alias("run_no"),
        )
    )


def extract_files(
    spark: SparkSession,
    log_folder: str,
    corridor_folder: str,
    period: Period,
    output: str,
) -> str:
    """Write one wide CSV file per route and day from daily logs and corridor lists; return the export folder.

    The logs are landed as Parquet first, so the job parses the raw text only once.
    """
    network = RoadNetwork(
        ingest_corridor_files(read_corridor_files(spark, corridor_folder), output)
    )
    traffic = Traffic(ingest_logs(spark, log_folder, period, output), network, period)
    folder = f"{output}/profile_files"
    n_files = write_profile_files(
        _build_curves_and_report_coverage(traffic, period.days(), output),
        folder,
        period,
    )
    logger.info("wrote %d profile files to %s", n_files, folder)
    return folder


def wide_route_profile(traffic: Traffic, corridor: str, direction: str) -> DataFrame:
    """Return one route's profiles with a column per link, shuffling and matching only its corridor's detections."""
    route = traffic.raw.sparkSession.createDataFrame(
        pa.table({"corridor": [corridor], "direction": [direction]})
    )
    route_traffic = replace(traffic, network=traffic.network.limited_to(route))
    return profiles.wide_profile(
        route_traffic.route_curves(), route_traffic.network, corridor, direction
    )


def export_series(
    route_profiles: DataFrame,
    output: str,
    first_slot: int = FIRST_DAYTIME_SLOT,
    complete_only: bool = True,
) -> str:
    """Export the daytime slots of route profiles as model input files and return the export folder.

    A route-day with a missing link understates the total. It is listed in ``reports/incomplete_route_days``
    and excluded unless ``complete_only`` is False. The model job only accepts route ids of letters, digits and
    underscores; other routes are still exported, with a warning, and listed in ``reports/unreadable_series_files``.
    """
    incomplete = route_profiles.filter(col("n_links_missing") > 0).select(
        *ROUTE_DAY_KEY, "n_links_missing"
    )
    save_table(incomplete.distinct(), output, "reports/incomplete_route_days")
    days = series.profiles_to_days(
        profiles.filter_complete(route_profiles) if complete_only else route_profiles,
        first_slot,
    )
    folder = f"{output}/series_files"
    n_files = write_series_files(days, folder, first_slot)
    logger.info("wrote %d series files to %s", n_files, folder)
    files = (
        Export(days.sparkSession, folder)
        .manifest()
        .filter("is_current")
        .select("file_path")
    )
    unreadable_files = files.filter(series_file_route(col("file_path")) == "")
    if not save_table(
        unreadable_files, output, "reports/unreadable_series_files"
    ).isEmpty():
        logger.warning(
            "the model job will reject some files; see %s/reports/unreadable_series_files",
            output,
        )
    return folder


def _build_curves_and_report_coverage(
    traffic: Traffic, days: list[date], output: str
) -> DataFrame:
    period = Period(min(days), max(days))
    traffic = replace(traffic, period=period)
    coverage = traffic.coverage()
    if len(days) < len(period.days()):
        coverage = coverage.filter(col("service_date").isin(days))
    coverage = save_table(coverage, output, f"reports/coverage/{period}")
    return traffic.route_curves(
        coverage.filter(col("status") == "ok").select(*ROUTE_DAY_KEY)
    )
