"""Jobs that update stored detections and profiles with late-arriving uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate

from wayclock.operators.corrections import apply_uploads, check_uploads
from wayclock.operators.detections import (
    RAW_SCHEMA,
    with_file_date,
    with_file_date_via_lookup,
)
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.plans.extraction import write_profile_days
from wayclock.sources.quarantine import filter_accepted, filter_rejected
from wayclock.sources.tables import (
    DatePartitionedTable,
    Day,
    collect_distinct_dates,
    save_table,
)


def detection_table(spark: SparkSession, output: str) -> DatePartitionedTable:
    """Return the raw detection table, partitioned by source file date. Undated files go to the null partition."""
    schema = f"{RAW_SCHEMA}, uploaded_at timestamp_ntz, merge_action string, service_date date"
    return DatePartitionedTable(spark, f"{output}/detections", schema)


def store_detections(detections: DataFrame, output: str) -> None:
    """Write the initial load of daily detections, overwriting their date partitions."""
    initial_df = detections.withColumns(
        {"uploaded_at": lit(None).cast("timestamp_ntz"), "merge_action": lit("kept")}
    )
    table = detection_table(detections.sparkSession, output)
    table.overwrite_partitions(
        with_file_date_via_lookup(initial_df).select(*table.columns)
    )


def merge_uploads(uploads: DataFrame, output: str) -> list[Day]:
    """Upsert late uploads into the detection table and return the affected dates. Other partitions are not read.

    Rows without a record id go to a quarantine table named after the batch's latest upload timestamp.
    """
    checked_df = check_uploads(uploads)
    latest_upload_ts = uploads.agg(
        translate(F.max("uploaded_at").cast("string"), " :", "_-")
    ).collect()[0][0]
    if latest_upload_ts is None:
        return []
    save_table(
        filter_rejected(checked_df), output, f"quarantine/uploads/{latest_upload_ts}"
    )
    valid_df = filter_accepted(checked_df)
    affected_dates = collect_distinct_dates(
        with_file_date(valid_df.select("source_file").distinct())
    )
    table = detection_table(uploads.sparkSession, output)
    table.revise(
        affected_dates, lambda existing_df: apply_uploads(existing_df, valid_df)
    )
    return affected_dates


def refresh_profiles(
    uploads: DataFrame, network: RoadNetwork, period: Period, output: str
) -> list[Day]:
    """Merge late uploads, then recompute the stored profiles for the affected days in the period.

    Route-days may be inserted, updated or deleted. Returns the refreshed days.
    """
    days = sorted(set(merge_uploads(uploads, output)).intersection(period.days()))
    if days:
        merged_df = detection_table(uploads.sparkSession, output).read(days)
        write_profile_days(Traffic(merged_df, network, period), days, output)
    return days
