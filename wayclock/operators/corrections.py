"""Late-arriving data: delayed sensor uploads, resends and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from wayclock.operators.detections import RAW_COLUMNS, with_file_date

# A logger's sequence number identifies a record only within its daily file, and may appear on multiple rows.
RECORD_KEY = ["source_file", "record_id"]
UPLOAD_COLUMNS = [*RAW_COLUMNS, "uploaded_at"]


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, set to ``record_id`` for rows with a null record ID."""
    return uploads.withColumn("reason", when(col("record_id").isNull(), "record_id"))


def get_latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the distinct rows of each record's latest upload, with its count of upload times as ``n_uploads``."""
    versions = uploads.select(*UPLOAD_COLUMNS).distinct()
    latest_uploads = versions.groupBy(*RECORD_KEY).agg(
        F.max("uploaded_at").alias("uploaded_at"),
        count_distinct("uploaded_at").alias("n_uploads"),
    )
    return versions.join(latest_uploads, [*RECORD_KEY, "uploaded_at"]).select(
        *UPLOAD_COLUMNS, "n_uploads"
    )


def apply_uploads(existing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert the uploads into the existing rows, keeping the latest version of each record.

    ``merge_action`` is relative to the originally delivered daily files: ``kept``, ``updated`` or
    ``inserted``. Versions from earlier merges are compared with the new ones, so the upsert is idempotent
    and order-independent. ``service_date`` is derived only for uploaded rows; the others keep theirs.
    """
    uploaded_keys = uploads.select(*RECORD_KEY).distinct()
    unchanged = existing.join(uploaded_keys, RECORD_KEY, "left_anti")
    matched = existing.join(uploaded_keys, RECORD_KEY, "left_semi")
    earlier_uploads = matched.filter(col("uploaded_at").isNotNull())
    original_keys = (
        matched.filter(col("merge_action") != "inserted").select(*RECORD_KEY).distinct()
    )
    versions = get_latest_versions(
        uploads.select(*UPLOAD_COLUMNS).union(earlier_uploads.select(*UPLOAD_COLUMNS))
    )
    labelled = versions.join(
        original_keys.withColumn("merge_action", lit("updated")), RECORD_KEY, "left"
    )
    upserts = with_file_date(labelled.fillna({"merge_action": "inserted"}))
    columns = [*UPLOAD_COLUMNS, "merge_action", "service_date"]
    return unchanged.select(*columns).union(upserts.select(*columns))
