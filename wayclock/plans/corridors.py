"""Jobs that maintain the corridor table. Each change writes a new version, so updates are atomic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wayclock.operators.keys import EDGE_KEY, ROUTE_KEY
from wayclock.operators.topology import RoadNetwork
from wayclock.sources import storage
from wayclock.sources.corridor_lists import CORRIDOR_COLUMNS, parse_corridor_files
from wayclock.sources.quarantine import filter_accepted, filter_rejected
from wayclock.sources.tables import is_saved, load_table, save_table


def load_current_corridors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the latest fully written version of the corridor table."""
    for version in sorted(_list_versions(spark, output_dir), reverse=True):
        if is_saved(spark, output_dir, _versioned_table_name(version)):
            return load_table(spark, output_dir, _versioned_table_name(version))
    raise FileNotFoundError(f"{output_dir} has no corridor table")


def store_corridors(corridors: DataFrame, output_dir: str) -> DataFrame:
    """Write ``corridors`` as the next version of the corridor table and return it."""
    version = max(_list_versions(corridors.sparkSession, output_dir), default=0) + 1
    return save_table(
        corridors.select(*CORRIDOR_COLUMNS), output_dir, _versioned_table_name(version)
    )


def ingest_corridor_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Replace the corridor table with the valid records from exported corridor lists and return it."""
    return store_corridors(_ingest_valid_records(files, output_dir), output_dir)


def update_corridors(files: DataFrame, output_dir: str) -> DataFrame:
    """Upsert new corridor lists into the stored table and return the link changes from ``diff_links``."""
    current = load_current_corridors(files.sparkSession, output_dir)
    return diff_links(
        current,
        store_corridors(upsert_corridors(current, files, output_dir), output_dir),
    )


def upsert_corridors(
    corridors: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Replace or insert each corridor that has a valid record in the new lists, leaving the others unchanged."""
    updates = _ingest_valid_records(files, output_dir)
    return corridors.join(updates, "corridor", "left_anti").unionByName(updates)


def diff_links(old_corridors: DataFrame, new_corridors: DataFrame) -> DataFrame:
    """Return every link in either corridor table, with its ``old_link_no`` and ``new_link_no``.

    ``status`` is one of ``added``, ``removed``, ``moved`` or ``same``.
    """
    old_links, new_links = (
        RoadNetwork(corridors).links.select(
            *ROUTE_KEY, *EDGE_KEY, col("link_no").alias(name)
        )
        for corridors, name in (
            (old_corridors, "old_link_no"),
            (new_corridors, "new_link_no"),
        )
    )
    status = (
        when(col("old_link_no").isNull(), "added")
        .when(col("new_link_no").isNull(), "removed")
        .when(col("old_link_no") != col("new_link_no"), "moved")
        .otherwise("same")
    )
    return old_links.join(new_links, [*ROUTE_KEY, *EDGE_KEY], "full").withColumn(
        "status", status
    )


def _ingest_valid_records(files: DataFrame, output_dir: str) -> DataFrame:
    records = storage.materialize(parse_corridor_files(files))
    rejected = filter_rejected(records).select("source_file", "record_text", "reason")
    save_table(rejected, output_dir, "quarantine/corridor_records")
    return filter_accepted(records).select(*CORRIDOR_COLUMNS)


def _list_versions(spark: SparkSession, output_dir: str) -> list[int]:
    return [
        int(name)
        for name in storage.list_names(spark, f"{output_dir}/corridors")
        if name.isdecimal()
    ]


def _versioned_table_name(version: int) -> str:
    return f"corridors/{version:06d}"
