"""Readers and writers for the Parquet tables in a job's output folder."""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wayclock.session import get_target_parallelism
from wayclock.sources import storage

Day = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this many dates are checked individually, which is faster than listing all partitions of a large table.
_MAX_SINGLE_LOOKUPS = 16


def save_table(
    df: DataFrame, folder: str, name: str, replace_where: Column | None = None
) -> DataFrame:
    """Overwrite a table in an output folder and read the new rows back.

    If ``replace_where`` is given, existing rows for which it is false are preserved. All new rows must satisfy it.
    """
    if replace_where is not None and is_saved(df.sparkSession, folder, name):
        retained_rows = storage.materialize(
            load_table(df.sparkSession, folder, name).filter(~replace_where)
        )
        return save_table(df.unionByName(retained_rows), folder, name).filter(
            replace_where
        )
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``save_table``."""
    return spark.read.parquet(f"{folder}/{name}")


def is_saved(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a table has the ``_SUCCESS`` marker of a completed ``save_table`` write."""
    return storage.exists(spark, f"{folder}/{name}/_SUCCESS")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .filter("false")
    )


def collect_distinct_dates(df: DataFrame, column: str = "service_date") -> list[Day]:
    """Collect a column's distinct dates. The result size is bounded by the date range, regardless of row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table in which jobs overwrite whole partitions and leave the others unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows. A partition that loses all its rows
    is therefore overwritten with an empty Parquet file.

    ``even_dates`` indicates that partition size scales with the road network rather than traffic volume, so one
    task can write each partition. Otherwise adaptive query execution splits large partitions into multiple files.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str = "service_date"
    even_dates: bool = False

    @property
    def columns(self) -> list[str]:
        """The table's column names, in order."""
        return StructType.fromDDL(self.schema).names

    def dates(self, candidates: Collection[Day] | None = None) -> set[Day]:
        """Return the dates that have a partition, optionally restricted to ``candidates``."""
        if candidates is not None and len(candidates) <= _MAX_SINGLE_LOOKUPS:
            return {
                day
                for day in candidates
                if storage.exists(self.spark, self.folder_of(day))
            }
        existing_dates = set(self._entries("*"))
        return (
            existing_dates
            if candidates is None
            else existing_dates.intersection(candidates)
        )

    def folder_of(self, day: Day) -> str:
        """Return the partition path for a date."""
        return f"{self.path}/{self.date_column}={day or _NULL_PARTITION}"

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Files in other partitions are not listed."""
        existing_dates = self.dates(dates)
        if not existing_dates:
            return empty_table(self.spark, self.schema)
        paths = (
            [self.path]
            if dates is None
            else sorted(map(self.folder_of, existing_dates))
        )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*self.columns)
        )

    def replace(self, df: DataFrame, dates: Collection[Day]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that receive no rows."""
        partition_globs = ",".join(
            f"{day or _NULL_PARTITION}/*" for day in self.dates(dates)
        )
        files_before = (
            self._entries(f"{{{partition_globs}}}", depth=2) if partition_globs else {}
        )
        self.overwrite_partitions(df.select(*self.columns))
        files_after = (
            self._entries(f"{{{partition_globs}}}", depth=2) if partition_globs else {}
        )
        self._empty(
            [day for day, files in files_before.items() if files == files_after[day]]
        )

    def replace_keys(
        self, df: DataFrame, keys: DataFrame, dates: Collection[Day]
    ) -> None:
        """Replace all rows matching ``keys`` on ``dates`` with ``df``, preserving the rows of other keys.

        Only partitions with existing or new rows for these keys are rewritten. ``df`` is evaluated twice.
        """
        self.finish_revision()
        stale_rows = self.read(dates).join(keys, keys.columns, "left_semi")
        new_dates = set(collect_distinct_dates(df, self.date_column))
        if affected_dates := new_dates.union(
            collect_distinct_dates(stale_rows, self.date_column)
        ):
            self.revise(
                affected_dates,
                lambda existing: existing.join(
                    keys, keys.columns, "left_anti"
                ).unionByName(df),
            )
            remaining_stale_rows = self.read(affected_dates - new_dates).join(
                keys, keys.columns, "left_semi"
            )
            self._empty(collect_distinct_dates(remaining_stale_rows, self.date_column))

    def revise(
        self, dates: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for ``dates`` by applying ``transform``, which must not leave a partition empty.

        The new rows are fully written to a staging table before any partition is overwritten. If a run is
        interrupted during the overwrite, the next run completes it from the staging table without data loss.
        """
        self.finish_revision()
        transform(self.read(dates)).select(*self.columns).write.mode(
            "overwrite"
        ).parquet(self._revision)
        self.finish_revision()

    def finish_revision(self) -> None:
        """Publish any fully staged but unpublished revision, such as one left by an interrupted run."""
        markers = storage.list_names(self.spark, self._revision)
        if "_SUCCESS" in markers and "_PUBLISHED" not in markers:
            self.overwrite_partitions(
                self.spark.read.schema(self.schema).parquet(self._revision)
            )
            storage.touch(self.spark, f"{self._revision}/_PUBLISHED")

    def overwrite_partitions(
        self,
        df: DataFrame,
        *subpartition_columns: str,
        sorted_by: str | None = None,
        compression: str | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df``, optionally sorting each file on the ``sorted_by`` column."""
        if self.even_dates:
            df = df.repartition(get_target_parallelism(self.spark), self.date_column)
        else:
            df = df.hint("rebalance", self.date_column)
        if sorted_by:
            df = df.sortWithinPartitions(
                self.date_column, *subpartition_columns, sorted_by
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.date_column, *subpartition_columns).parquet(
            self.path, compression=compression
        )

    @property
    def _revision(self) -> str:
        return f"{self.path}_revision"

    def _empty(self, dates: Collection[Day]) -> None:
        for day in dates:
            empty_df = empty_table(self.spark, self.schema).drop(self.date_column)
            empty_df.write.mode("overwrite").parquet(self.folder_of(day))

    def _entries(self, pattern: str, depth: int = 1) -> dict[Day, list[str]]:
        entries = defaultdict(list)
        prefix = f"{self.date_column}="
        for name in storage.list_names(self.spark, self.path, prefix + pattern, depth):
            partition_value, _, entry = name.removeprefix(prefix).partition("/")
            entries[
                (
                    None
                    if partition_value == _NULL_PARTITION
                    else date.fromisoformat(partition_value)
                )
            ].append(entry)
        return entries
