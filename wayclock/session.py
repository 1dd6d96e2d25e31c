"""Spark session defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # A sensor at an intersection or a shared device ID can be a heavily skewed join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when runtime statistics show that partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows that pack a whole day are small but compute-intensive, so small inputs still benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_LOCAL_SPARK_CONF = {
    # On a local disk, listing a year of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the tuning defaults."""
    builder = SparkSession.builder.appName("wayclock").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs rerun their plans per batch or date range, each with more stages than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    defaults = dict(_DEFAULT_SPARK_CONF)
    if sc.master.startswith("local"):
        defaults |= _LOCAL_SPARK_CONF | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the explicit partition count for small, compute-intensive data that Spark would under-parallelize."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
