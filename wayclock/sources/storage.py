"""Shared storage helpers for checkpoints, intermediate tables and file system operations."""

import tempfile
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Writer options that make output files visible on task commit rather than on job commit.
COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Small row groups limit writer and reader buffer sizes, even for large values.
_WORKING_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wayclock-")
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet, for large data or reads that benefit from column pruning."""
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.options(**_WORKING_TABLE_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(
    spark: SparkSession, folder: str, pattern: str = "*", depth: int = 1
) -> list[str]:
    """List relative paths ``depth`` levels below a folder that match a glob; empty if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    locations = (matches[index].toString() for index in range(len(matches or ())))
    return sorted("/".join(location.split("/")[-depth:]) for location in locations)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location as a fully qualified, escaped URI that resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
