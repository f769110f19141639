"""File utilities that work on any file system Spark is configured to use."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for libraries unaware of Spark's default file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def total_bytes(spark: SparkSession, directory: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file at or under ``paths``, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .coalesce(1)
    )
    return files.select(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
