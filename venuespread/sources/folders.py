"""Names in the shared folder, read without opening any file."""

from __future__ import annotations

from pyspark.sql import SparkSession


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in a folder; none when it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in system.listStatus(path))


def values_in(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of a partition column that has its folders directly in a folder."""
    return [name.split("=", 1)[1] for name in names_in(spark, folder) if name.startswith(f"{column}=")]
