"""Read the landed Parquet tables with their fixed schemas, as batch or as stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from venuespread.schemas import TABLES
from venuespread.sources.folders import names_in


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; a fixed schema skips inference and pins types."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files that grows by appends.

    ``file_glob`` restricts the stream to matching file names, which lets a
    landing folder holding several tables feed one table's stream.
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one landed table of a data folder, a file or a folder of files, as a replay of its rows."""
    path = table_path(data_dir, name)
    if names_in(spark, path) == [f"{name}.parquet"]:  # a stream starts from a folder
        return stream_table(spark, data_dir, name, file_glob=f"{name}.parquet")
    return stream_table(spark, path, name)
