"""Start and finish streaming queries with checkpoints under the shared work folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROCESSING_INTERVAL = "10 seconds"


def trigger_options(available_now: bool = False, interval: str = PROCESSING_INTERVAL) -> dict:
    """A processing-time trigger every ten seconds, or one run over all available input."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def start_foreach_batch(stream: DataFrame, fn, checkpoint: str, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger_options(available_now)).start()


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                       output_mode: str = "append", partition_by=None) -> StreamingQuery:
    """Exactly-once file sink: the sink's own log records which files each batch committed."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**trigger_options(available_now)).start(path)


def query_id(spark: SparkSession) -> str:
    """The id of the query whose batch is being processed; a restart from its checkpoint keeps it."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def paths(run_dir: str, *names: str) -> list[str]:
    return [os.path.join(run_dir, n) for n in names]


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing any earlier attempt."""
    from pyspark.sql import functions as F

    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_partitions(spark: SparkSession, path: str, columns: str, more: str) -> DataFrame:
    """A partitioned sink with a fixed schema; empty when no batch has written anything yet."""
    schema = f"{columns}, {more}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
