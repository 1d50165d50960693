"""Writers of the quote log: keyed UTF-8 JSON wire quotes, by topic.

The log is a Parquet table partitioned by topic with Kafka's source columns
(key and value as bytes).  Spark's file commit protocol makes a failed write
fail the job, which is the file-sink counterpart of waiting for every replica's
acknowledgement.  ``write_wire_quotes_kafka`` targets a real broker with
``acks=all``; it needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["topic", "key", "value", "seq", "element"]


def as_log_rows(encoded: DataFrame) -> DataFrame:
    """Encoded quotes (seq, element, topic, key, value text) as log rows with byte key and value."""
    return encoded.select("topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                          "seq", "element")


def write_wire_quotes(encoded: DataFrame, path: str) -> None:
    """Append wire quotes to the Parquet log, partitioned by topic."""
    as_log_rows(encoded).write.mode("append").partitionBy("topic").parquet(path)


def read_wire_quotes(spark, path: str) -> DataFrame:
    """The wire quotes of a log written by :func:`write_wire_quotes`, key and value as text."""
    log = spark.read.schema("key binary, value binary, seq bigint, element int, topic string").parquet(path)
    return log.withColumn("key", F.decode("key", "UTF-8")).withColumn("value", F.decode("value", "UTF-8"))


def write_wire_quotes_kafka(encoded: DataFrame, bootstrap_servers: str) -> None:
    """Publish wire quotes to Kafka topics, each write acknowledged by all in-sync replicas."""
    (as_log_rows(encoded).select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("kafka.acks", "all").save())


def read_quote_log_stream_kafka(spark, bootstrap_servers: str, topics=("bids", "asks"),
                                starting_offsets: str = "earliest"):
    """The quote log as a stream from Kafka, with the same columns as the Parquet log.

    One subscription covers all topics; needs the Kafka connector on the classpath.
    """
    stream = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return stream.select("key", "value", "topic", "partition", "offset", "timestamp")
