"""Streaming sources of the raw messages.

On a cluster the messages come from Kafka topics (``kafka_stream``). The same
columns can be replayed from Parquet files landed in a folder
(``message_files_stream``); each new file is a new slice of the topic. Both give
``topic, kafka_partition, kafka_offset, kafka_ts`` and the message text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_LINE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                   "line string")
DB_MESSAGE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                     "value string")


def message_files_stream(spark: SparkSession, path: str, schema: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of message rows from Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topics: str | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest",
                 text_col: str = "value") -> DataFrame:
    """Stream of messages from Kafka topics (a list or a pattern), with the same
    columns as the replayed files. Needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias(text_col))


def watch_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """UTF-8 lines of new files appearing in a folder or below it (existing files are read once,
    later changes to a file are not seen)."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
