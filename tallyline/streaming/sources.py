"""Streaming sources: a message topic of transaction lines, and appended text lines.

Messages carry ``topic, kafka_partition, kafka_offset, created_at, msg_key,
msg_value``. They come either from Kafka itself (when the Kafka connector is on
the classpath) or from Parquet files holding the same columns, which a file
stream picks up as they land in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, created_at TIMESTAMP, msg_key STRING, msg_value STRING"
)
LINES_SCHEMA = "src STRING, line_no BIGINT, line STRING"


def _files(spark: SparkSession, folder: str, schema: str, name: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if name:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(path):
            folder, name = path.toString(), None
    if name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def feed_files(
    spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages from Parquet files in ``folder`` (only the file or folder ``<name>.parquet`` when ``name`` is given)."""
    return _files(spark, folder, FEED_SCHEMA, name, max_files_per_trigger)


def line_files(
    spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``src, line_no, line`` rows from Parquet files in ``folder`` as they arrive."""
    return _files(spark, folder, LINES_SCHEMA, name, max_files_per_trigger)


def kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topic: str = "purchases", starting_offsets: str = "earliest"
) -> DataFrame:
    """Messages read from a Kafka topic, renamed to the feed columns. Needs the Kafka connector."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("created_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
