"""Batch analytics over the transaction topic, and runners for the continuous jobs.

``late_messages`` finds messages created earlier than a message already seen
in their partition. The running maximum of creation time is computed in
blocks of offsets, so a topic partition holding a large share of all messages
is never sorted in one task: each block is small, and only one summary row per
block (its maximum) is carried from block to block.

The ``stream_*`` runners read the table folder's ``purchase_feed`` (and
``doc_lines``) as streams, run the continuous jobs until they have consumed
everything available, under a fresh folder in the session's shared
checkpoint folder, and return the final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sinks.workdir import new_run_dir
from tallyline.sources.tables import table
from tallyline.streaming import jobs, sources

# Offsets per block of the running-maximum computation.
BLOCK = 1 << 20


def late_messages(feed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Messages whose creation time is earlier than that of an earlier offset in their partition.

    ``lateness_seconds`` is the largest earlier creation time minus this
    message's creation time. Equal times are not late; the first message of
    a partition never is.
    """
    rows = feed.select("kafka_partition", "kafka_offset", "created_at").withColumn(
        "block", F.floor(F.col("kafka_offset") / F.lit(block))
    )
    # One row per block: its latest creation time, then the latest over all earlier blocks.
    per_block = rows.groupBy("kafka_partition", "block").agg(F.max("created_at").alias("block_max"))
    earlier_blocks = Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("kafka_partition", "block", F.max("block_max").over(earlier_blocks).alias("carried_max"))
    # Within a block: the latest creation time at a smaller offset.
    within = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = rows.withColumn("block_prior", F.max("created_at").over(within)).join(
        carried, ["kafka_partition", "block"], "left"
    )
    prior = F.greatest(F.col("block_prior"), F.col("carried_max"))
    late = seen.filter(F.col("created_at") < prior)
    return late.select(
        "kafka_partition",
        "kafka_offset",
        "created_at",
        ((F.unix_micros(prior) - F.unix_micros(F.col("created_at"))) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def feed_quality_by_partition(feed: DataFrame) -> DataFrame:
    """Per topic partition: messages, what their values are, and how many are redeliveries.

    Values are counted as tombstones (null), blank, invalid (not blank but no
    readable quantity and user id), valid and full (valid with all five fields
    readable, so full messages are also counted as valid). A redelivery is a
    message equal in key, value and creation time to an earlier one of the
    same partition; ``redelivered`` counts every copy after the first.

    Messages are first grouped by the whole message, with a map-side partial
    count, so the flags travel through one shuffle as booleans and each
    partition's totals come from the much smaller grouped rows.
    """
    typed = jobs.messages(feed).select(
        "kafka_partition",
        "msg_key",
        "msg_value",
        "created_at",
        "tombstone",
        "blank",
        (~F.col("tombstone") & ~F.col("blank") & ~F.col("valid")).alias("invalid"),
        "valid",
        "full",
    )
    flags = ("tombstone", "blank", "invalid", "valid", "full")
    copies = typed.groupBy("kafka_partition", "msg_key", "msg_value", "created_at").agg(
        F.count("*").alias("n"), *[F.max(c).alias(c) for c in flags]
    )

    def messages_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0)))

    return copies.groupBy("kafka_partition").agg(
        F.sum("n").alias("messages"),
        messages_where("tombstone").alias("tombstones"),
        messages_where("blank").alias("blank_values"),
        messages_where("invalid").alias("invalid_values"),
        messages_where("valid").alias("valid_values"),
        messages_where("full").alias("full_values"),
        F.sum(F.col("n") - 1).alias("redelivered"),
    )


def feed_quality_by_partition_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality_by_partition(table(spark, folder, "purchase_feed"))


def late_messages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_messages(table(spark, folder, "purchase_feed"))


LATE_MESSAGES_SQL = """
WITH prior AS (
  SELECT kafka_partition, kafka_offset, created_at,
         max(created_at) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM purchase_feed)
SELECT kafka_partition, kafka_offset, created_at,
       (epoch_us(m) - epoch_us(created_at)) / 1000000.0 AS lateness_seconds
FROM prior WHERE created_at < m
"""


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return sources.feed_files(spark, folder, name="purchase_feed")


def stream_transactions_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    jobs.ingest_transactions(_feed(spark, folder), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint").awaitTermination()
    return jobs.final_batches(spark, f"{run}/table")


def stream_transactions_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedup")
    jobs.dedup_transactions(_feed(spark, folder), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.final_batches(spark, f"{run}/table")


def stream_countries_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-countries")
    users = table(spark, folder, "shopper_lines")
    jobs.countries_by_quantity(_feed(spark, folder), users, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_orphan_transactions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-orphans")
    users = table(spark, folder, "shopper_lines")
    jobs.orphan_transactions(_feed(spark, folder), users, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/table")


def stream_window_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-windows")
    jobs.window_counts(_feed(spark, folder), f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_window_counts_watermarked_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-windows-watermarked")
    jobs.window_counts(_feed(spark, folder), f"{run}/result", f"{run}/checkpoint", lateness="1 hour").awaitTermination()
    return jobs.final_window_counts(spark, f"{run}/result")


def stream_feed_quality_by_partition_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-feed-quality")
    jobs.feed_quality(_feed(spark, folder), f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-words")
    lines = sources.line_files(spark, folder, name="doc_lines")
    jobs.word_count(lines, f"{run}/changes", f"{run}/checkpoint").awaitTermination()
    return jobs.final_word_count(spark, f"{run}/changes")


FEED_RULES_SQL = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, created_at, msg_value,
         msg_value IS NULL AS tombstone,
         coalesce(NOT regexp_matches(msg_value, '[^\\x00-\\x20]'), false) AS blank,
         regexp_split_to_array(msg_value, '[ \\t\\n\\x0B\\f\\r]+') AS f
  FROM purchase_feed),
mt AS (
  SELECT kafka_partition, kafka_offset, created_at, msg_value, tombstone, blank,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS price,
         nullif(f[5], '') AS product
  FROM m),
mv AS (SELECT * FROM mt WHERE NOT tombstone AND NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL),
mf AS (SELECT * FROM mv WHERE transaction_id IS NOT NULL AND price IS NOT NULL AND product IS NOT NULL)
"""

STREAM_TRANSACTIONS_INGEST_SQL = FEED_RULES_SQL + """
SELECT kafka_partition, kafka_offset, created_at, transaction_id, quantity, user_id, price, product FROM mf
"""

STREAM_TRANSACTIONS_DEDUP_SQL = FEED_RULES_SQL + """
SELECT transaction_id, kafka_partition, kafka_offset, created_at, quantity, user_id, price, product FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_partition, kafka_offset) AS rn FROM mf)
WHERE rn = 1
"""

STREAM_WINDOW_COUNTS_SQL = FEED_RULES_SQL + """
SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, created_at) + INTERVAL 10 MINUTE AS window_end,
       quantity, count(*) AS message_count
FROM mv GROUP BY 1, 2, 3
"""

_USER_RULES_SQL = """
, u AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
         nullif(f[4], '') AS country
  FROM (SELECT regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+') AS f FROM shopper_lines)),
uv AS (SELECT DISTINCT user_id, country FROM u WHERE user_id IS NOT NULL AND country IS NOT NULL)
"""

STREAM_COUNTRIES_BY_QUANTITY_SQL = FEED_RULES_SQL + _USER_RULES_SQL + """
SELECT mv.quantity, count(DISTINCT uv.country) AS country_count
FROM mv LEFT JOIN uv USING (user_id) GROUP BY mv.quantity
"""

STREAM_ORPHAN_TRANSACTIONS_SQL = FEED_RULES_SQL + _USER_RULES_SQL + """
SELECT kafka_partition, kafka_offset, created_at, transaction_id, user_id
FROM mv WHERE user_id NOT IN (SELECT user_id FROM uv)
"""

FEED_QUALITY_BY_PARTITION_SQL = FEED_RULES_SQL + """
, flags AS (
  SELECT kafka_partition, tombstone, blank,
         NOT tombstone AND NOT blank AND (quantity IS NULL OR user_id IS NULL) AS is_invalid,
         NOT tombstone AND NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL AS is_valid,
         NOT tombstone AND NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL
           AND transaction_id IS NOT NULL AND price IS NOT NULL AND product IS NOT NULL AS is_full
  FROM mt),
totals AS (
  SELECT kafka_partition, count(*) AS messages,
         count(*) FILTER (WHERE tombstone) AS tombstones,
         count(*) FILTER (WHERE blank) AS blank_values,
         count(*) FILTER (WHERE is_invalid) AS invalid_values,
         count(*) FILTER (WHERE is_valid) AS valid_values,
         count(*) FILTER (WHERE is_full) AS full_values
  FROM flags GROUP BY kafka_partition),
copies AS (
  SELECT kafka_partition, CAST(sum(n - 1) AS BIGINT) AS redelivered
  FROM (SELECT kafka_partition, count(*) AS n FROM purchase_feed
        GROUP BY kafka_partition, msg_key, msg_value, created_at)
  GROUP BY kafka_partition)
SELECT kafka_partition, messages, tombstones, blank_values, invalid_values, valid_values, full_values, redelivered
FROM totals JOIN copies USING (kafka_partition)
"""

STREAM_FEED_QUALITY_BY_PARTITION_SQL = f"""
SELECT kafka_partition, messages AS message_count, tombstones, blank_values, invalid_values, valid_values, full_values,
       redelivered AS redeliveries
FROM ({FEED_QUALITY_BY_PARTITION_SQL})
"""
