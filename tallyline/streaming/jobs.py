"""Continuous jobs over the transaction topic and over arriving document lines.

Every job writes to storage with a checkpoint, so a stopped query resumes where
it left off and its final output equals an uninterrupted run:

* append-only outputs use the file sink, whose commit log makes each batch
  land exactly once;
* outputs written with ``foreachBatch`` go to a folder named after the batch
  id and overwrite it, so a batch replayed after a failure replaces its own
  earlier attempt instead of adding to it.

Helpers named ``final_*`` read the written output back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.lines import tokens
from tallyline.plans.purchases import valid_users
from tallyline.sources.records import TRANSACTION_FIELDS, purchases

MESSAGE_KEYS = ("kafka_partition", "kafka_offset", "created_at")
# Tasks that share the messages of one buyer in a join.
SHARES = 8


def messages(feed: DataFrame) -> DataFrame:
    """Typed view of topic messages: transaction fields plus ``tombstone``, ``blank``, ``valid``, ``full``."""
    typed = purchases(feed, line="msg_value")
    return typed.withColumn("tombstone", F.col("msg_value").isNull()).withColumn(
        "blank", F.coalesce(F.col("blank"), F.lit(False))
    )


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def ingest_transactions(
    feed: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append full transaction messages, typed, to a table; set other non-blank messages aside.

    Tombstones and blank values are skipped. Typed rows keep their partition,
    offset and creation time; quarantined rows keep partition, offset and the
    raw value. Both outputs are written per batch, replacing any earlier
    attempt of the same batch.
    """
    typed = messages(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter("full").select(*MESSAGE_KEYS, *TRANSACTION_FIELDS).write.mode("overwrite").parquet(
                _batch_folder(table_path, batch_id)
            )
            batch.filter(~F.col("tombstone") & ~F.col("blank") & ~F.col("full")).select(
                "kafka_partition", "kafka_offset", "msg_value"
            ).write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    return _start(typed.writeStream.foreachBatch(write), checkpoint, available_now)


def final_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written per batch under ``path``, without the batch id."""
    return spark.read.parquet(path).drop("batch_id")


def dedup_transactions(feed: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each transaction id once, from its first message (smallest partition, then offset).

    A native streaming aggregate keeps, per transaction id, the smallest
    ``(kafka_partition, kafka_offset)`` message seen and the timestamps of the
    first and latest micro-batch that saw the id (``current_timestamp()`` is
    the batch's fixed timestamp, replayed unchanged after a restart). In
    update mode each batch receives every id it touched; an id is new exactly
    when its first and latest batch are this one, and only those rows are
    written, to the batch's own folder. The state lives in the checkpoint, so
    a restart never emits an id twice.
    """
    full = messages(feed).filter("full").withColumn("batch_time", F.current_timestamp())
    seen = full.groupBy("transaction_id").agg(
        F.min(F.struct(*MESSAGE_KEYS, *TRANSACTION_FIELDS[1:])).alias("first"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("first_batch") == F.col("last_batch"))
        fresh.select(
            "transaction_id", *[F.col(f"first.{c}").alias(c) for c in (*MESSAGE_KEYS, *TRANSACTION_FIELDS[1:])]
        ).write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))

    return _start(seen.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def _static_side(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder.

    The static side of a stream-static join is otherwise re-evaluated in every
    micro-batch, which here would parse all user lines again each time.
    """
    return df.checkpoint(eager=True)


def _known_countries(users: DataFrame) -> DataFrame:
    return _static_side(valid_users(users).select("user_id", "country").distinct())


def join_users(valid: DataFrame, users: DataFrame) -> DataFrame:
    """Left join of messages to ``users`` on ``user_id``, with each buyer's messages dealt over ``SHARES`` tasks.

    One buyer can send a large part of a batch, and Spark does not split the
    skewed joins of a stream. Every user row is therefore listed once a share.
    """
    dealt = valid.withColumn("_share", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(SHARES)).cast("int"))
    listed = users.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(listed, ["user_id", "_share"], "left").drop("_share")


def countries_by_quantity(
    feed: DataFrame, shopper_lines: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep distinct buyer countries per quantity up to date over the topic.

    The running state is the set of distinct ``(quantity, country)`` pairs
    (country null for unknown buyers), which stays small however many
    messages arrive. Each batch rewrites the per-quantity counts.
    """
    valid = messages(feed).filter("valid").select(*MESSAGE_KEYS, "quantity", "user_id")
    pairs = join_users(valid, _known_countries(shopper_lines)).groupBy("quantity", "country").count()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("quantity").agg(F.count("country").alias("country_count")).write.mode("overwrite").parquet(
            result_path
        )

    return _start(pairs.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def orphan_transactions(
    feed: DataFrame, shopper_lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Flag valid transaction messages whose buyer has no valid user line, as they arrive."""
    known = _static_side(valid_users(shopper_lines).select("user_id").distinct().withColumn("_known", F.lit(True)))
    valid = messages(feed).filter("valid").select(*MESSAGE_KEYS, "transaction_id", "user_id")
    orphans = join_users(valid, known).filter(F.col("_known").isNull())
    out = orphans.select(*MESSAGE_KEYS, "transaction_id", "user_id")
    return _start(out.writeStream.format("parquet").option("path", output_path).outputMode("append"), checkpoint, available_now)


def window_counts(
    feed: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    width: str = "10 minutes",
    lateness: str | None = None,
) -> StreamingQuery:
    """Valid messages per quantity in tumbling windows of creation time.

    Without ``lateness`` every message counts, however late, and window state
    is kept indefinitely; each batch rewrites the full table of counts. With a
    ``lateness`` allowance, a watermark drops messages older than it and state
    of windows that it has passed, so state stays bounded. Each batch then
    writes the counts it changed, so the newest windows show too, and
    :func:`final_window_counts` keeps the latest count of each.
    """
    valid = messages(feed).filter("valid")
    if lateness:
        valid = valid.withWatermark("created_at", lateness)
    counts = valid.groupBy(F.window("created_at", width), "quantity").agg(F.count("*").alias("message_count"))
    counts = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "quantity",
        "message_count",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(result_path, batch_id) if lateness else result_path)

    return _start(counts.writeStream.outputMode("update" if lateness else "complete").foreachBatch(write), checkpoint, available_now)


def final_window_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest count of each window and quantity from the per-batch changes."""
    changes = spark.read.parquet(changes_path)
    return changes.groupBy("window_start", "window_end", "quantity").agg(F.max_by("message_count", "batch_id").alias("message_count"))


def feed_quality(feed: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep figures per topic partition up to date: messages, what their values are, and redeliveries.

    A redelivery equals an earlier message of its partition in key, value and
    creation time, however late it comes. The state holds 128 bits for each
    distinct message, which tell whether it was seen, and the totals.
    """
    typed = messages(feed)
    figures = {
        "message_count": F.lit(True),
        "tombstones": F.col("tombstone"),
        "blank_values": F.col("blank"),
        "invalid_values": ~F.col("tombstone") & ~F.col("blank") & ~F.col("valid"),
        "valid_values": F.col("valid"),
        "full_values": F.col("full"),
    }
    counted = typed.select("kafka_partition", *[f.cast("long").alias(n) for n, f in figures.items()], F.lit(1).cast("long").alias("redeliveries"))
    # Hashing skips nulls, so their places are hashed too.
    content = [F.isnull("msg_key"), "msg_key", F.isnull("msg_value"), "msg_value", "created_at"]
    seen = feed.select("kafka_partition", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")).dropDuplicates()
    # Every message counts as a redelivery until the first of its kind is taken off.
    firsts = seen.select("kafka_partition", *[F.lit(0).cast("long").alias(n) for n in figures], F.lit(-1).cast("long").alias("redeliveries"))
    names = [*figures, "redeliveries"]
    totals = counted.union(firsts).groupBy("kafka_partition").agg(*[F.sum(n).alias(n) for n in names])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def word_count(lines: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep token counts up to date as document lines arrive.

    Counts live in the state store; each batch writes only the tokens whose
    count changed, to its own folder. :func:`final_word_count` keeps the
    latest count of each token.
    """
    counts = lines.select(F.explode(tokens(F.col("line"))).alias("word")).groupBy("word").count()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(changes_path, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def final_word_count(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest count of each token from the per-batch changes."""
    changes = spark.read.parquet(changes_path)
    return changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
