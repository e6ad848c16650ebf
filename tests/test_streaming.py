"""Continuous jobs: results after a stop and restart equal the batch answer over all messages."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from tallyline.plans import feed, words
from tallyline.streaming import jobs, sources


def _land(spark, folder: str, table_path: str, start: int, stop: int, pieces: int, key: str) -> None:
    """Copy rows ``[start, stop)`` of a table, ordered by ``key``, into ``pieces`` new files in ``folder``."""
    pdf = pd.read_parquet(table_path).sort_values(key).iloc[start:stop]
    step = -(-len(pdf) // pieces)
    for i in range(pieces):
        pdf.iloc[i * step : (i + 1) * step].to_parquet(os.path.join(folder, f"part-{start}-{i}.parquet"), index=False)


@pytest.fixture
def feed_table(data_dir):
    return os.path.join(data_dir, "sf0.001", "purchase_feed.parquet")


def _two_runs(spark, tmp, table_path, key, start_query):
    landing = os.path.join(tmp, "landing")
    os.makedirs(landing)
    n = len(pd.read_parquet(table_path))
    _land(spark, landing, table_path, 0, n // 2, 3, key)
    start_query(landing).awaitTermination()
    _land(spark, landing, table_path, n // 2, n, 3, key)
    start_query(landing).awaitTermination()


def test_dedup_and_ingest_resume(spark, scratch, feed_table, data_dir):
    out, ck = os.path.join(scratch, "dedup"), os.path.join(scratch, "ck")
    tin, quar, ck2 = os.path.join(scratch, "tin"), os.path.join(scratch, "quar"), os.path.join(scratch, "ck2")

    def start(landing):
        jobs.ingest_transactions(sources.feed_files(spark, landing, max_files_per_trigger=1), tin, quar, ck2).awaitTermination()
        return jobs.dedup_transactions(sources.feed_files(spark, landing, max_files_per_trigger=1), out, ck)

    _two_runs(spark, scratch, feed_table, ["kafka_partition", "kafka_offset"], start)
    tables = {"purchase_feed": feed_table}
    assert_same(jobs.final_batches(spark, out), feed.STREAM_TRANSACTIONS_DEDUP_SQL, tables)
    assert_same(jobs.final_batches(spark, tin), feed.STREAM_TRANSACTIONS_INGEST_SQL, tables)
    everything = pd.read_parquet(feed_table)
    skipped = everything["msg_value"].isna() | everything["msg_value"].fillna("").map(lambda v: all(ord(c) <= 32 for c in v))
    assert jobs.final_batches(spark, tin).count() + jobs.final_batches(spark, quar).count() == int((~skipped).sum())


def test_feed_quality_resumes(spark, scratch, feed_table):
    out, ck = os.path.join(scratch, "quality"), os.path.join(scratch, "ck")
    start = lambda landing: jobs.feed_quality(sources.feed_files(spark, landing, max_files_per_trigger=1), out, ck)
    # Copies of a message then arrive in different batches, and on either side of the stop.
    _two_runs(spark, scratch, feed_table, ["kafka_offset", "kafka_partition"], start)
    assert_same(spark.read.parquet(out), feed.STREAM_FEED_QUALITY_BY_PARTITION_SQL, {"purchase_feed": feed_table})


def test_countries_orphans_and_windows_resume(spark, scratch, feed_table, data_dir):
    users = spark.read.parquet(os.path.join(data_dir, "sf0.001", "shopper_lines.parquet"))
    paths = {k: os.path.join(scratch, k) for k in ("c", "cck", "o", "ock", "w", "wck")}

    def start(landing):
        jobs.countries_by_quantity(sources.feed_files(spark, landing), users, paths["c"], paths["cck"]).awaitTermination()
        jobs.orphan_transactions(sources.feed_files(spark, landing), users, paths["o"], paths["ock"]).awaitTermination()
        return jobs.window_counts(sources.feed_files(spark, landing), paths["w"], paths["wck"])

    _two_runs(spark, scratch, feed_table, ["kafka_partition", "kafka_offset"], start)
    tables = {"purchase_feed": feed_table, "shopper_lines": os.path.join(data_dir, "sf0.001", "shopper_lines.parquet")}
    assert_same(spark.read.parquet(paths["c"]), feed.STREAM_COUNTRIES_BY_QUANTITY_SQL, tables)
    assert_same(spark.read.parquet(paths["o"]), feed.STREAM_ORPHAN_TRANSACTIONS_SQL, tables)
    assert_same(spark.read.parquet(paths["w"]), feed.STREAM_WINDOW_COUNTS_SQL, tables)


def test_word_count_resumes(spark, scratch, data_dir):
    doc_table = os.path.join(data_dir, "sf0.001", "doc_lines.parquet")
    changes, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")

    def start(landing):
        return jobs.word_count(sources.line_files(spark, landing, max_files_per_trigger=2), changes, ck)

    _two_runs(spark, scratch, doc_table, ["src", "line_no"], start)
    assert_same(jobs.final_word_count(spark, changes), words.WORD_COUNT_SQL, {"doc_lines": doc_table})


def _feed_file(folder: str, name: str, rows) -> None:
    pdf = pd.DataFrame(rows, columns=["topic", "kafka_partition", "kafka_offset", "created_at", "msg_key", "msg_value"])
    pdf = pdf.astype({"kafka_partition": "int32", "kafka_offset": "int64"})
    pdf["created_at"] = pd.to_datetime(pdf["created_at"], utc=True).astype("datetime64[us, UTC]")
    pdf.to_parquet(os.path.join(folder, name), index=False)


def test_watermarked_windows_drop_late_messages(spark, scratch):
    # Made-up messages, landed one file at a time; the query restarts from its checkpoint after each file.
    files = [
        [("2026-11-01 10:00:00", 0), ("2026-11-01 10:05:00", 1), ("2026-11-01 10:15:00", 2)],
        [("2026-11-01 12:00:00", 3)],
        [("2026-11-01 10:01:00", 4), ("2026-11-01 13:30:00", 5)],
        [("2026-11-01 23:00:00", 6)],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    late, late_ck = os.path.join(scratch, "late"), os.path.join(scratch, "late-ck")
    every, every_ck = os.path.join(scratch, "every"), os.path.join(scratch, "every-ck")
    for i, batch in enumerate(files):
        rows = [("purchases", 0, off, t, None, f"{100 + off}\t1\t7\t300\tjumper") for t, off in batch]
        _feed_file(landing, f"part-{i}.parquet", rows)
        jobs.window_counts(sources.feed_files(spark, landing), late, late_ck, lateness="1 hour").awaitTermination()
        jobs.window_counts(sources.feed_files(spark, landing), every, every_ck).awaitTermination()

    def counts(found):
        return {(r.window_start.strftime("%H:%M"), r.quantity): r.message_count for r in found.collect()}

    # The 10:01 message arrives after the watermark has passed 11:00, so the watermarked job drops it.
    newest = {("13:30", 1): 1, ("23:00", 1): 1}
    assert counts(jobs.final_window_counts(spark, late)) == {("10:00", 1): 2, ("10:10", 1): 1, ("12:00", 1): 1} | newest
    assert counts(spark.read.parquet(every)) == {("10:00", 1): 3, ("10:10", 1): 1, ("12:00", 1): 1} | newest


def test_a_table_streams_alike_from_one_file_and_from_a_folder_of_files(spark, scratch, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "purchase_feed.parquet"))
    rows.repartition(3).write.parquet(os.path.join(scratch, "purchase_feed.parquet"))
    for run in (feed.stream_transactions_ingest_from_tables, feed.stream_window_counts_from_tables):
        one, many = run(spark, os.path.join(data_dir, "sf0.001")), run(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_messages_of_one_buyer_are_joined_in_several_tasks(spark):
    # Made-up messages: buyer 7 sends half of them, and buyer 3 is unknown.
    sent = spark.createDataFrame([(i % 3, i, 7 if i % 2 else i % 4) for i in range(400)], "kafka_partition int, kafka_offset long, user_id int")
    users = spark.createDataFrame([(7, "GB"), (7, "FR"), (0, "US"), (2, None)], "user_id int, country string")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        joined = jobs.join_users(sent, users)
        assert joined.where("user_id = 7").select(F.spark_partition_id()).distinct().count() > 2
        want = sent.join(users, "user_id", "left")
        assert sorted(map(repr, joined.select(want.columns).collect())) == sorted(map(repr, want.collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
