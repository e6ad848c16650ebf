"""Jobs that keep one row per id sort rows only once those are dealt over tasks of bounded size."""

from __future__ import annotations

from tallyline.plans import ingest


def _sorts_input(df) -> bool:
    """Whether a step of the plan sorts rows in the task that reads them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if line.lstrip(" :+-").startswith("Sort "):
            below = next((j for j in range(i + 1, len(lines)) if depth(lines[j]) <= depth(line)), len(lines))
            if not any("Exchange" in x for x in lines[i + 1 : below]):
                return True
    return False


def _lines(spark, *texts):
    return spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)], "src string, line_no long, line string")


def test_first_lines_of_transactions(spark):
    found = ingest.transactions_dedup(_lines(spark, "1 2 7 5 hat", "1 3 7 5 hat", "2 1 8 9 cap"))
    assert not _sorts_input(found)
    assert sorted((r.transaction_id, r.quantity) for r in found.collect()) == [(1, 2), (2, 1)]


def test_latest_listings(spark):
    found = ingest.latest_listings(_lines(spark, "7 a@b.test en us", "7 c@d.test en fr"))
    assert not _sorts_input(found)
    assert [(r.user_id, r.country) for r in found.collect()] == [(7, "FR")]


def test_history_of_files_and_topic(spark):
    feed = spark.createDataFrame([(0, 1, "1 9 7 5 hat"), (0, 2, "3 4 7 5 hat")], "kafka_partition int, kafka_offset long, msg_value string")
    found, _ = ingest.purchase_history(_lines(spark, "1 2 7 5 hat"), feed, _lines(spark, "7 a@b.test en us"))
    assert not _sorts_input(found)
    assert sorted((r.transaction_id, r.quantity, r.origin, r.country) for r in found.collect()) == [(1, 2, "file", "US"), (3, 4, "topic", "US")]
