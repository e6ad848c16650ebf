"""File-to-file jobs: ingest, quarantine, dedup, word reports, and the text sinks."""

from __future__ import annotations

import os

import pytest

from helpers import JOB_FAILED

from tallyline.plans import jobs
from tallyline.sinks.text import key_value_lines, record_lines, write_lines


def write_text(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


# Made-up transaction and user lines for the tests.
GOOD_TX = ["1\t1\t1\t300\tjumper", "2 2 2 500 blazer extra", "", "1\t1\t1\t300\tjumper"]
GOOD_USERS = ["1\tu1@example.com\ten\tUS", "2  u2@example.com  FR  fr", "2\tu2@example.com\tfr\tBE"]


def test_transactions_ingest_writes_typed_rows(spark, scratch):
    src = write_text(scratch, "tx", GOOD_TX)
    table = jobs.run_transactions_ingest(spark, src, os.path.join(scratch, "table"))
    assert sorted(map(tuple, table.collect())) == [(1, 1, 1, 300, "jumper"), (1, 1, 1, 300, "jumper"), (2, 2, 2, 500, "blazer")]


def test_transactions_ingest_fails_and_writes_nothing(spark, scratch):
    src = write_text(scratch, "tx", GOOD_TX + ["3 1 1 300"])
    out = os.path.join(scratch, "table")
    with pytest.raises(JOB_FAILED, match="incomplete transaction line"):
        jobs.run_transactions_ingest(spark, src, out)
    assert not os.path.exists(out)


def test_users_ingest_keeps_text_exactly_and_fails_on_blank(spark, scratch):
    src = write_text(scratch, "users", GOOD_USERS)
    table = jobs.run_users_ingest(spark, src, os.path.join(scratch, "table"))
    assert sorted(map(tuple, table.collect())) == [
        (1, "u1@example.com", "en", "US"),
        (2, "u2@example.com", "FR", "fr"),
        (2, "u2@example.com", "fr", "BE"),
    ]
    bad = write_text(scratch, "bad", GOOD_USERS + ["   "])
    with pytest.raises(JOB_FAILED, match="invalid user line"):
        jobs.run_users_ingest(spark, bad, os.path.join(scratch, "table2"))
    assert not os.path.exists(os.path.join(scratch, "table2"))


def test_users_quarantine_accounts_for_every_row(spark, scratch):
    lines = GOOD_USERS + ["", "x1 e en US", " 3 e en US", "4 e en", "5 e en US extra"]
    src = write_text(scratch, "users", lines)
    good, bad = jobs.run_users_quarantine(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    assert good.count() + bad.count() == len(lines)
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(4, "blank"), (5, "bad_user_id"), (6, "bad_user_id"), (7, "no_country")]


def test_transactions_quarantine_reasons(spark, scratch):
    lines = ["tid q u p prod", "1 x 1 1 p", "1 1 y 1 p", "1 1 1 z p", "1 1 1 1", "", "1 1 1 1 p"]
    src = write_text(scratch, "tx", lines)
    good, bad = jobs.run_transactions_quarantine(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    assert good.count() == 1
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (1, "transaction_id"), (2, "quantity"), (3, "user_id"), (4, "price"), (5, "product"),
    ]


def test_transactions_dedup_keeps_first_source_position(spark, scratch):
    write_text(scratch, "tx/b", ["7 1 1 10 p", "8 2 2 20 q"])
    write_text(scratch, "tx/a", ["", "7 3 3 30 r"])
    table = jobs.run_transactions_dedup(spark, os.path.join(scratch, "tx"), os.path.join(scratch, "t"))
    rows = {r.transaction_id: (r.quantity, r.src, r.line_no) for r in table.collect()}
    assert rows == {7: (3, "a/part-0.txt", 2), 8: (2, "b/part-0.txt", 2)}


def test_word_reports(spark, scratch):
    src = write_text(scratch, "docs", ["a a, b", "", "a  b "])
    report = sorted(r[0] for r in jobs.run_word_count(spark, src, os.path.join(scratch, "wc")).collect())
    assert report == sorted([": 2", "a: 2", "a,: 1", "b: 2"])
    tuples = sorted(r[0] for r in jobs.run_word_count_tuples(spark, src, os.path.join(scratch, "wt")).collect())
    assert tuples == sorted(["(,2)", "(a,,1)", "(a,2)", "(b,2)"])
    with pytest.raises(JOB_FAILED):
        jobs.run_word_count_tuples(spark, src, os.path.join(scratch, "wt"))
    assert jobs.run_line_match_counts(spark, src) == "Lines with a: 2, lines with b: 2"


def test_sinks_reject_nulls_and_write_empty_results(spark, scratch):
    df = spark.createDataFrame([(1, None)], "k int, v string")
    with pytest.raises(JOB_FAILED, match="null field"):
        write_lines(key_value_lines(df, "k", "v"), os.path.join(scratch, "kv"))
    empty = spark.createDataFrame([], "a int, b string")
    write_lines(record_lines(empty, ["a", "b"]), os.path.join(scratch, "empty"))
    assert spark.read.text(os.path.join(scratch, "empty")).count() == 0
