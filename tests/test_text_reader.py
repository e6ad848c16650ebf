"""The text-folder reader: line endings, byte-order mark, invalid bytes, line numbers across splits."""

from __future__ import annotations

import os

import pytest

from tallyline.sources.text import read_lines, read_plain_lines


def _write(folder, rel, data: bytes):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_reader_laws(spark, scratch):
    # Made-up files; the byte 0xFF is a deliberately corrupted UTF-8 sequence.
    _write(scratch, "a/one.txt", b"\xef\xbb\xbffirst\r\nsecond\rthird\n\nbad\xffbyte\n")
    _write(scratch, "a/b/two.txt", b"x\n\n")
    _write(scratch, "three.txt", b"no newline at end")
    rows = sorted(tuple(r) for r in read_lines(spark, scratch).collect())
    assert rows == [
        ("a/b/two.txt", 1, "x"),
        ("a/b/two.txt", 2, ""),
        ("a/one.txt", 1, "first"),
        ("a/one.txt", 2, "second"),
        ("a/one.txt", 3, "third"),
        ("a/one.txt", 4, ""),
        ("a/one.txt", 5, "bad�byte"),
        ("three.txt", 1, "no newline at end"),
    ]
    assert sorted(r[0] for r in read_plain_lines(spark, scratch).collect())[0] == ""


def test_line_numbers_across_many_splits(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    _write(scratch, "big.txt", ("\n".join(lines) + "\n").encode())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_lines(spark, scratch)
        assert df.rdd.getNumPartitions() >= 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: s for i, s in enumerate(lines)}


def test_names_come_as_they_are_on_disk(spark, scratch):
    root = os.path.join(scratch, "a root+")
    os.makedirs(os.path.join(root, "sub dir"))
    names = ["a b.txt", "c+d.txt", "50%.txt", "\u00e9.txt", "sub dir/e%20f.txt"]
    for name in names:
        with open(os.path.join(root, name), "w") as file:
            file.write("one\ntwo\n")
    rows = {(r.src, r.line_no, r.line) for r in read_lines(spark, root).collect()}
    assert rows == {(name, i, line) for name in names for i, line in ((1, "one"), (2, "two"))}


def test_files_that_spark_would_skip_are_refused(spark, scratch):
    for name in ("a.txt", "_SUCCESS", ".a.txt.crc"):
        open(os.path.join(scratch, name), "w").close()
    assert read_lines(spark, scratch).count() == 0
    open(os.path.join(scratch, "_x.txt"), "w").close()
    with pytest.raises(ValueError, match="_x.txt"):
        read_lines(spark, scratch)


def test_no_line_is_lost_when_the_number_of_cores_changes(spark, scratch):
    """Spark splits files by the number of cores, which may change between two scans of a folder."""
    lines = [f"line {i} " + "x" * (i % 50) for i in range(200_000)]
    _write(scratch, "big.txt", ("\n".join(lines) + "\n").encode())
    _write(scratch, "small.txt", b"one\ntwo\n")
    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(setting, "2")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        found = read_lines(spark, scratch)
        spark.conf.set(setting, "8")
        got = {(r.src, r.line_no): r.line for r in found.collect()}
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {("big.txt", i + 1): s for i, s in enumerate(lines)} | {("small.txt", 1): "one", ("small.txt", 2): "two"}


def test_hidden_folders_are_refused_unless_empty_of_data(spark, scratch):
    _write(scratch, "a/b/c.txt", b"one\n")
    _write(scratch, "a/_done/_SUCCESS", b"")
    assert read_lines(spark, scratch).count() == 1
    _write(scratch, "a/.old/d.txt", b"two\n")
    with pytest.raises(ValueError, match="d.txt"):
        read_lines(spark, scratch)
