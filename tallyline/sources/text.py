"""Reading folders of plain text files as ``(src, line_no, line)`` rows.

Spark's text reader splits lines at LF, CR and CRLF, drops a leading byte-order
mark and keeps an empty line as a row. Invalid UTF-8 is replaced with U+FFFD.

Line numbers are recovered without moving lines between tasks: each file split
is read in order by one task, so a line's position within its split follows
from a per-partition row id. The lines are stored once with their split and row
id. Only one small row per split (its first row id and line count) is
aggregated, and a running sum over the splits of each file gives the number of
lines before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sinks.workdir import stored


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, with its relative path and 1-based number."""
    refuse_hidden_files(spark, folder)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.make_valid_utf8("value").alias("line"),
            # Paths come URL-encoded, with a plus sign as it is.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    # Written once: a second scan could split the files elsewhere, as Spark splits them by the number of cores.
    raw = stored(lines, "text-lines")
    splits = raw.groupBy("path", "block").agg(F.min("pos").alias("first_pos"), F.count("*").alias("n"))
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    # Written too: Spark then sends this small table to the lines instead of shuffling the text.
    splits = stored(splits.select("path", "block", "first_pos", "before"), "text-splits")
    src = _relative_path(F.col("path"), folder)
    return raw.join(splits, ["path", "block"]).select(
        src.alias("src"),
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )


def refuse_hidden_files(spark: SparkSession, folder: str) -> None:
    """Fails if ``folder`` holds files that Spark's readers skip silently, because a name on their path starts with ``_`` or ``.``.

    Success markers and checksum files, which Spark writes itself, are no data.
    """
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    system = new_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    own = lambda path: path.getName() == "_SUCCESS" or path.getName().endswith(".crc")
    level = folder.rstrip("/")
    # Only names that Spark skips come back from the file system, level by level.
    while system.globStatus(new_path(f"{level}/*")):
        for found in system.globStatus(new_path(f"{level}/[_.]*")):
            files = system.listFiles(found.getPath(), True)
            while files.hasNext():
                path = files.next().getPath()
                if not own(path):
                    raise ValueError(f"Spark would skip {path}; rename it or move it away")
        level += "/*"


def _relative_path(uri, folder: str):
    """The part of a file URI after ``folder``, which may be given with or without a scheme."""
    if "://" in folder:
        root = folder.split("://", 1)[1]
        root = root[root.index("/") :] if not folder.startswith("file:") else root
    elif folder.startswith("file:"):
        root = folder[len("file:") :]
    else:
        root = os.path.abspath(folder)
    marker = "/" + root.strip("/") + "/"
    return uri.substr(F.instr(uri, marker) + F.lit(len(marker)), F.lit(1 << 30))


def read_plain_lines(spark: SparkSession, path: str, repair: bool = True) -> DataFrame:
    """Lines of a file or folder as a single ``line`` column, for jobs that need no position.

    With ``repair=False`` the bytes are kept as read: parsers that only need
    integer fields, or that repair the few text fields they keep, skip a
    per-line UTF-8 pass.
    """
    refuse_hidden_files(spark, path)
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select((F.make_valid_utf8("value") if repair else F.col("value")).alias("line"))


def _written_pairs(spark: SparkSession, path: str, pattern: str, form: str) -> DataFrame:
    from tallyline.operators.guards import fail_when

    raw = spark.read.text(path)
    checked = fail_when(raw, ~F.col("value").rlike(pattern), F.concat(F.lit(f"not a {form} line: "), F.col("value")))
    return checked.select(
        F.regexp_extract("value", pattern, 1).alias("first"),
        F.regexp_extract("value", pattern, 2).alias("second"),
    )


def read_tuple_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written as ``(first,second)``, split back into text columns ``first`` and ``second``.

    The first part is written without escaping and may itself hold commas or
    parentheses, while the second is a number, so the split is at the last
    comma. A line of any other shape fails the job.
    """
    return _written_pairs(spark, path, r"(?s)^\((.*),([^,]*)\)$", "(first,second)")


def read_key_value_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written as ``key<TAB>value``, split at the last tab into ``first`` and ``second``."""
    return _written_pairs(spark, path, r"(?s)^(.*)\t([^\t]*)$", "key<TAB>value")
