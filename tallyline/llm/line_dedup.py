"""Removal of boilerplate lines that many sites share.

A line counts as boilerplate when it occurs on enough distinct sites. Spark
keeps one small HyperLogLog sketch of sites per distinct line, and sketches
merge as they're aggregated, so a line that fills a third of the corpus moves
no more data than a rare one. Lines whose estimate is near the threshold get an
exact count. One occurrence of every boilerplate line stays in the corpus.

Everything here is DataFrame functions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import row_key
from tallyline.sinks.workdir import stored

# Log2 of a sketch's registers: a standard error of about 1.6 %.
SKETCH_BITS = 12
# A character that is no blank of any kind.
NOT_BLANK = r"[^\s\p{Z}]"


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: str) -> tuple[Column, Column]:
    return F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")


def boilerplate_lines(docs: DataFrame, site: str, min_sites: int, band: float = 0.1, text: str = "text") -> DataFrame:
    """The hashes (h1, h2) of the lines that occur on ``min_sites`` distinct sites or more.

    Estimates within ``band`` of the threshold, as a share, are replaced by
    exact counts. Lines of blanks only are never boilerplate. Rows with a null
    site count as one site of their own.
    """
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.explode(_lines(text)).alias("line"))
    seen = lines.where(F.col("line").rlike(NOT_BLANK)).select("site", *_hash("line"))
    spread = seen.groupBy("h1", "h2").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    likely = stored(spread.where(F.col("sites") >= min_sites * (1 - band)), "line-spread")
    near = likely.where(F.col("sites") <= min_sites * (1 + band)).select("h1", "h2")
    exact = seen.join(near, ["h1", "h2"]).groupBy("h1", "h2").agg(F.count_distinct("site").alias("sites"))
    return likely.where(F.col("sites") > min_sites * (1 + band)).union(exact.where(F.col("sites") >= min_sites)).select("h1", "h2")


def _without(lines: Column, drop: Column) -> Column:
    """``lines`` without the 0-based positions in the sorted array ``drop``: the runs between them, joined."""
    before = lambda k: F.when(k == 0, -1).otherwise(F.get(drop, k - 1))
    after = lambda k: F.coalesce(F.get(drop, k), F.size(lines))
    runs = F.transform(F.sequence(F.lit(0), F.size(drop)), lambda k: F.slice(lines, before(k) + 2, after(k) - before(k) - 1))
    return F.flatten(runs)


def dedup_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, as a struct column ``row``, and ``n_removed``, the number taken out.

    A boilerplate line stays where it first occurs: in the document with the
    smallest id (null first), at its first position. All other lines keep
    their order, blank ones too. Every document stays, though its text may end
    up empty; a null text stays null. Rows that agree in id and text are
    treated alike.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    boilerplate = stored(boilerplate_lines(docs, site, min_sites, text=text), "boilerplate")
    lines = keyed.select("key", "id", F.posexplode(_lines("text")).alias("at", "line")).select("key", "id", "at", *_hash("line"))
    hits = stored(lines.join(boilerplate, ["h1", "h2"]), "boilerplate-hits")
    # Written first, so that the join can split a line with a large part of all hits.
    first = stored(hits.groupBy("h1", "h2").agg(F.min(F.struct("id", "key", "at")).alias("first")), "first-lines")
    extra = hits.join(first, ["h1", "h2"]).where((F.col("key") != F.col("first.key")) | (F.col("at") != F.col("first.at")))
    drop = extra.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("drop"))
    found = keyed.join(stored(drop, "extra-lines"), "key", "left")
    kept = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(_without(_lines("text"), F.col("drop")), "\n"))
    return found.select(
        F.col("row").withField(f"`{text}`", kept).alias("row"), F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed")
    )
