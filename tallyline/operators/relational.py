"""Relational building blocks shared by the purchase jobs.

The jobs match purchases to users by user id. Raw purchases vastly outnumber
users and a few buyers hold a large share of all lines, so every job first
collapses purchases to the few columns and distinct keys it needs with a
map-side partial aggregate. Hot buyers then shrink to one row per partition
before any shuffle, and the join to users works on distinct keys, never on raw
lines. Join strategy is left to Spark: adaptive execution broadcasts a side
only after measuring it.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.guards import fail_when

_MATCHED = "_matched"


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    on_missing: Literal["fail", "ignore", "drop"] = "fail",
) -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``on``, deciding what an unmatched fact does.

    ``fail`` raises on the first fact whose key ``dim`` lacks; ``ignore`` keeps
    it with null dimension columns; ``drop`` leaves it out (an inner join). The
    test uses a match marker, not a dimension column, since a dimension value
    can itself be null. ``dim`` is not deduplicated: a key listed twice matches
    twice.
    """
    if on_missing == "drop":
        return facts.join(dim, on, "inner")
    joined = facts.join(dim.withColumn(_MATCHED, F.lit(True)), on, "left")
    if on_missing == "fail":
        joined = fail_when(
            joined,
            F.col(_MATCHED).isNull(),
            F.concat(F.lit(f"no match in the dimension for {on}="), F.col(on).cast("string")),
        )
    elif on_missing != "ignore":
        raise ValueError(f"on_missing must be 'fail', 'ignore' or 'drop', not {on_missing!r}")
    return joined.drop(_MATCHED)


def spread(rows: DataFrame, *place: str) -> DataFrame:
    """``rows`` dealt over tasks of even, bounded size by ``place``, the columns that tell where a row comes from.

    An aggregate that keeps text sorts all rows of a task. Where a task reads a
    large part of a file, those can be too many for its memory.
    """
    return rows.hint("rebalance", *place)


def count_distinct_by(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Distinct non-null ``value`` count per ``key``; a key with only nulls counts 0."""
    return df.groupBy(key).agg(F.count_distinct(value).alias(alias))


def top_ranked(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column first.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so nothing larger than ``k`` rows per
    task is sorted. The rank window then sees only those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)
