"""Checks that fail a job from inside a lazy plan.

A check placed in a projection can be pruned when its column is unused (for
example under ``count()``), so these checks live in filters, which always run.
The error names the offending row, so a failure points at the bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_when(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Return ``df`` unchanged, but make any action fail on a row where ``bad`` holds.

    ``message`` is evaluated only for failing rows.
    """
    return df.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def row_label(*cols: str) -> Column:
    """Text such as ``src=a.tsv line_no=3`` naming a row by the given columns."""
    parts = []
    for name in cols:
        parts.append(F.lit(f" {name}="))
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit("null")))
    return F.concat(*parts)
