"""Text sinks: one formatted line per row, written as a folder of part files.

Every writer defaults to ``errorifexists`` so an existing result is never
overwritten by accident. A null in a written field fails the job rather than
silently shifting or dropping a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` lines."""
    return _lines(df, [key, value], F.concat_ws("\t", _text(key), _text(value)))


def tuple_lines(df: DataFrame, first: str, second: str) -> DataFrame:
    """``(first,second)`` lines, with no space and no escaping."""
    return _lines(df, [first, second], F.concat(F.lit("("), _text(first), F.lit(","), _text(second), F.lit(")")))


def record_lines(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Whole records as tab-separated lines, without a header."""
    return _lines(df, list(cols), F.concat_ws("\t", *[_text(c) for c in cols]))


def report_lines(df: DataFrame, template: str, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Lines rendered with a ``printf``-style template, such as ``'%s: %d'``."""
    return _lines(df, list(cols), F.format_string(template, *[F.col(c) for c in cols]))


def _lines(df: DataFrame, cols: list[str], rendered: Column) -> DataFrame:
    # The null check sits in the same projection as the rendering: the line is
    # always needed, so the check always runs, and unlike a filter it cannot be
    # pushed below the projection that computes the fields, which would
    # compute every field twice.
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    message = F.concat(F.lit("null field in a row to write: "), F.to_json(F.struct(*cols)))
    return df.select(F.when(any_null, F.raise_error(message)).otherwise(rendered).alias("value"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` DataFrame as text part files under ``path``."""
    lines.write.mode(mode).text(path)
