"""Comparisons with DuckDB, shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A failed Spark job surfaces as a PySpark error, or as the raw Java error when
# adaptive execution reports several failing stages at once.
JOB_FAILED = (PySparkException, Py4JJavaError)


def duck_rows(sql: str, tables: dict) -> list[tuple]:
    """Run ``sql`` in DuckDB with each entry of ``tables`` (name -> parquet path or pandas frame) as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, source in tables.items():
        if isinstance(source, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
        else:
            con.register(name, source)
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    return value


def same_rows(spark_rows, duck: list[tuple]) -> bool:
    """Compare two results as multisets of rows, ignoring order."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in duck), key=repr)
    return left == right


def assert_same(spark_df, sql: str, tables: dict) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_rows(sql, tables)
    if not same_rows(got, want):
        extra = set(map(repr, got)) - set(map(repr, want))
        missing = set(map(repr, want)) - set(map(repr, got))
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {sorted(extra)[:5]}, missing {sorted(missing)[:5]}"
        )
