"""Generators: exact ids, domains, reproducibility across partitionings, text round trip, DuckDB oracle."""

from __future__ import annotations

import os

from helpers import assert_same, duck_rows
from pyspark.sql import functions as F

from tallyline.plans import generate, ingest
from tallyline.sources.text import read_plain_lines


def _codes(spark, n, prefix=""):
    # Made-up code lists for the test; 'NA' must stay a code, never a null.
    codes = ["NA"] + [f"{prefix}{chr(65 + i // 26)}{chr(65 + i % 26)}" for i in range(n - 1)]
    return spark.createDataFrame([(c, c.lower()) for c in codes], "code string, name string")


def _products(spark):
    items = [("teapot", 35), ("lantern", 80), ("kite", 12), ("drum", 140), ("ladder", 66)]
    return spark.createDataFrame(items, "product string, price int")


def test_users_ids_domains_and_partition_independence(spark):
    countries, languages = _codes(spark, 30), _codes(spark, 12)
    users = generate.generate_users(spark, countries, languages, n=500, seed=7)
    rows = users.collect()
    assert sorted(r.user_id for r in rows) == list(range(1, 501))
    assert all(r.email == f"user{r.user_id}@example.com" for r in rows)
    codes = {r.code for r in countries.collect()}
    assert {r.country for r in rows} <= codes and "NA" in {r.country for r in rows}
    assert all(r.country is not None and r.language is not None for r in rows)
    more = generate.generate_users(spark, countries.repartition(5), languages.repartition(3), n=500, seed=7)
    assert sorted(map(tuple, more.repartition(7).collect())) == sorted(map(tuple, rows))
    other = generate.generate_users(spark, countries, languages, n=500, seed=8).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, rows))


def test_transactions_domains_and_prices(spark):
    products = _products(spark)
    tx = generate.generate_transactions(spark, products, n=4000, users=50, seed=3)
    stats = tx.agg(
        F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id"),
        F.min("quantity"), F.max("quantity"), F.min("user_id"), F.max("user_id"),
    ).first()
    assert tuple(stats) == (1, 4000, 4000, 1, 4, 1, 50)
    prices = dict(_products(spark).collect())
    assert all(prices[r.product] == r.price for r in tx.select("product", "price").distinct().collect())
    per_quantity = dict(tx.groupBy("quantity").count().collect())
    assert all(800 < c < 1200 for c in per_quantity.values())


def test_written_users_read_back_identically(spark, scratch):
    users = generate.generate_users(spark, _codes(spark, 20), _codes(spark, 9), n=300, seed=1)
    path = os.path.join(scratch, "users")
    generate.write_records(users, generate.USER_FIELDS, path)
    back = ingest.users_ingest(read_plain_lines(spark, path))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, users.collect()))
    first = sorted(r[0] for r in spark.read.text(path).collect())[0]
    assert first.count("\t") == 3


def test_generators_match_duckdb_statements(spark, scratch):
    countries, languages, products = _codes(spark, 40), _codes(spark, 15), _products(spark)
    tables = {}
    for name, df in {"country_codes": countries, "language_codes": languages, "product_prices": products}.items():
        path = os.path.join(scratch, name)
        df.write.parquet(path)
        tables[name] = path + "/*.parquet"
    assert_same(generate.generate_users(spark, countries, languages), generate.GENERATE_USERS_SQL, tables)
    small_tx = generate.GENERATE_TRANSACTIONS_SQL.replace("range(1, 10000001)", "range(1, 20001)")
    assert_same(generate.generate_transactions(spark, products, n=20000), small_tx, tables)
    assert duck_rows("SELECT 1", {}) == [(1,)]
