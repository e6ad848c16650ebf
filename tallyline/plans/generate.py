"""Synthetic users and transactions, generated in parallel and reproducibly.

Rows come from ``spark.range`` and every random choice is a hash draw (see
:mod:`tallyline.functions.draws`), so a seed fixes the output whatever the
number of partitions or machines. Code lists (countries, languages, products)
are small tables of fixed size: each is packed into one sorted array by a
scalar subquery after its size is checked, and indexed by the draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.draws import row_digest, slot, uniform_int
from tallyline.sinks.text import record_lines, write_lines
from tallyline.sinks.workdir import new_run_dir
from tallyline.sources.records import TRANSACTION_FIELDS, USER_FIELDS
from tallyline.sources.tables import table
from tallyline.sources.text import read_plain_lines


def _code_array(codes: DataFrame, *cols: str) -> tuple[Column, int]:
    """A small code list as ``(one sorted array of structs, its size)``.

    The list's size is checked first, with a count, so an empty list fails
    before anything is generated.
    The array itself is a scalar subquery, computed once per job; sorting by
    the first column numbers the codes independently of how the list is stored.
    """
    size = codes.count()
    if not size:
        raise ValueError("the code list is empty")
    return codes.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias("codes")).scalar(), size


def _pick(codes: tuple[Column, int], digest: Column, index: int) -> Column:
    """The code list entry chosen uniformly for this row, by digest slot ``index``."""
    packed, size = codes
    return F.get(packed, (slot(digest, index) % F.lit(size)).cast("int"))


def generate_users(
    spark: SparkSession, countries: DataFrame, languages: DataFrame, n: int = 1000, seed: int = 42
) -> DataFrame:
    """``n`` users with ids 1..n, email ``user<id>@example.com``, and a drawn language and country.

    ``countries`` and ``languages`` are code lists with a ``code`` column.
    """
    langs = _code_array(languages, "code")
    ctrs = _code_array(countries, "code")
    row = F.col("id")
    digest = F.col("digest")
    return (
        spark.range(1, n + 1)
        .withColumn("digest", row_digest(seed, row))
        .select(
            row.cast("int").alias("user_id"),
            F.concat(F.lit("user"), row.cast("string"), F.lit("@example.com")).alias("email"),
            _pick(langs, digest, 0).getField("code").alias("language"),
            _pick(ctrs, digest, 1).getField("code").alias("country"),
        )
    )


def generate_transactions(
    spark: SparkSession, products: DataFrame, n: int = 10_000_000, users: int = 1000, seed: int = 42
) -> DataFrame:
    """``n`` transactions with ids 1..n, quantity 1..4, buyer 1..``users`` and a drawn product.

    ``products`` has ``product`` and ``price``; the price is the product's
    unit price, not multiplied by the quantity.
    """
    catalog = _code_array(products, "product", "price")
    row = F.col("id")
    digest = F.col("digest")
    drawn = (
        spark.range(1, n + 1)
        .withColumn("digest", row_digest(seed, row))
        .select(
            row.cast("int").alias("transaction_id"),
            uniform_int(digest, 0, 1, 5).alias("quantity"),
            uniform_int(digest, 1, 1, users + 1).alias("user_id"),
            _pick(catalog, digest, 2).alias("item"),
        )
    )
    return drawn.select("transaction_id", "quantity", "user_id", "item.price", "item.product")


def write_records(df: DataFrame, cols, path: str, mode: str = "errorifexists") -> None:
    """Write rows as tab-separated lines without a header."""
    write_lines(record_lines(df, cols), path, mode)


def generated_countries_by_quantity(
    spark: SparkSession,
    countries: DataFrame,
    languages: DataFrame,
    products: DataFrame,
    n_users: int = 1000,
    n_transactions: int = 10_000_000,
    seed: int = 42,
    run_dir: str | None = None,
) -> DataFrame:
    """The benchmark end to end: generate, write as text, read back, run the flagship job.

    Users and transactions are written as tab-separated text under
    ``run_dir`` (a fresh folder in the shared checkpoint folder by default),
    read back with the flagship reader, and the flagship result is written as
    ``quantity<TAB>country_count`` lines next to them and returned.
    """
    from tallyline.plans.jobs import run_countries_by_quantity

    run_dir = run_dir or new_run_dir(spark, "generated")
    users = generate_users(spark, countries, languages, n_users, seed)
    tx = generate_transactions(spark, products, n_transactions, n_users, seed)
    write_records(users, USER_FIELDS, f"{run_dir}/users")
    write_records(tx, TRANSACTION_FIELDS, f"{run_dir}/transactions")
    return run_countries_by_quantity(spark, f"{run_dir}/transactions", f"{run_dir}/users", f"{run_dir}/result")


def read_generated_users(spark: SparkSession, path: str) -> DataFrame:
    """Read generated user text back with the user line rules; a bad line fails the job."""
    from tallyline.plans.ingest import users_ingest

    return users_ingest(read_plain_lines(spark, path))


def read_generated_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read generated transaction text back with the transaction line rules; a bad line fails the job."""
    from tallyline.plans.ingest import transactions_ingest

    return transactions_ingest(read_plain_lines(spark, path))


# Runners over a folder of Parquet tables (code lists). The generators write
# their text to a fresh folder under the shared checkpoint folder and return
# the rows read back from it, so the written form is what gets checked.


def generate_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "generated-users")
    countries = table(spark, folder, "country_codes")
    users = generate_users(spark, countries, table(spark, folder, "language_codes"))
    write_records(users, USER_FIELDS, out)
    return read_generated_users(spark, out)


def generate_transactions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "generated-transactions")
    products = table(spark, folder, "product_prices")
    write_records(generate_transactions(spark, products), TRANSACTION_FIELDS, out)
    return read_generated_transactions(spark, out)


def generated_countries_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return generated_countries_by_quantity(
        spark,
        table(spark, folder, "country_codes"),
        table(spark, folder, "language_codes"),
        table(spark, folder, "product_prices"),
    )


# DuckDB statements of what the generators return, over the code lists, with the default
# parameters (seed 42; 1,000 users; 10,000,000 transactions).

_DRAW = "(('0x' || substr(md5('42:' || id), {start}, 8))::UBIGINT % {n})"

GENERATE_USERS_SQL = f"""
WITH ids AS (SELECT range AS id FROM range(1, 1001)),
langs AS (SELECT code, row_number() OVER (ORDER BY code) - 1 AS idx FROM language_codes),
ctrs AS (SELECT code, row_number() OVER (ORDER BY code) - 1 AS idx FROM country_codes)
SELECT CAST(id AS INTEGER) AS user_id, 'user' || id || '@example.com' AS email,
       l.code AS language, c.code AS country
FROM ids
JOIN langs l ON l.idx = {_DRAW.format(start=1, n="(SELECT count(*) FROM language_codes)")}
JOIN ctrs c ON c.idx = {_DRAW.format(start=9, n="(SELECT count(*) FROM country_codes)")}
"""

_TRANSACTIONS_CTE = f"""
WITH ids AS (SELECT range AS id FROM range(1, 10000001)),
cat AS (SELECT product, price, row_number() OVER (ORDER BY product) - 1 AS idx FROM product_prices),
tx AS (
  SELECT CAST(id AS INTEGER) AS transaction_id,
         CAST(1 + {_DRAW.format(start=1, n="4")} AS INTEGER) AS quantity,
         CAST(1 + {_DRAW.format(start=9, n="1000")} AS INTEGER) AS user_id,
         cat.price, cat.product
  FROM ids JOIN cat ON cat.idx = {_DRAW.format(start=17, n="(SELECT count(*) FROM product_prices)")})
"""

GENERATE_TRANSACTIONS_SQL = _TRANSACTIONS_CTE + "SELECT transaction_id, quantity, user_id, price, product FROM tx"

GENERATED_COUNTRIES_BY_QUANTITY_SQL = (
    _TRANSACTIONS_CTE
    + ", users AS ("
    + GENERATE_USERS_SQL.replace("WITH ids AS", "WITH uids AS").replace("FROM ids", "FROM uids")
    + """)
SELECT tx.quantity, count(DISTINCT users.country) AS country_count
FROM tx JOIN users USING (user_id) GROUP BY tx.quantity
"""
)
