"""Loading raw transaction and user lines into typed tables.

Strict loaders fail the job on the first bad line; quarantine loaders never
fail on data and return the rejected rows with a reason instead. The typed
rows keep every input row (repeats included) unless a job says otherwise.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.guards import fail_when
from tallyline.operators.relational import spread
from tallyline.plans.purchases import LINE_RULES_SQL, checked_purchases, checked_users, line_label
from tallyline.sinks.workdir import stored
from tallyline.sources.records import (
    TRANSACTION_FIELDS,
    USER_FIELDS,
    purchase_reason,
    purchases,
    shopper_reason,
    shoppers,
)
from tallyline.sources.tables import table


def users_ingest(shopper_lines: DataFrame) -> DataFrame:
    """Typed users, one row per input row; fails on any invalid line (blank included)."""
    return checked_users(shopper_lines).select(*USER_FIELDS)


def transactions_ingest(purchase_lines: DataFrame) -> DataFrame:
    """Typed transactions, one row per non-blank input row; fails on any line that is not full."""
    tx = purchases(purchase_lines)
    tx = fail_when(tx, ~F.col("blank") & ~F.col("full"), F.concat(F.lit("incomplete transaction line:"), line_label(tx)))
    return tx.filter(~F.col("blank")).select(*TRANSACTION_FIELDS)


def transactions_ingest_prefix(purchase_lines: DataFrame) -> DataFrame:
    """``(user_id, quantity)`` per non-blank line from the first three space/tab fields; fails on a bad field."""
    return checked_purchases(purchase_lines, reader="prefix").select("user_id", "quantity")


def users_quarantine(shopper_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split user lines into ``(typed valid users, rejected rows with a reason)``.

    Every input row lands in exactly one of the two. Reasons, checked in this
    order: ``blank``, ``bad_user_id``, ``no_country``.
    """
    users = shoppers(shopper_lines)
    good = users.filter("valid").select(*USER_FIELDS)
    bad = users.filter(~F.col("valid")).select("src", "line_no", "line", shopper_reason().alias("reason"))
    return good, bad


def transactions_quarantine(purchase_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transaction lines into ``(typed full rows, rejected rows with a reason)``.

    Blank lines are dropped silently. A rejected ``(src, line_no)`` appears
    once even if the row was loaded twice; the reason names the first of
    fields 0 to 4 that fails.
    """
    tx = purchases(purchase_lines)
    good = tx.filter("full").select(*TRANSACTION_FIELDS)
    bad = (
        tx.filter(~F.col("blank") & ~F.col("full"))
        .select("src", "line_no", "line", purchase_reason().alias("reason"))
        .dropDuplicates(["src", "line_no"])
    )
    return good, bad


def transactions_dedup(purchase_lines: DataFrame) -> DataFrame:
    """One row per transaction id over full lines, keeping the smallest ``(src, line_no)``.

    The choice is a ``min`` over a struct ordered by ``src`` then ``line_no``,
    which Spark computes as a partial aggregate before rows of one id meet, so
    an id repeated many times never gathers its rows in one task.
    """
    tx = spread(purchases(purchase_lines).filter("full").select(*TRANSACTION_FIELDS, "src", "line_no"), "src", "line_no")
    first = tx.groupBy("transaction_id").agg(
        F.min(F.struct("src", "line_no", "quantity", "user_id", "price", "product")).alias("k")
    )
    return first.select(
        "transaction_id",
        "k.quantity",
        "k.user_id",
        "k.price",
        "k.product",
        "k.src",
        "k.line_no",
    )


def latest_listings(shopper_lines: DataFrame) -> DataFrame:
    """One typed row per user id over valid lines, from the line with the greatest ``(src, line_no)``.

    Languages are written in lower and countries in upper case; only ASCII letters change.
    """
    listed = spread(shoppers(shopper_lines).where("valid").select("src", "line_no", *USER_FIELDS), "src", "line_no")
    last = F.max(F.struct("src", "line_no", "email", "language", "country")).alias("last")
    return listed.groupBy("user_id").agg(last).select(
        "user_id",
        "last.email",
        F.translate("last.language", ascii_uppercase, ascii_lowercase).alias("language"),
        F.translate("last.country", ascii_lowercase, ascii_uppercase).alias("country"),
    )


def current_users(shopper_lines: DataFrame, language_codes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The latest listing of every user, with the names of its language and country, null for unknown codes."""
    names = lambda codes, code: codes.select(F.col("code").alias(code), F.col("name").alias(f"{code}_name"))
    users = latest_listings(shopper_lines)
    named = users.join(names(language_codes, "language"), "language", "left").join(names(country_codes, "country"), "country", "left")
    return named.select("user_id", "email", "language", "language_name", "country", "country_name")


def purchase_history(purchase_lines: DataFrame, feed: DataFrame, shopper_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All purchases from transaction files and the topic as one typed table, and what was set aside.

    Each transaction id gives one row. A file line goes before a message; then
    the smallest ``(src, line_no)`` or ``(kafka_partition, kafka_offset)``
    decides. ``country`` is that of the buyer's latest listing, null for an
    unknown buyer. Non-blank lines and messages that are not full are set aside
    with their origin, position and a reason.
    """
    place = {"src": "string", "line_no": "long", "kafka_partition": "int", "kafka_offset": "long"}

    def typed(lines: DataFrame, line: str, origin: str) -> DataFrame:
        columns = [F.col(c) if c in lines.columns else F.lit(None).cast(t).alias(c) for c, t in place.items()]
        rows = lines.select(F.lit(origin).alias("origin"), *columns, F.col(line).alias("line"))
        return purchases(rows.where(F.col("line").isNotNull()))

    both = typed(purchase_lines, "line", "file").unionByName(typed(feed, "msg_value", "topic"))
    # By the alphabet, files stand before the topic.
    first = F.min(F.struct("origin", *place, *TRANSACTION_FIELDS[1:])).alias("first")
    full = spread(both.where("full").select("origin", *place, *TRANSACTION_FIELDS), *place)
    kept = full.groupBy("transaction_id").agg(first).select("transaction_id", "first.*")
    # Written first, so that the join can split a buyer with a large part of all purchases.
    users = stored(latest_listings(shopper_lines).select("user_id", "country"), "current-countries")
    history = kept.join(users, "user_id", "left").select(*TRANSACTION_FIELDS, "origin", "country")
    rejected = both.where(~F.col("blank") & ~F.col("full")).select("origin", *place, "line", purchase_reason().alias("reason"))
    return history, rejected.dropDuplicates(["origin", *place])


def transaction_lines_by_source(purchase_lines: DataFrame) -> DataFrame:
    """Per transaction file: its stored rows, and how many are blank, invalid, valid and full.

    Invalid means not blank and not valid. Full lines are also valid, so
    ``blank_lines + invalid_lines + valid_lines == line_count``. Rows loaded
    twice count twice. One partial aggregate per task, so a file holding a
    large share of all lines adds one row per task to the shuffle.
    """
    tx = purchases(purchase_lines)
    return tx.groupBy("src").agg(
        F.count("*").alias("line_count"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if(~F.col("blank") & ~F.col("valid")).alias("invalid_lines"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if("full").alias("full_lines"),
    )


def transaction_resends(purchase_lines: DataFrame) -> DataFrame:
    """Full transaction lines stored under two or more file names, to trace resent files.

    One row per such line text: its transaction id, ``file_count`` (distinct
    file names holding it), ``row_count`` (stored rows, so a row loaded twice
    in one file counts twice) and the first and last file name in code point
    order. Counts and bounds are computed with partial aggregates instead of
    collecting file names, so a line held by very many files still yields
    one small row.
    """
    full = purchases(purchase_lines).filter("full")
    per_file = full.groupBy("line", "src").agg(
        F.min("transaction_id").alias("transaction_id"), F.count("*").alias("rows")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.count("*").alias("file_count"),
            F.sum("rows").alias("row_count"),
            F.min("src").alias("first_src"),
            F.max("src").alias("last_src"),
        )
        .filter(F.col("file_count") >= 2)
    )


# Runners over a folder of Parquet tables.


def transaction_lines_by_source_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_lines_by_source(table(spark, folder, "purchase_lines"))


def transaction_resends_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_resends(table(spark, folder, "purchase_lines"))


# DuckDB statements of what each job returns (line rules as in the purchase jobs).

TRANSACTION_RESENDS_SQL = LINE_RULES_SQL + """
SELECT line, min(transaction_id) AS transaction_id, count(DISTINCT src) AS file_count, count(*) AS row_count,
       min(src) AS first_src, max(src) AS last_src
FROM pf GROUP BY line HAVING count(DISTINCT src) >= 2
"""

TRANSACTION_LINES_BY_SOURCE_SQL = LINE_RULES_SQL + """
SELECT src, count(*) AS line_count,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND (quantity IS NULL OR user_id IS NULL)) AS invalid_lines,
       count(*) FILTER (WHERE NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL) AS valid_lines,
       count(*) FILTER (WHERE NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL AND transaction_id IS NOT NULL
                        AND price IS NOT NULL AND product IS NOT NULL) AS full_lines
FROM p_typed GROUP BY src
"""

USERS_QUARANTINE_SQL = LINE_RULES_SQL + """
SELECT src, line_no, line,
       CASE WHEN blank THEN 'blank' WHEN user_id IS NULL THEN 'bad_user_id' ELSE 'no_country' END AS reason
FROM u_typed WHERE NOT (user_id IS NOT NULL AND country IS NOT NULL)
"""

TRANSACTIONS_QUARANTINE_SQL = LINE_RULES_SQL + """
SELECT src, line_no, any_value(line) AS line,
       any_value(CASE WHEN transaction_id IS NULL THEN 'transaction_id' WHEN quantity IS NULL THEN 'quantity'
            WHEN user_id IS NULL THEN 'user_id' WHEN price IS NULL THEN 'price' ELSE 'product' END) AS reason
FROM p_typed
WHERE NOT blank AND NOT (quantity IS NOT NULL AND user_id IS NOT NULL AND transaction_id IS NOT NULL
                         AND price IS NOT NULL AND product IS NOT NULL)
GROUP BY src, line_no
"""

CURRENT_USERS_SQL = LINE_RULES_SQL + """
, latest AS (SELECT * FROM uv QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src DESC, line_no DESC) = 1),
coded AS (
  SELECT user_id, email,
         translate(language, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS language,
         translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
  FROM latest)
SELECT user_id, email, language, l.name AS language_name, country, c.name AS country_name
FROM coded LEFT JOIN language_codes l ON l.code = language LEFT JOIN country_codes c ON c.code = country
"""

PURCHASE_HISTORY_SQL = LINE_RULES_SQL + """
, message AS (
  SELECT kafka_partition, kafka_offset, regexp_split_to_array(msg_value, '[ \\t\\n\\x0B\\f\\r]+') AS f FROM purchase_feed),
message_typed AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS price,
         nullif(f[5], '') AS product
  FROM message),
everything AS (
  SELECT transaction_id, quantity, user_id, price, product, 'file' AS origin, src, line_no, 0 AS part, 0 AS place FROM pf
  UNION ALL
  SELECT transaction_id, quantity, user_id, price, product, 'topic', '', 0, kafka_partition, kafka_offset FROM message_typed
  WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL AND user_id IS NOT NULL AND price IS NOT NULL AND product IS NOT NULL),
kept AS (
  SELECT * FROM everything
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY origin, src, line_no, part, place) = 1),
latest AS (SELECT user_id, country FROM uv QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src DESC, line_no DESC) = 1)
SELECT transaction_id, quantity, user_id, price, product, origin,
       translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
FROM kept LEFT JOIN latest USING (user_id)
"""

TRANSACTIONS_DEDUP_SQL = LINE_RULES_SQL + """
SELECT transaction_id, quantity, user_id, price, product, src, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY src, line_no) AS rn FROM pf)
WHERE rn = 1
"""
