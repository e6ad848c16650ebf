"""Purchase analytics over raw transaction lines and raw user lines.

The flagship job counts, for each purchase quantity, the distinct countries of
the users who bought that quantity. It exists in a strict form that fails on
any malformed line or unknown buyer, a form with a cheaper prefix reader, and
a lenient form that sets bad input aside. The other jobs here answer related
questions over the valid lines: buyers, languages, products, orphans, skew.

Inputs are DataFrames of raw lines (column ``line``, with ``src`` and
``line_no`` where a job reports positions). Every job reduces purchases to the
distinct keys it needs before joining, so a buyer holding a large share of all
lines costs one row per task, not one row per line, in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.guards import fail_when, row_label
from tallyline.operators.relational import count_distinct_by, enrich, top_ranked
from tallyline.sources.records import USER_FIELDS, prefix_purchases, purchases, shopper_reason, shoppers
from tallyline.sinks.workdir import stored
from tallyline.sources.tables import table


def line_label(df: DataFrame) -> Column:
    """Text naming a line row by its ``src`` and ``line_no`` (when present) and its first 200 characters."""
    cols = [c for c in ("src", "line_no") if c in df.columns]
    return F.concat(row_label(*cols), F.lit(" line="), F.substring(F.col("line"), 1, 200))


def checked_purchases(purchase_lines: DataFrame, reader: str = "fields") -> DataFrame:
    """Non-blank purchase lines, failing the job on any line that is not valid.

    ``reader='fields'`` splits at any whitespace run; ``reader='prefix'`` splits
    at spaces and tabs only and looks no further than the user id.
    """
    if reader == "fields":
        tx = purchases(purchase_lines, fields=("quantity", "user_id"))
    elif reader == "prefix":
        tx = prefix_purchases(purchase_lines)
    else:
        raise ValueError(f"reader must be 'fields' or 'prefix', not {reader!r}")
    tx = fail_when(tx, ~F.col("blank") & ~F.col("valid"), F.concat(F.lit("invalid transaction line:"), line_label(tx)))
    return tx.filter(~F.col("blank"))


def checked_users(shopper_lines: DataFrame, fields: tuple[str, ...] = USER_FIELDS, repair: bool = False) -> DataFrame:
    """All user lines, typed, failing the job on any line that is not valid (blank included)."""
    users = shoppers(shopper_lines, fields=fields, repair=repair)
    return fail_when(users, ~F.col("valid"), F.concat(F.lit("invalid user line:"), line_label(users)))


def valid_purchases(purchase_lines: DataFrame, fields: tuple[str, ...] = ("quantity", "user_id")) -> DataFrame:
    """Valid purchase lines only: quantity and user id readable. Other lines are ignored."""
    return purchases(purchase_lines, fields=fields).filter("valid")


def full_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Full purchase lines only: all five fields readable."""
    return purchases(purchase_lines).filter("full")


def valid_users(shopper_lines: DataFrame, fields: tuple[str, ...] = ("user_id", "country")) -> DataFrame:
    """Valid user lines only: integer user id and a country field."""
    return shoppers(shopper_lines, fields=fields).filter("valid")


def _user_countries(users: DataFrame) -> DataFrame:
    # One row per distinct listing; a user listed with two countries keeps both.
    return users.select("user_id", "country").distinct()


def _evaluated_but_empty(df: DataFrame, like: DataFrame) -> DataFrame:
    """Zero rows shaped like ``like``, whose computation still runs every check in ``df``.

    Unioned into a result, it makes the checks of ``df`` fire even when the
    rest of the plan never needs ``df`` (for example when a join's other side
    is empty).
    """
    n = df.agg(F.count("*").alias("_n")).filter(F.col("_n") < 0)
    return n.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def countries_by_quantity(
    purchase_lines: DataFrame, shopper_lines: DataFrame, reader: str = "fields", repair: bool = False
) -> DataFrame:
    """Distinct buyer countries per quantity; fails on bad lines or unknown buyers.

    Blank purchase lines are skipped. The job fails if any other purchase line
    is not valid, any user line is not valid, or a purchase names a user id
    that no user line has. A user listed with several countries contributes
    each of them. Columns: ``quantity INT, country_count BIGINT``. ``repair``
    replaces invalid UTF-8 in country text read from files without repair.
    """
    pairs = checked_purchases(purchase_lines, reader).select("quantity", "user_id").distinct()
    users = checked_users(shopper_lines, fields=("user_id", "country"), repair=repair)
    joined = enrich(pairs, _user_countries(users.select("user_id", "country")), "user_id", on_missing="fail")
    result = count_distinct_by(joined, "quantity", "country", "country_count")
    return result.unionByName(_evaluated_but_empty(users, result))


def countries_by_quantity_valid(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Distinct buyer countries per quantity over valid lines; never fails on data.

    Purchases by unknown buyers add no country, so a quantity bought only by
    unknown buyers counts 0.
    """
    return count_buyer_countries(quantity_buyers(purchase_lines), buyer_countries(shopper_lines))


def quantity_buyers(purchase_lines: DataFrame) -> DataFrame:
    """Every distinct (quantity, user_id) of a valid purchase line."""
    return valid_purchases(purchase_lines).select("quantity", "user_id").distinct()


def buyer_countries(shopper_lines: DataFrame) -> DataFrame:
    """Every distinct (user_id, country) of a valid user line."""
    return _user_countries(valid_users(shopper_lines))


def count_buyer_countries(buyers: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct countries per quantity, from :func:`quantity_buyers` and :func:`buyer_countries`."""
    joined = enrich(buyers, countries, "user_id", on_missing="ignore")
    return count_distinct_by(joined, "quantity", "country", "country_count")


def purchase_set_aside(purchase_lines: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Purchase lines the lenient flagship does not use, with a reason, in one pass over the lines.

    Reasons: ``blank``, ``quantity`` or ``user_id`` (field not integer text),
    and ``unknown_user`` for a valid line whose buyer is in ``unknown_ids``,
    distinct user ids without a valid user line. Given as a stored table, these
    are sent to the lines unless they are too many for that.
    """
    tx = purchases(purchase_lines, fields=("quantity", "user_id"))
    marked = tx.join(unknown_ids.select("user_id", F.lit(True).alias("_unknown")), "user_id", "left")
    reason = (
        F.when(F.col("valid"), "unknown_user")
        .when(F.col("blank"), "blank")
        .when(F.col("quantity").isNull(), "quantity")
        .otherwise("user_id")
    )
    return marked.filter(~F.col("valid") | F.col("_unknown").isNotNull()).select("src", "line_no", "line", reason.alias("reason"))


def user_set_aside(shopper_lines: DataFrame) -> DataFrame:
    """User lines that are not valid, with reason ``blank``, ``bad_user_id`` or ``no_country``."""
    users = shoppers(shopper_lines)
    return users.filter(~F.col("valid")).select("src", "line_no", "line", shopper_reason().alias("reason"))


def approx_countries_by_quantity(purchase_lines: DataFrame, shopper_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer countries per quantity.

    Same rows as :func:`countries_by_quantity_valid`; the sketch replaces the
    exact distinct shuffle on ``(quantity, country)``. A quantity with no
    known buyer estimates exactly 0.
    """
    pairs = valid_purchases(purchase_lines).select("quantity", "user_id").distinct()
    joined = enrich(pairs, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="ignore")
    return joined.groupBy("quantity").agg(F.approx_count_distinct("country", rsd).cast("double").alias("country_estimate"))


def quantity_country_pairs(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Every distinct (quantity, country) pair of a purchase and its known buyer."""
    pairs = valid_purchases(purchase_lines).select("quantity", "user_id").distinct()
    joined = enrich(pairs, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="drop")
    return joined.select("quantity", "country").distinct()


def _lines_per_buyer(purchase_lines: DataFrame, *keys: str) -> DataFrame:
    # Partial aggregation collapses hot buyers map-side before the shuffle.
    return (
        valid_purchases(purchase_lines)
        .groupBy("user_id", *keys)
        .agg(F.count("*").alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units"))
    )


def quantity_country_counts(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Purchase lines per (quantity, buyer country); unknown buyers left out."""
    per_buyer = _lines_per_buyer(purchase_lines, "quantity")
    joined = enrich(per_buyer, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="drop")
    return joined.groupBy("quantity", "country").agg(F.sum("lines").alias("line_count"))


def transactions_by_country(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Purchase lines per buyer country; a buyer with two countries counts in each."""
    per_buyer = _lines_per_buyer(purchase_lines)
    joined = enrich(per_buyer, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="drop")
    return joined.groupBy("country").agg(F.sum("lines").alias("line_count"))


def units_by_country(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Total quantity bought per buyer country, as a 64-bit sum."""
    per_buyer = _lines_per_buyer(purchase_lines)
    joined = enrich(per_buyer, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="drop")
    return joined.groupBy("country").agg(F.sum("units").alias("units"))


def transactions_by_quantity(purchase_lines: DataFrame) -> DataFrame:
    """Valid purchase lines per quantity, every stored row counted."""
    return valid_purchases(purchase_lines).groupBy("quantity").agg(F.count("*").alias("line_count"))


def buyers_by_quantity(purchase_lines: DataFrame) -> DataFrame:
    """Distinct buyer ids per quantity, known or not."""
    return count_distinct_by(valid_purchases(purchase_lines), "quantity", "user_id", "buyer_count")


def languages_by_quantity(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Distinct languages of known buyers per quantity; 0 when no buyer is known."""
    pairs = valid_purchases(purchase_lines).select("quantity", "user_id").distinct()
    langs = valid_users(shopper_lines, ("user_id", "language")).select("user_id", "language").distinct()
    joined = enrich(pairs, langs, "user_id", on_missing="ignore")
    return count_distinct_by(joined, "quantity", "language", "language_count")


def countries_by_product(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Distinct countries of known buyers per product, over full purchase lines."""
    pairs = full_purchases(purchase_lines).select("product", "user_id").distinct()
    joined = enrich(pairs, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="ignore")
    return count_distinct_by(joined, "product", "country", "country_count")


def orphan_lines(valid: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Rows of ``valid`` purchases whose user id is not in ``known_ids``.

    The distinct buyer ids are anti-joined first, and the orphan ids written as
    a table. Spark then knows their size when it plans the second join, and
    sends them to the purchases instead of shuffling raw lines by a skewed
    user id, unless the orphans are too many for that.
    """
    buyers = valid.select("user_id").distinct()
    orphan_ids = stored(buyers.join(known_ids, "user_id", "left_anti"), "orphan-ids")
    return valid.join(orphan_ids, "user_id", "left_semi")


def orphan_transactions(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Valid purchase lines whose buyer has no valid user line, once per (src, line_no)."""
    known = valid_users(shopper_lines).select("user_id").distinct()
    rows = orphan_lines(valid_purchases(purchase_lines, ("transaction_id", "quantity", "user_id")), known)
    return rows.select("src", "line_no", "transaction_id", "quantity", "user_id").dropDuplicates(["src", "line_no"])


def duplicate_user_ids(shopper_lines: DataFrame) -> DataFrame:
    """User ids on two or more valid user lines, with the listing count and sorted countries."""
    return (
        valid_users(shopper_lines)
        .groupBy("user_id")
        .agg(F.count("*").alias("listings"), F.sort_array(F.collect_set("country")).alias("countries"))
        .filter(F.col("listings") >= 2)
    )


def price_conflicts(purchase_lines: DataFrame) -> DataFrame:
    """Products seen at two or more prices, with the sorted prices and line count."""
    return (
        full_purchases(purchase_lines)
        .groupBy("product")
        .agg(F.sort_array(F.collect_set("price")).alias("prices"), F.count("*").alias("line_count"))
        .filter(F.size("prices") >= 2)
    )


def revenue_by_product(purchase_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue (quantity times unit price) per product, as exact 64-bit sums."""
    q = F.col("quantity").cast("long")
    return (
        full_purchases(purchase_lines)
        .groupBy("product")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(q).alias("units"),
            F.sum(q * F.col("price").cast("long")).alias("revenue"),
        )
    )


def revenue_by_country(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per buyer country, over full purchase lines of known buyers.

    Revenue is quantity times unit price, as an exact 64-bit sum. Totals are
    first summed per buyer with a map-side partial aggregate, so the join to
    users sees one row per buyer per task. A buyer listed with two countries
    counts in each.
    """
    q = F.col("quantity").cast("long")
    per_buyer = (
        full_purchases(purchase_lines)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(q).alias("units"),
            F.sum(q * F.col("price").cast("long")).alias("revenue"),
        )
    )
    joined = enrich(per_buyer, _user_countries(valid_users(shopper_lines)), "user_id", on_missing="drop")
    return joined.groupBy("country").agg(
        F.sum("lines").alias("line_count"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def _buyer_ids(purchase_lines: DataFrame) -> DataFrame:
    return valid_purchases(purchase_lines).select("user_id").distinct()


def users_without_transactions(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    """Known user ids that bought nothing."""
    known = valid_users(shopper_lines).select("user_id").distinct()
    return known.join(_buyer_ids(purchase_lines), "user_id", "left_anti")


def users_by_country(shopper_lines: DataFrame) -> DataFrame:
    """Distinct user ids per country text, over valid user lines."""
    return count_distinct_by(valid_users(shopper_lines), "country", "user_id", "user_count")


def _buyers_with_country(purchase_lines: DataFrame, shopper_lines: DataFrame) -> DataFrame:
    return _user_countries(valid_users(shopper_lines)).join(_buyer_ids(purchase_lines), "user_id", "left_semi")


def top_countries_by_buyers(purchase_lines: DataFrame, shopper_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most distinct known buyers, ranked."""
    counts = count_distinct_by(_buyers_with_country(purchase_lines, shopper_lines), "country", "user_id", "buyer_count")
    return top_ranked(counts, k, [F.col("buyer_count").desc(), F.col("country").asc()], ["country", "buyer_count"])


def approx_buyers_by_country(purchase_lines: DataFrame, shopper_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per country with at least one buyer."""
    return (
        valid_users(shopper_lines)
        .select("user_id", "country")
        .join(_buyer_ids(purchase_lines), "user_id", "left_semi")
        .groupBy("country")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyer_estimate"))
    )


def hot_buyers(purchase_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` user ids with the most valid purchase lines, with their share of all valid lines."""
    counts = valid_purchases(purchase_lines).groupBy("user_id").agg(F.count("*").alias("line_count"))
    total = counts.agg(F.sum("line_count")).scalar()
    ranked = top_ranked(counts, k, [F.col("line_count").desc(), F.col("user_id").asc()], ["user_id", "line_count"])
    return ranked.withColumn("share", F.col("line_count") / total)


# Runners over a folder of Parquet tables: the line tables are read as they are.


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name)


def approx_countries_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_countries_by_quantity(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def quantity_country_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_country_pairs(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def quantity_country_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_country_counts(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def transactions_by_country_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_by_country(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def units_by_country_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_country(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def transactions_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_by_quantity(_lines(spark, folder, "purchase_lines"))


def buyers_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return buyers_by_quantity(_lines(spark, folder, "purchase_lines"))


def languages_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return languages_by_quantity(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def countries_by_product_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return countries_by_product(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def orphan_transactions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_transactions(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def duplicate_user_ids_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_user_ids(_lines(spark, folder, "shopper_lines"))


def price_conflicts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return price_conflicts(_lines(spark, folder, "purchase_lines"))


def revenue_by_product_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_product(_lines(spark, folder, "purchase_lines"))


def revenue_by_country_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def users_without_transactions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return users_without_transactions(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def users_by_country_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return users_by_country(_lines(spark, folder, "shopper_lines"))


def top_countries_by_buyers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries_by_buyers(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def approx_buyers_by_country_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_buyers_by_country(_lines(spark, folder, "purchase_lines"), _lines(spark, folder, "shopper_lines"))


def hot_buyers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hot_buyers(_lines(spark, folder, "purchase_lines"))


# DuckDB statements of what each job returns, over tables
# registered under their own names (purchase_lines, shopper_lines). They apply
# the same line rules with a full split, and serve as test oracles.

LINE_RULES_SQL = r"""
WITH p_split AS (
  SELECT src, line_no, line,
         NOT regexp_matches(line, '[^\x00-\x20]') AS blank,
         regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS f
  FROM purchase_lines),
p_typed AS (
  SELECT src, line_no, line, blank,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS price,
         nullif(f[5], '') AS product
  FROM p_split),
pv AS (SELECT * FROM p_typed WHERE NOT blank AND quantity IS NOT NULL AND user_id IS NOT NULL),
pf AS (SELECT * FROM pv WHERE transaction_id IS NOT NULL AND price IS NOT NULL AND product IS NOT NULL),
u_split AS (
  SELECT src, line_no, line,
         NOT regexp_matches(line, '[^\x00-\x20]') AS blank,
         regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS f
  FROM shopper_lines),
u_typed AS (
  SELECT src, line_no, line, blank,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
         nullif(f[2], '') AS email, nullif(f[3], '') AS language, nullif(f[4], '') AS country
  FROM u_split),
uv AS (SELECT * FROM u_typed WHERE user_id IS NOT NULL AND country IS NOT NULL)
"""

COUNTRIES_BY_QUANTITY_VALID_SQL = LINE_RULES_SQL + """
SELECT pv.quantity, count(DISTINCT uv.country) AS country_count
FROM pv LEFT JOIN uv USING (user_id)
GROUP BY pv.quantity
"""

APPROX_COUNTRIES_BY_QUANTITY_EXACT_SQL = LINE_RULES_SQL + """
SELECT pv.quantity, count(DISTINCT uv.country) AS exact
FROM pv LEFT JOIN uv USING (user_id)
GROUP BY pv.quantity
"""

# The strict job over checked lines gives what the lenient one would.
COUNTRIES_BY_QUANTITY_SQL = COUNTRIES_BY_QUANTITY_VALID_SQL.replace("purchase_lines", "clean_purchase_lines").replace(
    "shopper_lines", "clean_shopper_lines"
)

QUANTITY_COUNTRY_PAIRS_SQL = LINE_RULES_SQL + """
SELECT DISTINCT pv.quantity, uv.country FROM pv JOIN uv USING (user_id)
"""

QUANTITY_COUNTRY_COUNTS_SQL = LINE_RULES_SQL + """
SELECT pv.quantity, uc.country, count(*) AS line_count
FROM pv JOIN (SELECT DISTINCT user_id, country FROM uv) uc USING (user_id)
GROUP BY pv.quantity, uc.country
"""

TRANSACTIONS_BY_COUNTRY_SQL = LINE_RULES_SQL + """
SELECT uc.country, count(*) AS line_count
FROM pv JOIN (SELECT DISTINCT user_id, country FROM uv) uc USING (user_id)
GROUP BY uc.country
"""

UNITS_BY_COUNTRY_SQL = LINE_RULES_SQL + """
SELECT uc.country, CAST(sum(pv.quantity) AS BIGINT) AS units
FROM pv JOIN (SELECT DISTINCT user_id, country FROM uv) uc USING (user_id)
GROUP BY uc.country
"""

TRANSACTIONS_BY_QUANTITY_SQL = LINE_RULES_SQL + """
SELECT quantity, count(*) AS line_count FROM pv GROUP BY quantity
"""

BUYERS_BY_QUANTITY_SQL = LINE_RULES_SQL + """
SELECT quantity, count(DISTINCT user_id) AS buyer_count FROM pv GROUP BY quantity
"""

LANGUAGES_BY_QUANTITY_SQL = LINE_RULES_SQL + """
SELECT pv.quantity, count(DISTINCT uv.language) AS language_count
FROM pv LEFT JOIN uv USING (user_id)
GROUP BY pv.quantity
"""

COUNTRIES_BY_PRODUCT_SQL = LINE_RULES_SQL + """
SELECT pf.product, count(DISTINCT uv.country) AS country_count
FROM pf LEFT JOIN uv USING (user_id)
GROUP BY pf.product
"""

ORPHAN_TRANSACTIONS_SQL = LINE_RULES_SQL + """
SELECT src, line_no, any_value(transaction_id) AS transaction_id,
       any_value(quantity) AS quantity, any_value(user_id) AS user_id
FROM pv WHERE user_id NOT IN (SELECT user_id FROM uv)
GROUP BY src, line_no
"""

DUPLICATE_USER_IDS_SQL = LINE_RULES_SQL + """
SELECT user_id, count(*) AS listings, list_sort(list_distinct(list(country))) AS countries
FROM uv GROUP BY user_id HAVING count(*) >= 2
"""

PRICE_CONFLICTS_SQL = LINE_RULES_SQL + """
SELECT product, list_sort(list_distinct(list(price))) AS prices, count(*) AS line_count
FROM pf GROUP BY product HAVING count(DISTINCT price) >= 2
"""

REVENUE_BY_PRODUCT_SQL = LINE_RULES_SQL + """
SELECT product, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS BIGINT) * price) AS BIGINT) AS revenue
FROM pf GROUP BY product
"""

REVENUE_BY_COUNTRY_SQL = LINE_RULES_SQL + """
SELECT uc.country, count(*) AS line_count, CAST(sum(pf.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(pf.quantity AS BIGINT) * pf.price) AS BIGINT) AS revenue
FROM pf JOIN (SELECT DISTINCT user_id, country FROM uv) uc USING (user_id)
GROUP BY uc.country
"""

USERS_WITHOUT_TRANSACTIONS_SQL = LINE_RULES_SQL + """
SELECT DISTINCT user_id FROM uv WHERE user_id NOT IN (SELECT user_id FROM pv)
"""

USERS_BY_COUNTRY_SQL = LINE_RULES_SQL + """
SELECT country, count(DISTINCT user_id) AS user_count FROM uv GROUP BY country
"""

TOP_COUNTRIES_BY_BUYERS_SQL = LINE_RULES_SQL + """
, counts AS (
  SELECT country, count(DISTINCT user_id) AS buyer_count
  FROM uv WHERE user_id IN (SELECT user_id FROM pv) GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY buyer_count DESC, country) AS INTEGER) AS rank, country, buyer_count
FROM counts ORDER BY buyer_count DESC, country LIMIT 10
"""

APPROX_BUYERS_BY_COUNTRY_EXACT_SQL = LINE_RULES_SQL + """
SELECT country, count(DISTINCT user_id) AS exact
FROM uv WHERE user_id IN (SELECT user_id FROM pv) GROUP BY country
"""

HOT_BUYERS_SQL = LINE_RULES_SQL + """
, counts AS (SELECT user_id, count(*) AS line_count FROM pv GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, user_id) AS INTEGER) AS rank, user_id, line_count,
       line_count / (SELECT sum(line_count) FROM counts) AS share
FROM counts ORDER BY line_count DESC, user_id LIMIT 20
"""
