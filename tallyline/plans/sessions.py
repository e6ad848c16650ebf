"""How buyers shop over time, from the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.feed import FEED_RULES_SQL
from tallyline.sinks.workdir import stored
from tallyline.sources.tables import table
from tallyline.streaming.jobs import messages


def feed_purchases(feed: DataFrame) -> DataFrame:
    """The full transaction messages, each transaction id once: the copy with the smallest topic partition, then offset."""
    full = messages(feed).where("full")
    first = F.min(F.struct("kafka_partition", "kafka_offset", "created_at", "quantity", "user_id", "price", "product")).alias("first")
    return full.groupBy("transaction_id").agg(first).select("transaction_id", "first.*")


def buyer_sessions(feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per buyer, purchases grouped into sessions: a pause of ``gap_minutes`` or more starts a new one.

    Gives user_id, session_start, session_end, purchase_count, units and
    revenue. Purchases within one clock interval as long as the gap always
    belong together, so they're first added up per buyer and interval, before
    anything is sorted. A buyer with a large part of all purchases then has no
    more rows than there are intervals.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("created_at")
    bought = feed_purchases(feed).select(
        "user_id",
        (time - F.pmod(time, F.lit(gap))).alias("interval"),
        "created_at",
        F.col("quantity").cast("long").alias("units"),
        (F.col("quantity").cast("long") * F.col("price")).alias("revenue"),
    )
    figures = [F.min("created_at"), F.max("created_at"), F.count("*"), F.sum("units"), F.sum("revenue")]
    names = ["session_start", "session_end", "purchase_count", "units", "revenue"]
    parts = bought.groupBy("user_id", "interval").agg(*[f.alias(n) for f, n in zip(figures, names, strict=True)])

    in_order = Window.partitionBy("user_id").orderBy("interval")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    starts = parts.withColumn("starts", F.coalesce((pause >= gap).cast("int"), F.lit(1)))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    joined = [F.min("session_start"), F.max("session_end"), *[F.sum(n) for n in names[2:]]]
    return numbered.groupBy("user_id", "session").agg(*[f.alias(n) for f, n in zip(joined, names, strict=True)]).drop("session")


def buyer_retention(feed: DataFrame) -> DataFrame:
    """For each day of first purchase, how many of its buyers buy again on each later day.

    Gives first_day, days_later, buyer_count and share, up to the last day on
    which anyone bought, with 0 where nobody came back. Days are those of UTC.
    """
    day = F.floor(F.unix_seconds("created_at") / 86_400).cast("int")
    # A buyer has at most one row a day from here on, however much they buy.
    days = messages(feed).where("valid").select("user_id", day.alias("day")).distinct()
    seen = days.groupBy("user_id").agg(F.min("day").alias("first"), F.collect_list("day").alias("days"))
    counts = seen.select("first", F.explode("days").alias("day")).groupBy("first", "day").agg(F.count("*").alias("n"))
    cohorts = stored(counts, "retention")
    last = cohorts.agg(F.max("day")).first()[0]
    sizes = cohorts.where("first = day").select("first", F.col("n").alias("size"), F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("day"))
    return sizes.join(cohorts, ["first", "day"], "left").select(
        F.date_from_unix_date("first").alias("first_day"),
        (F.col("day") - F.col("first")).alias("days_later"),
        F.coalesce("n", F.lit(0)).alias("buyer_count"),
        (F.coalesce("n", F.lit(0)) / F.col("size")).alias("share"),
    )


def buyer_retention_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_retention(table(spark, folder, "purchase_feed"))


def buyer_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_sessions(table(spark, folder, "purchase_feed"))


BUYER_SESSIONS_SQL = FEED_RULES_SQL + """
, bought AS (
  SELECT user_id, created_at, CAST(quantity AS BIGINT) AS units, CAST(quantity AS BIGINT) * price AS revenue
  FROM mf QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_partition, kafka_offset) = 1),
marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM bought WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS purchase_count,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM numbered GROUP BY user_id, session
"""

BUYER_RETENTION_SQL = FEED_RULES_SQL + """
, days AS (SELECT DISTINCT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM mv),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS size FROM firsts GROUP BY first_day),
grid AS (
  SELECT first_day, size, unnest(range(0, CAST((SELECT max(day) FROM days) - first_day AS BIGINT) + 1)) AS days_later FROM cohorts),
back AS (SELECT first_day, day - first_day AS days_later, count(*) AS n FROM days JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT first_day, CAST(days_later AS INTEGER) AS days_later, coalesce(n, 0) AS buyer_count, coalesce(n, 0) / size AS share
FROM grid LEFT JOIN back USING (first_day, days_later)
"""
