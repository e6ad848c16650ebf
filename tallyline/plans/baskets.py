"""What buyers have in common: products that many of them bought together, and what goes with what."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans.purchases import LINE_RULES_SQL
from tallyline.sinks.workdir import stored
from tallyline.sources.records import purchases
from tallyline.sources.tables import table


def baskets(purchase_lines: DataFrame) -> DataFrame:
    """Per buyer (``user_id``) the set of distinct products over all full purchase lines, sorted by code point."""
    full = purchases(purchase_lines).where("full").select("user_id", "product")
    return full.groupBy("user_id").agg(F.sort_array(F.collect_set("product")).alias("products"))


def products_bought_together(purchase_lines: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Every set of two or more products that at least a share ``min_support`` of all buyers bought.

    Gives products (sorted by code point), buyer_count and support. Baskets are
    mined by FP-growth, which splits the search by product over the cluster.
    How often or how many someone bought doesn't matter.
    """
    found = stored(baskets(purchase_lines).select("products"), "baskets")
    buyers = found.count()
    # The least number of buyers, exactly: half a buyer less keeps rounding from moving it.
    least = max(-(-Fraction(str(min_support)) * buyers // 1), 1)
    mined = FPGrowth(itemsCol="products", minSupport=float((least - Fraction(1, 2)) / max(buyers, 1))).fit(found)
    sets = mined.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= int(least)))
    return sets.select(F.sort_array("items").alias("products"), F.col("freq").alias("buyer_count"), (F.col("freq") / F.lit(buyers)).alias("support"))


def recommended_products(purchase_lines: DataFrame, k: int = 3) -> DataFrame:
    """For each buyer the ``k`` products outside their basket that go best with those in it.

    Gives user_id, rank, product and score. Two products are as alike as the
    number of buyers of both, divided by the square root of the product of
    their numbers of buyers. The score sums a product's likeness to each one in
    the basket; only scores above 0 count, and equal ones rank by product.
    Buyers with equal baskets are served together.
    """
    buyers = stored(baskets(purchase_lines), "baskets")
    kinds = stored(buyers.groupBy("products").agg(F.count("*").cast("double").alias("n")), "distinct-baskets")
    each = kinds.select("products", "n", F.explode("products").alias("one"))
    single = stored(each.groupBy("one").agg(F.sum("n").alias("buyers")), "product-buyers")
    pairs = each.select("one", F.explode("products").alias("other"), "n").where("one != other").groupBy("one", "other").agg(F.sum("n").alias("both"))
    other = single.select(F.col("one").alias("other"), F.col("buyers").alias("other_buyers"))
    likeness = (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness")
    alike = stored(pairs.join(single, "one").join(other, "other").select("one", "other", likeness), "product-likeness")

    open_to = each.join(alike, "one").where(~F.array_contains("products", F.col("other")))
    scored = open_to.groupBy("products", F.col("other").alias("product")).agg(F.round(F.sum("likeness"), 9).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("products").orderBy(F.col("score").desc(), "product")).alias("rank")
    # Written first, so that the join can split a basket that many buyers share.
    best = stored(scored.select("products", rank, "product", "score").where(F.col("rank") <= k), "recommendations")
    return buyers.join(best, "products").select("user_id", "rank", "product", "score")


def recommended_products_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return recommended_products(table(spark, folder, "purchase_lines"))


def products_bought_together_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(table(spark, folder, "purchase_lines"))


RECOMMENDED_PRODUCTS_SQL = LINE_RULES_SQL + """
, bought AS (SELECT DISTINCT user_id, product FROM pf),
single AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
alike AS (
  SELECT a.product AS one, b.product AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS likeness
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product != b.product
  JOIN single x ON x.product = a.product JOIN single y ON y.product = b.product
  GROUP BY a.product, b.product),
scored AS (
  SELECT user_id, other AS product, round(sum(likeness), 9) AS score
  FROM bought JOIN alike ON product = one WHERE (user_id, other) NOT IN (SELECT (user_id, product) FROM bought)
  GROUP BY user_id, other),
ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score FROM scored)
SELECT * FROM ranked WHERE rank <= 3
"""
