"""Buyers as groups: segments to address in their own way, and purchases fit to share."""

from __future__ import annotations

import secrets

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.ingest import latest_listings, transactions_dedup
from tallyline.sinks.workdir import discard, new_run_dir, stored
from tallyline.sources.tables import table

OTHER = "other"


def buyer_segments(purchase_lines: DataFrame, segments: int = 5, rounds: int = 500) -> DataFrame:
    """Every buyer with purchase_count, units, revenue and a segment, numbered from 1 by mean purchase_count.

    Segments are k-means clusters over the logarithm of purchase_count, units
    per purchase and revenue per purchase, each scaled to mean 0 and standard
    deviation 1. Each transaction id counts once. Buyers with equal figures are
    one weighted point, so they share a segment.
    """
    tx = transactions_dedup(purchase_lines)
    units, revenue = F.sum(F.col("quantity").cast("long")), F.sum(F.col("quantity").cast("long") * F.col("price"))
    buyers = stored(tx.groupBy("user_id").agg(F.count("*").alias("purchase_count"), units.alias("units"), revenue.alias("revenue")), "buyers")
    n = F.col("purchase_count")
    figures = {"frequency": F.log(n), "size": F.col("units") / n, "value": F.col("revenue") / n}
    moments = buyers.select(*[f.alias(c) for c, f in figures.items()]).agg(*[g(c) for c in figures for g in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        return buyers.withColumn("segment", F.lit(1))
    # A spread as small as rounding errors means that all buyers are equal.
    scales = [(mean, spread if spread > 1e-9 * max(abs(mean), 1) else None) for mean, spread in zip(moments[::2], moments[1::2], strict=True)]
    scaled = {c: (f - mean) / spread if spread else F.lit(0.0) for (c, f), (mean, spread) in zip(figures.items(), scales, strict=True)}
    alike = ["purchase_count", "units", "revenue"]
    kinds = buyers.groupBy(*alike).agg(F.count("*").cast("double").alias("weight")).select(*alike, "weight", *[f.alias(c) for c, f in scaled.items()])
    points = stored(kinds.select(*alike, "weight", *[F.round(c, 9).alias(c) for c in scaled]), "buyer-figures")
    found = stored(_clusters(points, list(scaled), segments, rounds).select(*alike, "weight", "prediction"), "buyer-clusters")
    means = found.groupBy("prediction").agg((F.sum(F.col("weight") * n) / F.sum("weight")).alias("mean")).orderBy("mean", "prediction").collect()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(means) for x in (r["prediction"], i + 1)])
    return buyers.join(found.select(*alike, number[F.col("prediction")].alias("segment")), alike).select("user_id", *alike, "segment")


def _clusters(points: DataFrame, figures: list[str], k: int, rounds: int) -> DataFrame:
    """Weighted ``points`` with a ``prediction``: ``k`` clusters, or as many as there are different points."""
    different = points.select(*figures).distinct().limit(k + 1).collect()
    if len(different) <= k:
        number = sum((F.when(F.struct(*figures) == F.struct(*map(F.lit, p)), i).otherwise(0) for i, p in enumerate(different)), F.lit(0))
        return points.withColumn("prediction", number)
    vectors = VectorAssembler(inputCols=figures, outputCol="features").transform(points)
    for seed in range(1, 21):
        model = KMeans(k=k, maxIter=rounds, tol=1e-9, seed=seed, weightCol="weight", initSteps=5).fit(vectors)
        if len([n for n in model.summary.clusterSizes if n]) == k:  # an unlucky start can leave a cluster empty
            break
    return model.transform(vectors)


def write_shareable_purchases(
    purchase_lines: DataFrame, shopper_lines: DataFrame, table_path: str, secret: str | None = None, smallest: int = 10, mode: str = "errorifexists"
) -> DataFrame:
    """Write each purchase with a pseudonym for its buyer: buyer, quantity, price, product and country.

    A pseudonym is a keyed digest of the user id under ``secret``, drawn anew if
    none is given. Countries with fewer than ``smallest`` buyers and unknown
    buyers become ``other``, and if that still has fewer, its purchases are left
    out. Interim tables, which still name the buyers, are deleted, also if the
    job fails.
    """
    key = F.sha2(F.lit(secret or secrets.token_hex(32)), 256)
    keyed = lambda text: F.sha2(F.concat(key, text), 256)
    interim: list[DataFrame] = []

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        interim.append(stored(df, purpose))
        return interim[-1]

    try:
        purchases = kept(transactions_dedup(purchase_lines).select("user_id", "quantity", "price", "product"), "purchases")
        known = latest_listings(shopper_lines).select("user_id", "country")
        buyers = kept(purchases.select("user_id").distinct().join(known, "user_id", "left"), "buyer-countries")
        large = buyers.where("country IS NOT NULL").groupBy("country").agg(F.count("*").alias("n")).where(F.col("n") >= smallest)
        country = F.when(F.col("large"), F.col("country")).alias("country")
        grouped = kept(buyers.join(large.withColumn("large", F.lit(True)), "country", "left").select("user_id", country), "buyer-groups")
        others = grouped.where("country IS NULL").count()
        shown = grouped if others >= smallest else grouped.where("country IS NOT NULL")
        pseudonym = keyed(keyed(F.col("user_id").cast("string"))).alias("buyer")
        rows = purchases.join(shown, "user_id").select(pseudonym, "quantity", "price", "product", F.coalesce("country", F.lit(OTHER)).alias("country"))
        rows.write.mode(mode).parquet(table_path)
    finally:
        discard(*interim)
    return purchase_lines.sparkSession.read.parquet(table_path)


def buyer_segments_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_segments(table(spark, folder, "purchase_lines"))


def shareable_purchases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines, users = table(spark, folder, "purchase_lines"), table(spark, folder, "shopper_lines")
    return write_shareable_purchases(lines, users, new_run_dir(spark, "shareable-purchases"))
