"""Running totals over groups that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sinks.workdir import stored


def running_total(rows: DataFrame, group: str, order: str, value: str, total: str = "running_total") -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the row and all before it in its ``group``, in ascending ``order``.

    The rows are dealt over tasks in ranges of ``group`` and ``order``. One
    small row per group and range carries the sum of the ranges before. Null is
    a group of its own. Rows of equal group and order share a total.
    """
    ranged = stored(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col(group).alias("_group"), F.col("_range").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(order)
    here = ranged.withColumn(total, F.sum(value).over(within))
    joined = here.join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
    return joined.withColumn(total, F.col(total) + F.col("_before")).select(*rows.columns, total)
