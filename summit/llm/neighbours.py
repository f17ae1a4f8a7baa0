"""Each row's neighbour in the order of a unique key, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summit.session import checkpoint_dir


def with_previous_key(rows: DataFrame, key: str, previous: str) -> DataFrame:
    """``rows`` with the next smaller ``key``; the smallest gets the largest.

    Keys are range-partitioned; only each partition's largest key, one row per
    partition, is looked at across partitions. ``key`` must be unique and not null.
    """
    checkpoint_dir(rows.sparkSession)
    # Written once, so that all that follows sees the same ranges.
    ranged = rows.repartitionByRange(key).withColumn("range_no", F.spark_partition_id()).checkpoint()
    tops = ranged.groupBy("range_no").agg(F.max(key).alias("top"))
    every = Window.orderBy("range_no")
    last = F.max("top").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tops = tops.select("range_no", F.coalesce(F.lag("top").over(every), last).alias("top_before"))
    own = F.lag(key).over(Window.partitionBy("range_no").orderBy(key))
    return ranged.withColumn(previous, own).join(F.broadcast(tops), "range_no").withColumn(previous, F.coalesce(previous, "top_before")).drop("range_no", "top_before")
