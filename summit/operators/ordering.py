"""Numbering rows in a total order without funnelling them into one task.

``row_number()`` over a window with no partition moves every row into a
single task. Here the rows are range-partitioned and sorted by a normal
distributed sort; each partition's row count (one small row per partition)
gives it a starting offset, and a row's position is that offset plus its
index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from summit.session import materialize_reliably

# monotonically_increasing_id puts the partition id in the upper 31 bits and
# the row's index inside the partition in the lower 33 bits.
_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column giving each row's place.

    Rows that are equal on every ordering value take consecutive positions
    in some order. A unique row id is the last sort key, so even a value
    shared by a third of the rows is spread over many range partitions
    instead of one. The sorted rows are stored once (see
    :func:`~summit.session.materialize_reliably`) so the offsets and the
    positions come from the same sort.
    """
    with_id = df.withColumn("_tiebreak", F.monotonically_increasing_id())
    sorted_rows = with_id.orderBy(*order, F.col("_tiebreak")).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK)).alias("_index"),
    )
    sorted_rows = materialize_reliably(sorted_rows)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the bound is the partition count, not the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    offsets = F.broadcast(offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    numbered = sorted_rows.join(offsets, "_part").select(
        (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
    return numbered.orderBy(name)
