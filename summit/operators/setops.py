"""Set and bag operations that match columns by position.

Null equals null in all of them, as in SQL set operations. The two-sided
ones are written as one tagged union followed by one aggregate over all
columns: each input is read once, the aggregate combines map-side, and no
join is planned (Spark's ``intersect``/``subtract`` become joins that read
each side again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summit.operators.broadcast import bounded_side

_LEFT = 1
_RIGHT = 2

# Bits in which the rows of one side are marked by their hash. They are broadcast
# as at most 2^20 numbers of 64 bits, however many rows there are.
_MARK_BITS = 1 << 26

# Types whose equal values have equal hashes.
_HASHED_TYPES = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampType())


def align(left: DataFrame, right: DataFrame) -> DataFrame:
    """``right`` with ``left``'s column names, matched by position."""
    if len(left.columns) != len(right.columns):
        raise ValueError(f"column counts differ: {len(left.columns)} and {len(right.columns)}")
    return right.toDF(*left.columns)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of both inputs, repeats kept; names from ``left``."""
    return left.unionAll(align(left, right))


def _same_row(left: DataFrame, right: DataFrame):
    cond = F.lit(True)
    for a, b in zip(left.columns, right.columns):
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def _left_rows_found_in(left_distinct: DataFrame, right: DataFrame) -> DataFrame:
    # The big side is streamed past the broadcast distinct rows of the small
    # side; only matching rows are shuffled, for the final distinct.
    probe = right.toDF(*[f"_r{i}" for i in range(len(right.columns))])
    found = probe.join(left_distinct, _same_row(left_distinct, probe), "left_semi").distinct()
    return found.toDF(*left_distinct.columns)


def _rows_like(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows of ``right`` that occur in ``left``, and the few others whose hash is marked too.

    The other rows are dropped as they are read, before any shuffle. Columns of
    different or other types are left out of the hash, so no match is lost.
    """
    columns = [a.name for a, b in zip(left.schema, right.schema, strict=True) if a.dataType == b.dataType and a.dataType in _HASHED_TYPES]
    if not columns:
        return right
    bit = F.pmod(F.xxhash64(*columns), F.lit(_MARK_BITS))
    marks = left.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_marks"))
    marked = right.select("*", bit.alias("_bit")).join(F.broadcast(marks), F.shiftright("_bit", 6) == F.col("_word"))
    return marked.where("shiftrightunsigned(_marks, cast(_bit % 64 as int)) & 1 = 1").select(*right.columns)


def intersect_distinct(left: DataFrame, right: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Distinct rows present on both sides.

    When the left side's distinct rows are few (counted, see
    :func:`~summit.operators.broadcast.bounded_side`), the right side is
    semi-joined against them broadcast, so a large right table is read once
    and never shuffled. Otherwise Spark's own intersection (a shuffle join)
    is used, on the right side's rows whose hash occurs on the left.
    """
    right = align(left, right)
    distinct_left, small = bounded_side(left.distinct(), broadcast_rows, probe_first=True)
    if not small:
        return left.intersect(_rows_like(left, right))
    return _left_rows_found_in(distinct_left, right)


def except_distinct(left: DataFrame, right: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (not a bag difference).

    Like :func:`intersect_distinct`, a small left side is broadcast so a
    large right table is only streamed; the rows found are then removed
    from the left side's distinct rows.
    Of a right table that must be shuffled, only rows whose hash occurs on the left are.
    """
    right = align(left, right)
    distinct_left, small = bounded_side(left.distinct(), broadcast_rows, probe_first=True)
    if not small:
        return left.subtract(_rows_like(left, right))
    found = _left_rows_found_in(distinct_left, right)
    return distinct_left.join(found, _same_row(distinct_left, found), "left_anti")


def _tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    right = align(left, right)
    return left.withColumn("_side", F.lit(_LEFT)).unionAll(right.withColumn("_side", F.lit(_RIGHT)))


def symmetric_diff(left: DataFrame, right: DataFrame, side: tuple[str, str] | None = None) -> DataFrame:
    """Distinct rows found on exactly one side, once each.

    With ``side=(left_label, right_label)`` a ``side`` column names where each
    row occurs. Multiplicity does not matter; the result is the same with the
    inputs swapped (up to the labels) and empty when both hold the same
    distinct rows.
    """
    cols = left.columns
    seen = _tagged(left, right).groupBy(*cols).agg(F.bit_or("_side").alias("_seen"))
    one_sided = seen.where(F.col("_seen") != (_LEFT | _RIGHT))
    if side is None:
        return one_sided.select(*cols)
    label = F.when(F.col("_seen") == _LEFT, F.lit(side[0])).otherwise(F.lit(side[1]))
    return one_sided.select(*cols, label.alias("side"))


def bag_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per distinct row: how often it occurs on each side (``_n_left``, ``_n_right``)."""
    cols = left.columns
    tagged = _tagged(left, right)
    return tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") == _LEFT, 1).otherwise(0)).cast("bigint").alias("_n_left"),
        F.sum(F.when(F.col("_side") == _RIGHT, 1).otherwise(0)).cast("bigint").alias("_n_right"),
    )


# Copies are generated in blocks of this many, so one row repeated a huge
# number of times never becomes one huge array in one task: up to about 10^13
# copies, neither the list of blocks nor one block's copies exceed 10^7 values.
DEFAULT_BLOCK = 1 << 20


def replicate(df: DataFrame, count_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Each row repeated ``count_col`` times (0 or less drops it); the column is dropped.

    Copies are made in two steps: first one row per block of up to ``block``
    copies, spread over the cluster by a shuffle on the row and block
    number, then the copies inside each block. A row with a trillion surplus
    copies thus becomes about a million blocks across many tasks instead of
    one task's array.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    blocks = df.where(n > 0).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / block).cast("bigint"))).alias("_block"),
    )
    size = F.least(F.lit(block).cast("bigint"), F.col("_n") - F.col("_block") * block)
    spread = blocks.repartition(*[F.col(c) for c in cols], F.col("_block"))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy")).drop("_copy")


def bag_diff(
    left: DataFrame,
    right: DataFrame,
    labels: tuple[str, str] = ("expected", "actual"),
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Surplus copies that make two tables differ as bags.

    A row occurring ``e`` times on the left and ``a`` times on the right
    appears ``max(e - a, 0)`` times labelled ``labels[0]`` and
    ``max(a - e, 0)`` times labelled ``labels[1]`` in a ``side`` column.
    Empty output means the tables hold the same rows with the same
    multiplicities.
    """
    cols = left.columns
    counts = bag_counts(left, right)
    surplus = counts.select(
        *cols,
        (F.col("_n_left") - F.col("_n_right")).alias("_delta"),
    ).where(F.col("_delta") != 0)
    labelled = surplus.select(
        *cols,
        F.when(F.col("_delta") > 0, F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("side"),
        F.abs(F.col("_delta")).alias("_times"),
    )
    return replicate(labelled, "_times", block)


def bag_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``equal`` (same rows, same multiplicities) and ``surplus_rows``.

    ``surplus_rows`` counts the surplus copies of both sides together, 0 when
    the tables are equal as bags. Computed by one aggregate, no row leaves
    the cluster.
    """
    counts = bag_counts(left, right)
    surplus = F.coalesce(F.sum(F.abs(F.col("_n_left") - F.col("_n_right"))), F.lit(0)).cast("bigint")
    return counts.agg(surplus.alias("surplus_rows")).select(
        (F.col("surplus_rows") == 0).alias("equal"), "surplus_rows"
    )
