"""Reconciling a result table with the rows it should hold.

Each check answers a different question, so none replaces another:

==============================  ===  =======  =========  ===
case (rows reported)            row  measure  symmetric  bag
==============================  ===  =======  =========  ===
identical row                   0    0        0          0
same key, other measure         1    1        2          2
same key and measure, other     1    0        2          2
text column
key on one side only            1    1        1          1
identical row, null measure     0    1        0          0
identical row twice on one      0    0        0          1
side
identical row with a null key   2    2        0          0
==============================  ===  =======  =========  ===

The row and measure diffs pair rows with a full outer join on plain key
equality, so repeated keys multiply and null keys never match; the set
checks compare whole rows with nulls equal. ``reconcile`` materialises the
expected side once, checks the counts first (stopping there in strict mode)
and exposes every report as its own DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summit.errors import ReconciliationError
from summit.operators import setops
from summit.operators.broadcast import bounded_side
from summit.operators.hot_keys import full_outer_in_blocks
from summit.sources.views import StoredRows, register_view, release_view, store

# Rows and bytes of each side of a join, where they are known.
Sizes = tuple[tuple[int, int] | None, tuple[int, int] | None]

# Message of the strict count check.
COUNT_MISMATCH = "Tables must contain equal number of rows."

# Labels of the two rows of the count report.
ORIGIN_LABEL = "Origin Data"
RESULT_LABEL = "Result Data"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _prefixed(df: DataFrame, prefix: str, columns: Sequence[str] | None = None) -> DataFrame:
    cols = df.columns if columns is None else list(columns)
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _key_match(keys: Sequence[str], left_prefix: str, right_prefix: str):
    cond = None
    for k in keys:
        term = F.col(left_prefix + k) == F.col(right_prefix + k)
        cond = term if cond is None else cond & term
    return cond


def _one_sided(big: DataFrame, small: DataFrame, keys: Sequence[str], big_prefix: str, small_prefix: str) -> DataFrame:
    """Rows of ``small`` whose keys never occur in ``big`` (null keys never occur)."""
    present = big.select(*[F.col(big_prefix + k) for k in keys])
    for k in keys:
        present = present.where(F.col(big_prefix + k).isNotNull())
    return small.join(present.distinct(), _key_match(keys, small_prefix, big_prefix), "left_anti")


def full_outer_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefixes: tuple[str, str],
    broadcast_rows: int | None = None,
    sizes: Sizes = (None, None),
) -> DataFrame:
    """Full outer join of two prefixed frames on equal non-null keys.

    The join is split in two: one side left-joined to the other, plus the
    other side's rows whose keys never occur on the first (an anti join
    against the first side's distinct keys, which combine map-side). When
    one side is provably small (counted, see
    :func:`~summit.operators.broadcast.bounded_side`) it is broadcast and the
    large side is streamed, never shuffled, so a key holding a third of its
    rows is no hot spot. Otherwise both sides are shuffled by key, except for
    the rows of frequent keys, which meet in blocks (see
    :func:`~summit.operators.hot_keys.full_outer_in_blocks`). A side whose size
    is given in ``sizes`` is neither counted nor stored for this.
    """
    lp, rp = prefixes
    small_right, ok = bounded_side(right, broadcast_rows, probe_first=True, size=sizes[1])
    if ok:
        return _outer_then_one_sided(left, small_right, right, keys, lp, rp)
    small_left, ok = bounded_side(left, broadcast_rows, probe_first=True, size=sizes[0])
    if ok:
        mirrored = _outer_then_one_sided(right, small_left, left, keys, rp, lp)
        return mirrored.select(*left.columns, *right.columns)
    return full_outer_in_blocks(left, right, keys, prefixes, lambda a, b: _outer_then_one_sided(a, b, b, keys, lp, rp))


def _outer_then_one_sided(
    outer: DataFrame, inner: DataFrame, inner_rows: DataFrame, keys: Sequence[str], op: str, ip: str
) -> DataFrame:
    pairs = outer.join(inner, _key_match(keys, op, ip), "left")
    inner_only = _one_sided(outer, inner_rows, keys, op, ip)
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in outer.schema.fields]
    return pairs.unionByName(inner_only.select(*filler, *inner_rows.columns)).select(*outer.columns, *inner_rows.columns)


def full_join_using(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    prefixes: tuple[str, str] = ("expected_", "actual_"),
) -> DataFrame:
    """Full outer join on equal non-null keys with one merged column per key.

    Every pair of rows with equal keys is returned (repeats multiply), plus
    each unmatched row of either side, null keys included, with the other
    side's columns null. The merged key is the present side's value; other
    columns carry their side's prefix.
    """
    keys = _keys(keys)
    lp, rp = prefixes
    joined = full_outer_on_keys(_prefixed(left, lp), _prefixed(right, rp), keys, prefixes)
    merged = [F.coalesce(F.col(lp + k), F.col(rp + k)).alias(k) for k in keys]
    rest_l = [F.col(lp + c) for c in left.columns if c not in keys]
    rest_r = [F.col(rp + c) for c in right.columns if c not in keys]
    return joined.select(*merged, *rest_l, *rest_r)


def full_join_on(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    prefixes: tuple[str, str] = ("expected_", "actual_"),
    sizes: Sizes = (None, None),
) -> DataFrame:
    """Full outer join on equal non-null keys keeping each side's columns, prefixed.

    Each side's key columns come first, then its other columns in order.
    """
    keys = _keys(keys)
    lp, rp = prefixes
    left = left.select(*keys, *[c for c in left.columns if c not in keys])
    right = right.select(*keys, *[c for c in right.columns if c not in keys])
    return full_outer_on_keys(_prefixed(left, lp), _prefixed(right, rp), keys, prefixes, sizes=sizes)


def row_diff(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    order_by: str | None = None,
    prefixes: tuple[str, str] = ("expected_", "actual_"),
    sizes: Sizes = (None, None),
) -> DataFrame:
    """Pairs matched on the keys whose whole rows differ, one-sided rows included.

    Rows are compared as structs built before the join, null-safe field by
    field; a missing side equals nothing. Output columns are the merged keys
    and each side's other columns, prefixed. With ``order_by``, rows are
    sorted by the right side's value of that column, descending, nulls last.
    """
    keys = _keys(keys)
    lp, rp = prefixes
    left_rows = left.withColumn("_row", F.struct(*left.columns))
    right_rows = right.withColumn("_row", F.struct(*right.columns))
    # Each row now holds its values twice.
    doubled = tuple(size and (size[0], 2 * size[1]) for size in sizes)
    joined = full_outer_on_keys(_prefixed(left_rows, lp), _prefixed(right_rows, rp), keys, prefixes, sizes=doubled)
    differing = joined.where(~F.col(lp + "_row").eqNullSafe(F.col(rp + "_row")))
    merged = [F.coalesce(F.col(lp + k), F.col(rp + k)).alias(k) for k in keys]
    rest_l = [F.col(lp + c) for c in left.columns if c not in keys]
    rest_r = [F.col(rp + c) for c in right.columns if c not in keys]
    out = differing.select(*merged, *rest_l, *rest_r)
    if order_by is not None:
        # The last key differs on every row, so that equal values (all rows
        # missing on the right, for one) spread over the sort's partitions.
        out = out.orderBy(F.col(rp + order_by).desc_nulls_last(), F.monotonically_increasing_id())
    return out


def measure_diff(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    show: Sequence[str] = ("name",),
    prefixes: tuple[str, str] = ("expected_", "actual_"),
    sizes: Sizes = (None, None),
) -> DataFrame:
    """Pairs matched on the keys whose measures differ or are missing.

    Each side is narrowed to keys, ``show`` and the measure (the shown columns
    are not compared). A pair is reported when the measures differ or either
    is null, which includes every one-sided row.
    """
    keys = _keys(keys)
    lp, rp = prefixes
    cols = keys + [c for c in show if c not in keys] + [measure]
    joined = full_join_on(left.select(*cols), right.select(*cols), keys, prefixes, sizes)
    lm, rm = F.col(lp + measure), F.col(rp + measure)
    return joined.where((lm != rm) | lm.isNull() | rm.isNull())


def repeated_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys carried by more than one row, which multiply in the key-matched diffs.

    Output: the keys, ``rows`` (repeats counted) and ``distinct_rows``
    (distinct whole rows, nulls equal). Null keys are left out, since they
    never pair. Counted by a two-level aggregate, combined map-side.
    """
    keys = _keys(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    copies = present.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*keys)
        .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def count_report(
    left: DataFrame,
    right: DataFrame,
    labels: tuple[str, str] = (ORIGIN_LABEL, RESULT_LABEL),
) -> DataFrame:
    """Two rows: ``row_count`` and ``side`` for each table; repeats count each time."""
    a = left.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn("side", F.lit(labels[0]))
    b = right.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn("side", F.lit(labels[1]))
    return a.unionAll(b)


def count_check(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``expected_count``, ``actual_count`` and whether they are ``equal``."""
    counts = left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionAll(
        right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    agg = counts.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("expected_count"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("actual_count"),
    )
    return agg.withColumn("equal", F.col("expected_count") == F.col("actual_count"))


def assert_equal_counts(left: DataFrame, right: DataFrame, strict: bool = True) -> DataFrame:
    """Compare row counts; in strict mode raise when they differ.

    The counts are computed (one job) before anything else is returned, so
    a strict failure happens before any diff runs. Returns the one-row
    result of :func:`count_check` built from the computed values.
    """
    row = count_check(left, right).first()
    if strict and not row["equal"]:
        raise ReconciliationError(COUNT_MISMATCH)
    spark = left.sparkSession
    schema = "expected_count bigint, actual_count bigint, equal boolean"
    return spark.createDataFrame([(row["expected_count"], row["actual_count"], row["equal"])], schema)


SUMMARY_SCHEMA = T.StructType([T.StructField("check", T.StringType()), T.StructField("rows", T.LongType())])

# Checks of the summary, in the order they run.
CHECKS = ("expected_count", "actual_count", "row_diff", "measure_diff", "symmetric_diff")

# Reports that a reconciliation can leave behind as views.
REPORTS = ("origin", "counts", "row_diff", "measure_diff", "symmetric_diff")


def release_reports(spark: SparkSession, view_prefix: str) -> None:
    """Drop the report views that :func:`reconcile` registered under ``view_prefix``."""
    for name in REPORTS:
        release_view(spark, view_prefix + name)


@dataclass
class Reconciliation:
    """The reports of one reconciliation; each is a DataFrame of its own."""

    expected: DataFrame
    actual: DataFrame
    expected_count: int
    actual_count: int
    row_diff: DataFrame
    measure_diff: DataFrame
    symmetric_diff: DataFrame
    stored: list[StoredRows] = field(default_factory=list)
    views: list[str] = field(default_factory=list)

    @property
    def counts(self) -> DataFrame:
        """The rows of :func:`count_report`, from the counts taken when both sides were stored."""
        rows = [(self.expected_count, ORIGIN_LABEL), (self.actual_count, RESULT_LABEL)]
        return self.expected.sparkSession.createDataFrame(rows, "row_count bigint, side string")

    def summary(self) -> DataFrame:
        """One row per check with its row count (``check``, ``rows``).

        The three diff counts are computed in one job over the materialised
        expected rows; only the five numbers reach the driver.
        """
        parts = [
            self.row_diff.agg(F.count(F.lit(1)).alias("n")).withColumn("check", F.lit("row_diff")),
            self.measure_diff.agg(F.count(F.lit(1)).alias("n")).withColumn("check", F.lit("measure_diff")),
            self.symmetric_diff.agg(F.count(F.lit(1)).alias("n")).withColumn("check", F.lit("symmetric_diff")),
        ]
        union = parts[0].unionAll(parts[1]).unionAll(parts[2])
        found = {r["check"]: r["n"] for r in union.collect()}
        found.update(expected_count=self.expected_count, actual_count=self.actual_count)
        spark: SparkSession = self.expected.sparkSession
        return spark.createDataFrame([(c, int(found[c])) for c in CHECKS], SUMMARY_SCHEMA)

    def release(self) -> None:
        """Drop the registered views and the rows stored for the checks."""
        for name in self.views:
            release_view(self.expected.sparkSession, name)
        for side in self.stored:
            side.release()


def reconcile(
    expected: DataFrame,
    actual: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    strict: bool = True,
    show: Sequence[str] = ("name",),
    view_prefix: str | None = None,
) -> Reconciliation:
    """Check ``actual`` against ``expected`` by count, whole row, measure and set.

    Both sides are computed once into the shared checkpoint folder (see
    :func:`~summit.sources.views.store`), which also counts and measures them.
    So no check reads the source tables, or stores or counts a side, again. The counts come
    first; in strict mode differing counts raise
    :class:`~summit.errors.ReconciliationError` before any diff is computed.
    With ``view_prefix`` each report is also registered as a temporary view
    (``<prefix>origin``, ``<prefix>row_diff`` and so on). Call ``release()``,
    or :func:`release_reports` with the prefix, when done.
    """
    stored = [store(expected), store(setops.align(expected, actual))]
    if strict and stored[0].rows != stored[1].rows:
        for side in stored:
            side.release()
        raise ReconciliationError(COUNT_MISMATCH)
    expected, aligned = (side.df for side in stored)
    sizes = tuple((side.rows, side.size) for side in stored)
    rec = Reconciliation(
        expected=expected,
        actual=aligned,
        expected_count=stored[0].rows,
        actual_count=stored[1].rows,
        row_diff=row_diff(expected, aligned, keys, order_by=measure, sizes=sizes),
        measure_diff=measure_diff(expected, aligned, keys, measure, show, sizes=sizes),
        symmetric_diff=setops.symmetric_diff(expected, aligned),
        stored=stored,
    )
    if view_prefix is not None:
        reports = (rec.expected, rec.counts, rec.row_diff, rec.measure_diff, rec.symmetric_diff)
        for name, df in zip(REPORTS, reports, strict=True):
            register_view(df, view_prefix + name, stored)
            rec.views.append(view_prefix + name)
    return rec
