"""Per-group maxima and whole-record winners.

Plan shape shared by the operators here:

1. ``group_max``: one hash aggregate over only the key and measure columns
   (Parquet reads just those two), combined map-side so each task ships one
   row per group whatever the skew.
2. The number of groups is estimated first, so that maxima of too many groups are not
   stored in vain. The maxima (one row per group) are counted and broadcast when small, and
   the records are semi-joined to them: only rows carrying their group's
   maximum survive, with no shuffle of the records.
3. For a single winner, ties among the survivors are broken by an aggregate
   ``max`` over a struct of the ordering values and the row. That aggregate
   is also partial-then-final, so a group with many tied rows still sends
   one row per task.

No step sorts the records. A one-pass ``max(struct)`` over all records
runs as a sort-based aggregate, and a ``row_number() = 1`` window sorts each
task's rows by group and ordering before limiting them; both shuffle as
little as this plan, but their per-task sorts make them several times
slower (measured on 20 million rows with a third in one group).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summit.operators.broadcast import bounded_side, broadcast_if_small, broadcast_rows_limit

ColumnLike = str | Column

# Rows that a task of a gathered table gets on average, if the table is large.
GATHERED_ROWS = 1 << 21

# The same for tasks that merge rows by keys that seldom repeat, and so hold nearly all of them.
MERGED_ROWS = 1 << 19

# Hash values by which rows are counted to find frequent keys.
KEY_BUCKETS = 1 << 16


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[right_prefix + k])
    return cond


def group_max(df: DataFrame, keys: str | Sequence[str], measure: ColumnLike, alias: str | None = None) -> DataFrame:
    """Largest non-null ``measure`` per group; null when a group has only nulls.

    A null key is a group of its own. The key columns come first, then the
    maximum, named ``alias`` (default ``max_<measure>``).
    """
    keys = _keys(keys)
    if alias is None:
        alias = f"max_{measure}" if isinstance(measure, str) else "max_value"
    return df.groupBy(*keys).agg(F.max(_col(measure)).alias(alias))


def _group_maxima(df: DataFrame, keys: Sequence[str], order_value: Column) -> DataFrame:
    # One plan shape for every per-group maximum, so a maximum materialised
    # by one operator is found in the cache by the next one over the same input.
    return df.groupBy(*[F.col(k).alias("_g_" + k) for k in keys]).agg(F.max(order_value).alias("_g_top"))


def _few_groups(df: DataFrame, keys: Sequence[str], broadcast_rows: int | None) -> bool:
    """Whether the groups may be few enough to broadcast, by an estimate from the key columns alone."""
    limit = broadcast_rows_limit(df) if broadcast_rows is None else broadcast_rows
    if limit < 0:
        return False
    groups = df.agg(F.approx_count_distinct(F.struct(*keys), 0.05)).first()[0]
    # Only a clear excess counts; what is close is counted exactly.
    return groups <= 1.25 * limit


def _maxima_side(df: DataFrame, keys: Sequence[str], order_value: Column, broadcast_rows: int | None) -> DataFrame:
    return broadcast_if_small(_group_maxima(df, keys, order_value), broadcast_rows)


def _rows_matching(df: DataFrame, keys: Sequence[str], value: Column, maxima: DataFrame) -> DataFrame:
    cond = _null_safe_keys(df, maxima, keys, "_g_") & value.eqNullSafe(maxima["_g_top"])
    return df.join(maxima, cond, "left_semi")


def rows_at_group_max(
    df: DataFrame,
    keys: str | Sequence[str],
    by: ColumnLike,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Every row whose ``by`` value equals the largest non-null one of its group.

    Repeated rows are kept as often as they occur. In a group where ``by`` is
    null on every row, all of that group's rows are kept (the group still has
    a top, it is just unknown). The output has the input's columns.
    """
    keys = _keys(keys)
    value = _col(by)
    return _rows_matching(df, keys, value, _maxima_side(df, keys, value, broadcast_rows))


def top_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    by: ColumnLike | Sequence[ColumnLike],
    ties: str = "one",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Keep the whole record with the largest ``by`` value in each group.

    ``by`` is a column, an expression (a custom ordering) or a sequence of
    them compared left to right. Nulls rank below every value. With
    ``ties="one"`` (the default) exactly one input row per group is returned:
    remaining ties go to the row greatest by the ordering values, then by the
    other columns in schema order, each descending with nulls last, so the
    answer never depends on partitioning. ``ties="all"`` keeps every row that
    ties on the first ordering value. Columns that cannot be compared (maps)
    are carried along but not used to break ties. Counts are never added up:
    the winner is an input row, unchanged, with the input's columns.
    """
    keys = _keys(keys)
    if ties not in ("one", "all"):
        raise ValueError("ties must be 'one' or 'all'")
    order = [by] if isinstance(by, (str, Column)) else list(by)
    if not order:
        raise ValueError("at least one ordering column is needed")
    first = _col(order[0])
    if ties == "all":
        return _rows_matching(df, keys, first, _maxima_side(df, keys, first, broadcast_rows))
    small = _few_groups(df, keys, broadcast_rows)
    if small:
        maxima, small = bounded_side(_group_maxima(df, keys, first), broadcast_rows)
    # With few groups only the rows at their group's maximum go on to the
    # tie-break. With too many groups to broadcast, filtering would shuffle
    # every record, so the struct maximum runs over all rows instead: its
    # partial aggregate still ships at most one row per group per task.
    candidates = _rows_matching(df, keys, first, maxima) if small else df

    # Ordering values first, then the row itself in schema order; struct
    # comparison is field by field, nulls lowest, strings by code point.
    named_order = {o: i for i, o in enumerate(order) if isinstance(o, str)}
    payload = [c for c in df.columns if c not in keys and c not in named_order]
    fields = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    types = {f.name: f.dataType for f in df.schema.fields}
    orderable = [c for c in payload if _orderable(types[c])]
    if len(orderable) == len(payload):
        fields += [F.col(c).alias(f"_p_{c}") for c in payload]
        best = candidates.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    else:
        # Maps cannot be compared: the row rides along as the value of
        # max_by, ranked by the ordering values and the comparable columns.
        fields += [F.col(c).alias(f"_p_{c}") for c in orderable]
        row = F.struct(*[_col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_p_{c}") for c in payload])
        best = candidates.groupBy(*keys).agg(F.max_by(row, F.struct(*fields)).alias("_best"))

    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in named_order:
            out.append(F.col(f"_best._o{named_order[c]}").alias(c))
        else:
            out.append(F.col(f"_best._p_{c}").alias(c))
    return best.select(*out)


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def distinct_group_maxima(df: DataFrame, keys: str | Sequence[str], measure: ColumnLike) -> DataFrame:
    """The distinct non-null group maxima, as one column ``_max``."""
    maxima = _group_maxima(df, _keys(keys), _col(measure))
    return maxima.where(F.col("_g_top").isNotNull()).select(F.col("_g_top").alias("_max")).distinct()


def matches_any_group_max(
    df: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    broadcast_rows: int | None = None,
    tops: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of any group, not only their own.

    This is how a reconciliation derives its expected rows when the maximum
    is looked up without correlating on the group: a losing row whose count
    happens to equal another group's maximum is kept too, as are all tied
    winners. Null measures never match; repeated rows are kept. Where the top
    record of each group is known already, ``tops`` saves a scan for the maxima.
    """
    maxima = broadcast_if_small(distinct_group_maxima(df if tops is None else tops, keys, measure), broadcast_rows)
    return df.join(maxima, F.col(measure) == maxima["_max"], "left_semi")


def cross_group_max_matches(
    df: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Rows kept by :func:`matches_any_group_max` that do not top their own group.

    A row qualifies when its measure is not null, is below its own group's
    maximum and equals the maximum of some other group. These are exactly the
    extra rows the any-group rule adds on top of the per-group tied winners.
    """
    keys = _keys(keys)
    own = _maxima_side(df, keys, F.col(measure), broadcast_rows)
    below = df.join(own, _null_safe_keys(df, own, keys, "_g_"), "inner").where(F.col(measure) < F.col("_g_top"))
    below = below.select(*df.columns)
    # The distinct maxima come from the materialised per-group maxima, so the
    # records are not scanned again for them.
    values = own.select(F.col("_g_top").alias("_max")).where(F.col("_max").isNotNull()).distinct()
    maxima = broadcast_if_small(values, broadcast_rows)
    return below.join(maxima, F.col(measure) == maxima["_max"], "left_semi")


def tied_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Groups whose largest non-null measure is carried by two or more rows.

    Output: the keys, ``max_<measure>``, ``tied_rows`` (rows carrying the
    maximum, repeats counted) and ``distinct_rows`` (distinct whole rows among
    them, nulls equal). Groups with a single top row or only null measures
    are absent. Distinct rows are counted by a two-level aggregate rather
    than a distinct count, so a hot group is combined map-side.
    """
    keys = _keys(keys)
    tops = rows_at_group_max(df, keys, F.col(measure), broadcast_rows).where(F.col(measure).isNotNull())
    copies = tops.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*keys)
        .agg(
            F.max(measure).alias(f"max_{measure}"),
            F.sum("_copies").cast("bigint").alias("tied_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        .where(F.col("tied_rows") >= 2)
    )


def gather(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``records`` with equal values of ``columns`` in one task, so that grouping by these and more columns needs no shuffle.

    For keys that seldom repeat. There Spark's own first aggregate, before the shuffle,
    combines next to nothing, but holds the keys of a whole scan task and spills them.
    Large inputs are dealt over more tasks, ``GATHERED_ROWS`` rows for each on average.
    Call it on a table as it is read: its rows are counted, and later filters run before the shuffle.
    """
    tasks = records.count() // GATHERED_ROWS
    usual = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(*([tasks] if tasks > usual else []), *columns)


def frequent_keys(records: DataFrame, columns: Sequence[str]) -> Column:
    """Condition for rows of ``records`` whose values of ``columns`` would take up much of a merging task.

    Rows are counted by a hash of these values, which needs little memory however many
    there are. Some rare values share a hash with a frequent one, so use it for plans only.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(KEY_BUCKETS))
    found = records.groupBy(bucket.alias("bucket")).count().where(F.col("count") > MERGED_ROWS // 2).collect()
    return bucket.isin([r.bucket for r in found]) if found else F.lit(False)


def merge_rows(rare: DataFrame, frequent: DataFrame, keys: Sequence[str], merges: dict[str, Callable[[str], Column]], count: int) -> DataFrame:
    """One row per key of both inputs, with each column of ``merges`` merged by its function, in any order and grouping.

    For about ``count`` rows whose keys seldom repeat. Spark's own first aggregate would hold all
    keys of a scan task and spill them, so the rows of ``rare`` are shuffled as they are, into
    tasks of ``MERGED_ROWS`` rows on average. Only those of ``frequent`` are merged before
    that, so that a key with many rows does not fill a task.
    """
    merged = [merge(column).alias(column) for column, merge in merges.items()]
    rows = rare.select(*keys, *merges).unionAll(frequent.groupBy(*keys).agg(*merged))
    tasks = count // MERGED_ROWS
    usual = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*([tasks] if tasks > usual else []), *keys).groupBy(*keys).agg(*merged)
