"""Broadcasting a join side only when its size is proven small.

A static size estimate is a guess; a broadcast that turns out large takes
down the driver and every executor. Here the candidate side is materialised
once (it is needed for the join anyway), its rows are counted and the size
of the materialised data is read back, and it is broadcast only if both are
within bounds. Beyond them the side is released again and the join is left
to Spark's shuffle join, where adaptive execution can still split skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.session import cache_measured, freeze

# Rows and materialised bytes of a side that may be broadcast. A maxima
# table holds one row per group (a few key columns and a measure), far below
# both; the byte bound guards sides with wide rows.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


_cached: list[DataFrame] = []


def broadcast_rows_limit(df: DataFrame) -> int:
    """Row bound for broadcasting, from the session setting if present.

    ``summit.broadcastRows`` overrides the default; a negative value disables
    broadcasting altogether.
    """
    value = df.sparkSession.conf.get("summit.broadcastRows", None)
    return int(value) if value is not None else DEFAULT_BROADCAST_ROWS


def broadcast_bytes_limit(df: DataFrame) -> int:
    """Byte bound for broadcasting; ``summit.broadcastBytes`` overrides the default."""
    value = df.sparkSession.conf.get("summit.broadcastBytes", None)
    return int(value) if value is not None else DEFAULT_BROADCAST_BYTES


def bounded_side(
    df: DataFrame, max_rows: int | None = None, probe_first: bool = False, size: tuple[int, int] | None = None
) -> tuple[DataFrame, bool]:
    """Materialise ``df`` and tell whether it is small enough to broadcast.

    The side is persisted (memory and disk, so a lost executor only means
    recomputation) and counted once; the count and the measured size of the
    cached data are the proof of size. Returns the side, marked for
    broadcast when small, and that decision. A side too large is unpersisted
    at once rather than kept in the cache.

    With ``probe_first`` a side that may well be large (a table rather than
    an aggregate) and whose static size estimate exceeds the byte bound is
    first counted through ``limit(bound + 1)``, which reads at most that many
    rows per task, and is only materialised if it passes. A side that is
    already rows of the plan is measured exactly, without a job. So is one whose
    ``size`` is known: the rows and bytes measured when it was stored.
    """
    limit = broadcast_rows_limit(df) if max_rows is None else max_rows
    if limit < 0:
        return df, False
    # Of rows held in the plan itself, count and size are exact too.
    known = size or _local_rows(df)
    if known is not None:
        small = known[0] <= limit and known[1] <= broadcast_bytes_limit(df)
        return (F.broadcast(df) if small else df), small
    if probe_first and _estimated_bytes(df) > broadcast_bytes_limit(df) and df.limit(limit + 1).count() > limit:
        return df, False
    cached, rows, size = cache_measured(df)
    if rows > limit or size > broadcast_bytes_limit(cached):
        cached.unpersist()
        return df, False
    # Keep the proven-small rows as a checkpoint, not a cache
    # entry: a cache entry would be reused by any later plan over the same
    # path, even after the data there is rewritten, and would pile up.
    frozen = freeze(cached)
    if frozen is cached:
        _cached.append(cached)
    return F.broadcast(frozen), True


def _local_rows(df: DataFrame) -> tuple[int, int] | None:
    """(rows, bytes) when ``df`` is rows held in the plan itself, else None."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.getClass().getSimpleName() != "LocalRelation":
        return None
    return int(plan.data().size()), int(plan.stats().sizeInBytes())


def _estimated_bytes(df: DataFrame) -> int:
    """Spark's static size estimate: a hint for when to probe, never a proof."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are within the bound (see :func:`bounded_side`)."""
    return bounded_side(df, max_rows)[0]


def release_cached() -> None:
    """Unpersist the sides kept in the cache by sessions without a checkpoint folder."""
    while _cached:
        _cached.pop().unpersist()
