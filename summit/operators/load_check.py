"""Checking key by key whether delivered records reached a loaded table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summit.operators.groups import frequent_keys, merge_rows


def compare_keys(delivered: DataFrame, loaded: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """One row per key of either side: the key, ``delivered``, ``loaded`` and ``kind``.

    Each side's value is its largest non-null ``measure`` for the key. ``kind`` is
    ``missing`` (delivered only), ``surplus`` (loaded only), ``same`` or ``changed``.
    Null is a key value of its own. Both sides are merged in one shuffle, no join. Keys that are
    delivered are usually loaded too, so the loaded rows tell how many tasks it takes.
    """
    value, none = F.col(measure).cast("long"), F.lit(None).cast("long")

    def side(rows: DataFrame, delivered: Column, loaded: Column, is_delivered: bool) -> DataFrame:
        found = [F.lit(is_delivered).alias(c) for c in ("found_delivered", "only_delivered")]
        return rows.select(*keys, delivered.alias("delivered"), loaded.alias("loaded"), *found)

    left, right = side(delivered, value, none, True), side(loaded, none, value, False)
    frequent = frequent_keys(loaded, keys)
    merges = {"delivered": F.max, "loaded": F.max, "found_delivered": F.bool_or, "only_delivered": F.bool_and}
    # Deliveries may repeat their keys, and counting them first would read them twice.
    sides = merge_rows(right.where(~frequent), left.unionAll(right.where(frequent)), keys, merges, loaded.count())
    kind = (
        F.when(F.col("only_delivered"), "missing")
        .when(~F.col("found_delivered"), "surplus")
        .when(F.col("delivered").eqNullSafe(F.col("loaded")), "same")
        .otherwise("changed")
    )
    return sides.select(*keys, "delivered", "loaded", kind.alias("kind"))


def count_kinds(compared: DataFrame, by: str, keys: str) -> DataFrame:
    """Keys of each kind per value of ``by``, and by how much changed values grew in sum.

    Column ``keys`` tells how many keys a row stands for; a changed key has a row of its own.
    """
    kinds = [F.sum(F.when(F.col("kind") == k, F.col(keys)).otherwise(0)).alias(f"{k}_keys") for k in ("missing", "surplus", "same", "changed")]
    change = F.sum(F.when(F.col("kind") == "changed", F.col("loaded") - F.col("delivered")))
    return compared.groupBy(by).agg(*kinds, F.coalesce(change, F.lit(0)).cast("long").alias("net_change"))
