"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

from collections import Counter

from summit.schema import BIRTH_SCHEMA


def births(spark, rows, partitions: int | None = None):
    """A DataFrame of birth records from tuples (state, gender, year, name, number)."""
    df = spark.createDataFrame(rows, BIRTH_SCHEMA)
    return df.repartition(partitions) if partitions else df


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
