"""Positional set operations and ordered numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from summit.operators import setops
from summit.operators.ordering import number_rows
from tests.helpers import bag, births

LEFT = [("A", "F", 1, "x", 1), ("A", "F", 1, "x", 1), (None, "F", None, "y", None), ("B", "M", 2, "z", 3)]
RIGHT = [("A", "F", 1, "x", 1), (None, "F", None, "y", None), ("C", "M", 2, "z", 3)]


def test_intersect_and_except_match_spark_with_and_without_broadcast(spark):
    left, right = births(spark, LEFT, 2), births(spark, RIGHT, 2)
    for limit in (None, -1):
        assert bag(setops.intersect_distinct(left, right, limit).collect()) == bag(left.intersect(right).collect())
        assert bag(setops.except_distinct(left, right, limit).collect()) == bag(left.subtract(right).collect())


def test_only_rows_like_the_left_ones_are_shuffled(spark):
    left, right = births(spark, LEFT), births(spark, RIGHT + [("A", "F", 1, f"other{k}", k) for k in range(500)])
    kept = setops._rows_like(left, right)
    assert kept.columns == right.columns and kept.count() < 10
    assert bag(kept.intersect(left).collect()) == bag(left.intersect(right).collect())
    mixed = right.withColumn("number", F.col("number").cast("int"))
    assert bag(setops.intersect_distinct(left, mixed, -1).collect()) == bag(left.intersect(right).collect())


def test_large_sides_are_filtered_before_their_shuffle(spark):
    for operation in (setops.intersect_distinct, setops.except_distinct):
        found = operation(births(spark, LEFT), births(spark, RIGHT), -1)
        assert "_marks" in found._jdf.queryExecution().toString()


def test_union_keeps_left_names_and_repeats(spark):
    right = births(spark, RIGHT).toDF("a", "b", "c", "d", "e")
    out = setops.union_all(births(spark, LEFT), right)
    assert out.columns == ["state", "gender", "year", "name", "number"] and out.count() == 7


def test_symmetric_diff_with_side_labels(spark):
    out = setops.symmetric_diff(births(spark, LEFT), births(spark, RIGHT), side=("l", "r")).collect()
    assert sorted((r["state"], r["side"]) for r in out) == [("B", "l"), ("C", "r")]


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id")).repartition(7)
    out = number_rows(df, [F.col("k").desc(), F.col("id").asc()], "position").collect()
    assert [r["position"] for r in out] == list(range(1, 1001))
    expected = sorted(((r["k"], r["id"]) for r in out), key=lambda t: (-t[0], t[1]))
    assert [(r["k"], r["id"]) for r in out] == expected
