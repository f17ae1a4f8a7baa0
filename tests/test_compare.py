"""Reconciliation checks: counts, row, measure, symmetric and bag differences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from summit.errors import ReconciliationError
from summit.operators import compare, setops
from tests.helpers import bag, births

# Expected and actual sides covering each case of the reconciliation table:
# identical rows, a changed count, a changed name, one-sided keys, a null
# count, a row repeated on one side and a null year.
EXPECTED = [
    ("AA", "F", 1, "Ann", 10),
    ("AA", "F", 2, "Bea", 20),
    ("AA", "F", 3, "Cy", 30),
    ("AA", "F", 4, "Di", 40),
    ("AA", "F", 6, "Flo", None),
    ("AA", "F", 7, "Gus", 70),
    ("AA", "F", 7, "Gus", 70),
    ("AA", "F", None, "Hal", 80),
]
ACTUAL = [
    ("AA", "F", 1, "Ann", 10),
    ("AA", "F", 2, "Bea", 21),
    ("AA", "F", 3, "Cyd", 30),
    ("AA", "F", 5, "Eve", 50),
    ("AA", "F", 6, "Flo", None),
    ("AA", "F", 7, "Gus", 70),
    ("AA", "F", None, "Hal", 80),
]


@pytest.fixture
def sides(spark):
    return births(spark, EXPECTED, 2), births(spark, ACTUAL, 3)


def years(rows, col="year"):
    return sorted((r[col] for r in rows), key=lambda y: (y is None, y))


def test_row_diff(sides):
    e, a = sides
    out = compare.row_diff(e, a, ["year"], order_by="number").collect()
    assert years(out) == [2, 3, 4, 5, None, None]
    assert out[0]["actual_number"] == 80 or out[0]["actual_number"] == 50


def test_row_diff_is_ordered_by_actual_count(sides):
    e, a = sides
    got = [r["actual_number"] for r in compare.row_diff(e, a, ["year"], order_by="number").collect()]
    present = [g for g in got if g is not None]
    assert present == sorted(present, reverse=True)
    assert got[len(present):] == [None] * (len(got) - len(present))


def test_measure_diff(sides):
    e, a = sides
    out = compare.measure_diff(e, a, ["year"], "number").collect()
    assert sorted(r["expected_year"] or r["actual_year"] or 0 for r in out) == [0, 0, 2, 4, 5, 6]
    assert out[0].__fields__ == [
        "expected_year", "expected_name", "expected_number", "actual_year", "actual_name", "actual_number"
    ]


def test_symmetric_diff_is_symmetric(sides):
    e, a = sides
    one = bag(setops.symmetric_diff(e, a).collect())
    other = bag(setops.symmetric_diff(a, e).collect())
    assert one == other
    assert sorted(r[3] for r in one) == ["Bea", "Bea", "Cy", "Cyd", "Di", "Eve"]
    assert setops.symmetric_diff(e, e).count() == 0


def test_bag_diff_and_equal(sides):
    e, a = sides
    out = setops.bag_diff(e, a).collect()
    assert sorted((r["name"], r["side"]) for r in out) == [
        ("Bea", "actual"), ("Bea", "expected"), ("Cy", "expected"), ("Cyd", "actual"),
        ("Di", "expected"), ("Eve", "actual"), ("Gus", "expected"),
    ]
    eq = setops.bag_equal(e, a).first()
    assert (eq["equal"], eq["surplus_rows"]) == (False, 7)
    same = setops.bag_equal(e, e.orderBy("name")).first()
    assert (same["equal"], same["surplus_rows"]) == (True, 0)


def test_bag_diff_many_copies(spark):
    # More copies than one block, to exercise the two-step replication.
    rows = [("AA", "F", 1, "Ann", 1)] * 9000 + [("AA", "F", 2, "Bo", 2)]
    right = births(spark, [("AA", "F", 2, "Bo", 2)] * 3)
    out = setops.bag_diff(births(spark, rows, 4), right, block=4096).collect()
    counted = bag((r["name"], r["side"]) for r in out)
    assert counted == {("Ann", "expected"): 9000, ("Bo", "actual"): 2}


def test_counts_and_strict_assertion(sides):
    e, a = sides
    report = {r["side"]: r["row_count"] for r in compare.count_report(e, a).collect()}
    assert report == {"Origin Data": 8, "Result Data": 7}
    with pytest.raises(ReconciliationError, match="Tables must contain equal number of rows."):
        compare.assert_equal_counts(e, a, strict=True)
    row = compare.assert_equal_counts(e, a, strict=False).first()
    assert tuple(row) == (8, 7, False)


def test_reconcile_summary_and_views(spark, sides):
    e, a = sides
    with pytest.raises(ReconciliationError):
        compare.reconcile(e, a, ["year"], "number", strict=True)
    rec = compare.reconcile(e, a, ["year"], "number", strict=False, view_prefix="t_")
    summary = {r["check"]: r["rows"] for r in rec.summary().collect()}
    assert summary == {"expected_count": 8, "actual_count": 7, "row_diff": 6, "measure_diff": 6, "symmetric_diff": 6}
    assert spark.table("t_row_diff").count() == 6
    rec.release()
    assert not spark.catalog.tableExists("t_row_diff")


def test_empty_sides(spark):
    empty = births(spark, [])
    assert {r["side"]: r["row_count"] for r in compare.count_report(empty, empty).collect()} == {
        "Origin Data": 0, "Result Data": 0
    }
    assert tuple(setops.bag_equal(empty, empty).first()) == (True, 0)


def test_full_joins(sides):
    e, a = sides
    using = compare.full_join_using(e, a, ["year"])
    on = compare.full_join_on(e, a, ["year"])
    assert using.columns[0] == "year" and on.columns[0] == "expected_year" and on.columns[5] == "actual_year"
    assert using.count() == on.count() == 10


def test_full_outer_strategies_agree(spark):
    # Large-left / small-right, the mirror, and the plain full outer join.
    big = EXPECTED * 3 + [("ZZ", "M", 9, "Solo", 1), ("ZZ", "M", None, "Nil", None)]
    small = ACTUAL
    results = {}
    for label, bound, left, right in (
        ("right small", "1000", big, small),
        ("left small", "10", small, big),
        ("neither", "-1", big, small),
    ):
        spark.conf.set("summit.broadcastRows", bound)
        try:
            e, a = births(spark, left, 3), births(spark, right, 2)
            results[label] = (
                bag(compare.full_join_on(e, a, ["year"]).collect()),
                bag(compare.row_diff(e, a, ["year"]).collect()),
                bag(compare.measure_diff(e, a, ["year"], "number").collect()),
            )
        finally:
            spark.conf.unset("summit.broadcastRows")
    assert results["right small"] == results["neither"]
    swapped = bag(r[5:] + r[:5] for r in results["right small"][0].elements())
    assert results["left small"][0] == swapped


def test_two_key_reconciliation(spark):
    # Keys (state, year): a null in either key never pairs.
    left = [("CA", "F", 1, "Ann", 1), ("CA", "F", 2, "Bo", 2), (None, "F", 1, "Cy", 3), ("NY", "M", 1, "Di", 4)]
    right = [("CA", "M", 1, "Ann", 1), ("CA", "F", 2, "Bo", 5), (None, "F", 1, "Cy", 3), ("TX", "M", 1, "Ed", 6)]
    e, a = births(spark, left), births(spark, right)
    pairs = compare.full_join_using(e, a, ["state", "year"]).collect()
    assert len(pairs) == 6 and pairs[0].__fields__[:2] == ["state", "year"]
    rows = compare.row_diff(e, a, ["state", "year"]).collect()
    assert sorted((r["state"] or "-", r["year"]) for r in rows) == [("-", 1), ("-", 1), ("CA", 1), ("CA", 2), ("NY", 1), ("TX", 1)]
    measures = compare.measure_diff(e, a, ["state", "year"], "number").collect()
    assert len(measures) == 5


def test_sorted_row_diff_spreads_one_sided_rows(spark):
    expected = spark.range(200_000).selectExpr("'CA' state", "'F' gender", "id year", "'Ada' name", "5L number")
    diff = compare.row_diff(expected, births(spark, []), "year", order_by="number")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with_sizes = diff.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in with_sizes) == 200_000
    assert max(r["count"] for r in with_sizes) < 100_000


def test_keys_that_are_hot_on_both_sides_are_joined_in_blocks(spark):
    # A third of both sides is in 1990; 1991 is frequent on one side only, and 1992 unmatched.
    def side(seed, years):
        return [("AA", "F", year, f"{seed}{k % 40}", k % 7) for k, year in enumerate(years)]

    left = side("l", [1990] * 300 + [1992] * 90 + [None] * 80 + [y for y in range(2000, 2100) for _ in range(3)])
    right = side("r", [1990] * 260 + [1991] * 90 + [None] * 70 + [y for y in range(2050, 2150) for _ in range(3)])
    e, a = births(spark, left, 4), births(spark, right, 4)
    whole = compare.full_join_on(e, a, ["year"])
    settings = {"summit.broadcastRows": "-1", "summit.blockRows": "50", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        blocks = compare.full_join_on(e, a, ["year"])
        sizes = blocks.where("expected_year = 1990").groupBy(F.spark_partition_id()).count().collect()
        found = bag(blocks.collect())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert blocks.columns == whole.columns and found == bag(whole.collect())
    assert max(r["count"] for r in sizes) < 300 * 260 / 2
