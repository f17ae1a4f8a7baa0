"""Per-group winners, all ties, group maxima and the any-group rule."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from summit.functions.numeric import low32_signed
from summit.operators import groups
from summit.operators.groups import (
    cross_group_max_matches,
    frequent_keys,
    group_max,
    matches_any_group_max,
    merge_rows,
    tied_groups,
    top_per_group,
)
from tests.helpers import bag, births

# Edge cases of the per-year arg-max: ties, a count equal to another year's
# maximum, nulls, a count beyond 32 bits, an all-null year and a null year.
EDGE_ROWS = [
    ("AA", "F", 1, "Ann", 5),
    ("AA", "F", 1, "Bea", 5),
    ("AA", "F", 2, "Cy", 9),
    ("AA", "F", 2, "Di", 5),
    ("AA", "F", 2, "Eve", None),
    ("AA", "F", 3, "Flo", 2147483648),
    ("AA", "F", 3, "Gus", 1),
    ("AA", "F", 4, "Hal", None),
    ("AA", "F", None, "Ida", 7),
]


def names(rows):
    return sorted(r["name"] for r in rows)


def test_three_records_of_a_year_keep_the_largest_count(spark):
    # Three records of 1960: the largest count wins, unchanged.
    df = births(
        spark,
        [("CA", "M", 1960, "David", 7922), ("NY", "M", 1960, "John", 8333), ("NY", "M", 1960, "Michael", 8938)],
    )
    rows = top_per_group(df, ["year"], "number").where(F.col("year") == 1960).collect()
    assert [tuple(r) for r in rows] == [("NY", "M", 1960, "Michael", 8938)]


def test_one_winner_per_group_with_edge_cases(spark):
    out = top_per_group(births(spark, EDGE_ROWS, 3), ["year"], "number").collect()
    assert names(out) == ["Bea", "Cy", "Flo", "Hal", "Ida"]


def test_all_ties(spark):
    out = top_per_group(births(spark, EDGE_ROWS, 3), ["year"], "number", ties="all").collect()
    assert names(out) == ["Ann", "Bea", "Cy", "Flo", "Hal", "Ida"]


def test_matches_any_group_max_keeps_cross_year_matches(spark):
    out = matches_any_group_max(births(spark, EDGE_ROWS, 3), ["year"], "number").collect()
    assert names(out) == ["Ann", "Bea", "Cy", "Di", "Flo", "Ida"]


def test_cross_group_matches_are_the_gap(spark):
    out = cross_group_max_matches(births(spark, EDGE_ROWS, 3), ["year"], "number").collect()
    assert names(out) == ["Di"]


def test_group_max_null_when_all_null(spark):
    out = {r["year"]: r["max_number"] for r in group_max(births(spark, EDGE_ROWS), ["year"], "number", "max_number").collect()}
    assert out == {1: 5, 2: 9, 3: 2147483648, 4: None, None: 7}


def test_tied_groups(spark):
    rows = EDGE_ROWS + [("AA", "F", 1, "Bea", 5)]
    out = tied_groups(births(spark, rows), ["year"], "number").collect()
    assert [tuple(r) for r in out] == [(1, 5, 3, 2)]


def test_narrowed_ordering_picks_what_a_32_bit_comparator_picks(spark):
    order = [low32_signed("number"), "number", "state", "gender", "name"]
    out = top_per_group(births(spark, EDGE_ROWS), ["year"], order).where(F.col("year") == 3).collect()
    assert names(out) == ["Gus"]


def test_low32_values(spark):
    df = spark.createDataFrame([(2147483648,), (4294967301,), (-1,), (5,), (None,), (-4294967296,)], "n bigint")
    got = [r[0] for r in df.select(low32_signed("n")).collect()]
    assert got == [-2147483648, 5, -1, 5, None, 0]


def test_multi_key_groups_and_tie_break_order(spark):
    # Within (state, year) ties go to the greatest gender, then name, nulls last.
    rows = [
        ("CA", "F", 1, "Zed", 3),
        ("CA", "M", 1, "Aaa", 3),
        ("CA", "M", 1, None, 3),
        ("CA", None, 1, "Zzz", 3),
        ("ca", "F", 1, "Bob", 3),
        ("ca", "F", 1, "Cal", 2),
    ]
    out = top_per_group(births(spark, rows), ["state", "year"], "number").collect()
    assert bag(out) == bag([("CA", "M", 1, "Aaa", 3), ("ca", "F", 1, "Bob", 3)])


def test_empty_input_keeps_schema(spark):
    df = births(spark, [])
    out = top_per_group(df, ["year"], "number")
    assert out.columns == df.columns and out.count() == 0


def test_fallback_without_broadcast_gives_same_answer(spark):
    df = births(spark, EDGE_ROWS, 4)
    a = bag(top_per_group(df, ["year"], "number").collect())
    b = bag(top_per_group(df, ["year"], "number", broadcast_rows=-1).collect())
    assert a == b


row_strategy = st.tuples(
    st.sampled_from(["CA", "NY", None, "ca"]),
    st.sampled_from(["F", "M", None]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["Ann", "Bo", "bo", None, "Ñu"]),
    st.one_of(st.none(), st.integers(-3, 3), st.just(2**33)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, max_size=25), parts=st.integers(1, 5))
def test_properties(spark, rows, parts):
    df = births(spark, rows, parts)
    one = top_per_group(df, ["year"], "number").collect()
    ties = top_per_group(df, ["year"], "number", ties="all").collect()
    anym = matches_any_group_max(df, ["year"], "number").collect()
    # One row per distinct year, each an input row.
    assert len(one) == len({r[2] for r in rows})
    assert not (bag(one) - bag(rows))
    # Winners are among the ties, and non-null ties are among the any-group matches.
    assert not (bag(one) - bag(ties))
    non_null_ties = bag(r for r in ties if r["number"] is not None)
    assert not (non_null_ties - bag(anym))
    # Partitioning never changes the winners.
    again = top_per_group(births(spark, list(reversed(rows)), 1), ["year"], "number").collect()
    assert bag(one) == bag(again)


@pytest.mark.parametrize("ties", ["one", "all"])
def test_plan_has_no_python_and_reads_two_columns_for_maxima(spark, sf0001, ties):
    from summit.plans.tables import name_counts

    plan = top_per_group(name_counts(spark, sf0001), ["year"], "number", ties=ties)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_broadcast_bounds_are_checked(spark):
    from summit.operators.broadcast import bounded_side

    small = spark.range(10)
    _, ok = bounded_side(small, 100)
    assert ok
    _, ok = bounded_side(spark.range(1000), 100)
    assert not ok
    spark.conf.set("summit.broadcastBytes", "16")
    try:
        _, ok = bounded_side(spark.range(50), 100)
        assert not ok
    finally:
        spark.conf.unset("summit.broadcastBytes")


def test_rows_with_map_columns_keep_their_maps(spark):
    rows = [(1, 5, "a", {"k": 1}), (1, 7, "b", {"k": 2}), (1, 7, "c", None), (2, None, "d", {"x": 0})]
    df = spark.createDataFrame(rows, "g int, n bigint, s string, m map<string,int>")
    out = {r["g"]: (r["n"], r["s"], r["m"]) for r in top_per_group(df, ["g"], "n").collect()}
    assert out == {1: (7, "c", None), 2: (None, "d", {"x": 0})}


def test_rewritten_input_gives_fresh_winners(spark, tmp_out):
    from summit.sources.records import read_records

    path = f"{tmp_out}/records"
    births(spark, [("CA", "F", 1, "Ann", 5)]).write.parquet(path)
    first = top_per_group(read_records(spark, path), ["year"], "number").collect()
    births(spark, [("CA", "F", 1, "Bea", 9)]).write.mode("overwrite").parquet(path)
    # A fresh read of the path must not be served maxima kept from the first run.
    second = top_per_group(read_records(spark, path), ["year"], "number").collect()
    assert [r["name"] for r in first] == ["Ann"] and [r["name"] for r in second] == ["Bea"]


@pytest.mark.parametrize("merged_rows", [8, 1 << 19])
def test_rows_merge_alike_with_and_without_frequent_keys(spark, monkeypatch, merged_rows):
    monkeypatch.setattr(groups, "MERGED_ROWS", merged_rows)
    values = [("a", 1, 5)] * 30 + [("a", 1, None), ("a", None, 2), (None, None, 3), (None, None, 4), ("b", 1, None)]
    rows = spark.createDataFrame(values, "k string, j long, number long")
    frequent = frequent_keys(rows, ["k", "j"])
    assert rows.where(frequent).count() == (31 if merged_rows == 8 else 0)
    rows = rows.withColumn("records", F.lit(1).cast("long"))
    found = merge_rows(rows.where(~frequent), rows.where(frequent), ["k", "j"], {"number": F.max, "records": F.sum}, rows.count())
    assert bag(found.collect()) == bag([("a", 1, 5, 31), ("a", None, 2, 1), (None, None, 4, 2), ("b", 1, None, 1)])
