"""Physical plan shape: pushdown, pruning, broadcast semi joins, no Python on the hot path."""

from __future__ import annotations

import re

from summit.operators import load_check, setops
from summit.plans import cleaning, lookups, relational, tables, winners


def physical(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = physical(winners.top_name_of_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,1960)]" in plan
    # The maxima are computed from the two columns they need.
    maxima = physical(winners.max_count_per_year(spark, sf001))
    assert "ReadSchema: struct<year:bigint,number:bigint>" in maxima


def test_top_per_group_streams_records_past_broadcast_maxima(spark, sf001):
    plan = physical(winners.top_name_per_year(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The records feed the join directly from the scan, never through an exchange.
    semi_join = plan[plan.index("BroadcastHashJoin"):]
    records_side = semi_join.split("BroadcastQueryStage")[0]
    assert "Exchange" not in records_side and "FileScan parquet" in records_side
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_symmetric_difference_is_one_aggregate_without_joins(spark, sf001):
    plan = physical(setops.symmetric_diff(tables.name_counts_extract(spark, sf001), tables.reported_top_names(spark, sf001)))
    assert "Join" not in plan and "HashAggregate" in plan


def test_intersection_broadcasts_the_small_side(spark, sf001):
    plan = physical(relational.extract_rows_in_records(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_rendering_stays_in_generated_code(spark, sf001):
    from summit.plans import exports

    for query in (exports.extract_as_lines, exports.extract_as_labelled_text, exports.extract_as_json):
        plan = physical(query(spark, sf001))
        assert "Python" not in plan and "*(" in plan


def shuffle_keys(df) -> list[str]:
    """The columns that each shuffle in the plan of ``df`` deals rows by."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"hashpartitioning\((.*), \d+\)", plan)


def test_birth_years_need_one_shuffle(spark, sf001):
    assert shuffle_keys(lookups.name_birth_years(spark, sf001)) == ["gender, name"]


def test_national_ranks_shuffle_no_records_by_state(spark, sf001):
    keys = shuffle_keys(winners.national_top_names(spark, sf001))
    assert keys and not [k for k in keys if "state" in k]


def test_states_are_compared_without_a_shuffle_of_names(spark, sf001):
    keys = shuffle_keys(lookups.state_likeness(spark, sf001))
    assert keys and not [k for k in keys if "name" in k]


def test_shares_are_looked_up_before_states_are_paired(spark, sf001):
    plan = lookups.state_likeness(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    second, first = plan.split("Generate inline")[1:]
    assert "Join" in second and "Join" not in first


def test_usable_records_are_shuffled_before_they_are_merged(spark, sf001):
    plan = cleaning.merge_usable(tables.name_counts(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # A merge before the shuffle would hold nearly all records of a scan task.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_loaded_records_are_shuffled_before_they_are_compared(spark, sf001):
    loaded, delivered = tables.name_counts(spark, sf001), tables.name_counts_extract(spark, sf001)
    compared = load_check.compare_keys(delivered, loaded, ["state", "gender", "year", "name"], "number")
    plan = compared._jdf.queryExecution().executedPlan().toString()
    # A merge before the shuffle would hold nearly all loaded keys of a scan task.
    assert "Aggregate" not in plan.split("Union")[1].split("FileScan")[0]
