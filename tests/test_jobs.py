"""The export job and the reconciliation job end to end, through real files."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from summit.errors import ReconciliationError
from summit.operators.groups import top_per_group
from summit.plans import reconciliation, tables
from summit.plans.jobs import expected_top_rows, reconcile_job, top_record_job
from summit.schema import BIRTH_SCHEMA
from summit.sources.csv import read_csv
from tests.conftest import data_folder
from tests.helpers import bag, births


def read_text(path: str) -> str:
    with open(path.replace("file:", ""), encoding="utf-8") as f:
        return f.read()


def test_job_writes_header_then_every_winner_line(spark, odd, tmp_out):
    records = tables.name_counts(spark, odd)
    result = top_record_job(records, f"{tmp_out}/top_names")
    assert os.listdir(tmp_out) == ["top_names.csv"]
    lines = read_text(result.csv_path).split("\n")
    assert lines[0] == "state,gender,year,name,number" and lines[-1] == ""
    winners = result.winners.collect()
    assert sorted(lines[1:-1]) == sorted(r["line"] for r in winners)
    assert len(result.preview) == 10 and set(result.preview) <= {r["line"] for r in winners}
    assert bag(r[:5] for r in winners) == bag(top_per_group(records, ["year"], "number").collect())
    result.release()


def test_job_on_empty_input_writes_the_header_alone(spark, tmp_out):
    result = top_record_job(births(spark, []), f"{tmp_out}/empty")
    assert read_text(result.csv_path) == "state,gender,year,name,number\n"
    assert result.winners.count() == 0 and result.preview == []


def test_quoted_job_output_reads_back_exactly(spark, odd, tmp_out):
    records = tables.name_counts(spark, odd)
    result = top_record_job(records, f"{tmp_out}/quoted", quoted=True)
    back = read_csv(spark, result.csv_path, BIRTH_SCHEMA).collect()
    assert bag(back) == bag(r[:5] for r in result.winners.collect())


def test_reconcile_job_rules_and_strict_mode(spark, sf0001):
    extract = tables.name_counts_extract(spark, sf0001)
    reported = tables.reported_top_names(spark, sf0001)
    any_rule = bag(expected_top_rows(extract, rule="any").collect())
    own_rule = bag(expected_top_rows(extract, rule="own").collect())
    # Every non-null tied winner of its own year also equals some year's maximum.
    assert not (bag(r for r in own_rule.elements() if r[4] is not None) - any_rule)
    with pytest.raises(ReconciliationError):
        reconcile_job(extract, reported.limit(1), strict=True)
    # A result equal to the expected rows passes every check.
    expected = expected_top_rows(extract).cache()
    rec = reconcile_job(extract, expected, strict=True)
    summary = {r["check"]: r["rows"] for r in rec.summary().collect()}
    rec.release()
    assert summary["symmetric_diff"] == 0 and summary["expected_count"] == summary["actual_count"]


def test_strict_reconciliation_of_an_export_that_matches(spark, data_root):
    data_dir = data_folder(data_root, "odd")
    got = dict(reconciliation.reconcile_extract_with_its_export(spark, data_dir).collect())
    rows = [tuple(r) for r in reconciliation.expected_from_extract(spark, data_dir).collect()]
    years = Counter(r[2] for r in rows if r[2] is not None)
    pairs = [(a, b) for a in rows for b in rows if a[2] is not None and a[2] == b[2]]
    single = 2 * (len(rows) - sum(years.values()))
    assert got == {
        "expected_count": len(rows),
        "actual_count": len(rows),
        "row_diff": single + sum(a != b for a, b in pairs),
        "measure_diff": single + sum(a[4] is None or a[4] != b[4] for a, b in pairs),
        "symmetric_diff": 0,
    }


def test_reports_stay_readable_until_released(spark, sf0001):
    from summit.operators.compare import REPORTS, release_reports
    from summit.plans.reconciliation import reconcile_extract_with_reported

    summary = {r["check"]: r["rows"] for r in reconcile_extract_with_reported(spark, sf0001).collect()}
    for report in ("row_diff", "measure_diff", "symmetric_diff"):
        assert spark.table(f"extract_check_{report}").count() == summary[report]
    release_reports(spark, "extract_check_")
    assert not any(spark.catalog.tableExists(f"extract_check_{report}") for report in REPORTS)


def test_known_winners_give_the_same_expected_rows(spark):
    from summit.operators.groups import top_per_group
    from summit.plans.jobs import expected_top_rows
    from tests.helpers import bag

    rows = [("CA", "F", 1, "Ann", 5), ("CA", "M", 1, "Bob", 3), ("NY", "F", 2, "Cleo", 3), ("NY", "F", None, "Di", None), ("NY", "M", 2, None, 1)]
    records = spark.createDataFrame(rows * 2, "state string, gender string, year long, name string, number long")
    known = expected_top_rows(records, tops=top_per_group(records, "year", "number"))
    assert bag(known.collect()) == bag(expected_top_rows(records).collect()) == bag([*rows[:3], *rows[:3]])
