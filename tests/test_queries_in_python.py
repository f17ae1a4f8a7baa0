"""Named queries against plain Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from summit.plans import cleaning, lookups, reconciliation, tables
from tests.helpers import bag


def lowest_null(values) -> tuple:
    """Sort key that ranks null below every value."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_winners_whose_count_differs_from_the_reported_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    best = {}
    for r in tables.name_counts(spark, data_dir).collect():
        rank = lowest_null((r.number, r.state, r.gender, r.name))
        if r.year not in best or rank > best[r.year][0]:
            best[r.year] = rank, r
    reported = defaultdict(list)
    for r in tables.reported_top_names(spark, data_dir).collect():
        reported[r.year].append(r)
    want = []
    for year, (_, mine) in best.items():
        theirs = reported.pop(year, []) if year is not None else []
        want += [(year, year, mine.name, r.name, mine.number, r.number) for r in theirs if None in (mine.number, r.number) or mine.number != r.number]
        want += [] if theirs else [(year, None, mine.name, None, mine.number, None)]
    want += [(None, year, None, r.name, None, r.number) for year, rows in reported.items() for r in rows]
    found = reconciliation.winners_vs_reported_measure_diff(spark, data_dir)
    columns = ["computed_year", "reported_year", "computed_name", "reported_name", "computed_number", "reported_number"]
    assert bag(found.select(*columns).collect()) == bag(want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_clean_counts_and_what_was_set_aside(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean = lambda text: text and unicodedata.normalize("NFC", text.strip(cleaning.WHITE_SPACE).upper())
    best, records, unusable = {}, Counter(), Counter()
    for r in tables.name_counts(spark, data_dir).collect():
        state, gender, name = clean(r.state), clean(r.gender), clean(r.name)
        kept = {
            "state": re.fullmatch("[A-Z]{2}", state or ""),
            "gender": gender in ("F", "M"),
            "year": r.year is not None and 1910 <= r.year <= 2020,
            "name": name,
            "number": r.number is not None and r.number >= 1,
        }
        if broken := tuple(rule for rule, ok in kept.items() if not ok):
            unusable[(*r, broken)] += 1
            continue
        key = (state, gender, r.year, name)
        best[key] = max(best.get(key, 0), r.number)
        records[key] += 1
    found = cleaning.cleaned_name_counts(spark, data_dir)
    assert bag(found.collect()) == bag((*key, number, records[key]) for key, number in best.items())
    assert Counter((*r[:-1], tuple(r.broken)) for r in spark.table("unusable_counts").collect()) == unusable


def test_spellings_of_one_name_are_cleaned_alike(spark, tmp_out):
    # Made up: one name with odd white space, decomposed letters and a sharp s.
    rows = [("ca", "f ", 2000, "\u2003Zo\u00eb Wei\u00df\t", 5), ("CA", "F", 2000, "ZOE\u0308 WEISS", 7), ("CA", "F", 2000, " \u3000", 7)]
    records = spark.createDataFrame(rows, "state string, gender string, year long, name string, number long")
    found = cleaning.clean_counts(records, f"{tmp_out}/clean", f"{tmp_out}/unusable").collect()
    assert [tuple(r) for r in found] == [("CA", "F", 2000, "ZO\u00cb WEISS", 7, 2)]
    assert [r.broken for r in spark.read.parquet(f"{tmp_out}/unusable").collect()] == [["name"]]


def test_records_are_judged_without_python(spark):
    # Made up: a state spelt with the Kelvin sign, whose normal form is the letter K, and a record that breaks all rules.
    rows = [("\u212ay", "m", 2000, "Ann", 5), (None, "x", 1900, "\t", 0)]
    judged = cleaning.judge_records(spark.createDataFrame(rows, "state string, gender string, year long, name string, number long"))
    assert [(r.clean_state, r.usable, r.broken) for r in judged.collect()] == [("KY", True, []), (None, False, ["state", "gender", "year", "name", "number"])]
    assert "EvalPython" not in judged._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_likeness_of_every_two_states(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    best = {}
    for *key, number in tables.name_counts(spark, data_dir).collect():
        if None not in key and number is not None and number >= 1:
            best[tuple(key)] = max(best.get(tuple(key), 0), number)
    born = defaultdict(Counter)
    for (state, gender, year, name), number in best.items():
        born[year // 10 * 10, state][gender, name] += number
    want = {}
    for (decade, a), (other, b) in combinations(sorted(born), 2):
        if decade == other:
            one, two = born[decade, a], born[decade, b]
            both = one.keys() & two.keys()
            want[decade, a, b] = len(both), sum(min(one[n] / one.total(), two[n] / two.total()) for n in both)
    found = lookups.state_likeness(spark, data_dir).collect()
    assert len(found) == len(want)
    for r in found:
        shared, overlap = want[r.decade, r.state_a, r.state_b]
        assert r.shared_names == shared and r.overlap == pytest.approx(overlap)


def _exported_row(line: str) -> tuple | None:
    """The values of a readable line."""
    values = [None if v == "null" else v for v in line.split(",")]
    if len(values) != 5:
        return None
    for k in (2, 4):
        if values[k] is not None:
            if not re.fullmatch("-?[0-9]+", values[k]) or not -(2**63) <= int(values[k]) < 2**63:
                return None
            values[k] = int(values[k])
    return tuple(values)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_checks_of_each_exported_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = [tuple(r) for r in tables.name_counts(spark, data_dir).collect()]
    tops = {}
    for r in records:
        if r[4] is not None:
            tops[r[2]] = max(tops.get(r[2], r[4]), r[4])
    expected = [r for r in records if r[4] in set(tops.values())]
    files, bad = defaultdict(list), []
    for r in tables.export_lines(spark, data_dir).collect():
        line = (r.line or "").removesuffix("\r")
        rows = files[r.file_name]
        if line and line != "state,gender,year,name,number":
            row = _exported_row(line)
            rows.append(row) if row else bad.append((r.file_name, r.line_no, r.line))
    want = set()
    for name, actual in files.items():
        pairs = [(e, a) for e in expected for a in actual if e[2] is not None and e[2] == a[2]]
        years = {e[2] for e, _ in pairs}
        alone = sum(r[2] not in years for r in [*expected, *actual])
        want |= {
            (name, "expected_count", len(expected)),
            (name, "actual_count", len(actual)),
            (name, "bad_lines", sum(b[0] == name for b in bad)),
            (name, "row_diff", alone + sum(e != a for e, a in pairs)),
            (name, "measure_diff", alone + sum(None in (e[4], a[4]) or e[4] != a[4] for e, a in pairs)),
            (name, "symmetric_diff", len(set(expected) ^ set(actual))),
        }
    found = reconciliation.reconcile_exported_files(spark, data_dir).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert bag(spark.table("exported_bad_lines").collect()) == bag(bad)
    assert spark.table("exported_check_symmetric_diff").count() == sum(n for _, check, n in want if check == "symmetric_diff")
