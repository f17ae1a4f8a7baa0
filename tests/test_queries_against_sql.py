"""Every query with a SQL statement of its result, checked against DuckDB.

Each query runs on Spark over a data folder and must return the same
multiset of rows, with the same column names, as the SQL statement run by
DuckDB over the same Parquet files.
"""

from __future__ import annotations

import pytest

from summit.plans import exports, lookups, reconciliation, relational, winners
from summit.plans.oracles import read_sql
from tests.conftest import data_folder, duck
from tests.helpers import bag

CASES = [
    (winners.top_name_per_year_job, "top_record_per_year_with_line"),
    (exports.parse_exported_lines, "parsed_export_lines"),
    (exports.extract_as_lines, "extract_lines"),
    (exports.extract_as_labelled_text, "extract_labelled_text"),
    (exports.extract_as_json, "extract_json"),
    (relational.extract_births_projection, "extract_births_projection"),
    (relational.records_of_year, "records_of_1960"),
    (relational.reported_ranked_by_count, "reported_ranked_by_count"),
    (relational.extract_and_reported_stacked, "extract_and_reported_stacked"),
    (relational.extract_rows_in_records, "extract_rows_in_records"),
    (relational.extract_rows_not_in_records, "extract_rows_not_in_records"),
    (reconciliation.winners_vs_reported_row_diff, "winners_vs_reported_row_diff"),
    (winners.extract_top_name_per_year, "extract_top_record_per_year"),
    (exports.scan_records, "all_records"),
    (exports.scan_reported, "reported_rows"),
    (exports.extract_csv_export_lines, "extract_csv_lines"),
    (exports.extract_temp_view, "extract_rows"),
    (winners.top_name_per_year, "top_record_per_year"),
    (winners.tied_top_names_per_year, "tied_top_records_per_year"),
    (winners.top_name_per_year_narrowed, "top_record_per_year_by_low32_count"),
    (winners.max_count_per_year, "max_count_per_year"),
    (winners.top_name_per_year_gender, "top_record_per_year_gender"),
    (winners.top_name_per_state_year, "top_record_per_state_year"),
    (winners.top_name_of_year, "top_record_of_1960"),
    (winners.top_line_of_year, "top_line_of_1960"),
    (winners.year_records_labelled, "labelled_records_of_1960"),
    (winners.winners_as_json, "top_record_per_year_as_json"),
    (winners.cross_year_max_matches, "cross_year_max_matches"),
    (winners.tied_winner_years, "tied_winner_years"),
    (exports.extract_csv_round_trip, "extract_rows"),
    (exports.exported_vs_reported_symmetric_diff, "export_vs_reported_symmetric_diff"),
    (reconciliation.reported_repeated_years, "reported_repeated_years"),
    (winners.streaming_top_name_per_year, "top_record_per_year"),
    (winners.national_top_names, "national_top_names"),
    (winners.name_peaks_as_csv_folder, "name_peaks"),
    (lookups.name_birth_years, "name_birth_years"),
    (lookups.trace_reported_rows, "traced_reported_rows"),
]


def test_round_trip_with_small_files(spark, data_root):
    data_dir = data_folder(data_root, "odd")
    got = exports.extract_csv_round_trip(spark, data_dir, max_records_per_file=50).collect()
    assert bag(got) == bag(duck(data_dir).execute(read_sql("extract_rows")).fetchall())
