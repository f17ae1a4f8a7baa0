"""The command-line jobs, run in-process on a data folder."""

from __future__ import annotations

import os

from summit.__main__ import main
from summit.schema import BIRTH_SCHEMA
from summit.sources.csv import read_csv


def test_top_records_command_writes_one_file(spark, sf0001, tmp_out, capsys):
    assert main(["top-records", "--records", f"{sf0001}/name_counts.parquet", "--output", f"{tmp_out}/top"]) == 0
    assert os.listdir(tmp_out) == ["top.csv"]
    assert capsys.readouterr().out.strip().endswith("top.csv")


def test_reconcile_command_reports_and_strict_exit(spark, sf0001, tmp_out, capsys):
    source, result = f"{sf0001}/name_counts_extract.parquet", f"{sf0001}/reported_top_names.parquet"
    assert main(["reconcile", "--source", source, "--result", result, "--reports", f"{tmp_out}/r"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"expected_count", "actual_count", "row_diff", "measure_diff", "symmetric_diff"}
    assert sorted(os.listdir(f"{tmp_out}/r")) == ["counts", "measure_diff", "origin", "row_diff", "symmetric_diff"]
    assert spark.read.parquet(f"{tmp_out}/r/row_diff").count() == int(printed["row_diff"])
    if printed["expected_count"] != printed["actual_count"]:
        assert main(["reconcile", "--source", source, "--result", result, "--strict"]) == 1


def test_reconcile_command_reads_what_top_records_writes(spark, sf0001, tmp_out, capsys):
    records = f"{sf0001}/name_counts.parquet"
    assert main(["top-records", "--records", records, "--output", f"{tmp_out}/top", "--folder"]) == 0
    winners = read_csv(spark, f"{tmp_out}/top", BIRTH_SCHEMA)
    winners.createOrReplaceTempView("exported_winners")
    capsys.readouterr()
    printed = []
    for result in ([f"{tmp_out}/top", "--result-format", "csv"], ["exported_winners"]):
        assert main(["reconcile", "--source", records, "--rule", "own", "--result", *result]) == 0
        printed.append(capsys.readouterr().out)
    assert printed[0] == printed[1]
    assert f"actual_count\t{winners.count()}\n" in printed[0]
