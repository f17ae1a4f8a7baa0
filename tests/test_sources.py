"""Record sources and sinks: strict scans, CSV export and round trips, export lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from summit.errors import SchemaMismatchError
from summit.schema import BIRTH_SCHEMA
from summit.sources.csv import file_lines_with_header_flag, read_csv, read_lines, write_csv_folder, write_single_csv
from summit.sources.export_lines import parse_export_lines
from summit.sources.records import read_records
from tests.helpers import bag, births

# Names with the text hazards an export must survive (invented for the test):
# commas, quotes, tabs, padding, an empty string, non-ASCII letters and a newline.
TRICKY = [
    ("CA", "F", 1990, "a,b", 5),
    ("CA", "F", 1990, 'say "hi"', 6),
    (" NY", "M ", 1991, "\tpadded  ", 7),
    ("TX", "F", 1992, "", 8),
    (None, None, None, None, None),
    ("ca", "f", 1993, "José", 2**33),
    ("IL", "M", 1994, "two\nlines", 9),
    ("IL", "M", 1994, "back\\slash\\", 10),
    ("IL", "M", 1994, "null", 11),
]


def test_single_csv_plain_layout(spark, tmp_out):
    df = births(spark, [("NY", "M", 1960, "Michael", 8938), (None, "F", 3, "a,b", 1)], 3)
    path = write_single_csv(df, f"{tmp_out}/out")
    assert path.endswith("out.csv") and os.listdir(tmp_out) == ["out.csv"]
    text = open(path.replace("file:", "")).read()
    lines = text.split("\n")
    assert lines[0] == "state,gender,year,name,number" and text.endswith("\n")
    assert sorted(lines[1:-1]) == ["NY,M,1960,Michael,8938", "null,F,3,a,b,1"]
    flagged = file_lines_with_header_flag(spark, path, df.columns).collect()
    assert sorted((r["line"], r["is_header"]) for r in flagged)[-1] == ("state,gender,year,name,number", True)


def test_single_csv_empty_input_writes_header(spark, tmp_out):
    for quoted in (False, True):
        path = write_single_csv(births(spark, []), f"{tmp_out}/empty{int(quoted)}", quoted=quoted)
        text = open(path.replace("file:", "")).read().strip()
        assert text.replace('"', "") == "state,gender,year,name,number"


def test_single_csv_refuses_to_overwrite(spark, tmp_out):
    write_single_csv(births(spark, []), f"{tmp_out}/x")
    with pytest.raises(FileExistsError):
        write_single_csv(births(spark, []), f"{tmp_out}/x")


def test_quoted_single_csv_round_trip(spark, tmp_out):
    df = births(spark, TRICKY, 3)
    path = write_single_csv(df, f"{tmp_out}/q", quoted=True)
    back = read_csv(spark, path, BIRTH_SCHEMA, quoted=True)
    assert bag(back.collect()) == bag(TRICKY)


def test_quoted_folder_round_trip_over_several_files(spark, tmp_out):
    df = births(spark, TRICKY * 3, 4)
    folder = write_csv_folder(df, f"{tmp_out}/folder", max_records_per_file=5)
    assert len([f for f in os.listdir(f"{tmp_out}/folder") if f.endswith(".csv")]) > 1
    assert bag(read_csv(spark, folder, BIRTH_SCHEMA).collect()) == bag(TRICKY * 3)


def test_read_records_rejects_missing_and_mistyped_fields(spark, tmp_out):
    births(spark, TRICKY).drop("number").write.parquet(f"{tmp_out}/missing")
    with pytest.raises(SchemaMismatchError, match="missing field 'number'"):
        read_records(spark, f"{tmp_out}/missing")
    births(spark, TRICKY).withColumn("year", F.col("year").cast("string")).write.parquet(
        f"{tmp_out}/mistyped"
    )
    with pytest.raises(SchemaMismatchError, match="field 'year' is string"):
        read_records(spark, f"{tmp_out}/mistyped")
    with pytest.raises(Exception):
        read_records(spark, f"{tmp_out}/absent").count()


def test_read_records_returns_schema_order(spark, tmp_out):
    births(spark, TRICKY).select("number", "name", "year", "gender", "state").write.parquet(f"{tmp_out}/reordered")
    df = read_records(spark, f"{tmp_out}/reordered")
    assert df.columns == list(BIRTH_SCHEMA.fieldNames()) and bag(df.collect()) == bag(TRICKY)


def test_export_line_parsing(spark):
    # Lines of a made-up export with the usual damage.
    lines = [
        ("f", 1, "state,gender,year,name,number"),
        ("f", 2, "NY,M,1960,Michael,8938"),
        ("f", 3, "NY,M,1960,Michael,8938\r"),
        ("f", 4, "NY,M,1960,Michael,8938\r\r"),
        ("f", 5, ""),
        ("f", 6, "\r"),
        ("f", 7, '"NY","M","1960","Mi","1"'),
        ("f", 8, "NY,M,1960,Mi, Jr,1"),
        ("f", 9, "NY,M,1960,1"),
        ("f", 10, "null,M,null,null,null"),
        ("f", 11, "NY,M,99999999999999999999,X,1"),
        ("f", 12, "NY,M,+5,X,1"),
        ("f", 13, "NY,M, 5,X,1"),
        ("f", 14, "NY,M,-0005,X,-1"),
        ("f", 15, "state,gender,year,name,number\r"),
        ("f", 16, " NY , M ,1,  Padded ,2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {r["line_no"]: r for r in parse_export_lines(df).collect()}
    assert sorted(out) == [2, 3, 4, 7, 8, 9, 10, 11, 12, 13, 14, 16]
    assert tuple(out[2])[2:] == ("NY", "M", 1960, "Michael", 8938, True)
    assert tuple(out[3])[2:] == ("NY", "M", 1960, "Michael", 8938, True)
    assert out[4]["valid"] is False
    assert out[7]["valid"] is False and out[8]["valid"] is False and out[9]["valid"] is False
    assert tuple(out[10])[2:] == (None, "M", None, None, None, True)
    assert [out[n]["valid"] for n in (11, 12, 13)] == [False, False, False]
    assert tuple(out[14])[2:] == ("NY", "M", -5, "X", -1, True)
    assert tuple(out[16])[2:] == (" NY ", " M ", 1, "  Padded ", 2, True)
    assert out[7]["state"] is None


def test_log_sink_counts_every_row(spark):
    from summit.sources.logs import log_rows

    df = births(spark, TRICKY * 20, 5)
    assert log_rows(df) == len(TRICKY) * 20
    assert log_rows(df.select("name"), "name") == len(TRICKY) * 20
    assert log_rows(df.limit(0)) == 0


@pytest.mark.parametrize("only_spark_opens", [False, True])
def test_one_file_without_a_field_fails_the_read(spark, tmp_out, monkeypatch, only_spark_opens):
    if only_spark_opens:
        monkeypatch.setattr("summit.sources.records.tasks_can_open", lambda files: False)
    folder = f"{tmp_out}/mixed"
    births(spark, TRICKY).write.parquet(f"{folder}/a")
    births(spark, TRICKY).drop("number").write.parquet(f"{folder}/b")
    with pytest.raises(SchemaMismatchError, match=r"\d of \d files do not fit.*missing field 'number'"):
        read_records(spark, [f"{folder}/a", f"{folder}/b"])
    assert bag(read_records(spark, f"{folder}/a").collect()) == bag(TRICKY)


def test_export_keeps_carriage_returns_and_nul_texts(spark, tmp_out):
    rows = [("CA", "F", 2000, "A\rb", 5), ("\0", "M", 2001, "\0\0x", 6), ("", None, 2002, "c\r\nd", 7)]  # made-up odd texts
    folder = write_csv_folder(births(spark, rows), f"{tmp_out}/odd-texts")
    assert bag(read_csv(spark, folder, BIRTH_SCHEMA).collect()) == bag(rows)
    path = write_single_csv(births(spark, rows[:1]), f"{tmp_out}/plain")
    assert read_lines(spark, path).count() == 2


def test_header_comes_first_whatever_the_union_does(spark, tmp_out):
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    try:
        path = write_single_csv(births(spark, TRICKY * 50, 4), f"{tmp_out}/header")
    finally:
        spark.conf.unset("spark.sql.unionOutputPartitioning")
    with open(path.removeprefix("file:"), encoding="utf-8") as lines:
        assert lines.readline() == "state,gender,year,name,number\n"


def test_single_file_despite_a_session_file_size_limit(spark, tmp_out):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        for quoted in (False, True):
            path = write_single_csv(births(spark, TRICKY, 3), f"{tmp_out}/limited{int(quoted)}", quoted=quoted)
            assert path.endswith(".csv")
        assert sorted(os.listdir(tmp_out)) == ["limited0.csv", "limited1.csv"]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
