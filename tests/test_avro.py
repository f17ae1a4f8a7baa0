"""Reading Avro record files strictly with the fixed schema."""

from __future__ import annotations

import os
import shutil

import pytest

from summit.errors import MissingInputError, SchemaMismatchError, TruncatedFileError
from summit.sources.avro import read_avro
from tests.avro_files import birth_schema, write_avro
from tests.helpers import bag

# Made-up records with the usual hazards: quotes, commas, a newline, non-ASCII text,
# nulls, a count beyond 32 bits and negative values.
ROWS = [
    ("CA", "M", 1960, "David", 7922),
    ("NY", "M", 1960, "John", 8333),
    ("NY", "M", 1960, "Michael", 8938),
    (None, "F", None, None, None),
    ("ca ", "f", 2202, 'Jo"sé,\nx\t', 2**33),
    ("ZZ", "U", -1, "", -1),
]


def test_reads_every_record_from_several_files_and_blocks(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/a.avro", birth_schema(), ROWS * 50, codec="snappy", block_size=64)
    write_avro(spark, f"{tmp_out}/b.avro", birth_schema(), ROWS[:3])
    df = read_avro(spark, tmp_out)
    assert df.columns == ["state", "gender", "year", "name", "number"]
    assert bag(df.collect()) == bag(ROWS * 50 + ROWS[:3])


def test_year_filter_after_avro_scan(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/in.avro", birth_schema(nullable=False), ROWS[:3] + [("TX", "F", 1961, "Ann", 1)])
    rows = read_avro(spark, f"{tmp_out}/in.avro").where("year = 1960").collect()
    assert bag(rows) == bag(ROWS[:3])


def test_missing_field_fails(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/m.avro", birth_schema(number=None), [r[:4] for r in ROWS])
    with pytest.raises(SchemaMismatchError, match="missing field 'number'"):
        read_avro(spark, tmp_out)


def test_mistyped_field_fails(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/t.avro", birth_schema(year="string"), [(s, g, str(y), n, c) for s, g, y, n, c in ROWS])
    with pytest.raises(SchemaMismatchError, match="field 'year'"):
        read_avro(spark, tmp_out)


def test_int_is_promoted_to_long(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/i.avro", birth_schema(year="int"), ROWS[:3])
    assert bag(read_avro(spark, tmp_out).collect()) == bag(ROWS[:3])


def test_absent_or_skipped_inputs_fail(spark, tmp_out):
    with pytest.raises(MissingInputError):
        read_avro(spark, f"{tmp_out}/nothing-here/*.avro")
    write_avro(spark, f"{tmp_out}/good.avro", birth_schema(), ROWS[:3])
    shutil.copy(f"{tmp_out}/good.avro", f"{tmp_out}/renamed.bin")
    with pytest.raises(MissingInputError, match="renamed.bin"):
        read_avro(spark, tmp_out)
    os.remove(f"{tmp_out}/renamed.bin")
    assert read_avro(spark, tmp_out).count() == 3


def test_nested_folders_are_read(spark, tmp_out):
    os.makedirs(f"{tmp_out}/year=2020")
    write_avro(spark, f"{tmp_out}/a.avro", birth_schema(), ROWS[:2])
    write_avro(spark, f"{tmp_out}/year=2020/b.avro", birth_schema(), ROWS[2:4])
    assert bag(read_avro(spark, tmp_out).collect()) == bag(ROWS[:4])


def test_paths_of_records_take_no_job_per_file(spark, tmp_out):
    files = {f"{tmp_out}/{i}.avro": [("CA", "F", 1990, f"Name{i}-{j}", j) for j in range(40 * i)] for i in range(1, 7)}
    for path, rows in files.items():
        write_avro(spark, path, birth_schema(), rows, block_size=64)

    def jobs(group, **options):
        spark.sparkContext.setJobGroup(group, group)
        try:
            found = read_avro(spark, tmp_out, **options)
            return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    _, without_paths = jobs("records")
    found, with_paths = jobs("records and paths", path_col="path")
    assert found.columns == ["state", "gender", "year", "name", "number", "path"]
    assert bag(found.collect()) == bag([(*row, f"file:{path}") for path, rows in files.items() for row in rows])
    assert with_paths == without_paths


def test_one_file_in_several_partitions_keeps_its_path(spark, tmp_out):
    write_avro(spark, f"{tmp_out}/1.avro", birth_schema(), ROWS * 50, block_size=64)
    found = read_avro(spark, tmp_out, path_col="path")
    assert found.rdd.getNumPartitions() > 1
    assert bag(found.collect()) == bag([(*row, f"file:{tmp_out}/1.avro") for row in ROWS * 50])


@pytest.mark.parametrize("only_spark_opens", [False, True])
@pytest.mark.parametrize("lost", [1, 40])
def test_truncated_file_fails(spark, tmp_out, monkeypatch, lost, only_spark_opens):
    if only_spark_opens:
        monkeypatch.setattr("summit.sources.avro.tasks_can_open", lambda files: False)
    path = f"{tmp_out}/1.avro"
    write_avro(spark, path, birth_schema(), [("CA", "F", 1990, f"Name{i}", i) for i in range(50)], block_size=64)
    assert read_avro(spark, path).count() == 50
    whole = open(path, "rb").read()
    cut = f"{tmp_out}/2.avro"
    with open(cut, "wb") as out:
        out.write(whole[:-lost])
    with pytest.raises(TruncatedFileError):
        read_avro(spark, cut)
