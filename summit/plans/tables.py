"""Readers for the baby-name tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``name_counts``: the raw count records (the large table);
* ``name_counts_extract``: a smaller extract of the same kind of records;
* ``reported_top_names``: a result table claiming one top record per year;
* ``export_lines``: the raw text lines of earlier plain CSV exports.

Every reader applies the fixed schema and fails on a missing or mistyped
field rather than inventing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from summit.schema import BIRTH_SCHEMA
from summit.sources.records import read_records

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "name_counts"), BIRTH_SCHEMA)


def name_counts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "name_counts_extract"), BIRTH_SCHEMA)


def reported_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "reported_top_names"), BIRTH_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "export_lines"), EXPORT_LINES_SCHEMA)
