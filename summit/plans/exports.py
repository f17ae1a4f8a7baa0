"""Rendering, export and scan queries over the baby-name tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from summit.functions.render import to_delimited, to_json_lines, to_labelled
from summit.operators import setops
from summit.plans import tables
from summit.schema import BIRTH_COLUMNS, BIRTH_LABEL, BIRTH_SCHEMA
from summit.session import new_work_dir
from summit.sources.csv import file_lines_with_header_flag, read_csv, write_csv_folder, write_single_csv
from summit.sources.export_lines import parse_export_lines
from summit.sources.logs import preview
from summit.sources.views import materialize


def extract_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract record as one comma-joined line, null as ``null``."""
    return to_delimited(tables.name_counts_extract(spark, data_dir))


def extract_as_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract record as ``Birth{state='..', ...}`` labelled text."""
    return to_labelled(tables.name_counts_extract(spark, data_dir), BIRTH_LABEL)


def extract_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract record as a compact JSON object keeping null fields."""
    return to_json_lines(tables.name_counts_extract(spark, data_dir))


def extract_csv_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as one plain ``.csv`` file and return its lines with a header flag."""
    out = new_work_dir(spark, "extract-export")
    path = write_single_csv(tables.name_counts_extract(spark, data_dir), f"{out}/extract")
    return file_lines_with_header_flag(spark, path, list(BIRTH_COLUMNS))


def extract_csv_round_trip(spark: SparkSession, data_dir: str, max_records_per_file: int | None = None) -> DataFrame:
    """Write the extract as a folder of quoted CSV files and read it back with the fixed schema.

    Files are written by every task in parallel (``max_records_per_file``
    bounds their size); the read-back must equal the input as a bag.
    """
    extract = tables.name_counts_extract(spark, data_dir)
    folder = write_csv_folder(extract, new_work_dir(spark, "extract-csv"), max_records_per_file)
    return read_csv(spark, folder, BIRTH_SCHEMA, quoted=True)


def parse_exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines parsed into records, malformed lines flagged invalid."""
    return parse_export_lines(tables.export_lines(spark, data_dir))


def exported_vs_reported_symmetric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows found only in the exported files or only in the reported table."""
    parsed = parse_export_lines(tables.export_lines(spark, data_dir))
    exported = parsed.where("valid").select(*BIRTH_COLUMNS)
    return setops.symmetric_diff(exported, tables.reported_top_names(spark, data_dir), side=("export", "reported"))


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name count record, read with the fixed five-field schema."""
    return tables.name_counts(spark, data_dir)


def scan_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported result table, unchanged."""
    return tables.reported_top_names(spark, data_dir)


def sample_records(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` records as a logged preview; which ones is not promised."""
    rows = preview(tables.name_counts(spark, data_dir), n)
    return spark.createDataFrame(rows, BIRTH_SCHEMA)


def extract_temp_view(spark: SparkSession, data_dir: str, name: str = "name_counts_extract_view") -> DataFrame:
    """Materialise the extract once as a temporary view and read it back by name.

    Later queries in the session can use the view without reading the source
    again; ``summit.sources.views.release_view(spark, name)`` frees it.
    """
    view = materialize(tables.name_counts_extract(spark, data_dir), name)
    return view.read()
