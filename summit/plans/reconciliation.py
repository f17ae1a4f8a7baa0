"""Reconciliation queries: checking the reported top names against their source.

The expected side is derived from a source table; the actual side is the
reported result table. By default the expected rows follow the looser rule
of a lookup that is not correlated on the year: every record whose count
equals the maximum of *any* year. The per-year alternative keeps the tied
top records of each record's own year.

The reconciliations of the reported table leave each report behind as a view
(``extract_check_row_diff`` and so on); ``compare.release_reports(spark,
"extract_check_")`` drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summit.operators import compare, setops
from summit.plans import tables
from summit.plans.jobs import expected_top_rows, reconcile_job, summary_of, top_record_job
from summit.plans.winners import top_name_per_year
from summit.schema import BIRTH_COLUMNS, BIRTH_SCHEMA, NUMBER, YEAR
from summit.session import materialize_reliably, new_work_dir
from summit.sources.csv import read_csv, write_csv_folder
from summit.sources.export_lines import parse_export_lines
from summit.sources.views import materialize


def expected_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records whose count equals the largest count of any year."""
    return expected_top_rows(tables.name_counts_extract(spark, data_dir), YEAR, NUMBER, rule="any")


def reconcile_extract_with_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of all checks (non-strict) of the reported table against the extract."""
    rec = reconcile_job(
        tables.name_counts_extract(spark, data_dir),
        tables.reported_top_names(spark, data_dir),
        strict=False,
        view_prefix="extract_check_",
    )
    return summary_of(rec)


def reconcile_records_with_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of all checks of the reported table against the full records."""
    rec = reconcile_job(
        tables.name_counts(spark, data_dir),
        tables.reported_top_names(spark, data_dir),
        strict=False,
        view_prefix="records_check_",
    )
    return summary_of(rec)


def reconcile_extract_ties_with_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of all checks with the extract's tied per-year top records as expected rows."""
    rec = reconcile_job(
        tables.name_counts_extract(spark, data_dir),
        tables.reported_top_names(spark, data_dir),
        rule="own",
        strict=False,
        view_prefix="extract_ties_check_",
    )
    return summary_of(rec)


def reconcile_extract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict reconciliation: raises the count message when the row counts differ."""
    rec = reconcile_job(tables.name_counts_extract(spark, data_dir), tables.reported_top_names(spark, data_dir), strict=True)
    return summary_of(rec)


def reconcile_extract_with_its_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract's expected rows as a CSV table, read it back and reconcile it strictly.

    The counts agree, so all checks run. Repeated and null years still show in
    the year-matched diffs.
    """
    extract = tables.name_counts_extract(spark, data_dir)
    folder = write_csv_folder(expected_top_rows(extract, YEAR, NUMBER), new_work_dir(spark, "expected-rows"))
    return summary_of(reconcile_job(extract, read_csv(spark, folder, BIRTH_SCHEMA), strict=True))


def top_names_then_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the winners as quoted CSV, read the file back and reconcile it with the records.

    The round trip through a real file checks what a consumer of the export
    would see; the quoted format keeps every comma, space and null intact.
    """
    records = tables.name_counts(spark, data_dir)
    out = new_work_dir(spark, "top-names-reconcile")
    result = top_record_job(records, f"{out}/top_names", quoted=True)
    exported = read_csv(spark, result.csv_path, BIRTH_SCHEMA, quoted=True)
    try:
        return summary_of(reconcile_job(records, exported, strict=False, tops=result.winners))
    finally:
        result.release()


def reconcile_exported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks of each exported file against the records: one row per file and check.

    The files are checked together: the expected rows are repeated for each file, and
    rows match within their file. ``bad_lines`` counts the lines that could not be read,
    which view ``exported_bad_lines`` keeps. The readable rows are stored as
    ``exported_rows``, and each report as a view ``exported_check_row_diff`` and so on.
    """
    lines = tables.export_lines(spark, data_dir)
    parsed = parse_export_lines(lines.withColumn("text", F.col("line")))
    bad = materialize(parsed.where(~F.col("valid")).select("file_name", "line_no", F.col("text").alias("line")), "exported_bad_lines")
    good = materialize(parsed.where("valid").select("file_name", *BIRTH_COLUMNS), "exported_rows")
    files = lines.select("file_name").distinct()
    expected = expected_top_rows(tables.name_counts(spark, data_dir), YEAR, NUMBER)
    names = F.lit([r.file_name for r in files.collect()]).cast("array<string>")
    expected = expected.select(F.explode(names).alias("file_name"), *BIRTH_COLUMNS)
    rec = compare.reconcile(expected, good.read(), ["file_name", YEAR], NUMBER, strict=False, view_prefix="exported_check_")

    own_file = F.coalesce("expected_file_name", "actual_file_name").alias("file_name")
    found = {
        "expected_count": rec.expected,
        "actual_count": rec.actual,
        "bad_lines": bad.read(),
        "row_diff": rec.row_diff,
        "measure_diff": rec.measure_diff.select(own_file),
        "symmetric_diff": rec.symmetric_diff,
    }
    # A row of its own for each file and check, so that checks without a finding report 0.
    rows = files.select("file_name", F.explode(F.array(*map(F.lit, found))).alias("check"), F.lit(0).alias("found"))
    for check, report in found.items():
        rows = rows.unionByName(report.select("file_name", F.lit(check).alias("check"), F.lit(1).alias("found")))
    return rows.groupBy("file_name", "check").agg(F.sum("found").alias("rows"))


def expected_and_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the expected rows ('Origin Data') and the reported table ('Result Data')."""
    return compare.count_report(expected_from_extract(spark, data_dir), tables.reported_top_names(spark, data_dir))


def compare_expected_and_reported_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Both row counts and whether they are equal; strict mode raises when they differ."""
    return compare.assert_equal_counts(
        expected_from_extract(spark, data_dir), tables.reported_top_names(spark, data_dir), strict=strict
    )


def expected_vs_reported_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-matched pairs whose whole rows differ, one-sided rows included."""
    return compare.row_diff(
        materialize_reliably(expected_from_extract(spark, data_dir)), tables.reported_top_names(spark, data_dir), [YEAR], order_by=NUMBER
    )


def expected_vs_reported_measure_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-matched pairs whose counts differ or are missing; names shown, not compared."""
    return compare.measure_diff(
        materialize_reliably(expected_from_extract(spark, data_dir)), tables.reported_top_names(spark, data_dir), [YEAR], NUMBER
    )


def expected_vs_reported_symmetric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows found in exactly one of the expected rows and the reported table."""
    return setops.symmetric_diff(expected_from_extract(spark, data_dir), tables.reported_top_names(spark, data_dir))


def expected_vs_reported_bag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies on either side, labelled 'expected' or 'actual'."""
    return setops.bag_diff(expected_from_extract(spark, data_dir), tables.reported_top_names(spark, data_dir))


def expected_equals_reported_as_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both sides hold the same rows with the same multiplicities."""
    return setops.bag_equal(expected_from_extract(spark, data_dir), tables.reported_top_names(spark, data_dir))


def expected_reported_full_join_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join on year with one merged year column."""
    return compare.full_join_using(
        materialize_reliably(expected_from_extract(spark, data_dir)), tables.reported_top_names(spark, data_dir), [YEAR]
    )


def expected_reported_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join on year keeping each side's year."""
    return compare.full_join_on(materialize_reliably(expected_from_extract(spark, data_dir)), tables.reported_top_names(spark, data_dir), [YEAR])


def winners_vs_reported_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years where the computed winner and the reported row differ, or only one exists."""
    return compare.row_diff(
        materialize_reliably(top_name_per_year(spark, data_dir)),
        tables.reported_top_names(spark, data_dir),
        [YEAR],
        prefixes=("computed_", "reported_"),
    )


def winners_vs_reported_measure_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years where the computed winner's count and the reported count differ or one is missing."""
    return compare.measure_diff(
        materialize_reliably(top_name_per_year(spark, data_dir)),
        tables.reported_top_names(spark, data_dir),
        [YEAR],
        NUMBER,
        prefixes=("computed_", "reported_"),
    )


def reported_repeated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years the reported table carries more than once: they multiply in the year-matched diffs."""
    return compare.repeated_keys(tables.reported_top_names(spark, data_dir), [YEAR])
