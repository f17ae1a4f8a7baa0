"""Top-record queries over the baby-name tables.

The flagship question is "which record has the largest count in each year?".
A winner is one input record, never a sum across states or genders. Nulls
rank lowest, counts compare as 64-bit integers, and ties go to the record
greatest by the remaining columns in schema order (state, gender, name),
each descending by code point with nulls last, so the answer does not depend
on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summit.functions.numeric import low32_signed
from summit.functions.render import delimited_line, json_object, labelled_text
from summit.operators.groups import (
    cross_group_max_matches,
    gather,
    group_max,
    matches_any_group_max,
    tied_groups,
    top_per_group,
)
from summit.plans import tables
from summit.plans.jobs import top_record_job
from summit.schema import BIRTH_COLUMNS, BIRTH_LABEL, BIRTH_SCHEMA, NUMBER, YEAR
from summit.session import new_work_dir
from summit.sources.csv import read_csv, write_csv_folder
from summit.sources.files import is_dir
from summit.sources.logs import log_rows, preview
from summit.streaming.top_records import current_winners, run_top_records

# The year the single-year queries look at by default.
DEFAULT_YEAR = 1960


def top_name_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole record per year value (null year included): the largest count."""
    return top_per_group(tables.name_counts(spark, data_dir), [YEAR], NUMBER)


def tied_top_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record tying for its year's largest count; all records of an all-null year."""
    return top_per_group(tables.name_counts(spark, data_dir), [YEAR], NUMBER, ties="all")


def top_name_per_year_narrowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per year, ranked by the count narrowed to a signed 32-bit value.

    This reproduces a comparator that compares ``int`` values of the counts:
    counts beyond 32 bits wrap. Ties on the narrowed value go to the larger
    count, then to state, gender and name descending.
    """
    records = tables.name_counts(spark, data_dir)
    order = [low32_signed(NUMBER), NUMBER, "state", "gender", "name"]
    return top_per_group(records, [YEAR], order)


def max_count_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest non-null count of each year value, null when a year has only nulls."""
    return group_max(tables.name_counts(spark, data_dir), [YEAR], NUMBER, "max_number")


def extract_rows_matching_any_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records whose count equals the largest count of any year."""
    return matches_any_group_max(tables.name_counts_extract(spark, data_dir), [YEAR], NUMBER)


def top_name_per_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (year, gender) pair, gender text used exactly as stored."""
    return top_per_group(tables.name_counts(spark, data_dir), [YEAR, "gender"], NUMBER).select(*BIRTH_COLUMNS)


def top_name_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (state, year) pair, state text used exactly as stored."""
    return top_per_group(tables.name_counts(spark, data_dir), ["state", YEAR], NUMBER).select(*BIRTH_COLUMNS)


def extract_top_name_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per year of the extract: the per-group alternative to the any-year rule."""
    return top_per_group(tables.name_counts_extract(spark, data_dir), [YEAR], NUMBER)


def top_name_of_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The winner of one year.

    The year is the grouping key, so filtering first gives the same winner;
    the filter reaches the Parquet scan and skips other years' row groups.
    """
    records = tables.name_counts(spark, data_dir).where(F.col(YEAR) == year)
    return top_per_group(records, [YEAR], NUMBER)


def top_line_of_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The winner of one year rendered as its comma-joined line."""
    return top_name_of_year(spark, data_dir, year).select(delimited_line(BIRTH_COLUMNS).alias("line"))


def year_records_labelled(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every record of one year as labelled text, each line logged by the executors."""
    records = tables.name_counts(spark, data_dir).where(F.col(YEAR) == year)
    text = records.select(labelled_text(BIRTH_SCHEMA, BIRTH_LABEL).alias("text"))
    log_rows(text, "text")
    return text


def winners_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and the year's winner as a compact JSON object with null fields kept."""
    winners = top_name_per_year(spark, data_dir)
    return winners.select(YEAR, json_object(BIRTH_COLUMNS).alias("json"))


def winners_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rendered winner lines, logged as the job logs its preview."""
    winners = top_name_per_year(spark, data_dir)
    rows = preview(winners.select(delimited_line(BIRTH_COLUMNS).alias("line")), n)
    return spark.createDataFrame([(r["line"],) for r in rows], "line string")


def national_top_names(spark: SparkSession, data_dir: str, ranks: int = 10) -> DataFrame:
    """The most popular names of each year and gender by babies counted over all states.

    A (state, gender, year, name) key counts once, with its largest number, so
    repeated rows and late corrections are not added up. Names with equal
    totals share a rank. ``share`` is the part of all babies of that year and
    gender, null where these sum to 0. Rows without gender, year, name or
    number are left out.
    """
    group = [YEAR, "gender"]
    records = gather(tables.name_counts(spark, data_dir), ["gender", "name"]).dropna(subset=[*group, "name", NUMBER])
    counts = records.groupBy("state", *group, "name").agg(F.max(NUMBER).alias(NUMBER))
    totals = counts.groupBy(*group, "name").agg(F.sum(NUMBER).alias("total"))
    # Both the sums and the ranks read the totals from this shuffle, so they are computed once.
    totals = totals.repartition(*group, "name")
    everyone = totals.groupBy(*group).agg(F.sum("total").alias("babies"))
    # The rank limit reaches below the window's shuffle: each task sends its own top ranks only.
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(F.desc("total")))).where(F.col("rank") <= ranks)
    share = F.try_divide("total", "babies").alias("share")
    return ranked.join(everyone, group).select(*group, "name", F.col("rank").cast("long").alias("rank"), "total", share)


def name_peaks_as_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record in which each name peaked in its state, and read the export back.

    There are too many peaks for one file, so each task writes its own CSV
    file. Equal counts go to the latest year.
    """
    peaks = top_per_group(tables.name_counts(spark, data_dir), ["state", "gender", "name"], [NUMBER, YEAR])
    folder = write_csv_folder(peaks.select(*BIRTH_COLUMNS), new_work_dir(spark, "name-peaks"))
    return read_csv(spark, folder, BIRTH_SCHEMA)


def cross_year_max_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that equal some other year's maximum without topping their own year."""
    return cross_group_max_matches(tables.name_counts(spark, data_dir), [YEAR], NUMBER)


def tied_winner_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose largest count is carried by two or more records."""
    return tied_groups(tables.name_counts(spark, data_dir), [YEAR], NUMBER)


def top_name_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job over all records and return the winners with their lines.

    The CSV file is written to a fresh folder under the session's shared
    checkpoint folder, as ``top_names.csv``.
    """
    out = new_work_dir(spark, "top-names")
    result = top_record_job(tables.name_counts(spark, data_dir), f"{out}/top_names")
    return result.winners


def streaming_top_name_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-year winners maintained by the streaming job over the record files.

    The record files are read as a file stream (everything available now),
    the state keeps one winner per year, and the winners table written by the
    last micro-batch is returned; it equals the batch winners.
    """
    work = new_work_dir(spark, "top-names-stream")
    source = tables.table_path(data_dir, "name_counts")
    if is_dir(spark, source):
        query = run_top_records(spark, source, f"{work}/winners", f"{work}/state")
    else:
        # A single-file table: watch its folder for that file name only.
        query = run_top_records(spark, data_dir, f"{work}/winners", f"{work}/state", file_pattern="name_counts.parquet")
    query.awaitTermination()
    return current_winners(spark, f"{work}/winners").select(*BIRTH_COLUMNS)
