"""Plain relational queries over the baby-name tables: project, filter, order, set ops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summit.operators import setops
from summit.operators.ordering import number_rows
from summit.plans import tables
from summit.schema import BIRTH_COLUMNS, YEAR

DEFAULT_YEAR = 1960


def extract_births_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, name, the count renamed ``births`` and a constant ``source`` label."""
    extract = tables.name_counts_extract(spark, data_dir)
    return extract.select(YEAR, "name", F.col("number").alias("births"), F.lit("extract").alias("source"))


def records_of_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every record of one year, pushed down to the Parquet scan."""
    return tables.name_counts(spark, data_dir).where(F.col(YEAR) == year)


def reported_ranked_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported rows numbered by count descending (nulls last), then year, state, gender, name."""
    reported = tables.reported_top_names(spark, data_dir)
    order = [
        F.col("number").desc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]
    return number_rows(reported, order, "position").select("position", *BIRTH_COLUMNS)


def extract_and_reported_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extract rows followed by all reported rows, repeats kept."""
    return setops.union_all(tables.name_counts_extract(spark, data_dir), tables.reported_top_names(spark, data_dir))


def extract_rows_in_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract rows that also occur in the full records."""
    return setops.intersect_distinct(tables.name_counts_extract(spark, data_dir), tables.name_counts(spark, data_dir))


def extract_rows_not_in_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract rows that do not occur in the full records."""
    return setops.except_distinct(tables.name_counts_extract(spark, data_dir), tables.name_counts(spark, data_dir))
