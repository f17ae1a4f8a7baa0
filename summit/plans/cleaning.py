"""Cleaning the name count records: one row per state, gender, year and name.

Spellings that differ in case, outer white space or composed and decomposed
letters are one. Records that cannot be used are set aside with the reasons.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summit.operators.groups import frequent_keys, merge_rows
from summit.plans import tables
from summit.schema import BIRTH_COLUMNS, NUMBER, YEAR
from summit.session import new_work_dir

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

FIRST_YEAR, LAST_YEAR = 1910, 2020


def _composed(text: Column) -> Column:
    """Unicode normal form C, by the ICU library that Spark brings along. Only characters from U+0300 on can change."""
    form_c = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.rlike(r"[^\x00-\x{2FF}]"), form_c).otherwise(text)


def _clean_text(name: str) -> Column:
    return F.upper(F.btrim(F.col(name), F.lit(WHITE_SPACE)))


def judge_records(records: DataFrame) -> DataFrame:
    """``records`` with their cleaned texts (``clean_state`` and so on), ``usable``, and ``broken``, the columns that make each unusable.

    Names are not in Unicode normal form yet, since no rule depends on it.
    """
    texts = ("state", "gender", "name")
    cleaned = records.select(*BIRTH_COLUMNS, *[_clean_text(c).alias(f"clean_{c}") for c in texts])
    # The Kelvin sign is the only other character whose normal form is a letter from A to Z.
    cleaned = cleaned.withColumn("clean_state", F.translate("clean_state", "\u212a", "K"))
    rules = {
        "state": F.col("clean_state").rlike(r"^[A-Z]{2}\z"),
        "gender": F.col("clean_gender").isin("F", "M"),
        YEAR: F.col(YEAR).between(FIRST_YEAR, LAST_YEAR),
        "name": F.col("clean_name") != "",
        NUMBER: F.col(NUMBER) >= 1,
    }
    kept = {column: F.coalesce(rule, F.lit(False)) for column, rule in rules.items()}
    broken = F.array_compact(F.array(*[F.when(~k, F.lit(column)) for column, k in kept.items()]))
    # A filter on ``usable`` is compiled by Spark; one on the array would be interpreted for each record.
    return cleaned.select("*", reduce(and_, kept.values()).alias("usable"), broken.alias("broken"))


def merge_usable(records: DataFrame) -> DataFrame:
    """One row per cleaned state, gender, year and name of the usable records."""
    key = ["state", "gender", YEAR, "name"]
    cleaned = [F.col("clean_state").alias("state"), F.col("clean_gender").alias("gender"), YEAR, _composed(F.col("clean_name")).alias("name")]

    def usable(part: DataFrame) -> DataFrame:
        return judge_records(part).where("usable").select(*cleaned, NUMBER, F.lit(1).cast("long").alias("records"))

    # Parted before they are cleaned, so that no record is cleaned twice.
    frequent = frequent_keys(records, key)
    return merge_rows(usable(records.where(~frequent)), usable(records.where(frequent)), key, {NUMBER: F.max, "records": F.sum}, records.count())


def clean_counts(records: DataFrame, clean_folder: str, unusable_folder: str) -> DataFrame:
    """Write the clean counts and the unusable records as tables; return the clean counts.

    ``number`` is the largest one recorded for a cleaned state, gender, year and name,
    and ``records`` the number of records behind it, copies included. Unusable records
    are kept unchanged, with ``broken`` naming the columns whose rule they break.
    """
    merge_usable(records).write.parquet(clean_folder)
    judge_records(records).where("not usable").select(*BIRTH_COLUMNS, "broken").write.parquet(unusable_folder)
    return records.sparkSession.read.parquet(clean_folder)


def cleaned_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean counts of all records; view ``unusable_counts`` holds the records that were set aside."""
    folder = new_work_dir(spark, "clean-counts")
    clean = clean_counts(tables.name_counts(spark, data_dir), f"{folder}/clean", f"{folder}/unusable")
    clean.createOrReplaceTempView("clean_counts")
    spark.read.parquet(f"{folder}/unusable").createOrReplaceTempView("unusable_counts")
    return clean
