"""Queries that answer questions about names and reported rows from the name count records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summit.operators.broadcast import broadcast_if_small
from summit.operators.groups import gather
from summit.operators.setops import intersect_distinct
from summit.plans import tables
from summit.schema import BIRTH_COLUMNS, NUMBER, YEAR
from summit.session import new_work_dir

KEY = [c for c in BIRTH_COLUMNS if c != NUMBER]


def name_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years by which a quarter, half and three quarters of a name's bearers were born.

    A (state, gender, year, name) key counts once, with its largest number, so
    repeated rows and late corrections are not added up. Rows without gender,
    year, name or a number above 0 are left out. Births are summed by year
    before they are put in order, so a name has at most one row for each year there.
    All steps run where the records of a name were brought together, after one shuffle.
    """
    name = ["gender", "name"]
    records = gather(tables.name_counts(spark, data_dir), name).dropna(subset=[*name, YEAR]).where(F.col(NUMBER) >= 1)
    counts = records.groupBy(*KEY).agg(F.max(NUMBER).alias(NUMBER))
    years = counts.groupBy(*name, YEAR).agg(F.sum(NUMBER).alias("born"))
    own = Window.partitionBy(*name)
    years = years.withColumn("so_far", F.sum("born").over(own.orderBy(YEAR))).withColumn("births", F.sum("born").over(own))

    def reached(quarters: int):
        # As decimals, so that the products cannot overflow.
        part = F.col("births").cast("decimal(20,0)") * quarters
        return F.min(F.when(F.col("so_far").cast("decimal(20,0)") * 4 >= part, F.col(YEAR)))

    return years.groupBy(*name).agg(
        F.max("births").alias("births"),
        reached(1).alias("quarter_year"),
        reached(2).alias("median_year"),
        reached(3).alias("three_quarter_year"),
    )


def state_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every two states name their babies, decade by decade.

    ``overlap`` adds up, over the names that both states gave, the smaller of the
    name's two shares of births: 0 without a common name, 1 if all shares agree.
    A (state, gender, year, name) key counts once, with its largest number. Rows with
    a null or a number below 1 are left out.

    The records of a name are brought together once. The states that gave it in a
    decade are then stored in one row, which yields each two of them without a join.
    """
    name = ["gender", "name"]
    records = gather(tables.name_counts(spark, data_dir), name).dropna().where(F.col(NUMBER) >= 1)
    counts = records.groupBy(*KEY).agg(F.max(NUMBER).alias(NUMBER))
    decade = (F.col(YEAR) - F.pmod(F.col(YEAR), F.lit(10))).alias("decade")
    given = counts.groupBy(*name, decade, "state").agg(F.sum(NUMBER).alias("born"))
    folder = new_work_dir(spark, "names-by-decade")
    given.groupBy(*name, "decade").agg(F.collect_list(F.struct("state", "born")).alias("states")).write.parquet(folder)
    given = spark.read.parquet(folder).select("decade", "states")

    births = given.select("decade", F.inline("states")).groupBy("decade", "state").agg(F.sum("born").alias("births"))
    births = broadcast_if_small(births)

    def side(df: DataFrame, letter: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{letter}" for c in ("state", "born", "births") if c in df.columns})

    # The first state's share is looked up once for each name, not for each pair.
    first = given.select("decade", "states", F.inline("states").alias("state_a", "born_a")).join(side(births, "a"), ["decade", "state_a"])
    first = first.select("decade", "states", "state_a", (F.col("born_a") / F.col("births_a")).alias("share_a"))
    both = first.select("decade", "state_a", "share_a", F.inline("states").alias("state_b", "born_b")).where(F.col("state_a") < F.col("state_b"))
    both = both.join(side(births, "b"), ["decade", "state_b"])
    pair = ["decade", "state_a", "state_b"]
    smaller = F.least("share_a", F.col("born_b") / F.col("births_b"))
    alike = both.groupBy(*pair).agg(F.count("*").alias("shared_names"), F.sum(smaller).alias("overlap"))
    states = births.select("decade", "state")
    pairs = side(states, "a").join(side(states, "b"), "decade").where(F.col("state_a") < F.col("state_b"))
    return pairs.join(alike, pair, "left").fillna(0, ["shared_names", "overlap"])


def _same(left: Sequence[str], right: Sequence[str]):
    """Equality of columns, null equal to null."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def _look_up(df: DataFrame, found: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``found``, which holds each value of ``columns`` at most once."""
    names = [f"_found_{c}" for c in columns]
    found = found.withColumnsRenamed(dict(zip(columns, names, strict=True)))
    return df.join(found, _same(columns, names), "left").drop(*names)


def trace_reported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported row, traced back to the records.

    ``found`` tells whether a record equals it, ``source_number`` is the largest
    number recorded for its state, gender, year and name, and ``higher_records``
    counts the distinct records of its year with a larger number. Nulls are equal
    to each other; a row without a number has no ``higher_records``.

    The records are scanned against what is reported, which is broadcast if it is
    small. Of the higher ones only the count of each number is put in order.
    """
    records = tables.name_counts(spark, data_dir)
    reported = tables.reported_top_names(spark, data_dir)

    found = intersect_distinct(reported, records).withColumn("found", F.lit(True))

    asked = [f"_asked_{c}" for c in KEY]
    keys = broadcast_if_small(reported.select(*[F.col(c).alias(a) for c, a in zip(KEY, asked, strict=True)]).distinct())
    numbers = records.join(keys, _same(KEY, asked), "left_semi").groupBy(*KEY).agg(F.max(NUMBER).alias("source_number"))

    lowest = reported.where(F.col(NUMBER).isNotNull()).groupBy(F.col(YEAR).alias("_asked_year")).agg(F.min(NUMBER).alias("_lowest"))
    above = _same([YEAR], ["_asked_year"]) & (F.col(NUMBER) > F.col("_lowest"))
    higher = records.join(broadcast_if_small(lowest), above, "left_semi").distinct().groupBy(YEAR, NUMBER).agg(F.count("*").alias("held"))
    places = higher.union(reported.where(F.col(NUMBER).isNotNull()).select(YEAR, NUMBER, F.lit(0).cast("long")).distinct())
    before = Window.partitionBy(YEAR).orderBy(F.desc(NUMBER)).rowsBetween(Window.unboundedPreceding, -1)
    places = places.groupBy(YEAR, NUMBER).agg(F.sum("held").alias("held"))
    places = places.select(YEAR, NUMBER, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("higher_records"))

    traced = _look_up(_look_up(_look_up(reported, found, BIRTH_COLUMNS), numbers, KEY), places, [YEAR, NUMBER])
    return traced.select(*BIRTH_COLUMNS, F.coalesce("found", F.lit(False)).alias("found"), "source_number", "higher_records")
