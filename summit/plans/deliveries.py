"""Jobs over record files that are delivered one after the other.

Files are Avro containers named by the number of their delivery (``17.avro``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summit.operators.groups import top_per_group
from summit.operators.load_check import compare_keys, count_kinds
from summit.schema import BIRTH_COLUMNS, BIRTH_SCHEMA, NUMBER, YEAR
from summit.session import checkpoint_dir
from summit.sources import files
from summit.sources.avro import read_avro

KEY = [c for c in BIRTH_COLUMNS if c != NUMBER]


def _delivery_number(path: str) -> Column:
    """The number in the name of each record's file, searched for in the name only, since paths are long."""
    return F.regexp_extract(F.substring_index(path, "/", -1), r"([0-9]+)\.avro$", 1).cast("long")


def corrected_winners(spark: SparkSession, table: str) -> DataFrame:
    """The current top record of each year, as :func:`take_in_files` left it."""
    latest = files.newest_version(spark, table, "/winners")
    if latest is None:
        return spark.createDataFrame([], BIRTH_SCHEMA).withColumn("file_id", F.lit(None).cast("long"))
    return spark.read.parquet(f"{latest}/winners")


def take_in_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Take in the Avro files of ``folder`` that ``table`` has not seen; return the winners.

    A later file's number replaces an earlier one for the same (state, gender,
    year, name), even by null; within a file the largest number counts. So the
    order in which files are taken in does not matter. All new files are merged
    at once into a new version of the table, which readers see once it is complete;
    a run that fails leaves the version before it. Old versions are kept. One job at
    a time may write.
    """
    latest = files.newest_version(spark, table, "/winners")
    seen = {r[0] for r in spark.read.parquet(f"{latest}/files").collect()} if latest else set()
    paths = {int(p.rsplit("/", 1)[1].removesuffix(".avro")): p for p in files.list_files(spark, folder)}
    new = sorted(paths.keys() - seen)
    if new:
        records = read_avro(spark, [paths[i] for i in new], path_col="path")
        records = records.select(*BIRTH_COLUMNS, _delivery_number("path").alias("file_id"))
        if latest:
            records = records.unionByName(spark.read.parquet(f"{latest}/counts"))
        newest = F.max(F.struct("file_id", NUMBER)).alias("newest")
        counts = records.groupBy(*KEY).agg(newest).select(*KEY, f"newest.{NUMBER}", "newest.file_id")
        latest = files.next_version(table, latest)
        counts.write.parquet(f"{latest}/counts")
        spark.createDataFrame([(i,) for i in sorted(seen.union(new))], "file_id long").write.parquet(f"{latest}/files")
        columns = [*BIRTH_COLUMNS, "file_id"]
        top_per_group(spark.read.parquet(f"{latest}/counts").select(*columns), [YEAR], NUMBER).write.parquet(f"{latest}/winners")
    return corrected_winners(spark, table)


def record_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Take in the Avro files of ``folder`` that ``table`` has not seen; return the history of all counts.

    A count is the largest number that a file holds for a (state, gender, year, name),
    null if it has none. One row per count and period: it stands from ``from_file``
    until ``to_file`` brings another one, or to this day if that is null. Files must
    arrive in ascending order. New files are merged with the standing counts only,
    into a new version of the table, which readers see once it is complete.
    """
    latest = files.newest_version(spark, table, "/files")
    seen = {r[0] for r in spark.read.parquet(f"{latest}/files").collect()} if latest else set()
    paths = {int(p.rsplit("/", 1)[1].removesuffix(".avro")): p for p in files.list_files(spark, folder)}
    new = sorted(paths.keys() - seen)
    if new and seen and new[0] < max(seen):
        raise ValueError(f"file {new[0]} arrived after file {max(seen)}, whose counts are already in the history")
    if new:
        records = read_avro(spark, [paths[i] for i in new], path_col="path")
        counts = records.groupBy(*KEY, _delivery_number("path").alias("from_file")).agg(F.max(NUMBER).alias(NUMBER))
        past = spark.read.parquet(f"{latest}/history") if latest else None
        if past is not None:
            counts = counts.unionByName(past.where("to_file is null").drop("to_file"))
        own = Window.partitionBy(*KEY).orderBy("from_file")
        before = F.lag(F.struct(NUMBER)).over(own)
        changes = counts.withColumn("changed", ~before.eqNullSafe(F.struct(NUMBER))).where("changed")
        history = changes.select(*BIRTH_COLUMNS, "from_file", F.lead("from_file").over(own).alias("to_file"))
        if past is not None:
            history = history.unionByName(past.where("to_file is not null"))
        latest = files.next_version(table, latest)
        history.write.parquet(f"{latest}/history")
        spark.createDataFrame([(i,) for i in sorted(seen.union(new))], "file_id long").write.parquet(f"{latest}/files")
    if latest is None:
        return spark.createDataFrame([], BIRTH_SCHEMA).select("*", *[F.lit(None).cast("long").alias(c) for c in ("from_file", "to_file")])
    return spark.read.parquet(f"{latest}/history")


def check_load(delivered: DataFrame, loaded: DataFrame, report: str, view: str | None = None) -> DataFrame:
    """Per state, how many delivered keys reached ``loaded`` unchanged.

    The missing and changed keys are written to the folder ``report`` with both numbers.
    With ``view``, that table can be read by this name for as long as the session lasts.
    """
    checkpoint_dir(loaded.sparkSession)
    compared = compare_keys(delivered, loaded, KEY, NUMBER)
    # Keys that are not listed are counted at once, so that only the differences are stored.
    columns = [*KEY, "delivered", "loaded"]
    listed = F.col("kind").isin("missing", "changed")
    details = [F.when(listed, F.col(c)).alias(c) for c in columns if c != "state"]
    found = compared.groupBy("state", *details, "kind").agg(F.count("*").alias("keys")).checkpoint()
    found.where(listed).select(*columns, "kind").write.parquet(report)
    if view is not None:
        loaded.sparkSession.read.parquet(report).createOrReplaceTempView(view)
    return count_kinds(found, "state", "keys")
