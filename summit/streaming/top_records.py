"""The top record per group, kept up to date as record files arrive.

Records are read as a file stream with the fixed schema. The state is the
current winner of each group (one row per group, never the records), held
in Spark's state store and restored from the checkpoint location after a
failure. Each micro-batch writes a new version of the table of winners, which
readers see once it is complete; with ``trigger(availableNow=True)`` the query
processes what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from summit.schema import BIRTH_SCHEMA
from summit.sources import files
from summit.sources.records import check_files


def streaming_top_records(
    spark: SparkSession,
    source_dir: str,
    keys: Sequence[str] = ("year",),
    measure: str = "number",
    schema: T.StructType = BIRTH_SCHEMA,
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the current winner per group.

    Same ranking as the batch operator: the largest measure, nulls lowest,
    ties to the greatest remaining columns in schema order. The streaming
    aggregate keeps one struct per group and combines each micro-batch
    map-side before updating the state. ``file_pattern`` (a glob on file
    names, such as ``part-*.parquet``) picks the record files when the
    watched folder holds other files too. ``max_files_per_batch`` bounds a
    micro-batch, so a large backlog is worked off in steps of known size.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    records = reader.load(source_dir)
    keys = list(keys)
    rest = [c for c in schema.fieldNames() if c not in keys and c != measure]
    best = records.groupBy(*keys).agg(F.max(F.struct(F.col(measure), *[F.col(c) for c in rest])).alias("_best"))
    out = [F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in schema.fieldNames()]
    return best.select(*out)


def current_winners(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete table of winners; empty before the first one."""
    newest = files.newest_version(spark, output_dir)
    return spark.read.parquet(newest) if newest else spark.createDataFrame([], BIRTH_SCHEMA)


def run_top_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_location: str,
    keys: Sequence[str] = ("year",),
    measure: str = "number",
    available_now: bool = True,
    file_pattern: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream; each micro-batch writes the full table of winners as Parquet.

    :func:`current_winners` reads the newest version; older ones are kept. A
    file that lacks a field or holds another type stops the query before
    winners that depend on it are written.

    ``checkpoint_location`` must be on storage shared by the cluster; it
    holds the offsets and the per-group state, so a restarted query resumes
    where it stopped.
    """

    checked: set[str] = set()

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        arrived = spark.read.parquet(source_dir, pathGlobFilter=file_pattern).inputFiles()
        new = [f for f in arrived if f not in checked]
        if new:
            check_files(spark, new, BIRTH_SCHEMA)
            checked.update(new)
        batch.write.parquet(files.next_version(output_dir, files.newest_version(spark, output_dir)))

    writer = (
        streaming_top_records(
            spark, source_dir, keys, measure, file_pattern=file_pattern, max_files_per_batch=max_files_per_batch
        )
        .writeStream.outputMode("complete")
        .foreachBatch(write_winners)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
