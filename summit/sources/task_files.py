"""Opening single files from within Spark tasks, without the JVM."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

# File systems that pyarrow opens by itself.
ARROW_SCHEMES = ("file", "s3", "s3a", "s3n", "gs")


def tasks_can_open(files: Iterable[str]) -> bool:
    """Whether pyarrow reaches all of these paths."""
    return all(f.split(":")[0] in ARROW_SCHEMES for f in files)


def open_file(path: str):
    """A file opened for random access; only what is read is fetched."""
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return system.open_input_file(inner)


def map_files(spark: SparkSession, files: list[str], describe: Callable[[str], str]) -> DataFrame:
    """(path, found) with ``describe`` of each path, computed in tasks that take a few files each."""

    def run(batches):
        for frame in batches:
            yield frame.assign(found=[describe(path) for path in frame["path"]])

    slices = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(slices)
    return paths.mapInPandas(run, "path string, found string")
