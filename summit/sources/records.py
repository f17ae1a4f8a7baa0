"""Reading record files and tables with a fixed schema.

A reader given a schema silently fills a missing column with nulls and, for
some formats, coerces mistyped values. Record sources here are strict
instead: the files' own schema is read first (footers only, merged across
files in a distributed job when there are many) and every required field
must be present with the required type. The checked scan then returns the
fixed schema's columns in order, so Catalyst can still prune columns and
push filters into it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from summit.errors import SchemaMismatchError
from summit.schema import BIRTH_SCHEMA
from summit.sources.task_files import map_files, open_file, tasks_can_open


def schema_problems(found: T.StructType, required: T.StructType) -> list[str]:
    """What keeps ``found`` from holding every required field and type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in required.fields:
        if f.name not in have:
            problems.append(f"missing field {f.name!r}")
        elif have[f.name] != f.dataType:
            problems.append(f"field {f.name!r} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")
    return problems


def check_schema(found: T.StructType, required: T.StructType, source: str = "source") -> None:
    """Raise :class:`SchemaMismatchError` unless ``found`` holds every required field and type."""
    problems = schema_problems(found, required)
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))


# Arrow type names accepted in a Parquet file for each Spark type.
ARROW_TYPES = {
    "string": {"string", "large_string"},
    "bigint": {"int64"},
    "int": {"int32"},
    "double": {"double"},
    "boolean": {"bool"},
}


def _footer_problems(fields: dict[str, str], wanted: list[tuple[str, str]]) -> str:
    issues = []
    for name, spark_type in wanted:
        if name not in fields:
            issues.append(f"missing field {name!r}")
        elif spark_type in ARROW_TYPES and fields[name] not in ARROW_TYPES[spark_type]:
            issues.append(f"field {name!r} is {fields[name]}, not {spark_type}")
    return "; ".join(issues)


# Files whose schema is asked for at the same time where only Spark opens them.
_FOOTER_THREADS = 32


def per_file_problems(spark: SparkSession, files: list[str], required: T.StructType) -> DataFrame:
    """(path, found) for Parquet files lacking a required field or holding another type.

    Only footers are read: with pyarrow inside Spark tasks, so the work spreads over the
    cluster, or, on a file system that only Spark opens, by Spark's own schema
    reader, many files at a time.
    """
    wanted = [(f.name, f.dataType.simpleString()) for f in required.fields]

    def problems(path: str) -> str:
        import pyarrow.parquet as pq

        with open_file(path) as handle:
            return _footer_problems({f.name: str(f.type) for f in pq.read_schema(handle)}, wanted)

    if tasks_can_open(files):
        return map_files(spark, files, problems).where("found <> ''")
    with ThreadPoolExecutor(max_workers=_FOOTER_THREADS) as pool:
        schemas = pool.map(lambda f: spark.read.parquet(f).schema, files)
        found = [(f, "; ".join(schema_problems(s, required))) for f, s in zip(files, schemas, strict=True)]
    return spark.createDataFrame([row for row in found if row[1]], "path string, found string")


def check_files(spark: SparkSession, files: list[str], required: T.StructType) -> None:
    """Raise :class:`SchemaMismatchError` if a Parquet file does not fit; names the first few and counts all."""
    bad = per_file_problems(spark, files, required).cache()
    total = bad.count()
    if total:
        sample = "; ".join(f"{r.path}: {r.found}" for r in bad.limit(20).collect())
        raise SchemaMismatchError(f"{total} of {len(files)} files do not fit, for example: {sample}")
    bad.unpersist()


def read_records(spark: SparkSession, path: str | list[str], schema: T.StructType = BIRTH_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read typed records from Parquet or ORC files, failing on a schema mismatch.

    ``path`` may be a file, a folder, a glob or a list of them; a path that
    matches nothing raises. Returns exactly the fixed schema's columns, in
    its order. The schema merged from all files is checked, and of several
    Parquet files each one, so a single file without a field fails the read
    instead of giving nulls.
    """
    paths = [path] if isinstance(path, str) else list(path)
    found = spark.read.format(fmt).option("mergeSchema", "true").load(paths)
    check_schema(found.schema, schema, ", ".join(paths))
    files = found.inputFiles() if fmt == "parquet" else []
    if len(files) > 1:
        check_files(spark, files, schema)
    # The checked relation is the scan: its columns already have the fixed
    # types, so selecting them in order keeps pruning and pushdown intact.
    return found.select(*schema.fieldNames())


def read_table(spark: SparkSession, name_or_path: str, schema: T.StructType = BIRTH_SCHEMA) -> DataFrame:
    """Read a result table by catalog name, or from Parquet files at a path.

    A name known to the catalog is read with ``spark.table``; anything else is
    taken as a path. Either way the fixed schema is checked and its columns
    are returned in order, rows unchanged.
    """
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        df = spark.table(name_or_path)
        check_schema(df.schema, schema, name_or_path)
        return df.select(*schema.fieldNames())
    return read_records(spark, name_or_path, schema)
