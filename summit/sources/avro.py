"""Reading typed records from Avro container files.

The Avro data source of Spark is an optional module. When it is on the
classpath (``spark.read.format("avro")``) it is used directly. Otherwise the
records are decoded by Avro's own ``AvroAsTextInputFormat`` inside the
executors, one JSON text per record, and parsed by Spark's JSON reader with
the fixed schema. That route moves records through Python once, so deploy
the Avro module for large inputs.

Either way the reader is strict, because a plain schema-on-read fills a
missing field with nulls:

* every named path must match files, and every file must end in ``.avro``
  (the input format would silently skip any other file);
* every file's writer schema, read from its header, must hold each required
  field with a matching type (``int`` is accepted for ``long``, as Avro's
  own schema resolution promotes it), optionally in a union with ``null``;
* every file must end where a block of records ends.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summit.errors import MissingInputError, SchemaMismatchError, TruncatedFileError
from summit.schema import BIRTH_SCHEMA
from summit.sources.files import list_files
from summit.sources.task_files import map_files, open_file, tasks_can_open

# Avro primitive types accepted for each Spark type of a required field.
ACCEPTED_AVRO_TYPES = {
    "string": {"string"},
    "bigint": {"long", "int"},
    "int": {"int"},
    "double": {"double", "float", "long", "int"},
    "boolean": {"boolean"},
}

# Length of the marker that ends the header and each block of an Avro file.
SYNC_BYTES = 16

# Holds a record's path among its fields. Avro allows no space in the name of a field.
_PATH_KEY = "file path"

_CUT_OFF = "ends within a block of records"
_NO_HEADER = "no Avro header"

# Headers that the JVM reads at a time, where tasks cannot open the files.
_HEADER_THREADS = 16


def _avro_type_name(avro_type) -> set[str]:
    """The primitive type names a field may hold (nulls of unions dropped)."""
    if isinstance(avro_type, str):
        return {avro_type}
    if isinstance(avro_type, list):
        names: set[str] = set()
        for branch in avro_type:
            names |= _avro_type_name(branch)
        names.discard("null")
        return names
    if isinstance(avro_type, dict):
        return _avro_type_name(avro_type.get("type"))
    return set()


def check_avro_schema(writer_schema: str, required: T.StructType, source: str) -> None:
    """Raise unless the writer schema (Avro JSON) holds every required field and type."""
    parsed = json.loads(writer_schema)
    fields = {f["name"]: _avro_type_name(f["type"]) for f in parsed.get("fields", [])}
    problems = []
    for f in required.fields:
        wanted = ACCEPTED_AVRO_TYPES.get(f.dataType.simpleString(), {f.dataType.simpleString()})
        if f.name not in fields:
            problems.append(f"missing field {f.name!r}")
        elif not fields[f.name] or not fields[f.name] <= wanted:
            problems.append(f"field {f.name!r} is {sorted(fields[f.name])}, not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))


def writer_schema(spark: SparkSession, path: str) -> str:
    """The writer schema stored in one Avro file's header, as JSON text.

    Raises if the file was cut off. The header and every block end in the same
    sync marker, so a whole file ends in it too; Hadoop's input format would take
    a block that is not whole for the end of the file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    location = jvm.org.apache.hadoop.fs.Path(path)
    source = jvm.org.apache.avro.mapred.FsInput(location, conf)
    reader = jvm.org.apache.avro.file.DataFileReader.openReader(source, jvm.org.apache.avro.generic.GenericDatumReader())
    stream = location.getFileSystem(conf).open(location)
    try:
        markers = []
        for end in (reader.previousSync(), source.length()):
            stream.seek(end - SYNC_BYTES)
            markers.append(bytes(stream.readNBytes(SYNC_BYTES)))
        if markers[0] != markers[1]:
            raise TruncatedFileError(f"{path} {_CUT_OFF}")
        return reader.getSchema().toString()
    finally:
        stream.close()
        reader.close()


def _stored_number(stream) -> int:
    """A whole number as Avro stores it: seven bits a byte, the sign in the lowest bit."""
    value, shift = 0, 0
    while True:
        byte = stream.read(1)[0]
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return value >> 1 ^ -(value & 1)


def read_header(stream) -> tuple[str, bytes]:
    """The writer schema and the marker in the header of an Avro file."""
    if stream.read(4) != b"Obj\x01":
        raise ValueError("not an Avro file")
    fields = {}
    while count := _stored_number(stream):
        if count < 0:
            _stored_number(stream)  # the size in bytes, for readers that skip it
        for _ in range(abs(count)):
            name = stream.read(_stored_number(stream))
            fields[name] = stream.read(_stored_number(stream))
    return fields[b"avro.schema"].decode(), stream.read(SYNC_BYTES)


def file_problem(path: str, schema: T.StructType) -> str:
    """Why an Avro file cannot be read with ``schema``, or nothing. Reads its header and its end."""
    with open_file(path) as stream:
        try:
            found, marker = read_header(stream)
        except (ValueError, IndexError, KeyError):
            return f"{_NO_HEADER} in {path}"
        stream.seek(stream.size() - SYNC_BYTES)
        if stream.read(SYNC_BYTES) != marker:
            return f"{path} {_CUT_OFF}"
    try:
        check_avro_schema(found, schema, path)
    except SchemaMismatchError as problem:
        return str(problem)
    return ""


def check_avro_files(spark: SparkSession, files: list[str], schema: T.StructType) -> None:
    """Raise unless all files are whole and hold ``schema``'s fields.

    The files are looked at in Spark tasks, or from Spark's driver on a file
    system that only the JVM opens.
    """
    if not tasks_can_open(files):
        with ThreadPoolExecutor(max_workers=_HEADER_THREADS) as pool:
            for f, found in zip(files, pool.map(lambda f: writer_schema(spark, f), files), strict=True):
                check_avro_schema(found, schema, f)
        return
    bad = map_files(spark, files, lambda path: file_problem(path, schema)).where("found <> ''").limit(20).collect()
    if bad:
        text = "; ".join(row.found for row in bad)
        raise (TruncatedFileError if _CUT_OFF in text or _NO_HEADER in text else SchemaMismatchError)(text)


def read_avro(spark: SparkSession, path: str | list[str], schema: T.StructType = BIRTH_SCHEMA, path_col: str | None = None) -> DataFrame:
    """Read typed records from Avro files with a fixed schema, strictly.

    ``path`` may be a file, a folder, a glob or a list of them. Returns the
    schema's columns in order, every record unchanged. With ``path_col``, a last
    column of that name holds the path of each record's file.
    """
    patterns = [path] if isinstance(path, str) else list(path)
    files: list[str] = []
    for pattern in patterns:
        files += list_files(spark, pattern)
    skipped = [f for f in files if not f.endswith(".avro")]
    if skipped:
        raise MissingInputError(f"not read as Avro (name must end in .avro): {len(skipped)} of {len(files)} files, for example {skipped[0]}")
    check_avro_files(spark, files, schema)

    try:
        native = spark.read.format("avro").schema(schema).load(files)
        return native.select(*schema.fieldNames(), *([F.col("_metadata.file_path").alias(path_col)] if path_col else []))
    except AnalysisException as exc:
        if "Failed to find data source" not in str(exc):
            raise
    texts = _record_texts(spark, files, with_path=path_col is not None)
    fields = schema if path_col is None else T.StructType([*schema.fields, T.StructField(_PATH_KEY, T.StringType())])
    records = spark.read.schema(fields).option("mode", "FAILFAST").json(texts)
    return records.select(*schema.fieldNames(), *([F.col(f"`{_PATH_KEY}`").alias(path_col)] if path_col else []))


def _record_texts(spark: SparkSession, files: list[str], with_path: bool = False) -> RDD:
    """The records of Avro files as JSON texts, on request with the path of the record's file.

    All files are one input, however many there are. A partition holds records of one
    file only, so the partition tells the path.
    """
    text = "org.apache.hadoop.io.Text"
    records = spark.sparkContext.hadoopFile(",".join(files), "org.apache.avro.mapred.AvroAsTextInputFormat", text, text)
    if not with_path:
        return records.keys()
    paths = spark.sparkContext.broadcast([p.inputSplit().value().getPath().toString() for p in records._jrdd.partitions()])

    def add_path(partition, pairs):
        end = f", {json.dumps(_PATH_KEY)}: {json.dumps(paths.value[partition])}}}"
        return (record[:-1] + end for record, _ in pairs)

    return records.mapPartitionsWithIndex(add_path)
