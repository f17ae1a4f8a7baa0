"""CSV sinks and readers.

Two formats are supported:

* **plain lines** (the default export): values joined by commas with no
  quoting, null written as ``null``, header first. Cheap and readable, but a
  comma inside a value makes the line ambiguous.
* **quoted CSV**: values holding a comma, quote or line break are quoted,
  quotes are doubled, surrounding spaces are kept, null is an empty unquoted
  field and empty text is ``""``, so any text reads back unchanged. (Quoting
  every value would not do: Spark then writes null as ``""`` too.)

A single-file export is written by one task after a shuffle to one
partition (the stage before it stays parallel) and then renamed to exactly
``<prefix>.csv``. That suits result-sized tables such as one winner per
group; large tables should use :func:`write_csv_folder`, which writes one
file per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summit.functions.render import delimited_line, header_line
from summit.sources import files

# Writer options of the quoted format: quote where needed, double embedded
# quotes, keep surrounding spaces, null as an unquoted empty field and empty
# text as a quoted empty field.
QUOTED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

# Reading the quoted format: an unquoted empty field is null and a quoted
# empty field is empty text. The reader maps unquoted empty fields to its
# ``nullValue`` and then turns every field equal to it into null, so that
# marker must differ from ``""``; a lone NUL character is used. Texts that start
# with NUL get one more when written and lose it when read, so none equals it.
READ_NULL_MARKER = "\u0000"

QUOTED_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Reader options of the plain format: no quote character, ``null`` is null.
PLAIN_READ_OPTIONS = {
    "header": "true",
    "quote": "",
    "nullValue": "null",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def _map_texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every string column."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    quoted = {name: F.col("`" + name.replace("`", "``") + "`") for name in df.columns}
    return df.select(*[change(c).alias(name) if name in texts else c for name, c in quoted.items()])


def _guard_nul(text: Column) -> Column:
    return F.when(text.startswith(READ_NULL_MARKER), F.concat(F.lit(READ_NULL_MARKER), text)).otherwise(text)


def _unguard_nul(text: Column) -> Column:
    return F.when(text.startswith(READ_NULL_MARKER), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def _single_file(spark: SparkSession, parts_dir: str, target: str) -> str:
    written = files.part_files(spark, parts_dir)
    if len(written) != 1:
        raise RuntimeError(f"expected one part file in {parts_dir}, found {len(written)}")
    files.rename(spark, written[0], target)
    files.drop_checksum_sidecar(spark, target)
    files.delete_own_folder(spark, parts_dir)
    return target


def write_single_csv(df: DataFrame, prefix: str, quoted: bool = False) -> str:
    """Write ``df`` as exactly one file ``<prefix>.csv``, header first; return its path.

    Plain mode writes the lines of :func:`~summit.functions.render.delimited_line`
    in any order after the header; quoted mode uses the quoted format. Empty
    input gives a file holding the header alone. The file must not exist yet.
    """
    spark = df.sparkSession
    target = f"{prefix}.csv"
    if files.exists(spark, target):
        raise FileExistsError(target)
    parts_dir = f"{prefix}.csv-parts-{uuid.uuid4().hex}"
    if quoted:
        _map_texts(df, _guard_nul).repartition(1).write.options(**QUOTED_OPTIONS).option("maxRecordsPerFile", 0).csv(parts_dir)
        written = files.part_files(spark, parts_dir)
        if not written or (len(written) == 1 and _is_empty_file(spark, written[0])):
            # Empty input may leave no rows and no header; write the header alone.
            files.delete_own_folder(spark, parts_dir)
            _header_only(spark, df.columns, parts_dir)
    else:
        # The rendering stays parallel; the lines then meet in one partition,
        # where a tag puts the header first.
        header = spark.createDataFrame([(header_line(df.columns), 0)], "value string, place int")
        body = df.select(delimited_line(df.columns).alias("value"), F.lit(1).alias("place"))
        lines = header.unionAll(body).repartition(1).sortWithinPartitions("place").select("value")
        # A session-wide file size limit must not split the one file.
        lines.write.option("maxRecordsPerFile", 0).text(parts_dir)
    return _single_file(spark, parts_dir, target)


def _is_empty_file(spark: SparkSession, path: str) -> bool:
    fs, p = files._jvm_path(spark, path)
    return fs.getFileStatus(p).getLen() == 0


def _quote_if_needed(name: str) -> str:
    if any(ch in name for ch in ',"\r\n') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def _header_only(spark: SparkSession, columns: list[str], parts_dir: str) -> None:
    header = ",".join(_quote_if_needed(c) for c in columns)
    spark.createDataFrame([(header,)], "value string").repartition(1).write.text(parts_dir)


def write_csv_folder(df: DataFrame, folder: str, max_records_per_file: int | None = None) -> str:
    """Write ``df`` as a folder of quoted CSV files, one or more per task, header in each."""
    writer = _map_texts(df, _guard_nul).write.options(**QUOTED_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(folder)
    return folder


def read_csv(spark: SparkSession, path: str, schema: T.StructType, quoted: bool = True) -> DataFrame:
    """Read CSV files written by this module with a fixed schema.

    The header must name the schema's fields; a row with too few values or a
    value of the wrong type fails the read instead of becoming null.
    """
    options = QUOTED_READ_OPTIONS if quoted else PLAIN_READ_OPTIONS
    rows = spark.read.options(**options).schema(schema).csv(path)
    return _map_texts(rows, _unguard_nul) if quoted else rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of a file or folder, one row each, as ``line``."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def file_lines_with_header_flag(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Lines of a plain export with ``is_header`` marking the header line.

    The header is recognised by its text. A data line cannot equal it when
    any column is not a string, because such values render as digits or
    ``null``, neither of which occurs in a header of field names.
    """
    header = header_line(columns)
    return read_lines(spark, path).select("line", (F.col("line") == F.lit(header)).alias("is_header"))
