"""Rendering rows as text: delimited lines, labelled text and JSON objects.

All three are built from Spark's own string functions, so rendering stays
inside whole-stage code generation; the templates are derived from the
DataFrame's schema, never hand-written per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text a missing value renders as in delimited lines and labelled text.
NULL_TEXT = "null"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def delimited_line(columns: Sequence[str], sep: str = ",") -> Column:
    """Join the columns' values with ``sep``: no quoting or escaping.

    Integers render in decimal and a null as the text ``null``, so no value
    is skipped and columns never shift. A separator inside a value is written
    as is, which makes such lines unreadable as CSV; use the quoted CSV sink
    when the text must read back.
    """
    return F.concat_ws(sep, *[_text(F.col(c)) for c in columns])


def labelled_text(schema: T.StructType, label: str, columns: Sequence[str] | None = None) -> Column:
    """Render ``Label{a='x', n=1}``: strings single-quoted, other values bare.

    Strings are not escaped; a null string shows as ``'null'`` and a null
    number as ``null``, the way a record's text form prints them.
    """
    names = list(columns) if columns is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    parts: list[Column] = []
    for i, name in enumerate(names):
        quoted = isinstance(types[name], T.StringType)
        prefix = ("{" if i == 0 else ", ") + name + "=" + ("'" if quoted else "")
        suffix = "'" if quoted else ""
        parts += [F.lit(prefix), _text(F.col(name)), F.lit(suffix)]
    return F.concat(F.lit(label), *parts, F.lit("}"))


def json_object(columns: Sequence[str]) -> Column:
    """Render the columns as one compact JSON object that keeps null fields.

    Keys follow the given order, strings are JSON-escaped (quote, backslash,
    control characters) and integers are JSON numbers.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return F.to_json(row, {"ignoreNullFields": "false"})


def to_delimited(df: DataFrame, sep: str = ",", alias: str = "line") -> DataFrame:
    """One ``line`` per row, values joined in schema order (see :func:`delimited_line`)."""
    return df.select(delimited_line(df.columns, sep).alias(alias))


def to_labelled(df: DataFrame, label: str, alias: str = "text") -> DataFrame:
    """One labelled ``text`` per row (see :func:`labelled_text`)."""
    return df.select(labelled_text(df.schema, label).alias(alias))


def to_json_lines(df: DataFrame, alias: str = "json") -> DataFrame:
    """One JSON object per row, null fields kept (see :func:`json_object`)."""
    return df.select(json_object(df.columns).alias(alias))


def header_line(columns: Sequence[str], sep: str = ",") -> str:
    """The header of a delimited export: the field names joined by ``sep``."""
    return sep.join(columns)
