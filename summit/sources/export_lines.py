"""Parsing raw lines of plain CSV exports back into typed records.

Exports written without quoting cannot be read reliably by a CSV reader: a
comma inside a name shifts the columns, some writers quoted every value,
some lines end in a carriage return. This parser works on the lines as
text, with Spark's string functions, and flags every line it cannot read as
exactly five well-formed values instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summit.functions.render import NULL_TEXT, header_line
from summit.schema import BIRTH_SCHEMA

# An integer field: an optional minus sign and decimal digits, nothing else.
_INTEGER = r"^-?[0-9]+\z"


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(_raw, 1, char_length(_raw) - 1)")).otherwise(line)


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Turn export lines into records with a ``valid`` flag.

    One trailing carriage return is removed; empty lines and header lines
    are skipped. Fields are the comma-separated pieces, kept exactly (no
    trimming or unquoting). A line is valid when it has five fields whose
    integer fields are ``null`` or decimal integers that fit 64 bits; its
    values then fill the record columns, ``null`` text becoming null. An
    invalid line keeps its other columns and has null record values. Input
    columns other than ``line_col`` are passed through first.
    """
    keep = [c for c in lines.columns if c != line_col]
    names = list(BIRTH_SCHEMA.fieldNames())
    types = {f.name: f.dataType.simpleString() for f in BIRTH_SCHEMA.fields}
    header = header_line(names)

    body = lines.select(*keep, F.col(line_col).alias("_raw"))
    body = body.select(*keep, _strip_one_cr(F.col("_raw")).alias("line"))
    body = body.where((F.col("line") != "") & (F.col("line") != header))
    body = body.select(*keep, F.split(F.col("line"), ",", -1).alias("_fields"))

    five = F.size("_fields") == len(names)
    valid = five
    values = {}
    for i, name in enumerate(names):
        text = F.get(F.col("_fields"), i)
        if types[name] == "bigint":
            value = F.expr(f"try_cast(get(_fields, {i}) AS BIGINT)")
            is_null = text == F.lit(NULL_TEXT)
            ok = is_null | (text.rlike(_INTEGER) & value.isNotNull())
            valid = valid & F.coalesce(ok, F.lit(False))
            values[name] = F.when(is_null, F.lit(None).cast("bigint")).otherwise(value)
        else:
            values[name] = F.when(text == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(text)
    body = body.withColumn("valid", valid)
    record = [F.when(F.col("valid"), values[n]).alias(n) for n in names]
    return body.select(*keep, *record, "valid")
