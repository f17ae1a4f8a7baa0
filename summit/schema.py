"""The record shape of the baby-name tables.

One record is how many babies of one gender, born in one state and year, got
one first name. Field order matters: the CSV header, the rendered lines and
the positional set operations all follow it.
"""

from pyspark.sql import types as T

# The five record fields, in schema order, with their types.
BIRTH_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("number", T.LongType(), True),
    ]
)

BIRTH_COLUMNS = tuple(f.name for f in BIRTH_SCHEMA.fields)

# The label used when records are logged as labelled text.
BIRTH_LABEL = "Birth"

# Grouping key and measure of the flagship question: the top name per year.
YEAR = "year"
NUMBER = "number"
