"""Bottom-k fingerprints of documents, from built-in SQL functions alone.

A text is the set of its five-word shingles; its sketch holds the ``k`` smallest
distinct hashes of them, in ascending order. Sketches of parts merge into the
sketch of the whole, and two sketches estimate how alike two texts are, how
much of one lies in the other, and how many distinct shingles a text has. A text
with fewer than ``k`` distinct shingles is held exactly. With the default of 64
hashes the standard error of a resemblance is at most 0.0625.

Defined cases: letter case is ignored and words lie between ASCII white space; a
text with one to four words is one shingle; a null or empty text has an empty
sketch; two empty sketches are alike (1.0), an empty and another one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 64

_SPACE = " \t\n\x0b\f\r"


def with_sketch(df: DataFrame, text_col: str, sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with the sketch (array of long) of a text column."""
    # Each step is a column of its own: it is used several times in the next one.
    words, runs = f"{sketch_col}_words", f"{sketch_col}_runs"
    text = F.btrim(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_SPACE))
    hashed = F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    df = df.withColumn(words, F.when(text != "", hashed).otherwise(F.array().cast("array<bigint>")))
    run = lambda x, i: F.xxhash64(x, *[F.get(words, i + j) for j in range(1, SHINGLE_WORDS)])
    df = df.withColumn(runs, F.transform(words, run))
    whole = F.slice(runs, F.lit(1), F.greatest(F.size(runs) - (SHINGLE_WORDS - 1), F.lit(1)))
    return df.withColumn(sketch_col, F.slice(F.sort_array(F.array_distinct(whole)), 1, k)).drop(words, runs)


def merge_sketches(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    both = merge_sketches(a, b, k)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(sketch: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def containment(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1.0 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def fingerprint(sketch: str | Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
