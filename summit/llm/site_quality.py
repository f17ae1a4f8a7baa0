"""Judge documents by their text and by the company they keep.

A classifier gives each text a probability of being good. Documents of one host,
and of one path on it, tend to be alike, so these probabilities are combined in a
hierarchical empirical Bayes model: each host's mean is shrunk towards the mean of
all documents, and each path's mean towards its host's. How strongly follows from
the data: from the spread of documents within groups against that between groups.
A group with few documents says little and stays near its parent. A document's
odds are then moved by how its path differs from the mean, judged by the other
documents there.

Group sums are grouped aggregations; the only data that pass through the driver are
the bounded sample that fits the classifier and a few totals.

Defined cases: null and empty texts are scored like other texts without words; a
null host or path is a group of its own; repeated rows count as documents;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summit.llm import logistic, textbytes
from summit.session import checkpoint_dir

_SIGNS = textbytes.SEPARATORS & ~textbytes.SPACES
_DIGITS, _CAPITALS, _STOPS = (np.isin(np.arange(256), list(chars)) for chars in (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,\n"))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shape of each text: shares of signs, digits and capitals, length and repetition of words."""

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets])

    starts, ends, begin = textbytes.words(data, offsets)
    n_words = np.diff(begin)
    row = np.repeat(np.arange(len(n_words)), n_words)
    pairs = np.unique((row << 32) | (textbytes.span_hashes(data, starts, ends) >> np.uint64(32)).astype(np.int64))
    distinct = np.bincount(pairs >> 32, minlength=len(n_words))
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(n_words, 1)
    shares = np.column_stack(
        [
            count(_SIGNS & ~_STOPS) / words,
            count(_STOPS) / words,
            count(_DIGITS) / size,
            count(_CAPITALS) / size,
            np.log1p(n_words) / 10,
            distinct / words / np.minimum(1, 3 / np.log(words + 19)),
            np.bincount(row, ends - starts, len(n_words)) / words / 10,
        ]
    )
    shares = np.minimum(shares, 3)
    return np.column_stack([shares, np.sqrt(shares), shares**2])


def fit_quality(sample: DataFrame, label: str = "quality", text_col: str = "text") -> np.ndarray:
    """Weights of the text classifier, from a bounded sample with a 0/1 label."""

    def features(batches):
        for batch in batches:
            for first, last, data, offsets in textbytes.chunks(batch.column(0)):
                x = text_features(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(first, last - first)], ["x", "y"])

    table = sample.select(text_col, F.coalesce(F.col(label).cast("double"), F.lit(0.0)).alias("y")).mapInArrow(features, "x array<double>, y double").toArrow()
    if not table.num_rows:
        return np.zeros(text_features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1] + 1)
    x, _ = logistic.flat_lists(table.column("x"))
    return logistic.fit(x.reshape(table.num_rows, -1), table.column("y").to_numpy(), ridge=0.01, steps=40)


def _log_odds(p: str | Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p if isinstance(p, Column) else F.col(p)))
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, parent: Column) -> float:
    """Documents that a parent's mean is worth: variance within groups over variance between them."""
    within, between = F.sum("squares") - F.sum(F.col("total") ** 2 / F.col("n")), F.sum(F.col("n") * (F.col("total") / F.col("n") - parent) ** 2)
    row = groups.agg(within.alias("w"), between.alias("b"), F.sum("n").alias("n"), F.count("*").alias("g"), F.sum(F.col("n").cast("double") ** 2).alias("n2")).first()
    if not row.n or row.g < 2:
        return 1e12
    inside = max(row.w, 1e-9) / max(row.n - row.g, 1)
    return min(1e12, inside / max((row.b - (row.g - 1) * inside) / max(row.n - row.n2 / row.n, 1e-9), 1e-12))


def judge_documents(docs: DataFrame, weights: np.ndarray, host: str | Column, path: str | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, host, path, text_quality, site_quality, quality) for each document.

    ``text_quality`` is the classifier's probability, ``site_quality`` the shrunken mean
    of the other documents of its path, and ``quality`` both combined.
    """
    checkpoint_dir(docs.sparkSession)

    def score(batches):
        for batch in batches:
            for first, last, data, offsets in textbytes.chunks(batch.column(3)):
                part = batch.slice(first, last - first)
                p = logistic.predict(text_features(data, offsets), weights)
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), part.column(1), part.column(2), pa.array(p)], ["doc_id", "host", "path", "p"])

    named = lambda c, name: (F.col(c) if isinstance(c, str) else c).cast("string").alias(name)
    rows = docs.select(id_col, named(host, "host"), named(path, "path"), text_col)
    scored = rows.mapInArrow(score, "doc_id long, host string, path string, p double").checkpoint()

    sums = [F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares")]
    mean = scored.agg(F.avg("p")).first()[0] or 0.5
    paths = scored.groupBy("host", "path").agg(*sums)
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    worth = _shrinkage(hosts, F.lit(mean))
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("total") + worth * mean) / (F.col("n") + worth)).alias("host_mean"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    worth = _shrinkage(paths, F.col("host_mean"))
    paths = paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "n", "total", "host_mean")

    joined = scored.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    others = (F.col("total") - F.col("p") + worth * F.col("host_mean")) / (F.col("n") - 1 + worth)
    odds = _log_odds("p") + _log_odds("site_quality") - _log_odds(F.lit(mean))
    return joined.withColumn("site_quality", others).select("doc_id", "host", "path", F.col("p").alias("text_quality"), "site_quality", (1 / (1 + F.exp(-odds))).alias("quality"))
