"""The best-matching documents for each of many search items.

Documents are ranked by BM25 (``k1`` = 0.8, ``b`` = 0.9) in integers, so that equal documents have
equal scores everywhere. Two passes read the texts where they lie: one counts how many documents
hold each term of the items, the other ranks. Only counts and each task's best
documents leave a task.

Within a task, an item's terms are handled one after the other, the rarest first. Each
document that holds the term gets an accumulator, its score so far. Once all terms that are left
cannot lift a new document to the k-th best score, no more accumulators are created;
those that exist are still updated with every term, so their scores are exact and no
document is missed. The best scores of earlier documents of the task count as well, which
stops new accumulators sooner.

Items are handled in blocks of about ``ITEM_BYTES`` of text, so what is broadcast doesn't
grow with their number.

Defined cases: terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased; null texts have none; documents and items without terms find nothing; rows that
share an item's id are one item; every document row is ranked by itself, equal scores by
ascending id with a null id last; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summit.llm import textbytes

#: Bytes of item texts that are handled in one pass over the documents.
ITEM_BYTES = 32 << 20
#: Occurrences (of one term in one document) that a task ranks at a time.
BLOCK_POSTINGS = 2_000_000

_FOUND = "item_id long, doc_id long, score long"


class Items:
    """Search items as lists of terms, numbered by their hashes' order."""

    def __init__(self, ids: list, texts: pa.Array):
        numbers = {item: k for k, item in enumerate(dict.fromkeys(ids))}
        row = np.array([numbers[item] for item in ids], np.int64)
        item, term = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, last, data, offsets in textbytes.chunks(texts):
            hashes, begin = _terms(data, offsets)
            item.append(np.repeat(row[first:last], np.diff(begin)))
            term.append(hashes)
        self.ids = list(numbers)
        self.terms, number = np.unique(np.concatenate(term), return_inverse=True)
        pairs = np.unique(np.stack([np.concatenate(item), number]), axis=1)
        self.of_item = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(numbers)))) if numbers else []


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's terms begin."""
    data = textbytes.LOWER[data]
    starts, ends, begin = textbytes.words(data, offsets, textbytes.SEPARATORS)
    return textbytes.span_hashes(data, starts, ends), begin


def _postings(texts: pa.Array, terms: np.ndarray):
    """Yield (first row, terms of each text, and term, text and times of each occurrence of ``terms``)."""
    for first, _, data, offsets in textbytes.chunks(texts):
        hashes, begin = _terms(data, offsets)
        n = np.diff(begin)
        term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        wanted = terms[term] == hashes
        key, times = np.unique(term[wanted] * len(n) + np.repeat(np.arange(len(n)), n)[wanted], return_counts=True)
        yield first, n, key // len(n), key % len(n), times


def _statistics(batches, terms: np.ndarray):
    """Documents that hold each term; documents with a term count as term -1, their terms as -2."""
    holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
    for batch in batches:
        for _, n, term, _, _ in _postings(batch.column(0), terms):
            holders += np.bincount(term, minlength=len(terms))
            documents, total = documents + int((n > 0).sum()), total + int(n.sum())
    held = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [documents, total]))], ["term", "n"])


class _Ranking:
    """The best documents of a task for each item."""

    def __init__(self, items: Items, weights: np.ndarray, documents: int, total: int, best: int):
        self.items, self.weights, self.documents, self.total, self.best = items, weights, documents, total, best
        rarest_first = lambda terms: terms[np.argsort(-weights[terms], kind="stable")]
        self.order = [rarest_first(terms[weights[terms] > 0]) for terms in items.of_item]
        # Per item: scores, ids, and whether an id is null, best first.
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in items.ids]

    def _impacts(self, n: np.ndarray, doc: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each occurrence adds to a score for one unit of its term's weight."""
        kind = np.int64 if 90 * self.documents * int(n.max()) < 1 << 63 else object
        length = (10 + 90 * self.documents * n.astype(kind) // self.total).astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * length[doc])

    def add(self, ids: np.ndarray, nulls: np.ndarray, n: np.ndarray, term: np.ndarray, doc: np.ndarray, times: np.ndarray) -> None:
        """Rank some more documents; occurrences are given by term, document and number of times."""
        if not len(term):
            return
        order = np.argsort(term, kind="stable")
        term, doc = term[order], doc[order]
        impact = self._impacts(n, doc, times[order])
        held, begin = np.unique(term, return_index=True)
        ends = np.append(begin[1:], len(term))
        most = np.zeros(len(self.weights), np.int64)
        most[held] = np.maximum.reduceat(impact, begin) * self.weights[held]
        span = np.zeros((len(self.weights), 2), np.int64)
        span[held] = np.stack([begin, ends], axis=1)
        for item, terms in enumerate(self.order):
            terms = terms[most[terms] > 0]
            if len(terms):
                score = self._accumulate(item, terms, most[terms], span, doc, impact, len(ids))
                self._keep(item, score, ids, nulls)

    def _accumulate(self, item: int, terms: np.ndarray, most: np.ndarray, span: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
        """The scores of all documents that may be among the item's best; others have 0 or less than they are due."""
        score = np.zeros(documents, np.int64)
        left = np.cumsum(most[::-1])[::-1]
        before = self.found[item][0]
        least = before[-1] if len(before) == self.best else 0
        creating = True
        for k, term in enumerate(terms.tolist()):
            a, b = span[term]
            at, gain = doc[a:b], self.weights[term] * impact[a:b]
            if creating and k and documents > self.best:
                least = max(least, np.partition(score, -self.best)[-self.best])
            # With an equal score, a smaller id could still win.
            creating = creating and left[k] >= least
            if not creating:
                known = score[at] > 0
                at, gain = at[known], gain[known]
            score[at] += gain
        return score

    def _keep(self, item: int, score: np.ndarray, ids: np.ndarray, nulls: np.ndarray) -> None:
        at = np.flatnonzero(score)
        if len(at) > self.best:
            at = at[score[at] >= np.partition(score[at], -self.best)[-self.best]]
        scores, found, unnamed = (np.concatenate(pair) for pair in zip(self.found[item], (score[at], ids[at], nulls[at]), strict=True))
        order = np.lexsort((found, unnamed, -scores))[: self.best]
        self.found[item] = scores[order], found[order], unnamed[order]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _, _ in self.found]
        scores, ids, nulls = (np.concatenate([f[k] for f in self.found]) for k in range(3))
        items = [item for item, size in zip(self.items.ids, sizes, strict=True) for _ in range(size)]
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, mask=nulls), pa.array(scores)], ["item_id", "doc_id", "score"])


def _rank(batches, shared):
    """The task's best documents for each item."""
    ranking, waiting, size, documents = _Ranking(*shared.value), [], 0, 0

    def settle() -> None:
        ranking.add(*(np.concatenate(column) for column in zip(*waiting, strict=True)))
        waiting.clear()

    for batch in batches:
        ids, nulls = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
        for first, n, term, doc, times in _postings(batch.column(1), ranking.items.terms):
            rows = slice(first, first + len(n))
            waiting.append((ids[rows], nulls[rows], n, term, doc + documents, times))
            size, documents = size + len(term), documents + len(n)
            if size > BLOCK_POSTINGS:
                settle()
                size, documents = 0, 0
    if waiting:
        settle()
    yield ranking.rows()


def _best_of(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``best`` documents for each item."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES

    parts = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        asked = Items(table.column(0).to_pylist(), table.column(1).combine_chunks())
        if not len(asked.terms):
            continue
        terms = spark.sparkContext.broadcast(asked.terms)
        counted = texts.select("text").mapInArrow(lambda b, terms=terms: _statistics(b, terms.value), "term long, n long")
        counted = dict(zip(*counted.groupBy("term").agg(F.sum("n")).toArrow().to_pydict().values(), strict=True))
        documents, total = counted.pop(-1, 0), counted.pop(-2, 0)
        weights = np.zeros(len(asked.terms), np.int64)
        for term, holders in counted.items():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        shared = spark.sparkContext.broadcast((asked, weights, documents, total, best))
        parts.append(texts.mapInArrow(lambda b, shared=shared: _rank(b, shared), _FOUND))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Every task reports for every item, so the reports are thinned out in groups first.
    found = reduce(DataFrame.union, parts).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
    return _best_of(_best_of(found, best, "item_id", "salt"), best, "item_id").select("item_id", "rank", "doc_id", "score")
