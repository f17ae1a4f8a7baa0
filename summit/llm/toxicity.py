"""Predict toxicity with a classifier chain over distinct words.

The categories are predicted one after the other. Each has a linear (logistic)
model over the distinct words of a text, and every later model also gets the
earlier categories' probabilities. In training these come from models that did
not see the document (out-of-fold predictions), so later models learn how far
earlier ones can be trusted on new texts.

Words are hashed to 2**18 numbers; each model uses those most strongly tied to its
category. Models are fitted on a bounded sample of labelled documents
(``sample_rows``) and applied to all of them.

Defined cases: a null or empty text has no words and gets the probabilities that
the constants give; repeated rows are scored alike; an empty table gives an empty
result. Without any labelled row, or with one label only, probabilities are flat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.llm import logistic, textbytes

WORD_BITS = 18


def _distinct_words(texts: pa.Array):
    """Yield (first row, number of texts, sorted pairs text << WORD_BITS | word) for runs of texts."""
    for first, last, data, offsets in textbytes.chunks(texts):
        data = textbytes.LOWER[data]
        starts, ends, begin = textbytes.words(data, offsets, textbytes.SEPARATORS)
        word = (textbytes.span_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        yield first, last - first, np.repeat(np.arange(last - first), np.diff(begin)) << WORD_BITS | word


@dataclass
class ChainModel:
    """For each category in turn: the words its model uses, and its weights."""

    categories: list[str]
    words: list[np.ndarray]
    weights: list[np.ndarray]

    def score(self, pairs: np.ndarray, n: int) -> np.ndarray:
        """Probabilities (text, category) for ``n`` texts given as text-word pairs."""
        used = np.zeros(1 << WORD_BITS, bool)
        for words in self.words:
            used[words] = True
        pairs = np.unique(pairs[used[pairs & ((1 << WORD_BITS) - 1)]])
        text, word = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
        earlier = np.zeros((n, 0))
        for words, weights in zip(self.words, self.weights, strict=True):
            of_word = np.zeros(1 << WORD_BITS)
            of_word[words] = weights[: len(words)]
            total = np.bincount(text, of_word[word], n) + logistic.logit(earlier) @ weights[len(words) : -1] + weights[-1]
            earlier = np.column_stack([earlier, logistic.sigmoid(total)])
        return earlier


def _choose_words(text: np.ndarray, word: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` words whose presence is most strongly tied to ``y`` (largest z score)."""
    inside = np.bincount(word, y[text], 1 << WORD_BITS)
    all_ = np.bincount(word, minlength=1 << WORD_BITS)
    share = (y.sum() + 1) / (len(y) + 2)
    score = np.abs(inside - all_ * share) / np.sqrt(all_ * share * (1 - share) + 1)
    best = np.argsort(-score, kind="stable")[:n]
    return best[all_[best] > 0]


def fit_chain(sample: DataFrame, categories: list[str], text_col: str = "text", words: int = 256, folds: int = 3) -> ChainModel:
    """Fit a chain on a bounded sample with a 0/1 column for each category."""

    def features(batches):
        for batch in batches:
            for first, n, pairs in _distinct_words(batch.column(0)):
                pairs = np.unique(pairs)
                sizes = np.bincount(pairs >> WORD_BITS, minlength=n)
                found = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(pairs & ((1 << WORD_BITS) - 1), pa.int32()))
                yield pa.RecordBatch.from_arrays([found, *[c.slice(first, n) for c in batch.columns[1:]]], ["words", *categories])

    rows = sample.select(text_col, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in categories])
    table = rows.mapInArrow(features, "words array<int>, " + ", ".join(f"`{c}` double" for c in categories)).toArrow()
    word, text = logistic.flat_lists(table.column("words"))
    n = table.num_rows
    fold = np.arange(n) % folds
    earlier = np.zeros((n, 0))
    model = ChainModel(categories, [], [])

    def matrix(chosen: np.ndarray) -> np.ndarray:
        place = np.full(1 << WORD_BITS, -1)
        place[chosen] = np.arange(len(chosen))
        known = place[word] >= 0
        x = np.zeros((n, len(chosen)), np.float32)
        x[text[known], place[word[known]]] = 1
        return np.column_stack([x, logistic.logit(earlier)])

    for category in categories:
        y = table.column(category).to_numpy()
        held_out = np.zeros(n)
        for k in range(folds):
            there = fold != k
            chosen = _choose_words(np.cumsum(there)[text[there[text]]] - 1, word[there[text]], y[there], words)
            x = matrix(chosen)
            held_out[~there] = logistic.predict(x[~there], logistic.fit(x[there], y[there]))
        chosen = _choose_words(text, word, y, words)
        model.words.append(chosen)
        model.weights.append(logistic.fit(matrix(chosen), y))
        earlier = np.column_stack([earlier, held_out])
    return model


def score_documents(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, a probability for each category) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, n, pairs in _distinct_words(batch.column(1)):
                found = shared.value.score(pairs, n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n).cast(pa.int64()), *[pa.array(c) for c in found.T]], ["doc_id", *model.categories])

    return docs.select(id_col, text_col).mapInArrow(score, "doc_id long, " + ", ".join(f"`{c}` double" for c in model.categories))
