"""Find benchmark passages in documents, also slightly edited ones.

Texts are compared by their letters and digits alone: A-Z is lower-cased, and
white space and ASCII punctuation are left out. A passage of m characters counts
as found where it can be aligned with a part of a document with at most
``error_rate`` * m edits (insertions, deletions, replacements).

By the q-gram lemma, such a part shares at least m - q + 1 - edits * q of the
passage's q-grams with it, all on neighbouring diagonals (document position minus
passage position). So each task looks up every q-gram of its documents, counts
hits in overlapping bands of diagonals, and aligns only where a band has enough
of them. The alignment keeps to the band as well.

The benchmark is a query set: it is broadcast in blocks of at most about
``block_chars`` characters, each compared with all documents in a pass.

Defined cases: null and empty texts and passages match nothing, nor do passages
with fewer than q characters; repeated rows are found repeatedly; empty tables
give an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.llm import textbytes

Q = 12
_TABLE_BITS = 22
_FOUND = "doc_id long, item_id long, start long, edits int"


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters, digits and non-ASCII bytes of texts, with their offsets."""
    keep = ~textbytes.SEPARATORS[data]
    total = np.concatenate(([0], np.cumsum(keep)))
    return textbytes.LOWER[data[keep]], total[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    value = data.astype(np.uint64)
    for step in (1, 2):
        value = value[:-step] | (value[step:] << np.uint64(8 * step))
    # Three runs of four bytes make a gram.
    n = len(data) - Q + 1
    return textbytes.mix(value[:n] | (value[4 : 4 + n] << np.uint64(32))) ^ (value[8 : 8 + n] * np.uint64(0x9E3779B97F4A7C15))


def _align(texts: list[np.ndarray], passages: list[np.ndarray], diagonals: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of text and passage: fewest edits between the passage and a part of the text, and that part's end.

    Only alignments within ``reach`` diagonals of the given one are looked at.
    All pairs are aligned side by side, one passage character at a time.
    """
    width, longest = 2 * reach + 1, max(map(len, passages))
    window = np.zeros((len(texts), width + longest), np.uint8)  # 0 stands for what lies outside of the text
    chars = np.zeros((len(texts), longest), np.uint8)
    for k, (text, passage, low) in enumerate(zip(texts, passages, (diagonals - reach).tolist(), strict=True)):
        part = text[max(low, 0) : max(low + width + len(passage), 0)]
        window[k, max(-low, 0) : max(-low, 0) + len(part)] = part
        chars[k, : len(passage)] = passage
    lengths, steps = np.array([len(p) for p in passages]), np.arange(width, dtype=np.int32)
    cost = np.zeros((len(texts), width), np.int32)  # column d: the alignment now stands on diagonal low + d
    edits, ends = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(longest):
        new = cost + (window[:, i : i + width] != chars[:, i : i + 1])
        np.minimum(new[:, :-1], cost[:, 1:] + 1, out=new[:, :-1])
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        for k in np.flatnonzero(lengths == i + 1).tolist():
            best = int(np.argmin(cost[k]))
            edits[k], ends[k] = cost[k, best], diagonals[k] - reach + best + i + 1
    return edits, ends


class Passages:
    """A block of benchmark passages, ready for lookups."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, grams, owner, place = [], [], [], []
        for item_id, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            letters, _ = _letters(raw, np.array([0, len(raw)]))
            if len(letters) < Q:
                continue
            # No more edits than the lemma leaves a shared q-gram for.
            most = min(int(error_rate * len(letters)), (len(letters) - Q) // Q)
            own = _grams(letters)
            owner.append(np.full(len(own), len(self.items)))
            place.append(np.arange(len(own)))
            grams.append(own)
            self.items.append((item_id, letters, most))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        grams, owner, place = join(grams, np.uint64), join(owner, np.int64), join(place, np.int64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        self.most = np.array([m for _, _, m in self.items], np.int64)
        self.need = np.array([len(t) - Q + 1 - m * Q for _, t, m in self.items], np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray):
        """Yield (text, item, start among the text's letters, edits) for all passages found."""
        data, offsets = _letters(data, offsets)
        grams = _grams(data)
        if not len(grams) or not self.items:
            return
        hit = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.grams, grams[hit], side) for side in ("left", "right"))
        times = high - low
        at = np.repeat(hit, times)
        entry = np.arange(len(at)) + np.repeat(low - np.cumsum(times) + times, times)
        text = np.searchsorted(offsets, at, "right") - 1
        item, diagonal = self.owner[entry], at - self.place[entry] - offsets[text]
        # Bands overlap by half, so any run of 'most' + 1 diagonals lies within one.
        width = self.most[item] + 1
        band = np.floor_divide(diagonal, width)
        rows = np.concatenate([np.stack([text, item, band + k, at]) for k in (0, 1)], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        if not len(first):
            return
        last = np.concatenate([first[1:], [rows.shape[1]]])
        enough = last - first >= self.need[rows[1, first]]
        text, item, band, _ = rows[:, first[enough]]
        if not len(text):
            return
        centre = band * (self.most[item] + 1)  # the middle of the two joined bands
        parts = [data[offsets[k] : offsets[k + 1]] for k in text.tolist()]
        passages = [self.items[k][1] for k in item.tolist()]
        edits, ends = _align(parts, passages, centre, 2 * int(self.most[item].max()) + 1)
        near = edits <= self.most[item]
        # Neighbouring bands find the same part again.
        found = {(t, self.items[i][0], end - len(self.items[i][1])): e for t, i, end, e in zip(text[near].tolist(), item[near].tolist(), ends[near].tolist(), edits[near].tolist(), strict=True)}
        yield from ((*key, e) for key, e in found.items())


def _search(batches, passages):
    for batch in batches:
        found = []
        for first, _, data, offsets in textbytes.chunks(batch.column(1)):
            found += [(first + doc, *rest) for doc, *rest in passages.value.find(data, offsets)]
        rows = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[0], pa.int64())).cast(pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int32())], ["doc_id", "item_id", "start", "edits"])


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, block_chars: int = 16_000_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, edits) for each benchmark passage found in a document.

    ``start`` counts bytes of the document's letters and digits only.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(passage_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = chars // block_chars + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = spark.sparkContext.broadcast(Passages([tuple(r) for r in rows], error_rate))
        part = texts.mapInArrow(lambda b, p=passages: _search(b, p), _FOUND)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no passage was found; rows with a null id stay."""
    return docs.join(found.select(F.col("doc_id").alias("contaminated_id")).distinct(), F.col(id_col) == F.col("contaminated_id"), "left_anti")
