"""Count the tokens of texts without encoding them as a whole.

A byte-level BPE tokenizer first splits a text into pieces (a word with the space before
it, a run of digits, and so on) and encodes each piece by itself, so a text has as many
tokens as its pieces have together. Pieces repeat all the time; their lengths are looked
up in two tiers, where the texts lie:

1. a compact hash table of the ``FREQUENT`` most frequent pieces' lengths, broadcast to
   all workers. It has the same size for every corpus;
2. a cache in each Python worker, which encodes a piece when it meets it first.

To find the frequent pieces, every task counts its own pieces and keeps the most frequent ones;
the tasks' lists are merged a few at a time, in place. So pieces are never shuffled. The table decides
how fast pieces are counted, never the counts.

Splitting follows the pattern that byte-level tokenizers share. Which characters are letters,
digits or white space is asked of the tokenizer itself. Texts that name a special token are encoded whole, and so
are all texts if the tokenizer splits in another way.

Defined cases: a null text is an empty one and has no tokens; every row is counted by itself, with its id as it is, so null
and repeated ids are kept; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.llm import textbytes
from summit.session import checkpoint_dir

#: Pieces in the broadcast table.
FREQUENT = 1 << 14
#: Slots of that table.
SLOTS = 1 << 17
#: Lists of frequent pieces that are merged at a time.
MERGED = 32
#: Pieces that a worker remembers; beyond it, it starts anew.
REMEMBERED = 2_000_000

_LETTER, _DIGIT, _SPACE, _OTHER, _UNKNOWN = range(5)
_SPLIT_BY_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class PieceCounter:
    """One tokenizer, with what a worker has learnt about characters and pieces."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        plan = json.loads(self.tokenizer.to_str())
        splits = plan["pre_tokenizer"] or {}
        self.by_piece = plan["normalizer"] is None and plan["truncation"] is None and plan["padding"] is None and _SPLIT_BY_BYTES.items() <= splits.items()
        self.special = [t["content"].encode() for t in plan["added_tokens"]]
        self.kind = np.full(0x110000, _UNKNOWN, np.uint8)
        self.sizes: dict[int, int] = {}

    def _learn_characters(self, points: np.ndarray) -> None:
        """A character belongs to the kind whose runs it continues."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for point in np.unique(points).tolist():
            joins = (kind for kind, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")) if len(split(example + chr(point))) == 1)
            self.kind[point] = next(joins, _SPACE)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all pieces, and where each text's pieces begin among them."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(points):
            empty = np.zeros(0, np.int64)
            return empty, empty, np.zeros(len(offsets), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self.kind[points]
        if (kind == _UNKNOWN).any():
            self._learn_characters(points[kind == _UNKNOWN])
            kind = self.kind[points]
        opens = np.zeros(len(points) + 1, bool)  # where a text begins
        opens[np.searchsorted(at, offsets)] = True
        turns = opens.copy()  # where a text or a run of one kind begins
        turns[1:-1] |= kind[1:] != kind[:-1]
        cut = turns.copy()
        # The last white space before a word is apart from what precedes it; a plain space goes with the word.
        word = np.flatnonzero(turns[:-1] & ~opens[:-1] & (kind != _SPACE))
        word = word[kind[word - 1] == _SPACE]
        cut[word - 1] = True
        cut[word[points[word - 1] == ord(" ")]] = False
        self._join_contractions(points, kind, opens, turns, cut)
        cut = np.flatnonzero(cut[:-1])
        starts = at[cut]
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    @staticmethod
    def _join_contractions(points: np.ndarray, kind: np.ndarray, opens: np.ndarray, turns: np.ndarray, cut: np.ndarray) -> None:
        """An apostrophe that begins a piece takes a following s, t, m, d, re, ve or ll with it."""
        after = np.flatnonzero((points[:-1] == ord("'")) & cut[:-2] & turns[1:-1] & ~opens[1:-1] & (kind[1:] == _LETTER)) + 1
        one = np.isin(points[after], [ord(c) for c in "stmd"])
        follows = np.minimum(after + 1, len(points) - 1)
        pair = points[after].astype(np.int64) << 32 | points[follows]
        two = ~turns[after + 1] & np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        cut[after[one | two]] = False
        cut[after[one] + 1] = True
        cut[after[two] + 2] = True

    def frequent_table(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and token counts of pieces by slot; later pieces give way to earlier ones."""
        hashes, sizes = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        if pieces:
            ends = np.cumsum([len(p) for p in pieces])
            starts = ends - [len(p) for p in pieces]
            own = textbytes.span_hashes(np.frombuffer(b"".join(pieces), np.uint8), starts, ends)
            slot, first = np.unique((own % np.uint64(SLOTS)).astype(np.int64), return_index=True)
            hashes[slot], sizes[slot] = own[first], [len(e.ids) for e in self._encode([pieces[k] for k in first.tolist()])]
        return hashes, sizes

    def _encode(self, pieces: list[bytes]) -> list:
        return self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)

    def count(self, data: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The number of tokens of each text."""
        text = data.tobytes()
        if not self.by_piece:
            return self._count_whole(text, offsets, np.arange(len(offsets) - 1))
        starts, ends, first = self.pieces(data, offsets)
        hashes = textbytes.span_hashes(data, starts, ends)
        slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
        size = table[1][slot].astype(np.int64)
        missed = np.flatnonzero(table[0][slot] != hashes)
        if len(missed):
            distinct, where, piece = np.unique(hashes[missed], return_index=True, return_inverse=True)
            distinct, where = distinct.tolist(), missed[where]
            if len(self.sizes) > REMEMBERED:
                self.sizes.clear()
            new = [k for k, h in enumerate(distinct) if h not in self.sizes]
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            for k, encoded in zip(new, self._encode([text[a:b] for a, b in spans]), strict=True):
                self.sizes[distinct[k]] = len(encoded.ids)
            size[missed] = np.array([self.sizes[h] for h in distinct], np.int64)[piece]
        counts = np.diff(np.concatenate(([0], np.cumsum(size)))[first])
        if any(name in text for name in self.special):
            spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            named = np.array([k for k, (a, b) in enumerate(spans) if any(text.find(name, a, b) >= 0 for name in self.special)], np.int64)
            counts[named] = self._count_whole(text, offsets, named)
        return counts

    def _count_whole(self, text: bytes, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        texts = [text[a:b] for a, b in zip(offsets[rows].tolist(), offsets[rows + 1].tolist(), strict=True)]
        return np.array([len(e.ids) for e in self._encode(texts)], np.int64)


@cache
def _counter(tokenizer_file: str) -> PieceCounter:
    """One counter per Python worker, which keeps it from task to task."""
    return PieceCounter(tokenizer_file)


def _top(counts: Counter) -> Counter:
    return Counter(dict(counts.most_common(FREQUENT)))


def _as_rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"piece": pa.array(list(counts), pa.binary()), "seen": pa.array(list(counts.values()), pa.int64())})


def _often_seen(batches, tokenizer_file: str):
    """A task's most frequent pieces."""
    counter, counts = _counter(tokenizer_file), Counter()
    for batch in batches:
        for _, _, data, offsets in textbytes.chunks(batch.column(0)):
            starts, ends, _ = counter.pieces(data, offsets)
            _, where, seen = np.unique(textbytes.span_hashes(data, starts, ends), return_index=True, return_counts=True)
            where, seen = where[seen > 1], seen[seen > 1]
            text = data.tobytes()
            for a, b, n in zip(starts[where].tolist(), ends[where].tolist(), seen.tolist(), strict=True):
                counts[text[a:b]] += n
            if len(counts) > 8 * FREQUENT:
                counts = _top(counts)
    yield _as_rows(_top(counts))


def _merge(batches):
    counts = Counter()
    for batch in batches:
        for piece, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[piece] += seen
        if len(counts) > 8 * FREQUENT:
            counts = _top(counts)
    yield _as_rows(_top(counts))


def frequent_pieces(texts: DataFrame, tokenizer_file: str) -> list[bytes]:
    """The most frequent pieces of all texts, those of the first column, in falling order."""
    checkpoint_dir(texts.sparkSession)
    found = texts.mapInArrow(lambda b: _often_seen(b, tokenizer_file), "piece binary, seen long").checkpoint()
    lists = found.rdd.getNumPartitions()
    while lists > MERGED:
        lists = -(-lists // MERGED)
        found = found.coalesce(lists).mapInArrow(_merge, "piece binary, seen long").checkpoint()
    counts = Counter()
    for piece, seen in zip(*found.toArrow().to_pydict().values(), strict=True):
        counts[piece] += seen
    return sorted(_top(counts), key=lambda p: (-counts[p], p))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of each row, without special tokens at the ends."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counter = PieceCounter(tokenizer_file)
    pieces = frequent_pieces(texts.select("text"), tokenizer_file) if counter.by_piece else []
    table = spark.sparkContext.broadcast(counter.frequent_table(pieces))

    def count(batches):
        for batch in batches:
            for first, last, data, offsets in textbytes.chunks(batch.column(1)):
                counts = _counter(tokenizer_file).count(data, offsets, table.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(offsets), pa.int64()), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumnRenamed("doc_id", id_col)
