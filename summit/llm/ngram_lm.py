"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

Training text is counted in single words and pairs of neighbouring words. A count
is stored by its logarithm: a word or pair seen c times is put into the filter at
the levels 1 to 1 + log2(c), and is looked up level by level until one is missing.
A pair's probability mixes how often the second
word followed the first one with how often it occurs at all. The mixing weights
depend on the first word's level; they are estimated on all training text, each
token being judged by the counts of the others.

The filter holds every word and pair, so it grows with the training text. Up to
``BROADCAST_BYTES`` it is broadcast whole. A larger one stays where its parts are:
the words and pairs of the texts are sent to the parts, each once per run of texts,
and their levels are sent back. The levels, and so the scores, are the same either
way. One in 64 of the words and pairs that never occurred is taken for one that did,
and one in 8 of the levels is one too high; a pair never counts more than its first
word. Exact word counts, for the unigram base score, are kept apart: frequent words
(at most ``2 ** 22``) are broadcast, the rest are joined.

Defined cases: a null or empty text consists of its end token; repeated rows count
repeatedly in training and get one row in the result, as rows with one id are
scored together; without training text all words are unknown; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summit.llm import textbytes
from summit.session import checkpoint_dir

FREQUENT_WORDS = 1 << 22
BROADCAST_BYTES = 1 << 27
#: Training tokens for each part of the filter; a part takes a few MB.
PART_TOKENS = 1 << 21
#: Parts that are searched together, as a power of two.
BLOCK_BITS = 4
#: Chunks of text whose words and pairs are sent to the parts together.
CHUNKS_TOGETHER = 8

_START, _END = (textbytes.mix(np.array([k], np.uint64))[0] for k in (11, 12))
_LEVELS = 48
_FIRST_PROBES, _MORE_PROBES = 6, 3  # bits set for level 1, and for each further level


def _tokens(texts: pa.Array):
    """Yield (first row, number of texts, word hashes with an end after each text, offsets)."""
    for first, last, data, offsets in textbytes.chunks(texts):
        data = textbytes.LOWER[data]
        starts, ends, begin = textbytes.words(data, offsets)
        hashes = textbytes.span_hashes(data, starts, ends)
        yield first, last - first, np.insert(hashes, begin[1:], _END), begin + np.arange(len(begin))


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one (a start before the first), and a key for both."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1]] = _START
    return before, textbytes.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _single(tokens: np.ndarray) -> np.ndarray:
    return textbytes.mix(tokens ^ np.uint64(0xC2B2AE3D27D4EB4F))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _ranges(sorted_values: np.ndarray) -> list[tuple[int, int, int]]:
    """(value, start, end) of each run of equal values."""
    if not len(sorted_values):
        return []
    cut = np.concatenate(([0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]))
    return list(zip(sorted_values[cut[:-1]].tolist(), cut[:-1].tolist(), cut[1:].tolist(), strict=True))


def _part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def _count_words(batches, most: int = 3_000_000):
    """Word counts, summed over as much of a task's text as ``most`` distinct words allow."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "c"])
    for batch in batches:
        for _, _, tokens, _ in _tokens(batch.column(0)):
            new, n = np.unique(tokens, return_counts=True)
            keys, counts = _summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
            if len(keys) > most:
                yield rows()
                keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield rows()


def _pack_counts(batches, bits: int):
    """Counts of words and pairs, packed in one row for each part of the filter."""
    for batch in batches:
        for _, _, tokens, offsets in _tokens(batch.column(0)):
            before, pairs = _pairs(tokens, offsets)
            starts = np.full(len(offsets) - 1, _START)
            keys, counts = np.unique(np.concatenate([_single(tokens), _single(starts), pairs]), return_counts=True)
            # Within a part, 40 more bits tell keys apart; the upper ones, sorted, take hardly any space.
            rest = (keys << np.uint64(bits)) >> np.uint64(24)
            low, high, counts = rest.astype("<u4"), (rest >> np.uint64(32)).astype(np.uint8), counts.astype("<u4")
            rows = [(k, low[a:b].tobytes(), high[a:b].tobytes(), counts[a:b].tobytes()) for k, a, b in _ranges(_part_of(keys, bits))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "low", "high", "counts"])


def _first_probe(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's first probe, and the step from one probe to the next."""
    probe, half = textbytes.mix(keys), np.uint64(32)
    return probe, (probe << half) | (probe >> half) | np.uint64(1)


def _place(probe: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The bit that a probe falls on, out of ``size`` (below 2 ** 32)."""
    return ((probe >> np.uint64(32)) * np.asarray(size, np.uint64)) >> np.uint64(32)


def _probes(level: int) -> range:
    return range(_FIRST_PROBES if level == 1 else _MORE_PROBES)


def _fill_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The bits of one part of the filter."""
    join = lambda c, kind: np.frombuffer(b"".join(rows[c]), kind)
    keys, counts = _summed(join("low", "<u4").astype(np.uint64) | (join("high", np.uint8).astype(np.uint64) << np.uint64(32)), join("counts", "<u4").astype(np.int64))
    levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
    # Half of all bits get set, which makes the best use of them.
    size = 64 + int(1.4427 * (_FIRST_PROBES * len(keys) + _MORE_PROBES * (levels - 1).sum())) // 8 * 8
    bits = np.zeros(size, bool)
    probe, step = _first_probe(keys)
    for level in range(1, int(levels.max(initial=0)) + 1):
        there = levels >= level
        probe, step, levels = probe[there], step[there], levels[there]
        for _ in _probes(level):
            bits[_place(probe, size)] = True
            probe = probe + step
    return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


class CountFilter:
    """Approximate counts of words and pairs; never too low by more than their rounding.

    It holds the parts from ``first`` up to ``last``, out of ``2 ** bits``.
    """

    def __init__(self, parts: dict[int, bytes], bits: int, first: int, last: int):
        self.bits, self.first = bits, first
        empty = bytes(8)
        held = [parts.get(k, empty) for k in range(first, last)]
        self.size = np.array([8 * len(p) for p in held], np.uint64)
        self.begin = np.concatenate(([0], np.cumsum(self.size)[:-1])).astype(np.uint64)
        self.data = np.frombuffer(b"".join(held), np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """1 + log2 of each key's count, rounded down; 0 if it is not held."""
        part = _part_of(keys, self.bits) - self.first
        probe, step = _first_probe((keys << np.uint64(self.bits)) >> np.uint64(24))
        begin, size = self.begin[part], self.size[part]
        out, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(1, _LEVELS):
            for _ in _probes(level):
                at = begin + _place(probe, size)
                there = (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if not there.all():
                    alive, probe, step, begin, size = (x[there] for x in (alive, probe, step, begin, size))
                probe = probe + step
            if not len(alive):
                break
            out[alive] = level
        return out


#: The count that a level stands for: the middle of its range.
_COUNT = np.concatenate(([0.0, 1.0], 1.5 * 2.0 ** np.arange(1, _LEVELS) - 0.5))


class Model:
    """What scoring needs of the training text, besides the filter."""

    def __init__(self, words: np.ndarray, times: np.ndarray, total: int, distinct: int):
        self.words, self.times = words, times
        self.total, self.distinct = total, distinct


class Lookup:
    """The tokens of some texts, and the levels of their words and pairs once the filter has been searched."""

    def __init__(self, ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray, model: Model):
        self.ids, self.tokens, self.offsets, self.model = ids, tokens, offsets, model
        distinct, self.word = np.unique(tokens, return_inverse=True)
        place = np.minimum(np.searchsorted(model.words, distinct), max(len(model.words) - 1, 0))
        self.exact = model.words[place] == distinct if len(model.words) else np.zeros(len(distinct), bool)
        self.count = np.zeros(len(distinct))
        self.count[self.exact] = model.times[place[self.exact]]
        # In order of their keys, which keeps the look-ups within one part of the filter at a time.
        pairs, self.pair = np.unique(_pairs(tokens, offsets)[1], return_inverse=True)
        self.keys = np.concatenate([_single(np.append(distinct[~self.exact], _START)), pairs])
        self.levels = np.zeros(len(self.keys), np.int8)

    def parts(self, held_in: int):
        """For each token: whether its count is exact (a frequent word), its share of all tokens, share after the one before, and that one's level.

        ``held_in`` is 1 to leave the token itself out of the pair's counts.
        """
        found, rare = _COUNT[self.levels], int((~self.exact).sum())
        self.count[~self.exact] = found[:rare]
        count = self.count[self.word]
        context = np.empty(len(count))
        context[1:] = count[:-1]
        context[self.offsets[:-1]] = found[rare]
        pair = np.minimum(found[rare + 1 :][self.pair], context)
        alone = (count + 1) / (self.model.total + self.model.distinct + 1)
        after = np.clip((pair - held_in) / np.maximum(context - held_in, 1), 0, 1)
        level = np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(np.int64), 0)
        return self.exact[self.word], alone, after, level


def _searched(batches, model: Broadcast, held: Broadcast):
    """The look-ups of (id, text) rows in a filter that is held whole."""
    for batch in batches:
        for first, n, tokens, offsets in _tokens(batch.column(1)):
            texts = Lookup(batch.column(0).slice(first, n), tokens, offsets, model.value)
            texts.levels[:] = held.value.levels(texts.keys)
            yield texts


def _runs(batches):
    """The tokens of some texts together, either all learned from or none; each run has a number of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for learned in (True, False):
            own = batch.filter(pc.equal(batch.column(2), learned))
            chunks = _tokens(own.column(1))
            while some := list(itertools.islice(chunks, CHUNKS_TOGETHER)):
                first, n = some[0][0], sum(c[1] for c in some)
                tokens, lengths = np.concatenate([c[2] for c in some]), np.concatenate([np.diff(c[3]) for c in some])
                row = [[number], [learned], [own.column(0).slice(first, n).to_pylist()], [tokens.tobytes()], [lengths.astype(np.int64).tobytes()]]
                kinds = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], ["run", "learned", "ids", "tokens", "lengths"])
                number += 1


def _run_lookups(batches, model: Broadcast):
    """(run's number, look-up, order of its keys, levels that were sent back) of each run."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.frombuffer(row["lengths"], np.int64)
            texts = Lookup(pa.array(row["ids"], pa.int64()), np.frombuffer(row["tokens"], np.uint64), np.concatenate(([0], np.cumsum(lengths))), model.value)
            yield row["run"], texts, np.argsort(texts.keys), row.get("levels")


def _questions(batches, model: Broadcast, block_bits: int):
    """Each run's words and pairs, in one row for each block of parts."""
    for run, texts, order, _ in _run_lookups(batches, model):
        keys = texts.keys[order]
        blocks = _ranges(_part_of(keys, block_bits))
        data = [keys[a:b].tobytes() for _, a, b in blocks]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in blocks]), pa.array([run] * len(blocks)), pa.array(data, pa.binary())], ["block", "run", "data"])


def _answers(batches, bits: int, block_bits: int):
    """The levels for each row of words and pairs. A block's parts come before them, with negative numbers."""
    size, current, parts, held = 1 << (bits - block_bits), None, {}, None
    for batch in batches:
        runs, data = batch.column(1).to_numpy(), batch.column(2)
        for block, a, b in _ranges(batch.column(0).to_numpy()):
            if block != current:
                current, parts, held = block, {}, None
            first = a + int((runs[a:b] < 0).sum())
            parts |= {int(-1 - runs[k]): data[k].as_py() for k in range(a, first)}
            if first == b:
                continue
            held = held or CountFilter(parts, bits, block * size, (block + 1) * size)
            asked = data.slice(first, b - first)
            levels = held.levels(np.frombuffer(b"".join(asked.to_pylist()), np.uint64)).astype(np.int8)
            cut = np.cumsum(pc.binary_length(asked).to_numpy() // 8)[:-1]
            found = [x.tobytes() for x in np.split(levels, cut)]
            yield pa.RecordBatch.from_arrays([pa.array(runs[first:b]), pa.array([block] * (b - first)), pa.array(found, pa.binary())], ["run", "block", "levels"])


def _answered(batches, model: Broadcast):
    """The look-ups of runs whose levels were sent back."""
    for _, texts, order, levels in _run_lookups(batches, model):
        texts.levels[order] = np.frombuffer(b"".join(levels), np.int8)
        yield texts


def _gains(lookups):
    """How often a pair made a token likelier, by the first word's level: counts of log ratios."""
    table = np.zeros((_LEVELS, 200), np.int64)
    for texts in lookups:
        _, alone, after, level = texts.parts(1)
        ratio = np.clip(np.round(10 * np.log10(np.maximum(after / alone, 1e-9))) + 60, 0, 199).astype(np.int64)
        table += np.bincount(level * 200 + np.where(after > 0, ratio, 0), minlength=table.size).reshape(table.shape)
    level, ratio = np.nonzero(table)
    yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(ratio), pa.array(table[level, ratio])], ["level", "ratio", "n"])


def _mixing_weights(gains: pd.DataFrame) -> np.ndarray:
    """The share of pair counts in the mixture, for each level, that makes training text likeliest."""
    weights = np.zeros(_LEVELS)
    for level, rows in gains.groupby("level"):
        ratio = np.where(rows["ratio"] > 0, 10 ** ((rows["ratio"] - 60) / 10), 0)
        weight = 0.5
        for _ in range(100):
            weight = float((rows["n"] * weight * ratio / (1 - weight + weight * ratio)).sum() / rows["n"].sum())
        weights[level] = min(max(weight, 1e-4), 0.999)
    # A word seen once has no other occurrence to learn from: it is trusted like one seen twice.
    weights[0], weights[1] = 0, weights[2]
    return weights


def _score(lookups, weights: np.ndarray):
    """A row of sums for each text, and one for each of its words that is not frequent.

    A text's own row has no word. It gets an arbitrary one, which spreads these rows in the join.
    """
    for texts in lookups:
        ids, tokens, n = texts.ids, texts.tokens, len(texts.ids)
        exact, alone, after, level = texts.parts(0)
        weight = weights[level]
        lengths = np.diff(texts.offsets)
        text = np.repeat(np.arange(n), lengths)
        total = lambda x: np.bincount(text, x, n)
        score, base = total(np.log10(weight * after + (1 - weight) * alone)), total(np.where(exact, np.log10(alone), 0))
        rare = np.flatnonzero(~exact)
        nulls = lambda k, kind: pa.nulls(k, kind)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([ids, ids.take(pa.array(text[rare]))]),
                pa.array(np.concatenate([textbytes.mix(np.arange(n, dtype=np.uint64) + tokens.sum()), tokens[rare]]).view(np.int64)),
                pa.concat_arrays([pa.array(lengths, pa.int64()), nulls(len(rare), pa.int64())]),
                pa.concat_arrays([pa.array(total(exact), pa.int64(), safe=False), nulls(len(rare), pa.int64())]),
                pa.concat_arrays([pa.array(base), nulls(len(rare), pa.float64())]),
                pa.concat_arrays([pa.array(score), nulls(len(rare), pa.float64())]),
            ],
            ["doc_id", "word", "n_tokens", "n_known", "base", "score"],
        )


def _filter_parts(learned: DataFrame, total: int) -> tuple[DataFrame, int]:
    """The filter with the counts of all words and pairs, in ``2 ** bits`` parts; and ``bits``."""
    bits = max(0, math.ceil(math.log2(max(total, 1) / PART_TOKENS)))
    packed = learned.mapInArrow(lambda b: _pack_counts(b, bits), "part long, low binary, high binary, counts binary")
    return packed.groupBy("part").applyInPandas(_fill_part, "part long, bits binary").checkpoint(), bits


def _ask_parts(texts: DataFrame, parts: DataFrame, bits: int, model: Broadcast) -> DataFrame:
    """Runs of the (doc_id, text, learned) rows, with the levels of their words and pairs."""
    block_bits = max(0, bits - BLOCK_BITS)
    runs = texts.mapInArrow(_runs, "run long, learned boolean, ids array<long>, tokens binary, lengths binary").checkpoint()
    asked = runs.mapInArrow(lambda b: _questions(b, model, block_bits), "block long, run long, data binary")
    held = parts.select(F.shiftright("part", bits - block_bits).alias("block"), (-1 - F.col("part")).alias("run"), F.col("bits").alias("data"))
    sent = held.union(asked).repartition(1 << block_bits, "block").sortWithinPartitions("block", "run")
    answers = sent.mapInArrow(lambda b: _answers(b, bits, block_bits), "run long, block long, levels binary")
    whole = answers.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("block", "levels"))).alias("found"))
    return runs.join(whole.select("run", F.col("found.levels").alias("levels")), "run").checkpoint()


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each document.

    The model learns from the rows where ``training`` is true. Scores are log10
    probabilities: ``base_score`` of single words with add-one smoothing from exact
    counts, ``score`` of the model. A filter of more than ``broadcast_bytes`` is
    not broadcast; all counts are used in any case.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    learned = docs.where(training).select(text_col)
    words = learned.mapInArrow(_count_words, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")).checkpoint()
    size = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("n")).first()
    frequent = words.where(F.col("c") * FREQUENT_WORDS >= size.total).where("c > 1").toArrow()
    word, times = frequent.column("word").to_numpy().view(np.uint64), frequent.column("c").to_numpy()
    order = np.argsort(word)

    shared = spark.sparkContext.broadcast(Model(word[order], times[order], size.total, size.n))
    parts, bits = _filter_parts(learned, size.total)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    if (parts.agg(F.sum(F.length("bits"))).first()[0] or 0) <= broadcast_bytes:
        rows = parts.toArrow()
        own = dict(zip(rows.column("part").to_pylist(), rows.column("bits").to_pylist(), strict=True))
        held = spark.sparkContext.broadcast(CountFilter(own, bits, 0, 1 << bits))
        lookups = lambda b: _searched(b, shared, held)
    else:
        texts = _ask_parts(texts, parts, bits, shared)
        lookups = lambda b: _answered(b, shared)
    gains = texts.where("learned").mapInArrow(lambda b: _gains(lookups(b)), "level long, ratio long, n long").groupBy("level", "ratio").agg(F.sum("n").alias("n")).toPandas()
    weights = _mixing_weights(gains)

    rows = texts.mapInArrow(lambda b: _score(lookups(b), weights), "doc_id long, word long, n_tokens long, n_known long, base double, score double")
    joined = rows.join(words, "word", "left")
    alone = F.when(F.col("n_tokens").isNull(), F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(size.total + size.n + 1))))
    return joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("c") > 0, 1).otherwise(0))).alias("n_known"),
        F.lit(size.total).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("base", alone)).alias("base_score"),
        F.sum("score").alias("score"),
    )
