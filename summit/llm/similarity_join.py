"""Link documents whose word shingles are alike, and name the groups they form.

Two texts are linked if their sets of distinct shingles have a Jaccard similarity
of at least ``percent`` / 100. The join follows the prefix-filtering scheme:

1. Texts with equal sets form a class; only classes are compared from here on.
2. Shingles have one global order, those that few texts hold first, counted over all texts.
   Similar sets must share a shingle within their prefixes (the first 1 - percent / 100 of
   each set), so only prefix shingles are joined. Passages that many documents share are at
   the end of the order.
3. Each prefix shingle has a leader, the class with the fewest shingles of its own: in a
   group of near copies, most likely what the others were copied from. In a first round each
   class is compared with at most ``LEADERS`` of its shingles' leaders, first those of shingles
   that at least ``CROWDED`` prefixes hold. This joins large
   groups at the cost of a few comparisons per member. In a second round, all pairs with a
   common prefix shingle are compared whose members are not connected yet. So no link between
   groups is lost, and a group never yields all its pairs.
4. A pair must pass the length filter, the positional filter (what is left after
   the common shingle's positions) and the suffix filters before the texts
   themselves are compared, once. Suffix filters bound how much two sets differ:
   by how they spread over 128 ranges of hashes, and by whether an even or odd
   number of shingles falls into each of 256 cells.

The order is a table of at most ``COMMON_SHINGLES`` entries, the most
frequent ones. What it misses costs time, not links, and no step depends on how the
rows are partitioned. Sets are compared by 64-bit hashes.

Defined cases: a text with fewer words than a shingle is one shingle; null and
blank texts have no shingle and no link; repeated rows are copies of each other;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summit.llm import textbytes
from summit.llm.components import connected_components
from summit.session import checkpoint_dir

COMMON_SHINGLES = 1 << 20
PARTS = 1 << 10
CROWDED = 32
RANGES = 128
ID_BITS = 1 << 26
LEADERS = 4

_PARITIES = [f"parity{k}" for k in range(4)]
_SETS = "doc_id long, n long, cls long, spread binary, " + ", ".join(f"{p} long" for p in _PARITIES)


def _distinct_shingles(texts: pa.Array, words: int):
    """Yield (first row, flat sorted distinct hashes, their offsets) for runs of texts."""
    for first, _, data, offsets in textbytes.chunks(texts):
        data = textbytes.LOWER[data]
        starts, ends, begin = textbytes.words(data, offsets)
        hashes, begin = textbytes.shingles(textbytes.span_hashes(data, starts, ends), begin, words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
        yield first, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _classes(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key for each set, equal for equal sets."""
    return textbytes.mix(_sums(textbytes.mix(flat), offsets) + np.diff(offsets).astype(np.uint64))


def _describe(batches, words: int):
    """The size and class of each document's set, and what the suffix filters need to know of it."""
    for batch in batches:
        for first, flat, offsets in _distinct_shingles(batch.column(1), words):
            n = np.diff(offsets)
            row = np.repeat(np.arange(len(n)), n)
            spread = np.bincount(row * RANGES + (flat >> np.uint64(57)).astype(np.int64), minlength=len(n) * RANGES)
            spread = np.minimum(spread, 255).astype(np.uint8).tobytes()
            odd = np.bincount(row * 256 + (flat & np.uint64(255)).astype(np.int64), minlength=len(n) * 256) & 1
            odd = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(n), 4)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(n)).cast(pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(_classes(flat, offsets).view(np.int64)),
                    pa.array([spread[k : k + RANGES] for k in range(0, len(spread), RANGES)], pa.binary()),
                    *[pa.array(np.ascontiguousarray(column)) for column in odd.T],
                ],
                ["doc_id", "n", "cls", "spread", *_PARITIES],
            )


def _order_keys(hashes: np.ndarray) -> np.ndarray:
    """What shingles are counted by: the part they belong to, and 32 more bits of their hash."""
    return hashes // np.uint64((1 << 32) // PARTS)


def _counted_shingles(batches, words: int):
    """Shingles and the number of texts that hold them, packed by part, for each batch of texts."""
    for batch in batches:
        sets = [flat for _, flat, _ in _distinct_shingles(batch.column(0), words)]
        if not sets:
            continue
        keys, seen = np.unique(_order_keys(np.concatenate(sets)), return_counts=True)
        ends = np.searchsorted(keys, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(32))
        offsets = pa.py_buffer((4 * ends).astype(np.int32))
        packed = [pa.Array.from_buffers(pa.binary(), PARTS, [None, offsets, pa.py_buffer(v.astype(np.uint32))]) for v in (keys, seen)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS), pa.int32()), *packed], ["part", "keys", "seen"]).filter(pa.array(np.diff(ends) > 0))


def _most_frequent(part: pa.Table, limit: int) -> pa.Table:
    """The ``limit`` shingles of a part that most texts hold, of those that several do."""
    keys, seen = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint32) for c in ("keys", "seen"))
    keys, place = np.unique(keys, return_inverse=True)
    seen = np.bincount(place, seen).astype(np.int64)
    first = np.argsort(-seen, kind="stable")[:limit]
    first = first[seen[first] > 1]
    return pa.table({"key": keys[first].astype(np.int64) + (part.column("part")[0].as_py() << 32), "seen": seen[first]})


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the shingles that most texts hold, and how many do.

    All shingles of all texts are counted. Hashes spread evenly over the parts, so each
    part gives its share of the table.
    """
    counted = texts.select("text").mapInArrow(lambda b: _counted_shingles(b, words), "part int, keys binary, seen binary")
    limit = -(-COMMON_SHINGLES // PARTS)
    table = counted.groupBy("part").applyInArrow(lambda part: _most_frequent(part, limit), "key long, seen long").toArrow()
    keys, seen = table.column("key").to_numpy().astype(np.uint64), table.column("seen").to_numpy()
    kept = np.lexsort((keys, -seen))[:COMMON_SHINGLES]
    kept = kept[np.argsort(keys[kept])]
    return keys[kept], seen[kept]


def _prefixes(batches, words: int, percent: int, common: Broadcast):
    """The prefix shingles of each class, with the set's size, their place in the global order and the share of shingles that other texts hold too."""
    known, times = common.value
    written = np.zeros(0, np.uint64)
    for batch in batches:
        for _, flat, offsets in _distinct_shingles(batch.column(0), words):
            n, cls = np.diff(offsets), _classes(flat, offsets)
            _, own = np.unique(cls, return_index=True)
            own = own[(n[own] > 0) & ~np.isin(cls[own], written)]
            written = np.concatenate([written, cls[own]])
            keys = _order_keys(flat)
            place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            seen = np.where(known[place] == keys, times[place], 0) if len(known) else np.zeros(len(flat), np.int64)
            held = np.concatenate(([0], np.cumsum(seen > 0)))
            share = (held[offsets[1:]] - held[offsets[:-1]]) / np.maximum(n, 1)
            out = []
            for k in own.tolist():
                size = int(n[k])
                length = size - -(-percent * size // 100) + 1
                part, freq = flat[offsets[k] : offsets[k + 1]], seen[offsets[k] : offsets[k + 1]]
                order = np.argsort(freq, kind="stable")[:length] if freq.any() else slice(0, length)
                out.append(part[order])
            if out:
                lengths = np.array([len(p) for p in out])
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(out).view(np.int64)),
                        pa.array(np.repeat(cls[own], lengths).view(np.int64)),
                        pa.array(np.repeat(n[own], lengths), pa.int32()),
                        pa.array(place, pa.int32()),
                        pa.array(np.repeat(share[own], lengths)),
                    ],
                    ["shingle", "cls", "n", "place", "share"],
                )


def _spreads_allow(batches, percent: int):
    """Keep pairs whose spreads over hash ranges leave room for the required overlap."""
    for batch in batches:
        rows = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int32) for c in ("spread_a", "spread_b")]
        n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        # A range that is full at 255 says nothing.
        apart = np.where((rows[0] < 255) & (rows[1] < 255), np.abs(rows[0] - rows[1]), 0).sum(axis=1)
        need = -(-percent * n // (100 + percent))
        yield batch.filter(pa.array(apart <= n - 2 * need)).select(["a", "b"])


def _verify(batches, words: int, percent: int):
    """Keep pairs whose texts' shingle sets are similar enough."""
    for batch in batches:
        sides = []
        for side in ("a", "b"):
            # Each text's set is made once, however many pairs it is in.
            _, first, text = np.unique(batch.column(side).to_numpy(), return_index=True, return_inverse=True)
            found = _distinct_shingles(batch.column(f"text_{side}").take(pa.array(first)), words)
            sets = [part[a:b] for _, part, o in found for a, b in zip(o[:-1].tolist(), o[1:].tolist(), strict=True)]
            sides.append([sets[k] for k in text.tolist()])
        keep = np.zeros(batch.num_rows, bool)
        for k, (a, b) in enumerate(zip(*sides, strict=True)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep[k] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
        yield batch.filter(pa.array(keep)).select(["a", "b"])


def _rows_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``, and a few others, without a shuffle of all texts.

    Ids are marked in a bitmap of ``ID_BITS`` bits, which is broadcast. Where ids hash
    to one bit, too many texts pass; none is lost.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    marked = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(ID_BITS // 64, np.int64)
    bitmap[marked.column("word").to_numpy()] = marked.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches):
        for batch in batches:
            at = batch.column("bit").to_numpy()
            yield batch.filter(pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)).select(["doc_id", "text"])

    return texts.where("doc_id is not null").select("doc_id", "text", bit.alias("bit")).mapInArrow(keep, "doc_id long, text string")


def _shared_prefixes(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(shingle, cls, n, place, crowded, share) for each prefix shingle that several classes hold."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, words))
    prefixes = texts.select("text").mapInArrow(lambda b: _prefixes(b, words, percent, common), "shingle long, cls long, n int, place int, share double")
    shared = prefixes.withColumn("held", F.count("*").over(Window.partitionBy("shingle"))).where("held > 1")
    return shared.select("shingle", "cls", "n", "place", (F.col("held") >= CROWDED).alias("crowded"), "share").checkpoint()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest id that can be reached over links.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(lambda b: _describe(b, words), _SETS).checkpoint()
    classes = sets.where("n > 0").groupBy("cls").agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n", "spread", *_PARITIES)]).checkpoint()
    shared = _shared_prefixes(texts, words, percent)
    leaders = shared.groupBy("shingle").agg(F.max(F.struct("crowded", "share", "cls")).alias("leader"))
    shared = shared.join(leaders, "shingle").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) of class keys that are similar, as pairs of document ids."""
        side = lambda s: classes.select(F.col("cls").alias(f"cls_{s}"), F.col("rep").alias(s), F.col("n").alias(f"n_{s}"), F.col("spread").alias(f"spread_{s}"))
        near = pairs.distinct().join(side("a"), "cls_a").join(side("b"), "cls_b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        near = near.mapInArrow(lambda b: _spreads_allow(b, percent), "a long, b long").checkpoint()
        text = lambda s: _rows_of(texts, near.select(F.col(s).alias("doc_id"))).select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))
        return near.join(text("a"), "a").join(text("b"), "b").mapInArrow(lambda b: _verify(b, words, percent), "a long, b long").checkpoint()

    few = F.slice(F.sort_array(F.collect_set("leader"), asc=False), 1, LEADERS)
    first = shared.where("cls <> leader.cls").groupBy("cls").agg(few.alias("leaders"))
    links = linked(first.select(F.col("cls").alias("cls_a"), F.explode("leaders.cls").alias("cls_b")))
    groups = connected_components(links)

    # Second round: what is not connected with its shingle's leader meets all others.
    named = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("cls", F.coalesce("component", "rep").alias("grp"), *_PARITIES)
    leaders = named.select(F.col("cls").alias("led_by"), F.col("grp").alias("leader_grp"))
    members = shared.withColumn("led_by", F.col("leader.cls")).join(named, "cls").join(leaders, "led_by").withColumnRenamed("n", "size")
    side = lambda rows, s: rows.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("cls", "size", "place", "grp", *_PARITIES)])
    outside, inside = side(members.where("grp <> leader_grp"), "a"), side(members, "b")
    length = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    room = f"(100 + {percent}) * least(size_a - place_a, size_b - place_b) >= {percent} * (size_a + size_b)"
    apart = " + ".join(f"bit_count({p}_a ^ {p}_b)" for p in _PARITIES)
    alike = f"(100 + {percent}) * (size_a + size_b - ({apart})) >= 2 * {percent} * (size_a + size_b)"
    rest = outside.join(inside, "shingle").where(f"grp_a <> grp_b and {length} and {room} and {alike}")
    more = linked(rest.select(F.least("cls_a", "cls_b").alias("cls_a"), F.greatest("cls_a", "cls_b").alias("cls_b")))

    groups = connected_components(links.union(more)).withColumnRenamed("node", "rep")
    named = classes.select("cls", "rep").join(groups, "rep", "left").select("cls", F.coalesce("component", "rep").alias("component_id"))
    found = sets.join(named, "cls", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
