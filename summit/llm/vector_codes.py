"""Compress vectors to one byte per part with trained codebooks (product quantisation).

Each vector is turned into integers and cut into equal parts; each part position has a
codebook, trained by Lloyd's rounds. Parts live with the codebook entry that they are
assigned to: the rows of the state are blocks of members of one (position, entry, salt),
their owner, which is also the key they are partitioned by. In each round

1. owners sum up their resident members, which gives the new entries;
2. every member looks for its nearest new entry where it lies;
3. only members that change entry are shuffled, to their new owner. The others stay.

The salt splits an entry's members over several owners, so an entry that holds a third of
all parts is no hot task. What reaches Spark's driver, and is broadcast, is the codebooks:
``parts * entries`` short vectors, whatever the number of rows. Each round's state is
written to the checkpoint folder, so a lost executor costs no earlier round.

All arithmetic is on integers, so results don't depend on the order of rows.

Defined cases: rows whose vector is null, empty, or holds null or non-finite components are left
out; shorter vectors are filled up with zeros; components beyond 16,384 count as 16,384,
so that all sums fit 64 bits; rows with a null id come last when the first entries are
chosen; repeated rows are kept, each with its code; with fewer rows than entries the
codebooks are smaller; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summit.llm.textbytes import mix
from summit.session import checkpoint_dir

#: One unit of a component, as a part of 1.
SCALE = 1024
#: Largest component after scaling.
LARGEST = 1 << 24
#: Members of one entry that one owner holds, about.
OWNER_MEMBERS = 1 << 18
#: Members that a task handles at a time.
BLOCK_MEMBERS = 1 << 16

_BLOCKS = "position int, entry int, salt int, moved boolean, ids binary, tags binary, parts binary"
_OWNER = ["position", "entry", "salt"]


def _integers(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors without nulls as rows of scaled integers, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(vectors), dims), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.clip(flat, -LARGEST, LARGEST)
    return out


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one of equals, and its squared distance."""
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Doubles are exact below 2 ** 53, and many times faster.
    kind = np.float64 if 4 * most * most * book.shape[1] < 1 << 53 else np.int64
    book = book.astype(kind)
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for k in range(0, len(parts), 8192):
        some = parts[k : k + 8192].astype(kind)
        apart = (book * book).sum(axis=1) - 2 * (some @ book.T)
        best = apart.argmin(axis=1)
        entry[k : k + 8192] = best
        error[k : k + 8192] = apart[np.arange(len(best)), best] + (some * some).sum(axis=1)
    return entry, error


def _blocks(position: int, entry: np.ndarray, salt: np.ndarray, moved: np.ndarray, ids: np.ndarray, tags: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Members of one position as one row for each owner, those that move apart from those that stay."""
    order = np.lexsort((moved, salt, entry))
    entry, salt, moved = entry[order], salt[order], moved[order]
    new = np.flatnonzero((np.diff(entry) != 0) | (np.diff(salt) != 0) | (np.diff(moved) != 0)) + 1
    begin = np.concatenate(([0], new)).astype(np.int64)
    ends = np.append(new, len(entry))
    pieces = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(begin.tolist(), ends.tolist(), strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(begin), position), pa.int32()),
            pa.array(entry[begin], pa.int32()),
            pa.array(salt[begin], pa.int32()),
            pa.array(moved[begin].astype(bool)),
            *[pieces(values[order]) for values in (ids, tags, parts)],
        ],
        ["position", "entry", "salt", "moved", "ids", "tags", "parts"],
    )


def _place(batches, books: np.ndarray, salts: int, kind: str):
    """Cut vectors into parts and assign each to its first entry."""
    positions, _, width = books.shape
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
        # Any salt will do; equal rows get different ones.
        salt = ((mix(ids.view(np.uint64)) + np.arange(len(ids), dtype=np.uint64)) % np.uint64(salts)).astype(np.int32)
        values = _integers(batch.column("vector"), positions * width)
        for position in range(positions):
            parts = values[:, position * width : (position + 1) * width]
            entry, _ = _nearest(parts, books[position])
            yield _blocks(position, entry, salt, np.zeros(len(ids), np.int8), ids, tags, parts.astype(kind))


def _members(batches, width: int, kind: str):
    """Yield (position, entry, salt, ids, tags, parts) for many resident members of a position at a time."""
    waiting: dict[int, list] = {}

    def take(position: int):
        blocks = waiting.pop(position)
        sizes = [len(b[2]) // 8 for b in blocks]
        entry, salt = (np.repeat([b[k] for b in blocks], sizes) for k in (0, 1))
        ids, tags, parts = (np.frombuffer(b"".join(b[k] for b in blocks), t) for k, t in ((2, np.int64), (3, np.int32), (4, kind)))
        return position, entry, salt, ids, tags, parts.reshape(-1, width).astype(np.int64)

    for batch in batches:
        for position, *block in zip(*[batch.column(c).to_pylist() for c in ("position", "entry", "salt", "ids", "tags", "parts")], strict=True):
            waiting.setdefault(position, []).append(block)
        for position in [p for p, blocks in waiting.items() if sum(len(b[2]) for b in blocks) >= 8 * BLOCK_MEMBERS]:
            yield take(position)
    for position in list(waiting):
        yield take(position)


def _sums(batches, width: int, kind: str):
    """The number of members and the sum of each of their components, for each entry."""
    for position, entry, _, _, _, parts in _members(batches, width, kind):
        order = np.argsort(entry, kind="stable")
        held, begin, n = np.unique(entry[order], return_index=True, return_counts=True)
        total = np.add.reduceat(parts[order], begin, axis=0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(total.size, position), pa.int32()),
                pa.array(np.repeat(held, width), pa.int32()),
                pa.array(np.tile(np.arange(width), len(held)), pa.int32()),
                pa.array(np.repeat(n, width), pa.int64()),
                pa.array(total.ravel()),
            ],
            ["position", "entry", "place", "n", "total"],
        )


def _reassign(batches, books: np.ndarray, kind: str):
    """Members with their nearest entry; ``moved`` marks those that it is new to."""
    for position, entry, salt, ids, tags, parts in _members(batches, books.shape[2], kind):
        nearest, _ = _nearest(parts, books[position])
        yield _blocks(position, nearest, salt, (nearest != entry).astype(np.int8), ids, tags, parts.astype(kind))


def _final(batches, books: np.ndarray, kind: str):
    """Each member's nearest entry and its error."""
    for position, _, _, ids, tags, parts in _members(batches, books.shape[2], kind):
        entry, error = _nearest(parts, books[position])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(tags), pa.array(entry << 8 * (len(books) - 1 - position)), pa.array(error)],
            ["id", "tag", "bits", "error"],
        )


def _residents(state: DataFrame, tasks: int) -> DataFrame:
    """The members at their owners: those that stayed are read where they lie, the others are shuffled."""
    moved = state.where("moved").repartition(*_OWNER)
    return state.where("not moved").union(moved).coalesce(tasks)


def encode_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all rows and encode them.

    Returns (id, label, code, error) for each row, and the codebooks as integers by
    part, entry and component. ``code`` has two hex digits for each part. The first
    entries are the parts of the rows with the smallest ids. At most 7 parts and 256
    entries are possible.
    """
    if not (1 <= parts <= 7 and 1 <= entries <= 256):
        raise ValueError("encode_vectors takes 1 to 7 parts and 1 to 256 entries")
    spark = rows.sparkSession
    checkpoint_dir(spark)
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.select(F.col(id_col).alias("row_id"), F.col(label_col).alias("label"), vector.alias("vector")).where(vector.isNotNull() & (F.size(vector) > 0) & ~bad)
    # The tag tells rows apart that share an id.
    keyed = kept.select(
        "row_id", "label", "vector", F.coalesce(F.col("row_id").cast("long"), F.lit(0)).alias("id"), F.shiftright(F.xxhash64("row_id", "vector"), 32).cast("int").alias("tag")
    )

    n, dims, low, high = kept.agg(F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = -(-(dims or parts) // parts)
    kind = "<i2" if n and SCALE * max(-low, high) < 1 << 15 else "<i4"
    first = kept.orderBy(F.col("row_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = np.ascontiguousarray(_integers(first, parts * width).reshape(-1, parts, width).transpose(1, 0, 2))
    salts = 1 + n // OWNER_MEMBERS

    placed = keyed.select("id", "tag", "vector").mapInArrow(lambda b, books=books: _place(b, books, salts, kind), _BLOCKS)
    state = placed.repartition(*_OWNER).checkpoint()
    tasks = max(1, state.rdd.getNumPartitions())
    for k in range(rounds):
        sums = _residents(state, tasks).mapInArrow(lambda b: _sums(b, width, kind), "position int, entry int, place int, n long, total long")
        sums = sums.groupBy("position", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        position, entry, place, count, total = (sums.column(c).to_numpy() for c in sums.column_names)
        books = books.copy()
        books[position, entry, place] = total // count
        if k < rounds - 1:
            state = _residents(state, tasks).mapInArrow(lambda b, books=books: _reassign(b, books, kind), _BLOCKS).checkpoint()

    found = _residents(state, tasks).mapInArrow(lambda b, books=books: _final(b, books, kind), "id long, tag int, bits long, error long")
    # Rows that are equal in id and vector have equal parts, each of them once for every such row.
    codes = found.groupBy("id", "tag").agg(F.expr("bit_or(bits)").alias("bits"), F.expr(f"sum(error) div (count(*) div {parts})").alias("error"))
    code = F.lower(F.lpad(F.hex("bits"), 2 * parts, "0"))
    coded = keyed.select("row_id", "label", "id", "tag").join(codes, ["id", "tag"])
    return coded.select(F.col("row_id").alias(id_col), F.col("label").alias(label_col), code.alias("code"), "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
