"""Vectorised splitting and hashing of UTF-8 texts inside Spark tasks.

Texts arrive as Arrow string arrays. They are handled as flat byte arrays with
row offsets, so words, lines and n-grams of many documents are found and hashed
by a few numpy operations. ASCII white space, ASCII case and line feeds look the
same on bytes as on code points, so no text is ever decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; a longer text is handled alone, whole.
CHUNK_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation: what separates words for classifiers.
SEPARATORS = SPACES.copy()
SEPARATORS[[c for c in range(128) if not chr(c).isalnum()]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = max(n, CHUNK_BYTES) + 1
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers[base] = tuple(tables)
    return _powers[base]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of whole texts.

    Null texts count as empty. A run holds about ``limit`` bytes, or one text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin among them."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes everywhere.

    The two ``variant``s are independent; together they give 128 bits.
    """
    base = _BASES[variant]
    powers, inverse = _power_tables(len(data), base)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(base))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    position = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        there = length > k
        at = position + k
        if there.all():
            out = mix(out + hashes[at]) if k % 2 else (out + hashes[at]) * np.uint64(_BASES[1])
        else:
            value = out[there] + hashes[at[there]]
            out[there] = mix(value) if k % 2 else value * np.uint64(_BASES[1])
    return mix(out), begin
