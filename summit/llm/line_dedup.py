"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Hashes of long enough keys are range-partitioned and sorted by
key, document (largest id first) and position. Each task then streams its rows:
the first document of a key keeps its lines; if at least ``min_documents`` hold
the key, all others lose theirs. Texts never travel with the keys. The result is
one compressed bitmap per document, which ``apply_keep_bitmaps`` applies.

Ranges are over key and document together, so a key that a third of all
documents hold spreads over many tasks. Only the first and the last key of a
task can reach into another; for these it passes on the lines of at most two
documents, which are settled together afterwards.

Defined cases: a null text is one empty line, as is an empty one; rows with equal
document ids count as one document and share a bitmap; rows with a null id lose
nothing; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from summit.llm import textbytes
from summit.session import checkpoint_dir

_LINES = "key long, key2 long, doc_id long, line int, n_lines int"
_DROPS = _LINES + ", open boolean, n_docs int"


def _line_keys(batches, min_chars: int):
    """Hashes of all keys with at least ``min_chars`` code points."""
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, offsets in textbytes.chunks(batch.column(1)):
            data = textbytes.LOWER[data]
            feeds = np.flatnonzero(data == 10)
            # A line runs from a text's start or a line feed to the next line feed or the text's end.
            starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
            ends = np.sort(np.concatenate([offsets[1:], feeds]), kind="stable")
            n_lines = np.diff(np.searchsorted(feeds, offsets)) + 1
            doc = np.repeat(np.arange(last - first), n_lines)
            line = np.arange(len(doc)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            solid = np.concatenate([np.flatnonzero(~textbytes.SPACES[data]), [len(data)]])
            starts = solid[np.searchsorted(solid[:-1], starts)]
            before = np.searchsorted(solid[:-1], ends)
            ends = np.where(before > 0, solid[before - 1] + 1, 0)
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            long = np.flatnonzero(starts < ends)
            long = long[points[ends[long]] - points[starts[long]] >= min_chars]
            keys = [textbytes.span_hashes(data, starts[long], ends[long], v).view(np.int64) for v in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0]), pa.array(keys[1]), ids.take(pa.array(first + doc[long])).cast(pa.int64()), pa.array(line[long], pa.int32()), pa.array(n_lines[doc[long]], pa.int32())],
                ["key", "key2", "doc_id", "line", "n_lines"],
            )


def _stream_drops(batches, min_documents: int):
    """Lines to drop, from rows sorted by key and falling document id.

    ``held`` keeps the rows of the current key that are not settled yet: those
    of its first document, and of the next ones while too few are seen.
    """
    columns = _LINES.replace(" long", "").replace(" int", "").split(", ")
    held, n_docs, first_key = None, 0, True

    def close(last: bool) -> pd.DataFrame:
        """The current key ends: what is still held stays, unless other tasks have more of the key."""
        return held.assign(open=True, n_docs=n_docs) if first_key or last else held.iloc[:0].assign(open=True, n_docs=0)

    def out(rows: pd.DataFrame) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(rows.astype({"n_docs": "int32", "line": "int32", "n_lines": "int32"}), preserve_index=False)

    for batch in batches:
        rows = batch.to_pandas()
        if rows.empty:
            continue
        key = rows[["key", "key2"]].to_numpy()
        turn = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        bounds = np.concatenate(([0], turn, [len(rows)]))
        if held is not None and tuple(held[["key", "key2"]].iloc[0]) != tuple(key[0]):
            if len(closing := close(False)):
                yield out(closing)
            held, n_docs, first_key = None, 0, False
        doc = rows["doc_id"].to_numpy()
        new_doc = np.ones(len(rows), bool)
        new_doc[1:] = doc[1:] != doc[:-1]
        new_doc[bounds[:-1]] = True
        if held is not None and held["doc_id"].iloc[-1] == doc[0]:
            new_doc[0] = False
        rank = np.cumsum(new_doc)
        rank -= np.repeat(rank[bounds[:-1]] - new_doc[bounds[:-1]], np.diff(bounds))  # 1 for a key's first document
        rank[: bounds[1]] += n_docs
        total = np.repeat(rank[bounds[1:] - 1], np.diff(bounds))
        dropped = (rank > 1) & (total >= min_documents)
        if held is not None and total[0] >= min_documents and n_docs < min_documents:
            late = held["doc_id"] != held["doc_id"].iloc[0]
            if late.any():
                yield out(held[late].assign(open=False, n_docs=0))
            held = held[~late]
        if dropped.any():
            yield out(rows[dropped].assign(open=False, n_docs=0))
        if len(bounds) > 2:  # the first key of the batch ends here, and so do all but the last
            if first_key:
                held = pd.concat([held, rows[: bounds[1]][~dropped[: bounds[1]]]])
                n_docs = int(total[0])
                yield out(close(False))
            held, first_key = None, False
        tail = slice(bounds[-2], None)
        held = pd.concat([held, rows[tail][~dropped[tail]]])[columns]
        n_docs = int(total[-1])
    if held is not None:
        yield out(close(True))


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series, n_lines: pd.Series) -> pd.Series:
    def pack(dropped: np.ndarray, n: int) -> bytes:
        keep = np.ones(n, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(d, n) for d, n in zip(lines, n_lines, strict=True)], dtype=object)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_lines, n_dropped, keep) for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap with a bit for each line, set if it stays.
    """
    checkpoint_dir(docs.sparkSession)
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(lambda b: _line_keys(b, min_chars), _LINES)
    order = ["key", "key2", F.desc("doc_id")]
    # Written once: what follows must see one and the same division into ranges.
    found = lines.repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(lambda b: _stream_drops(b, min_documents), _DROPS).checkpoint()
    opened = found.where("open")
    # A key has one open row set for each task that saw it.
    part = opened.withColumn("part", F.spark_partition_id()).groupBy("key", "key2", "part").agg(F.max("n_docs").alias("n"), F.max("doc_id").alias("doc"))
    whole = part.groupBy("key", "key2").agg(F.sum("n").alias("all_docs"), F.max("doc").alias("keeper"))
    late = opened.join(whole, ["key", "key2"]).where((F.col("all_docs") >= min_documents) & (F.col("doc_id") < F.col("keeper")))
    drops = found.where("not open").select("doc_id", "line", "n_lines").unionByName(late.select("doc_id", "line", "n_lines"))
    per_doc = drops.groupBy("doc_id").agg(F.collect_set("line").alias("lines"), F.max("n_lines").alias("n_lines"))
    return per_doc.select("doc_id", "n_lines", F.size("lines").alias("n_dropped"), _bitmap("lines", "n_lines").alias("keep"))


def _kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its lines before, and how many went."""
    text = text or ""
    n = text.count("\n") + 1
    if keep is None:
        return text, n, 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n).tolist()
    return "\n".join(line for line, stays in zip(text.split("\n"), bits, strict=True) if stays), n, n - sum(bits)


def _apply(batches, digest: bool):
    for batch in batches:
        texts, n_lines, dropped = [], [], []
        for text, keep in zip(batch.column(1), batch.column(2), strict=True):
            kept, n, d = _kept_lines(text.as_py(), keep.as_py())
            texts.append(hashlib.sha256(kept.encode()).hexdigest() if digest else kept)
            n_lines.append(n)
            dropped.append(d)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text without its dropped lines: (doc_id, n_lines, n_dropped, text).

    ``digest`` returns the SHA-256 of the kept text (lower-case hex) in place of it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(bitmaps.select("doc_id", "keep"), "doc_id", "left").mapInArrow(lambda b: _apply(b, digest), "doc_id long, n_lines long, n_dropped long, text string")
