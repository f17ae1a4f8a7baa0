"""Token ids as Arrow files of equal-length sequences.

Documents are put in order of their id, encoded, closed with an end id and
packed without gaps into sequences of one length. Each Spark task writes one
Arrow IPC file whose batches hold fixed-size lists, so a trainer can map a file
and take any sequence without copying or decoding:

- ``ids``: fixed-size list of unsigned integers, padded with 0 at a file's end
- ``valid``: bit mask (little-endian bit order), set where ``ids`` is no padding
- ``ends``: bit mask, set on each document's last id
- ``doc_ids``: ids of the documents that end in the sequence, in order

A retried or repeated task writes a new file under its own name; only files
named in the manifest count.

Defined cases: a null text is an empty one; an empty document is its end id
alone; a null document id sorts first; repeated rows are written repeatedly;
an empty table gives an empty manifest. Other columns are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summit.llm import textbytes
from summit.llm.shared_files import open_folder, open_input
from summit.session import new_work_dir

MANIFEST = "path string, first_doc long, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"

#: Pieces whose ids a Python worker remembers; beyond it, it starts anew.
REMEMBERED_PIECES = 2_000_000

_SLOTS = 1 << 21

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

# Words with these bytes are encoded whole: non-ASCII letters and signs,
# apostrophes (contractions) and "<" (special tokens' names).
_WHOLE = np.arange(256) >= 128
_WHOLE[[ord("'"), ord("<")]] = True


class PieceEncoder:
    """Encodes texts through their distinct pieces, each encoded once.

    This needs a tokenizer that lower-cases, drops white space and splits words
    between letters and other signs, as ``word_bpe`` vocabularies do. A text's
    ids are then those of its pieces in a row, and since few pieces are new,
    this is many times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        # A direct-mapped table answers for nearly all pieces; the sorted arrays for those that lost their slot.
        self.slot_hash = np.zeros(_SLOTS, np.uint64)
        self.slot_entry = np.zeros(_SLOTS, np.int32)
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces
        self.entry = np.zeros(0, np.int64)  # their places in begin
        self.ids = np.zeros(0, np.uint32)
        self.begin = np.zeros(1, np.int64)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, first = textbytes.words(data, offsets)
        marks = np.concatenate(([0], np.cumsum(_WHOLE[data])))
        whole = marks[ends] > marks[starts]
        letter = _LETTERS[data]
        turn = np.flatnonzero(letter[1:] != letter[:-1]) + 1  # where letters meet other signs
        word = np.searchsorted(starts, turn, "right") - 1
        inner = (word >= 0) & (turn > starts[word]) & (turn < ends[word]) & ~whole[word] if len(starts) else np.zeros(len(turn), bool)
        cut = turn[inner]
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        return starts, ends, np.searchsorted(starts, offsets)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        text = data.tobytes()
        pieces = [text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        plain = _LETTERS[data[starts]] & np.array([p.isascii() and p.isalpha() for p in pieces], bool)
        found: list = [None] * len(pieces)
        model = self.tokenizer.model
        for k in np.flatnonzero(plain).tolist():  # already normalised and split: straight to the merges
            found[k] = [t.id for t in model.tokenize(pieces[k])]
        rest = np.flatnonzero(~plain).tolist()
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        entry = np.arange(len(self.begin) - 1, len(self.begin) - 1 + len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        known, entry = np.concatenate([self.known, hashes]), np.concatenate([self.entry, entry])
        order = np.argsort(known, kind="stable")
        self.known, self.entry = known[order], entry[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        data = textbytes.LOWER[data]
        starts, ends, first = self._pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        hashes = textbytes.span_hashes(data, starts, ends)
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        entry = self.slot_entry[slot].astype(np.int64)
        missed = np.flatnonzero(self.slot_hash[slot] != hashes)
        if len(missed):
            distinct, where, piece = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any():
                where = missed[where[new]]
                self._learn(data, starts[where], ends[where], distinct[new])
            found = self.entry[np.searchsorted(self.known, distinct)]
            entry[missed] = found[piece]
            slot = (distinct & np.uint64(_SLOTS - 1)).astype(np.int64)
            slot, last = np.unique(slot, return_index=True)
            self.slot_hash[slot], self.slot_entry[slot] = distinct[last], found[last]
        size = self.begin[entry + 1] - self.begin[entry]
        total = np.concatenate(([0], np.cumsum(size)))
        at = np.arange(total[-1]) + np.repeat(self.begin[entry] - total[:-1], size)
        return self.ids[at], np.diff(total[first])


class TextEncoder:
    """Encodes whole texts, with any tokenizer."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes()
        texts = [text[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes


@cache
def _encoder(tokenizer_file: str, by_piece: bool) -> PieceEncoder | TextEncoder:
    """One encoder per Python worker, which keeps it from task to task."""
    return (PieceEncoder if by_piece else TextEncoder)(tokenizer_file)


def _write_partition(batches, tokenizer_file: str, by_piece: bool, folder: str, length: int, end_id: int, dtype: np.dtype):
    writer, sink = None, None
    kind = pa.from_numpy_dtype(dtype)
    schema = pa.schema(
        {"ids": pa.list_(kind, length), "valid": pa.list_(pa.uint8(), length // 8), "ends": pa.list_(pa.uint8(), length // 8), "doc_ids": pa.list_(pa.int64())}
    )
    uri = f"{folder}/{uuid.uuid4().hex}.arrow"
    ids, ends, docs = np.zeros(0, dtype), np.zeros(0, bool), pa.array([], pa.int64())
    first_doc, n_docs, n_tokens = None, 0, 0

    def put(n: int, valid: np.ndarray) -> None:
        """Write the first ``n`` sequences of what is waiting."""
        nonlocal ids, ends, docs
        used = n * length
        counts = ends[:used].reshape(n, length).sum(axis=1)
        begin = np.concatenate(([0], np.cumsum(counts)))
        bits = lambda mask: pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(mask[:used], bitorder="little")), length // 8)
        writer.write_batch(
            pa.record_batch(
                [
                    pa.FixedSizeListArray.from_arrays(pa.array(ids[:used]), length),
                    bits(valid),
                    bits(ends),
                    pa.ListArray.from_arrays(pa.array(begin, pa.int32()), docs[: begin[-1]]),
                ],
                schema=schema,
            )
        )
        ids, ends, docs = ids[used:], ends[used:], docs[begin[-1] :]

    for batch in batches:
        if not batch.num_rows:
            continue
        if writer is None:
            system, path = open_folder(uri)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            sink = system.open_output_stream(path)
            writer = pa.ipc.new_file(sink, schema)
            first_doc = batch.column(0)[0].as_py()
        for first, last, data, offsets in textbytes.chunks(batch.column(1)):
            new, counts = _encoder(tokenizer_file, by_piece).encode(data, offsets)
            closed = np.empty(len(new) + len(counts), dtype)
            end = np.zeros(len(closed), bool)
            end[np.cumsum(counts + 1) - 1] = True
            closed[end], closed[~end] = end_id, new
            ids, ends = np.concatenate([ids, closed]), np.concatenate([ends, end])
            docs = pa.concat_arrays([docs, batch.column(0).slice(first, last - first).cast(pa.int64())])
            n_docs, n_tokens = n_docs + len(counts), n_tokens + len(closed)
            if len(ids) >= length:
                put(len(ids) // length, np.ones(len(ids), bool))
    if writer is None:
        return
    if len(ids):
        valid = np.arange(length) < len(ids)
        ids, ends = np.pad(ids, (0, length - len(ids))), np.pad(ends, (0, length - len(ends)))
        put(1, valid)
    writer.close()
    sink.close()
    yield pa.RecordBatch.from_pydict({"path": [uri], "first_doc": pa.array([first_doc], pa.int64()), "n_docs": [n_docs], "n_tokens": [n_tokens]})


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    by_piece: bool,
    folder: str | None = None,
    end_id: int = 1,
    length: int = 2048,
    id_bytes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode ``docs`` in order of ``id_col`` into Arrow files; return their manifest.

    ``by_piece`` chooses the fast encoder; see ``PieceEncoder`` for what it needs.

    ``folder`` must be reachable by all executors; without one, a new folder
    under the session's checkpoint folder is taken. ``length`` must be a
    multiple of 8; ``id_bytes`` is 2 for vocabularies below 65,536 ids, else 4.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-files")
    dtype = np.dtype(f"uint{8 * id_bytes}")
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = lambda batches: _write_partition(batches, tokenizer_file, by_piece, folder, length, end_id, dtype)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _read_files(batches):
    for batch in batches:
        for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            with open_input(uri) as source:
                reader = pa.ipc.open_file(source)
                count, crc = 0, 0
                for k in range(reader.num_record_batches):
                    part = reader.get_batch(k)
                    length = part.schema.field("ids").type.list_size
                    ids = part.column("ids").flatten().to_numpy().astype("<u4")
                    ends = np.flatnonzero(np.unpackbits(part.column("ends").flatten().to_numpy(), count=part.num_rows * length, bitorder="little")) + 1
                    counts, crcs, at = [], [], 0
                    for end in ends.tolist():
                        counts.append(count + end - at)
                        crcs.append(zlib.crc32(ids[at:end], crc))
                        count, crc, at = 0, 0, end
                    valid = int(np.unpackbits(part.column("valid").flatten().to_numpy()).sum())
                    count, crc = count + valid - at, zlib.crc32(ids[at:valid], crc)
                    counts = np.array(counts, np.int64)
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_ids").flatten(), pa.array(starts, pa.int64()), pa.array(counts), pa.array(crcs, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: one row per document.

    ``start`` is the number of ids before the document in the whole collection,
    ``ids_crc32`` the CRC-32 of its ids as little-endian 32-bit integers.
    """
    # One row per file: the running total over files is small at any scale.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(_read_files, DOCUMENTS)
