"""Vector codes, ranked search and token counts against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from summit.llm import ranked_search, textbytes, token_counts, vector_codes

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ODD = [None, "", " \n\t", "One", "É é\n\nÉ é", "x" * 50_000, "it's 'll  we've", "the <|endoftext|> end", "\x00'd\x85s"]


def lower(text) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def texts(seed: int, count: int) -> list:
    rng = random.Random(seed)
    made = [" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(1, 60))) for _ in range(count)]
    return [*ODD, *made, *made[: count // 4]]


# Vector codes


def plain_codes(rows: list, parts: int, entries: int, rounds: int):
    """The same rounds one vector at a time, in Python's integers."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(cut(v, p), book)[1]].append(cut(v, p))
            for k, found in members.items():
                book[k] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    best = [[nearest(cut(v, p), books[p]) for p in range(parts)] for _, v, _ in kept]
    return [(i, label, "".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for (i, _, label), b in zip(kept, best, strict=True)], books


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, entry string").repartition(3)


@pytest.mark.parametrize(("owner", "block"), [(vector_codes.OWNER_MEMBERS, vector_codes.BLOCK_MEMBERS), (20, 16)])
def test_codes_equal_those_of_a_plain_lloyd(spark, monkeypatch, owner, block):
    monkeypatch.setattr(vector_codes, "OWNER_MEMBERS", owner)
    monkeypatch.setattr(vector_codes, "BLOCK_MEMBERS", block)
    rng = np.random.default_rng(5)
    rows = [(int(k) - 20, [float(x) for x in rng.normal(size=8).astype(np.float32)], int(k) % 3 or None) for k in rng.permutation(150)]
    rows += [(200 + k, rows[0][1], 1) for k in range(70)]  # a third of all rows are equal
    rows += [(-500, None, 1), (-501, [1.0] * 7 + [None], 1), (-502, [float("nan")] * 8, 1), (-503, [float("-inf")] * 8, 1), (-504, [], 1)]
    want, books = plain_codes(rows, parts=4, entries=16, rounds=4)
    found, got = vector_codes.encode_vectors(vectors(spark, rows), entries=16)
    assert sorted(map(tuple, found.collect())) == sorted(want, key=lambda r: r[0])
    assert got.tolist() == books


def test_odd_vectors_have_codes_of_their_own(spark):
    rows = [(None, [1.0, 2.0], None), (None, [1.0, 2.0], None), (0, [3e38, 0.5, 0.25], 1), (0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1)]
    found, _ = vector_codes.encode_vectors(vectors(spark, rows), parts=2, entries=4, rounds=1)
    found = found.collect()
    assert Counter((r.vec_id, r.label) for r in found) == Counter((i, label) for i, _, label in rows)
    assert len({r.code for r in found}) == 2
    empty, books = vector_codes.encode_vectors(vectors(spark, []))
    assert empty.count() == 0 and books.shape[:2] == (4, 0)


# Ranked search


def plain_search(docs: list, items: list, best: int) -> list:
    counts = [Counter(TERM.findall(lower(text))) for _, text in docs]
    n_docs, total = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    held = Counter(t for c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, _), count in zip(docs, counts, strict=True):
            m = 100 - 90 + (90 * sum(count.values()) * n_docs) // total
            terms = [t for t in set(TERM.findall(lower(text))) if count[t]]
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m)) for t in terms)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, k + 1, None if none else doc, -score) for k, (score, none, doc) in enumerate(sorted(scores)[:best])]
    return found


@pytest.mark.parametrize(("postings", "item_bytes"), [(ranked_search.BLOCK_POSTINGS, ranked_search.ITEM_BYTES), (150, 2000)])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, postings, item_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(textbytes, "CHUNK_BYTES", 4000)
    docs = [*enumerate(texts(1, 300)), (None, "w1 w2 w250 rare"), (7, "w3 rare")]
    items = [*enumerate(texts(2, 30)), (None, "w250 Rare"), (900, "nowhere")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), best=6)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items, best=6), key=key)


def test_search_in_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "item_id long, text string") for rows in ([], [(1, "a"), (1, "b")]))
    docs = some.withColumnRenamed("item_id", "doc_id")
    assert ranked_search.search(docs, none).collect() == []
    assert ranked_search.search(docs.limit(0), some).collect() == []
    assert [tuple(r) for r in ranked_search.search(docs, some.where("text = 'a'")).collect()][0][:3] == (1, 1, 1)


# Token counts


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_are_those_of_the_tokenizer():
    counter = token_counts.PieceCounter(tokenizer_file())
    rng = random.Random(3)
    signs = ["'", "'s", "'re", "ll", "ve", "'ll", "'m", "d", "t", " ", "  ", "\n", "\t", "a", "Ab", "é", "1", "23", "٣", "!", "—", "漢", "́", "\U0001f600", "​", "\x00", "\x85", "　", "'v", "e"]
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(1, 12)))
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ends, _ = counter.pieces(data, np.array([0, len(data)]))
        want = [text[a:b] for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 3])
def test_counts_are_those_of_whole_texts(spark, monkeypatch, name, frequent):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "MERGED", 2)
    rows = [*enumerate(texts(4, 80)), (None, "a b"), (3, "a b")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, piece string").repartition(5)
    found = token_counts.count_tokens(docs, tokenizer_file(name)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter(map(tuple, found)) == want
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file(name)).collect() == []


def test_frequent_pieces_come_from_all_tasks(spark):
    rows = [(f" common rare{k}",) for k in range(40) for _ in range(2)]
    found = token_counts.frequent_pieces(spark.createDataFrame(rows, "text string").repartition(8), tokenizer_file())
    assert found[0] == b" common" or found[0] == b" rare"
    assert pa.array(found).null_count == 0
