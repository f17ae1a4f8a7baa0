"""The training-text queries and the corpus pipeline over a whole data folder."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from summit.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


@pytest.mark.parametrize(
    "query",
    [queries.pseudonymised_documents, queries.source_mix, queries.document_toxicity, queries.document_quality, queries.document_fingerprints, queries.document_token_counts],
)
def test_each_document_has_one_row(spark, sf0001, texts, query):
    assert sorted(r.doc_id for r in query(spark, sf0001).select("doc_id").collect()) == sorted(texts)


def test_shared_lines(spark, sf0001, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    want = set()
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        want.add((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = queries.shared_lines_dropped(spark, sf0001).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_likelihoods_by_single_words(spark, sf0001, texts):
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    words = {doc_id: [*WORD.findall(text.translate(LOWER)), ""] for doc_id, text in texts.items()}  # "" is the end
    seen = Counter(w for doc_id, own in words.items() if not held_out(doc_id) for w in own)
    total, distinct = seen.total(), len(seen)
    rows = queries.document_likelihoods(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        base = math.fsum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own)
        known = sum(seen[w] > 0 for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(own), known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_groups_equal_those_of_all_links(spark, sf0001, texts):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in texts.items():
        own = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    group = {doc_id: doc_id for doc_id in texts}

    def first(doc_id):
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    for doc_id, own in sets.items():
        for other, both in Counter(o for shingle in own for o in holders[shingle] if o < doc_id).items():
            if 100 * both >= 85 * (len(own) + len(sets[other]) - both):
                a, b = sorted((first(doc_id), first(other)))
                group[b] = a
    found = queries.similar_document_groups(spark, sf0001).select("doc_id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in found} == {(d, len(own), first(d)) for d, own in sets.items()}


def test_pages_are_judged_by_host_and_folder(spark, sf0001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect()}
    rows = queries.page_quality(spark, sf0001).collect()
    assert sorted(r.page_id for r in rows) == sorted(urls)
    hosts, folders = defaultdict(list), defaultdict(list)
    for r in rows:
        address = urlsplit(urls[r.page_id])
        assert (r.host, r.path) == (address.hostname, address.path.split("/")[1] if address.path.count("/") > 1 else "")
        hosts[r.host].append(r.text_quality)
        folders[r.host, r.path].append(r.text_quality)
    assert len(hosts) > 10
    mean = sum(r.text_quality for r in rows) / len(rows)

    def worth(groups: dict, parent) -> float:
        """How many pages a parent's mean stands for."""
        inside = sum((p - sum(g) / len(g)) ** 2 for g in groups.values() for p in g) / (len(rows) - len(groups))
        between = sum(len(g) * (sum(g) / len(g) - parent(key)) ** 2 for key, g in groups.items())
        spread = (between - (len(groups) - 1) * inside) / (len(rows) - sum(len(g) ** 2 for g in groups.values()) / len(rows))
        return min(1e12, inside / max(spread, 1e-12))

    k = worth(hosts, lambda _: mean)
    of_host = {host: (sum(g) + k * mean) / (len(g) + k) for host, g in hosts.items()}
    k = worth(folders, lambda key: of_host[key[0]])
    for r in rows:
        own = folders[r.host, r.path]
        assert r.site_quality == pytest.approx((sum(own) - r.text_quality + k * of_host[r.host]) / (len(own) - 1 + k), rel=1e-6)


def test_text_of_a_page(spark):
    html = "<p>Tom &amp; <b>Ann</b><script>var t='</p>';</script><!-- <p>ad --><NAV><a>menu</a></nav> &amp;lt; end"
    found = spark.createDataFrame([(html,), (None,)], "html string").select(queries.page_text(F.col("html")).alias("t")).collect()
    assert found[0].t.split() == ["Tom", "&", "Ann", "&lt;", "end"] and found[1].t is None


def test_pipeline_encodes_whole_documents_that_it_kept(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer_file())
    rows = corpus_pipeline.run(spark, sf0001).collect()
    times = Counter(r.doc_id for r in rows)
    assert times and times.keys() <= texts.keys() and max(times.values()) <= 3
    size = {doc_id: len(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids) + 1 for doc_id in times}
    assert all(r.n_tokens == size[r.doc_id] for r in rows)
