"""Stages of the corpus pipeline on small invented rows."""

from __future__ import annotations

import corpus_pipeline
from summit.llm import mixing


def test_near_copies_with_null_and_repeated_ids(spark):
    # All texts are made up for the test.
    one, two, three = (" ".join(f"{word}{k}" for k in range(60)) for word in ("ash", "elm", "oak"))
    rows = [(None, one), (None, two), (None, two), (1, one), (2, f"{one} more"), (2, two), (3, three), (3, three), (3, f"{three} more"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    got = sorted(map(tuple, kept.collect()), key=str)
    assert kept.columns == docs.columns
    assert [r for r in got if r[0] is None] == sorted(rows[:3], key=str)
    assert [r for r in got if r[0] in (1, 2, 4)] == sorted([(1, one), (2, two), (4, None), (4, "")], key=str)
    assert len([r for r in got if r[0] == 3]) == 1


def test_near_copies_beside_null_ids(spark):
    text = " ".join(f"fir{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (7, f"{text} more")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id for r in kept), key=str) == [5, None, None]


def test_the_mix_cuts_no_text(spark):
    texts = [" ".join(f"yew{k}" for k in range(n)) for n in range(20, 80)]
    docs = spark.createDataFrame([(k, t, "abc"[k % 3]) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    taken = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert taken and all(r.text == texts[r.doc_id] for r in taken)
    for source in "abc":
        asked = mixing.mix_sources(docs).where(f"source = '{source}'").agg({"taken": "sum"}).first()[0]
        assert abs(sum(len(r.text.split()) for r in taken if r.source == source) - asked) < 80
