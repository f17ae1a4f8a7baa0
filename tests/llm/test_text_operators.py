"""The training-text operators against plain versions, on small invented rows.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from summit.llm import decontamination, fingerprints, line_dedup, logistic, mixing, neighbours, ngram_lm, pseudonyms, queries, similarity_join, site_quality, token_files, toxicity
from summit.llm.components import connected_components

DOCS = "doc_id long, text string, source string, doc string"
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()
ODD = [None, "", " \n\t", "One", "É é\n\nÉ é", "x" * 50_000, "a b c d e", "A b C d e"]


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(n))


def documents(spark, texts, sources=("s",)):
    rows = [(k, t, sources[k % len(sources)], "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def corpus() -> list:
    rng = random.Random(4)
    base = [words(rng, rng.randrange(5, 120)) for _ in range(40)]
    near = [f"{t} extra{k}" for k, t in enumerate(base[:15])]
    shared = "This line is shared by many documents."
    return [*ODD, *base, *near, *base[:5], *[f"{words(rng, 9)}\n {shared.upper() if k % 2 else shared}\t\n{k}" for k in range(12)]]


def word_list(text) -> list[str]:
    small = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", small)


def test_lines_in_three_documents_stay_in_the_last(spark):
    texts = corpus()
    docs = documents(spark, texts)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    want = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == k]
        want[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    bitmaps = line_dedup.line_keep_bitmaps(docs)
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.apply_keep_bitmaps(docs, bitmaps).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) == 11
    digest = line_dedup.apply_keep_bitmaps(docs, bitmaps, digest=True).where("doc_id = 3").first().text
    assert digest == hashlib.sha256(b"One").hexdigest()
    assert line_dedup.line_keep_bitmaps(docs.limit(0)).count() == 0


def test_a_line_of_all_documents_spans_tasks(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one and the same long line\nend").alias("text")).repartition(8)
    got = line_dedup.line_keep_bitmaps(docs).agg(F.count("*"), F.max("doc_id"), F.sum("n_dropped")).first()
    assert tuple(got) == (2999, 2998, 2999)


def test_sainte_lague_matches_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(50):
        votes, seats = [rng.choice([0, 1, 7, 30, 1000]) * rng.random() for _ in range(7)], rng.randrange(60)
        plain = [0] * 7
        for _ in range(seats if any(votes) else 0):
            plain[max(range(7), key=lambda k: (votes[k] / (2 * plain[k] + 1), -k))] += 1
        assert mixing.sainte_lague(votes, seats) == plain


def test_mix_meets_its_targets(spark):
    docs = documents(spark, corpus(), ("b", None, "a", "c"))
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    for name in ("a", "b", "c", None):
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r["size"] == len(word_list(r.text)) and r.taken <= 3 * r["size"] for r in own)
    taken = mixing.take_documents(mixed)
    assert taken.columns == docs.columns
    assert sum(len(word_list(r.text)) for r in taken.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_targets({"a": 10, "b": 100, None: 0}, (5, 2, 1), 3) == {"a": 30.0, "b": 80.0, None: 0.0}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
@pytest.mark.parametrize("by_piece", [True, False])
def test_token_files_round_trip(spark, tmp_out, by_piece):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*corpus(), "It's <|endoftext|> “x”.y don't 12ab,c", "ΑΣ İstanbul ﬁ é"]
    manifest = token_files.write_token_files(documents(spark, texts), file, by_piece, folder=f"{tmp_out}/tokens", length=64)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, manifest).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize(("crowded", "common"), [(similarity_join.CROWDED, similarity_join.COMMON_SHINGLES), (2, 10), (6, 1 << 20)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, crowded, common):
    monkeypatch.setattr(similarity_join, "CROWDED", crowded)
    monkeypatch.setattr(similarity_join, "COMMON_SHINGLES", common)
    rng, passage = random.Random(6), words(random.Random(7), 60)
    # Copies of one text with many edits, few of which are similar to each other, and a passage that many texts share.
    edited = [" ".join(w if rng.random() > 0.03 else f"new{rng.randrange(10**6)}" for w in passage.split()) for _ in range(40)]
    texts = [*corpus(), passage, *edited, *[f"{passage} {words(rng, k)}" for k in range(0, 60, 3)]]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := word_list(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = documents(spark, texts)
    got = {r.doc_id: tuple(r)[1:] for r in similarity_join.similar_groups(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert similarity_join.similar_groups(docs.limit(0)).count() == 0


def test_a_large_group_of_near_copies_shares_prefixes_only(spark):
    rng, base = random.Random(9), words(random.Random(10), 200).split()
    texts = [" ".join(base), *[" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in rng.sample(range(200), 50)]]
    shared = similarity_join._shared_prefixes(documents(spark, texts), 5, 80).collect()
    assert any(r.crowded for r in shared)
    # Each text brings the start of its set in one order, however many others share it.
    assert all(r.place <= r.n - -(-80 * r.n // 100) for r in shared)
    assert len({(r.shingle, r.cls) for r in shared}) == len(shared) <= sum({r.cls: r.n - -(-80 * r.n // 100) + 1 for r in shared}.values())
    # What the others were copied from has the fewest shingles of its own, so it leads.
    assert sum(share == 1 for share in {r.cls: r.share for r in shared}.values()) == 1


def test_common_shingles_are_counted_over_all_texts(spark):
    rng, passages = random.Random(8), [words(random.Random(k), 12) for k in range(6)]
    texts = [f"{words(rng, 5)} {passages[k % 6]} {passages[k % 4]}" for k in range(60)]
    held = Counter(s for t in texts for s in {tuple(word_list(t)[k : k + 5]) for k in range(len(word_list(t)) - 4)})
    keys, seen = similarity_join._common_shingles(documents(spark, texts).repartition(5), 5)
    assert sorted(seen.tolist()) == sorted(n for n in held.values() if n > 1)
    assert (np.diff(keys.astype(np.int64)) > 0).all()


@pytest.mark.parametrize("task_links", [1 << 20, 0])
def test_components_of_a_long_path(spark, monkeypatch, task_links):
    monkeypatch.setattr("summit.llm.components.TASK_LINKS", task_links)
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(90, 70), (70, 90), (5, 5)], "a long, b long"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 0) for k in range(60)} | {(70, 70), (90, 70)}


def test_edited_passages_are_found(spark):
    rng = random.Random(2)
    items = [words(rng, 25) for _ in range(6)]
    edited = items[1].upper().replace(" ", "\n", 4)[:40] + "q" + items[1].upper()[41:]
    docs = documents(spark, [*ODD, f"before {items[0]} after", edited, items[2][:60], words(rng, 200)])
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    for block_chars in (16_000_000, 300):  # one pass, and several
        found = decontamination.find_passages(docs, bench, block_chars=block_chars)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(8, 0), (9, 1)}
    assert decontamination.drop_contaminated(docs, found).count() == docs.count() - 2


def test_sketches_are_exact_for_small_texts_and_merge(spark):
    texts = ["a b c d e f g", "b c d e f g h", "", None, "A b", "a  b"]
    df = fingerprints.with_sketch(documents(spark, texts), "text", "sketch")
    rows = {r.doc_id: r.sketch for r in df.collect()}
    assert [len(rows[k]) for k in range(6)] == [3, 3, 0, 0, 1, 1] and rows[4] == rows[5]
    pair = spark.createDataFrame([(rows[0], rows[1])], "a array<long>, b array<long>")
    got = pair.select(fingerprints.resemblance("a", "b"), fingerprints.containment("a", "b"), fingerprints.distinct_shingles(fingerprints.merge_sketches("a", "b"))).first()
    assert tuple(got) == (0.5, pytest.approx(2 / 3), 4.0)


def test_previous_key_across_ranges(spark):
    keys = random.Random(3).sample(range(10**6), 500)
    got = neighbours.with_previous_key(spark.createDataFrame([(k,) for k in keys], "key long").repartition(7), "key", "previous")
    order = sorted(keys)
    assert {r.key: r.previous for r in got.collect()} == {k: order[n - 1] for n, k in enumerate(order)}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4111 1111-1111 1111.", "again 4111111111111111", "call +1 (632) 555-4827 or 632-555-4827", "on 2001-02-28, 12/31/1999, 30.02.2001", "from 10.0.200.7", "to Jo.Doe7@mail.example.com", "no 1234567890123456, 1.2.3", None, ""]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    first, again = (re.sub(r"\D", "", rows[k].text) for k in (0, 1))
    assert first == again != "4111111111111111" and luhn(first) and re.fullmatch(r"card \d{4} \d{4}-\d{4} \d{4}\.", rows[0].text)
    one, two = re.findall(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", rows[2].text)
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) and "632" not in (one[1:4], two[:3])
    assert re.fullmatch(r"on \d{4}-[01]\d-[0-3]\d, [01]\d/[0-3]\d/\d{4}, 30\.02\.2001", rows[3].text)
    assert all(int(o) < 256 for o in rows[4].text[5:].split(".")) and rows[4].text != texts[4]
    assert re.fullmatch(r"to [A-Z][a-z]\.[A-Z][a-z]{2}\d@mail\.example\.com", rows[5].text)
    assert [rows[k].text for k in (6, 7, 8)] == texts[6:] and [rows[k].n_replaced for k in range(9)] == [1, 1, 2, 2, 1, 1, 0, 0, 0]


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Card and telephone numbers are made up for the test.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 12/27", f"{spaced} 123", f"room 7 {card}", f"2027 {spaced}", f"{spaced} 5500 0000 0000 0004 9", "3782 822463 10005 1234", "room 712 632-555-4827", "41111111 11111111", "1234 5678 9012 3456 7"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    assert [rows[k].n_replaced for k in range(9)] == [1, 1, 1, 1, 2, 1, 1, 1, 0]
    new = rows[0].text[:16]
    grouped = " ".join(new[k : k + 4] for k in range(0, 16, 4))
    assert new != card and luhn(new)
    assert [rows[k].text for k in range(4)] == [f"{new} 12/27", f"{grouped} 123", f"room 7 {new}", f"2027 {grouped}"]
    assert rows[4].text.startswith(grouped) and rows[4].text.endswith(" 9") and rows[5].text.endswith(" 1234")
    assert rows[6].text.startswith("room 712 ") and rows[8].text == texts[8]


def test_permutation_is_one_to_one(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert values.select(pseudonyms.permute_text(F.col("v"), "k").alias("p")).distinct().count() == 1000


def test_chain_and_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    texts, bad = [], []
    for k in range(600):
        bad.append(k % 5 == 0)
        texts.append(words(rng, 30) + (" nasty%%% word%%%" * 4 if bad[-1] else " fine."))
    docs = documents(spark, [*texts, None, ""], ("s1", "s2", None))
    labels = spark.createDataFrame([(k, int(b), int(not b)) for k, b in enumerate(bad[:300])], "doc_id long, rude int, quality int")
    sample = logistic.labelled_sample(docs.select("doc_id", "text"), labels, 250)
    assert sample.count() == 250
    scores = {r.doc_id: r.rude for r in toxicity.score_documents(docs, toxicity.fit_chain(sample.withColumn("poor", 1 - F.col("quality")), ["poor", "rude"])).collect()}
    assert len(scores) == 602 and all((scores[k] > 0.5) == bad[k] for k in range(300, 600))
    judged = site_quality.judge_documents(docs, site_quality.fit_quality(sample), "source", "doc").collect()
    assert len(judged) == 602 and all((r.quality < 0.5) == bad[r.doc_id] for r in judged if 300 <= r.doc_id < 600)


def test_base_score_is_exact_and_the_model_beats_it(spark):
    texts = corpus() * 3
    scored = ngram_lm.score_texts(documents(spark, texts), F.col("doc_id") % 7 != 2)
    count = Counter(w for k, t in enumerate(texts) if k % 7 != 2 for w in [*word_list(t), "\n"])
    total, distinct = sum(count.values()), len(count)
    rows = scored.collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = [*word_list(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in own))
    held_out = [r for r in rows if r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_the_model_keeps_rare_words_and_pairs_in_any_number_of_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "PART_TOKENS", 64)
    texts = [*corpus() * 3, None, ""]
    docs, training = documents(spark, texts), F.col("doc_id") % 7 != 2
    parts, bits = ngram_lm._filter_parts(docs.where(training).select("text"), 20_000)
    held = ngram_lm.CountFilter({r.part: bytes(r.bits) for r in parts.collect()}, bits, 0, 1 << bits)
    count = Counter()
    for k, t in enumerate(texts):
        if k % 7 != 2:
            for _, _, tokens, offsets in ngram_lm._tokens(pa.array([t], pa.string())):
                count.update(np.concatenate([ngram_lm._single(tokens), ngram_lm._pairs(tokens, offsets)[1]]).tolist())
    least = 1 + np.floor(np.log2(list(count.values())))
    found = held.levels(np.array(list(count), np.uint64))
    assert (found >= least).all() and (found > least).mean() < 0.2
    never_seen = np.random.default_rng(1).integers(1 << 63, size=100_000, dtype=np.uint64) * np.uint64(2)
    assert (held.levels(never_seen) > 0).mean() < 0.03
    whole = {r.doc_id: tuple(r) for r in ngram_lm.score_texts(docs, training).collect()}
    asked = {r.doc_id: tuple(r) for r in ngram_lm.score_texts(docs, training, broadcast_bytes=0).collect()}
    assert len(whole) == len(texts) and asked.keys() == whole.keys()
    assert all(asked[k] == pytest.approx(whole[k]) for k in whole)


def test_pseudonyms_of_very_long_runs_and_short_names(spark):
    long_domain = "ann@" + ".".join(["a"] * 100_000)
    texts = [long_domain, "7" + "-" * 1_000_000, "x@example.org", "Mail joe@example.org-_ or -jo@a.bc.", "a@b..c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for key in ("k", "other", "0"):
        made = pseudonyms.pseudonymise(docs, key)
        found = [r.text for r in made.orderBy("doc_id").collect()]
        assert found[0][3:] == long_domain[3:] and found[0] != long_domain
        assert found[1] == texts[1] and found[4] == texts[4]
        assert found[2][0] != "x" and found[2][1:] == "@example.org"
        assert re.fullmatch("Mail [a-z]{3}@example.org-_ or -[a-z]{2}@a.bc.", found[3]) and found[3] != texts[3]


def test_the_key_of_pseudonyms_is_not_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "ann@example.org 555-123-4567")], "doc_id long, text string")
    made = pseudonyms.pseudonymise(docs, "a-made-up-key")
    made.collect()
    assert "a-made-up-key" not in made._jdf.queryExecution().toString()


def test_every_row_has_a_fingerprint_beside_the_next_one(spark):
    rng = random.Random(8)
    plain = {k: words(rng, rng.randrange(1, 40)) for k in range(20)} | {20: None, 21: "", 22: "É é x"}
    rows = [*plain.items(), (7, plain[7]), (7, "another text of the same id"), (None, "no id"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars int")
    found = queries.fingerprints_beside_next(docs).collect()
    assert Counter((r.doc_id, r.n_chars) for r in found) == Counter((i, len(t or "")) for i, t in rows)
    by_id = {r.doc_id: r for r in found}
    for k in (22, 21, 20, 19, 15, 3):  # documents whose neighbours have ids of their own
        text, after = plain[k] or "", plain[k - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert by_id[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[k].near_next == (1.0 if by_id[k].fingerprint == by_id[k - 1].fingerprint else by_id[k].near_next)
    shingles = lambda t: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := word_list(t)) else set()
    a, b = shingles(plain[19]), shingles(plain[18])
    assert by_id[19].near_next == pytest.approx(len(a & b) / len(a | b))  # fewer shingles than a sketch holds
    assert queries.fingerprints_beside_next(docs.limit(0)).count() == 0
