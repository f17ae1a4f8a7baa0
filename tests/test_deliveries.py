"""Record files taken in over time, and the check of a loaded table. All records are made up for the tests."""

from __future__ import annotations

import os
import random
import uuid

import pytest

from summit.operators.load_check import count_kinds
from summit.plans.deliveries import check_load, corrected_winners, record_history, take_in_files
from summit.schema import BIRTH_SCHEMA
from tests.avro_files import birth_schema, write_avro
from tests.helpers import bag


def _records(rng: random.Random, n: int) -> list[tuple]:
    pick = lambda *values: rng.choice(values)
    return [(pick("CA", "NY", None), pick("F", "M"), pick(1990, 1991, None), pick("Ada", "Bo, Jr", None), pick(None, 0, 5, 6, 2**40)) for _ in range(n)]


def _low(value):
    return (value is not None, value if value is not None else 0)


def _winners(deliveries: dict[int, list[tuple]]) -> set[tuple]:
    counts = {}
    for file_id in sorted(deliveries):
        own = {}
        for *key, number in deliveries[file_id]:
            own[tuple(key)] = max(own.get(tuple(key)), number, key=_low)
        counts |= {key: (number, file_id) for key, number in own.items()}
    text = lambda t: (t is not None, t or "")
    order = lambda item: (_low(item[1][0]), text(item[0][0]), text(item[0][1]), text(item[0][3]))
    years = {key[2] for key in counts}
    best = [max(((k, v) for k, v in counts.items() if k[2] == y), key=order) for y in years]
    return {(*key, *value) for key, value in best}


def test_files_taken_in_over_several_runs_or_at_once(spark, tmp_out):
    rng = random.Random(3)
    inbox, table = f"{tmp_out}/inbox", f"{tmp_out}/table"
    os.mkdir(inbox)
    assert corrected_winners(spark, table).count() == 0
    deliveries = {}
    for file_id in (2, 9, 10):
        deliveries[file_id] = _records(rng, 12)
        write_avro(spark, f"{inbox}/{file_id}.avro", birth_schema(), deliveries[file_id])
        assert {tuple(r) for r in take_in_files(spark, inbox, table).collect()} == _winners(deliveries)
    versions = len(os.listdir(table))
    take_in_files(spark, inbox, table)
    assert len(os.listdir(table)) == versions
    # A version that was not finished is not seen.
    os.makedirs(f"{table}/{99:09d}-{uuid.uuid4().hex}/winners")
    assert {tuple(r) for r in corrected_winners(spark, table).collect()} == _winners(deliveries)
    assert {tuple(r) for r in take_in_files(spark, inbox, f"{tmp_out}/other").collect()} == _winners(deliveries)


def test_history_of_counts_over_several_runs_or_at_once(spark, tmp_out):
    rng = random.Random(4)
    inbox, table = f"{tmp_out}/inbox", f"{tmp_out}/history"
    os.mkdir(inbox)
    periods = {}
    for file_id in (2, 9, 10, 11):
        records = _records(rng, 30)
        write_avro(spark, f"{inbox}/{file_id}.avro", birth_schema(), records)
        own = {}
        for *key, number in records:
            own[tuple(key)] = max(own.get(tuple(key)), number, key=_low)
        for key, number in own.items():
            past = periods.setdefault(key, [])
            if not past or past[-1][0] != number:
                if past:
                    past[-1][2] = file_id
                past.append([number, file_id, None])
        if file_id != 9:  # 9 and 10 are taken in together
            want = bag((*key, *p) for key, past in periods.items() for p in past)
            assert bag(record_history(spark, inbox, table).collect()) == want
    assert bag(record_history(spark, inbox, f"{tmp_out}/other").collect()) == want
    assert max(map(len, periods.values())) > 2
    write_avro(spark, f"{inbox}/3.avro", birth_schema(), _records(rng, 1))
    with pytest.raises(ValueError, match="file 3 arrived after file 11"):
        record_history(spark, inbox, table)


def test_kinds_of_keys_that_are_counted_already(spark):
    rows = [("TX", "same", 7, None, None), ("TX", "surplus", 2, None, None), ("TX", "changed", 1, 5, 3), ("TX", "changed", 1, None, 3), (None, "missing", 1, 4, None)]
    found = spark.createDataFrame(rows, "state string, kind string, keys long, delivered long, loaded long")
    assert bag(count_kinds(found, "state", "keys").collect()) == bag([("TX", 0, 2, 7, 2, -2), (None, 1, 0, 0, 0, 0)])


def test_load_check_counts_each_key_once(spark, tmp_out):
    rng = random.Random(5)
    sides = [_records(rng, 25), _records(rng, 25)]
    frames = [spark.createDataFrame(rows, BIRTH_SCHEMA) for rows in sides]
    got = bag(check_load(*frames, f"{tmp_out}/report", view="differences").collect())

    best = []
    for rows in sides:
        own = {}
        for *key, number in rows:
            own[tuple(key)] = max(own.get(tuple(key)), number, key=_low)
        best.append(own)
    want, listed = {}, []
    for key in best[0].keys() | best[1].keys():
        row = want.setdefault(key[0], [0] * 5)
        a, b = best[0].get(key), best[1].get(key)
        kind = 0 if key not in best[1] else 1 if key not in best[0] else 2 if a == b else 3
        row[kind] += 1
        row[4] += b - a if kind == 3 and None not in (a, b) else 0
        if kind in (0, 3):
            listed.append((*key, a, b, "missing" if kind == 0 else "changed"))
    assert got == bag([(state, *row) for state, row in want.items()])
    assert bag(spark.read.parquet(f"{tmp_out}/report").collect()) == bag(spark.table("differences").collect()) == bag(listed)
