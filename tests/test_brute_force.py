"""Operators checked against brute-force Python versions on random small tables.

Rows are drawn with nulls in every column, repeated rows, repeated keys,
non-ASCII and differently cased text, and counts beyond 32 bits.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from summit.functions.numeric import low32_signed
from summit.operators import compare, setops
from summit.operators.groups import (
    cross_group_max_matches,
    group_max,
    matches_any_group_max,
    tied_groups,
    top_per_group,
)
from tests.helpers import bag, births

ROW = st.tuples(
    st.sampled_from(["CA", "ca", "NY", None, "Ñ"]),
    st.sampled_from(["F", "M", "M ", None]),
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from(["Ann", "ann", "Zoë", "Zoë", None, "a,b"]),
    st.one_of(st.none(), st.integers(-2, 4), st.sampled_from([2**31, 2**32 + 3, 2**33])),
)
TABLE = st.lists(ROW, max_size=14)
SETTINGS = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def rank(value):
    """Sort key putting nulls below every value."""
    return (value is not None, value if value is not None else 0)


def str_rank(value):
    return (value is not None, value if value is not None else "")


def low32(n):
    if n is None:
        return None
    low = n & 0xFFFFFFFF
    return low - 2**32 if low >= 2**31 else low


def brute_top(rows, order):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    return Counter(max(g, key=order) for g in groups.values())


def default_order(r):
    return (rank(r[4]), str_rank(r[0]), str_rank(r[1]), str_rank(r[3]))


def maxima(rows):
    out = {}
    for r in rows:
        current = out.get(r[2])
        out[r[2]] = r[4] if current is None else (current if r[4] is None else max(current, r[4]))
    return out


@SETTINGS
@given(rows=TABLE)
def test_group_operators(spark, rows):
    df = births(spark, rows, 3)
    assert bag(top_per_group(df, ["year"], "number").collect()) == brute_top(rows, default_order)
    narrowed = [low32_signed("number"), "number", "state", "gender", "name"]
    assert bag(top_per_group(df, ["year"], narrowed).collect()) == brute_top(
        rows, lambda r: (rank(low32(r[4])), rank(r[4]), str_rank(r[0]), str_rank(r[1]), str_rank(r[3]))
    )
    m = maxima(rows)
    assert {r[0]: r[1] for r in group_max(df, ["year"], "number").collect()} == m
    ties = Counter(r for r in rows if r[4] == m[r[2]] or m[r[2]] is None)
    assert bag(top_per_group(df, ["year"], "number", ties="all").collect()) == ties
    values = {v for v in m.values() if v is not None}
    assert bag(matches_any_group_max(df, ["year"], "number").collect()) == Counter(r for r in rows if r[4] in values)
    cross = Counter(r for r in rows if r[4] is not None and r[4] < m[r[2]] and r[4] in values)
    assert bag(cross_group_max_matches(df, ["year"], "number").collect()) == cross
    tied = {}
    for r in rows:
        if r[4] is not None and r[4] == m[r[2]]:
            tied.setdefault(r[2], []).append(r)
    expected = Counter((y, m[y], len(g), len(set(g))) for y, g in tied.items() if len(g) >= 2)
    assert bag(tied_groups(df, ["year"], "number").collect()) == expected
    # The paths taken when the maxima are too many to broadcast.
    assert bag(top_per_group(df, ["year"], "number", broadcast_rows=-1).collect()) == brute_top(rows, default_order)
    assert bag(top_per_group(df, ["year"], "number", ties="all", broadcast_rows=-1).collect()) == ties


def pairs(left, right):
    """Full outer join on equal non-null year: (e, a) pairs with None for a missing side."""
    out = []
    for e in left:
        matches = [a for a in right if e[2] is not None and a[2] == e[2]]
        out += [(e, a) for a in matches] or [(e, None)]
    for a in right:
        if not any(a[2] is not None and e[2] == a[2] for e in left):
            out.append((None, a))
    return out


@SETTINGS
@given(left=TABLE, right=TABLE)
def test_reconciliation_operators(spark, left, right):
    e, a = births(spark, left, 2), births(spark, right, 3)
    joined = pairs(left, right)
    assert compare.full_join_on(e, a, ["year"]).count() == len(joined)
    assert compare.row_diff(e, a, ["year"]).count() == sum(1 for x, y in joined if x != y)
    numbers = [(None if x is None else x[4], None if y is None else y[4]) for x, y in joined]
    measure = sum(1 for p, q in numbers if p is None or q is None or p != q)
    assert compare.measure_diff(e, a, ["year"], "number").count() == measure
    assert bag(setops.symmetric_diff(e, a).collect()) == Counter(set(left) ^ set(right))
    surplus = [(*r, "expected") for r in (Counter(left) - Counter(right)).elements()]
    surplus += [(*r, "actual") for r in (Counter(right) - Counter(left)).elements()]
    assert bag(setops.bag_diff(e, a).collect()) == Counter(surplus)
    assert tuple(setops.bag_equal(e, a).first()) == (Counter(left) == Counter(right), len(surplus))
    assert bag(setops.intersect_distinct(e, a).collect()) == Counter(set(left) & set(right))
    assert bag(setops.except_distinct(e, a).collect()) == Counter(set(left) - set(right))
    counts = {r["side"]: r["row_count"] for r in compare.count_report(e, a).collect()}
    assert counts == {"Origin Data": len(left), "Result Data": len(right)}
