"""Profiles against direct counts on built rows with nulls, ties and a heavy value."""

from collections import Counter

import pytest

from linkforge.operators import profiling

ROWS = [("x" if i % 3 == 0 else f"v{i % 37}", None if i % 7 == 0 else f"k{i % 5}") for i in range(600)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "a string, b string")


def test_value_profile_ranks(df):
    got = {(r.column_name, r.value): r for r in profiling.value_profile(df, ["a", "b"], top=3, bottom=2).collect()}
    for k, col in enumerate(["a", "b"]):
        counts = Counter(r[k] for r in ROWS if r[k] is not None)
        total = sum(counts.values())
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        bottom = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))[:2]
        want = {v for v, _ in top} | {v for v, _ in bottom}
        assert {v for c, v in got if c == col} == want
        for i, (v, n) in enumerate(top, 1):
            assert got[(col, v)].rank_top == i and got[(col, v)].value_count == n
            assert got[(col, v)].share == pytest.approx(n / total)
        for i, (v, _) in enumerate(bottom, 1):
            assert got[(col, v)].rank_bottom == i


def test_distinct_and_frequent(df):
    d = {r.column_name: r for r in profiling.distinct_counts(df, ["a", "b"]).collect()}
    assert d["a"].approx_distinct == len({r[0] for r in ROWS})
    assert d["b"].approx_distinct == 5 and d["b"].non_null == sum(1 for r in ROWS if r[1] is not None)
    freq = {(r.column_name, r.value): r.approx_count for r in profiling.frequent_values(df, ["a"], 0.1).collect()}
    assert freq == {("a", "x"): 200}


def test_block_profile(spark):
    df = spark.createDataFrame([("p", "1"), ("p", "1"), ("p", "2"), ("q", None), ("q", "1")], "s string, d string")
    rows = {r.value: r for r in profiling.block_profile(df, [("s", "d")]).collect()}
    assert set(rows) == {"p | 1", "p | 2", "q | 1"}
    assert rows["p | 1"].block_pairs == 1 and rows["p | 1"].rank_top == 1
    assert all(r.total_pairs == 1 for r in rows.values())
