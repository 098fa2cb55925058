"""Ranking operators against brute force on small made-up tables with ties and NULLs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenfold.operators.ranking import (
    equal_to_position,
    keep_extreme,
    rank_equals,
    top_k,
    top_k_with_ties,
)
from lumenfold.operators.stats import approx_median, exact_median

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0,
    max_size=25,
)
SCHEMA = "g string, v int"


def _ranks(values, desc=True):
    ordered = sorted(values, reverse=desc)
    return {v: ordered.index(v) + 1 for v in values}


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_keep_extreme_by_group(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(keep_extreme(df, "v", by=["g"]).collect(), key=repr)
    want = []
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g and r[1] is not None]
        if vals:
            want += [r for r in rows if r[0] == g and r[1] == max(vals)]
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: repr(tuple(r)))


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 4))
def test_top_k_with_ties_and_rank_equals(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("v").isNotNull())
    vals = [r[1] for r in rows if r[1] is not None]
    ranks = _ranks(vals)
    got = sorted(r.v for r in top_k_with_ties(df, [F.desc("v")], k).collect())
    assert got == sorted(v for v in vals if ranks[v] <= k)
    got_eq = sorted(r.v for r in rank_equals(df, [F.desc("v")], k).collect())
    assert got_eq == sorted(v for v in vals if ranks[v] == k)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 4))
def test_equal_to_position(spark, rows, n):
    df = spark.createDataFrame(rows, SCHEMA)
    vals = [r[1] for r in rows if r[1] is not None]
    got = sorted(r.v for r in equal_to_position(df.filter(F.col("v").isNotNull()), "v", n).collect())
    ordered = sorted(vals, reverse=True)
    want = sorted(v for v in vals if len(ordered) >= n and v == ordered[n - 1])
    assert got == want


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 3)], SCHEMA)
    got = [(r.g, r.position) for r in top_k(df, [F.desc("v"), F.asc("g")], 3).collect()]
    assert got == [("d", 1), ("a", 2), ("b", 3)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.one_of(st.none(), st.integers(-5, 5))), max_size=30))
def test_exact_median_truncates_toward_zero(spark, rows):
    df = spark.createDataFrame(rows, "year int, ab int")
    got = {r.year: (r.n_values, r.median_ab) for r in exact_median(df, "ab", ["year"], "median_ab").collect()}
    want = {}
    for y in {r[0] for r in rows}:
        vals = sorted(r[1] for r in rows if r[0] == y and r[1] is not None)
        if vals:
            n = len(vals)
            lo, hi = vals[(n - 1) // 2], vals[n // 2]
            want[y] = (n, int((lo + hi) / 2))
    assert got == want


def test_approx_median_is_a_value_within_rank_error(spark):
    # made-up skewed values: one value holds a third of the rows
    vals = [7] * 300 + list(range(600))
    df = spark.createDataFrame([(1, v) for v in vals], "year int, ab int")
    r = approx_median(df, "ab", ["year"], "m").collect()[0]
    lo = sum(v < r.m for v in vals)
    hi = sum(v <= r.m for v in vals)
    assert r.n_values == len(vals) and r.m in vals
    assert lo <= 0.51 * len(vals) and hi >= 0.49 * len(vals)


def test_nth_ranked_modes_and_best_by(spark):
    from lumenfold.operators.ranking import best_by, nth_ranked

    # made-up counts: two groups tie for first place
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 4), (4, None)], "w int, n int")
    assert nth_ranked(df, "n", 2, mode="rank").count() == 0
    assert sorted(r.w for r in nth_ranked(df, "n", 2, mode="position").collect()) == [1, 2]
    assert [r.w for r in nth_ranked(df, "n", 3, mode="rank").collect()] == [3]
    g = spark.createDataFrame([("a", 1, 2), ("a", 1, 1), ("a", 0, 9), ("b", 3, 3)], "g string, x int, y int")
    got = sorted(tuple(r) for r in best_by(g, ["g"], [F.desc("x"), F.asc("y")]).collect())
    assert got == [("a", 1, 1), ("b", 3, 3)]


def test_approx_median_season_at_bats_on_tables(spark, sf001, odd_dir):
    import pyarrow.parquet as pq

    from lumenfold.jobs import leaderboards

    for base in (sf001, odd_dir):
        rows = pq.read_table(f"{base}/batting.parquet", columns=["year", "ab"]).to_pylist()
        by_year: dict[int, list[int]] = {}
        for r in rows:
            if r["ab"] is not None:
                by_year.setdefault(r["year"], []).append(r["ab"])
        got = {r.year: (r.n_values, r.approx_median_ab) for r in leaderboards.approx_median_season_at_bats(spark, base).collect()}
        assert set(got) == set(by_year)
        for year, vals in by_year.items():
            n, m = got[year]
            assert n == len(vals) and m in vals
            assert sum(v < m for v in vals) <= 0.51 * n and sum(v <= m for v in vals) >= 0.49 * n
