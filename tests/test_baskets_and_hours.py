"""Products bought together, hours learned from the past, and keywords, on small cases worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from lumenfold.plans.markets import hourly_extremes, trading_hours_backtest
from lumenfold.plans.retail import bought_together
from lumenfold.plans.text import book_keywords


@pytest.mark.parametrize("small,hot_size", [(2, 5), (20, 1_000), (0, 50)])
def test_long_invoices_and_floors_change_no_companion(spark, small, hot_size):
    rng = random.Random(1)
    codes = [f"p{i}" for i in range(60)]
    invoices = {f"i{i}": set(rng.choices(codes, [1 / (1 + j) for j in range(60)], k=rng.randrange(1, 9))) for i in range(80)}
    invoices |= {"everything": set(codes), "alone": {"never with another"}}
    n, together = Counter(c for held in invoices.values() for c in held), Counter()
    for held in invoices.values():
        together.update(permutations(held, 2))
    expected = []
    for code in n:
        near = sorted((-t / (n[a] + n[b] - t), b, t) for (a, b), t in together.items() if a == code)[:5]
        expected += [(code, i + 1, b, t, -o) for i, (o, b, t) in enumerate(near)]
    rows = spark.createDataFrame([(i, c) for i, held in invoices.items() for c in held], "invoice string, stock_code string")
    assert sorted(map(tuple, bought_together(rows, small=small, hot_size=hot_size).collect())) == sorted(expected)


def test_missing_and_empty_codes_in_baskets(spark):
    held = [(None, "a"), ("i", "a"), ("i", "b"), ("i", None), ("i", "")]
    rows = bought_together(spark.createDataFrame(held, "invoice string, stock_code string")).collect()
    assert sorted(map(tuple, rows)) == [
        ("", 1, "b", 1, 1.0), ("", 2, "a", 1, 0.5), ("a", 1, "", 1, 0.5), ("a", 2, "b", 1, 0.5), ("b", 1, "", 1, 1.0), ("b", 2, "a", 1, 0.5)]


BARS = "ticker string, date int, time int, close double"


def _backtest(spark, bars):
    return sorted(map(tuple, trading_hours_backtest(hourly_extremes(spark.createDataFrame(bars, BARS))).collect()))


def test_hours_come_from_earlier_months(spark):
    january = [("A", 20160104, 930, 5.0), ("A", 20160104, 1000, 1.0), ("A", 20160104, 1100, 9.0), ("A", 20160105, 1200, None)]
    march = [("A", 20160301, 1001, 4.0), ("A", 20160301, 1001, 2.0), ("A", 20160301, 1030, 8.0), ("A", 20160301, 1100, 3.0),
             ("A", 20160302, 1000, 1.0), ("A", 20160303, 1100, 0.0)]
    expected = [("A", 201603, 10, 11, 1, 0.5)]
    assert _backtest(spark, january + march) == expected
    april = [("A", 20160401, 1500, 99.0), ("A", 20160401, 900, 0.5)] * 9
    assert [r for r in _backtest(spark, january + march + april) if r[1] < 201604] == expected


def test_keywords(spark):
    lines = [(1, 1, "End. the (end) sea"), (1, 2, None), (2, 1, "sea, «ça» -- b a"), (3, 1, "")]
    books = spark.createDataFrame(lines, "book_id long, line_no int, text string")
    found = [tuple(r)[:5] for r in book_keywords(books).orderBy("book_id", "position").collect()]
    assert found == [(1, 1, "END", 2, 1), (1, 2, "SEA", 1, 2), (2, 1, "B", 1, 1), (2, 2, "ÇA", 1, 1), (2, 3, "SEA", 1, 2)]
    assert book_keywords(books.filter("book_id = 1")).count() == 0
