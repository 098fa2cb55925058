"""Rows inside spans against a nested loop."""

from __future__ import annotations

import random

import pytest

from lumenfold.operators.intervals import rows_in_spans


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_equals_a_nested_loop(spark, width):
    rng = random.Random(width)
    points = [(i, rng.randrange(-60, 60)) for i in range(200)] + [(900, 5)] * 3 + [(901, None)]
    spans = [(i, (s := rng.randrange(-70, 70)), s + rng.choice([0, 1, 6, 7, 90, -1])) for i in range(40)]
    spans += [(99, None, 4), (99, 4, None), (98, -5, 5), (98, -5, 5)]
    found = rows_in_spans(spark.createDataFrame(points, "point int, at int"),
                          spark.createDataFrame(spans, "span int, first int, last int"), "at", "first", "last", width)
    expected = [(p, at, s, a, b) for p, at in points for s, a, b in spans
                if None not in (at, a, b) and a <= at <= b]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
