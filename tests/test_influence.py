"""Influence scores against a direct solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from lumenfold.jobs.graph import influential_people
from lumenfold.plans import influence as plans
from lumenfold.plans.influence import influence, listings


def _solved(links: set[tuple[int, int]], people: list[int], damping: float = 0.85) -> dict[int, float]:
    n, at = len(people), {p: i for i, p in enumerate(people)}
    lists = {p: [f for q, f in links if q == p] for p in people}
    step = np.zeros((n, n))
    for p in people:
        for f in lists[p] or people:
            step[at[f], at[p]] += damping / len(lists[p] or people)
    return dict(zip(people, np.linalg.solve(np.eye(n) - step, np.full(n, (1 - damping) / n))))


def _check(result, links, people):
    rows, exact = result.collect(), _solved(links, people)
    assert sorted(r.person for r in rows) == people
    assert sum(r.score for r in rows) == pytest.approx(1, abs=1e-9)
    for r in rows:
        assert r.score == pytest.approx(exact[r.person], rel=1e-4)
        assert r.listed_by == sum(f == r.person for _, f in links)


GRAPHS = {
    "repeated, self and empty": ["1 : 2 3 2", "1 : 3", "2 : 2 1", "3 :", "4 : 1", "no list", " 5 :\t9  x 1 "],
    "nobody lists anybody": ["1 :", "2 :", "3 : 3"],
    "star, where amounts swing to and fro": [f"{i} : 0" for i in range(1, 40)] + ["0 : " + " ".join(map(str, range(1, 40)))],
    "long ring fed at one place": [f"{i} : {(i + 1) % 20}" for i in range(20)] + [f"{i} : 0" for i in range(100, 160)],
    "chain": [f"{i} : {i + 1}" for i in range(12)],
}


@pytest.mark.parametrize("lines", GRAPHS.values(), ids=GRAPHS.keys())
def test_scores_solve_the_equations(spark, lines):
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    links = {tuple(r) for r in listings(frame).collect()}
    heads = {int(line.split(":")[0]) for line in lines if ":" in line}
    listed = {int(t) for line in lines if ":" in line for t in line.split(":")[1].split() if t.isdigit()}
    _check(influence(frame, hot_size=7), links, sorted(heads | listed))


def test_few_steps_are_enough(spark, monkeypatch):
    rng, steps, step = np.random.default_rng(5), [], plans._step
    lists = {p: sorted({int(f) for f in rng.integers(0, 200, 12)} - {p}) for p in range(200)}
    frame = spark.createDataFrame([(f"{p} : {' '.join(map(str, fs))}",) for p, fs in lists.items()], "line string")
    monkeypatch.setattr(plans, "_step", lambda *args, **kwargs: steps.append(1) or step(*args, **kwargs))
    _check(influence(frame), {(p, f) for p, fs in lists.items() for f in fs}, list(range(200)))
    assert len(steps) <= 12


def test_stored_lines(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/friend_lines.parquet")
    links = {tuple(r) for r in listings(lines).collect()}
    result = influential_people(spark, sf0001)
    _check(result, links, sorted(r.person for r in result.collect()))
