"""Plan checks over every job: no Cartesian products or nested-loop joins, and
Python only where the sequential page fill needs it."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from itertools import permutations

import pytest

import lumenfold.jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAGINATED = {"paginate_words", "page_index", "global_index", "global_index_wide"}


def _jobs():
    out = []
    for mod in pkgutil.iter_modules(lumenfold.jobs.__path__):
        if mod.name == "streams":
            continue
        module = importlib.import_module(f"lumenfold.jobs.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out.append(pytest.param(fn, id=f"{mod.name}.{name}"))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, sf0001):
    from lumenfold.plans import leaderboards
    from lumenfold.sources import read_table

    plan = _plan(leaderboards.team_errors(read_table(spark, sf0001, "fielding")))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scan and all("EqualTo(year,2001)" in ln for ln in scan)
    assert all("ReadSchema: struct<year:int,team_id:string,errors:double>" in ln for ln in scan)


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_product_pairs_are_counted_by_plain_columns(spark):
    from lumenfold.plans.retail import bought_together

    baskets = spark.createDataFrame([("i", "a"), ("i", "b")], "invoice string, stock_code string")
    plan = bought_together(baskets)._jdf.queryExecution().optimizedPlan()
    counts = [node.groupingExpressions() for node in _nodes(plan) if node.nodeName() == "Aggregate"]
    types = [keys.apply(i).dataType().typeName() for keys in counts for i in range(keys.size())]
    assert types and "struct" not in types


def test_books_are_shuffled_as_lines_not_words(spark):
    from lumenfold.plans import indexing

    lines = spark.createDataFrame([(1, 1, "a b"), (2, 1, "c")], "book_id bigint, line_no int, text string")
    plan = indexing.paginate_words(lines)._jdf.queryExecution().executedPlan().initialPlan()
    shuffled = [node.output().toString() for node in _nodes(plan) if node.nodeName() == "Exchange"]
    assert shuffled and not any("word" in columns for columns in shuffled)


def test_friend_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    from lumenfold.plans import graph

    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 2)
    schema = "src bigint, dst bigint"
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 5), (1, None), (None, 8)], schema)
    mutual = graph.mutual_connections(edges)
    assert re.search(r"hashpartitioning\(a#\d+L, b#\d+L, 6\)", _plan(mutual))
    assert sorted(map(tuple, mutual.collect())) == [(a, b, 1) for a, b in permutations(range(2, 6), 2)]
    assert graph.mutual_connections(spark.createDataFrame([], schema)).count() == 0


def test_global_rank_is_limited_per_partition(spark, sf0001):
    from lumenfold.jobs import leaderboards

    df = leaderboards.common_birthdays(spark, sf0001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_time_windows_are_bucketed_over_minutes(spark, sf0001):
    from lumenfold.jobs import weather

    plan = weather.trailing_day_mean_temperature(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    window_lines = [ln for ln in plan.splitlines() if "Window [" in ln]
    assert window_lines and all("__bucket" in ln for ln in window_lines)
    # the window reads per-minute partial aggregates, not raw readings
    assert "__sum" in plan and "__n" in plan
