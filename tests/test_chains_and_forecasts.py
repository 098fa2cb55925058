"""Chains of teammates, demand forecasts, scores, hourly series, phrases and price changes, on small cases."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from lumenfold.functions.text import bare_words
from lumenfold.jobs import retail as retail_jobs
from lumenfold.operators.stats import part_borders
from lumenfold.operators.timeseries import with_next
from lumenfold.plans import demand
from lumenfold.plans.markets import daily_changes, moving_together
from lumenfold.plans.teammates import most_at_bats, teammate_chain
from lumenfold.plans.text import common_phrases
from lumenfold.plans.weather import hourly_temperatures

BATTING = "player_id string, year int, team_id string, ab int"


def chain(rows, start):
    """Steps by plain breadth-first search, and everybody's teammates."""
    rosters = {}
    for player, year, team, _ in rows:
        if team is not None:
            rosters.setdefault((year, team), set()).add(player)
    mates = {r[0]: set() for r in rows}
    for roster in rosters.values():
        for player in roster:
            mates[player] |= roster - {player}
    steps, edge = ({start: 0}, [start]) if start in mates else ({}, [])
    while edge:
        edge = [steps.setdefault(m, steps[p] + 1) and m for p in edge for m in sorted(mates[p]) if m not in steps]
    return steps, mates


def test_teammate_chain(spark):
    rng = random.Random(4)
    rows = [(f"p{rng.randrange(60):02}", 2000 + rng.randrange(6), rng.choice("ABCDEF"), rng.choice([None, 1, 5])) for _ in range(75)]
    rows += rows[:5] + [("alone", 2000, None, None), ("nobody", 2001, None, 3)]
    rows += [(f"q{i + d}", 1900 + i, "", 0) for i in range(12) for d in (0, 1)]  # a long chain
    batting = spark.createDataFrame(rows, BATTING)
    totals = Counter()
    for player, _, _, ab in rows:
        totals[player] += ab or 0
    best = min(totals, key=lambda p: (-totals[p], p))
    assert most_at_bats(batting) == best
    for start in (best, "q0", "unknown"):
        steps, mates = chain(rows, start)
        found = {r.player_id: (r.steps, r.via) for r in teammate_chain(batting, start).collect()}
        assert {p: s for p, (s, _) in found.items()} == {p: steps.get(p) for p in mates}
        for player, (far, via) in found.items():
            assert (via is None) if not far else (via in mates[player] and steps[via] == far - 1)
    empty = batting.limit(0)
    assert most_at_bats(empty) is None and teammate_chain(empty, None).count() == 0


def test_part_borders_are_exact(spark):
    rng = random.Random(2)
    groups = {"many": [rng.randrange(40) for _ in range(333)], "same": [7] * 12, "one": [3], "few": [1, 2]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v long")
    found = {(r.g, r.part): r.border for r in part_borders(df, "v", ["g"], 5).collect()}
    assert found == {(g, p): sorted(vs)[-(-p * len(vs) // 5) - 1] for g, vs in groups.items() for p in range(1, 5)}


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_next_row_across_blocks(spark, width):
    rng = random.Random(width)
    groups = {g: sorted(rng.sample(range(-50, 200), n)) for g, n in (("a", 60), ("b", 2), ("c", 1))}
    df = spark.createDataFrame([(g, p, f"{g}{p}") for g, ps in groups.items() for p in ps], "g string, p long, name string")
    found = {(r.g, r.p): r.next and tuple(r.next) for r in with_next(df, ["g"], "p", ["name"], width).collect()}
    assert found == {(g, p): (q, f"{g}{q}") if q is not None else None for g, ps in groups.items() for p, q in zip(ps, [*ps[1:], None])}


def test_hourly_series(spark):
    minute = 60
    points = [("A", 30 * minute, 10.0), ("A", 90 * minute, 20.0), ("A", 180 * minute, 0.0), ("A", 361 * minute, 5.0),
              ("B", 10 * minute, 1.0), ("C", 60 * minute, 2.0)]
    found = hourly_temperatures(spark.createDataFrame(points, "city string, seconds long, temp_f double")).orderBy("city", "hour").collect()
    at = {(r.city, r.hour.hour): (r.temp_f, r.measured) for r in found}
    assert len(found) == 7  # B has no full hour between its first and its last measurement
    assert at == {("A", 1): (15.0, False), ("A", 2): (pytest.approx(20 * 2 / 3), False), ("A", 3): (0.0, True),
                  ("A", 4): (None, False), ("A", 5): (None, False), ("A", 6): (None, False), ("C", 1): (2.0, True)}


def test_phrases_run_over_lines(spark):
    lines = [(1, 1, "The old"), (1, 2, " -- "), (1, 3, "sea. The old sea"), (2, 1, "the OLD"), (3, 1, "sea"), (3, 2, None)]
    words = spark.createDataFrame(lines, "book_id long, line_no long, text string").select("book_id", "line_no", bare_words("text").alias("words"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in common_phrases(words, min_count=2).collect()}
    assert found == {("THE", "OLD"): (3, pytest.approx(3 * 9 / 9), 1, 1), ("OLD", "SEA"): (2, pytest.approx(2 * 9 / 9), 1, 1)}
    assert common_phrases(words.limit(0)).count() == 0


def test_changes_need_the_same_day_before(spark):
    bars = [(t, d, 930, p) for d, ps in enumerate([(10., 5., 1.), (11., 5.5, 1.), (11., None, 1.), (22., 11., 1.), (11., 5.5, 1.)])
            for t, p in zip("XYZ", ps)]
    bars += [("X", 0, 900, 99.0), ("X", 0, 930, 12.0), ("X", 4, 931, 0.0)]  # earlier, dearer in the same minute, worthless
    changes = daily_changes(spark.createDataFrame(bars, "ticker string, date int, time int, close double"))
    found = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in moving_together(changes, min_days=2).collect()}
    # day 3 is not shared with Y, whose price before is of day 1
    assert found == {("X", "Y"): (2, pytest.approx(1.0)), ("X", "Z"): (4, None), ("Y", "Z"): (2, None)}


def weekly(spark, sold):
    return spark.createDataFrame([(c, w, u) for c, weeks in sold.items() for w, u in weeks.items()], "stock_code string, week int, units long")


def test_forecast_is_a_median_of_weeks(spark):
    sold = {"steady": {w: 10 for w in range(60, 100)} | {97: 9_000}, "rare": {70: 500}, "new": {100: 5}}
    found = {r.stock_code: r.medians for r in demand.medians(weekly(spark, sold), 100, [1, 4, 52]).collect()}
    assert found == {"steady": [10.0, 10.0, 10.0], "rare": [0.0, 0.0, 0.0]}
    # sales that grow every week are forecast best by the last one
    assert demand.best_look_back(weekly(spark, {"p": {w: w * w for w in range(60, 100)}}), 100) == 1
    assert demand.best_look_back(weekly(spark, {"new": {100: 5}}), 100) == 52


def test_later_sales_change_no_forecast(spark, tmp_path):
    def line(day, units, code="p"):
        return ("1", code, "", units, f"{day.month}/{day.day}/{day.year} 8:00", 1.5, "c", "France")

    monday = datetime.date(2011, 10, 3)
    early = [line(monday + datetime.timedelta(days=d), 3 + d % 5) for d in range(0, 63, 3)]
    schema = ("invoice string, stock_code string, description string, quantity int, invoice_date string, unit_price double, "
              "customer_id string, country string")
    found = []
    for name, late in (("few", []), ("many", [line(monday + datetime.timedelta(days=d), 900, c) for d in (36, 50, 61) for c in "pq"])):
        spark.createDataFrame(early + late, schema).write.parquet(f"{tmp_path}/{name}/invoice_lines.parquet")
        found.append({(r.stock_code, r.week): r for r in retail_jobs.demand_forecast(spark, f"{tmp_path}/{name}").collect()})
        coming = spark.table("demand_forecast")
        assert {r.week for r in coming.select("week").distinct().collect()} == {monday + datetime.timedelta(weeks=w) for w in range(8, 12)}
    few, many = found
    assert set(few) == set(many) == {("p", monday + datetime.timedelta(weeks=w)) for w in range(4, 8)}
    assert all(few[k].forecast == many[k].forecast for k in few) and any(few[k].units != many[k].units for k in few)


def test_forecast_beats_simple_guesses(spark, sf001):
    rows = retail_jobs.demand_forecast(spark, sf001).collect()
    assert all(r.forecast is not None for r in rows)
    assert sum(abs(r.forecast - r.units) for r in rows) <= 1.02 * sum(r.units for r in rows)


def test_equal_customers_share_scores(spark, tmp_path):
    rows = [(str(i), "p", "", 1, "1/5/2011 8:00", 2.0, f"c{i}", "France") for i in range(4)]
    rows += [("9", "p", "", 3, "2/5/2011 8:00", 2.0, "best", "France"), ("10", "p", "", 1, "never", 2.0, "best", "France")]
    spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, invoice_date string, "
                          "unit_price double, customer_id string, country string").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = {r.customer_id: tuple(r)[2:] for r in retail_jobs.customer_segments(spark, str(tmp_path)).collect()}
    assert found == {f"c{i}": (1, 2, 1, 1, 1) for i in range(4)} | {"best": (1, 6, 5, 1, 5)}
