"""Small made-up inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumenfold.operators.pairs import pairs_within
from lumenfold.operators.timeseries import trailing_window
from lumenfold.plans import graph, retail, weather


def test_friend_lines_parsing_and_symmetry(spark):
    # made-up adjacency lines: tab after the colon, missing spaces, repeats, a self link, an empty list
    lines = spark.createDataFrame(
        [("1 :\t2  3",), ("2:1 1 4",), ("3 : 3",), ("4 : ",), ("2:1 1 4",)], "line string"
    )
    edges = {tuple(r) for r in graph.friend_edges(lines).collect()}
    assert edges == {(1, 2), (2, 1), (1, 3), (3, 1), (2, 4), (4, 2)}
    people = {r.id for r in graph.people(lines).collect()}
    assert people == {1, 2, 3, 4}


def test_suggestions_never_name_friends_and_cover_everyone(spark):
    # made-up graph: 1 and 2 share 3, 4, 5, 6 (probably); 7 shares 3 and 4 with 1 (might)
    lines = spark.createDataFrame(
        [("1 : 3 4 5 6",), ("2 : 3 4 5 6",), ("7 : 3 4",), ("8 :",)], "line string"
    )
    edges = graph.friend_edges(lines)
    rows = {r.person: (list(r.might), list(r.probably)) for r in graph.suggest_connections(edges, graph.people(lines)).collect()}
    assert rows[1] == ([7], [2])
    assert rows[2] == ([7], [1])
    assert rows[7] == ([1, 2], [])
    assert rows[8] == ([], [])
    friends = {(r.src, r.dst) for r in edges.collect()}
    for p, (might, probably) in rows.items():
        assert all((p, q) not in friends and q != p for q in might + probably)


def test_rolling_and_hourly_means_are_exact(spark):
    # made-up readings: 150 in one hour, whose mean has no short decimal form
    from fractions import Fraction

    from lumenfold.plans import weather as wx

    temps = [10 + (i % 7) / 10 for i in range(150)]
    rows = [("x", 2006, 3, 1, f"5:{i % 60:02d} AM", t, 1.0, 50, "3.1", "Clear") for i, t in enumerate(temps)]
    obs = spark.createDataFrame(rows, "city string, year int, month int, day int, time_cst string, temperature_f double, "
                                      "dew_point_f double, humidity int, wind_speed_mph string, conditions string")
    mean = sum(Fraction(str(t)) for t in temps) / len(temps)
    last = wx.trailing_day_mean_temperature(obs).orderBy("ts").tail(1)[0]
    assert abs(last.mean_24h - float(mean)) < 1e-12
    assert wx.best_hour_by_month(obs).first().avg_temp == float(round(mean, 8))


def test_salted_pairs_equal_plain_pairs(spark):
    # made-up groups: group 0 is hot (30 items), the others small
    rows = [(0, i) for i in range(30)] + [(1, 1), (1, 2), (2, 5)]
    df = spark.createDataFrame(rows, "g bigint, item bigint")
    salted = sorted(tuple(r) for r in pairs_within(df, "g", "item", hot_size=4).collect())
    plain = sorted((g, a, b) for g, a in rows for g2, b in rows if g == g2 and a < b)
    assert salted == plain


def test_trailing_window_is_inclusive_and_bucket_independent(spark):
    # made-up readings two days apart at the edges of a 24-hour span
    rows = [("x", 0, 1.0), ("x", 86400, 3.0), ("x", 86400, 5.0), ("x", 86401, 7.0), ("x", 3 * 86400, 9.0)]
    df = spark.createDataFrame(rows, "city string, sec bigint, t double")
    for bucket in (86400, 2 * 86400, 10 * 86400):
        got = sorted(
            tuple(r)
            for r in trailing_window(df, ["city"], "sec", 86400, {"n": F.count("t"), "s": F.sum("t")}, bucket)
            .select("sec", "t", "n", "s")
            .collect()
        )
        assert got == [
            (0, 1.0, 1, 1.0),
            (86400, 3.0, 3, 9.0),
            (86400, 5.0, 3, 9.0),
            (86401, 7.0, 3, 15.0),
            (3 * 86400, 9.0, 1, 9.0),
        ]


def test_wall_clock_parsing_and_sentinels(spark):
    # made-up observations: 12 AM is hour 0, 12 PM hour 12; -9999 and NULL temperatures drop
    obs = spark.createDataFrame(
        [
            ("c", 2006, 3, 1, "12:53 AM", 40.0, "Calm"),
            ("c", 2006, 3, 1, "12:05 PM", 41.0, "-9999.0"),
            ("c", 2006, 3, 1, "1:53 PM", -9999.0, "3"),
            ("c", 2006, 3, 1, "2:53 PM", None, "3"),
        ],
        "city string, year int, month int, day int, time_cst string, temperature_f double, wind_speed_mph string",
    )
    got = [tuple(r) for r in weather.readings(obs).orderBy("ts").collect()]
    assert got == [
        ("c", dt.datetime(2006, 3, 1, 0, 53), 40.0, 0.0),
        ("c", dt.datetime(2006, 3, 1, 12, 5), 41.0, None),
    ]


def test_invoice_reasons_in_order(spark):
    # made-up invoice lines
    lines = spark.createDataFrame(
        [
            ("C1", "s", -1, "1/2/2011 8:00", 1.0, "7", "UK "),
            ("c2A", "s", 1, "1/2/2011 8:00", 1.0, None, "UK"),
            ("3A", "s", 1, "1/2/2011 8:00", 1.0, " ", "UK"),
            ("4", "s", 1, "1/2/2011 8:00", 1.0, " ", "UK"),
            ("5", "s", 3, "12/9/2011 8:00", 0.1, "9", " UK "),
        ],
        "invoice string, stock_code string, quantity int, invoice_date string, unit_price double, "
        "customer_id string, country string",
    )
    got = [(r.invoice, r.reason, r.month, r.country, r.spend) for r in retail.invoice_line_checks(lines).collect()]
    assert [g[1] for g in got] == ["cancelled", "cancelled", "adjustment", "no_customer", None]
    assert got[4][2] == 12 and got[4][3] == "UK" and str(got[4][4]) == "0.30"


def test_leading_and_trailing_frames_match_brute_force(spark):
    from lumenfold.operators.timeseries import range_window

    # made-up irregular times across several buckets
    times = [0, 5, 5, 9, 10, 19, 20, 21, 33, 40, 41, 59, 60]
    rows = [("k", t, float(i)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key string, sec bigint, v double")
    for before, after, bucket in [(10, 0, 10), (0, 10, 10), (3, 7, 7), (0, 4, 25)]:
        got = sorted(
            (r.sec, r.v, r.s)
            for r in range_window(df, ["key"], "sec", before, after, {"s": F.sum("v")}, bucket).collect()
        )
        want = sorted(
            (t, v, sum(v2 for _, t2, v2 in rows if t - before <= t2 <= t + after)) for _, t, v in rows
        )
        assert got == want


def test_book_documents_join_blocks_in_order(spark, odd_dir):
    from lumenfold.jobs.text import BOOK_DOCUMENTS_SQL
    from lumenfold.plans import text
    from tests.oracle import assert_same

    lines = spark.read.parquet(f"{odd_dir}/book_lines.parquet")
    assert_same(text.book_documents(lines, block_lines=3), BOOK_DOCUMENTS_SQL, odd_dir)


def test_birthplace_totals_null_modes(spark):
    from lumenfold.plans import leaderboards as lb

    # made-up players: one row of player p1 lacks triples
    batting = spark.createDataFrame(
        [("p1", 2, None), ("p1", 3, 1), ("p2", None, None)], "player_id string, doubles int, triples int"
    )
    people = spark.createDataFrame(
        [("p1", "Town", "ST"), ("p2", "Vale", "ST")], "player_id string, birth_city string, birth_state string"
    )
    column = {r.place: r.total for r in lb.place_extra_bases(batting, people, "column").collect()}
    row = {r.place: r.total for r in lb.place_extra_bases(batting, people, "row").collect()}
    assert column == {"Town/ST": 6}
    assert row == {"Town/ST": 4}
