"""Market screens with a looser deviation bound: at small scales bars are sparse and
every ticker has a large mean deviation, so the default bound of 0.05 keeps none."""

from __future__ import annotations

from lumenfold.jobs import markets
from tests.oracle import assert_same


def test_screen_candidates_loose_bound(spark, sf001):
    sql = "WITH " + markets._LATEST + "," + markets._screen_sql(0.01, 10.0) + "SELECT * FROM sc"
    df = markets.screen_candidates(spark, sf001, max_stdev=10.0)
    assert df.count() > 0
    assert_same(df, sql, sf001)


def test_trade_schedule_loose_bound_is_ordered(spark, sf001):
    sql = "WITH " + markets._LATEST + "," + markets._screen_sql(0.01, 10.0) + "," + markets._PEAK_TROUGH + """
    SELECT sc.ticker, movement, mean_stdev, close, trough_hour AS buy_hour, peak_hour AS sell_hour
    FROM sc JOIN pt ON sc.ticker = pt.ticker
    """
    df = markets.trade_schedule(spark, sf001, max_stdev=10.0)
    assert_same(df, sql, sf001)
    rows = df.collect()
    keys = [(-r.movement, r.ticker) for r in rows]
    assert keys == sorted(keys)


def test_sector_shares_sum_to_one(spark, sf001, scratch_dir):
    df = markets.sector_peak_hours(spark, sf001, export_path=f"{scratch_dir}/sector_csv")
    for r in df.groupBy("sector").agg({"share": "sum"}).collect():
        assert abs(r[1] - 1.0) < 1e-9
    exported = spark.read.option("header", True).csv(f"{scratch_dir}/sector_csv")
    assert exported.columns == ["sector", "hour", "peaks", "share"]
    assert exported.count() == df.count()


def test_min_price_drops_zero_bars(spark):
    from lumenfold.plans import markets as mk

    # made-up bars: day 1 has a zero-price bar at 931 that would shift ranks
    bars = spark.createDataFrame(
        [("T", 1, 930, 1.0, 1.0, 1.0, 1.0, 1), ("T", 1, 931, 0.0, 0.0, 0.0, 0.0, 1), ("T", 1, 932, 1.0, 1.0, 1.0, 1.0, 1),
         ("T", 2, 930, 1.0, 1.0, 1.0, 1.0, 1), ("T", 2, 932, 1.0, 1.0, 1.0, 1.0, 1)],
        "ticker string, date int, time int, open double, high double, low double, close double, volume bigint",
    )
    assert mk.predictability(bars).first().mean_stdev > 0
    assert mk.predictability(bars, min_price=0).first().mean_stdev == 0
