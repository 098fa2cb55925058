"""Intraday price jobs over bars and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.plans import markets as mk
from lumenfold.sources import cut_lineage, output_path, read_table, write_csv


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bars")


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices of each ticker-day's last bar(s)."""
    return mk.daily_summary(_bars(spark, base_dir))


_LAST_BARS = """
WITH b AS (SELECT DISTINCT * FROM bars),
r AS (SELECT *, RANK() OVER (PARTITION BY ticker, date ORDER BY time {dir}) AS rk,
             MAX(open) OVER (PARTITION BY ticker, date) AS mx, MIN(open) OVER (PARTITION BY ticker, date) AS mn
      FROM b)
"""

DAILY_SUMMARY_SQL = _LAST_BARS.format(dir="DESC") + """
SELECT ticker, date, time, open, high, low, close FROM r WHERE rk = 1
"""


def ticker_daily_ohlc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low, close, volume and bar count per ticker and day."""
    return mk.daily_ohlc(_bars(spark, base_dir))


TICKER_DAILY_OHLC_SQL = """
WITH b AS (SELECT DISTINCT * FROM bars),
t AS (SELECT ticker, date, MAX(high) AS high, MIN(low) AS low, SUM(volume) AS volume, COUNT(*) AS bars,
             MIN(time) AS t0, MAX(time) AS t1 FROM b GROUP BY ticker, date),
o AS (SELECT DISTINCT b.ticker, b.date, b.open FROM b JOIN t ON b.ticker = t.ticker AND b.date = t.date AND b.time = t.t0),
c AS (SELECT DISTINCT b.ticker, b.date, b.close FROM b JOIN t ON b.ticker = t.ticker AND b.date = t.date AND b.time = t.t1)
SELECT t.ticker, t.date, o.open, t.high, t.low, c.close, CAST(t.volume AS BIGINT) AS volume, t.bars
FROM t JOIN o ON o.ticker = t.ticker AND o.date = t.date JOIN c ON c.ticker = t.ticker AND c.date = t.date
"""


def average_daily_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the mean daily range of opens over the open of the day's last bar."""
    return mk.average_daily_movement(_bars(spark, base_dir), "last")


_MOVEMENT = """
SELECT ticker, AVG(CASE WHEN open <> 0 THEN (mx - mn) / open END) AS movement FROM r WHERE rk = 1 GROUP BY ticker
"""
AVERAGE_DAILY_MOVEMENT_SQL = _LAST_BARS.format(dir="DESC") + _MOVEMENT


def average_daily_movement_first_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the mean daily range of opens over the open of the day's first bar."""
    return mk.average_daily_movement(_bars(spark, base_dir), "first")


AVERAGE_DAILY_MOVEMENT_FIRST_BASE_SQL = _LAST_BARS.format(dir="ASC") + _MOVEMENT


def predictability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the bar-weighted spread of within-day time ranks (a measure of missing bars)."""
    return mk.predictability(_bars(spark, base_dir), "time")


_SPREAD = """
t AS (SELECT ticker, time, STDDEV_POP(rk) AS sd, COUNT(*) AS n FROM r GROUP BY ticker, time)
SELECT ticker, SUM(n * sd) / SUM(n) AS mean_stdev FROM t GROUP BY ticker
"""
PREDICTABILITY_SQL = """
WITH r AS (SELECT ticker, time, RANK() OVER (PARTITION BY ticker, date ORDER BY time) AS rk FROM bars),
""" + _SPREAD


def predictability_by_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the bar-weighted spread of within-day close ranks per minute."""
    return mk.predictability(_bars(spark, base_dir), "close")


PREDICTABILITY_BY_CLOSE_SQL = """
WITH r AS (SELECT ticker, time, RANK() OVER (PARTITION BY ticker, date ORDER BY close DESC) AS rk
           FROM bars WHERE close IS NOT NULL),
""" + _SPREAD


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's close(s) at its latest known moment."""
    return mk.latest_price(_bars(spark, base_dir))


_LATEST = """
k AS (SELECT DISTINCT ticker, date, time, close FROM bars WHERE close IS NOT NULL),
lp AS (SELECT ticker, date, time, close FROM k
       WHERE (date, time) = (SELECT MAX((k2.date, k2.time)) FROM k k2 WHERE k2.ticker = k.ticker))
"""
LATEST_PRICE_SQL = "WITH " + _LATEST + "SELECT * FROM lp"


def sector_peak_hours(spark: SparkSession, base_dir: str, export_path: str | None = None) -> DataFrame:
    """Peak hours per sector; also exported as CSV with a header row."""
    result = cut_lineage(mk.sector_peak_hours(_bars(spark, base_dir), read_table(spark, base_dir, "listings")))
    write_csv(result, export_path or output_path(spark, "sector_peak_hours"))
    return result


SECTOR_PEAK_HOURS_SQL = """
WITH p AS (SELECT ticker, time FROM (SELECT *, MAX(close) OVER (PARTITION BY ticker, date) AS mx FROM bars)
           WHERE close = mx),
c AS (SELECT l.sector, substr(lpad(CAST(p.time AS VARCHAR), 4, '0'), 1, 2) AS hour, COUNT(*) AS peaks
      FROM p JOIN listings l ON p.ticker = l.symbol GROUP BY 1, 2)
SELECT sector, hour, peaks, peaks / SUM(peaks) OVER (PARTITION BY sector) AS share FROM c
"""


def peak_trough_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's most frequent hour of the daily closing peak and trough."""
    return mk.peak_trough_hours(_bars(spark, base_dir))


_PEAK_TROUGH = """
e AS (SELECT ticker, time // 100 AS hour,
             close = MAX(close) OVER (PARTITION BY ticker, date) AS is_peak,
             close = MIN(close) OVER (PARTITION BY ticker, date) AS is_trough
      FROM bars WHERE close IS NOT NULL),
pc AS (SELECT ticker, hour, COUNT(*) AS n FROM e WHERE is_peak GROUP BY 1, 2),
tc AS (SELECT ticker, hour, COUNT(*) AS n FROM e WHERE is_trough GROUP BY 1, 2),
pk AS (SELECT ticker, hour FROM pc WHERE n = (SELECT MAX(n) FROM pc x WHERE x.ticker = pc.ticker)),
tr AS (SELECT ticker, hour FROM tc WHERE n = (SELECT MAX(n) FROM tc x WHERE x.ticker = tc.ticker)),
pt AS (SELECT pk.ticker, CAST(pk.hour AS INTEGER) AS peak_hour, CAST(tr.hour AS INTEGER) AS trough_hour
       FROM pk JOIN tr ON pk.ticker = tr.ticker)
"""
PEAK_TROUGH_HOURS_SQL = "WITH " + _PEAK_TROUGH + "SELECT * FROM pt"


def screen_candidates(spark: SparkSession, base_dir: str, min_move: float = 0.01,
                      max_stdev: float = 0.05) -> DataFrame:
    """Tickers that move enough each day with a regular bar pattern, with their latest close."""
    bars = _bars(spark, base_dir)
    return mk.screen_candidates(cut_lineage(mk.minute_profile(bars), "minute-profile"), bars, min_move, max_stdev)


def _screen_sql(min_move: float, max_stdev: float) -> str:
    return f"""
lb AS (SELECT *, RANK() OVER (PARTITION BY ticker, date ORDER BY time DESC) AS rk,
              MAX(open) OVER (PARTITION BY ticker, date) AS mx, MIN(open) OVER (PARTITION BY ticker, date) AS mn
       FROM (SELECT DISTINCT * FROM bars)),
mv AS (SELECT ticker, round(AVG(CASE WHEN open <> 0 THEN (mx - mn) / open END), 3) AS movement
       FROM lb WHERE rk = 1 GROUP BY ticker),
tr_ AS (SELECT ticker, time, RANK() OVER (PARTITION BY ticker, date ORDER BY time) AS rk FROM bars),
sd AS (SELECT ticker, time, STDDEV_POP(rk) AS sd, COUNT(*) AS n FROM tr_ GROUP BY ticker, time),
ms AS (SELECT ticker, round(SUM(n * sd) / SUM(n), 3) AS mean_stdev FROM sd GROUP BY ticker),
sc AS (SELECT mv.ticker, movement, mean_stdev, lp.close FROM mv JOIN ms ON mv.ticker = ms.ticker
       JOIN lp ON lp.ticker = mv.ticker
       WHERE movement >= {min_move} AND mean_stdev > 0 AND mean_stdev <= {max_stdev})
"""


SCREEN_CANDIDATES_SQL = "WITH " + _LATEST + "," + _screen_sql(0.01, 0.05) + "SELECT * FROM sc"


def trade_schedule(spark: SparkSession, base_dir: str, min_move: float = 0.01,
                   max_stdev: float = 0.05) -> DataFrame:
    """Screened tickers with buy (usual trough) and sell (usual peak) hours, by descending movement."""
    bars = _bars(spark, base_dir)
    profile = cut_lineage(mk.minute_profile(bars), "minute-profile")
    return mk.trade_schedule(mk.screen_candidates(profile, bars, min_move, max_stdev), mk.usual_hours(profile))


TRADE_SCHEDULE_SQL = "WITH " + _LATEST + "," + _screen_sql(0.01, 0.05) + "," + _PEAK_TROUGH + """
SELECT sc.ticker, movement, mean_stdev, close, trough_hour AS buy_hour, peak_hour AS sell_hour
FROM sc JOIN pt ON sc.ticker = pt.ticker
"""


def trading_hours_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly gains of trading in each ticker's usual hours, learned from earlier months only."""
    return mk.trading_hours_backtest(cut_lineage(mk.hourly_extremes(_bars(spark, base_dir)), "hourly-extremes"))


TRADING_HOURS_BACKTEST_SQL = """
WITH b AS (SELECT ticker, date, date // 100 AS month, time, time // 100 AS hour, close,
                  close = MAX(close) OVER (PARTITION BY ticker, date) AS is_peak,
                  close = MIN(close) OVER (PARTITION BY ticker, date) AS is_trough
           FROM bars WHERE close > 0),
m AS (SELECT DISTINCT ticker, month FROM b),
c AS (SELECT m.ticker, m.month, b.hour, COUNT(*) FILTER (is_peak) AS peaks, COUNT(*) FILTER (is_trough) AS troughs
      FROM m JOIN b ON b.ticker = m.ticker AND b.month < m.month GROUP BY ALL),
h AS (SELECT DISTINCT ticker, month,
             FIRST_VALUE(hour) OVER (PARTITION BY ticker, month ORDER BY troughs DESC, hour) AS buy_hour,
             FIRST_VALUE(hour) OVER (PARTITION BY ticker, month ORDER BY peaks DESC, hour) AS sell_hour FROM c),
f AS (SELECT ticker, date, month, hour, close AS price FROM b
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date, hour ORDER BY time, close) = 1)
SELECT ticker, month, CAST(buy_hour AS INTEGER) AS buy_hour, CAST(sell_hour AS INTEGER) AS sell_hour,
       COUNT(*) AS days, AVG((s.price - b.price) / b.price) AS mean_gain
FROM h JOIN f b USING (ticker, month) JOIN f s USING (ticker, month, date)
WHERE b.hour = buy_hour AND s.hour = sell_hour GROUP BY ticker, month, buy_hour, sell_hour
"""


def moving_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike the daily price changes of every two tickers are."""
    return mk.moving_together(cut_lineage(mk.daily_changes(_bars(spark, base_dir)), "daily-changes"))


MOVING_TOGETHER_SQL = """
WITH p AS (SELECT ticker, date, close AS price FROM bars WHERE close > 0
           QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY time DESC, close) = 1),
c AS (SELECT ticker, date, LAG(date) OVER w AS since, price / LAG(price) OVER w - 1 AS change FROM p
      WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, COUNT(*) AS days,
       CASE WHEN MIN(a.change) < MAX(a.change) AND MIN(b.change) < MAX(b.change) THEN CORR(a.change, b.change) END AS correlation
FROM c a JOIN c b ON a.date = b.date AND a.since = b.since AND a.ticker < b.ticker
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""
