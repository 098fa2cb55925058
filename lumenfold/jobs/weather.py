"""Weather jobs over the ``weather_obs`` city readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.plans import harmonize
from lumenfold.plans import weather as wx
from lumenfold.sources import cut_lineage, read_table, store_table


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_obs")


# Shared SQL: valid readings with a wall-clock timestamp.
_VALID = """
v AS (SELECT city, year, month, day, time_cst, temperature_f, wind_speed_mph,
             CAST(split_part(trim(time_cst), ':', 1) AS INTEGER) % 12
               + CASE WHEN upper(trim(time_cst)) LIKE '%PM' THEN 12 ELSE 0 END AS hour,
             CAST(substr(split_part(trim(time_cst), ':', 2), 1, 2) AS INTEGER) AS minute
      FROM weather_obs WHERE temperature_f IS NOT NULL AND temperature_f > -9999),
r AS (SELECT *, CAST(make_timestamp(year, month, day, hour, minute, 0) AS TIMESTAMP) AS ts FROM v)
"""


def weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings; stored as ``weather_readings``."""
    return store_table(wx.readings(_obs(spark, base_dir)), "weather_readings")


WEATHER_READINGS_SQL = "WITH " + _VALID + """
SELECT city, ts, temperature_f AS temp_f,
  CASE WHEN lower(trim(wind_speed_mph)) = 'calm' THEN 0.0
       WHEN TRY_CAST(trim(wind_speed_mph) AS DOUBLE) >= 0 THEN TRY_CAST(trim(wind_speed_mph) AS DOUBLE) END AS wind_mph
FROM r
"""


def daily_day_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily high, low and Hot/Cold/Neutral status per city."""
    return wx.daily_day_status(_obs(spark, base_dir))


_DAILY = """
d AS (SELECT city, make_date(year, month, day) AS date, MAX(temperature_f) AS high, MIN(temperature_f) AS low
      FROM weather_obs WHERE temperature_f IS NOT NULL AND temperature_f > -9999 GROUP BY city, year, month, day),
s AS (SELECT *, CASE WHEN high >= 95 THEN 'Hot' WHEN low <= -10 THEN 'Cold' ELSE 'Neutral' END AS status FROM d)
"""
DAILY_DAY_STATUS_SQL = "WITH " + _DAILY + "SELECT city, date, high, low, status FROM s"


def hot_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's hot spells with every city's readings meanwhile: does the heat come everywhere at once?"""
    return wx.hot_spells(_obs(spark, base_dir))


HOT_SPELLS_SQL = "WITH " + _DAILY + """,
n AS (SELECT city, date, date - CAST(ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS run
      FROM s WHERE status = 'Hot'),
p AS (SELECT city, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days FROM n GROUP BY city, run)
SELECT p.*, o.city AS observed_city, COUNT(*) AS readings, AVG(o.temperature_f) AS mean_temp, MAX(o.temperature_f) AS highest
FROM p JOIN weather_obs o ON make_date(o.year, o.month, o.day) BETWEEN p.start_date AND p.end_date
WHERE o.temperature_f > -9999 GROUP BY ALL
"""


def extreme_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of Hot, Cold and Neutral days per city."""
    return wx.extreme_day_counts(_obs(spark, base_dir))


EXTREME_DAY_COUNTS_SQL = "WITH " + _DAILY + "SELECT city, status, COUNT(*) AS days FROM s GROUP BY 1, 2"


def _two_cities(obs: DataFrame) -> tuple[str, str]:
    """The two alphabetically first cities (a bounded two-row lookup)."""
    rows = obs.select("city").distinct().orderBy("city").limit(2).collect()
    if len(rows) < 2:
        raise ValueError("seasonal_difference needs two cities")
    return rows[0][0], rows[1][0]


def seasonal_difference(spark: SparkSession, base_dir: str, city_a: str | None = None,
                        city_b: str | None = None) -> DataFrame:
    """Seasonal mean difference between two cities (by default the two
    alphabetically first cities of the table)."""
    obs = _obs(spark, base_dir)
    if city_a is None or city_b is None:
        city_a, city_b = _two_cities(obs)
    return wx.seasonal_difference(obs, city_a, city_b)


SEASONAL_DIFFERENCE_SQL = """
WITH c AS (SELECT city, ROW_NUMBER() OVER (ORDER BY city) AS k FROM (SELECT DISTINCT city FROM weather_obs)),
v AS (SELECT w.*, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                       WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Fall' ELSE 'Err' END AS season
      FROM weather_obs w WHERE temperature_f IS NOT NULL AND temperature_f > -9999),
m AS (SELECT season,
        AVG(temperature_f) FILTER (WHERE city = (SELECT city FROM c WHERE k = 1)) AS mean_a,
        AVG(temperature_f) FILTER (WHERE city = (SELECT city FROM c WHERE k = 2)) AS mean_b
      FROM v GROUP BY season)
SELECT season, mean_a, mean_b, mean_a - mean_b AS difference FROM m WHERE mean_a IS NOT NULL AND mean_b IS NOT NULL
"""


def hottest_period(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Per city, start dates of the hottest period of `days` days."""
    return wx.hottest_period(_obs(spark, base_dir), days)


def _hottest_sql(days: int) -> str:
    return f"""
WITH d AS (SELECT city, make_date(year, month, day) AS start_date, SUM(temperature_f::DECIMAL(24,6)) AS s,
                  COUNT(*) AS n
           FROM weather_obs WHERE temperature_f IS NOT NULL AND temperature_f > -9999 GROUP BY 1, 2),
p AS (SELECT d.city, d.start_date, d.start_date + {days - 1} AS end_date,
             round(SUM(e.s) / SUM(e.n), 6)::DOUBLE AS mean_temp
      FROM d JOIN d e ON d.city = e.city AND e.start_date BETWEEN d.start_date AND d.start_date + {days - 1}
      GROUP BY 1, 2)
SELECT city, start_date, CAST(end_date AS DATE) AS end_date, mean_temp FROM p
WHERE mean_temp = (SELECT MAX(mean_temp) FROM p q WHERE q.city = p.city)
"""


HOTTEST_PERIOD_SQL = _hottest_sql(7)


def hottest_period_eight_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hottest period under the start day plus the next seven days."""
    return wx.hottest_period(_obs(spark, base_dir), 8)


HOTTEST_PERIOD_EIGHT_DAYS_SQL = _hottest_sql(8)


def usual_coldest_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the clock time most often the coldest of its day."""
    return wx.usual_coldest_time(_obs(spark, base_dir))


def _coldest_sql(slot: str, slot_col: str) -> str:
    return "WITH " + _VALID + f""",
m AS (SELECT city, year, month, day, {slot_col} AS {slot}, AVG(temperature_f::DECIMAL(24,6)) AS mean
      FROM r GROUP BY 1, 2, 3, 4, 5),
c AS (SELECT city, {slot} FROM m
      WHERE mean = (SELECT MIN(mean) FROM m x WHERE x.city = m.city AND x.year = m.year AND x.month = m.month
                    AND x.day = m.day)),
n AS (SELECT city, {slot}, COUNT(*) AS days FROM c GROUP BY 1, 2)
SELECT * FROM n WHERE days = (SELECT MAX(days) FROM n x WHERE x.city = n.city)
"""


USUAL_COLDEST_TIME_SQL = _coldest_sql("time_cst", "time_cst")


def usual_coldest_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the hour of day most often the coldest of its day."""
    return wx.usual_coldest_hour(_obs(spark, base_dir))


USUAL_COLDEST_HOUR_SQL = _coldest_sql("hour", "hour")


def trailing_day_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, its city's mean temperature over the trailing 24 hours."""
    return wx.trailing_day_mean_temperature(_obs(spark, base_dir))


TRAILING_DAY_MEAN_TEMPERATURE_SQL = "WITH " + _VALID + """
SELECT city, ts, temperature_f AS temp_f,
  AVG(temperature_f) OVER (PARTITION BY city ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)
    AS mean_24h
FROM r
"""


def leading_day_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the mean temperature of its city over the next 24 hours."""
    return wx.leading_day_mean_temperature(_obs(spark, base_dir))


LEADING_DAY_MEAN_TEMPERATURE_SQL = "WITH " + _VALID + """
SELECT city, ts, temperature_f AS temp_f,
  AVG(temperature_f) OVER (PARTITION BY city ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 1 DAY FOLLOWING)
    AS mean_next_24h
FROM r
"""


def trailing_day_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, its city's lowest, highest and range over the trailing 24 hours."""
    return wx.trailing_day_temperature_range(_obs(spark, base_dir))


_RANGE = """,
w AS (SELECT city, ts, temperature_f AS temp_f,
        MIN(temperature_f) OVER f AS min_24h, MAX(temperature_f) OVER f AS max_24h
      FROM r WINDOW f AS (PARTITION BY city ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW))
"""
TRAILING_DAY_TEMPERATURE_RANGE_SQL = "WITH " + _VALID + _RANGE + """
SELECT city, ts, temp_f, min_24h, max_24h, max_24h - min_24h AS range_24h FROM w
"""


def largest_swing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the largest 24-hour temperature swing with the times of its low and high."""
    return wx.largest_swing(_obs(spark, base_dir))


LARGEST_SWING_SQL = "WITH " + _VALID + _RANGE + """,
s AS (SELECT DISTINCT city, ts, max_24h - min_24h AS swing, min_24h, max_24h FROM w),
b AS (SELECT * FROM s WHERE swing = (SELECT MAX(swing) FROM s x WHERE x.city = s.city)),
e AS (SELECT * FROM b WHERE ts = (SELECT MIN(ts) FROM b x WHERE x.city = b.city))
SELECT e.city, e.ts AS window_end, e.swing, e.min_24h AS low_temp,
  MIN(r.ts) FILTER (WHERE r.temperature_f = e.min_24h) AS low_ts, e.max_24h AS high_temp,
  MIN(r.ts) FILTER (WHERE r.temperature_f = e.max_24h) AS high_ts
FROM e JOIN r ON r.city = e.city AND r.ts BETWEEN e.ts - INTERVAL 1 DAY AND e.ts
GROUP BY e.city, e.ts, e.swing, e.min_24h, e.max_24h
"""


def best_hour_by_month(spark: SparkSession, base_dir: str, target: float = 50) -> DataFrame:
    """Per month, the (city, hour) nearest 50 F, then least windy (Calm as 0 mph)."""
    return wx.best_hour_by_month(_obs(spark, base_dir), target, calm_as_zero=True)


def _best_hour_sql(calm_as_zero: bool) -> str:
    wind = ("CASE WHEN lower(trim(wind_speed_mph)) = 'calm' THEN 0.0 ELSE TRY_CAST(trim(wind_speed_mph) AS DOUBLE) END"
            if calm_as_zero else
            "CASE WHEN lower(trim(wind_speed_mph)) = 'calm' THEN NULL ELSE TRY_CAST(trim(wind_speed_mph) AS DOUBLE) END")
    keep = ("wind >= 0" if calm_as_zero else "(wind >= 0 OR lower(trim(wind_speed_mph)) = 'calm')")
    return "WITH " + _VALID + f""",
x AS (SELECT *, {wind} AS wind FROM r),
g AS (SELECT month, city, hour, round(AVG(temperature_f::DECIMAL(24,6)), 8)::DOUBLE AS avg_temp,
             round(AVG(wind::DECIMAL(24,6)), 8)::DOUBLE AS avg_wind
      FROM x WHERE {keep} GROUP BY 1, 2, 3),
k AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY abs(avg_temp - 50) ASC, avg_wind ASC NULLS LAST) AS rk FROM g)
SELECT month, city, hour, avg_temp, avg_wind FROM k WHERE rk = 1
"""


BEST_HOUR_BY_MONTH_SQL = _best_hour_sql(True)


def best_hour_by_month_calm_excluded(spark: SparkSession, base_dir: str, target: float = 50) -> DataFrame:
    """Per month, the (city, hour) nearest 50 F, then least windy, Calm left out of the wind mean."""
    return wx.best_hour_by_month(_obs(spark, base_dir), target, calm_as_zero=False)


BEST_HOUR_BY_MONTH_CALM_EXCLUDED_SQL = _best_hour_sql(False)


def place_month_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly climate of cities and stations; their combined readings are stored as ``labelled_readings``."""
    stations = harmonize.harmonize(read_table(spark, base_dir, "station_lines"))
    readings = store_table(wx.labelled_readings(wx.readings(_obs(spark, base_dir)), stations), "labelled_readings")
    return wx.place_month_climate(readings)


def hourly_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """A regular hourly temperature series per city, with gaps of up to three hours filled."""
    return wx.hourly_temperatures(cut_lineage(wx.measurements(_obs(spark, base_dir)), "measurements"))


HOURLY_TEMPERATURES_SQL = "WITH " + _VALID + """,
m AS (SELECT city, ts, AVG(temperature_f) AS t FROM r GROUP BY ALL),
h AS (SELECT city, unnest(generate_series(date_trunc('hour', MIN(ts) + INTERVAL 3599 SECOND), MAX(ts), INTERVAL 1 HOUR)) AS hour
      FROM m GROUP BY city),
a AS (SELECT h.city, hour, m.ts AS t0, m.t AS v0 FROM h ASOF JOIN m ON h.city = m.city AND h.hour >= m.ts),
b AS (SELECT a.*, m.ts AS t1, m.t AS v1 FROM a ASOF JOIN m ON a.city = m.city AND a.hour <= m.ts)
SELECT city, hour, CASE WHEN t0 = hour THEN v0 WHEN t1 - t0 <= INTERVAL 3 HOUR
         THEN v0 + (v1 - v0) * ((epoch(hour) - epoch(t0)) / (epoch(t1) - epoch(t0))) END AS temp_f, t0 = hour AS measured FROM b
"""
