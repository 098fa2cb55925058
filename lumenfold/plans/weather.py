"""Weather time-series analyses over irregular city readings.

All analyses start from the valid readings: ``temperature_f`` known and above
the -9999 sentinel. Repeated rows count. Times are wall-clock
(``TIMESTAMP_NTZ``) built from the date parts and the 12-hour clock text, so
no session time zone is involved. Temperatures are summed as decimals so that
means, and the ties between them, do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.scalar import (
    clock_hour24,
    day_status,
    is_calm,
    ntz_seconds,
    safe_date,
    season,
    wallclock_ts,
    wind_number,
)
from lumenfold.operators.intervals import rows_in_spans
from lumenfold.operators.ranking import keep_extreme, top_k_with_ties
from lumenfold.operators.relational import drop_sentinels
from lumenfold.operators.timeseries import forward_window_sum, leading_window, trailing_window, with_next

SENTINEL = -9999.0
DAY_SECONDS = 86400
EXACT = "decimal(24,6)"


def valid(obs: DataFrame) -> DataFrame:
    """Readings with a known temperature above the sentinel."""
    return drop_sentinels(obs, "temperature_f", SENTINEL)


def readings(obs: DataFrame) -> DataFrame:
    """Typed readings: ``city, ts, temp_f, wind_mph``."""
    return valid(obs).select(
        "city",
        wallclock_ts("year", "month", "day", "time_cst").alias("ts"),
        F.col("temperature_f").alias("temp_f"),
        wind_number("wind_speed_mph").alias("wind_mph"),
    )


def daily_day_status(obs: DataFrame, hot: float = 95, cold: float = -10) -> DataFrame:
    """Daily high, low and Hot/Cold/Neutral status per city."""
    daily = (
        valid(obs)
        .groupBy("city", "year", "month", "day")
        .agg(F.max("temperature_f").alias("high"), F.min("temperature_f").alias("low"))
    )
    return daily.select(
        "city",
        safe_date("year", "month", "day").alias("date"),
        "high",
        "low",
        day_status("high", "low", hot, cold).alias("status"),
    )


def extreme_day_counts(obs: DataFrame, hot: float = 95, cold: float = -10) -> DataFrame:
    """Number of Hot, Cold and Neutral days per city."""
    return daily_day_status(obs, hot, cold).groupBy("city", "status").agg(F.count(F.lit(1)).alias("days"))


def hot_spells(obs: DataFrame, hot: float = 95) -> DataFrame:
    """Each city's longest runs of Hot days, and what every city measured while they lasted.

    Readings are summed per city and day first. What is joined to the spells is
    therefore as large as the calendar, however many readings a day has.
    """
    day = F.unix_date(safe_date("year", "month", "day"))
    daily = valid(obs).groupBy(F.col("city").alias("observed_city"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("temperature_f").cast(EXACT)).alias("total"),
        F.max("temperature_f").alias("high")).filter("day IS NOT NULL")
    # within a run, day number and position among the city's hot days rise together
    position = F.row_number().over(Window.partitionBy("observed_city").orderBy("day"))
    spells = daily.filter(F.col("high") >= hot).withColumn("run", F.col("day") - position).groupBy(
        F.col("observed_city").alias("city"), "run").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return rows_in_spans(daily, spells, "day", "first", "last", width=7).groupBy("city", "first", "last", "observed_city").agg(
        F.sum("n").alias("readings"), F.sum("total").alias("total"), F.max("high").alias("highest"),
    ).select(
        "city", F.date_from_unix_date("first").alias("start_date"), F.date_from_unix_date("last").alias("end_date"),
        (F.col("last") - F.col("first") + 1).alias("days"), "observed_city", "readings",
        (F.col("total").cast("double") / F.col("readings")).alias("mean_temp"), "highest")


def seasonal_difference(obs: DataFrame, city_a: str, city_b: str) -> DataFrame:
    """Per season, mean temperature of ``city_a`` minus that of ``city_b``, years pooled."""
    temp = F.col("temperature_f").cast(EXACT)
    means = (
        valid(obs)
        .filter(F.col("city").isin(city_a, city_b))
        .groupBy(season("month").alias("season"))
        .agg(
            F.avg(F.when(F.col("city") == city_a, temp)).cast("double").alias("mean_a"),
            F.avg(F.when(F.col("city") == city_b, temp)).cast("double").alias("mean_b"),
        )
    )
    return means.filter(F.col("mean_a").isNotNull() & F.col("mean_b").isNotNull()).withColumn(
        "difference", F.col("mean_a") - F.col("mean_b")
    )


def hottest_period(obs: DataFrame, days: int = 7) -> DataFrame:
    """Per city, start dates of the ``days``-long period with the highest mean reading.

    Readings are first reduced to one (sum, count) row per city and day, so
    the range frame runs over a table of cities x days.
    """
    daily = (
        valid(obs)
        .withColumn("start_date", safe_date("year", "month", "day"))
        .filter(F.col("start_date").isNotNull())
        .groupBy("city", "start_date")
        .agg(F.sum(F.col("temperature_f").cast(EXACT)).alias("s"), F.count(F.lit(1)).alias("n"))
        .withColumn("__day", F.unix_date("start_date"))
    )
    periods = forward_window_sum(daily, ["city"], "__day", days, ["s", "n"]).select(
        "city",
        "start_date",
        F.date_add("start_date", days - 1).alias("end_date"),
        F.round(F.col("s_period") / F.col("n_period"), 6).cast("double").alias("mean_temp"),
    )
    return keep_extreme(periods, "mean_temp", by=["city"], kind="max")


def _coldest_count(obs: DataFrame, slot: str, slot_expr) -> DataFrame:
    per_slot = (
        valid(obs)
        .groupBy("city", "year", "month", "day", slot_expr.alias(slot))
        .agg(F.avg(F.col("temperature_f").cast(EXACT)).alias("mean"))
    )
    coldest = top_k_with_ties(per_slot, [F.asc("mean")], 1, by=["city", "year", "month", "day"])
    counts = coldest.groupBy("city", slot).agg(F.count(F.lit(1)).alias("days"))
    return keep_extreme(counts, "days", by=["city"], kind="max")


def usual_coldest_time(obs: DataFrame) -> DataFrame:
    """Per city, the exact clock text most often holding its day's coldest mean."""
    return _coldest_count(obs, "time_cst", F.col("time_cst"))


def usual_coldest_hour(obs: DataFrame) -> DataFrame:
    """Per city, the hour of day most often holding its day's coldest mean."""
    return _coldest_count(obs, "hour", clock_hour24("time_cst"))


def _timed(obs: DataFrame) -> DataFrame:
    return readings(obs).select("city", "ts", "temp_f").withColumn("__sec", ntz_seconds("ts"))


def _per_moment(timed: DataFrame) -> DataFrame:
    """One row per (city, time) with the partial aggregates of its readings.

    Times have minute resolution, so a day holds at most 1,440 such rows per
    city however dense the readings get; range windows over this table stay
    bounded per bucket, and their results are joined back to the readings.
    """
    return timed.groupBy("city", "__sec").agg(
        F.sum(F.col("temp_f").cast(EXACT)).alias("__sum"),
        F.count(F.lit(1)).alias("__n"),
        F.min("temp_f").alias("__min"),
        F.max("temp_f").alias("__max"),
    )


def trailing_day_mean_temperature(obs: DataFrame, span: int = DAY_SECONDS) -> DataFrame:
    """For every reading, its city's mean temperature over ``[ts - span, ts]``."""
    timed = _timed(obs)
    framed = trailing_window(
        _per_moment(timed), ["city"], "__sec", span, {"__fs": F.sum("__sum"), "__fn": F.sum("__n")}
    ).select("city", "__sec", (F.col("__fs").cast("double") / F.col("__fn")).alias("mean_24h"))
    return timed.join(framed, ["city", "__sec"], "inner").select("city", "ts", "temp_f", "mean_24h")


def leading_day_mean_temperature(obs: DataFrame, span: int = DAY_SECONDS) -> DataFrame:
    """For every reading, its city's mean temperature over ``[ts, ts + span]``."""
    timed = _timed(obs)
    framed = leading_window(
        _per_moment(timed), ["city"], "__sec", span, {"__fs": F.sum("__sum"), "__fn": F.sum("__n")}
    ).select("city", "__sec", (F.col("__fs").cast("double") / F.col("__fn")).alias("mean_next_24h"))
    return timed.join(framed, ["city", "__sec"], "inner").select("city", "ts", "temp_f", "mean_next_24h")


def _trailing_extremes(timed: DataFrame, span: int, bucket: int | None = None) -> DataFrame:
    """Per (city, time): the lowest and highest temperature over ``[t - span, t]``."""
    return trailing_window(
        _per_moment(timed), ["city"], "__sec", span, {"low_temp": F.min("__min"), "high_temp": F.max("__max")}, bucket
    ).select("city", "__sec", "low_temp", "high_temp")


def trailing_day_temperature_range(obs: DataFrame, span: int = DAY_SECONDS) -> DataFrame:
    """For every reading, its city's min, max and range over ``[ts - span, ts]``."""
    timed = _timed(obs)
    out = timed.join(_trailing_extremes(timed, span), ["city", "__sec"], "inner")
    return out.select(
        "city",
        "ts",
        "temp_f",
        F.col("low_temp").alias("min_24h"),
        F.col("high_temp").alias("max_24h"),
        (F.col("high_temp") - F.col("low_temp")).alias("range_24h"),
    )


def largest_swing(obs: DataFrame, span: int = DAY_SECONDS, bucket: int = 7 * DAY_SECONDS) -> DataFrame:
    """Per city, the trailing window with the largest max - min, earliest end on ties,
    with the earliest times of a reading at the window's low and high.

    The windowed extremes are computed once, over one row per (city, time);
    the winner per city is a single ``max`` over ``(swing, -end, ...)``
    structs, which reads the window's output in its existing order. The
    readings of the winning window are then found by a join on (city, time
    bucket) - the window touches at most ``span / bucket + 1`` buckets - so no
    task holds a whole city.
    """
    timed = _timed(obs)
    ranged = _trailing_extremes(timed, span, bucket)
    best = ranged.groupBy("city").agg(
        F.max(
            F.struct(
                (F.col("high_temp") - F.col("low_temp")).alias("swing"),
                (-F.col("__sec")).alias("neg_end"),
                F.col("low_temp").alias("low_temp"),
                F.col("high_temp").alias("high_temp"),
            )
        ).alias("w")
    )
    winner = best.select(
        "city",
        (-F.col("w.neg_end")).alias("__end"),
        F.col("w.swing").alias("swing"),
        F.col("w.low_temp").alias("low_temp"),
        F.col("w.high_temp").alias("high_temp"),
    ).withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor((F.col("__end") - span) / bucket), F.floor(F.col("__end") / bucket))),
    )
    inside = (
        timed.withColumn("__bucket", F.floor(F.col("__sec") / bucket))
        .join(winner, ["city", "__bucket"], "inner")
        .filter((F.col("__sec") >= F.col("__end") - span) & (F.col("__sec") <= F.col("__end")))
    )
    return inside.groupBy("city", "__end", "swing", "low_temp", "high_temp").agg(
        F.max(F.when(F.col("__sec") == F.col("__end"), F.col("ts"))).alias("window_end"),
        F.min(F.when(F.col("temp_f") == F.col("low_temp"), F.col("ts"))).alias("low_ts"),
        F.min(F.when(F.col("temp_f") == F.col("high_temp"), F.col("ts"))).alias("high_ts"),
    ).select("city", "window_end", "swing", "low_temp", "low_ts", "high_temp", "high_ts")


def _rounded_mean(value: str) -> Column:
    """The mean, rounded once, half up to 8 decimals; 20 are kept until then."""
    total = F.sum(F.col(value).cast(EXACT)).cast("decimal(38,20)")
    return F.round(F.try_divide(total, F.count(value)), 8).cast("double")


def best_hour_by_month(obs: DataFrame, target: float = 50, calm_as_zero: bool = True) -> DataFrame:
    """Per month, the (city, hour) whose mean temperature is nearest ``target``,
    then the least windy; remaining ties are kept.

    With ``calm_as_zero`` Calm readings count as 0 mph; otherwise they stay in
    the temperature mean but are left out of the wind mean (a NULL wind mean
    ranks last).
    """
    rows = valid(obs).withColumn("__wind", wind_number("wind_speed_mph"))
    if calm_as_zero:
        rows = rows.filter(F.col("__wind").isNotNull())
    else:
        calm = is_calm("wind_speed_mph")
        rows = rows.filter(calm | F.col("__wind").isNotNull()).withColumn(
            "__wind", F.when(~calm, F.col("__wind"))
        )
    groups = rows.groupBy(F.col("month"), "city", clock_hour24("time_cst").alias("hour")).agg(
        _rounded_mean("temperature_f").alias("avg_temp"),
        _rounded_mean("__wind").alias("avg_wind"),
    )
    best = top_k_with_ties(
        groups,
        [F.abs(F.col("avg_temp") - F.lit(target)).asc(), F.col("avg_wind").asc_nulls_last()],
        1,
        by=["month"],
    )
    return best.select("month", "city", "hour", "avg_temp", "avg_wind")



def labelled_readings(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """City and station readings as one table, labelled with ``origin`` and ``place``."""
    def labelled(rows: DataFrame, origin: str, place: str, month: Column) -> DataFrame:
        return rows.select(F.lit(origin).alias("origin"), F.col(place).alias("place"), month.cast("int").alias("month"),
                           "temp_f", "wind_mph")

    known = stations.filter(F.col("temp_f").isNotNull() & F.col("month").isNotNull())
    return labelled(cities, "city", "city", F.month("ts")).unionByName(labelled(known, "station", "source", F.col("month")))


def place_month_climate(readings: DataFrame) -> DataFrame:
    """Mean temperature and wind of every labelled place by month of year."""
    return readings.groupBy("origin", "place", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp_f").alias("mean_temp"), F.avg("wind_mph").alias("mean_wind"))


def measurements(obs: DataFrame) -> DataFrame:
    """The mean of a city's valid readings at each time: ``city, seconds, temp_f``."""
    return readings(obs).filter("ts IS NOT NULL").groupBy("city", ntz_seconds("ts").alias("seconds")).agg(
        (F.sum(F.col("temp_f").cast(EXACT)).cast("double") / F.count(F.lit(1))).alias("temp_f"))


def hourly_temperatures(measurements: DataFrame, max_gap: int = 3) -> DataFrame:
    """One row per city and full hour from its first measurement to its last.

    ``temp_f`` is what was measured at the hour, or else lies on the line between the
    measurements around it if these are at most ``max_gap`` hours apart, and is NULL in longer gaps.
    Each measurement gives the hours up to the next one. ``measurements`` should be a stored table.
    """
    hour = 3600
    spans = with_next(measurements, ["city"], "seconds", ["temp_f"], width=30 * DAY_SECONDS)
    first = F.ceil(F.col("seconds") / hour)
    # the last measurement only gives its own hour
    last = F.coalesce(F.ceil(F.col("next.seconds") / hour) - 1, F.floor(F.col("seconds") / hour))
    hours = spans.filter(first <= last).withColumn("number", F.explode(F.sequence(first, last))).withColumn(
        "at", F.col("number") * hour)
    measured = F.col("at") == F.col("seconds")
    gap = F.col("next.seconds") - F.col("seconds")
    line = F.col("temp_f") + (F.col("next.temp_f") - F.col("temp_f")) * ((F.col("at") - F.col("seconds")) / gap)
    # rounding must not carry a value past either end
    filled = F.greatest(F.least("temp_f", "next.temp_f"), F.least(F.greatest("temp_f", "next.temp_f"), line))
    return hours.select(
        "city", F.timestamp_add("HOUR", F.col("number").cast("int"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("hour"),
        F.when(measured, F.col("temp_f")).when(gap <= max_gap * hour, filled).alias("temp_f"), measured.alias("measured"))
