"""Intraday price studies over one-minute ``bars`` (and ``listings``).

A (ticker, date) group holds at most one trading day of bars, so windows
partitioned by (ticker, date) are bounded however large the table grows.
Anything keyed by ticker alone (a ticker may hold a third of all rows) is
computed with map-side combined aggregates rather than windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.scalar import hour_of_hhmm, hour_text_of_hhmm
from lumenfold.operators.pairs import pairs_within
from lumenfold.operators.ranking import keep_extreme, most_frequent
from lumenfold.operators.relational import share_of_total

BAR_COLUMNS = ["ticker", "date", "time", "open", "high", "low", "close", "volume"]
DAY = ["ticker", "date"]


def _distinct_bars(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS).distinct()


def edge_bars(bars: DataFrame, edge: str) -> DataFrame:
    """The distinct bars at each (ticker, date)'s latest (or earliest) time.

    Ranking alone lets Spark drop all other bars before they are shuffled.
    """
    order = F.desc("time") if edge == "last" else F.asc("time")
    ranked = bars.select(*BAR_COLUMNS).withColumn("__r", F.rank().over(Window.partitionBy(*DAY).orderBy(order)))
    return ranked.filter(F.col("__r") == 1).drop("__r").distinct()


def day_edge_bars(bars: DataFrame, edge: str = "last") -> DataFrame:
    """The distinct bars at each (ticker, date)'s latest (or earliest) time,
    with the day's largest and smallest open attached."""
    edges = edge_bars(bars, edge)
    opens = bars.groupBy(*DAY).agg(F.max("open").alias("day_max_open"), F.min("open").alias("day_min_open"))
    return edges.join(opens, DAY)


def daily_summary(bars: DataFrame) -> DataFrame:
    """Prices of each ticker-day's last bar(s), exact repeats once."""
    return edge_bars(bars, "last").select("ticker", "date", "time", "open", "high", "low", "close")


def daily_ohlc(bars: DataFrame) -> DataFrame:
    """True daily roll-up per (ticker, date) over the distinct bars: the open of
    the first bar, the highest high, the lowest low, the close of the last bar,
    the summed volume and the number of bars.

    When distinct bars share the day's first (last) minute, each distinct open
    (close) among them gives its own row, as ties do everywhere else here.
    """
    # dealt by day first, so that dropping repeats and rolling up share one shuffle
    distinct = _distinct_bars(bars.repartition(*DAY))
    day = Window.partitionBy(*DAY)
    edges = (
        distinct.withColumn("__first", F.min("time").over(day))
        .withColumn("__last", F.max("time").over(day))
    )
    totals = distinct.groupBy(*DAY).agg(
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    opens = edges.filter(F.col("time") == F.col("__first")).select(*DAY, "open").distinct()
    closes = edges.filter(F.col("time") == F.col("__last")).select(*DAY, "close").distinct()
    return (
        totals.join(opens, DAY, "inner")
        .join(closes, DAY, "inner")
        .select("ticker", "date", "open", "high", "low", "close", "volume", "bars")
    )


def average_daily_movement(bars: DataFrame, base: str = "last") -> DataFrame:
    """Per ticker, the mean over days of (max open - min open) / base open.

    ``base="last"`` divides by the open of the day's last bar, ``"first"`` by
    that of its first bar. A NULL or zero base gives no day value.
    """
    edge = day_edge_bars(bars, base)
    base_open = F.col("open")
    day_value = F.when(base_open.isNotNull() & (base_open != 0),
                       (F.col("day_max_open") - F.col("day_min_open")) / base_open)
    return edge.groupBy("ticker").agg(F.avg(day_value).alias("movement"))


def predictability(bars: DataFrame, rank_by: str = "time", min_price: float | None = None) -> DataFrame:
    """Bar-weighted mean of the population deviation of within-day ranks.

    Bars are ranked within their (ticker, date) by time ascending
    (``rank_by="time"``, which measures missing bars) or by close descending
    (``rank_by="close"``, rows with a close only). The deviation of those
    ranks is taken per (ticker, time) and averaged per ticker, weighted by the
    number of rows. With ``min_price`` only bars whose close is above it are
    used (``min_price=0`` drops the all-zero bars).
    """
    if min_price is not None:
        bars = bars.filter(F.col("close") > min_price)
    if rank_by == "time":
        rows = bars
        order = F.asc("time")
    elif rank_by == "close":
        rows = bars.filter(F.col("close").isNotNull())
        order = F.desc("close")
    else:
        raise ValueError("rank_by must be 'time' or 'close'")
    ranked = rows.select("ticker", "date", "time", "close").withColumn(
        "__rank", F.rank().over(Window.partitionBy(*DAY).orderBy(order))
    )
    per_time = ranked.groupBy("ticker", "time").agg(
        F.stddev_pop("__rank").alias("sd"), F.count(F.lit(1)).alias("n")
    )
    return per_time.groupBy("ticker").agg(
        (F.sum(F.col("n") * F.col("sd")) / F.sum("n")).alias("mean_stdev")
    )


def latest_price(bars: DataFrame) -> DataFrame:
    """Each ticker's close(s) at its latest (date, time) with a known close.

    The latest moment is a map-side combined ``max`` per ticker of the
    moment ``date * 10000 + time`` (a BIGINT, so the aggregate is hash-based),
    joined back on (ticker, moment); a ticker with a third of all bars is not
    sent to one task.
    """
    moment = (F.col("date").cast("bigint") * 10000 + F.col("time")).alias("__moment")
    known = bars.filter(F.col("close").isNotNull()).select("ticker", "date", "time", "close", moment)
    latest = known.groupBy("ticker").agg(F.max("__moment").alias("__moment"))
    return known.join(latest, ["ticker", "__moment"], "inner").select("ticker", "date", "time", "close").distinct()


def day_extreme_rows(bars: DataFrame, which: str) -> DataFrame:
    """Rows whose close equals their day's highest (``"peak"``) or lowest
    (``"trough"``) close; ties and repeats all kept, NULL closes never count."""
    order = F.desc("close") if which == "peak" else F.asc("close")
    return (
        bars.filter(F.col("close").isNotNull())
        .select("ticker", "date", "time", "close")
        .withColumn("__r", F.rank().over(Window.partitionBy(*DAY).orderBy(order)))
        .filter(F.col("__r") == 1)
        .drop("__r")
    )


def sector_peak_hours(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Closing-peak bars per (sector, two-digit hour) and their share of the sector."""
    peaks = day_extreme_rows(bars, "peak")
    sectors = listings.select(F.col("symbol").alias("ticker"), "sector")
    counted = (
        peaks.join(sectors, "ticker", "inner")
        .groupBy("sector", hour_text_of_hhmm("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("peaks"))
    )
    # one row per (sector, hour): the share window is over at most 24 rows per sector
    return share_of_total(counted, "peaks", ["sector"])


def peak_trough_hours(bars: DataFrame) -> DataFrame:
    """Each ticker's most frequent peak hour and trough hour (all tied combinations)."""
    peak = most_frequent(
        day_extreme_rows(bars, "peak").select("ticker", hour_of_hhmm("time").alias("peak_hour")),
        "peak_hour", by=["ticker"],
    ).select("ticker", "peak_hour")
    trough = most_frequent(
        day_extreme_rows(bars, "trough").select("ticker", hour_of_hhmm("time").alias("trough_hour")),
        "trough_hour", by=["ticker"],
    ).select("ticker", "trough_hour")
    return peak.join(trough, "ticker", "inner")


def hourly_extremes(bars: DataFrame) -> DataFrame:
    """Per ticker, date and hour: how many bars close at the day's highest and lowest
    price, and the close of the hour's earliest bar (the lowest, if bars share that minute).
    Only closes above 0 count."""
    day = Window.partitionBy(*DAY)
    sold = bars.filter("close > 0").select("ticker", "date", "time", "close").select(
        "*", F.max("close").over(day).alias("high"), F.min("close").over(day).alias("low"))
    return sold.groupBy("ticker", "date", hour_of_hhmm("time").alias("hour")).agg(
        F.count_if(F.col("close") == F.col("high")).alias("peaks"),
        F.count_if(F.col("close") == F.col("low")).alias("troughs"),
        F.min(F.struct("time", "close"))["close"].alias("price"))


def trading_hours_backtest(hourly: DataFrame) -> DataFrame:
    """What buying in the usual trough hour and selling in the usual peak hour earned, month by month.

    ``hourly`` comes from ``hourly_extremes``. The hours used in a month are
    those most frequent over all the ticker's earlier months, the earliest among equals:
    running totals per hour, one row a ticker, hour and month.
    """
    hourly = hourly.withColumn("month", F.floor(F.col("date") / 100).cast("int"))
    counts = hourly.groupBy("ticker", "month", "hour").agg(F.sum("peaks").alias("peaks"), F.sum("troughs").alias("troughs"))
    # every hour of a ticker in every month of it, so that totals run on through months without the hour
    grid = counts.select("ticker", "month").distinct().join(counts.select("ticker", "hour").distinct(), "ticker")
    earlier = Window.partitionBy("ticker", "hour").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = grid.join(counts, ["ticker", "month", "hour"], "left").select("ticker", "month", "hour", *[
        F.sum(F.coalesce(c, F.lit(0))).over(earlier).alias(c) for c in ("peaks", "troughs")])

    def usual(kind):
        return -F.max(F.struct(F.col(kind), -F.col("hour")))["col2"]

    hours = totals.filter("peaks IS NOT NULL").groupBy("ticker", "month").agg(
        usual("troughs").alias("buy_hour"), usual("peaks").alias("sell_hour"))
    prices = hourly.join(hours, ["ticker", "month"]).filter("hour IN (buy_hour, sell_hour)")
    days = prices.groupBy("ticker", "month", "buy_hour", "sell_hour", "date").agg(
        F.max(F.when(F.col("hour") == F.col("buy_hour"), F.col("price"))).alias("buy"),
        F.max(F.when(F.col("hour") == F.col("sell_hour"), F.col("price"))).alias("sell")).dropna()
    return days.groupBy("ticker", "month", "buy_hour", "sell_hour").agg(
        F.count(F.lit(1)).alias("days"), F.avg((F.col("sell") - F.col("buy")) / F.col("buy")).alias("mean_gain"))


def minute_profile(bars: DataFrame) -> DataFrame:
    """What screening and scheduling need, summed over the days per ticker and minute of the day.

    One pass, dealt and sorted by day: ``n`` bars and the deviation ``sd`` of their rank
    by time within their day; the sum ``moved`` and number ``days`` of daily movements, which
    count at a day's last bars; how many bars close at the day's highest (``peaks``) and lowest
    (``troughs``) price; and the ``latest`` date with a known close.
    """
    day = Window.partitionBy(*DAY)
    values = [c for c in BAR_COLUMNS if c not in DAY]
    marked = bars.select(*BAR_COLUMNS).withColumn(
        "repeated", F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(day.orderBy(*values)))
    ).withColumn("rank", F.rank().over(day.orderBy("time"))).select(
        "*", F.max("time").over(day).alias("last"), F.max("open").over(day).alias("max_open"), F.min("open").over(day).alias("min_open"),
        F.max("close").over(day).alias("highest"), F.min("close").over(day).alias("lowest"))
    counts = (F.col("time") == F.col("last")) & ~F.col("repeated") & (F.col("open") != 0)
    moved = F.when(counts, (F.col("max_open") - F.col("min_open")) / F.col("open"))
    return marked.groupBy("ticker", "time").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop("rank").alias("sd"), F.sum(moved).alias("moved"), F.count(moved).alias("days"),
        F.count_if(F.col("close") == F.col("highest")).alias("peaks"), F.count_if(F.col("close") == F.col("lowest")).alias("troughs"),
        F.max(F.when(F.col("close").isNotNull(), F.col("date"))).alias("latest"))


def screen_candidates(profile: DataFrame, bars: DataFrame, min_move: float = 0.01, max_stdev: float = 0.05) -> DataFrame:
    """Tickers with rounded movement >= min_move and 0 < rounded mean_stdev <= max_stdev,
    with their latest close. ``profile`` is the stored ``minute_profile`` of ``bars``."""
    screened = profile.groupBy("ticker").agg(
        F.round(F.try_divide(F.sum("moved"), F.sum("days")), 3).alias("movement"),
        F.round(F.sum(F.col("n") * F.col("sd")) / F.sum("n"), 3).alias("mean_stdev"),
        F.max(F.struct(F.col("latest").alias("date"), "time")).alias("at"),
    ).filter((F.col("movement") >= min_move) & (F.col("mean_stdev") > 0) & (F.col("mean_stdev") <= max_stdev))
    latest = screened.select("ticker", "movement", "mean_stdev", "at.*")
    closes = bars.filter(F.col("close").isNotNull()).select("ticker", "date", "time", "close")
    return closes.join(latest, ["ticker", "date", "time"]).select("ticker", "movement", "mean_stdev", "close").distinct()


def usual_hours(profile: DataFrame) -> DataFrame:
    """Each ticker's hours with the most daily closing peaks and troughs (all tied combinations)."""
    hours = profile.groupBy("ticker", hour_of_hhmm("time").alias("hour")).agg(
        F.sum("peaks").alias("peaks"), F.sum("troughs").alias("troughs"))
    peak, trough = (
        keep_extreme(hours.filter(F.col(kind) > 0), kind, by=["ticker"]).select("ticker", F.col("hour").alias(name))
        for kind, name in (("peaks", "peak_hour"), ("troughs", "trough_hour")))
    return peak.join(trough, "ticker")


def trade_schedule(candidates: DataFrame, hours: DataFrame) -> DataFrame:
    """Screened tickers with buy (trough) and sell (peak) hours, by descending movement."""
    return (
        candidates.join(hours, "ticker", "inner")
        .select(
            "ticker", "movement", "mean_stdev", "close",
            F.col("trough_hour").alias("buy_hour"), F.col("peak_hour").alias("sell_hour"),
        )
        .orderBy(F.desc("movement"), F.asc("ticker"))
    )


def daily_changes(bars: DataFrame) -> DataFrame:
    """Each ticker's price change since its previous day with a price: ``ticker, date, since, change``.

    A day's price is the close of its latest bar, the lowest if several share that minute. Only closes above 0 count.
    """
    prices = bars.filter("close > 0").groupBy(*DAY).agg(
        F.min(F.struct((-F.col("time")).alias("back"), "close"))["close"].alias("price"))
    # one row a ticker and day
    earlier = Window.partitionBy("ticker").orderBy("date")
    return prices.select("ticker", "date", F.lag("date").over(earlier).alias("since"),
                         (F.col("price") / F.lag("price").over(earlier) - 1).alias("change")).filter("since IS NOT NULL")


def moving_together(changes: DataFrame, min_days: int = 20) -> DataFrame:
    """Correlation of the daily changes of every two tickers over the days that they share.

    A day is shared if both changes are since the same day before; pairs with fewer than ``min_days``
    are left out. The correlation is NULL where a ticker never changes differently.
    ``changes`` should be a stored table.
    """
    pairs = pairs_within(changes.select(F.struct("date", "since").alias("day"), F.struct("ticker", "change").alias("move")), "day", "move")
    a, b = F.col("a.change"), F.col("b.change")
    together = pairs.groupBy(F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b")).agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop(a, b).alias("both"), F.stddev_pop(a).alias("sd_a"), F.stddev_pop(b).alias("sd_b"),
        ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("varied"))
    correlation = F.try_divide("both", F.col("sd_a") * F.col("sd_b"))
    return together.filter(F.col("days") >= min_days).select(
        "ticker_a", "ticker_b", "days", F.when(F.col("varied"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
