"""Weekly demand forecasts.

A product's forecast is the median of its latest weekly sales, weeks without
sales included. Unlike a mean it is not carried away by a single huge order. How
many weeks to look back is learned once for all products: the number that would
have forecast the latest known weeks best.

Weeks are whole numbers that count from the Monday before 1970-01-01.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.plans.retail import sale_day

LOOK_BACK = (1, 4, 8, 13, 26, 52)
AHEAD = 4


def monday(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def weekly_units(sales: DataFrame) -> DataFrame:
    """``stock_code, week, units``; sales without a readable date are left out."""
    week = F.floor((F.unix_date(sale_day()) + 3) / 7).cast("int")
    return sales.select("stock_code", "quantity", week.alias("week")).filter("week IS NOT NULL").groupBy(
        "stock_code", "week").agg(F.sum("quantity").alias("units"))


def medians(weekly: DataFrame, start: int, look_back: Sequence[int]) -> DataFrame:
    """``stock_code`` and an array ``medians`` with the median of the last weeks before ``start``, one for each of ``look_back``.

    Products first sold from ``start`` on are left out.
    """
    longest = max(look_back)
    back = F.lit(start) - F.col("week")
    recent = F.when(back <= longest, F.struct(back, "units"))  # so at most `longest` entries a product
    sold = weekly.filter(F.col("week") < start).groupBy("stock_code").agg(F.map_from_entries(F.collect_list(recent)).alias("sold"))
    units = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0)))

    def median(weeks: int) -> Column:
        ordered = F.array_sort(F.slice("units", 1, weeks))
        return (F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))) / 2

    return sold.select("stock_code", units.alias("units")).select("stock_code", F.array(*map(median, look_back)).alias("medians"))


def beside_sales(forecasts: DataFrame, weekly: DataFrame, start: int) -> DataFrame:
    """Every product of ``forecasts`` in each of the weeks from ``start`` on, with the ``units`` then sold."""
    weeks = forecasts.withColumn("week", F.explode(F.sequence(F.lit(start), F.lit(start + AHEAD - 1))))
    return weeks.join(weekly, ["stock_code", "week"], "left").na.fill(0, "units")


def best_look_back(weekly: DataFrame, start: int) -> int:
    """The look-back whose forecasts were closest in the last weeks before ``start``; the longest if there were none to compare."""
    tried = beside_sales(medians(weekly.filter(F.col("week") < start), start - AHEAD, LOOK_BACK), weekly, start - AHEAD)
    errors = tried.agg(*[F.sum(F.abs(F.get("medians", F.lit(i)) - F.col("units"))) for i in range(len(LOOK_BACK))]).first()
    if errors[0] is None:
        return LOOK_BACK[-1]
    return min(zip(errors, LOOK_BACK))[1]


def forecast(weekly: DataFrame, start: int) -> DataFrame:
    """``stock_code, forecast`` of units a week from ``start`` on, learned only from the weeks before it."""
    return medians(weekly, start, [best_look_back(weekly, start)]).select("stock_code", F.get("medians", F.lit(0)).alias("forecast"))
