"""Small relational helpers shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_sentinels(df: DataFrame, column: str, floor: float) -> DataFrame:
    """Keep rows whose value is known and strictly above ``floor`` (-9999, -150, ...)."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) > floor))


def share_of_total(df: DataFrame, value: str, by: Sequence[str], out: str = "share") -> DataFrame:
    """``value`` divided by the sum of ``value`` within ``by``.

    A window over ``by``: use on aggregated tables whose groups are bounded.
    """
    return df.withColumn(out, F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy(*by))))
