"""Time-range window operators that do not collapse onto one task per key.

A window partitioned by a low-cardinality key (a city) would put all of that
key's rows into one task. ``range_window`` partitions by the key *and* a time
bucket instead: every row is owned by the bucket its time falls in, and rows
close enough to a neighbouring bucket to fall in the frame of one of its rows
are also copied there as context. Each bucket then holds everything its own
rows' frames can reach, so the per-bucket range frame is exact, and only
owned rows are returned. The copies cost at most ``frame / bucket`` of the
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_window(
    df: DataFrame,
    by: Sequence[str],
    seconds: str,
    before: int,
    after: int,
    aggs: dict[str, Column],
    bucket: int | None = None,
) -> DataFrame:
    """Attach aggregates over each row's frame ``[t - before, t + after]``.

    ``seconds`` is an integer time column; the frame includes both ends and
    every row at the same time. ``aggs`` maps output names to aggregate
    columns (e.g. ``{"mean_24h": F.avg("temp_f")}``). Rows are partitioned by
    ``by`` and a time bucket of ``bucket`` seconds (at least the longer side
    of the frame; by default seven times it); rows within ``before`` of the
    next bucket or within ``after`` of the previous one are copied there as
    context.
    """
    reach = max(before, after)
    bucket = bucket or 7 * max(reach, 1)
    if bucket < reach:
        raise ValueError("bucket must be at least the frame length on either side")
    t = F.col(seconds)
    owned = df.withColumn("__bucket", F.floor(t / bucket)).withColumn("__owned", F.lit(True))
    parts = [owned]
    if before > 0:
        parts.append(
            owned.filter(t + before >= (F.col("__bucket") + 1) * bucket)
            .withColumn("__bucket", F.col("__bucket") + 1)
            .withColumn("__owned", F.lit(False))
        )
    if after > 0:
        parts.append(
            owned.filter(t - after < F.col("__bucket") * bucket)
            .withColumn("__bucket", F.col("__bucket") - 1)
            .withColumn("__owned", F.lit(False))
        )
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    frame = Window.partitionBy(*by, "__bucket").orderBy(seconds).rangeBetween(-before, after)
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(frame))
    return out.filter(F.col("__owned")).drop("__bucket", "__owned")


def trailing_window(
    df: DataFrame,
    by: Sequence[str],
    seconds: str,
    span: int,
    aggs: dict[str, Column],
    bucket: int | None = None,
) -> DataFrame:
    """Aggregates over each row's trailing frame ``[t - span, t]``."""
    return range_window(df, by, seconds, span, 0, aggs, bucket)


def leading_window(
    df: DataFrame,
    by: Sequence[str],
    seconds: str,
    span: int,
    aggs: dict[str, Column],
    bucket: int | None = None,
) -> DataFrame:
    """Aggregates over each row's leading frame ``[t, t + span]``."""
    return range_window(df, by, seconds, 0, span, aggs, bucket)


def forward_window_sum(
    df: DataFrame, by: Sequence[str], day: str, days: int, sums: Sequence[str]
) -> DataFrame:
    """Sums over ``[day, day + days - 1]`` for each row of a daily table.

    Meant for tables already reduced to one row per key and day, which stay
    small (keys x days) whatever the raw volume.
    """
    frame = Window.partitionBy(*by).orderBy(day).rangeBetween(0, days - 1)
    out = df
    for c in sums:
        out = out.withColumn(f"{c}_period", F.sum(c).over(frame))
    return out


def with_next(df: DataFrame, by: Sequence[str], position: str, fields: Sequence[str], width: int) -> DataFrame:
    """Attach ``next``, the ``position`` and ``fields`` of the following row of the same ``by``; NULL for the last.

    ``position`` is a whole number, different for each row of a group. Rows are
    handled in blocks of ``width`` positions, so no task holds all rows of a group. A
    block's last row is followed by the first of the next block that has rows.
    ``df`` is read twice: give a stored table.
    """
    item = F.struct(position, *fields)
    rows = df.withColumn("__block", F.floor(F.col(position) / width))
    # one row a block
    firsts = rows.groupBy(*by, "__block").agg(F.min(item).alias("__first")).select(
        *by, "__block", F.lead("__first").over(Window.partitionBy(*by).orderBy("__block")).alias("__following"))
    within = F.lead(item).over(Window.partitionBy(*by, "__block").orderBy(position))
    return rows.withColumn("next", within).join(firsts, [*by, "__block"]).withColumn(
        "next", F.coalesce("next", "__following")).drop("__block", "__following")
