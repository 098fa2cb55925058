"""Pairs of items that share a group, with hot groups split.

A self-join on the group key emits deg^2 rows for a group of size deg, all in
the task that owns that key. ``pairs_within`` salts the groups whose size is
above ``hot_size``: the left side of a hot group is split into
``ceil(deg / hot_size)`` slices by a hash of the item, and the right side is
copied once per slice, so no task gets more than ``hot_size x deg`` pairs of
one group. The hot-group list is an aggregate with one row per hot group,
bounded by ``rows / hot_size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(df: DataFrame, group: str, item: str, hot_size: int = 1_000,
                 left: str = "a", right: str = "b", parts: int | None = None) -> DataFrame:
    """Rows ``(group, left, right)`` for every pair of different items of a group, ``left`` the smaller.

    ``parts`` is the number of tasks that form the pairs. By default it follows
    the size of ``df``, which can be far smaller than its pairs.
    """
    sizes = (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("__deg"))
        .filter(F.col("__deg") > hot_size)
        .select(group, F.ceil(F.col("__deg") / hot_size).cast("int").alias("__slices"))
    )
    sized = df.select(group, item).join(sizes, group, "left").withColumn(
        "__slices", F.coalesce(F.col("__slices"), F.lit(1))
    )
    lhs = sized.select(
        group,
        F.col(item).alias(left),
        F.pmod(F.xxhash64(item), F.col("__slices")).cast("int").alias("__salt"),
    )
    rhs = sized.select(
        group,
        F.col(item).alias(right),
        F.explode(F.sequence(F.lit(0), F.col("__slices") - 1)).alias("__salt"),
    )
    if parts:
        lhs, rhs = (side.repartition(parts, group, "__salt") for side in (lhs, rhs))
    return lhs.join(rhs, [group, "__salt"], "inner").filter(F.col(left) < F.col(right)).drop("__salt")
