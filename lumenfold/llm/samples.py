"""Samples of bounded size that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 512


def first_by_hash(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Of each ``group`` the ``most`` rows whose ``key`` has the smallest hash.

    Each group is first thinned out in slots, so that however large it is,
    no task ranks more than a slot of it or ``SLOTS`` times ``most`` rows.
    """
    order = [F.xxhash64(key), F.col(key)]
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    for within in ([F.col(group), slot], [F.col(group)]):
        ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
        rows = ranked.filter(F.col("_rank") <= most).drop("_rank")
    return rows
