"""Order statistics.

``exact_median`` never sorts a group's raw rows: it counts each distinct value
per group (a map-side combined aggregate), then walks the cumulative counts of
the distinct values. A group holding a third of all rows therefore costs only
as many rows as it has distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.sources import cut_lineage


def exact_median(df: DataFrame, value: str, by: Sequence[str], out: str = "median",
                 count_col: str = "n_values") -> DataFrame:
    """Exact median of an integer column per group.

    Odd counts give the middle value; even counts average the two middle
    values and truncate toward zero. NULL values are ignored, groups without
    values are omitted.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    w_run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*by)
    walked = (
        counts.withColumn("__upto", F.sum("__c").over(w_run))
        .withColumn("__n", F.sum("__c").over(w_all))
        .withColumn("__from", F.col("__upto") - F.col("__c") + 1)
    )
    lo_pos = F.floor((F.col("__n") + 1) / 2)
    hi_pos = F.floor(F.col("__n") / 2) + 1

    def holds(pos):
        return (F.col("__from") <= pos) & (pos <= F.col("__upto"))

    picked = walked.groupBy(*by).agg(
        F.first("__n").alias(count_col),
        F.max(F.when(holds(lo_pos), F.col(value))).cast("bigint").alias("__lo"),
        F.max(F.when(holds(hi_pos), F.col(value))).cast("bigint").alias("__hi"),
    )
    return picked.select(*by, count_col, F.expr("(__lo + __hi) div 2").alias(out))


def approx_median(df: DataFrame, value: str, by: Sequence[str], out: str = "approx_median",
                  count_col: str = "n_values", accuracy: int = 10000) -> DataFrame:
    """Approximate median per group; the value returned is one of the data.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group; its rank error is at most ``1 / accuracy`` of the
    count.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias(count_col),
            F.percentile_approx(value, 0.5, accuracy).alias(out),
        )
    )


def part_borders(df: DataFrame, value: str, by: Sequence[str], parts: int) -> DataFrame:
    """The exact values that cut each group into ``parts`` equal parts: ``by..., part, border``.

    Border ``p`` (from 1 to ``parts - 1``) is the value in place ``ceil(p * n / parts)`` of
    the group's n values in ascending order. So more than ``border`` is a value exactly
    if at least that many are smaller. NULL values are ignored.

    Distinct values are dealt over tasks in ranges. Only each range's count is
    looked at as a whole, so a group may have any number of distinct values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    ranges = cut_lineage(counts.repartitionByRange(*by, value).withColumn("__range", F.spark_partition_id()), "ranges")
    lower = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*by, "__range").agg(F.sum("__c").alias("__size")).select(
        *by, "__range", F.coalesce(F.sum("__size").over(lower), F.lit(0)).alias("__before"),
        F.sum("__size").over(Window.partitionBy(*by)).alias("__n"))
    upto = F.sum("__c").over(Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    walked = ranges.withColumn("__upto", upto).join(sizes, [*by, "__range"]).withColumn("__upto", F.col("__upto") + F.col("__before"))
    place = F.ceil(F.col("part") * F.col("__n") / parts)
    return walked.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1)))).filter(
        (F.col("__upto") >= place) & (F.col("__upto") - F.col("__c") < place)).select(*by, "part", F.col(value).alias("border"))
