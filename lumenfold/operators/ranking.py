"""Tie-aware ranking operators.

Ranks follow SQL ``RANK``: equal values share a rank and the next rank skips.
A NULL metric never wins: rows whose metric is NULL are dropped before
ranking.

Scale notes
-----------
* ``keep_extreme`` (all rows equal to the group's max or min) is written as an
  aggregate followed by an equi-join back on ``(group, metric)`` rather than as
  a window. The aggregate is combined map-side, and the join key includes the
  metric, so a group holding a third of all rows is still spread over many
  tasks. Without groups the aggregate is a single row, broadcast by design.
* ``top_k_with_ties`` uses ``rank() <= k``; Spark plans this with a
  ``WindowGroupLimit`` that cuts every partition to its top k before the
  exchange, so only ~k rows per partition move even for a global ranking.
* ``top_k`` is ``orderBy().limit(k)``, i.e. ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_extreme(
    df: DataFrame,
    metric: str,
    by: Sequence[str] = (),
    kind: str = "max",
) -> DataFrame:
    """Rows whose ``metric`` equals the highest (or lowest) value of their group.

    Every tied row is kept, repeated rows included. Groups are compared
    null-safely, so a NULL key forms a group of its own.

    The metric is read twice (for the rows and for the maximum), so it must
    come out the same both times: an integer or decimal, or a column of a
    stored table. A floating-point sum recomputed in another order could
    differ in its last bit and lose a winner.
    """
    if kind not in ("max", "min"):
        raise ValueError("kind must be 'max' or 'min'")
    agg = F.max if kind == "max" else F.min
    best = df.groupBy(*by).agg(agg(metric).alias("__best"))
    best = best.select([F.col(b).alias(f"__k_{i}") for i, b in enumerate(by)] + ["__best"])
    if not by:
        best = F.broadcast(best)
    cond = df[metric] == best["__best"]
    for i, b in enumerate(by):
        cond = cond & df[b].eqNullSafe(best[f"__k_{i}"])
    return df.join(best, cond, "inner").select(df.columns)


def top_k_with_ties(
    df: DataFrame,
    order: Sequence,
    k: int,
    by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Rows of rank <= k (SQL RANK, ties kept), overall or within ``by`` groups.

    ``order`` is a list of sort expressions (e.g. ``F.desc("n")``), which also
    say where a NULL ranks: first in ascending order unless told otherwise.
    """
    order = [_col(o) for o in order]
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "__rank"
    ranked = df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def rank_equals(df: DataFrame, order: Sequence, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose SQL rank is exactly ``n``; empty when ties skip that rank."""
    w = Window.partitionBy(*by).orderBy(*[_col(o) for o in order])
    return df.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") == n).drop("__rank")


def equal_to_position(df: DataFrame, metric: str, n: int, descending: bool = True) -> DataFrame:
    """Rows whose ``metric`` equals the metric of the row in position ``n``.

    Positions count every row, ties taking separate positions, so the value
    at position ``n`` is well defined whatever order ties are in. Empty when
    there are fewer than ``n`` rows.
    """
    order = F.desc(metric) if descending else F.asc(metric)
    first_n = df.select(metric).orderBy(order).limit(n)
    nth = (
        first_n.withColumn("__pos", F.row_number().over(Window.orderBy(order)))
        .filter(F.col("__pos") == n)
        .select(F.col(metric).alias("__target"))
    )
    return df.join(F.broadcast(nth), df[metric] == nth["__target"], "inner").select(df.columns)


def nth_ranked(df: DataFrame, metric: str, n: int, mode: str = "rank", descending: bool = True) -> DataFrame:
    """Rows at rank ``n`` by ``metric``.

    ``mode="rank"``: SQL rank with gaps, so ties for an earlier place can leave
    rank ``n`` empty. ``mode="position"``: rows whose metric equals that of the
    row in position ``n`` when ties take separate positions.
    """
    if mode == "rank":
        order = F.desc(metric) if descending else F.asc(metric)
        return rank_equals(df.filter(F.col(metric).isNotNull()), [order], n)
    if mode == "position":
        return equal_to_position(df.filter(F.col(metric).isNotNull()), metric, n, descending)
    raise ValueError("mode must be 'rank' or 'position'")


def best_by(df: DataFrame, by: Sequence[str], criteria: Sequence) -> DataFrame:
    """Best rows of each ``by`` group under successive tie-breakers; remaining ties kept.

    One ``rank`` over all criteria: use for groups of bounded size.
    """
    return top_k_with_ties(df, criteria, 1, by=by)


def top_k(df: DataFrame, order: Sequence, k: int, position_col: str | None = "position") -> DataFrame:
    """At most ``k`` rows in ``order`` (a total order: include a tie-breaker).

    Callers drop rows with a NULL metric first so that they can never win.
    With ``position_col`` the 1-based position is attached.
    """
    order = [_col(o) for o in order]
    top = df.orderBy(*order).limit(k)
    if position_col:
        top = top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return top


def most_frequent(df: DataFrame, value: str, by: Sequence[str] = (), count_col: str = "n") -> DataFrame:
    """Mode of ``value`` within ``by`` groups, keeping ties, with its count."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_col))
    return keep_extreme(counts, count_col, by=by, kind="max")
