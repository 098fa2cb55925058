"""Rows that lie inside spans, where spans overlap and differ in length.

A join on ``start <= at <= end`` alone compares every row with every span.
``rows_in_spans`` joins on equal pieces of the axis first: a row belongs to the
one piece it lies in, a span to every piece it touches, so a row meets a span
at most once. Where one piece holds very many rows, it is an ordinary large join
key, which adaptive execution splits over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_in_spans(rows: DataFrame, spans: DataFrame, at: str, start: str, end: str, width: int) -> DataFrame:
    """Each row of ``rows`` beside each span that holds it, both ends included.

    ``at``, ``start`` and ``end`` are whole numbers, such as day numbers or
    seconds; rows and spans where one is null match nothing, nor do spans that
    end before they start. ``width`` is the length of a piece: about that of a usual span, so
    that few pieces are copied for it. The other column names of both sides must differ.
    """
    pieces = F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))
    touched = spans.filter(F.col(start) <= F.col(end)).withColumn("__piece", F.explode(pieces))
    placed = rows.filter(F.col(at).isNotNull()).withColumn("__piece", F.floor(F.col(at) / width))
    return placed.join(touched, "__piece").filter(F.col(at).between(F.col(start), F.col(end))).drop("__piece")
