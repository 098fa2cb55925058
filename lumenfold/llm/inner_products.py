"""Exact search for the largest inner products.

Vectors are kept in order of descending length. A query reads them in that
order and stops where even a vector pointing its way could not score enough.
Before that, vectors and queries are rotated so that a few leading components
carry most of the length; the partial sum over those, plus the largest value
that the Cauchy-Schwarz inequality allows the rest, rules most vectors out.
What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.sources import cut_lineage

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
LOWEST = np.iinfo(np.int64).min


def rotation(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose leading columns carry the most of ``vectors``."""
    return np.linalg.svd(vectors.astype(np.float64), full_matrices=True)[2].T if len(vectors) else np.zeros((0, 0))


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray,
                  floors: np.ndarray, k: int, chunk: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best of ``vectors`` for each query, best first, ties to smaller ids.

    ``vectors`` are in order of descending length. A vector that scores below a
    query's floor may be left out; where there are fewer than ``k``, the score
    is ``LOWEST``. Vectors with the query's own id do not count.
    """
    lead = max(1, turn.shape[0] // 4)
    turned, asked = vectors @ turn, queries @ turn
    length, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    rest, asked_rest = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(asked[:, lead:], axis=1)
    scores, found = np.full((len(queries), k), LOWEST), np.zeros((len(queries), k), ids.dtype)
    for a in range(0, len(vectors), chunk):
        part = slice(a, a + chunk)
        # room for rounding errors of the rotated sums
        slack = 1e-6 * (1 + reach * length[a])
        floor = np.maximum(floors, scores[:, -1]).astype(np.float64) - slack
        open_ = np.flatnonzero(reach * length[a] >= floor)
        if not len(open_):
            break
        bound = asked[open_, :lead] @ turned[part, :lead].T + asked_rest[open_, None] * rest[part]
        able = bound >= floor[open_, None]
        rows = able.any(axis=1)
        open_, able = open_[rows], able[rows] & (ids[part] != query_ids[open_[rows], None])
        columns = np.flatnonzero(able.any(axis=0))
        if not len(columns):
            continue
        # whole numbers below 2**53 multiply and add up exactly
        exact = (queries[open_] @ vectors[part][columns].T).astype(np.int64)
        exact = np.where(able[:, columns], exact, LOWEST)
        both = np.concatenate((scores[open_], exact), axis=1)
        names = np.concatenate((found[open_], np.broadcast_to(ids[part][columns], exact.shape)), axis=1)
        order = np.lexsort((names, -np.maximum(both, LOWEST + 1)), axis=-1)[:, :k]
        scores[open_], found[open_] = np.take_along_axis(both, order, axis=1), np.take_along_axis(names, order, axis=1)
    return scores, found


def largest_inner_products(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int,
                           sample: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than those with its own key.

    ``vector`` holds whole numbers and ``key`` 64-bit ids; sums must stay below
    2**53. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller key. Null vectors, vectors with null or non-finite
    components and null keys take no part. The rotation is learned from at most
    ``sample`` vectors; it changes the speed and never the result.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return numbers.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("v") > 0)).withColumn(
            "size", F.size("v"))

    def stacked(column: pa.Array, size: int) -> np.ndarray:
        return column.flatten().to_numpy().reshape(-1, size)

    kept = usable(vectors)
    turns: dict[int, np.ndarray] = {}
    some = kept.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    for size, group in some.groupby("size"):
        turns[int(size)] = rotation(np.stack(group["v"].to_list()))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in sorted(set(sizes.tolist())):
                own = batch.filter(pa.array(sizes == size))
                for a in range(0, own.num_rows, VECTORS_PER_BLOCK):
                    part = own.slice(a, VECTORS_PER_BLOCK)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([size], pa.int32()), pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                        pa.array([stacked(part.column(1), size).tobytes()], pa.binary())], ["size", "ids", "vectors"])

    layout = "size int, ids binary, vectors binary"
    ordered = kept.repartitionByRange("size", square.desc()).sortWithinPartitions("size", square.desc())
    blocks = cut_lineage(ordered.select("id", "v", "size").mapInArrow(blocked, layout).withColumn(
        "block", F.monotonically_increasing_id()), "blocks")
    asked = usable(queries)
    parts = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    grouped = asked.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("id", "v")).alias("asked"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, data, asks, floors in zip(*(batch.column(c) for c in ("size", "ids", "vectors", "asked", "floors"))):
                size = size.as_py()
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                data = np.frombuffer(data.as_buffer()).reshape(-1, size)
                asks = asks.values
                query_ids, at = asks.field("id").to_numpy(), stacked(asks.field("v"), size)
                known = dict(floors.as_py() or [])
                lowest = np.array([known.get(q, LOWEST) for q in query_ids.tolist()], np.int64)
                scores, found = best_products(at, query_ids, data, ids, turns.get(size, np.eye(size)), lowest, k)
                row, column = np.nonzero(scores > LOWEST)
                yield pa.RecordBatch.from_arrays([
                    pa.array(query_ids[row]), pa.array(found[row, column]), pa.array(scores[row, column])],
                    ["query_id", "vec_id", "score"])

    pairs = "query_id bigint, vec_id bigint, score bigint"
    numbers = blocks.select("size", "block")
    longest = numbers.groupBy("size").agg(F.min("block").alias("block"))
    # the longest vectors first: their k-th best score is a floor for all other blocks
    first = grouped.join(longest, "size").withColumn(
        "floors", F.lit(None).cast("map<bigint,bigint>"))
    leading = cut_lineage(blocks.join(first, ["size", "block"]).mapInArrow(scored, pairs), "leading")
    floors = leading.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).filter(F.col("n") == k)
    floors = asked.join(floors, asked["id"] == floors["query_id"]).groupBy(
        "size", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.map_from_entries(F.collect_set(F.struct("id", "floor"))).alias("floors"))
    others = grouped.join(floors, ["size", "part"], "left").join(
        numbers.join(longest, ["size", "block"], "left_anti"), "size")
    answers = leading.unionByName(blocks.join(others, ["size", "block"]).mapInArrow(scored, pairs))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
