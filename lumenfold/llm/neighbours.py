"""Approximate nearest neighbours with a navigable small-world graph.

A bounded random part of the vectors, the hubs, forms a hierarchy of graphs:
every layer holds a random part of the layer below, and each hub is linked to
near hubs in different directions. Every vector is listed at its nearest hub.
A query walks down from the small top layer to the hubs around it and is
compared with all vectors listed there. Graphs are stored as flat arrays of
neighbour numbers.

The vectors lie in shards, each with a random part of every list, so that large
lists spread as evenly as small ones. Only queries are copied to all shards.
Many queries walk, or read a list, at a time, so that a step is one array
operation for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.sources import cut_lineage

HUBS = 512
VECTORS_PER_HUB = 64  # at least, on average
SHARDS = 32  # more where shards would exceed their largest size, fewer for small tables
SMALLEST_SHARD, LARGEST_SHARD = 16_384, 262_144
QUERIES_PER_PART = 262_144


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
           width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk one layer from ``entries``; numbers and squared distances of the ``width`` best, -1 where fewer."""
    rows = np.arange(len(queries))
    found = np.full((len(queries), width), -1, np.int64)
    away = np.full((len(queries), width), np.inf, np.float32)
    walked = np.zeros((len(queries), width), bool)
    met = np.zeros((len(queries), len(vectors) + 1), bool)
    met[:, -1] = True  # stands for "no neighbour"
    found[:, 0], met[rows, entries] = entries, True
    away[:, 0] = ((vectors[entries] - queries) ** 2).sum(axis=1)
    while len(rows):
        waiting = np.where(walked[rows], np.inf, away[rows])
        best = waiting.argmin(axis=1)
        going = waiting[np.arange(len(rows)), best] < np.inf
        rows, best = rows[going], best[going]
        if not len(rows):
            break
        walked[rows, best] = True
        beside = links[found[rows, best]]
        new = ~met[rows[:, None], beside]
        met[rows[:, None], beside] = True
        step = vectors[beside] - queries[rows][:, None]
        far = np.where(new, np.einsum("qnd,qnd->qn", step, step), np.inf).astype(np.float32)
        all_away = np.concatenate((away[rows], far), axis=1)
        keep = np.argpartition(all_away, width - 1, axis=1)[:, :width]
        away[rows] = np.take_along_axis(all_away, keep, axis=1)
        found[rows] = np.take_along_axis(np.concatenate((found[rows], beside), axis=1), keep, axis=1)
        walked[rows] = np.take_along_axis(np.concatenate((walked[rows], np.zeros_like(new)), axis=1), keep, axis=1)
    order = away.argsort(axis=1, kind="stable")
    away = np.take_along_axis(away, order, axis=1)
    return np.where(np.isfinite(away), np.take_along_axis(found, order, axis=1), -1), away


def spread(vectors: np.ndarray, centres: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, at most ``most`` near ones in different directions; -1 fills up.

    A candidate that is nearer to one chosen before than to the centre comes
    after all others.
    """
    none = candidates < 0
    there = vectors[candidates]
    away = np.where(none, np.inf, ((there - vectors[centres][:, None]) ** 2).sum(axis=2))
    order = away.argsort(axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    there = np.take_along_axis(there, order[:, :, None], axis=1)
    squares = (there**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * there @ there.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        hidden = (chosen & (between[:, k] < away[:, k, None])).any(axis=1)
        chosen[:, k] = ~hidden & np.isfinite(away[:, k])
    order = (~chosen).argsort(axis=1, kind="stable")[:, :most]
    return np.where(np.isfinite(np.take_along_axis(away, order, axis=1)), np.take_along_axis(candidates, order, axis=1), -1)


def build_layer(vectors: np.ndarray, members: np.ndarray, entries: np.ndarray, most: int, width: int) -> np.ndarray:
    """Links of one layer, ``most`` per vector; ``entries`` gives each member a start from the layer above."""
    links = np.full((len(vectors) + 1, most), -1, np.int64)
    done = 0
    while done < len(members):
        batch = members[done : done + max(64, min(done, 512))]
        # the vectors inserted together see each other
        square = ((vectors[batch] ** 2).sum(axis=1)[:, None] + (vectors[batch] ** 2).sum(axis=1)
                  - 2 * vectors[batch] @ vectors[batch].T)
        np.fill_diagonal(square, np.inf)
        near = batch[square.argsort(axis=1)[:, : min(most, len(batch) - 1)]]
        if done:
            start = np.where(np.isin(entries[done : done + len(batch)], members[:done]),
                             entries[done : done + len(batch)], members[0])
            near = np.concatenate((near, search(vectors, links, vectors[batch], start, width)[0]), axis=1)
        if near.shape[1]:
            chosen = spread(vectors, batch, near, most // 2 if len(members) > most else most)
            links[batch, : chosen.shape[1]] = chosen
            _link_back(vectors, links, batch, chosen, most)
        done += len(batch)
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, chosen: np.ndarray, most: int) -> None:
    """Give the chosen neighbours a link back, and thin out those that get too many."""
    source, target = np.repeat(batch, chosen.shape[1]), chosen.reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    away = ((vectors[source] - vectors[target]) ** 2).sum(axis=1)
    order = np.lexsort((away, target))
    source, target = source[order], target[order]
    touched, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    near = place < 2 * most
    offered = np.full((len(touched), 2 * most), -1, np.int64)
    offered[np.repeat(np.arange(len(touched)), counts)[near], place[near]] = source[near]
    offered[(offered[:, :, None] == links[touched][:, None]).any(axis=2)] = -1
    links[touched] = spread(vectors, touched, np.concatenate((links[touched], offered), axis=1), most)


def build(vectors: np.ndarray, most: int = 16, width: int = 48, seed: int = 11) -> tuple[int, list[np.ndarray]]:
    """Where walks start, and the links by layer, top first. The lowest layer has twice ``most`` links per vector."""
    level = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(most)).astype(np.int64)
    layers: list[np.ndarray] = []
    start = int(level.argmax())
    for height in range(int(level.max()), -1, -1):
        members = np.flatnonzero(level >= height)
        members = members[np.argsort(-level[members], kind="stable")]
        entries = descend(vectors, start, layers, vectors[members])
        layers.append(build_layer(vectors, members, entries, most if height else 2 * most, width))
    return start, layers


def descend(vectors: np.ndarray, start: int, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest vector found in the given layers, one walk after the other from ``start``."""
    entries = np.full(len(queries), start)
    for links in layers:
        entries = np.concatenate([search(vectors, links, queries[a : a + 512], entries[a : a + 512], 4)[0][:, 0]
                                  for a in range(0, len(queries), 512)])
    return entries


class Hubs(NamedTuple):
    """The graph over the hubs of one vector size."""

    vectors: np.ndarray
    start: int
    layers: list[np.ndarray]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest hub of each vector."""
        middle = self.vectors.mean(axis=0)
        hubs = self.vectors - middle
        return ((hubs**2).sum(axis=1) - 2 * (vectors - middle) @ hubs.T).argmin(axis=1)

    def around(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Which of the hubs a walk finds to be the ``width`` nearest of each query."""
        near = np.zeros((len(queries), len(self.vectors) + 1), bool)
        for a in range(0, len(queries), 256):
            part = queries[a : a + 256]
            found, _ = search(self.vectors, self.layers[-1], part, descend(self.vectors, self.start, self.layers[:-1], part), width)
            near[np.arange(a, a + len(part))[:, None], found] = True  # -1 marks the last column
        return near[:, :-1]


class Index(NamedTuple):
    """Vectors with their ``id``, ``size``, ``hub`` and ``shard``, and the hubs by vector size."""

    vectors: DataFrame
    hubs: dict[int, Hubs]
    shards: int
    copies: int


def best_listed(vectors: np.ndarray, lists: np.ndarray, hubs: np.ndarray, queries: np.ndarray, near: np.ndarray,
                most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and one of its ``most`` nearest vectors among those listed at hubs ``near`` it.

    ``vectors`` are in order of ``lists``, the numbers of their hubs.
    """
    # in each group of this part one vector is nearest, so the ``most`` smallest of these distances bound those sought
    part = np.flatnonzero(near.any(axis=0)[lists])
    part = part[:: -(-len(part) // 4096) or 1]
    bound = np.full(len(queries), np.inf, np.float32)
    groups = len(part) // 16
    if groups >= most:
        some, listed = vectors[part[: groups * 16]], lists[part[: groups * 16]]
        middle = some.mean(axis=0)
        some, asked = some - middle, queries - middle
        squares, reach = (some**2).sum(axis=1), (asked**2).sum(axis=1)
        away = squares - 2 * asked @ some.T
        away = np.where(near[:, listed], away, np.inf).reshape(len(queries), 16, groups).min(axis=1)
        # room for rounding errors
        bound = np.partition(away, most - 1, axis=1)[:, most - 1] + reach + 1e-5 * (reach + squares.max())
    edges = np.searchsorted(lists, np.arange(len(hubs) + 1))
    pairs: list[tuple[np.ndarray, ...]] = []
    waiting = 0

    def settle() -> None:
        """Keep each query's best pairs and tighten its bound."""
        asks, points, away = (np.concatenate(c) for c in zip(*pairs))
        order = np.lexsort((away, asks))
        asks, points, away = asks[order], points[order], away[order]
        place = np.arange(len(asks)) - np.searchsorted(asks, asks)
        last = place == most - 1
        bound[asks[last]] = np.minimum(bound[asks[last]], away[last])
        pairs[:] = [(asks[place < most], points[place < most], away[place < most])]

    for hub in np.flatnonzero(np.diff(edges)):
        asks = np.flatnonzero(near[:, hub])
        # distances are taken from the hub, which keeps small ones exact
        asked = queries[asks] - hubs[hub]
        reach = np.einsum("qd,qd->q", asked, asked)
        # one product gives the squared distances less ``reach``
        asked = np.concatenate((-2 * asked, np.ones((len(asks), 1), np.float32)), axis=1)
        for a in range(edges[hub], edges[hub + 1], 2048):
            listed = vectors[a : min(a + 2048, edges[hub + 1])] - hubs[hub]
            squares = (listed**2).sum(axis=1)
            # no vector of the list is nearer than the hub less the list's radius
            able = np.sqrt(reach) * (1 - 1e-5) <= np.sqrt(bound[asks]) + np.sqrt(squares.max()) * (1 + 1e-5)
            near_asks, reached = asks[able], reach[able]
            away = asked[able] @ np.concatenate((listed, squares[:, None]), axis=1).T
            row, column = np.divmod(np.flatnonzero(away <= (bound[near_asks] - reached)[:, None]), len(listed))
            pairs.append((near_asks[row], column + a, away[row, column] + reached[row]))
            waiting += len(row)
            if waiting > 1_000_000:
                settle()
                waiting = 0
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    settle()
    return pairs[0][0], pairs[0][1]


def _usable(vector: Column, number: str) -> Column:
    """A vector with finite components only, at least one of them not zero. ``number`` is their type."""
    least, most, infinite = F.array_min(vector), F.array_max(vector), F.lit(float("inf")).cast(number)
    # null where a component is null, as array_contains is then; NaN counts as the largest number
    finite = ~F.array_contains(vector, infinite) & (most < infinite) & (least > -infinite)
    return F.coalesce(finite & ((most > 0) | (least < 0)), F.lit(False))


def _usable_rows(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` and ``size`` of the rows that take part. Single precision stays as it is, being half as large."""
    single = isinstance(df.select(vector).schema[0].dataType.elementType, T.FloatType)
    number = "float" if single else "double"
    return df.select(F.col(key).alias("id"), F.col(vector).cast(f"array<{number}>").alias("vector")).filter(
        F.col("id").isNotNull() & _usable(F.col("vector"), number)).withColumn("size", F.size("vector"))


def _stacked(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column("size").to_numpy()
    for size in sorted(set(sizes.tolist())):
        yield size, batch.filter(pa.array(sizes == size))


def build_index(vectors: DataFrame, key: str, vector: str, copies: int) -> Index:
    """List every vector at its nearest hub, in the shared checkpoint folder.

    The hubs are at most ``HUBS`` vectors, drawn by a hash of their keys.
    Vectors of a size that none of them has form one list. Of equal vectors
    the ``copies`` with the smallest keys are listed; a search for fewer
    neighbours never needs more of them.
    """
    usable = _usable_rows(vectors, key, vector)
    rows = usable.count()
    shards = max(min(SHARDS, -(-rows // SMALLEST_SHARD)), -(-rows // LARGEST_SHARD), 1)
    drawn = defaultdict(list)
    for row in usable.orderBy(F.xxhash64("id"), "id").limit(max(1, min(HUBS, rows // VECTORS_PER_HUB))).collect():
        drawn[row["size"]].append(row["vector"])
    hubs = {}
    for size, some in drawn.items():
        some = np.unique(np.array(some, np.float32), axis=0)
        hubs[size] = Hubs(some, *build(some))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own in _by_size(batch):
                at = np.zeros(own.num_rows, np.int32)
                if size in hubs:
                    at = hubs[size].of(_stacked(own.column("vector"), size).astype(np.float32)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(at)], [*own.schema.names, "hub"])

    # numbers sort much faster than vectors
    order = F.row_number().over(Window.partitionBy("hash", "vector").orderBy("id"))
    points = usable.withColumn("hash", F.xxhash64("vector")).withColumn("n", order).filter(F.col("n") <= copies).select(
        "id", "vector", "size", F.pmod("hash", F.lit(shards).cast("bigint")).alias("shard"))
    columns = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in points.schema)
    return Index(cut_lineage(points.mapInArrow(listed, f"{columns}, hub int"), "index"), hubs, shards, copies)


def nearest(index: Index, queries: DataFrame, key: str, vector: str, k: int, width: int = 256) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, other than those with its own key.

    Distances are Euclidean, in double precision on the original vectors; ties
    go to the smaller key. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``. Null, zero and non-finite queries get no rows. ``width`` is
    at how many hubs a query reads the lists; more find more of the true
    neighbours.
    """
    hubs, shards, copies = index.hubs, index.shards, index.copies
    asked = _usable_rows(queries, key, vector)
    parts = max(1, -(-asked.count() // QUERIES_PER_PART))

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, own in _by_size(batch):
                near = np.ones((own.num_rows, 1), bool)
                if size in hubs:
                    near = hubs[size].around(_stacked(own.column("vector"), size).astype(np.float32), width)
                marks = [x.tobytes() for x in np.packbits(near, axis=1)]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(marks, pa.binary())], [*own.schema.names, "near"])

    id_type = asked.schema["id"].dataType.simpleString()
    key_type, name = (pa.int64(), "bigint") if id_type in ("bigint", "int") else (pa.string(), "string")
    result = pa.schema([("query_id", key_type), ("vec_id", key_type), ("score", pa.float64())])

    def answered(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return result.empty_table()
        size = held["size"][0].as_py()
        held = held.take(pa.array(np.argsort(held["hub"].to_numpy(), kind="stable")))
        exact, at, lists = _stacked(held["vector"], size), _stacked(asked["vector"], size), held["hub"].to_numpy()
        vectors, single = exact.astype(np.float32, copy=False), at.astype(np.float32, copy=False)
        centres = hubs[size].vectors if size in hubs else np.zeros((1, size), np.float32)
        ids, keys, marks = held["id"].to_pylist(), asked["id"].to_pylist(), asked["near"].to_pylist()
        out: list[pa.Table] = []
        for a in range(0, len(keys), 4096):
            near = np.unpackbits(np.frombuffer(b"".join(marks[a : a + 4096]), np.uint8).reshape(-1, len(marks[a])), axis=1)
            # all copies of the last one, for ties, and some more, since they are chosen in single precision
            asks, points = best_listed(vectors, lists, centres, single[a : a + 4096], near[:, : len(centres)].astype(bool), k + copies + 8)
            scores = np.sqrt(((exact[points].astype(np.float64) - at[a + asks]) ** 2).sum(axis=1))
            hits = defaultdict(list)
            for ask, point, score in zip((a + asks).tolist(), points.tolist(), scores.tolist()):
                if ids[point] != keys[ask]:
                    hits[ask].append((score, ids[point]))
            best = [(keys[ask], i, score) for ask, found in hits.items() for score, i in sorted(found)[:k]]
            out.append(pa.table([pa.array(c, t) for c, t in zip(zip(*best) if best else ((), (), ()), result.types)], schema=result))
        return pa.concat_tables(out)

    def copied(df: DataFrame, column: str, times: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(times - 1).cast("bigint"))))

    columns = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in asked.schema)
    routed = asked.mapInArrow(walked, f"{columns}, near binary").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts).cast("bigint")))
    group = ["size", "shard", "part"]
    answers = copied(index.vectors, "part", parts).groupBy(*group).cogroup(copied(routed, "shard", shards).groupBy(*group)).applyInArrow(
        answered, f"query_id {name}, vec_id {name}, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
