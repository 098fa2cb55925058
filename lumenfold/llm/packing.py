"""Best-fit packing of documents into fixed-size training sequences.

Documents go to the fullest bin that still has room for them and holds no
document of the same source or the same duplicate cluster. A bin carries two
bitmaps, one of the sources and one of the clusters in it. Bins are kept in
order of their free space; the search starts at the first that has room and
moves on to the next roomier one until the bitmaps allow it.

Bins are filled in shards of a few thousand documents drawn at random, so
that every shard sees the mix of sources and lengths of the whole corpus, and
no task handles more than a shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.sources import cut_lineage

DOCUMENTS_PER_SHARD = 8192


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, longest items first; items of length 0 to ``capacity``.

    Two items with the same source or the same cluster never share a bin;
    ``None`` conflicts with nothing.
    """
    source_bits: dict = {}
    cluster_bits: dict = {}

    def bit(bits: dict, value) -> int:
        return 0 if value is None else 1 << bits.setdefault(value, len(bits))

    # a cluster met once cannot clash, so only the others need a bit
    met = Counter(clusters)
    bins = [0] * len(lengths)
    sources_in: list[int] = []
    clusters_in: list[int] = []
    free: list[tuple[int, int]] = []  # (space left, bin), in order
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source = bit(source_bits, sources[item])
        cluster = bit(cluster_bits, clusters[item]) if met[clusters[item]] > 1 else 0
        at = bisect_left(free, (lengths[item], -1))
        while at < len(free) and (sources_in[free[at][1]] & source or clusters_in[free[at][1]] & cluster):
            at += 1
        if at < len(free):
            space, chosen = free.pop(at)
        else:
            space, chosen = capacity, len(sources_in)
            sources_in.append(0)
            clusters_in.append(0)
        sources_in[chosen] |= source
        clusters_in[chosen] |= cluster
        bins[item] = chosen
        if space > lengths[item]:
            insort(free, (space - lengths[item], chosen))
    return bins


def pack(docs: DataFrame, key: str = "doc_id", length: Column | None = None, source: str = "source",
         cluster: Column | None = None, capacity: int = 8192) -> DataFrame:
    """Assign every document, in pieces if it is longer than ``capacity``, to a bin.

    ``length`` defaults to the UTF-8 bytes of ``text``, for models that read
    bytes; ``cluster`` names groups of duplicates and defaults to the hash of
    the lower-cased ``text``, which groups exact copies. Returns one row per
    piece: the key, ``piece`` (from 0), ``start`` and ``length`` of the piece,
    ``bin`` and ``position`` (from 0) in the bin. A piece of full length has a
    bin of its own. A document of length 0 or null has one row, with null
    ``bin`` and ``position``. A null source or cluster clashes with nothing.
    """
    length = F.octet_length("text") if length is None else length
    cluster = F.when(F.col("text").isNotNull(), F.xxhash64(F.lower("text"))) if cluster is None else cluster
    # numbered once and stored, so that a repeated task deals the same rows to the same shard
    items = cut_lineage(docs.select(
        F.col(key).alias("key"), F.coalesce(length, F.lit(0)).cast("bigint").alias("length"),
        F.col(source).cast("string").alias("source"), cluster.alias("cluster"),
        F.monotonically_increasing_id().alias("row")), "lengths")
    shards = -(-items.count() // DOCUMENTS_PER_SHARD) or 1
    result = T.StructType([T.StructField(key, items.schema["key"].dataType), *(
        T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "bin", "position"))])

    def packed(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        lengths = shard["length"].to_numpy()
        rests = lengths % capacity
        wholes = lengths // capacity
        open_items = np.flatnonzero(rests)
        names = shard["source"].to_pylist(), shard["cluster"].to_pylist()
        bins = best_fit(rests[open_items].tolist(), *([n[i] for i in open_items] for n in names), capacity)
        first = (shard["shard"][0].as_py() << 32) + (max(bins) + 1 if bins else 0)
        # full pieces, then rests, then empty documents
        full = np.repeat(np.arange(len(lengths)), wholes)
        nth = np.arange(len(full)) - np.repeat(np.cumsum(wholes) - wholes, wholes)
        empty = np.flatnonzero(lengths == 0)
        bins = np.array(bins, np.int64)
        order = np.argsort(bins, kind="stable")
        position = np.empty(len(bins), np.int64)
        starts = np.searchsorted(bins[order], bins[order])
        position[order] = np.arange(len(bins)) - starts
        rows = np.concatenate((full, open_items, empty))
        piece = np.concatenate((nth, wholes[open_items], np.zeros(len(empty), np.int64)))
        number = np.concatenate((first + np.arange(len(full)), (shard["shard"][0].as_py() << 32) + bins, empty))
        none = np.arange(len(rows)) >= len(rows) - len(empty)
        return pa.table([
            shard["key"].take(pa.array(rows)), piece, piece * capacity,
            np.concatenate((np.full(len(full), capacity), rests[open_items], np.zeros(len(empty), np.int64))),
            pa.array(number, mask=none),
            pa.array(np.concatenate((np.zeros(len(full), np.int64), position, empty)), mask=none)],
            names=result.names)

    dealt = items.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(packed, result)
