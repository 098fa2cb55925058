"""Near-duplicate groups by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked
texts form groups. The links come from a self-join of a binary trie over the
sorted fingerprints: pairs of trie nodes are followed down together, the bits
in which they differ are counted on the way, and a pair is dropped once they
exceed the allowed distance.

To spread the join over a cluster, the 64 bits are cut into segments. Two
fingerprints within ``distance`` bits agree fully in all but ``distance``
segments at least, so for every choice of segments that may agree the bits
are permuted to bring those to the front, and fingerprints with the same front
meet in one task. The trie traversal there starts below the common front.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.components import connected_components
from lumenfold.sources import cut_lineage

BITS = 64
# bits set in each byte value, as a table of 256 rows and 8 columns, highest bit first
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_of(text: bytes, words: int) -> int:
    """SimHash of one text: a bit is set if over half the shingle hashes have it set.

    A-Z count as lower-case, words are parted by ASCII white space, and a text
    of fewer than ``words`` words is one shingle. Without a word it is 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = np.concatenate(([0], ends[: -words] + 1))
        pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends[words - 1 :].tolist()))
        hashes = list(map(xxhash.xxh64_intdigest, pieces, repeat(42)))
    columns = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: str | Column, words: int = 4) -> Column:
    """The SimHash of a text column as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.binary()).to_pylist()
        prints = np.fromiter((fingerprint_of(t or b"", words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return hashed(text)


def trie_links(keys: np.ndarray, groups: np.ndarray, depth: int, distance: int,
               most_pairs: int = 1 << 20) -> np.ndarray:
    """Links that connect all keys within ``distance`` bits of each other.

    ``keys`` are sorted distinct 64-bit numbers and ``groups`` the bounds of the
    runs that share their first ``depth`` bits; only keys of one run are compared.
    Returns index pairs. Node pairs whose keys are connected already are
    skipped, so the links may be fewer than the close pairs, never less connected.
    """
    zeros = [np.concatenate(([0], np.cumsum((keys >> np.uint64(BITS - 1 - bit)) & np.uint64(1) == 0)))
             for bit in range(BITS)]
    root = np.arange(len(keys))
    found: list[np.ndarray] = []
    start, end = groups[:-1], groups[1:]
    many = end - start > 1
    start, end = start[many], end[many]
    stack = [(depth, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while stack:
        bit, pairs = stack.pop()
        # where neighbouring keys hang together, `breaks` does not rise
        breaks = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        lo, hi, lo2, hi2, _ = pairs
        apart = (breaks[hi - 1] != breaks[lo]) | (breaks[hi2 - 1] != breaks[lo2]) | (root[lo] != root[lo2])
        pairs = pairs[:, apart]
        if pairs.shape[1] > most_pairs:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        if not pairs.shape[1]:
            continue
        if bit == BITS:
            links = np.stack([pairs[0], pairs[2]])
            found.append(links)
            root = _merged(root, links)
            continue
        lo, hi, lo2, hi2, apart_by = pairs
        count = zeros[bit]
        middle, middle2 = lo + count[hi] - count[lo], lo2 + count[hi2] - count[lo2]
        same = (lo == lo2)
        other = ~same
        steps = [np.stack([lo, middle, lo2, middle2, apart_by]), np.stack([middle, hi, middle2, hi2, apart_by]),
                 np.stack([lo, middle, middle2, hi2, apart_by + 1]),
                 np.stack([middle[other], hi[other], lo2[other], middle2[other], apart_by[other] + 1])]
        steps = np.concatenate(steps, axis=1)
        keep = (steps[1] > steps[0]) & (steps[3] > steps[2]) & (steps[4] <= distance)
        keep &= ~((steps[0] == steps[2]) & (steps[1] - steps[0] == 1))
        stack.append((bit + 1, steps[:, keep]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def _merged(root: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The smallest connected index of every index after adding ``links``."""
    while True:
        a, b = root[links[0]], root[links[1]]
        differ = a != b
        if not differ.any():
            return root
        low, high = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
        target = np.arange(len(root))
        np.minimum.at(target, high, low)
        while True:
            further = target[target]
            if (further == target).all():
                break
            target = further
        root = target[root]


def spanning(links: np.ndarray) -> np.ndarray:
    """As few of the links as connect the same indices: each index with the smallest it reaches."""
    nodes, inverse = np.unique(links, return_inverse=True)
    inverse = inverse.reshape(links.shape)
    root = _merged(np.arange(len(nodes)), inverse)
    own = root != np.arange(len(nodes))
    return np.stack([nodes[own], nodes[root[own]]])


def close_fingerprints(prints: DataFrame, column: str, distance: int, segments: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits."""
    bounds = [BITS * k // segments for k in range(segments + 1)]
    fronts = list(combinations(range(segments), segments - distance))

    def order_of(front: tuple[int, ...]) -> list[int]:
        return [*front, *(k for k in range(segments) if k not in front)]

    def permuted(value: Column, front: tuple[int, ...]) -> Column:
        out, width = F.lit(0).cast("bigint"), 0
        for k in reversed(order_of(front)):
            size = bounds[k + 1] - bounds[k]
            piece = F.shiftrightunsigned(value, BITS - bounds[k + 1]).bitwiseAND((1 << size) - 1)
            out = out.bitwiseOR(F.shiftleft(piece, width))
            width += size
        return out

    value = F.col(column)
    keyed = prints.select(F.posexplode(F.array(*(permuted(value, f) for f in fronts))).alias("front", "key"))
    widths = [sum(bounds[k + 1] - bounds[k] for k in f) for f in fronts]
    shared = F.shiftrightunsigned("key", BITS - min(widths))
    keyed = keyed.repartition("front", shared).sortWithinPartitions("front", "key")

    def linked(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        fronts_here = table["front"].to_numpy()
        keys_here = table["key"].to_numpy().view(np.uint64)
        for front in range(len(fronts)):
            if not (fronts_here == front).any():
                continue
            keys = np.sort(keys_here[fronts_here == front])
            keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
            heads = keys >> np.uint64(BITS - widths[front])
            groups = np.concatenate(([0], np.flatnonzero(heads[1:] != heads[:-1]) + 1, [len(keys)]))
            links = spanning(trie_links(keys, groups, widths[front], distance))
            back = np.zeros(len(keys), np.uint64)
            width = 0
            for k in reversed(order_of(fronts[front])):  # undo the permutation
                size = bounds[k + 1] - bounds[k]
                piece = (keys >> np.uint64(width)) & np.uint64((1 << size) - 1)
                back |= piece << np.uint64(BITS - bounds[k + 1])
                width += size
            back = back.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[links[0]]), pa.array(back[links[1]])], ["a", "b"])

    return keyed.mapInArrow(linked, "a bigint, b bigint")


def segments_for(fingerprints: int, distance: int) -> int:
    """How many segments keep the expected number of chance neighbours in a task's groups under 16.

    More segments mean longer common fronts and more copies of each fingerprint.
    """
    for segments in range(distance + 1, 2 * distance + 1):
        if fingerprints / 2 ** (BITS * (segments - distance) // segments) < 16:
            return segments
    return 2 * distance + 1


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or over others.

    Returns one row per input row: the key, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest key of the group. Null and blank texts
    have fingerprint 0 and are linked like any other. Rows with a null key
    take part with their text but never name a group, unless no row of it has a key.
    """
    prints = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), words).alias("fingerprint")),
                         "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    edges = close_fingerprints(firsts, "fingerprint", distance, segments_for(firsts.count(), distance))
    linked = connected_components(edges)
    groups = firsts.join(linked, firsts["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
