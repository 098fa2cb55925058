"""SimHash fingerprints, their links and the groups they form."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from lumenfold.llm import simhash
from lumenfold.llm.components import connected_components


def plain_fingerprint(text: str, words: int = 4) -> int:
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    # made-up texts
    for text in ("", "  \n", "one", "One two\tthree", "a b c d", "a b c d e f a b c d", "Übung  macht den MEISTER und  mehr"):
        assert simhash.fingerprint_of(text.encode(), 4) == plain_fingerprint(text)


@pytest.mark.parametrize("segments", [5, 6, 8])
def test_groups_equal_brute_force(spark, segments):
    # made-up fingerprints: chains of near ones, a dense group, and random ones
    random.seed(segments)
    values = {random.getrandbits(64) for _ in range(200)}
    for start in list(values)[:20]:
        for _ in range(6):
            for bit in random.sample(range(64), random.randint(1, 5)):
                start ^= 1 << bit
            values.add(start)
    dense = random.getrandbits(64)
    values |= {dense ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(12), 2)}
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            root[find(a)] = find(b)
    want = {frozenset(v for v in values if find(v) == r) for r in {find(v) for v in values}}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "f bigint").repartition(5)
    edges = simhash.close_fingerprints(df, "f", 4, segments)
    named = {r.node % 2**64: r.component for r in connected_components(edges).collect()}
    got: dict = {}
    for v in values:
        got.setdefault(named.get(v, ("alone", v)), set()).add(v)
    assert {frozenset(g) for g in got.values()} == want


def test_odd_rows(spark):
    # made-up rows: nulls, blanks, copies, a repeated key and an extra column with an awkward name
    rows = [(3, "the same few words again", 1), (1, "The same few words again", 1), (2, None, 1), (5, "", 1), (7, "x", 1),
            (7, "x", 2), (None, "x", 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()), key=str)
    assert got == sorted([(3, 1), (1, 1), (2, 2), (5, 2), (7, 7), (7, 7), (None, 7)], key=str)
    assert simhash.near_duplicates(df.limit(0)).count() == 0
