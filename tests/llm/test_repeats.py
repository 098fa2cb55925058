"""Cutting repeated passages, against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumenfold.llm import repeats


def brute(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return out


def test_every_difference_occurs():
    for period, places in repeats.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


@pytest.mark.parametrize("length", [12, 40, 200])
def test_cut_equals_brute_force(spark, length):
    # made-up texts: passages around the limit, runs of one letter, copies, accents, null and empty
    rng = random.Random(length)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(length + d) for d in (-3, 0, 1, 30, 3 * length)]
    texts = [word(50) + rng.choice(shared) + word(rng.randint(0, 60)) + rng.choice(shared) for _ in range(40)]
    texts += ["z" * (length + 1), "z" * length, "z" * (length - 1), texts[0], texts[0], None, "", shared[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = repeats.cut_repeats(df, length=length).orderBy("doc_id").collect()
    want = brute([(t or "").encode() for t in texts], length)
    assert [(bytes(r.kept), len(r.spans)) for r in got] == want
    assert all(r.n_bytes - sum(s.length for s in r.spans) == len(r.kept) for r in got)


def test_whole_characters_stay_valid(spark):
    # made-up texts that share a passage starting inside an accented letter's bytes
    texts = ["xé" + "ö" * 30 + "ab", "yè" + "ö" * 30 + "cd"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    cut = repeats.cut_repeats(df, length=31, whole_characters=True).orderBy("doc_id")
    assert [bytes(r.kept).decode() for r in cut.collect()] == ["xéab", "yècd"]
    assert repeats.cut_repeats(df.limit(0)).select(F.col("kept")).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    # made-up rows: one passage in two documents
    docs = spark.createDataFrame([(1, "x" + "passage " * 9, 7, 7, 7), (2, "passage " * 9 + "y", 7, 7, 7), (3, None, 7, 7, 7)],
                                 "doc_id int, text string, kept int, N_bytes int, spans int")
    cut = repeats.cut_repeats(docs, length=40)
    assert cut.columns == ["doc_id", "n_bytes", "spans", "kept"]
    assert {r.doc_id: bytes(r.kept) for r in cut.collect()} == {1: b"x", 2: b"y", 3: b""}
