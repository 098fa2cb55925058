"""Vector codes against a direct k-means over the same integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from lumenfold.llm import jobs, vector_codes


def direct(rows: dict[int, list[float]], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks by subtracting every entry from every part."""
    ids = sorted(rows)
    whole = np.array([[math.floor(scale * x) for x in rows[i]] for i in ids], np.int64).reshape(len(ids), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = np.square(whole[:, :, None] - books[None]).sum(axis=-1)  # vector, part, entry
        near = far.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = whole[near[:, part] == entry, part]
                    if len(own):
                        books[part, entry] = [int(s) // len(own) for s in own.sum(axis=0)]
    errors = far.min(axis=2).sum(axis=1)
    return {i: (bytes(near[k].astype(np.uint8)), int(errors[k])) for k, i in enumerate(ids)}, books


def test_codes_equal_a_direct_search(spark):
    rng = random.Random(5)
    rows = {i: [rng.choice([rng.gauss(0, 1), 0.5, -0.25]) for _ in range(6)] for i in range(-50, 250)}
    rows[7] = rows[8] = rows[-50]  # repeated vectors tie
    odd = [(1000, None), (1001, [1.0, None] * 3), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1004, [1.0]), (1005, [])]
    df = spark.createDataFrame([*rows.items(), *odd], "id int, v array<double>").selectExpr("*", "1 AS error", "id AS code", "2 AS key")
    got, books = vector_codes.compress(df.repartition(5), "id", "v", parts=3, entries=9, rounds=3, scale=64)
    want, want_books = direct(rows, 3, 9, 3, 64)
    assert {r.id: (bytes(r.code), r.error) for r in got.collect()} == want
    assert (books.entries == want_books).all()
    restored = vector_codes.restore(got, books).filter("id = 7").first()
    assert restored.restored == [x / 64 for part, e in enumerate(restored.code) for x in want_books[part, e]]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (2, [1.0, -1.0])], "id bigint, v array<float>")
    got, books = vector_codes.compress(df, "id", "v", parts=2)
    assert sorted((r.id, r.error) for r in got.collect()) == [(1, 0), (1, 0), (2, 0)] and books.entries.shape == (2, 3, 1)
    nothing, books = vector_codes.compress(df.filter("id > 5"), "id", "v", parts=2)
    assert nothing.collect() == [] and books.entries.size == 0


def test_compressed_vectors_of_a_folder(spark, tmp_path):
    rng = random.Random(6)
    rows = {i: [rng.uniform(-1, 1) for _ in range(8)] for i in range(400)}
    # in single precision, as the table stores them
    rows = {i: np.array(v, np.float32).astype(float).tolist() for i, v in rows.items()}
    label = {i: None if i % 7 == 0 else i % 3 for i in rows}
    data = [(i, v, label[i]) for i, v in rows.items()] + [(999, None, 1)]
    spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = direct(rows, 4, 256, 4, 1024)
    sums = {x: sum(error for i, (_, error) in want.items() if label[i] == x) for x in set(label.values())}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    got = jobs.compressed_vectors(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(i, code.hex(), error, sums[label[i]], digest) for i, (code, error) in want.items()}
    assert len(got) == len(rows)
