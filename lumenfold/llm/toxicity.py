"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and how words begin, so that inflected insults share a term.
Each term has a weight and a short vector; a text's score adds the weights of
its terms and, for every pair of terms, the inner product of their vectors.
The pairs catch what no single word shows, such as an insult next to the name of
a group, or several forms of one insult.

Only terms that tell toxic and other texts apart take part, so a score
depends on those terms however long the text around them is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.buffers import flat_bytes
from lumenfold.llm.samples import first_by_hash
from lumenfold.sources import cut_lineage

BUCKETS = 1 << 20
BEGINNINGS = range(4, 9)  # bytes
PIECE = 4 << 20

# ASCII letters in lower case, bytes of other characters as they are, all else 0
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], np.uint8)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """``place[bucket]`` is a term's row in ``weights`` and ``vectors``, -1 if it takes no part."""

    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Log odds for rows of term values."""
        pairs = np.square(values @ self.vectors).sum(axis=1) - np.square(values) @ np.square(self.vectors).sum(axis=1)
        return self.bias + values @ self.weights + pairs / 2


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, term bucket and word hash of all terms, a few megabytes of text at a time."""
    start = 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data) and _LETTERS[data[end]]:  # words stay whole
            end += 1
        letters = np.append(_LETTERS[data[start:end]], np.uint8(0))
        edges = offsets[(offsets > start) & (offsets < end)] - start
        word = letters != 0
        begins = word & ~np.concatenate(([False], word[:-1]))
        begins[edges] = word[edges]
        last = word & ~np.append(word[1:], False)
        last[edges - 1] = word[edges - 1]
        first, sizes = np.flatnonzero(begins), np.flatnonzero(last) - np.flatnonzero(begins) + 1
        texts = np.searchsorted(offsets, first + start, side="right") - 1
        # a longer word is known by its first 16 bytes
        hashes, found = np.zeros(len(first), np.uint64), []
        for length in range(1, 17):
            alive = np.flatnonzero(sizes >= length)
            mixed = (hashes[alive] ^ letters[first[alive] + length - 1]) * _PRIME
            hashes[alive] = mixed ^ (mixed >> np.uint64(29))
            if length in BEGINNINGS:
                found.append((alive, hashes[alive]))
        found.append((np.arange(len(first)), ~hashes))
        rows = np.concatenate([rows for rows, _ in found])
        buckets = (np.concatenate([terms for _, terms in found]) * _PRIME) >> np.uint64(44)
        yield texts[rows], buckets.astype(np.int64), hashes[rows]
        start = end


def term_values(column: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term place and value of the terms that take part; the value is log2(1 + different words with the term)."""
    data, offsets = flat_bytes(column)
    found = [np.zeros((3, 0), np.uint64)]
    for texts, buckets, words in hashed_terms(data, offsets):
        known = np.flatnonzero(place[buckets] >= 0)
        found.append(np.unique(np.stack([texts[known].astype(np.uint64), place[buckets[known]].astype(np.uint64), words[known]]), axis=1))
    different = np.unique(np.concatenate(found, axis=1), axis=1)[:2].astype(np.int64)
    (texts, places), counts = np.unique(different, axis=1, return_counts=True)
    return texts, places, np.log2(1 + counts)


def telling_terms(texts: DataFrame, toxic: int, other: int, most: int) -> np.ndarray:
    """The ``most`` buckets whose presence depends most on the label, by likelihood ratio.

    ``texts`` has ``l`` and ``t``; ``toxic`` and ``other`` are its numbers of rows per label.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column("l").to_numpy()
            data, offsets = flat_bytes(batch.column("t"))
            for row, label in enumerate(labels):
                present = np.zeros(BUCKETS, bool)
                for _, buckets, _ in hashed_terms(data[offsets[row] : offsets[row + 1]], np.array([0, offsets[row + 1] - offsets[row]])):
                    present[buckets] = True
                totals[label, np.flatnonzero(present)] += 1
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, totals[:, used])], ["bucket", "other", "toxic"])

    counts = texts.mapInArrow(counted, "bucket int, other bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    together = F.col("toxic") + F.col("other")

    def surprise(holding, rows: int):
        """Of finding the term in ``holding`` of ``rows`` texts, had the label no say."""
        expected = together * (rows / (toxic + other))
        lacking, expected_lacking = rows - holding, rows - expected
        return (F.when(holding > 0, holding * F.log(holding / expected)).otherwise(0)
                + F.when(lacking > 0, lacking * F.log(lacking / expected_lacking)).otherwise(0))

    ratio = surprise(F.col("toxic"), toxic) + surprise(F.col("other"), other)
    best = counts.select("bucket", F.round(ratio, 6).alias("ratio")).filter("ratio > 4").orderBy(F.desc("ratio"), "bucket").limit(most)
    return np.sort(np.array([row.bucket for row in best.collect()], np.int64))


def fit_machine(values: np.ndarray, toxic: np.ndarray, factors: int = 8, steps: int = 300, penalty: float = 1e-4,
                seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, vectors and bias that minimise the logistic loss, by gradient steps of adaptive size (Adam)."""
    rng = np.random.default_rng(seed)
    held = [np.zeros(values.shape[1], np.float32), rng.normal(0, 0.05, (values.shape[1], factors)).astype(np.float32),
            np.zeros(1, np.float32)]
    means, squares = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
    squared = np.square(values)
    for step in range(1, steps + 1):
        weights, vectors, bias = held
        sums = values @ vectors
        margins = bias + values @ weights + (np.square(sums).sum(axis=1) - squared @ np.square(vectors).sum(axis=1)) / 2
        slope = ((1 / (1 + np.exp(-np.clip(margins, -30, 30))) - toxic) / len(toxic)).astype(np.float32)
        gradients = [values.T @ slope + penalty * weights,
                     values.T @ (slope[:, None] * sums) - vectors * (squared.T @ slope)[:, None] + penalty * vectors,
                     slope.sum(keepdims=True)]
        for i, gradient in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.999 * squares[i] + 0.001 * np.square(gradient)
            held[i] = held[i] - 0.05 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return held[0], held[1], float(held[2][0])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        per_label: int = 4000, terms: int = 1024) -> ToxicityModel:
    """Learn from at most ``per_label`` toxic (label 1) and as many other (label 0) texts.

    ``labels`` are joined to ``docs`` by ``key``, whose hash chooses the texts.
    The ``terms`` terms that tell the labels apart best take part. Rows with a null
    key, text or label teach nothing. If either label has no row, every text
    gets the same score: the share of toxic texts, counted with one more row of each kind.
    """
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).filter(F.col("t").isNotNull())
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("l")).filter(F.col("l").isin(0, 1))
    known = cut_lineage(texts.select("k").join(known, "k"), "labelled")
    shares = {row["l"]: row["count"] for row in known.groupBy("l").count().collect()}
    nowhere = np.full(BUCKETS, -1, np.int16)
    if len(shares) < 2:
        odds = (shares.get(1, 0) + 1) / (shares.get(0, 0) + 1)
        return ToxicityModel(nowhere, np.zeros(1, np.float32), np.zeros((1, 1), np.float32), float(np.log(odds)))
    chosen = first_by_hash(known, "l", "k", per_label).distinct()
    # the texts of the few chosen keys are read last; until then only keys and labels move
    sample = cut_lineage(texts.join(F.broadcast(chosen), "k").select("l", F.xxhash64("k").alias("h"), "t"), "labelled-texts")
    sizes = {row["l"]: row["count"] for row in sample.groupBy("l").count().collect()}
    buckets = telling_terms(sample.select("l", "t"), sizes[1], sizes[0], terms)
    place = nowhere.copy()
    place[buckets] = np.arange(len(buckets))

    @F.arrow_udf("array<struct<place: int, value: double>>")
    def described(column: pa.Array) -> pa.Array:
        texts, places, values = term_values(column, place)
        bounds = np.searchsorted(texts, np.arange(len(column) + 1))
        pairs = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(values)], ["place", "value"])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)

    table = sample.select("l", "h", described("t").alias("v")).orderBy("h", "l").toArrow()
    toxic = np.array(table["l"].to_pylist(), np.float32)
    values = np.zeros((len(toxic), max(1, len(buckets))), np.float32)
    for row, pairs in enumerate(table["v"].to_pylist()):
        for pair in pairs:
            values[row, pair["place"]] = pair["value"]
    weights, vectors, bias = fit_machine(values, toxic)
    # the sample may hold other shares of the labels than all labelled rows do
    bias += float(np.log(shares[1] / shares[0]) - np.log(sizes[1] / sizes[0]))
    return ToxicityModel(place, weights, vectors, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``: the probability, 0 to 1, that a text is toxic.

    A null text is scored like an empty one. An existing column named ``into`` is replaced.
    """

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        texts, places, values = term_values(column, model.place)
        margins = np.full(len(column), model.bias)
        for rows in np.array_split(np.arange(len(column)), len(column) // 1024 + 1):
            if not len(rows):
                continue
            low, high = np.searchsorted(texts, [rows[0], rows[-1] + 1])
            described = np.zeros((len(rows), len(model.weights)), np.float32)
            described[texts[low:high] - rows[0], places[low:high]] = values[low:high]
            margins[rows] = model.margins(described)
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return docs.withColumn(into, probability(F.col(text)))
