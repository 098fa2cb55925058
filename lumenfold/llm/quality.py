"""Quality classification with naive Bayes support vectors.

A text is described by which n-grams it contains (indicators, not counts):
byte bigrams that hold punctuation, and 1- to 3-grams of word shapes. A shape
keeps how a word looks (case, length, how it ends, whether it repeats the
word before) and drops what it says, so the model judges writing and not
topics. Every indicator is scaled by its log-count ratio between good and bad
labelled texts, a linear hinge-loss model is fitted on the scaled indicators
by dual coordinate descent, and its margin is mapped to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.buffers import flat_bytes
from lumenfold.llm.samples import first_by_hash
from lumenfold.sources import cut_lineage

BUCKETS = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """``weights`` per indicator (log-count ratio times hinge-loss weight), the
    ``bias``, and ``slope`` and ``offset`` of the logistic map to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _kinds() -> np.ndarray:
    """0 blank, 1 lower-case or non-ASCII, 2 upper-case, 3 digit, 4 other, per byte."""
    kinds = np.full(256, 4, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[128:] = 1
    kinds[ord("a") : ord("z") + 1] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    return kinds


_KINDS = _kinds()


def _hashed(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)


def indicators(data: np.ndarray) -> np.ndarray:
    """The distinct n-gram buckets of one text, given as UTF-8 bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = _KINDS[data]
    grams = []
    marked = np.flatnonzero((kinds[:-1] == 4) | (kinds[1:] == 4))
    grams.append(_hashed((data[marked].astype(np.uint64) << np.uint64(8)) | data[marked + 1], 1))
    word = kinds != 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        sizes = ends - starts
        # a checksum per word, to see where a word repeats the one before
        sums = np.add.reduceat(np.where(word, data, 0).astype(np.uint64) * _places(len(data), starts, sizes), starts)
        repeats = np.concatenate(([False], sums[1:] == sums[:-1]))
        upper = np.add.reduceat((kinds == 2).astype(np.int64), starts)
        shape = np.minimum(sizes, 15) // 3
        shape = shape * 2 + repeats
        shape = shape * 5 + kinds[starts]
        shape = shape * 5 + kinds[ends - 1]
        shape = (shape * 2 + (upper * 2 > sizes)).astype(np.uint64)
        grams.append(_hashed(shape, 2))
        grams.append(_hashed(shape[:-1] * np.uint64(4096) + shape[1:], 3))
        grams.append(_hashed((shape[:-2] * np.uint64(4096) + shape[1:-1]) * np.uint64(4096) + shape[2:], 4))
    present = np.zeros(BUCKETS, bool)
    present[np.concatenate(grams).astype(np.int64)] = True
    return np.flatnonzero(present)


def _places(length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A multiplier for each byte that depends on its place in its word."""
    origin = np.zeros(length, np.int64)
    origin[starts] = np.diff(np.concatenate(([0], starts)))
    place = np.arange(length) - np.cumsum(origin)
    return (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of how often each indicator occurs in good and in bad texts, smoothed by 1."""
    counts = np.ones((2, BUCKETS))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def hinge_fit(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, cost: float = 1.0,
              rounds: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights and bias by dual coordinate descent.

    One dual variable per text, kept between 0 and ``cost``; each step solves
    for one of them exactly and updates the weights.
    """
    weights, bias = np.zeros(BUCKETS), 0.0
    alpha = np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    squares = np.array([v @ v + 1.0 for v in values])
    shuffled = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in shuffled.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return weights, bias


def logistic_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that map margins to the probability of a good text (Newton's method)."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    fitted = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        hessian = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - chance))
        fitted += step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(fitted[0]), 1e-3), float(fitted[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        per_label: int = 4000) -> QualityModel:
    """Learn from at most ``per_label`` good (label 1) and as many bad (label 0) texts.

    ``labels`` are joined to ``docs`` by ``key``. The texts are chosen by its hash. A quarter of them is held back
    to fit the probabilities, which are then corrected for the share of good
    texts among all labelled rows. Rows with a null key, text or label teach
    nothing. If either label has no row, every text gets the same score: the
    share of good texts, counted with one more row of each kind.
    """
    # the texts of the few chosen keys are read last; until then only keys and labels move
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).filter(F.col("t").isNotNull())
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("l")).filter(F.col("l").isin(0, 1))
    known = cut_lineage(texts.select("k").join(known, "k"), "labelled")
    shares = {row["l"]: row["count"] for row in known.groupBy("l").count().collect()}
    if len(shares) < 2:
        odds = (shares.get(1, 0) + 1) / (shares.get(0, 0) + 1)
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log(odds)))
    chosen = first_by_hash(known, "l", "k", per_label).distinct()

    @F.arrow_udf("array<int>")
    def described(column: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(column)
        return pa.array([indicators(data[a:b]).astype(np.int32) for a, b in zip(offsets[:-1], offsets[1:])],
                        pa.list_(pa.int32()))

    table = texts.join(F.broadcast(chosen), "k").select(
        "l", F.xxhash64("k").alias("h"), described("t").alias("v")).orderBy("h", "l").toArrow()
    good = np.array(table["l"].to_pylist()) == 1
    rows = [np.array(v, np.int64) for v in table["v"].to_pylist()]
    held = np.arange(len(rows)) % 4 == 3
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:  # too few rows to hold any back
        held = np.ones(len(rows), bool)
        taught = held
    else:
        taught = ~held
    ratios = log_count_ratios([r for r, use in zip(rows, taught) if use], good[taught])

    def scaled(row: np.ndarray) -> np.ndarray:
        return ratios[row] / max(np.sqrt(len(row)), 1.0)

    learn = [r for r, use in zip(rows, taught) if use]
    weights, bias = hinge_fit(learn, [scaled(r) for r in learn], good[taught])
    weights = weights * ratios
    margins = np.array([weights[r].sum() / max(np.sqrt(len(r)), 1.0) + bias for r in rows])
    slope, offset = logistic_fit(margins[held], good[held])
    # both labels were sampled alike; put their true shares back
    offset += np.log(shares[1] / shares[0]) - np.log(good[held].sum() / (~good[held]).sum())
    return QualityModel(weights.astype(np.float32), float(bias), slope, float(offset))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add ``into``: the probability, 0 to 1, that a text is good.

    A null text is scored like an empty one. An existing column named ``into``
    is replaced.
    """

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(column)
        margins = np.full(len(column), model.bias)
        for row in range(len(column)):
            found = indicators(data[offsets[row] : offsets[row + 1]])
            margins[row] += model.weights[found].sum() / max(np.sqrt(len(found)), 1.0)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30))))

    return docs.withColumn(into, probability(F.col(text)))
