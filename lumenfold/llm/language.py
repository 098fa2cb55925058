"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter trigrams (hashed, scaled to unit
length). Each language has several centroids, found by clustering labelled
texts, so that a language written in different styles is not averaged into
one blurred point. The predicted language is that of the centroid with the
largest cosine. Longer texts come closer to the centroids of their language,
so a text is rejected if its cosine is far below what labelled texts of that
language and about that length reach. Related languages lie closer than that;
what tells them apart is that more of a text's trigrams are common in none of the languages
learned. Texts in several of these languages stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.buffers import flat_bytes, row_slices
from lumenfold.llm.samples import first_by_hash

BUCKETS = 8192
UNDETERMINED = "und"

# bytes that are no letters read as a blank; bytes of non-ASCII characters stay
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids`` (one row each), their ``languages``, and for each
    language the least cosine it accepts (second array) at some numbers of
    distinct trigrams (first array, rising). ``common`` tells which trigrams are
    common in any language, and ``share`` how many of a text's must be."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: dict[str, tuple[np.ndarray, np.ndarray]]
    common: np.ndarray
    share: float

    def accepts(self, nearest: np.ndarray, cosines: np.ndarray, trigrams: np.ndarray, strange: np.ndarray) -> np.ndarray:
        """Whether texts are close enough to their ``nearest`` centroid, given their numbers
        of distinct ``trigrams`` and of ``strange`` ones, which are common in no language."""
        names, accepted = np.array(self.languages, object)[nearest], np.zeros(len(nearest), bool)
        for name, (lengths, least) in self.least.items():
            own = names == name
            # below the shortest length known, cosines fall with the root of the length
            shorter = np.sqrt(np.minimum(1, trigrams[own] / lengths[0]))
            accepted[own] = cosines[own] >= np.interp(trigrams[own], lengths, least) * shorter
        # one odd word, of some three trigrams, rejects no text
        return accepted & (strange - 3 <= (1 - self.share) * trigrams)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """One row of hashed letter-trigram counts per text."""
    data, offsets = flat_bytes(pc.utf8_lower(column))
    counts = np.zeros((len(column), BUCKETS), np.float32)
    for row in range(len(column)):
        text = _LETTERS[data[offsets[row] : offsets[row + 1]]]
        if not len(text):
            continue
        text = np.concatenate(([32], text, [32])).astype(np.uint32)
        grams = (text[:-2] << 16) | (text[1:-1] << 8) | text[2:]
        grams = grams[text[1:-1] != 32]
        counts[row] = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from a farthest-first start; returns unit-length centroids."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids)) if (nearest == k).any()])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def unseen_cosines(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The cosine of each vector to the nearest centroid, had that been found without the vector."""
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
    rest = sums[nearest] - vectors
    norms = np.linalg.norm(rest, axis=1)
    # a vector alone in its cluster leaves no centroid there
    cosines[np.arange(len(vectors)), nearest] = np.where(
        norms > 1e-3, (rest * vectors).sum(axis=1) / np.maximum(norms, 1e-3), 0)
    return cosines.max(axis=1)


def least_cosines(cosines: np.ndarray, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half the cosine that 95 % of the texts of a length exceed, for up to ten lengths.

    The half leaves room for texts partly in another language.
    """
    groups = np.array_split(np.argsort(trigrams, kind="stable"), min(10, max(1, len(trigrams) // 20)))
    return (np.array([np.median(trigrams[g]) for g in groups]),
            np.array([np.quantile(cosines[g], 0.05) / 2 for g in groups]))


def common_trigrams(seen: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, float]:
    """Trigrams that 2 % of the texts of some language hold, and the least share of them a text must have.

    That share is a little below what 99 % of the labelled texts have, each
    judged by the others only. Few labelled texts thus make for a low bound.
    """
    names = sorted(set(languages))
    held = {name: seen[languages == name].sum(axis=0) for name in names}
    enough = {name: max(1, round(0.02 * (languages == name).sum())) for name in names}
    common = {name: held[name] >= enough[name] for name in names}
    shares = []
    for name in names:
        own = seen[languages == name]
        elsewhere = np.any([common[other] for other in names if other != name], axis=0)
        known = own & ((held[name] - 1 >= enough[name]) | elsewhere)
        shares.append(known.sum(axis=1) / own.sum(axis=1))
    return np.any(list(common.values()), axis=0), 0.93 * float(np.quantile(np.concatenate(shares), 0.01))


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        per_language: int = 500, centroids_per_language: int = 4) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language.

    The texts are chosen by the hash of ``key``, so the choice does not depend
    on partitioning. Rows with a null key, text or language, or without any
    letter, teach nothing. A model without a single text finds every text undetermined.
    """
    known = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(language).alias("l")).dropna()
    # ranking moves keys only; the texts of the few chosen keys are read afterwards
    chosen = first_by_hash(known.select("k", "l"), "l", "k", per_language).distinct()
    rows = known.join(F.broadcast(chosen), ["k", "l"]).select("l", sparse_counts("t").alias("v")).toArrow()
    languages = np.array(rows["l"].to_pylist(), object)
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    for row, pairs in enumerate(rows["v"].combine_chunks() if rows.num_rows else []):
        packed = np.array(pairs.as_py(), np.int64)
        counts[row, packed >> 32] = packed & 0xFFFFFFFF
    seen = counts.any(axis=1)
    languages, counts = languages[seen], counts[seen]
    if not len(languages):
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((1, BUCKETS), np.float32), [UNDETERMINED], {}, np.zeros(BUCKETS, bool), 0.0)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = tfidf(counts, idf)
    centroids, names, least = [], [], {}
    for name in sorted(set(languages)):
        own = vectors[languages == name]
        found = cluster(own, centroids_per_language)
        centroids.append(found)
        names += [name] * len(found)
        least[name] = least_cosines(unseen_cosines(own, found), np.count_nonzero(counts[languages == name], axis=1))
    return LanguageModel(idf, np.concatenate(centroids).astype(np.float32), names, least, *common_trigrams(counts > 0, languages))


def sparse_counts(text: str) -> Column:
    """The non-zero trigram counts of a text, each packed as ``bucket << 32 | count``."""

    @F.arrow_udf("array<bigint>")
    def counts(column: pa.Array) -> pa.Array:
        _, offsets = flat_bytes(column)
        out = []
        for a, b in row_slices(offsets, 256, 4 << 20):
            for row in trigram_counts(column.slice(a, b - a)):
                at = np.flatnonzero(row)
                out.append((at << 32) | row[at].astype(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return counts(F.col(text))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column ``into`` with ``name``, ``score`` and ``accepted``.

    ``score`` is the cosine to the nearest centroid, 0 to 1. A null text or one
    without a letter gets the name ``und`` and score 0 and is not accepted.
    ``accepted`` is false too where the nearest centroid is further away than
    the model allows for a text of that length, or too many trigrams are strange to all languages. An existing column named ``into`` is replaced.
    """

    @F.arrow_udf("name string, score double, accepted boolean")
    def nearest(column: pa.Array) -> pa.Array:
        column = column.fill_null("")
        lettered = np.asarray(pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False), bool)
        best, (score, trigrams, strange) = np.zeros(len(column), np.int64), np.zeros((3, len(column)))
        _, offsets = flat_bytes(column)
        for a, b in row_slices(offsets, 256, 4 << 20):
            counts = trigram_counts(column.slice(a, b - a))
            trigrams[a:b] = np.count_nonzero(counts, axis=1)
            strange[a:b] = np.count_nonzero(counts[:, ~model.common], axis=1)
            cosines = tfidf(counts, model.idf) @ model.centroids.T
            best[a:b] = cosines.argmax(axis=1)
            score[a:b] = cosines.max(axis=1)
        score = np.where(lettered, np.clip(score, 0, 1), 0.0)
        names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        accepted = lettered & model.accepts(best, score, trigrams, strange)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["name", "score", "accepted"])

    return docs.withColumn(into, nearest(F.col(text)))
