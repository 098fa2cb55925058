"""How differently the sources of a language use its words.

Word counts form a matrix per language with a row per source and a column per
common word, most of it zero. Tiles of the matrix are stored as K²-trees:
every square that holds a count has a mask of its non-empty quarters, and
all-zero squares aren't stored. Two sources are compared by walking the trees
of their rows together. Where both rows are zero over a whole square the walk
stops, since every word in it adds the same known amount.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.sources import cut_lineage

ROWS, COLUMNS = 32, 512  # sources and words a tile holds on average
PIECE = 1 << 20
ENTRIES = 300_000

# ASCII letters in lower case, bytes of other characters as they are, all else blank
_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# _EARLIER[mask, quarter]: non-empty quarters before this one
_EARLIER = np.array([[(mask & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for mask in range(16)])


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a megabyte at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``language, source, word, n, docs``: occurrences and documents, from ``language, source, text``.

    Each source also has a row for the word '' with ``n`` 0, so that sources without words are known.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for language, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                n, holding = found.setdefault((language, source), (Counter({b"": 0}), Counter()))
                size -= len(n)
                seen = set()
                for words in pieces(text.translate(_WORDS)):
                    n.update(words)
                    seen.update(words)
                holding.update(seen)
                size += len(n)
                if size > ENTRIES:
                    yield from rows(found)
                    found, size = {}, 0
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (language, source), (n, holding) in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([language] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                pa.array([holding[word] for word in n], pa.int64())], ["language", "source", "word", "n", "docs"])

    counts = docs.select("language", "source", F.col("text").cast("binary")).mapInArrow(
        counted, "language string, source string, word string, n bigint, docs bigint")
    return counts.groupBy("language", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class SquareTree:
    """A sparse square matrix as a K²-tree of ``depth`` levels."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int):
        place = np.zeros(len(rows), np.int64)  # bits of row and column take turns
        for bit in range(depth):
            place |= ((rows >> bit & 1) << (2 * bit + 1)) | ((columns >> bit & 1) << (2 * bit))
        order = np.argsort(place)
        below, self.values = place[order], np.append(values[order], 0)
        self.levels = []
        for _ in range(depth):
            squares, first, at = np.unique(below >> 2, return_index=True, return_inverse=True)
            masks = np.bincount(at, 1 << (below & 3), max(1, len(squares))).astype(np.int64)
            self.levels.insert(0, (masks, first if len(first) else np.zeros(1, np.int64)))
            below = squares

    def quarter(self, level: int, square: np.ndarray, quarter: int) -> np.ndarray:
        """The given quarter of each square, -1 where it or the square is all zero."""
        masks, first = self.levels[level]
        mask = masks[square]
        return np.where((square >= 0) & (mask >> quarter & 1 == 1), first[square] + _EARLIER[mask, quarter], -1)


def row_distances(a: SquareTree, b: SquareTree, zero_a: np.ndarray, zero_b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a`` and of ``b``: the summed distance where either has a value, and in how many columns.

    ``zero_a`` and ``zero_b`` are what a row's missing values stand for. With
    ``same`` both trees are one and only pairs with the first row above the second count.
    """
    square_a = square_b = row_a = row_b = np.zeros(1, np.int64)
    depth = len(a.levels)
    for level in range(depth):
        height = 1 << (depth - 1 - level)
        states = []
        for lower_a, lower_b, right in product((0, 1), repeat=3):
            state = (a.quarter(level, square_a, 2 * lower_a + right), b.quarter(level, square_b, 2 * lower_b + right),
                     2 * row_a + lower_a, 2 * row_b + lower_b)
            go_on = (state[0] >= 0) | (state[1] >= 0)
            go_on &= (state[2] * height < len(zero_a)) & (state[3] * height < len(zero_b))
            if same:
                go_on &= state[2] <= state[3] if height > 1 else state[2] < state[3]
            states.append([part[go_on] for part in state])
        square_a, square_b, row_a, row_b = (np.concatenate(part) for part in zip(*states))
    far = np.abs(np.where(square_a >= 0, a.values[square_a], zero_a[row_a]) - np.where(square_b >= 0, b.values[square_b], zero_b[row_b]))
    pair, shape = row_a * len(zero_b) + row_b, (len(zero_a), len(zero_b))
    # sums of whole numbers, far below 2^53
    return (np.bincount(pair, far, shape[0] * shape[1]).astype(np.int64).reshape(shape),
            np.bincount(pair, minlength=shape[0] * shape[1]).reshape(shape))


def tile_distances(tile: pa.Table) -> pa.Table:
    """Distances between all sources of two bands of rows over one band of columns.

    ``tile`` has the sources' non-zero shares (``p``), and a row without a word
    per source with the share that a missing word gets there.
    """
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    band, source, p = (tile[name].to_numpy() for name in ("band", "source", "p"))
    words = tile["word"].combine_chunks().dictionary_encode()
    column = words.indices.fill_null(-1).to_numpy()
    sides = []
    for number in dict.fromkeys((low, high)):
        own = band == number
        names, row = np.unique(source[own], return_inverse=True)
        sides.append((names, row, column[own], p[own]))
    depth = max(1, (max(len(words.dictionary), *(len(side[0]) for side in sides)) - 1).bit_length())
    trees = []
    for names, row, at, share in sides:
        filled, zero = at >= 0, np.zeros(len(names), np.int64)
        zero[row[~filled]] = share[~filled]
        trees.append((names, zero, SquareTree(row[filled], at[filled], share[filled], depth)))
    (names_a, zero_a, a), (names_b, zero_b, b) = trees[0], trees[-1]
    far, columns = row_distances(a, b, zero_a, zero_b, low == high)
    # every pair is told of once even if it shares no word
    told = (columns > 0) | (tile["columns"][0].as_py() == 0)
    if low == high:
        told &= np.triu(np.ones_like(told), 1)
    row_a, row_b = np.nonzero(told)
    return pa.table({
        "language": pa.array([tile["language"][0].as_py()] * len(row_a), pa.string()),
        "a": pa.array(names_a[row_a], pa.string()), "b": pa.array(names_b[row_b], pa.string()),
        "far": far[row_a, row_b], "words": columns[row_a, row_b], "gap": np.abs(zero_a[row_a] - zero_b[row_b])})


def share(n: Column, total: Column, words: Column) -> Column:
    """Billionths of all counts, rounded down, plus 1, once every word has had 5 added to its count."""
    wide = "decimal(38,0)"
    all_counts = F.greatest(total + 5 * words, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", (F.lit(10**9).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")).cast(wide), all_counts.cast(wide))


def divergence(docs: DataFrame, language: str = "lang", source: str = "source", text: str = "text",
               least_docs: int = 30, top: int = 50) -> DataFrame:
    """``language, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: how far the source is from each other source of the
    language, summed over all words that ``least_docs`` or more of the
    language's documents hold, in billionths of the smoothed shares. Part
    ``term``: the ``top`` words that the source uses more than the language
    does as a whole, and by how much. Words are runs of letters and non-ASCII characters;
    only A-Z are lower-cased.

    Null texts, languages and sources count as ''. Repeated rows count each
    time. A source without such words is still compared, and where a language has
    no such words all distances are 0. Other columns play no part.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((language, "language"), (source, "source"), (text, "text"))))
    counts = cut_lineage(word_counts(rows), "word-counts")
    totals = counts.filter("word <> ''").groupBy("language", "word").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
    common = totals.filter(F.col("docs") >= least_docs).select("language", "word", "all_n")
    cells = cut_lineage(counts.join(common, ["language", "word"]).select("language", "source", "word", "n", "all_n"), "common-words")
    languages = counts.select("language").distinct().join(
        common.groupBy("language").agg(F.sum("all_n").alias("all_total"), F.count(F.lit(1)).alias("words")), "language", "left").fillna(0)
    sources = counts.filter("word = ''").select("language", "source").join(
        cells.groupBy("language", "source").agg(F.sum("n").alias("total")), ["language", "source"], "left").fillna(0)
    bands = sources.groupBy("language").agg(F.ceil(F.count(F.lit(1)) / ROWS).alias("bands"))
    sources = sources.join(languages, "language").join(bands, "language").withColumn("band", F.pmod(F.xxhash64("source"), "bands"))
    zero = share(F.lit(0), F.col("total"), F.col("words")).alias("p")
    blocks = F.greatest(F.ceil(F.col("words") / COLUMNS), F.lit(1))

    used = cells.join(sources, ["language", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("words")))
    terms = used.withColumn("value", F.col("p") - share(F.col("all_n"), F.col("all_total"), F.col("words"))).filter("value > 0")
    terms = ranked(terms.select("language", "source", F.lit("term").alias("part"), F.col("word").alias("item"), "value")).filter(F.col("rank") <= top)

    filled = used.select("language", "band", "bands", "source", "word", "p", F.pmod(F.xxhash64("word"), blocks).alias("columns"))
    missing = sources.select("language", "band", "bands", "source", F.lit(None).cast("string").alias("word"), zero,
                             F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("columns"))
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bands") - 1))
    tiles = filled.unionByName(missing).withColumn("partner", partner).select(
        "language", "columns", F.least("band", "partner").alias("low"), F.greatest("band", "partner").alias("high"), "band", "source", "word", "p")
    distances = tiles.groupBy("language", "columns", "low", "high").applyInArrow(
        tile_distances, "language string, a string, b string, far bigint, words bigint, gap bigint")
    summed = distances.groupBy("language", "a", "b").agg(F.sum("far").alias("far"), F.sum("words").alias("seen"), F.max("gap").alias("gap"))
    # words that neither source uses differ by the same gap each
    value = F.col("far") + (F.col("words") - F.col("seen")) * F.col("gap")
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    pairs = summed.join(languages, "language").select("language", value.alias("value"), ways)
    pairs = ranked(pairs.select("language", F.col("way.a").alias("source"), F.lit("pair").alias("part"), F.col("way.b").alias("item"), "value"))
    return pairs.unionByName(terms)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))
