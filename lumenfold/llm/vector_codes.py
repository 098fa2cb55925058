"""Vectors compressed to one byte per part, with distances looked up and added.

Components are scaled to integers and a vector is cut into equal parts. Each
part has a codebook, found by k-means in exact integer arithmetic, and a
vector's code names the nearest entry for each part.

Vectors are stored in blocks in which every dimension has a dictionary of the
integers that occur in it. To compare a block with a codebook, the squared
differences of every dictionary value to all entries are tabulated once per
dimension; the distances of a part are then rows of these tables, gathered by
dictionary code and added up. No vector is subtracted from an entry itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lumenfold.sources import cut_lineage

BLOCK = 4096
LARGEST = 1 << 26  # squared distances of parts up to 512 components stay exact below this


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``, for vectors scaled by ``scale``."""

    entries: np.ndarray
    scale: int


def whole(column: str) -> Column:
    """Whether a vector is known and all its components are finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vectors: pa.Array, scale: int, dimensions: int) -> np.ndarray:
    """Components times ``scale``, rounded down; one row per vector."""
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    numbers = np.floor(flat * scale).reshape(-1, dimensions)
    if numbers.size and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"components times {scale} must not exceed {LARGEST} in size")
    return numbers.astype(np.int64)


def to_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Rows ``key, vector`` as blocks: keys, the sorted distinct ``values`` of each
    dimension one after the other, how many each has, and the values' places as ``codes``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                found = [np.unique(column, return_inverse=True) for column in scaled(rows.column(1), scale, dimensions).T]
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(0)),
                    pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                    pa.array([np.concatenate([values for values, _ in found])], pa.list_(pa.int64())),
                    pa.array([np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()], pa.binary()),
                ], ["keys", "sizes", "values", "codes"])

    schema = StructType([
        StructField("keys", ArrayType(vectors.schema["key"].dataType)), StructField("sizes", ArrayType(IntegerType())),
        StructField("values", ArrayType(LongType())), StructField("codes", BinaryType())])
    return vectors.mapInArrow(blocks, schema)


def dictionaries(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The values of each dimension and the codes, ``codes[dimension, row]``, of every block."""
    sizes, values, codes = (batch.column(name) for name in ("sizes", "values", "codes"))
    for row in range(batch.num_rows):
        ends = np.cumsum(sizes[row].values.to_numpy())
        yield (np.split(values[row].values.to_numpy(), ends[:-1]),
               np.frombuffer(codes[row].as_buffer(), np.uint16).reshape(len(ends), -1))


def nearest_entries(values: list[np.ndarray], codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry, the first of equally near ones, and squared distance for one part of a block.

    ``values`` and ``codes`` are those of the part's dimensions, ``book[entry, position]`` its codebook.
    """
    tables = [np.square(found[:, None] - book[None, :, place]) for place, found in enumerate(values)]
    if sum(int(table.max()) for table in tables) < 1 << 31:
        tables = [table.astype(np.int32) for table in tables]
    nearest, least = np.empty(codes.shape[1], np.int64), np.empty(codes.shape[1], np.int64)
    for start in range(0, codes.shape[1], 512):  # so that the sums stay in the processor's cache
        rows = codes[:, start : start + 512]
        total = tables[0][rows[0]]
        for table, row in zip(tables[1:], rows[1:]):
            total += table[row]
        best = total.argmin(axis=1)
        nearest[start : start + 512] = best
        least[start : start + 512] = total[np.arange(len(best)), best]
    return nearest, least


def improved(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, size, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for values, codes in dictionaries(batch):
                for part in range(parts):
                    own = range(part * width, (part + 1) * width)
                    nearest, _ = nearest_entries([values[d] for d in own], codes[own.start : own.stop], entries[part])
                    total[part, :, 0] += np.bincount(nearest, minlength=size)
                    for place, d in enumerate(own):
                        total[part, :, place + 1] += np.bincount(nearest, values[d][codes[d]], size).astype(np.int64)
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *map(pa.array, total[part, entry].T)],
            ["part", "entry", *names])

    names = ["n", *(f"s{place}" for place in range(width))]
    schema = "part int, entry int, " + ", ".join(f"{name} bigint" for name in names)
    # at most one row per entry comes back
    rows = blocks.mapInArrow(sums, schema).groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names)).collect()
    entries = entries.copy()
    for part, entry, count, *total in rows:
        entries[part, entry] = [value // count for value in total]
    return entries


def compress(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, Codebooks]:
    """Codes ``key, code, error`` of all vectors, and the codebooks that they refer to.

    ``code`` has one byte per part, the index of its entry; ``error`` is the
    squared distance to the entries, in scaled units. Codebooks start from the
    vectors with the ``entries`` smallest keys (equal keys by vector) and are
    improved ``rounds`` times over all vectors, so the result does not depend
    on partitioning.

    Left out are vectors that are null, hold a null or non-finite component, or
    have another length than the vector with the smallest key. Repeated rows
    and keys each get a row. Without any vector both results are empty. Other
    columns of ``vectors`` play no part. A length that ``parts`` does not
    divide, or components above ``LARGEST`` once scaled, raise ``ValueError``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part: choose 1 to 256 entries")
    known = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(whole("vector") & (F.size("vector") > 0))
    first = known.orderBy("key", "vector").limit(1).select(F.size("vector")).collect()
    dimensions = first[0][0] if first else parts
    if dimensions % parts:
        raise ValueError(f"{dimensions} components can't be cut into {parts} equal parts")
    known = known.filter(F.size("vector") == dimensions)
    start = known.orderBy("key", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = scaled(start, scale, dimensions).reshape(-1, parts, dimensions // parts).transpose(1, 0, 2)
    blocks = cut_lineage(to_blocks(known, dimensions, scale), "vector-blocks")
    if first:
        for _ in range(rounds):
            books = improved(blocks, books)
    return encode(blocks, books).withColumnRenamed("key", key), Codebooks(books, scale)


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``key, code, error`` of every vector in ``blocks``."""
    parts, _, width = books.shape

    def codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (values, codes) in enumerate(dictionaries(batch)):
                found = [nearest_entries(values[p * width : (p + 1) * width], codes[p * width : (p + 1) * width], books[p])
                         for p in range(parts)]
                code = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("keys")[row].values,
                    pa.array([bytes(one) for one in code], pa.binary()),
                    pa.array(sum(least for _, least in found), pa.int64())], ["key", "code", "error"])

    key = blocks.schema["keys"].dataType.elementType
    return blocks.mapInArrow(codes_of, StructType([
        StructField("key", key), StructField("code", BinaryType()), StructField("error", LongType())]))


def restore(codes: DataFrame, books: Codebooks, code: str = "code", into: str = "restored") -> DataFrame:
    """Add ``into``: the vector that a code stands for, in the components' original scale."""

    @F.arrow_udf("array<double>")
    def vector(column: pa.Array) -> pa.Array:
        parts = np.arange(len(books.entries))
        return pa.array([None if one is None else (books.entries[parts, np.frombuffer(one, np.uint8)].ravel() / books.scale)
                         for one in column.to_pylist()], pa.list_(pa.float64()))

    return codes.withColumn(into, vector(F.col(code)))
