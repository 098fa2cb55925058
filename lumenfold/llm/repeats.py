"""Cutting long repeated passages, by a difference-cover suffix sort.

A byte is cut if it lies in a string of ``length`` bytes that also starts
anywhere else in the corpus. To find these strings, suffixes are compared by
their first ``length`` bytes only, so the sort never needs to go deeper:

1. *Sample.* Of each document only the suffixes at the places of a difference
   cover are taken. For any two suffixes there is a shift, shorter than the
   cover's period, that brings both to sampled places.
2. *Name triples, recurse on names.* A byte has a name; a triple of adjacent
   names gets a new name for the string it spans, then triples of those, and
   so on. Equal strings have equal names. Names are 64-bit hashes, so that
   they need no global ranking.
3. *Sort the sample.* Names are dealt over tasks by value and sorted there.
   Equal neighbours are repeats; all others are settled and drop out.
4. *Merge the remaining suffixes.* Only suffixes with a repeated sampled name
   within reach can be repeated at full length. These are sorted by the name
   of their first ``length`` bytes, and again adjacent ones are compared.

Documents are packed into blocks of a few megabytes. What moves is names and
one answer per name, never text by name. A passage in very many documents
adds one name per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.llm.buffers import flat_bytes, row_slices
from lumenfold.sources import cut_lineage

BLOCK_BYTES = 4 << 20
NAMES_PER_BUCKET = 2_000_000

# period -> places; every difference modulo the period occurs between two of the places
DIFFERENCE_COVERS = {
    7: [0, 1, 3],
    13: [0, 1, 3, 9],
    31: [0, 1, 3, 8, 12, 18],
    57: [0, 1, 3, 13, 32, 36, 43, 52],
    133: [0, 1, 6, 22, 33, 40, 50, 59, 63, 88, 119, 131],
}
_BYTE_NAMES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)


def period_for(length: int) -> int:
    """The longest period that leaves sampled names at least a third of ``length`` to span."""
    return max(p for p in DIFFERENCE_COVERS if p <= max(7, length * 2 // 3))


def _triple(names: np.ndarray, second: int, third: int) -> np.ndarray:
    """A name for each place, from the names at the place and at two distances from it."""
    count = max(len(names) - third, 0)
    out = names[:count] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += names[second : second + count]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out += names[third : third + count]
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def names_of(data: np.ndarray, span: int) -> np.ndarray:
    """The name of the ``span`` bytes that start at each place."""
    names, width = _BYTE_NAMES[data], 1
    while width * 3 <= span:
        names = _triple(names, width, 2 * width)
        width *= 3
    rest = span - width
    return _triple(names, rest // 2, rest) if rest else names


def _ranked(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, for each name its rank among them, and whether it occurs twice."""
    order = np.argsort(names)
    ordered = names[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(names) else np.zeros(0, bool)
    rank = np.empty(len(names), np.int64)
    rank[order] = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    return ordered[firsts], rank, np.diff(np.concatenate((firsts, [len(names)]))) > 1


class Block:
    """Some documents end to end, and which of their suffixes are long enough to compare."""

    def __init__(self, payload: bytes, sizes: np.ndarray, length: int):
        raw = int(sizes.sum())
        self.data = np.frombuffer(pa.decompress(payload, raw, "zstd"), np.uint8) if raw else np.zeros(0, np.uint8)
        self.sizes, self.length = sizes, length
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.period = period_for(length)
        self.span = length - self.period + 1

    def _places(self, span: int) -> np.ndarray:
        """Whether ``span`` bytes of one document start at each place."""
        inside = np.zeros(len(self.data) + 1, np.int32)
        fits = self.sizes >= span
        np.add.at(inside, self.starts[fits], 1)
        np.add.at(inside, self.ends[fits] - span + 1, -1)
        return np.cumsum(inside[:-1]) > 0

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sampled suffixes and their names."""
        cover = np.zeros(self.period, bool)
        cover[DIFFERENCE_COVERS[self.period]] = True
        chosen = np.resize(cover, len(self.data)) & self._places(self.span)
        places = np.flatnonzero(chosen)
        return places, names_of(self.data, self.span)[places] if len(places) else np.zeros(0, np.uint64)

    def documents(self) -> np.ndarray:
        """One name per document, for its whole text."""
        import xxhash

        view = memoryview(self.data)
        return np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(self.starts, self.ends)], np.uint64)

    def remaining(self, repeated_places: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and full-length names of all suffixes with a repeated sampled name within reach.

        Documents marked in ``skipped`` are left out.
        """
        reach = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(reach, np.maximum(repeated_places - self.period + 1, 0), 1)
        np.add.at(reach, repeated_places + 1, -1)
        near = (np.cumsum(reach[:-1]) > 0) & self._places(self.length)
        near &= ~np.repeat(skipped, self.sizes)
        places = np.flatnonzero(near)
        return places, names_of(self.data, self.length)[places] if len(places) else np.zeros(0, np.uint64)

    def covered(self, places: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated string at one of ``places`` or in a ``whole`` repeated document."""
        depth = np.zeros(len(self.data) + 1, np.int32)
        depth[places] += 1
        depth[places + self.length] -= 1
        return (np.cumsum(depth[:-1]) > 0) | np.repeat(whole, self.sizes)


def pack(docs: DataFrame, text: str) -> DataFrame:
    """Documents packed into blocks: their compressed texts, sizes and other columns."""
    rest = T.StructType([f for f in docs.schema.fields if f.name != text])
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("payload", T.BinaryType()),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("rest", T.ArrayType(rest))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = flat_bytes(batch.column(batch.num_columns - 1))
            others = pa.StructArray.from_arrays(batch.columns[:-1], fields=list(batch.schema)[:-1])
            for a, b in row_slices(offsets, 1 << 20, BLOCK_BYTES):
                body = pa.compress(data[offsets[a] : offsets[b]].tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([body], pa.binary()), pa.array([np.diff(offsets[a : b + 1])]),
                    pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), others.slice(a, b - a))],
                    ["block", "payload", "sizes", "rest"])
                number += 1

    columns = [F.col(f"`{f.name}`") for f in rest.fields]
    return docs.select(*columns, F.col(text)).mapInArrow(packed, schema)


_NAMES = "block bigint, kind int, bucket bigint, width int, names binary"
_ANSWERS = "block bigint, kind int, bucket bigint, size int, repeated binary, first binary"


def _dealt(block: int, kind: int, names: np.ndarray, buckets: int, width: int) -> pa.RecordBatch:
    """Sorted distinct ``names`` cut up by value into buckets; ``width`` low bytes of each are kept."""
    heads = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(heads[1:] != heads[:-1]) + 1, [len(names)])) if len(names) else [0]
    parts = [names[a:b] if width == 8 else names[a:b].astype(np.uint32) for a, b in zip(cuts[:-1], cuts[1:])]
    count = len(parts)
    return pa.RecordBatch.from_arrays([
        pa.array([block] * count, pa.int64()), pa.array([kind] * count, pa.int32()),
        pa.array([int(heads[a]) for a in cuts[:-1]], pa.int64()), pa.array([width] * count, pa.int32()),
        pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "kind", "bucket", "width", "names"])


def _sorted_names(table: pa.Table) -> pa.Table:
    """Sort the names of a bucket and tell each block which of its names others have too."""
    width = table["width"][0].as_py()
    parts = [np.frombuffer(x.as_buffer(), np.uint64 if width == 8 else np.uint32) for x in table["names"]]
    sizes = [len(p) for p in parts]
    names = np.concatenate(parts)
    # blocks in order, so that "first" does not depend on arrival
    blocks = np.repeat(table["block"].to_numpy(), sizes)
    order = np.lexsort((blocks, names)) if width == 8 else np.argsort(names, kind="stable")
    ordered = names[order]
    same = ordered[1:] == ordered[:-1]
    repeated, first = np.zeros(len(names), bool), np.zeros(len(names), bool)
    repeated[order] = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    first[order] = np.concatenate(([True], ~same))
    ends = np.cumsum(sizes)
    bits = lambda x: pa.array([np.packbits(x[e - n : e]).tobytes() for e, n in zip(ends, sizes)], pa.binary())
    return pa.table({"block": table["block"], "kind": table["kind"], "bucket": table["bucket"],
                     "size": pa.array(sizes, pa.int32()), "repeated": bits(repeated), "first": bits(first)})


def _answers(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers for all names of one kind of a block, in the order of the names."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    read = lambda column: np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(r[column], np.uint8), count=r["size"]).astype(bool) for r in rows)])
    return read("repeated"), read("first")


SAMPLED, DOCUMENTS, REMAINING = 0, 1, 2


def cut_repeats(docs: DataFrame, text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are compared as UTF-8 bytes; matches never cross documents, may
    overlap, and are judged on the input. Returns one row per input row: all
    columns but ``text``, then ``n_bytes``, ``spans`` (``start`` and ``length``
    of every maximal removed run, in bytes) and ``kept`` (the remaining bytes).
    With ``whole_characters`` a character that a run cuts through is kept, so
    ``kept`` is valid UTF-8. Null texts count as empty; texts shorter than
    ``length`` stay as they are. Other columns named ``n_bytes``, ``spans`` or
    ``kept`` are replaced.
    """
    added = ("n_bytes", "spans", "kept")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c == text or c.lower() not in added))
    blocks = cut_lineage(pack(docs, text), "blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    buckets = max(1, round(size / 8 / NAMES_PER_BUCKET))

    def opened(payload, sizes) -> Block:
        return Block(payload.as_buffer(), np.array(sizes.as_py(), np.int64), length)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, sizes in zip(*batch.columns):
                block = opened(payload, sizes)
                yield _dealt(number.as_py(), SAMPLED, _ranked(block.sample()[1])[0], buckets, 4)
                yield _dealt(number.as_py(), DOCUMENTS, _ranked(block.documents())[0], 1 + buckets // 64, 8)

    def judged(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Repeated sampled places; documents that are copies; those of them that are not the first."""
        places, names = block.sample()
        _, rank, twice = _ranked(names)
        repeated = (_answers(answers, SAMPLED)[0] | twice)[rank]
        _, rank, twice = _ranked(block.documents())
        again, first = _answers(answers, DOCUMENTS)
        copy = (again | twice)[rank] & (block.sizes >= length)
        return places[repeated], copy, copy & ~(first[rank] & _first_of(rank))

    def merged(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        number, payload, sizes = (blocks[c][0] for c in ("block", "payload", "sizes"))
        block = opened(payload, sizes)
        near, _, later = judged(block, answers)
        names = _ranked(block.remaining(near, later)[1])[0]
        return pa.Table.from_batches([_dealt(number.as_py(), REMAINING, names, buckets, 8)])

    columns = [f for f in blocks.schema["rest"].dataType.elementType.fields]
    result = T.StructType([*columns, T.StructField("n_bytes", T.LongType()), T.StructField(
        "spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
        T.StructField("kept", T.BinaryType())])

    def cut(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = opened(blocks["payload"][0], blocks["sizes"][0])
        near, copy, later = judged(block, answers)
        places, names = block.remaining(near, later)
        _, rank, twice = _ranked(names)
        removed = block.covered(places[(_answers(answers, REMAINING)[0] | twice)[rank]], copy)
        rest = blocks["rest"].combine_chunks().flatten()
        kept, spans = [], []
        for a, b in zip(block.starts, block.ends):
            data, gone = block.data[a:b], removed[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            if whole_characters and len(edges):
                edges = _on_characters(data, edges)
                gone = np.zeros(len(data) + 1, np.int8)
                np.add.at(gone, edges[::2], 1)
                np.add.at(gone, edges[1::2], -1)
                gone = np.cumsum(gone[:-1]) > 0
            kept.append(data[~gone].tobytes())
            spans.append([{"start": int(s), "length": int(e - s)} for s, e in zip(edges[::2], edges[1::2])])
        out = [rest.field(k) for k in range(len(columns))]
        out += [pa.array(block.sizes), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                pa.array(kept, pa.binary())]
        return pa.Table.from_arrays(out, [f.name for f in result.fields])

    def sorted_by_name(names: DataFrame) -> DataFrame:
        return names.groupBy("kind", "bucket").applyInArrow(_sorted_names, _ANSWERS)

    first = cut_lineage(sorted_by_name(blocks.select("block", "payload", "sizes").mapInArrow(sampled, _NAMES)), "answers")
    names = blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(merged, _NAMES)
    answers = first.unionByName(sorted_by_name(names))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, result)


def _first_of(rank: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind."""
    first = np.zeros(len(rank), bool)
    seen = np.full(rank.max() + 1 if len(rank) else 0, -1)
    seen[rank[::-1]] = np.arange(len(rank))[::-1]
    first[seen[seen >= 0]] = True
    return first


def _on_characters(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Shrink removed runs so that they start and end between UTF-8 characters."""
    inner = np.concatenate(((data & 0xC0) == 0x80, [False]))
    between = np.flatnonzero(~inner)
    starts = between[np.searchsorted(between, edges[::2])]
    ends = between[np.searchsorted(between, edges[1::2], side="right") - 1]
    real = ends > starts
    return np.stack([starts[real], ends[real]], axis=1).reshape(-1)
