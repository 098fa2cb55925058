"""Token ids in compact files.

Ids are packed by Simple-8b: the low 4 bits of a 64-bit word select how many
ids of how many bits fill the other 60. Ids too large for a word are escaped:
the word holds 0 and the id goes to a list beside it. Words start afresh every
``BLOCK`` ids, and the offset of each such block is stored, so all blocks are
packed and unpacked side by side with array operations, and a reader can start
at any of them.

A file is a Parquet file with one row per run of documents; Spark's writer
commits it, so a lost task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.llm.buffers import row_slices
from lumenfold.llm.words import WordTable, check_word_by_word, kept_in_worker, lowers_letters

BLOCK = 240
# ids per word and bits per id, by selector
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escaped ids as (place, id) rows."""
    ids = np.asarray(ids, np.uint64)
    large = np.flatnonzero(ids >> np.uint64(60))
    escapes = np.stack([large.astype(np.uint64), ids[large]], axis=1)
    if len(large):
        ids = ids.copy()
        ids[large] = 0
    count = len(ids)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), escapes
    padded = np.concatenate((ids, np.zeros(BLOCK, np.uint64)))
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.int8)
    # per place the selector with the most ids that all fit; each needs what the one before it needs
    selector, places = np.full(count, 15, np.int8), np.arange(count)
    for s in range(14, -1, -1):
        if len(places) > count // 16:
            fits, run = bits <= WIDTHS[s], 1
            while run < COUNTS[s]:
                step = min(run, COUNTS[s] - run)
                fits = fits[:-step] & fits[step:]
                run += step
            places = np.flatnonzero(fits[:count])
        else:
            for k in range(COUNTS[s]):
                places = places[bits[places + k] <= WIDTHS[s]]
        if not len(places):
            break
        selector[places] = s
    # all blocks step from word to word at once
    first = np.arange(0, count, BLOCK)
    block, at, steps = np.arange(len(first)), first, []
    while len(at):
        steps.append(np.full(len(first), -1))
        steps[-1][block] = at
        at = at + COUNTS[selector[at]]
        going = at < np.minimum(first[block] + BLOCK, count)
        block, at = block[going], at[going]
    starts = np.stack(steps, axis=1).reshape(-1)
    starts = starts[starts >= 0]
    chosen = selector[starts]
    words = chosen.astype(np.uint64)
    # the last word of a block may hold ids of the next one too; readers pass over them
    for s in np.flatnonzero(np.bincount(chosen, minlength=16)):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            words[own] |= padded[starts[own] + k] << np.uint64(4 + k * int(WIDTHS[s]))
    return words, np.searchsorted(starts, first), escapes


def unpack_ids(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` packed."""
    ids = np.zeros(count + BLOCK, np.uint64)
    if count:
        chosen = (words & np.uint64(15)).astype(np.int64)
        ends = np.cumsum(COUNTS[chosen])
        first = ends - COUNTS[chosen]
        # places are counted from each block's start
        block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
        starts = first - first[offsets][block] + block * BLOCK
        stop = np.minimum((block + 1) * BLOCK, count)
        for s in np.flatnonzero(np.bincount(chosen, minlength=16)):
            if not WIDTHS[s]:
                continue
            own = np.flatnonzero(chosen == s)
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for k in range(COUNTS[s]):
                place = starts[own] + k
                inside = place < stop[own]
                ids[place[inside]] = (words[own[inside]] >> np.uint64(4 + k * int(WIDTHS[s]))) & mask
    ids = ids[:count]
    ids[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return ids


def _library_words(definition: str) -> WordTable:
    """A word table filled by the tokenizers library."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    check_word_by_word(lambda text: library.encode(text, add_special_tokens=False).ids)
    special = [t.content.lower().encode() for t in library.get_added_tokens_decoder().values()]

    model = library.model

    def encode_words(words: list[bytes]) -> list:
        # a stop or comma after a word is a piece of its own, and a run of letters is one piece
        parts = [(w[:-1], w[-1:]) if w[-1:] in b".," and len(w) > 1 else (w, b"") for w in words]
        found: dict[bytes, list[int]] = {}
        others = []
        for part in dict.fromkeys(p for p, _ in parts):
            if part.isalpha() and part.islower():  # ASCII letters only, as these are bytes
                earlier = table.known(part)
                found[part] = earlier if earlier is not None else [token.id for token in model.tokenize(part.decode())]
            elif part.decode().isalpha():
                others.append(part)
        for a in range(0, len(others), 300):
            some = others[a : a + 300]
            encoding = library.encode(b" ".join(some).decode(), add_special_tokens=False)
            ids, pieces = encoding.ids, np.array(encoding.word_ids, np.int64)
            bounds = np.flatnonzero(np.diff(pieces, prepend=-1, append=-1)).tolist()
            if len(bounds) == len(some) + 1:  # else a word has several pieces after all
                found.update(zip(some, (ids[s:e] for s, e in zip(bounds[:-1], bounds[1:]))))
        alone = list(dict.fromkeys(
            x for w, (p, mark) in zip(words, parts) for x in ((mark,) if p in found else (w,)) if x and x not in found))
        encoded = library.encode_batch([w.decode() for w in alone], add_special_tokens=False)
        found.update((w, e.ids) for w, e in zip(alone, encoded))
        return [found[w] if w in found else found[p] + found[mark] for w, (p, mark) in zip(words, parts)]

    table = WordTable(encode_words, special, lowers_letters(library.normalizer))
    return table


# a row holds a run of documents; "before" counts the ids of the file's earlier rows
_FILE = "file int, before bigint, keys array<{key}>, sizes array<bigint>, words binary, offsets binary, escapes binary"


def write_token_files(docs: DataFrame, path: str, definition: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 1) -> None:
    """Encode all texts and write their ids to new files in ``path``, in ascending order of ``key``.

    ``definition`` is the JSON text of a tokenizers file. ``end_id`` follows
    every document. A null text counts as empty; a null key comes first.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = kept_in_worker(f"library_{hash(definition)}", lambda: _library_words(definition))
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            lengths = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            for a, b in row_slices(lengths, 1 << 20, 2 << 20):
                ids, offsets = table.encode(texts[a:b])
                ids = np.insert(ids, offsets[1:], end_id)
                words, blocks, escapes = pack_ids(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([file], pa.int32()), pa.array([before]), pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(0).slice(a, b - a)),
                    pa.array([np.diff(offsets) + 1]), *(pa.array([x.tobytes()], pa.binary()) for x in (words, blocks, escapes))],
                    ["file", "before", "keys", "sizes", "words", "offsets", "escapes"])
                before += len(ids)

    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(key).sortWithinPartitions(key)
    schema = _FILE.format(key=docs.schema[key].dataType.simpleString())
    ordered.mapInArrow(packed, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents in token files: the key, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    totals = files.groupBy("file").agg(F.sum(size).alias("n"))
    # one row of two numbers for each task that wrote, small enough to send to all readers
    first = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("first"))
    schema = T.StructType([T.StructField(key, files.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sizes, *packed, start in zip(*batch.columns):
                sizes = np.array(sizes.as_py(), np.int64)
                words, offsets, escapes = (np.frombuffer(p.as_buffer(), t) for p, t in zip(packed, (np.uint64, np.int64, np.uint64)))
                ids = unpack_ids(words, offsets, escapes.reshape(-1, 2), int(sizes.sum())).astype(np.uint32)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                    pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())], schema.names)

    return files.join(F.broadcast(first), "file").select(
        "keys", "sizes", "words", "offsets", "escapes", (F.col("first") + F.col("before")).alias("start")).mapInArrow(unpacked, schema)
