"""Byte-pair encoding and decoding.

The symbols of a word form a doubly linked list. Every adjacent pair that has
a merge rule waits in a priority queue under the rule's rank; the lowest rank
is merged first, its neighbours form new pairs, and queue entries whose
symbols have changed meanwhile are skipped. Decoding strings the vocabulary
entries together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.llm.buffers import row_slices
from lumenfold.llm.words import WordTable, check_word_by_word, kept_in_worker, lowers_letters


class Bpe:
    """A tokenizer file's vocabulary and merge rules.

    Normalising and splitting into words follow the rules in the file and are
    left to the tokenizers library; merging and decoding are done here.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model = parsed["model"]
        for setting in ("continuing_subword_prefix", "byte_fallback", "ignore_merges", "dropout"):
            if model.get(setting):
                raise ValueError(f"tokenizers with {setting} are not supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.unknown: str | None = model.get("unk_token")
        self.one_for_many = bool(model.get("fuse_unk"))
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.strings = {i: s for s, i in (self.vocabulary | self.special).items()}
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.lowers = lowers_letters(self.normalizer)
        check_word_by_word(lambda text: library.encode(text, add_special_tokens=False).ids)
        self.known: dict[str, list[int]] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of text, by its merge rules in order of rank.

        Symbols outside the vocabulary become the unknown token, or one for
        several in a row if the file says so; without such a token they are dropped.
        """
        vocabulary = self.vocabulary
        symbols: list[str | None] = [*piece[:-1], piece[-1] + self.suffix]
        if not all(map(vocabulary.__contains__, symbols)):
            known = [s if s in vocabulary else None for s in symbols]
            symbols = [self.unknown if s is None else s for i, s in enumerate(known) if s is not None or (
                self.unknown is not None and not (self.one_for_many and i and known[i - 1] is None))]
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        rules = self.merges
        queue = [(*rules[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rules]
        queue = [(rank, i, pair, merged) for rank, merged, i, pair in queue]
        heapify(queue)
        while queue:
            _, i, (left, right), merged = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = merged, None
            k = after[i] = after[j]
            if k < count:
                before[k] = i
                if (rule := rules.get((merged, symbols[k]))) is not None:
                    heappush(queue, (rule[0], i, (merged, symbols[k]), rule[1]))
            h = before[i]
            if h >= 0 and (rule := rules.get((symbols[h], merged))) is not None:
                heappush(queue, (rule[0], h, (symbols[h], merged), rule[1]))
        return [vocabulary[s] for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        """Ids of text without white space; special tokens in it are found first."""
        for content, number in self.special.items():
            if content in word:
                head, _, tail = word.partition(content)
                return [*self.encode_word(head), number, *self.encode_word(tail)]
        if self.lowers and word.isascii() and word.isalpha():
            pieces = [word.lower()]
        else:
            if self.normalizer is not None:
                word = self.normalizer.normalize_str(word)
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(word)] if word else []
        ids: list[int] = []
        for piece in pieces:
            found = self.known.get(piece)
            if found is None:
                found = self.known[piece] = self.merge(piece)
            ids += found
        return ids

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        self.known.clear()
        return [self.encode_word(w.decode()) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings, parted by blanks, as a tokenizer file without a decoder asks for."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    ``definition`` is the JSON text of a tokenizers file with a BPE model and
    without a decoder. Returns the key, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit) and ``decoded``. A null text counts as empty.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make() -> tuple[Bpe, WordTable]:
            bpe = Bpe(definition)
            return bpe, WordTable(bpe.encode_words, [s.lower().encode() for s in bpe.special], bpe.lowers)

        bpe, table = kept_in_worker(f"bpe_{hash(definition)}", make)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            sizes = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            for a, b in row_slices(sizes, 2000, 4 << 20):
                ids, offsets = table.encode(texts[a:b])
                parts = [ids[s:e] for s, e in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(offsets)),
                    pa.array([p.tobytes() for p in parts], pa.binary()),
                    pa.array([bpe.decode(p) for p in parts], pa.string())], schema.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(coded, schema)
