"""Encoding texts through a table of the words they consist of.

Tokenizers never merge across white space, so a text's ids are those of its
white-space separated words, end to end. A corpus repeats its words, and most
of the work is done once per word instead of once per occurrence.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from types import ModuleType

import numpy as np

MOST_WORDS = 1_200_000


class WordTable(dict):
    """Token ids by word; ``encode_words`` gives the ids of new words.

    Holds about ``most`` words and starts afresh beyond that. ``lowers`` tells
    that the tokenizer makes no difference between capital and small letters.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list], reserved: Iterable[bytes] = (),
                 lowers: bool = False, most: int = MOST_WORDS):
        super().__init__()
        self.encode_words, self.reserved, self.lowers, self.most = encode_words, tuple(reserved), lowers, most
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.fresh: list[bytes] = []
        self.flat = np.zeros(0, np.uint32)
        self.sizes = self.starts = np.zeros(0, np.int64)

    def known(self, word: bytes) -> list[int] | None:
        """The ids of a word encoded earlier."""
        number = self.get(word, len(self.sizes))
        if number >= len(self.sizes):
            return None
        return self.flat[self.starts[number] : self.starts[number] + self.sizes[number]].tolist()

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def words_of(self, text: bytes) -> list[int]:
        """The numbers of a text's words. If the tokenizer ignores capitals, ASCII letters
        are lower-cased first: fewer words, same ids.

        Not so where that would make a special token of ordinary text, nor with combining
        accents (U+0300 to U+037F), which may join a small letter but not its capital.
        """
        if self.lowers and b"\xcc" not in text and b"\xcd" not in text:
            lowered = text.lower()
            if not any(r in lowered for r in self.reserved):
                text = lowered
        return list(map(self.__getitem__, text.split()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the ``texts + 1`` offsets of the texts."""
        if len(self) > self.most:
            self._restart()
        per_text = [self.words_of(text) for text in texts]
        if self.fresh:
            encoded = self.encode_words(self.fresh)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.flat = np.concatenate((self.flat, np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))))
            self.fresh = []
            self.starts = np.cumsum(self.sizes) - self.sizes
        counts = np.fromiter(map(len, per_text), np.int64, len(texts))
        words = np.fromiter(chain.from_iterable(per_text), np.int64, int(counts.sum()))
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[words] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))
        offsets = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]
        return self.flat[places], offsets


def lowers_letters(normalizer) -> bool:
    """Whether a tokenizer's normaliser turns ASCII capitals into small letters and leaves those alone."""
    return normalizer is not None and normalizer.normalize_str(ascii_uppercase + ascii_lowercase) == ascii_lowercase * 2


def check_word_by_word(encode: Callable[[str], list[int]]) -> None:
    """Refuse a tokenizer whose ids depend on the white space around a word."""
    if encode("one, two") != [*encode("one"), *encode(","), *encode("two")]:
        raise ValueError("this tokenizer encodes white space; only those that drop it can encode word by word")


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """An object made once per Python worker and used by all tasks that run there.

    Functions sent by value get fresh globals with every task, so it is kept
    in the interpreter's module table.
    """
    module = sys.modules.setdefault("_lumenfold_worker", ModuleType("_lumenfold_worker"))
    if not hasattr(module, name):
        setattr(module, name, make())
    return getattr(module, name)
