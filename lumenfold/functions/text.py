"""Tokenisers and word signatures as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_words(text) -> Column:
    """Maximal runs of ASCII letters and digits; every other character separates."""
    return F.regexp_extract_all(_c(text), F.lit("[A-Za-z0-9]+"), 0)


def ws_tokens(text) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_c(text), F.lit(r"\S+"), 0)


def bare_words(text) -> Column:
    """Upper-cased words without anything but letters, marks and numbers at their ends; no empty ones."""
    edges = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"
    return F.filter(F.transform(ws_tokens(F.upper(_c(text))), lambda t: F.regexp_replace(t, edges, "")), lambda t: t != "")


def split_keep_empty(text) -> Column:
    """Split at every single space and tab, keeping empty tokens (k separators give k + 1 tokens)."""
    return F.split(_c(text), "[ \t]", -1)


def _occurrences(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def vowel_signature(token, vowels: str = "aeiouy", empty: str = "_", case: str = "lower") -> Column:
    """The token's vowels in alphabetical order with repeats kept.

    The token is lower-cased (``case="lower"``) or upper-cased with the full
    Unicode mapping (``case="upper"``) first; only the letters in ``vowels``
    are kept. A token without them gets ``empty``.
    """
    t = F.lower(_c(token)) if case == "lower" else F.upper(_c(token))
    parts = [F.repeat(F.lit(v), _occurrences(t, v)) for v in sorted(vowels)]
    sig = F.concat(*parts)
    return F.when(sig == "", F.lit(empty)).otherwise(sig) if empty != "" else sig
