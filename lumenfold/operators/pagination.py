"""Sequential page filling as a distributed scan.

The rule: start on page 1 with ``used = 0``; for each token of length ``L``,
if ``used + L > page_len`` open a new page and set ``used = L``, otherwise add
``L``. The page of a token depends on every token before it, so a running sum
divided by the page length is wrong, and folding a whole book in one task
does not scale (one book may hold a third of all text).

The work is a parallel prefix scan in which every group is bounded:

1. Tokens are cut into blocks of consecutive lines. For each block, a
   transfer table is computed for every possible incoming ``used`` value
   ``u`` in ``0..page_len``: the ``used`` value leaving the block and the number
   of pages opened inside it. This needs only the block's tokens.
2. Up-sweep: transfer tables compose (apply one, then the next), so groups
   of ``fan_out`` consecutive tables are composed into one table per group,
   level after level, until a book has at most ``fan_out`` tables.
3. Down-sweep: the top-level tables of a book are walked from the book's
   start (``used = 0``, page 1, position 1); each level then walks the
   children of a parent from the parent's incoming state, down to the blocks.
4. Each block's tokens are walked from its incoming state to assign pages.

Steps 1 and 4 see one block's tokens; steps 2 and 3 see at most ``fan_out``
summaries (two int arrays of ``page_len + 1`` and a token count each).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.sources.sinks import cut_lineage

# The pandas functions below run in executor Python workers. Pickling this
# module by value ships them with the task, so executors do not need the
# package installed; it only depends on numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL_SCHEMA = "book_id bigint, idx bigint, n_tokens bigint, u_out array<int>, opened array<int>"
ENTRY_SCHEMA = "book_id bigint, idx bigint, u_in int, first_page int, first_position bigint"
PAGED_SCHEMA = "book_id bigint, position bigint, word string, page int"


def _next_starts(lengths: np.ndarray, page_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative lengths, and for a page starting at each token the index of
    the next page start (``n`` when it lies beyond the block)."""
    n = len(lengths)
    cum = np.cumsum(lengths, dtype=np.int64)
    before = cum - lengths
    # first j > i with cum[j] - before[i] > page_len
    nxt = np.maximum(np.searchsorted(cum, before + page_len, side="right"), np.arange(1, n + 1))
    return cum, np.minimum(nxt, n)


def _chain_ends(nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token as a page start: the last page start of its chain inside
    the block and the number of page starts after it, by pointer doubling
    (log n vectorised steps instead of a loop over tokens)."""
    n = len(nxt)
    jump = np.append(nxt, n)  # index n is a sentinel that maps to itself
    pos = np.arange(n + 1)
    steps = np.zeros(n + 1, dtype=np.int64)
    tables = [jump]
    while (1 << len(tables)) <= n:
        tables.append(tables[-1][tables[-1]])
    for k in range(len(tables) - 1, -1, -1):
        cand = tables[k][pos]
        ok = cand < n
        pos = np.where(ok, cand, pos)
        steps += np.where(ok, 1 << k, 0)
    return pos[:n], steps[:n]


def _block_transfer(lengths: np.ndarray, page_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Transfer table of one block: for each incoming ``used`` u in 0..page_len,
    the outgoing ``used`` and the number of pages opened in the block."""
    n = len(lengths)
    u = np.arange(page_len + 1, dtype=np.int64)
    if n == 0:
        return u.astype(np.int32), np.zeros(page_len + 1, dtype=np.int32)
    cum, nxt = _next_starts(lengths, page_len)
    before = cum - lengths
    total = cum[-1]
    last, later = _chain_ends(nxt)
    # a used count of page_len or more forces a new page for any next token,
    # so larger counts (a token longer than a page) are stored as page_len
    out_used = np.minimum(total - before[last], page_len)
    first = np.searchsorted(cum, page_len - u, side="right")
    inside = first < n
    f = np.minimum(first, n - 1)
    u_out = np.where(inside, out_used[f], u + total)
    opened = np.where(inside, later[f] + 1, 0)
    return u_out.astype(np.int32), opened.astype(np.int32)


def _summaries(page_len: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["line_no", "k"], kind="stable")
        u_out, opened = _block_transfer(pdf["len"].to_numpy(dtype=np.int64), page_len)
        return pd.DataFrame(
            {
                "book_id": [pdf["book_id"].iloc[0]],
                "idx": [pdf["block"].iloc[0]],
                "n_tokens": [len(pdf)],
                "u_out": [u_out],
                "opened": [opened],
            }
        )

    return run


def _compose(fan_out: int):
    """Compose the tables of one group of consecutive children into one."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        first = pdf["u_out"].iloc[0]
        u = np.arange(len(first), dtype=np.int64)
        opened = np.zeros(len(first), dtype=np.int64)
        for u_out, opn in zip(pdf["u_out"], pdf["opened"]):
            opened += np.asarray(opn)[u]
            u = np.asarray(u_out)[u]
        return pd.DataFrame(
            {
                "book_id": [pdf["book_id"].iloc[0]],
                "idx": [pdf["idx"].iloc[0] // fan_out],
                "n_tokens": [int(pdf["n_tokens"].sum())],
                "u_out": [u.astype(np.int32)],
                "opened": [opened.astype(np.int32)],
            }
        )

    return run


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Incoming state of each child, walking from the parent's incoming state."""
    pdf = pdf.sort_values("idx")
    u = int(pdf["p_u_in"].iloc[0])
    page = int(pdf["p_first_page"].iloc[0])
    pos = int(pdf["p_first_position"].iloc[0])
    u_in, first_page, first_pos = [], [], []
    for n_tokens, u_out, opened in zip(pdf["n_tokens"], pdf["u_out"], pdf["opened"]):
        u_in.append(u)
        first_page.append(page)
        first_pos.append(pos)
        page += int(opened[u])
        u = int(u_out[u])
        pos += int(n_tokens)
    return pd.DataFrame(
        {
            "book_id": pdf["book_id"].to_numpy(),
            "idx": pdf["idx"].to_numpy(),
            "u_in": u_in,
            "first_page": first_page,
            "first_position": first_pos,
        }
    )


def _assign(page_len: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["line_no", "k"], kind="stable")
        lengths = pdf["len"].to_numpy(dtype=np.int64)
        n = len(lengths)
        used = int(pdf["u_in"].iloc[0])
        cum, nxt = _next_starts(lengths, page_len)
        # page starts inside the block: the first break, then the chain of next starts
        starts = []
        j = int(np.searchsorted(cum, page_len - used, side="right"))
        while j < n:
            starts.append(j)
            j = int(nxt[j])
        opened_before = np.searchsorted(np.asarray(starts, dtype=np.int64), np.arange(n), side="right")
        pages = (int(pdf["first_page"].iloc[0]) + opened_before).astype(np.int32)
        start = int(pdf["first_position"].iloc[0])
        return pd.DataFrame(
            {
                "book_id": pdf["book_id"].to_numpy(),
                "position": np.arange(start, start + n, dtype=np.int64),
                "word": pdf["word"].to_numpy(),
                "page": pages,
            }
        )

    return run


def line_block(block_lines: int):
    """The block of consecutive lines that a line belongs to."""
    return F.floor(F.col("line_no") / block_lines).cast("bigint")


def paginate(tokens: DataFrame, page_len: int = 1000, block_lines: int = 2048, fan_out: int = 256,
             max_blocks: int | None = None) -> DataFrame:
    """Pages of tokens ``(book_id, line_no, k, word)`` in reading order ``(line_no, k)``.

    Returns ``book_id, position, word, page`` where ``position`` is the 1-based
    token number within the book. Token length is its number of code points.
    ``max_blocks`` is an upper bound on the blocks of one book (for instance
    counted from the line numbers alone); without it the block summaries are
    counted.
    """
    if page_len <= 0:
        raise ValueError("page_len must be positive")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    blocked = tokens.select(
        "book_id",
        line_block(block_lines).alias("block"),
        "line_no",
        "k",
        "word",
        F.char_length("word").alias("len"),
    )
    # every level is read twice (up-sweep and down-sweep): write it once
    level = cut_lineage(
        blocked.select("book_id", "block", "line_no", "k", "len")
        .groupBy("book_id", "block")
        .applyInPandas(_summaries(page_len), LEVEL_SCHEMA),
        "page-blocks",
    )
    if max_blocks is None:
        max_blocks = level.groupBy("book_id").count().agg(F.max("count")).first()[0] or 0
    # up-sweep: compose groups of fan_out tables until a book has at most fan_out
    widest = max_blocks
    levels = [level]
    while widest > fan_out:
        level = cut_lineage(
            level.groupBy("book_id", F.floor(F.col("idx") / fan_out).alias("__parent"))
            .applyInPandas(_compose(fan_out), LEVEL_SCHEMA),
            "page-levels",
        )
        levels.append(level)
        widest = -(-widest // fan_out)
    # down-sweep: walk the top level from each book's start, then each level's children
    entries = (
        levels[-1]
        .withColumn("p_u_in", F.lit(0))
        .withColumn("p_first_page", F.lit(1))
        .withColumn("p_first_position", F.lit(1).cast("bigint"))
        .groupBy("book_id")
        .applyInPandas(_walk, ENTRY_SCHEMA)
    )
    for children in reversed(levels[:-1]):
        parents = entries.select(
            "book_id",
            F.col("idx").alias("__parent"),
            F.col("u_in").alias("p_u_in"),
            F.col("first_page").alias("p_first_page"),
            F.col("first_position").alias("p_first_position"),
        )
        entries = (
            children.withColumn("__parent", F.floor(F.col("idx") / fan_out))
            .join(parents, ["book_id", "__parent"], "inner")
            .groupBy("book_id", "__parent")
            .applyInPandas(_walk, ENTRY_SCHEMA)
        )
    block_entries = entries.select(
        "book_id", F.col("idx").alias("block"), "u_in", "first_page", "first_position"
    )
    return (
        blocked.join(block_entries, ["book_id", "block"], "inner")
        .groupBy("book_id", "block")
        .applyInPandas(_assign(page_len), PAGED_SCHEMA)
    )
