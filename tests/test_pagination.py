"""Pagination against a direct sequential fold, including block boundaries."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lumenfold.operators.pagination import paginate
from lumenfold.plans import indexing as ix


def _fold(words, page_len):
    page, used, out = 1, 0, []
    for w in words:
        n = len(w)
        if used + n > page_len:
            page, used = page + 1, n
        else:
            used += n
        out.append(page)
    return out


def _expected(rows, page_len):
    books: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["book_id"], r["line_no"])):
        books.setdefault(r["book_id"], []).extend(r["text"].lower().split())
    out = set()
    for b, words in books.items():
        for i, (w, p) in enumerate(zip(words, _fold(words, page_len)), start=1):
            out.add((b, i, w, p))
    return out


def test_examples(spark):
    lines = spark.createDataFrame([(1, 1, "aaa bbb ccc ddd"), (2, 1, "toolong a")], "book_id bigint, line_no int, text string")
    got = {(r.book_id, r.position, r.page) for r in ix.paginate_words(lines, 5).collect()}
    assert got == {(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 4), (2, 1, 2), (2, 2, 3)}


def test_index_of_missing_and_repeated_lines(spark):
    rows = [(1, 1, "b a b"), (1, 1, "b a b"), (1, 2, None), (1, None, "lost"), (1, 3, "b"), (2, 1, "")]
    lines = spark.createDataFrame(rows, "book_id bigint, line_no int, text string")
    got = {(r.book_id, r.word): r.pages for r in ix.page_index(ix.paginate_words(lines, 3)).collect()}
    assert got == {(1, "a"): [1, 2], (1, "b"): [1, 2, 3]}


@pytest.mark.parametrize(
    "page_len,block_lines,fan_out", [(1000, 2048, 256), (37, 3, 2), (5, 1, 3), (200, 7, 4), (60, 2, 256)]
)
def test_matches_sequential_fold(spark, sf0001, page_len, block_lines, fan_out):
    """Small blocks and fan-outs force several composition levels."""
    path = f"{sf0001}/book_lines.parquet"
    lines = spark.read.parquet(path)
    got = {tuple(r) for r in paginate(ix.reading_tokens(lines), page_len, block_lines, fan_out).collect()}
    assert got == _expected(pq.read_table(path).to_pylist(), page_len)
    bound = ix.max_blocks_per_book(lines, block_lines)
    got = {
        tuple(r)
        for r in paginate(ix.reading_tokens(lines), page_len, block_lines, fan_out, max_blocks=bound).collect()
    }
    assert got == _expected(pq.read_table(path).to_pylist(), page_len)


def test_odd_lines(spark, odd_dir):
    path = f"{odd_dir}/book_lines.parquet"
    lines = spark.read.parquet(path)
    got = {tuple(r) for r in paginate(ix.reading_tokens(lines), 50, 11).collect()}
    assert got == _expected(pq.read_table(path).to_pylist(), 50)


def test_block_transfer_matches_direct_simulation():
    import numpy as np

    from lumenfold.operators.pagination import _block_transfer

    rng = np.random.default_rng(7)
    for page_len in (1, 5, 13, 40):
        for n in (0, 1, 2, 7, 50, 300):
            lengths = rng.integers(1, 2 * page_len + 2, size=n)
            u_out, opened = _block_transfer(lengths, page_len)
            for u in range(page_len + 1):
                used, pages = u, 0
                for ln in lengths:
                    if used + ln > page_len:
                        used, pages = int(ln), pages + 1
                    else:
                        used += int(ln)
                assert opened[u] == pages
                assert u_out[u] == min(used, page_len)
