"""Page indexes against indexes built directly from a sequential fold."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from lumenfold.jobs import indexing
from tests.test_pagination import _fold


def _pages_by_word(path: str, page_len: int = 1000) -> dict[tuple[int, str], list[int]]:
    books: dict[int, list] = {}
    for r in sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["book_id"], r["line_no"])):
        books.setdefault(r["book_id"], []).extend(r["text"].lower().split())
    out: dict[tuple[int, str], set] = {}
    for b, words in books.items():
        for w, p in zip(words, _fold(words, page_len)):
            out.setdefault((b, w), set()).add(p)
    return {k: sorted(v) for k, v in out.items()}


def test_page_index_and_reports(spark, odd_dir, scratch_dir):
    want = _pages_by_word(f"{odd_dir}/book_lines.parquet")
    report_dir = os.path.join(scratch_dir, "page_index_report")
    got = {(r.book_id, r.word): list(r.pages) for r in indexing.page_index(spark, odd_dir, report_path=report_dir).collect()}
    assert got == want
    for book in {b for b, _ in want}:
        parts = sorted(glob.glob(os.path.join(report_dir, f"book_id={book}", "part-*")))
        lines = [ln.rstrip("\n") for p in parts for ln in open(p, encoding="utf-8")]
        expected = [f"{w} {', '.join(map(str, pages))}" for (b, w), pages in sorted(want.items()) if b == book]
        assert lines == expected


def test_global_index(spark, odd_dir):
    want = _pages_by_word(f"{odd_dir}/book_lines.parquet")
    books_per_word: dict[str, int] = {}
    for _, w in want:
        books_per_word[w] = books_per_word.get(w, 0) + 1
    got = {(r.word, r.book_id): (r.pages, r.books) for r in indexing.global_index(spark, odd_dir).collect()}
    assert got == {(w, b): (":".join(map(str, p)), books_per_word[w]) for (b, w), p in want.items()}


def test_global_index_wide(spark, odd_dir):
    want = _pages_by_word(f"{odd_dir}/book_lines.parquet")
    books = sorted({b for b, _ in want})
    df = indexing.global_index_wide(spark, odd_dir, book_ids=books)
    assert df.columns == ["word"] + [f"book_{b}" for b in books]
    rows = {r.word: r for r in df.collect()}
    assert set(rows) == {w for _, w in want}
    for w, r in rows.items():
        for b in books:
            pages = want.get((b, w))
            assert r[f"book_{b}"] == (":".join(map(str, pages)) if pages else "")


def test_global_index_in_bands(spark, odd_dir):
    want = _pages_by_word(f"{odd_dir}/book_lines.parquet")
    rows = indexing.global_index_wide(spark, odd_dir, band=3).collect()
    got = {(book, r.word): r[f"pages_{k}"] for r in rows for k, book in enumerate(r.books, 1) if r[f"pages_{k}"]}
    assert got == {key: ":".join(map(str, pages)) for key, pages in want.items()}


def test_more_than_a_thousand_books_fit_the_grid(spark):
    merged = spark.range(1203).selectExpr("'word' AS word", "id AS book_id", "'1:2' AS pages", "1203L AS books")
    rows = indexing.ix.global_index_bands(merged, band=50).collect()
    assert len(rows) == 25
    assert sorted(b for r in rows for b in r.books) == list(range(1203))
    assert all(r[f"pages_{k}"] == ("1:2" if k <= len(r.books) else "") for r in rows for k in range(1, 51))


def test_global_index_report(spark, odd_dir, tmp_path):
    want = _pages_by_word(f"{odd_dir}/book_lines.parquet")
    books = sorted({b for b, _ in want})
    lines = {w: ", ".join([w, *(":".join(map(str, want.get((b, w), []))) for b in books)]) for _, w in want}
    path = str(tmp_path / "report")
    got = {r.word: r.line for r in indexing.global_index_report(spark, odd_dir, report_path=path).collect()}
    assert got == lines
    written = [ln.rstrip("\n") for p in sorted(glob.glob(f"{path}/part-*")) for ln in open(p, encoding="utf-8")]
    assert written == [", ".join(["Word", *map(str, books)]), *(lines[w] for w in sorted(lines))]
