"""Book pagination and page-index jobs over ``book_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.plans import indexing as ix
from lumenfold.sources import cut_lineage, output_path, read_table, store_table, write_report


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def paginate_words(spark: SparkSession, base_dir: str, page_len: int = 1000) -> DataFrame:
    """Every lower-cased word of every book with its position and its page of page_len characters."""
    return ix.paginate_words(_lines(spark, base_dir), page_len)


def page_index(spark: SparkSession, base_dir: str, page_len: int = 1000,
               report_path: str | None = None) -> DataFrame:
    """Per-book page index; writes one text report per book (a line per word)."""
    index = store_table(ix.page_index(ix.paginate_words(_lines(spark, base_dir), page_len)), "book_page_index")
    write_report(ix.report_lines(index), report_path or output_path(spark, "page_index"), "line",
                 order_by=["word"], partition_by="book_id")
    return index


def global_index(spark: SparkSession, base_dir: str, page_len: int = 1000) -> DataFrame:
    """Merged index of all books, stored as ``global_page_index``."""
    index = ix.page_index(ix.paginate_words(_lines(spark, base_dir), page_len))
    return store_table(ix.global_index(index), "global_page_index")


def global_index_wide(spark: SparkSession, base_dir: str, page_len: int = 1000,
                      book_ids: list[int] | None = None, band: int = 50) -> DataFrame:
    """Word by book grid: one column per book of ``book_ids``, or by default all books in bands of ``band`` columns."""
    # stored, as the grid reads it more than once
    merged = cut_lineage(ix.global_index(ix.page_index(ix.paginate_words(_lines(spark, base_dir), page_len))), "global-index")
    return ix.global_index_bands(merged, band) if book_ids is None else ix.global_index_wide(merged, book_ids)


def global_index_report(spark: SparkSession, base_dir: str, page_len: int = 1000,
                        report_path: str | None = None) -> DataFrame:
    """The merged index as a text report in order of words, headed by the list of books."""
    # stored, as merging reads it twice
    index = cut_lineage(ix.page_index(ix.paginate_words(_lines(spark, base_dir), page_len)), "page-index")
    merged = cut_lineage(ix.global_index(index), "global-index")
    lines = cut_lineage(ix.global_index_lines(merged), "index-lines")
    books = merged.select("book_id").distinct().agg(F.array_join(F.sort_array(F.collect_list("book_id")), ", ").alias("books"))
    head = books.select(F.lit(0).alias("part"), F.lit("").alias("word"), F.concat(F.lit("Word, "), "books").alias("line"))
    write_report(head.unionByName(lines.select(F.lit(1).alias("part"), "word", "line")),
                 report_path or output_path(spark, "global_index_report"), "line", order_by=["part", "word"])
    return lines
