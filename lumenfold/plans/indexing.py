"""Page indexes of books: pagination, per-book and merged word indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.text import ws_tokens
from lumenfold.operators.pagination import line_block, paginate

LINES_PER_TASK = 32_768


def reading_tokens(lines: DataFrame) -> DataFrame:
    """Lower-cased non-white-space tokens with their place in reading order."""
    return lines.select(
        "book_id", "line_no", F.posexplode(ws_tokens(F.lower(F.col("text")))).alias("k", "word")
    )


def max_blocks_per_book(lines: DataFrame, block_lines: int = 2048) -> int:
    """Most line blocks of any book, from the line numbers alone (two integer
    columns of the scan); an upper bound on the token blocks of a book."""
    blocks = lines.select("book_id", F.floor(F.col("line_no") / block_lines).alias("b")).distinct()
    return blocks.groupBy("book_id").count().agg(F.max("count")).first()[0] or 0


def paginate_words(lines: DataFrame, page_len: int = 1000, block_lines: int = 2048) -> DataFrame:
    """Every token of every book with its position and page.

    Lines are dealt to tasks by block before they are split, as their text is
    much smaller than a row for each token. Large tables get more tasks.
    """
    parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_PER_TASK)
    lines = lines.repartition(parts, "book_id", line_block(block_lines))
    return paginate(
        reading_tokens(lines), page_len, block_lines, max_blocks=max_blocks_per_book(lines, block_lines)
    )


def page_index(paged: DataFrame) -> DataFrame:
    """Per (book_id, word), the sorted distinct pages the word is on."""
    return paged.groupBy("book_id", "word").agg(F.sort_array(F.collect_set("page")).alias("pages"))


def report_lines(index: DataFrame) -> DataFrame:
    """Report text per (book, word): the word, a space, its pages joined by ', '."""
    return index.select(
        "book_id",
        "word",
        F.concat(F.col("word"), F.lit(" "), F.array_join(F.col("pages").cast("array<string>"), ", ")).alias("line"),
    )


def global_index(index: DataFrame) -> DataFrame:
    """Per word and book holding it: pages joined by ':' and the number of books with the word."""
    books = index.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    return index.select(
        "word", "book_id", F.array_join(F.col("pages").cast("array<string>"), ":").alias("pages")
    ).join(books, "word", "inner")


def global_index_bands(merged: DataFrame, band: int = 50) -> DataFrame:
    """Word x book grid of page lists for any number of books, cut into bands of ``band`` books.

    One row per word and band that holds it: ``band`` (from 0), ``books`` (the
    ids of the band's books in column order) and ``pages_1`` to ``pages_<band>``,
    '' where a book lacks the word.
    """
    # one row per book
    places = merged.select("book_id").distinct().withColumn("place", F.row_number().over(Window.orderBy("book_id")) - 1)
    places = places.select("book_id", F.floor(F.col("place") / band).alias("band"), (F.col("place") % band + 1).alias("column"))
    books = places.groupBy("band").agg(F.sort_array(F.collect_list("book_id")).alias("books"))
    grid = merged.join(places, "book_id").groupBy("word", "band").pivot("column", list(range(1, band + 1))).agg(F.first("pages"))
    columns = [F.coalesce(F.col(str(k)), F.lit("")).alias(f"pages_{k}") for k in range(1, band + 1)]
    return grid.join(books, "band").select("word", "band", "books", *columns)


def global_index_wide(merged: DataFrame, book_ids: list[int]) -> DataFrame:
    """Word x book grid of page lists for an explicit list of books; '' where absent."""
    wide = merged.groupBy("word").pivot("book_id", book_ids).agg(F.first("pages"))
    return wide.select(
        "word", *[F.coalesce(F.col(str(b)), F.lit("")).alias(f"book_{b}") for b in book_ids]
    )


def global_index_lines(merged: DataFrame) -> DataFrame:
    """One line per word: the word, then for every book in ascending order its pages, '' where it lacks the word.

    Only books that hold a word are joined to it; the gaps between them are
    filled with separators by the books' places in the order.
    """
    order = Window.orderBy("book_id")  # one row per book
    places = merged.select("book_id").distinct().withColumn("place", F.row_number().over(order))
    last = F.lit(places.agg(F.max("place")).first()[0])
    held = merged.join(places, "book_id").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("place", "pages"))).alias("held"))
    before = F.struct(F.lit("").alias("text"), F.lit(0).alias("place"))
    filled = F.aggregate("held", before, lambda done, book: F.struct(
        F.concat(done["text"], F.repeat(F.lit(", "), book["place"] - done["place"]), book["pages"]).alias("text"),
        book["place"].alias("place")))
    return held.withColumn("filled", filled).select("word", F.concat(
        "word", "filled.text", F.repeat(F.lit(", "), last - F.col("filled.place"))).alias("line"))
