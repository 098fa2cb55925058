"""Word statistics jobs over ``book_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions.text import bare_words
from lumenfold.plans import text as tx
from lumenfold.sources import cut_lineage, output_path, read_numbered_lines, read_table, write_text_files


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def _two_books(lines: DataFrame) -> tuple[int, int]:
    """The two lowest book ids (a bounded two-row lookup)."""
    rows = lines.select("book_id").distinct().orderBy("book_id").limit(2).collect()
    if len(rows) < 2:
        raise ValueError("two books are needed")
    return rows[0][0], rows[1][0]


# DuckDB's upper() maps 'ß' to 'ẞ' and leaves the 'ﬁ' ligature alone; Spark
# applies the full Unicode mapping. The oracle SQL spells those two out.
_UP = "upper(replace(replace(text, 'ß', 'SS'), 'ﬁ', 'FI'))"
_WS_TOKENS = "unnest(regexp_extract_all({x}, '[^ \\t\\n\\r\\f\\v]+'))"


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive counts of every ASCII alphanumeric word."""
    return tx.word_count(_lines(spark, base_dir))


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM book_lines) GROUP BY word
"""


def words_in_frequency_band(spark: SparkSession, base_dir: str, lo: int = 5, hi: int = 9) -> DataFrame:
    """Upper-cased words, punctuation kept, occurring lo to hi times."""
    return tx.words_in_frequency_band(_lines(spark, base_dir), lo, hi)


WORDS_IN_FREQUENCY_BAND_SQL = f"""
SELECT word, COUNT(*) AS occurrences FROM (SELECT {_WS_TOKENS.format(x=_UP)} AS word FROM book_lines)
GROUP BY word HAVING COUNT(*) BETWEEN 5 AND 9
"""

_SIG_LOWER = """
CASE WHEN s = '' THEN '_' ELSE s END FROM (SELECT
  repeat('a', length(t) - length(replace(t, 'a', ''))) || repeat('e', length(t) - length(replace(t, 'e', ''))) ||
  repeat('i', length(t) - length(replace(t, 'i', ''))) || repeat('o', length(t) - length(replace(t, 'o', ''))) ||
  repeat('u', length(t) - length(replace(t, 'u', ''))) || repeat('y', length(t) - length(replace(t, 'y', ''))) AS s
"""


def vowel_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per lower-case vowel signature (y counted as a vowel)."""
    return tx.vowel_histogram(_lines(spark, base_dir), keep_empty=False)


VOWEL_HISTOGRAM_SQL = f"""
SELECT signature, COUNT(*) AS tokens FROM (SELECT {_SIG_LOWER}
  FROM (SELECT lower({_WS_TOKENS.format(x='text')}) AS t FROM book_lines))) AS q(signature) GROUP BY signature
"""


def vowel_histogram_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vowel signature histogram with empty tokens from single-space and tab splitting."""
    return tx.vowel_histogram(_lines(spark, base_dir), keep_empty=True)


VOWEL_HISTOGRAM_KEEP_EMPTY_SQL = f"""
SELECT signature, COUNT(*) AS tokens FROM (SELECT {_SIG_LOWER}
  FROM (SELECT lower(unnest(regexp_split_to_array(text, '[ \\t]'))) AS t FROM book_lines))) AS q(signature)
GROUP BY signature
"""


def top_vowel_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent upper-case AEIOU signature over all words."""
    return tx.top_vowel_signature(_lines(spark, base_dir))


TOP_VOWEL_SIGNATURE_SQL = f"""
SELECT signature, COUNT(*) AS tokens FROM (SELECT
  repeat('A', length(t) - length(replace(t, 'A', ''))) || repeat('E', length(t) - length(replace(t, 'E', ''))) ||
  repeat('I', length(t) - length(replace(t, 'I', ''))) || repeat('O', length(t) - length(replace(t, 'O', ''))) ||
  repeat('U', length(t) - length(replace(t, 'U', ''))) AS signature
  FROM (SELECT {_WS_TOKENS.format(x=_UP)} AS t FROM book_lines))
GROUP BY signature ORDER BY tokens DESC, signature LIMIT 1
"""

_STOP = ", ".join(f"'{w}'" for w in tx.STOP_WORDS)
_UNCOMMON = f"""
u AS (SELECT book_id, word, COUNT(*) AS occurrences
      FROM (SELECT book_id, {_WS_TOKENS.format(x=_UP)} AS word FROM book_lines)
      WHERE word NOT IN ({_STOP}) GROUP BY 1, 2)
"""


def uncommon_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book, counts of upper-cased words that are not stop words."""
    return tx.uncommon_word_counts(_lines(spark, base_dir))


UNCOMMON_WORD_COUNTS_SQL = "WITH " + _UNCOMMON + "SELECT * FROM u"


def book_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that most set each book apart from the other books."""
    return tx.book_keywords(_lines(spark, base_dir))


_EDGES = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"
BOOK_KEYWORDS_SQL = f"""
WITH t AS (SELECT book_id, regexp_replace(raw, '{_EDGES}', '', 'g') AS word
           FROM (SELECT book_id, {_WS_TOKENS.format(x=_UP)} AS raw FROM book_lines)),
c AS (SELECT book_id, word, COUNT(*) AS occurrences FROM t WHERE word <> '' AND word NOT IN ({_STOP}) GROUP BY ALL),
b AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS books, (SELECT COUNT(DISTINCT book_id) FROM book_lines) AS n FROM c),
s AS (SELECT *, round(occurrences * ln(n / books), 6) AS score FROM b WHERE books < n)
SELECT book_id, CAST(ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INTEGER) AS position,
       word, occurrences, books, score FROM s QUALIFY position <= 10
"""

_BOOKS = """
bk AS (SELECT book_id, ROW_NUMBER() OVER (ORDER BY book_id) AS k FROM (SELECT DISTINCT book_id FROM book_lines)),
ua AS (SELECT word, occurrences FROM u WHERE book_id = (SELECT book_id FROM bk WHERE k = 1)),
ub AS (SELECT word, occurrences FROM u WHERE book_id = (SELECT book_id FROM bk WHERE k = 2))
"""


def top_shared_word(spark: SparkSession, base_dir: str, book_a: int | None = None,
                    book_b: int | None = None) -> DataFrame:
    """Top shared non-stop words of two books (by default the two lowest book ids)."""
    lines = _lines(spark, base_dir)
    if book_a is None or book_b is None:
        book_a, book_b = _two_books(lines)
    return tx.top_shared_word(lines, book_a, book_b)


TOP_SHARED_WORD_SQL = "WITH " + _UNCOMMON + "," + _BOOKS + """,
s AS (SELECT ua.word, ua.occurrences AS count_a, ub.occurrences AS count_b,
             least(ua.occurrences, ub.occurrences) AS score FROM ua JOIN ub ON ua.word = ub.word)
SELECT * FROM s WHERE score = (SELECT MAX(score) FROM s)
"""


def union_min_word_counts(spark: SparkSession, base_dir: str, book_a: int | None = None,
                          book_b: int | None = None) -> DataFrame:
    """Union-then-minimum merge of two books' counts (by default the two lowest book ids)."""
    lines = _lines(spark, base_dir)
    if book_a is None or book_b is None:
        book_a, book_b = _two_books(lines)
    return tx.union_min_word_counts(lines, book_a, book_b)


UNION_MIN_WORD_COUNTS_SQL = "WITH " + _UNCOMMON + "," + _BOOKS + """,
s AS (SELECT word, MIN(occurrences) AS score FROM (SELECT * FROM ua UNION ALL SELECT * FROM ub) GROUP BY word)
SELECT * FROM s WHERE score = (SELECT MAX(score) FROM s)
"""


def book_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per book: its lines joined in reading order, with line and character counts."""
    return tx.book_documents(_lines(spark, base_dir))


BOOK_DOCUMENTS_SQL = """
SELECT book_id, COUNT(*) AS lines, CAST(length(string_agg(text, chr(10) ORDER BY line_no)) AS BIGINT) AS n_chars,
       string_agg(text, chr(10) ORDER BY line_no) AS text
FROM book_lines GROUP BY book_id
"""


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that recur in a folder of books, each book one plain text file."""
    path = output_path(spark, "books")
    write_text_files(_lines(spark, base_dir).withColumnRenamed("book_id", "source"), path, "text", "source", order_by=["line_no"])
    lines = read_numbered_lines(spark, path, keys="source bigint")
    words = lines.select(F.col("source").alias("book_id"), "line_no", bare_words("line").alias("words"))
    return tx.common_phrases(cut_lineage(words, "book-words"))


COMMON_PHRASES_SQL = f"""
WITH l AS (SELECT book_id, ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY line_no) AS line,
                  regexp_extract_all({_UP}, '[^ \t\n\r\f\v]+') AS raw FROM book_lines),
t AS (SELECT book_id, line, unnest(range(len(raw))) AS place, regexp_replace(unnest(raw), '{_EDGES}', '', 'g') AS word FROM l),
w AS (SELECT * FROM t WHERE word <> ''),
p AS (SELECT book_id, line, word AS first_word,
             LEAD(word) OVER (PARTITION BY book_id ORDER BY line, place) AS second_word FROM w),
c AS (SELECT first_word, second_word, COUNT(*) AS occurrences, MIN((book_id, line)) AS place FROM p
      WHERE second_word IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 5),
n AS (SELECT word, COUNT(*)::DOUBLE AS times FROM w GROUP BY 1)
SELECT first_word, second_word, occurrences, occurrences * (SELECT COUNT(*) FROM w) / (a.times * b.times) AS lift,
       place[1] AS book_id, place[2] AS line
FROM c JOIN n a ON a.word = first_word JOIN n b ON b.word = second_word
"""
