"""Word statistics over book lines.

Tokens are produced with ``regexp_extract_all`` + ``explode`` and counted with
map-side combined aggregates, so a long book or a very common word does not
concentrate work in one task: partial counts per partition are shuffled, not
tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.text import ascii_words, bare_words, split_keep_empty, vowel_signature, ws_tokens
from lumenfold.operators.ranking import keep_extreme, top_k
from lumenfold.operators.timeseries import with_next

# Stop words removed from the per-book counts, compared with the whole upper-cased token.
STOP_WORDS = (
    "THE AND OF TO A IN THAT HE SHE IT WAS HIS HER WITH AS FOR ON AT BY BUT NOT IS FROM THEY HAD ALL "
    "WERE WHICH SAID SO BE OR"
).split()


def _count(tokens: DataFrame, key: list[str], out: str) -> DataFrame:
    return tokens.groupBy(*key).agg(F.count(F.lit(1)).alias(out))


def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive occurrences of every ASCII alphanumeric word."""
    words = lines.select(F.explode(ascii_words("text")).alias("word"))
    return _count(words, ["word"], "occurrences")


def upper_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upper-cased (full Unicode mapping) non-white-space tokens, one row each."""
    return lines.select(*keep, F.explode(ws_tokens(F.upper(F.col("text")))).alias("word"))


def words_in_frequency_band(lines: DataFrame, lo: int = 5, hi: int = 9) -> DataFrame:
    """Upper-cased tokens, punctuation kept, occurring between ``lo`` and ``hi`` times."""
    return _count(upper_tokens(lines), ["word"], "occurrences").filter(F.col("occurrences").between(lo, hi))


def vowel_histogram(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Tokens per lower-case vowel signature (y counts as a vowel; '_' for none).

    With ``keep_empty`` lines are split at every single space and tab, so
    empty tokens are counted (with signature '_').
    """
    tokens = split_keep_empty("text") if keep_empty else ws_tokens("text")
    tok = lines.select(F.explode(tokens).alias("t"))
    sig = tok.select(vowel_signature("t", "aeiouy", "_", "lower").alias("signature"))
    return _count(sig, ["signature"], "tokens")


def top_vowel_signature(lines: DataFrame) -> DataFrame:
    """The most frequent upper-case AEIOU signature (ties by ascending signature)."""
    tok = lines.select(F.explode(ws_tokens("text")).alias("t"))
    sig = tok.select(vowel_signature("t", "AEIOU", "", "upper").alias("signature"))
    return top_k(_count(sig, ["signature"], "tokens"), [F.desc("tokens"), F.asc("signature")], 1, position_col=None)


def uncommon_word_counts(lines: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Per (book_id, word), occurrences of upper-cased tokens that are not stop words."""
    tokens = upper_tokens(lines, keep=("book_id",)).filter(~F.col("word").isin(list(stop_words)))
    return _count(tokens, ["book_id", "word"], "occurrences")


def book_keywords(lines: DataFrame, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` words that most set each book apart: frequent in it, found in few other books.

    A word scores ``occurrences * ln(books in all / books that hold it)``, rounded
    to 6 decimals; equal scores are ordered by word. A word of all books never
    counts, so a single book has no keywords.
    """
    counts = _count(lines.select("book_id", F.explode(bare_words("text")).alias("word")).filter(
        ~F.col("word").isin(list(stop_words))), ["book_id", "word"], "occurrences")
    n = lines.agg(F.count_distinct("book_id")).first()[0]
    spread = _count(counts, ["word"], "books").filter(F.col("books") < n)
    score = F.round(F.col("occurrences") * F.ln(F.lit(float(n)) / F.col("books")), 6)
    # only each partition's best k words of a book are shuffled for the ranking
    position = F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("score"), "word"))
    return counts.join(spread, "word").withColumn("score", score).withColumn("position", position).filter(
        F.col("position") <= k).select("book_id", "position", "word", "occurrences", "books", "score")


def top_shared_word(lines: DataFrame, book_a: int, book_b: int, stop_words=STOP_WORDS) -> DataFrame:
    """Non-stop words of both books maximising min(count_a, count_b), ties kept."""
    counts = uncommon_word_counts(lines.filter(F.col("book_id").isin(book_a, book_b)), stop_words)
    a = counts.filter(F.col("book_id") == book_a).select("word", F.col("occurrences").alias("count_a"))
    b = counts.filter(F.col("book_id") == book_b).select("word", F.col("occurrences").alias("count_b"))
    shared = a.join(b, "word", "inner").withColumn("score", F.least("count_a", "count_b"))
    return keep_extreme(shared, "score")


def union_min_word_counts(lines: DataFrame, book_a: int, book_b: int, stop_words=STOP_WORDS) -> DataFrame:
    """Union of two books' counts, the smallest count per word, then the top words (ties kept)."""
    counts = uncommon_word_counts(lines.filter(F.col("book_id").isin(book_a, book_b)), stop_words)
    a = counts.filter(F.col("book_id") == book_a).select("word", "occurrences")
    b = counts.filter(F.col("book_id") == book_b).select("word", "occurrences")
    merged = a.unionByName(b).groupBy("word").agg(F.min("occurrences").alias("score"))
    return keep_extreme(merged, "score")


def book_documents(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """One row per book: its lines joined by newlines in line order.

    Lines are first joined per block of ``block_lines`` consecutive line
    numbers, in parallel; the book row then joins its blocks in order, so
    the final task for a book sorts and joins blocks, not lines. That task
    still holds the book's whole text, which is the row it must produce.
    """

    def ordered_join(key: str, value: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "\n")

    blocks = lines.groupBy("book_id", F.floor(F.col("line_no") / block_lines).alias("block")).agg(
        F.count(F.lit(1)).alias("n"),
        ordered_join("line_no", "text").alias("text"),
    )
    books = blocks.groupBy("book_id").agg(
        F.sum("n").alias("lines"),
        ordered_join("block", "text").alias("text"),
    )
    return books.select("book_id", "lines", F.char_length("text").cast("bigint").alias("n_chars"), "text")


def common_phrases(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Word pairs found at least ``min_count`` times, how far beyond chance, and where each first stands.

    ``lines`` are a stored ``book_id, line_no, words``, the words as from ``bare_words``. A pair may
    run from a line to the next one that has words. ``lift`` is how many times as often the pair occurs as it
    would if words followed each other by chance.
    """
    worded = lines.filter(F.size("words") > 0).withColumn("head", F.get("words", F.lit(0)))
    followed = with_next(worded, ["book_id"], "line_no", ["head"], width=10_000)
    after = F.concat(F.slice("words", 2, F.size("words")), F.array("next.head"))
    pairs = followed.select("book_id", "line_no", F.explode(F.arrays_zip("words", after.alias("after"))).alias("pair")).select(
        "book_id", "line_no", F.col("pair.words").alias("first_word"), F.col("pair.after").alias("second_word")).dropna()
    pair = ["first_word", "second_word"]
    counted = pairs.groupBy(*pair, "book_id").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line")).groupBy(*pair).agg(
        F.sum("n").alias("occurrences"), F.min(F.struct("book_id", "line")).alias("place")).filter(F.col("occurrences") >= min_count)
    words = _count(lines.select(F.explode("words").alias("word")), ["word"], "times")
    n = F.lit(float(lines.agg(F.sum(F.size("words"))).first()[0] or 0))
    firsts = words.select(F.col("word").alias("first_word"), F.col("times").cast("double").alias("a"))
    seconds = words.select(F.col("word").alias("second_word"), F.col("times").cast("double").alias("b"))
    return counted.join(firsts, "first_word").join(seconds, "second_word").select(
        *pair, "occurrences", (F.col("occurrences") * n / (F.col("a") * F.col("b"))).alias("lift"), "place.*")
