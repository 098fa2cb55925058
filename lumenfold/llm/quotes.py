"""Conversations rebuilt from messages that quote each other.

Replies carry the text they answer as lines that start with ``>``, one mark
for each level. What is quoted least deeply names the message replied to: the
one whose whole own text it is, best with the same quotes below it, or else the
one that wrote most of its lines. All are looked up by the hash of the
normalised text, and each belongs to the last earlier message that wrote it.
Following these links gives the conversations and the depth of each message,
and the quotes themselves are taken out.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.sources import cut_lineage

MARKS = r"^[ \t]*(?:>[ \t]*)+"
INTRODUCTION = r"^.{0,200}\b(?:wrote|schrieb|a écrit|escribió):[ \t\r]*$"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", ""))


def normalised(line: Column) -> Column:
    """A line without quotation marks, in lower case, with single blanks."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def introduces(line: Column) -> Column:
    """Whether a line announces a quote; the pattern is only tried where there is a colon."""
    return line.contains(":") & line.rlike(INTRODUCTION)


def own_text(text: Column) -> Column:
    """A message without quoted lines and without the line that introduces them."""
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line, i: ~line.rlike(MARKS) & ~(
        introduces(line) & F.coalesce(F.get(lines, i + 1).rlike(MARKS), F.lit(False))))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def passages(text: Column) -> Column:
    """What a message says at each level, as an array of ``level``, ``kind`` and ``said``, a hash.

    Kind 0 is all the lines of a level with those of the next, kind 1 all the
    lines of a level, and kind 2 a single line. Level 0 is the message's own.
    """
    def of_lines(lines: Column) -> Column:
        def at(level: Column) -> Column:
            # the line that introduces a quote is not part of what was said
            return F.transform(F.filter(lines, lambda x: (x["level"] == level) & ~introduces(x["said"])), lambda x: x["said"])

        def row(level: Column, kind: int, said: Column) -> Column:
            return F.struct(level.alias("level"), F.lit(kind).alias("kind"), said.alias("said"))

        levels = F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])),
                             lambda level: F.struct(level.alias("level"), at(level).alias("own"), at(level + 1).alias("next")))
        levels = F.filter(levels, lambda x: F.size(x["own"]) > 0)
        return F.concat(
            F.transform(F.filter(levels, lambda x: F.size(x["next"]) > 0), lambda x: row(x["level"], 0, F.xxhash64(x["own"], F.lit("\n"), x["next"]))),
            F.transform(levels, lambda x: row(x["level"], 1, F.xxhash64(x["own"]))),
            F.transform(lines, lambda x: row(x["level"], 2, F.xxhash64(x["said"]))))

    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(quote_level(line).alias("level"), normalised(line).alias("said")))
    # an array of one array binds the lines to a name, so that they are taken apart once
    return F.flatten(F.transform(F.array(F.filter(lines, lambda x: x["said"] != "")), of_lines))


def earlier_authors(said: DataFrame, by: list[str]) -> DataFrame:
    """The quoting rows of ``said`` with the ``first`` and ``last`` author before them of the same ``by``.

    Rows have ``at``, ``id`` and ``writes``, false where they quote. They are cut
    into ranges, so that no task holds all rows of something said very often.
    """
    order = ["at", "writes", "id"]  # what is written at the time of a quote comes after it
    ranges = cut_lineage(said.repartitionByRange(*by, *order).withColumn("part", F.spark_partition_id()), "quotes")
    author = F.when(F.col("writes"), F.struct("at", "id"))
    # only what lies across the border of two ranges has authors in a range before: a row a border at most
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy(*by, "part").agg(F.min(author).alias("least"), F.max(author).alias("most")).select(
        *by, "part", F.min("least").over(before).alias("least"), F.max("most").over(before).alias("most")).filter("most IS NOT NULL")
    within = Window.partitionBy(*by, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranges.withColumns({"first": F.first(author, True).over(within), "last": F.last(author, True).over(within)})
    return found.filter("not writes").join(F.broadcast(carried), [*by, "part"], "left").withColumns({
        "first": F.coalesce("least", "first"), "last": F.coalesce("last", "most")}).filter("last IS NOT NULL")


def link_quotes(messages: DataFrame, key: str, sent: str, text: str, scope: str | None = None) -> DataFrame:
    """Find what each message replies to and order the conversations.

    Returns one row per message with its columns and ``reply_to`` (null where
    nothing earlier is quoted), ``conversation`` (the key of the first message),
    ``depth`` (0 for the first) and ``own_text``. Sorted by ``conversation``,
    ``depth`` and ``sent``, every message follows the one it answers.

    ``sent`` orders the messages; only earlier ones can be quoted. What several
    wrote belongs to the last of them before the quote within ``scope``, such as
    a mailbox or a channel, or among all messages without one. ``key`` must be
    unique: of repeated keys one row's links hold for all. Null texts have no
    lines; rows with a null key or ``sent`` neither quote nor are quoted.
    """
    within = F.col(scope) if scope else F.lit(0)
    said = messages.select(
        F.col(key).alias("id"), F.col(sent).alias("at"), within.alias("scope"),
        F.explode(passages(F.col(text))).alias("part")).select("id", "at", "scope", "part.*").dropna()
    # one row per line and message, and one author for each, so a frequent line does not multiply
    said = said.groupBy("scope", "kind", "said", "id", "at", (F.col("level") == 0).alias("writes")).agg(F.min("level").alias("level"))
    # stored, as dealing rows into ranges reads them twice and taking texts apart is dear
    votes = earlier_authors(cut_lineage(said, "said"), ["scope", "kind", "said"]).groupBy("id", "level", "kind", F.col("last").alias("author")).agg(
        F.count_if(F.col("first") == F.col("last")).alias("only"), F.count("*").alias("lines"))
    # lines that no other message wrote before count first
    parents = votes.groupBy("id").agg(
        F.max_by("author", F.struct(-F.col("level"), -F.col("kind"), "only", "lines", "author")).alias("author"))
    links = cut_lineage(parents.select("id", F.col("author.id").alias("reply_to"), F.col("author.id").alias("top"),
                                       F.lit(1).cast("bigint").alias("depth")), "links")
    climbing, settled = links, links.limit(0)
    while not climbing.isEmpty():
        # each round doubles the distance that `top` looks back; messages at their first one drop out
        above = climbing.unionByName(settled).select(
            F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        seen = cut_lineage(climbing.join(above, "top", "left").select(
            "id", "reply_to", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")), "links")
        climbing = seen.filter("moved").drop("moved")
        settled = settled.unionByName(seen.filter("not moved").drop("moved"))
    links = settled
    added = ["reply_to", "conversation", "depth", "own_text"]
    # the own text is taken out before the join, which then moves no quotes if the caller drops the full text
    kept = messages.select(*(F.col(f"`{c}`") for c in messages.columns if c not in added or c in (key, sent, text)),
                           own_text(F.col(text)).alias("_own"))
    links = links.select(F.col("id").alias("_id"), "reply_to", "top", F.col("depth").alias("_depth"))
    return kept.join(links, F.col(key) == F.col("_id"), "left").select(
        *(kept[f"`{c}`"] for c in kept.columns if c != "_own"), "reply_to", F.coalesce("top", F.col(key)).alias("conversation"),
        F.coalesce("_depth", F.lit(0)).cast("bigint").alias("depth"), F.col("_own").alias("own_text"))
