"""Friend graph: link table, mutual friends and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions.scalar import trim_ws
from lumenfold.operators.pairs import pairs_within

PAIRS_PER_TASK = 1_000_000


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """'person : f1 f2 ...' lines to ``(person, friend)`` rows (friend NULL for empty lists).

    The person is the integer before the first ':'; friends are the integers
    after it, separated by runs of spaces or tabs.
    """
    head = trim_ws(F.substring_index(F.col(line), ":", 1)).try_cast("bigint")
    rest = trim_ws(F.expr(f"substr({line}, instr({line}, ':') + 1)"))
    tokens = F.split(rest, r"[ \t]+")
    return lines.filter(F.instr(F.col(line), ":") > 0).select(
        head.alias("person"),
        F.explode_outer(F.filter(F.transform(tokens, lambda t: t.try_cast("bigint")), lambda x: x.isNotNull())).alias(
            "friend"
        ),
    ).filter(F.col("person").isNotNull())


def friend_edges(lines: DataFrame) -> DataFrame:
    """Mutual, duplicate-free links ``(src, dst)``; self links dropped."""
    listed = parse_adjacency(lines).filter(F.col("friend").isNotNull() & (F.col("friend") != F.col("person")))
    both = listed.select(F.col("person").alias("src"), F.col("friend").alias("dst")).unionByName(
        listed.select(F.col("friend").alias("src"), F.col("person").alias("dst"))
    )
    return both.distinct()


def people(lines: DataFrame) -> DataFrame:
    """Every id that heads a line or appears in a list."""
    parsed = parse_adjacency(lines)
    return (
        parsed.select(F.col("person").alias("id"))
        .unionByName(parsed.filter(F.col("friend").isNotNull()).select(F.col("friend").alias("id")))
        .distinct()
    )


def mutual_connections(edges: DataFrame, hot_size: int = 1_000) -> DataFrame:
    """For each ordered pair with a common neighbour, the number of common neighbours.

    Most pairs share few neighbours, so counting them before the shuffle would
    hold nearly every pair and save little. They are dealt out first, to more
    tasks the more pairs there are. ``edges`` should be a stored table.
    """
    n = F.col("count")
    formed = edges.groupBy("src").count().agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    parts = int(formed // PAIRS_PER_TASK) + 1
    pairs = pairs_within(edges, "src", "dst", hot_size=hot_size, left="a", right="b", parts=parts)
    pairs = pairs.select("a", "b").repartition(parts, "a", "b")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"))
    # each pair is built and counted once; its mirror image is the same count
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return counted.select(both.alias("pair"), "mutual").select("pair.a", "pair.b", "mutual")


def suggest_connections(edges: DataFrame, persons: DataFrame, might=(2, 3), probably: int = 4,
                        hot_size: int = 1_000) -> DataFrame:
    """Per person, sorted non-friends sharing 2-3 (might) or 4+ (probably) friends."""
    mutual = mutual_connections(edges, hot_size)
    # drop pairs with too few shared friends before the anti-join shuffles them
    strangers = mutual.filter(F.col("mutual") >= might[0]).join(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), ["a", "b"], "left_anti"
    )
    lists = strangers.groupBy(F.col("a").alias("person")).agg(
        F.sort_array(F.collect_list(F.when(F.col("mutual").between(*might), F.col("b")))).alias("might"),
        F.sort_array(F.collect_list(F.when(F.col("mutual") >= probably, F.col("b")))).alias("probably"),
    )
    empty = F.array().cast("array<bigint>")
    return (
        persons.select(F.col("id").alias("person"))
        .join(lists, "person", "left")
        .select("person", F.coalesce("might", empty).alias("might"), F.coalesce("probably", empty).alias("probably"))
    )


def friend_degree_report(lines: DataFrame) -> DataFrame:
    """Per person: how many people they list, how many list them, their number
    of mutual links (after symmetrising) and how many of those are one-sided
    (listed in one direction only). Hub people whose own lines list only some
    of the people who list them show a large ``one_sided``; their degree is
    the size of the pair fan-out in the connection jobs."""
    listed = (
        parse_adjacency(lines)
        .filter(F.col("friend").isNotNull() & (F.col("friend") != F.col("person")))
        .select(F.col("person").alias("src"), F.col("friend").alias("dst"))
        .distinct()
    )
    forward = listed.withColumn("fwd", F.lit(1))
    backward = listed.select(F.col("dst").alias("src"), F.col("src").alias("dst")).withColumn("bwd", F.lit(1))
    links = forward.join(backward, ["src", "dst"], "full_outer")
    per_person = links.groupBy(F.col("src").alias("person")).agg(
        F.count("fwd").alias("lists"),
        F.count("bwd").alias("listed_by"),
        F.count(F.lit(1)).alias("links"),
        F.sum(F.when(F.col("fwd").isNull() | F.col("bwd").isNull(), 1).otherwise(0)).cast("bigint").alias(
            "one_sided"
        ),
    )
    empty = F.lit(0).cast("bigint")
    return (
        people(lines)
        .select(F.col("id").alias("person"))
        .join(per_person, "person", "left")
        .select(
            "person",
            F.coalesce("lists", empty).alias("lists"),
            F.coalesce("listed_by", empty).alias("listed_by"),
            F.coalesce("links", empty).alias("links"),
            F.coalesce("one_sided", empty).alias("one_sided"),
        )
    )
