"""Influence of people in a directed graph of listings.

A person's score is the chance of meeting them on an endless walk that follows
a random listing of the current person with probability ``damping`` and
otherwise, or where the person lists nobody, jumps to a random person. Up to a
common factor the scores solve ``score = 1 + passed(score)``, where
``passed`` is what arrives along listings. After a few steps of passing on, the
best mix of what the steps carried is added to the scores, and the next steps
start from what the equation still lacks.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.plans.graph import parse_adjacency, people
from lumenfold.sources import cut_lineage


def listings(lines: DataFrame) -> DataFrame:
    """Each ``(person, friend)`` once, as listed; self links dropped."""
    return parse_adjacency(lines).filter(F.col("friend") != F.col("person")).distinct()


def _step(state: DataFrame, lists: DataFrame, damping: float) -> DataFrame:
    """Pass the last of everybody's ``carried`` amounts on along their listings, and append what arrives.

    Only a person and an amount travel along a listing.
    """
    share = damping * F.element_at("carried", -1) / F.col("lists")
    sliced = state.filter("lists > 0").select("person", share.alias("share"), F.explode(
        F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    arrived = sliced.join(lists, ["person", "slice"]).select(F.explode("friends").alias("person"), "share").groupBy(
        "person").agg(F.sum("share").alias("arrived"))
    return state.join(arrived, "person", "left").select(
        *[c for c in state.columns if c != "carried"],
        F.concat("carried", F.array(F.coalesce("arrived", F.lit(0.0)))).alias("carried"))


def _mixed(weights: list[float]) -> Column:
    """The sum of the ``carried`` amounts, each times its weight."""
    return sum((F.col("carried")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _best_mix(state: DataFrame, steps: int, damping: float) -> tuple[list[float], list[float], float]:
    """Weights of the carried amounts in what to add to the scores and in what is lacking then, and the most anybody lacks.

    Adding amount i replaces it by amount i + 1 in what is lacking. The weights
    make the sum of squares of the lack least. Adding every amount once leaves
    at most ``damping ** steps`` of the lack of all, which is taken where the
    other is worse, so the lack always shrinks.
    """
    pairs = [(i, j) for i in range(steps + 1) for j in range(i, steps + 1)]
    sums = state.agg(*[F.sum(F.col("carried")[i] * F.col("carried")[j]) for i, j in pairs]).first()
    products = np.zeros((steps + 1, steps + 1))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    scale = np.sqrt(np.maximum(np.diag(products), np.finfo(float).tiny))
    change = (np.eye(steps + 1, steps, -1) - np.eye(steps + 1, steps)) * scale[:, None]
    products /= np.outer(scale, scale)
    first = np.eye(steps + 1)[0] * scale[0]
    best = np.linalg.lstsq(change.T @ products @ change, -change.T @ products @ first, rcond=1e-13)[0]
    mixes = []
    for added in (best, np.ones(steps)):
        lacking = np.eye(steps + 1)[0]
        lacking[1:] += added
        lacking[:-1] -= added
        mixes.append((added.tolist(), lacking.tolist()))
    found = state.agg(F.sum(F.abs(F.col("carried")[0])), *[
        f(F.abs(_mixed(lacking))) for _, lacking in mixes for f in (F.sum, F.max)]).first()
    before, all_best, most_best, _, most_plain = (x or 0.0 for x in found)
    plain = all_best > damping**steps * before and most_best > most_plain
    return *mixes[plain], most_plain if plain else most_best


def influence(lines: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, block: int = 6,
              hot_size: int = 1_000) -> DataFrame:
    """``person, listed_by, score`` for everybody who heads a line or appears in a list.

    Scores add up to 1 and each is within ``tolerance``, as a share of
    itself, of the exact solution: where nobody lacks more than a share of the 1 that everybody
    starts with, no score is off by more than that share. This is looked at after every ``block`` steps.
    The lists of a person who lists more than
    ``hot_size`` people are kept in slices, which different tasks work on, and
    what a much-listed person gets is summed before it is shuffled.
    """
    links = cut_lineage(listings(lines), "listings")
    lists = links.groupBy("person").agg(F.count(F.lit(1)).alias("lists"))
    slices = F.ceil(F.col("lists") / hot_size).cast("int")
    listed_by = links.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("listed_by"))
    everyone = cut_lineage(
        people(lines).select(F.col("id").alias("person")).join(lists, "person", "left").join(listed_by, "person", "left")
        .na.fill(0).withColumn("slices", F.greatest(slices, F.lit(1))), "people")
    hot = everyone.filter("slices > 1").select("person", "slices")
    number = F.pmod(F.xxhash64("friend"), F.coalesce("slices", F.lit(1))).cast("int")
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # kept where it is, dealt by the key that every step joins on; a lost part is dealt anew
    sliced = (links.join(hot, "person", "left").groupBy("person", number.alias("slice"))
              .agg(F.collect_list("friend").alias("friends"))
              .repartition(partitions, "person", "slice").persist(StorageLevel.MEMORY_AND_DISK))
    state = everyone.select("person", "lists", "slices", F.lit(0.0).alias("total"), F.array(F.lit(1.0)).alias("carried"))
    while True:
        for _ in range(block):
            state = cut_lineage(_step(state, sliced, damping), "influence")
        added, lacking, most = _best_mix(state, block, damping)
        state = state.select("person", "lists", "slices", (F.col("total") + _mixed(added)).alias("total"),
                             F.array(_mixed(lacking)).alias("carried"))
        # scaling the sum to 1 can double the error
        if 2 * most <= tolerance:
            break
    sliced.unpersist()
    whole = state.agg(F.sum("total")).first()[0]
    return everyone.select("person", "listed_by").join(state.select("person", "total"), "person").select(
        "person", "listed_by", (F.col("total") / F.lit(whole)).alias("score"))
