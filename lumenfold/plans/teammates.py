"""Chains of teammates.

Players are linked through rosters: everybody who played for a team in a year.
Going from players to their rosters and on to the players there never forms
pairs of teammates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.sources import checkpoint_root, cut_lineage


def most_at_bats(batting: DataFrame) -> str | None:
    """The player with the highest career sum of at-bats, the first by id among equals; None without players."""
    totals = batting.groupBy("player_id").agg(F.coalesce(F.sum("ab"), F.lit(0)).alias("ab"))
    best = totals.orderBy(F.desc("ab"), "player_id").first()
    return best and best.player_id


def teammate_chain(batting: DataFrame, start: str | None) -> DataFrame:
    """``player_id, steps, via``: how many teammates of teammates link each player to ``start``.

    ``steps`` is 0 for ``start``, 1 for the teammates and so on, and NULL for players whom no chain
    reaches. ``via`` is a teammate one step closer. Each round goes on from the players found in the round before.
    """
    spark, team = batting.sparkSession, ["year", "team_id"]
    folder = f"{checkpoint_root(spark)}/frames/teammates-{uuid.uuid4().hex}"

    def store(found: DataFrame, steps: int) -> DataFrame:
        found.write.parquet(f"{folder}/steps={steps}")
        return spark.read.schema("player_id string, via string").parquet(f"{folder}/steps={steps}")

    played = cut_lineage(batting.select("player_id", *team).distinct(), "rosters")
    players, rosters = played.select("player_id").distinct(), played.dropna()
    steps = 0
    latest = before = store(players.filter(F.col("player_id") == start).withColumn("via", F.lit(None).cast("string")), steps)
    while not latest.isEmpty():
        steps += 1
        reached = rosters.join(latest.select("player_id"), "player_id").groupBy(*team).agg(F.min("player_id").alias("via"))
        mates = rosters.join(reached, team).groupBy("player_id").agg(F.min("via").alias("via"))
        # teammates are at most one step apart, so those known already are from the last two rounds
        new = mates.join(latest, "player_id", "left_anti").join(before, "player_id", "left_anti")
        before, latest = latest, store(new, steps)
    found = spark.read.schema("player_id string, via string, steps int").parquet(folder)
    return players.join(found, "player_id", "left").select("player_id", "steps", "via")
