"""Baseball leaderboards over ``batting``, ``fielding`` and ``people``.

Each leaderboard is aggregate-then-rank. Aggregation always happens before a
join to ``people`` (one row per player instead of one per stint), and winners
are picked with ``keep_extreme`` (aggregate + join back) so ties are all
returned and a NULL total can never win. Sums of integer counts are BIGINT;
NULL values add nothing; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions.scalar import is_blank
from lumenfold.operators.ranking import (
    equal_to_position,
    keep_extreme,
    rank_equals,
    top_k,
    top_k_with_ties,
)


# ---------------------------------------------------------------- per-player totals

def career_at_bats(batting: DataFrame) -> DataFrame:
    """Career at-bats per player: ``player_id, total_ab``."""
    return batting.groupBy("player_id").agg(F.sum("ab").alias("total_ab"))


def career_leader_birth_city(totals: DataFrame, people: DataFrame) -> DataFrame:
    """Birth city of the players (with a people row) holding the most career at-bats."""
    joined = totals.join(people.select("player_id", "birth_city"), "player_id", "inner")
    return keep_extreme(joined, "total_ab").select("player_id", "birth_city", "total_ab")


CAREER_COUNTS = [
    "games", "ab", "runs", "hits", "doubles", "triples",
    "homeruns", "rbi", "sb", "walks", "strikeouts",
]


def career_batting_totals(batting: DataFrame) -> DataFrame:
    """Career sums of the main batting counts per player found in batting."""
    return batting.groupBy("player_id").agg(
        F.count_distinct("year").alias("seasons"),
        F.count(F.lit(1)).alias("stint_rows"),
        *[F.sum(c).cast("bigint").alias(c) for c in CAREER_COUNTS],
    )


def season_team_batting(batting: DataFrame) -> DataFrame:
    """Per (player_id, year, team_id, lg_id): the number of raw rows and the
    summed main counts - the raw file's repeated stint rows folded into one
    row per player, season and team (NULL team or league is a group of its own)."""
    return batting.groupBy("player_id", "year", "team_id", "lg_id").agg(
        F.count(F.lit(1)).alias("stint_rows"),
        *[F.sum(c).cast("bigint").alias(c) for c in CAREER_COUNTS],
    )


# ---------------------------------------------------------------- birthdays and weights

def common_birthdays(people: DataFrame, k: int = 3) -> DataFrame:
    """Most common (month, day) birthdays, rank <= k with gaps, labelled 'M/D'."""
    counts = (
        people.filter(F.col("birth_month").isNotNull() & F.col("birth_day").isNotNull())
        .groupBy("birth_month", "birth_day")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    ranked = top_k_with_ties(counts, [F.desc("players")], k, rank_col="rank")
    return ranked.select(
        F.concat(F.col("birth_month").cast("string"), F.lit("/"), F.col("birth_day").cast("string")).alias(
            "birthday"
        ),
        "players",
        "rank",
    )


def weight_groups(people: DataFrame) -> DataFrame:
    """Players per weight; NULL weight is a group of its own."""
    return people.groupBy("weight").agg(F.count(F.lit(1)).alias("players"))


def second_common_weight(people: DataFrame, n: int = 2) -> DataFrame:
    """Weight groups of rank exactly ``n`` (empty when ties for first skip it)."""
    return rank_equals(weight_groups(people), [F.desc("players")], n).select("weight", "players")


def second_common_weight_position(people: DataFrame, n: int = 2) -> DataFrame:
    """Weight groups whose count equals the count of the group in position ``n``."""
    return equal_to_position(weight_groups(people), "players", n).select("weight", "players")


# ---------------------------------------------------------------- fielding errors

def team_errors(fielding: DataFrame, year: int = 2001) -> DataFrame:
    """Total errors per team in one season (rows with a team only)."""
    return (
        fielding.filter((F.col("year") == year) & F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.sum("errors").alias("total_errors"))
    )


def player_errors(fielding: DataFrame) -> DataFrame:
    """Career errors per player."""
    return fielding.groupBy("player_id").agg(F.sum("errors").alias("total_errors"))


def most(df: DataFrame, metric: str, by=()) -> DataFrame:
    """All rows with the highest non-NULL ``metric`` (ties kept)."""
    return keep_extreme(df, metric, by=by, kind="max")


# ---------------------------------------------------------------- net rate

def batting_hit_rates(batting: DataFrame, years=(2005, 2009), min_ab: int = 40) -> DataFrame:
    """Pooled hit rate per player over a year range, for players with enough at-bats."""
    return (
        batting.filter(F.col("year").between(*years))
        .groupBy("player_id")
        .agg(F.sum("hits").alias("hits"), F.sum("ab").alias("ab"))
        .filter(F.col("ab") >= min_ab)
        .withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("ab").cast("double")))
    )


def fielding_error_rates(fielding: DataFrame, years=(2005, 2009), min_games: int = 20) -> DataFrame:
    """Pooled errors per game per player over a year range, for players with enough games."""
    return (
        fielding.filter(F.col("year").between(*years))
        .groupBy("player_id")
        .agg(F.sum("errors").alias("errors"), F.sum("g").alias("g"))
        .filter(F.col("g") >= min_games)
        .withColumn("error_rate", F.try_divide(F.col("errors"), F.col("g")))
    )


def net_rates(hit_rates: DataFrame, error_rates: DataFrame) -> DataFrame:
    """Hit rate minus error rate for players qualified on both sides."""
    return hit_rates.select("player_id", "hit_rate").join(
        error_rates.select("player_id", "error_rate"), "player_id", "inner"
    ).withColumn("net_rate", F.col("hit_rate") - F.col("error_rate"))


def best_net_rate(rates: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` players by net rate, ties broken by ascending player id."""
    qualified = rates.filter(F.col("net_rate").isNotNull())
    return top_k(qualified, [F.desc("net_rate"), F.asc("player_id")], k).select(
        "player_id", "hit_rate", "error_rate", "net_rate", F.col("position").cast("int")
    )


# ---------------------------------------------------------------- birthplaces and cohorts

def place_extra_bases(batting: DataFrame, people: DataFrame, nulls: str = "column") -> DataFrame:
    """Doubles plus triples per (birth_city, birth_state).

    ``nulls="column"``: sum(doubles) + sum(triples), NULL when either sum is
    NULL. ``nulls="row"``: sum of (doubles + triples) over the rows where both
    are known.
    """
    if nulls == "column":
        per_player = batting.groupBy("player_id").agg(
            F.sum("doubles").alias("doubles"), F.sum("triples").alias("triples")
        )
        place_total = F.sum("doubles") + F.sum("triples")
    elif nulls == "row":
        per_player = batting.groupBy("player_id").agg(F.sum(F.col("doubles") + F.col("triples")).alias("both"))
        place_total = F.sum("both")
    else:
        raise ValueError("nulls must be 'column' or 'row'")
    placed = people.filter(~is_blank("birth_city") & ~is_blank("birth_state")).select(
        "player_id", "birth_city", "birth_state"
    )
    return (
        per_player.join(placed, "player_id", "inner")
        .groupBy("birth_city", "birth_state")
        .agg(place_total.cast("bigint").alias("total"))
        .filter(F.col("total").isNotNull())
        .withColumn("place", F.concat(F.col("birth_city"), F.lit("/"), F.col("birth_state")))
    )


def top_birthplaces(place_totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places with the highest total, ties broken by ascending place."""
    return top_k(place_totals, [F.desc("total"), F.asc("place")], k).select(
        "place", "total", F.col("position").cast("int")
    )


def player_batting_sums(batting: DataFrame) -> DataFrame:
    """At-bats and hits per player over all rows."""
    return batting.groupBy("player_id").agg(F.sum("ab").alias("ab_sum"), F.sum("hits").alias("hits_sum"))


def birth_cohorts(player_sums: DataFrame, people: DataFrame) -> DataFrame:
    """Pooled at-bats and hits per (birth_month, birth_state) cohort."""
    cohort_people = people.filter(F.col("birth_month").isNotNull() & ~is_blank("birth_state")).select(
        "player_id", "birth_month", "birth_state"
    )
    return (
        player_sums.join(cohort_people, "player_id", "inner")
        .groupBy("birth_month", "birth_state")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("ab_sum").alias("ab_total"),
            F.sum("hits_sum").alias("hits_total"),
        )
    )


def worst_birth_cohort(cohorts: DataFrame, min_players: int = 5, min_ab: int = 101) -> DataFrame:
    """The one qualifying cohort with the lowest pooled average, ties by label."""
    qualified = (
        cohorts.filter((F.col("players") >= min_players) & (F.col("ab_total") >= min_ab))
        .withColumn(
            "rate", F.try_divide(F.col("hits_total").cast("double"), F.col("ab_total").cast("double"))
        )
        .filter(F.col("rate").isNotNull())
        .withColumn("label", F.concat(F.col("birth_month").cast("string"), F.lit("/"), F.col("birth_state")))
    )
    return top_k(qualified, [F.asc("rate"), F.asc("label")], 1, position_col=None).select(
        "label", "players", "ab_total", "hits_total", "rate"
    )


# ---------------------------------------------------------------- single-season leaders

def triple_hitters(batting: DataFrame, people: DataFrame, year: int = 2005, over: int = 5) -> DataFrame:
    """One candidate per batting row of ``year`` with more than ``over`` triples."""
    rows = batting.filter((F.col("year") == year) & (F.col("triples") > over)).select("player_id")
    return rows.join(people.select("player_id", "weight"), "player_id", "inner")


def teams_per_season(batting: DataFrame, distinct: bool = False) -> DataFrame:
    """Team rows (or distinct teams) per player-year."""
    counter = F.count_distinct("team_id") if distinct else F.count("team_id")
    return batting.groupBy("player_id", "year").agg(counter.alias("teams"))


def extra_base_totals(batting: DataFrame, years=(1980, 1989), nulls: str = "row") -> DataFrame:
    """Doubles + triples + home runs per player over a year range.

    ``nulls="row"`` counts only rows where all three are known;
    ``nulls="column"`` adds every known value.
    """
    rows = batting.filter(F.col("year").between(*years))
    if nulls == "row":
        total = F.sum(F.col("doubles") + F.col("triples") + F.col("homeruns"))
    elif nulls == "column":
        d, t, h = F.sum("doubles"), F.sum("triples"), F.sum("homeruns")
        total = F.when(d.isNull() & t.isNull() & h.isNull(), F.lit(None)).otherwise(
            F.coalesce(d, F.lit(0)) + F.coalesce(t, F.lit(0)) + F.coalesce(h, F.lit(0))
        )
    else:
        raise ValueError("nulls must be 'row' or 'column'")
    return rows.groupBy("player_id").agg(total.cast("bigint").alias("total"))


def cohort_hits(
    batting: DataFrame,
    people: DataFrame,
    birth_month: int = 10,
    death_year: int = 2011,
    bats: str = "R",
) -> DataFrame:
    """Career hits of the players in a birth/death/batting-hand cohort."""
    cohort = people.filter(
        (F.col("birth_month") == birth_month) & (F.col("death_year") == death_year) & (F.col("bats") == bats)
    ).select("player_id")
    return (
        batting.join(cohort, "player_id", "left_semi")
        .groupBy("player_id")
        .agg(F.sum("hits").alias("total_hits"))
    )


def weighted_score(a, b, c, weights=(0.4, 0.5, 0.2)):
    """Linear score ``w0*a + w1*b + w2*c`` as a double column."""
    wa, wb, wc = weights
    return (
        F.lit(wa) * F.col(a).cast("double") + F.lit(wb) * F.col(b).cast("double") + F.lit(wc) * F.col(c).cast("double")
    )


def weighted_batting_score(
    batting: DataFrame,
    a: str = "hits",
    b: str = "homeruns",
    c: str = "walks",
    weights=(0.4, 0.5, 0.2),
) -> DataFrame:
    """Per player-season sums of three measures and their weighted score."""
    season = batting.groupBy("player_id", "year").agg(
        F.sum(a).alias(a), F.sum(b).alias(b), F.sum(c).alias(c)
    )
    return season.withColumn("score", weighted_score(a, b, c, weights))


def batting_aging_curve(batting: DataFrame, people: DataFrame, min_ab: int = 40) -> DataFrame:
    """Pooled hit rate of the same players in two consecutive seasons, by age in the first.

    Only seasons with at least ``min_ab`` at-bats count.
    """
    seasons = batting.groupBy("player_id", "year").agg(F.sum("ab").alias("ab"), F.sum("hits").alias("hits")).filter(
        (F.col("ab") >= min_ab) & F.col("hits").isNotNull())
    # a season stands for itself and, moved back a year, for the second half of a pair
    later = seasons.select("player_id", (F.col("year") - 1).alias("year"), F.col("ab").alias("ab2"), F.col("hits").alias("hits2"))
    born = people.select("player_id", "birth_year").filter(F.col("birth_year").isNotNull())
    pairs = seasons.join(later, ["player_id", "year"]).join(born, "player_id")
    rates = pairs.groupBy((F.col("year") - F.col("birth_year")).alias("age")).agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.sum("hits") / F.sum("ab")).alias("rate_before"), (F.sum("hits2") / F.sum("ab2")).alias("rate_after"))
    return rates.withColumn("change", F.col("rate_after") - F.col("rate_before"))
