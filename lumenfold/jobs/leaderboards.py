"""Leaderboard jobs over batting, fielding and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators.stats import approx_median, exact_median
from lumenfold.plans import leaderboards as lb
from lumenfold.plans import teammates as tm
from lumenfold.sources import read_table, store_table


def _t(spark: SparkSession, base_dir: str, name: str, *cols: str) -> DataFrame:
    df = read_table(spark, base_dir, name)
    return df.select(*cols) if cols else df


def career_leader_birth_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth city of the career at-bats leaders; stores ``career_at_bats``."""
    totals = store_table(lb.career_at_bats(_t(spark, base_dir, "batting", "player_id", "ab")), "career_at_bats")
    people = _t(spark, base_dir, "people", "player_id", "birth_city")
    return store_table(lb.career_leader_birth_city(totals, people), "career_leader_birth_city")


CAREER_LEADER_BIRTH_CITY_SQL = """
WITH totals AS (SELECT player_id, SUM(ab) AS total_ab FROM batting GROUP BY player_id),
joined AS (SELECT t.player_id, p.birth_city, t.total_ab FROM totals t JOIN people p ON t.player_id = p.player_id)
SELECT player_id, birth_city, CAST(total_ab AS BIGINT) AS total_ab FROM joined
WHERE total_ab = (SELECT MAX(total_ab) FROM joined)
"""


def career_batting_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career sums per player; stored as ``career_batting_totals``."""
    batting = _t(spark, base_dir, "batting")
    return store_table(lb.career_batting_totals(batting), "career_batting_totals")


CAREER_BATTING_TOTALS_SQL = """
SELECT player_id, COUNT(DISTINCT year) AS seasons, COUNT(*) AS stint_rows,
  CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(ab) AS BIGINT) AS ab, CAST(SUM(runs) AS BIGINT) AS runs,
  CAST(SUM(hits) AS BIGINT) AS hits, CAST(SUM(doubles) AS BIGINT) AS doubles,
  CAST(SUM(triples) AS BIGINT) AS triples, CAST(SUM(homeruns) AS BIGINT) AS homeruns,
  CAST(SUM(rbi) AS BIGINT) AS rbi, CAST(SUM(sb) AS BIGINT) AS sb, CAST(SUM(walks) AS BIGINT) AS walks,
  CAST(SUM(strikeouts) AS BIGINT) AS strikeouts
FROM batting GROUP BY player_id
"""


def season_team_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player, season and team; stored as ``season_team_batting``."""
    return store_table(lb.season_team_batting(_t(spark, base_dir, "batting")), "season_team_batting")


SEASON_TEAM_BATTING_SQL = """
SELECT player_id, year, team_id, lg_id, COUNT(*) AS stint_rows,
  CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(ab) AS BIGINT) AS ab, CAST(SUM(runs) AS BIGINT) AS runs,
  CAST(SUM(hits) AS BIGINT) AS hits, CAST(SUM(doubles) AS BIGINT) AS doubles,
  CAST(SUM(triples) AS BIGINT) AS triples, CAST(SUM(homeruns) AS BIGINT) AS homeruns,
  CAST(SUM(rbi) AS BIGINT) AS rbi, CAST(SUM(sb) AS BIGINT) AS sb, CAST(SUM(walks) AS BIGINT) AS walks,
  CAST(SUM(strikeouts) AS BIGINT) AS strikeouts
FROM batting GROUP BY player_id, year, team_id, lg_id
"""


def common_birthdays(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The most common (month, day) birthdays, top k ranks with ties, labelled M/D."""
    return lb.common_birthdays(_t(spark, base_dir, "people", "birth_month", "birth_day"), k)


COMMON_BIRTHDAYS_SQL = """
WITH c AS (SELECT birth_month, birth_day, COUNT(*) AS players FROM people
           WHERE birth_month IS NOT NULL AND birth_day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (ORDER BY players DESC) AS rnk FROM c)
SELECT CAST(birth_month AS VARCHAR) || '/' || CAST(birth_day AS VARCHAR) AS birthday, players,
       CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3
"""


def second_common_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight groups ranked exactly second by player count (empty when first place is tied)."""
    return lb.second_common_weight(_t(spark, base_dir, "people", "weight"))


SECOND_COMMON_WEIGHT_SQL = """
WITH c AS (SELECT weight, COUNT(*) AS players FROM people GROUP BY weight),
r AS (SELECT *, RANK() OVER (ORDER BY players DESC) AS rnk FROM c)
SELECT weight, players FROM r WHERE rnk = 2
"""


def second_common_weight_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight groups whose player count equals that of the group in second position."""
    return lb.second_common_weight_position(_t(spark, base_dir, "people", "weight"))


SECOND_COMMON_WEIGHT_POSITION_SQL = """
WITH c AS (SELECT weight, COUNT(*) AS players FROM people GROUP BY weight),
p AS (SELECT players FROM c ORDER BY players DESC LIMIT 1 OFFSET 1)
SELECT weight, players FROM c WHERE players = (SELECT players FROM p)
"""


def team_most_errors(spark: SparkSession, base_dir: str, year: int = 2001) -> DataFrame:
    """Teams with the most errors in ``year``; stores ``team_season_errors``."""
    fielding = _t(spark, base_dir, "fielding", "year", "team_id", "errors")
    totals = store_table(lb.team_errors(fielding, year), "team_season_errors")
    return lb.most(totals, "total_errors")


TEAM_MOST_ERRORS_SQL = """
WITH t AS (SELECT team_id, SUM(errors) AS total_errors FROM fielding
           WHERE year = 2001 AND team_id IS NOT NULL GROUP BY team_id)
SELECT team_id, total_errors FROM t WHERE total_errors = (SELECT MAX(total_errors) FROM t)
"""


def player_most_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players with the most career errors; stores ``player_career_errors``."""
    totals = store_table(
        lb.player_errors(_t(spark, base_dir, "fielding", "player_id", "errors")), "player_career_errors"
    )
    return lb.most(totals, "total_errors")


PLAYER_MOST_ERRORS_SQL = """
WITH t AS (SELECT player_id, SUM(errors) AS total_errors FROM fielding GROUP BY player_id)
SELECT player_id, total_errors FROM t WHERE total_errors = (SELECT MAX(total_errors) FROM t)
"""


def best_net_rate(spark: SparkSession, base_dir: str, years=(2005, 2009), min_ab: int = 40,
                  min_games: int = 20, k: int = 3) -> DataFrame:
    """Top players by hit rate minus error rate; stores both sides and the joined rates."""
    hits = store_table(
        lb.batting_hit_rates(_t(spark, base_dir, "batting", "player_id", "year", "hits", "ab"), years, min_ab),
        "net_rate_batting",
    )
    errors = store_table(
        lb.fielding_error_rates(_t(spark, base_dir, "fielding", "player_id", "year", "errors", "g"), years, min_games),
        "net_rate_fielding",
    )
    rates = store_table(lb.net_rates(hits, errors), "net_rates")
    return lb.best_net_rate(rates, k)


BEST_NET_RATE_SQL = """
WITH b AS (SELECT player_id, SUM(hits)::DOUBLE / SUM(ab) AS hit_rate FROM batting
           WHERE year BETWEEN 2005 AND 2009 GROUP BY player_id HAVING SUM(ab) >= 40),
f AS (SELECT player_id, SUM(errors) / SUM(g) AS error_rate FROM fielding
      WHERE year BETWEEN 2005 AND 2009 GROUP BY player_id HAVING SUM(g) >= 20),
j AS (SELECT b.player_id, hit_rate, error_rate, hit_rate - error_rate AS net_rate
      FROM b JOIN f ON b.player_id = f.player_id WHERE hit_rate - error_rate IS NOT NULL)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY net_rate DESC, player_id) AS INTEGER) AS position
FROM j ORDER BY net_rate DESC, player_id LIMIT 3
"""


def top_birthplaces(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top birthplaces by doubles plus triples; stores ``birthplace_extra_bases``."""
    batting = _t(spark, base_dir, "batting", "player_id", "doubles", "triples")
    people = _t(spark, base_dir, "people", "player_id", "birth_city", "birth_state")
    totals = store_table(lb.place_extra_bases(batting, people), "birthplace_extra_bases")
    return lb.top_birthplaces(totals, k)


TOP_BIRTHPLACES_SQL = """
WITH j AS (SELECT p.birth_city, p.birth_state, b.doubles, b.triples FROM batting b JOIN people p
           ON b.player_id = p.player_id
           WHERE trim(coalesce(p.birth_city, ''), ' \t\r\n') <> '' AND trim(coalesce(p.birth_state, ''), ' \t\r\n') <> ''),
t AS (SELECT birth_city || '/' || birth_state AS place, CAST(SUM(doubles) + SUM(triples) AS BIGINT) AS total
      FROM j GROUP BY birth_city, birth_state)
SELECT place, total, CAST(ROW_NUMBER() OVER (ORDER BY total DESC, place) AS INTEGER) AS position
FROM t WHERE total IS NOT NULL ORDER BY total DESC, place LIMIT 5
"""


def worst_birth_cohort(spark: SparkSession, base_dir: str, min_players: int = 5, min_ab: int = 101) -> DataFrame:
    """Lowest pooled average cohort; stores ``player_batting_sums`` and ``birth_cohort_totals``."""
    sums = store_table(
        lb.player_batting_sums(_t(spark, base_dir, "batting", "player_id", "ab", "hits")), "player_batting_sums"
    )
    people = _t(spark, base_dir, "people", "player_id", "birth_month", "birth_state")
    cohorts = store_table(lb.birth_cohorts(sums, people), "birth_cohort_totals")
    return lb.worst_birth_cohort(cohorts, min_players, min_ab)


WORST_BIRTH_COHORT_SQL = """
WITH s AS (SELECT player_id, SUM(ab) AS ab_sum, SUM(hits) AS hits_sum FROM batting GROUP BY player_id),
c AS (SELECT p.birth_month, p.birth_state, COUNT(*) AS players, CAST(SUM(ab_sum) AS BIGINT) AS ab_total,
             CAST(SUM(hits_sum) AS BIGINT) AS hits_total
      FROM s JOIN people p ON s.player_id = p.player_id
      WHERE p.birth_month IS NOT NULL AND trim(coalesce(p.birth_state, ''), ' \t\r\n') <> ''
      GROUP BY 1, 2),
q AS (SELECT CAST(birth_month AS VARCHAR) || '/' || birth_state AS label, players, ab_total, hits_total,
             hits_total::DOUBLE / ab_total AS rate
      FROM c WHERE players >= 5 AND ab_total >= 101)
SELECT * FROM q WHERE rate IS NOT NULL ORDER BY rate, label LIMIT 1
"""


def heaviest_triple_hitter(spark: SparkSession, base_dir: str, year: int = 2005, over: int = 5) -> DataFrame:
    """Heaviest players among single rows with many triples; stores ``triple_hitters``."""
    batting = _t(spark, base_dir, "batting", "player_id", "year", "triples")
    people = _t(spark, base_dir, "people", "player_id", "weight")
    candidates = store_table(lb.triple_hitters(batting, people, year, over), "triple_hitters")
    return lb.most(candidates, "weight").select("player_id", "weight")


HEAVIEST_TRIPLE_HITTER_SQL = """
WITH c AS (SELECT b.player_id, p.weight FROM batting b JOIN people p ON b.player_id = p.player_id
           WHERE b.year = 2005 AND b.triples > 5)
SELECT player_id, weight FROM c WHERE weight = (SELECT MAX(weight) FROM c)
"""


def most_teams_in_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player-years with the most team rows; stores ``player_season_teams``."""
    counts = store_table(
        lb.teams_per_season(_t(spark, base_dir, "batting", "player_id", "year", "team_id")), "player_season_teams"
    )
    return lb.most(counts, "teams")


MOST_TEAMS_IN_SEASON_SQL = """
WITH c AS (SELECT player_id, year, COUNT(team_id) AS teams FROM batting GROUP BY 1, 2)
SELECT * FROM c WHERE teams = (SELECT MAX(teams) FROM c)
"""


def most_distinct_teams_in_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player-seasons with the most different teams."""
    counts = lb.teams_per_season(_t(spark, base_dir, "batting", "player_id", "year", "team_id"), distinct=True)
    return lb.most(counts, "teams")


MOST_DISTINCT_TEAMS_IN_SEASON_SQL = """
WITH c AS (SELECT player_id, year, COUNT(DISTINCT team_id) AS teams FROM batting GROUP BY 1, 2)
SELECT * FROM c WHERE teams = (SELECT MAX(teams) FROM c)
"""


def extra_base_leader(spark: SparkSession, base_dir: str, years=(1980, 1989)) -> DataFrame:
    """Most extra-base hits over complete rows; stores ``extra_base_totals``."""
    batting = _t(spark, base_dir, "batting", "player_id", "year", "doubles", "triples", "homeruns")
    totals = store_table(lb.extra_base_totals(batting, years, nulls="row"), "extra_base_totals")
    return lb.most(totals, "total")


EXTRA_BASE_LEADER_SQL = """
WITH t AS (SELECT player_id, CAST(SUM(doubles + triples + homeruns) AS BIGINT) AS total FROM batting
           WHERE year BETWEEN 1980 AND 1989 GROUP BY player_id)
SELECT * FROM t WHERE total = (SELECT MAX(total) FROM t)
"""


def extra_base_leader_column_sums(spark: SparkSession, base_dir: str, years=(1980, 1989)) -> DataFrame:
    """Most doubles + triples + home runs in the 1980s, adding every known value."""
    batting = _t(spark, base_dir, "batting", "player_id", "year", "doubles", "triples", "homeruns")
    return lb.most(lb.extra_base_totals(batting, years, nulls="column"), "total")


EXTRA_BASE_LEADER_COLUMN_SUMS_SQL = """
WITH t AS (SELECT player_id,
             CASE WHEN COUNT(doubles) + COUNT(triples) + COUNT(homeruns) = 0 THEN NULL
                  ELSE CAST(coalesce(SUM(doubles), 0) + coalesce(SUM(triples), 0) + coalesce(SUM(homeruns), 0) AS BIGINT)
             END AS total
           FROM batting WHERE year BETWEEN 1980 AND 1989 GROUP BY player_id)
SELECT * FROM t WHERE total = (SELECT MAX(total) FROM t)
"""


def cohort_hits_leader(spark: SparkSession, base_dir: str, birth_month: int = 10, death_year: int = 2011,
                       bats: str = "R") -> DataFrame:
    """Most career hits within a cohort; stores ``cohort_hits``."""
    batting = _t(spark, base_dir, "batting", "player_id", "hits")
    people = _t(spark, base_dir, "people", "player_id", "birth_month", "death_year", "bats")
    totals = store_table(lb.cohort_hits(batting, people, birth_month, death_year, bats), "cohort_hits")
    return lb.most(totals, "total_hits")


COHORT_HITS_LEADER_SQL = """
WITH t AS (SELECT b.player_id, CAST(SUM(b.hits) AS BIGINT) AS total_hits FROM batting b
           WHERE b.player_id IN (SELECT player_id FROM people WHERE birth_month = 10 AND death_year = 2011 AND bats = 'R')
           GROUP BY b.player_id)
SELECT * FROM t WHERE total_hits = (SELECT MAX(total_hits) FROM t)
"""


def median_season_at_bats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-season median of at-bats per batting row (even counts truncate)."""
    batting = _t(spark, base_dir, "batting", "year", "ab")
    return exact_median(batting, "ab", by=["year"], out="median_ab")


MEDIAN_SEASON_AT_BATS_SQL = """
WITH v AS (SELECT year, ab, ROW_NUMBER() OVER (PARTITION BY year ORDER BY ab) AS pos,
                  COUNT(*) OVER (PARTITION BY year) AS n FROM batting WHERE ab IS NOT NULL)
SELECT year, n AS n_values,
  CAST(trunc((MIN(ab) FILTER (WHERE pos = (n + 1) // 2) + MIN(ab) FILTER (WHERE pos = n // 2 + 1))::DOUBLE / 2) AS BIGINT)
    AS median_ab
FROM v GROUP BY year, n
"""


def approx_median_season_at_bats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate per-season median of at-bats (rank error well under 1%)."""
    batting = _t(spark, base_dir, "batting", "year", "ab")
    return approx_median(batting, "ab", by=["year"], out="approx_median_ab")


def weighted_batting_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """0.4 * hits + 0.5 * home runs + 0.2 * walks per player-season."""
    batting = _t(spark, base_dir, "batting", "player_id", "year", "hits", "homeruns", "walks")
    return lb.weighted_batting_score(batting)


WEIGHTED_BATTING_SCORE_SQL = """
SELECT player_id, year, SUM(hits) AS hits, SUM(homeruns) AS homeruns, SUM(walks) AS walks,
       0.4 * SUM(hits) + 0.5 * SUM(homeruns) + 0.2 * SUM(walks) AS score
FROM batting GROUP BY player_id, year
"""


def batting_aging_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the hit rate changes from one age to the next, over players with two seasons in a row."""
    return lb.batting_aging_curve(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "people"))


BATTING_AGING_CURVE_SQL = """
WITH s AS (SELECT player_id, year, SUM(ab) AS ab, SUM(hits) AS hits FROM batting GROUP BY 1, 2
           HAVING SUM(ab) >= 40 AND SUM(hits) IS NOT NULL)
SELECT CAST(a.year - p.birth_year AS INTEGER) AS age, COUNT(*) AS pairs, SUM(a.hits) / SUM(a.ab) AS rate_before,
       SUM(b.hits) / SUM(b.ab) AS rate_after, SUM(b.hits) / SUM(b.ab) - SUM(a.hits) / SUM(a.ab) AS change
FROM s a JOIN s b ON a.player_id = b.player_id AND b.year = a.year + 1
JOIN people p ON p.player_id = a.player_id WHERE p.birth_year IS NOT NULL GROUP BY 1
"""


def teammate_chain(spark: SparkSession, base_dir: str, start: str | None = None) -> DataFrame:
    """How many teammates of teammates link each player to ``start``, by default the one with the most career at-bats."""
    batting = _t(spark, base_dir, "batting", "player_id", "year", "team_id", "ab")
    return tm.teammate_chain(batting, start or tm.most_at_bats(batting))
