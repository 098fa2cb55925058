"""Friend-graph jobs over ``friend_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenfold.plans import graph as gr
from lumenfold.plans.influence import influence
from lumenfold.sources import cut_lineage, read_table, store_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "friend_lines")


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link table, stored as ``friend_edges`` for the connection jobs."""
    return store_table(gr.friend_edges(_lines(spark, base_dir)), "friend_edges")


_EDGES = r"""
p AS (SELECT TRY_CAST(trim(split_part(line, ':', 1), ' \t\r\n') AS BIGINT) AS person,
             regexp_split_to_array(trim(substr(line, strpos(line, ':') + 1), ' \t\r\n'), '[ \t]+') AS toks
      FROM friend_lines WHERE strpos(line, ':') > 0),
l AS (SELECT person, TRY_CAST(unnest(toks) AS BIGINT) AS friend FROM p WHERE person IS NOT NULL),
e AS (SELECT DISTINCT * FROM (SELECT person AS src, friend AS dst FROM l UNION ALL SELECT friend, person FROM l)
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
m AS (SELECT x.dst AS a, y.dst AS b, COUNT(*) AS mutual FROM e x JOIN e y ON x.src = y.src AND x.dst <> y.dst
      GROUP BY 1, 2)
"""
FRIEND_EDGES_SQL = "WITH " + _EDGES + "SELECT src, dst FROM e"


def mutual_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each ordered pair of people sharing at least one friend, the number of shared friends."""
    edges = cut_lineage(gr.friend_edges(_lines(spark, base_dir)), "friend-edges")
    return gr.mutual_connections(edges)


MUTUAL_CONNECTIONS_SQL = "WITH " + _EDGES + "SELECT a, b, mutual FROM m"


def suggest_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, sorted non-friends sharing 2-3 friends (might) or 4 or more (probably)."""
    lines = _lines(spark, base_dir)
    edges = cut_lineage(gr.friend_edges(lines), "friend-edges")
    return gr.suggest_connections(edges, gr.people(lines))


SUGGEST_CONNECTIONS_SQL = "WITH " + _EDGES + r""",
ids AS (SELECT person AS id FROM p WHERE person IS NOT NULL UNION SELECT friend FROM l WHERE friend IS NOT NULL),
s AS (SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = m.a AND e.dst = m.b))
SELECT ids.id AS person,
  coalesce((SELECT list(b ORDER BY b) FROM s WHERE s.a = ids.id AND mutual BETWEEN 2 AND 3), []::BIGINT[]) AS might,
  coalesce((SELECT list(b ORDER BY b) FROM s WHERE s.a = ids.id AND mutual >= 4), []::BIGINT[]) AS probably
FROM ids
"""


def friend_degree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed, listed-by, mutual and one-sided link counts per person."""
    return gr.friend_degree_report(_lines(spark, base_dir))


FRIEND_DEGREE_REPORT_SQL = "WITH " + _EDGES + r""",
ids AS (SELECT person AS id FROM p WHERE person IS NOT NULL UNION SELECT friend FROM l WHERE friend IS NOT NULL),
f AS (SELECT DISTINCT person AS src, friend AS dst FROM l WHERE friend IS NOT NULL AND friend <> person)
SELECT ids.id AS person,
  (SELECT COUNT(*) FROM f WHERE f.src = ids.id) AS lists,
  (SELECT COUNT(*) FROM f WHERE f.dst = ids.id) AS listed_by,
  (SELECT COUNT(*) FROM e WHERE e.src = ids.id) AS links,
  (SELECT COUNT(*) FROM e WHERE e.src = ids.id AND
     ((NOT EXISTS (SELECT 1 FROM f WHERE f.src = e.src AND f.dst = e.dst)) OR
      (NOT EXISTS (SELECT 1 FROM f WHERE f.src = e.dst AND f.dst = e.src)))) AS one_sided
FROM ids
"""


def influential_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everybody's influence: who is listed by many people, and by influential ones."""
    return influence(_lines(spark, base_dir))
