"""DuckDB statements for the estimate jobs: exact answers they are checked against, and the
exact frequent genre sets (views catalog_titles)."""

from marquee.plans.breakdowns_sql import SEG
from marquee.plans.sqlparts import VALID, first_int, strict_int, tokens

EXACT_DISTINCT_IDS_PER_TYPE_SQL = f"""
SELECT type, count(DISTINCT show_id) AS distinct_ids, count(*) AS rows FROM catalog_titles WHERE {VALID} GROUP BY type
"""

_NAMES = "list_distinct(COALESCE({t}, []))"
EXACT_DISTINCT_PEOPLE_SQL = f"""
SELECT type, decade, role, count(DISTINCT name) AS people FROM (
  SELECT type, CAST({strict_int('release_year')} - {strict_int('release_year')} % 10 AS INTEGER) AS decade,
         'director' AS role, unnest({_NAMES.format(t=tokens('director'))}) AS name FROM {SEG}
  UNION ALL
  SELECT type, CAST({strict_int('release_year')} - {strict_int('release_year')} % 10 AS INTEGER),
         'cast', unnest({_NAMES.format(t=tokens('cast_members'))}) FROM {SEG})
GROUP BY ALL
"""

EXACT_GENRE_COUNTS_SQL = f"""
SELECT type, genre, n, sum(n) OVER (PARTITION BY type) AS total FROM (
  SELECT type, genre, count(*) AS n FROM (SELECT type, unnest({tokens('listed_in')}) AS genre FROM {SEG})
  GROUP BY type, genre)
"""

EXACT_LENGTHS_SQL = f"SELECT type, {first_int('duration')} AS length FROM {SEG} WHERE {first_int('duration')} IS NOT NULL"

FREQUENT_GENRE_SETS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, type, list_distinct(COALESCE({tokens('listed_in')}, [])) AS g FROM {SEG}),
u AS (SELECT rid, type, unnest(g) AS x FROM r),
s AS (SELECT type, [a.x] AS genres, a.rid FROM u a
      UNION ALL SELECT a.type, [a.x, b.x], a.rid FROM u a JOIN u b ON a.rid = b.rid AND a.x < b.x
      UNION ALL SELECT a.type, [a.x, b.x, c.x], a.rid FROM u a JOIN u b ON a.rid = b.rid AND a.x < b.x
                JOIN u c ON c.rid = a.rid AND b.x < c.x),
n AS (SELECT type, count(*) AS rows FROM r GROUP BY type),
c AS (SELECT type, genres, count(*) AS titles FROM s GROUP BY ALL)
SELECT c.type, c.genres, c.titles, c.titles / n.rows AS support FROM c JOIN n USING (type)
WHERE c.titles / n.rows >= 0.005
"""
