"""DuckDB statements of what the data-quality jobs return (views catalog_titles, rating_codes)."""

from marquee.plans.sqlparts import CODES, VALID, first_int, strict_int, tokens
from marquee.sources.tables import CATALOG_COLUMNS
_ALL = ", ".join(CATALOG_COLUMNS)

CATALOG_CLEAN_LOAD_SQL = f"SELECT {_ALL} FROM catalog_titles WHERE {VALID}"

CATALOG_TYPED_SQL = f"""
SELECT show_id, type, title, rating, rating IS NOT NULL AND rating IN (SELECT code FROM {CODES}) AS rating_valid,
       COALESCE({tokens('listed_in')}, []) AS genres, COALESCE({tokens('country')}, []) AS countries,
       {first_int('duration')} AS length, {strict_int('release_year')} AS release_year
FROM catalog_titles WHERE {VALID}
"""

CATALOG_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND length(trim({c}, ' ')) = 0) AS blanks,
       count(*) FILTER (WHERE {c} IS NOT NULL AND length(trim({c}, ' ')) > 0) AS filled,
       count(DISTINCT {c}) AS distinct_values FROM catalog_titles"""
    for c in CATALOG_COLUMNS)

INVALID_RATING_VALUES_SQL = f"""
SELECT type, rating, count(*) AS count FROM catalog_titles
WHERE {VALID} AND (rating IS NULL OR rating NOT IN (SELECT code FROM {CODES}))
GROUP BY type, rating
"""

UNPARSABLE_LENGTHS_SQL = f"""
SELECT show_id, type, duration, {first_int('duration')} AS parsed FROM catalog_titles
WHERE {VALID} AND type IN ('Movie', 'TV Show') AND NOT COALESCE(
  CASE WHEN type = 'Movie' THEN regexp_full_match(duration, '[0-9]+ min')
       ELSE regexp_full_match(duration, '1 Season|[0-9]+ Seasons') END, false)
"""

UNPARSABLE_YEARS_SQL = f"""
SELECT release_year, count(*) AS count FROM catalog_titles
WHERE {VALID} AND {strict_int('release_year')} IS NULL GROUP BY release_year
"""

UNEXPECTED_TYPES_SQL = f"""
SELECT {_ALL} FROM catalog_titles WHERE {VALID} AND (type IS NULL OR type NOT IN ('Movie', 'TV Show'))
"""

DUPLICATE_SHOW_IDS_SQL = f"""
SELECT show_id, sum(n) AS rows, count(*) AS versions FROM (
  SELECT {_ALL}, count(*) AS n FROM catalog_titles WHERE {VALID} GROUP BY ALL)
GROUP BY show_id HAVING sum(n) >= 2
"""

CATALOG_EXACT_DEDUP_SQL = f"SELECT DISTINCT {_ALL} FROM catalog_titles"

TITLE_TEXT_SEARCH_SQL = f"""
SELECT show_id, type, title, release_year,
       CASE WHEN COALESCE(contains(title, 'Secret'), false) THEN 'title' ELSE 'description' END AS field
FROM catalog_titles
WHERE {VALID} AND (COALESCE(contains(title, 'Secret'), false) OR COALESCE(contains(description, 'Secret'), false))
"""

RATING_TYPE_MISMATCH_SQL = f"""
SELECT t.show_id, t.type, t.title, t.rating, c.applies_to
FROM catalog_titles t JOIN rating_codes c ON t.rating = c.rating
WHERE {VALID.replace('show_id', 't.show_id')} AND t.type IN ('Movie', 'TV Show')
  AND c.applies_to <> 'any' AND c.applies_to <> t.type
"""

LENGTH_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT show_id, title, ({tokens('listed_in')})[1] AS genre, {first_int('duration')} AS length
  FROM catalog_titles WHERE {VALID} AND type = 'Movie'),
m AS (SELECT * FROM r WHERE genre IS NOT NULL AND length IS NOT NULL),
s AS (SELECT genre, count(*) AS n, avg(length) AS genre_mean, stddev_pop(length) AS sd
      FROM m GROUP BY genre HAVING count(*) >= 30 AND stddev_pop(length) > 0)
SELECT m.show_id, m.title, m.genre, m.length, s.genre_mean, (m.length - s.genre_mean) / s.sd AS z
FROM m JOIN s USING (genre) WHERE abs((m.length - s.genre_mean) / s.sd) > 3
"""
