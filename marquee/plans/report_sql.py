"""DuckDB statements of what the segment report's queries return.

Tables are read as views named after the tables (catalog_titles,
rating_codes).  Used by the tests to check the Spark plans.
"""

from marquee.plans.sqlparts import CODES, VALID, first_int, half_even, strict_int, tokens, two_decimals

TYPE_COUNTS_SQL = f"""
SELECT type, count(*) AS count FROM catalog_titles WHERE {VALID}
GROUP BY type ORDER BY count DESC, type ASC NULLS FIRST LIMIT 20
"""


def _top_tokens(seg: str, col: str, out: str) -> str:
    return f"""
SELECT {out}, count(*) AS count FROM (
  SELECT unnest({tokens(col)}) AS {out} FROM catalog_titles WHERE {VALID} AND type = '{seg}')
GROUP BY {out} ORDER BY count DESC, {out} ASC LIMIT 10
"""


def _top_ratings(seg: str) -> str:
    return f"""
SELECT rating, count(*) AS count FROM catalog_titles
WHERE {VALID} AND type = '{seg}' AND rating IN (SELECT code FROM {CODES})
GROUP BY rating ORDER BY count DESC, rating ASC LIMIT 10
"""


def _mean(seg: str) -> str:
    return f"""
SELECT avg_exact, CASE WHEN avg_exact IS NULL THEN NULL ELSE {two_decimals('avg_exact')} END AS avg_text,
       {half_even('avg_exact')} AS avg_rounded
FROM (SELECT avg({first_int('duration')}) AS avg_exact FROM catalog_titles
      WHERE {VALID} AND type = '{seg}')
"""


MOVIE_TOP_GENRES_SQL = _top_tokens("Movie", "listed_in", "genre")
MOVIE_TOP_COUNTRIES_SQL = _top_tokens("Movie", "country", "country")
MOVIE_TOP_RATINGS_SQL = _top_ratings("Movie")
MOVIE_AVG_DURATION_SQL = _mean("Movie")
SERIES_TOP_GENRES_SQL = _top_tokens("TV Show", "listed_in", "genre")
SERIES_TOP_COUNTRIES_SQL = _top_tokens("TV Show", "country", "country")
SERIES_TOP_RATINGS_SQL = _top_ratings("TV Show")
SERIES_AVG_SEASONS_SQL = _mean("TV Show")

_SEGMENT_ROWS = f"SELECT * FROM catalog_titles WHERE {VALID} AND type IN ('Movie', 'TV Show')"

ATTRIBUTE_FREQUENCIES_SQL = f"""
WITH seg AS ({_SEGMENT_ROWS}),
pairs AS (
  SELECT type, 'genre' AS attribute, unnest({tokens('listed_in')}) AS value FROM seg
  UNION ALL
  SELECT type, 'country', unnest({tokens('country')}) FROM seg
  UNION ALL
  SELECT type, 'rating', rating FROM seg WHERE rating IN (SELECT code FROM {CODES})),
counts AS (SELECT type, attribute, value, count(*) AS count FROM pairs GROUP BY ALL)
SELECT type, attribute, value, count,
       CAST(row_number() OVER (PARTITION BY type, attribute ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counts
"""

_SETTINGS = """(VALUES ('Movie', 'International Movies', 'United States', 'TV-MA', 'Sombras em '),
                  ('TV Show', 'International TV Shows', 'United States', 'TV-MA', 'Conexões em '))
               AS s(type, default_genre, default_country, default_rating, concept_prefix)"""

SEGMENT_PROFILES_SQL = f"""
WITH freq AS ({ATTRIBUTE_FREQUENCIES_SQL}),
heads AS (SELECT type,
                 max(CASE WHEN attribute = 'genre' THEN value END) AS genre,
                 max(CASE WHEN attribute = 'country' THEN value END) AS country,
                 max(CASE WHEN attribute = 'rating' THEN value END) AS rating
          FROM freq WHERE rank = 1 GROUP BY type),
means AS (SELECT type, avg({first_int('duration')}) AS avg_length FROM ({_SEGMENT_ROWS}) GROUP BY type)
SELECT s.type, COALESCE(h.genre, s.default_genre) AS genre,
       COALESCE(h.country, s.default_country) AS country,
       COALESCE(h.rating, s.default_rating) AS rating,
       {half_even('m.avg_length')} AS typical_length
FROM {_SETTINGS} LEFT JOIN heads h ON h.type = s.type LEFT JOIN means m ON m.type = s.type
"""


def _concept(seg: str, prefix: str) -> str:
    return f"""
SELECT '{prefix}' || country AS title, type, genre, country, typical_length, rating,
       2025 AS release_year
FROM ({SEGMENT_PROFILES_SQL}) WHERE type = '{seg}'
"""


MOVIE_CONCEPT_SQL = _concept("Movie", "Sombras em ")
SERIES_CONCEPT_SQL = _concept("TV Show", "Conexões em ")

PROFILE_MATCHES_SQL = f"""
WITH p AS ({SEGMENT_PROFILES_SQL})
SELECT t.show_id, t.type, t.title, t.country, t.listed_in, t.rating, t.duration, t.release_year,
       {strict_int('t.release_year')} AS release_year_int
FROM ({_SEGMENT_ROWS}) t JOIN p ON t.type = p.type
 AND contains(t.listed_in, p.genre) AND contains(t.country, p.country) AND t.rating = p.rating
"""

_PICKS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY release_year_int DESC NULLS LAST,
           show_id ASC NULLS FIRST, title ASC NULLS FIRST, country ASC NULLS FIRST,
           listed_in ASC NULLS FIRST, rating ASC NULLS FIRST, duration ASC NULLS FIRST) AS rn
  FROM ({PROFILE_MATCHES_SQL})) WHERE rn = 1
"""


def _recommendation(seg: str) -> str:
    return f"""
SELECT show_id, title, type, country, listed_in, rating, duration, release_year_int AS release_year
FROM ({_PICKS}) WHERE type = '{seg}'
"""


MOVIE_RECOMMENDATION_SQL = _recommendation("Movie")
SERIES_RECOMMENDATION_SQL = _recommendation("TV Show")

SEGMENT_REPORT_SQL = f"""
WITH p AS ({SEGMENT_PROFILES_SQL}), k AS ({_PICKS})
SELECT p.type, p.genre, p.country, p.rating, p.typical_length,
       CASE p.type WHEN 'Movie' THEN 'Sombras em ' ELSE 'Conexões em ' END || p.country AS concept_title,
       k.show_id AS pick_show_id, k.title AS pick_title, k.release_year_int AS pick_release_year
FROM p LEFT JOIN k ON k.type = p.type
"""
