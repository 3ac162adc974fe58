"""DuckDB statements of what the breakdown jobs return (views catalog_titles, rating_codes)."""

from marquee.functions.catalog import MONTH_NAMES
from marquee.plans.sqlparts import CODES, VALID, first_int, half_even, strict_int, tokens

SEG = f"(SELECT * FROM catalog_titles WHERE {VALID} AND type IN ('Movie', 'TV Show'))"
_ADDED_TEXT = "trim(date_added, ' ')"
ADDED = (f"(CASE WHEN regexp_full_match({_ADDED_TEXT}, '({'|'.join(MONTH_NAMES)}) [1-9][0-9]?, [0-9]{{4}}') "
         f"THEN try_strptime({_ADDED_TEXT}, '%B %d, %Y')::DATE END)")


def _distinct(col: str) -> str:
    return f"list_distinct(COALESCE({tokens(col)}, []))"


ADDITIONS_PER_MONTH_SQL = f"""
SELECT type, date_trunc('month', {ADDED})::DATE AS month, count(*) AS titles FROM {SEG} GROUP BY ALL
"""

RELEASE_TO_ADDED_LAG_SQL = f"""
SELECT type, CAST(y - y % 10 AS INTEGER) AS decade, count(*) AS titles, avg(lag) AS mean_lag,
       CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT type, {strict_int('release_year')} AS y, year({ADDED}) - {strict_int('release_year')} AS lag
      FROM {SEG}) WHERE y IS NOT NULL AND lag IS NOT NULL GROUP BY ALL
"""

TITLES_BY_RELEASE_YEAR_SQL = f"""
WITH c AS (SELECT type, {strict_int('release_year')} AS release_year_int, count(*) AS titles FROM {SEG} GROUP BY ALL)
SELECT type, release_year_int, titles,
       CAST(CASE WHEN release_year_int IS NULL THEN titles ELSE
         sum(CASE WHEN release_year_int IS NULL THEN 0 ELSE titles END)
           OVER (PARTITION BY type ORDER BY release_year_int ASC NULLS FIRST) END AS BIGINT) AS cumulative
FROM c
"""

GENRE_TREND_BY_YEAR_SQL = f"""
WITH g AS (SELECT type, {strict_int('release_year')} AS release_year, unnest({tokens('listed_in')}) AS genre
           FROM {SEG} WHERE {strict_int('release_year')} IS NOT NULL),
c AS (SELECT type, release_year, genre, count(*) AS count FROM g GROUP BY ALL),
r AS (SELECT *, count / sum(count) OVER (PARTITION BY type, release_year) AS share,
             CAST(row_number() OVER (PARTITION BY type, release_year ORDER BY count DESC, genre) AS INTEGER) AS rank
      FROM c)
SELECT type, release_year, rank, genre, count, share FROM r WHERE rank <= 3
"""

TOP_GENRES_PER_COUNTRY_SQL = f"""
WITH x AS (SELECT type, unnest({tokens('country')}) AS country, {tokens('listed_in')} AS genres FROM {SEG}),
c AS (SELECT type, country, unnest(genres) AS genre FROM x),
n AS (SELECT type, country, genre, count(*) AS count FROM c GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY type, country ORDER BY count DESC, genre) AS INTEGER) AS rank FROM n)
SELECT type, country, genre, count, rank FROM r WHERE rank <= 5
"""

COUNTRY_TYPE_PIVOT_SQL = f"""
SELECT country, count(*) FILTER (WHERE type = 'Movie') AS movies, count(*) FILTER (WHERE type = 'TV Show') AS series,
       count(*) FILTER (WHERE type IS NULL OR type NOT IN ('Movie', 'TV Show')) AS other, count(*) AS total
FROM (SELECT type, unnest({tokens('country')}) AS country FROM catalog_titles WHERE {VALID}) GROUP BY country
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, type, {_distinct('listed_in')} AS g FROM {SEG}),
u AS (SELECT rid, type, unnest(g) AS genre FROM r)
SELECT a.type, a.genre AS genre_a, b.genre AS genre_b, count(*) AS count
FROM u a JOIN u b ON a.rid = b.rid AND a.genre < b.genre GROUP BY ALL
"""

LENGTH_STATS_BY_GENRE_SQL = f"""
SELECT type, genre, count(*) AS titles, count(length) AS measured, avg(length) AS mean_length,
       min(length) AS min_length, max(length) AS max_length, stddev_samp(length) AS stddev_length
FROM (SELECT type, unnest({_distinct('listed_in')}) AS genre, {first_int('duration')} AS length FROM {SEG})
GROUP BY ALL
"""

MOVIE_LENGTH_HISTOGRAM_SQL = f"""
SELECT type, CAST(CASE WHEN type = 'Movie' THEN l - l % 10 ELSE l END AS INTEGER) AS bin_start, count(*) AS titles
FROM (SELECT type, {first_int('duration')} AS l FROM {SEG}) GROUP BY ALL
"""


def _top_people(column: str, out: str) -> str:
    return f"""
WITH n AS (SELECT type, {out}, count(*) AS count
           FROM (SELECT type, unnest({_distinct(column)}) AS {out} FROM {SEG}) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY count DESC, {out}) AS INTEGER) AS rank FROM n)
SELECT type, {out}, count, rank FROM r WHERE rank <= 20
"""


TOP_DIRECTORS_SQL = _top_people("director", "director")
TOP_CAST_MEMBERS_SQL = _top_people("cast_members", "performer")

DIRECTOR_TITLE_SPAN_SQL = f"""
SELECT director, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) FILTER (WHERE type = 'Movie') AS movies,
       count(DISTINCT show_id) FILTER (WHERE type = 'TV Show') AS series,
       min(y) AS first_year, max(y) AS last_year
FROM (SELECT unnest({_distinct('director')}) AS director, show_id, type, {strict_int('release_year')} AS y
      FROM catalog_titles WHERE {VALID}) GROUP BY director
"""

RATING_AUDIENCE_MIX_SQL = f"""
WITH c AS (SELECT t.type, COALESCE(r.audience, 'invalid') AS audience, count(*) AS titles
           FROM {SEG} t LEFT JOIN rating_codes r ON t.rating = r.rating GROUP BY ALL)
SELECT type, audience, titles, titles / sum(titles) OVER (PARTITION BY type) AS share FROM c
"""

RATING_ROLLUP_SQL = f"""
SELECT CASE grouping(type, rating) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'total' END AS level,
       type, rating, count(*) AS titles
FROM {SEG} WHERE rating IN (SELECT code FROM {CODES}) GROUP BY ROLLUP (type, rating)
"""

TYPE_DECADE_CUBE_SQL = f"""
SELECT type, decade, rating,
       CAST(grouping(type) AS VARCHAR) || CAST(grouping(decade) AS VARCHAR) || CAST(grouping(rating) AS VARCHAR) AS level,
       count(*) AS titles
FROM (SELECT type, CAST({strict_int('release_year')} - {strict_int('release_year')} % 10 AS INTEGER) AS decade,
             CASE WHEN rating IN (SELECT code FROM {CODES}) THEN rating END AS rating FROM {SEG})
GROUP BY CUBE (type, decade, rating)
"""


def _mode(keys: str, col: str, source: str) -> str:
    return f"""(SELECT {keys}, arg_min(v, (-n, v)) AS {col} FROM (
    SELECT {keys}, v, count(*) AS n FROM {source} WHERE v IS NOT NULL GROUP BY ALL) GROUP BY ALL)"""


_PROFILE_ROWS = f"""(SELECT type, country, listed_in, duration, release_year,
   CASE WHEN rating IN (SELECT code FROM {CODES}) THEN rating END AS vrating FROM {SEG})"""

SEGMENT_PROFILES_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT type, unnest({tokens('country')}) AS country, listed_in, vrating, duration FROM {_PROFILE_ROWS}),
s AS (SELECT type, country, count(*) AS titles, {half_even(f"avg({first_int('duration')})")} AS typical_length
      FROM r GROUP BY ALL),
g AS {_mode('type, country', 'genre', f"(SELECT type, country, unnest({tokens('listed_in')}) AS v FROM r)")},
k AS {_mode('type, country', 'rating', '(SELECT type, country, vrating AS v FROM r)')}
SELECT s.type, s.country, s.titles, g.genre, k.rating, s.typical_length
FROM s LEFT JOIN g USING (type, country) LEFT JOIN k USING (type, country)
"""

DECADE_PROFILES_SQL = f"""
WITH r AS (SELECT type, CAST({strict_int('release_year')} - {strict_int('release_year')} % 10 AS INTEGER) AS decade,
                  country, listed_in, vrating, duration FROM {_PROFILE_ROWS}),
s AS (SELECT type, decade, {half_even(f"avg({first_int('duration')})")} AS typical_length FROM r GROUP BY ALL),
g AS {_mode('type, decade', 'genre', f"(SELECT type, decade, unnest({tokens('listed_in')}) AS v FROM r)")},
c AS {_mode('type, decade', 'country', f"(SELECT type, decade, unnest({tokens('country')}) AS v FROM r)")},
k AS {_mode('type, decade', 'rating', '(SELECT type, decade, vrating AS v FROM r)')}
SELECT s.type, s.decade, g.genre, c.country, k.rating, s.typical_length
FROM s LEFT JOIN g ON g.type = s.type AND g.decade IS NOT DISTINCT FROM s.decade
       LEFT JOIN c ON c.type = s.type AND c.decade IS NOT DISTINCT FROM s.decade
       LEFT JOIN k ON k.type = s.type AND k.decade IS NOT DISTINCT FROM s.decade
"""

NEWEST_TITLE_PER_GENRE_SQL = f"""
WITH r AS (SELECT type, unnest({_distinct('listed_in')}) AS genre, show_id, title,
                  {strict_int('release_year')} AS release_year_int FROM {SEG}),
o AS (SELECT *, row_number() OVER (PARTITION BY type, genre ORDER BY release_year_int DESC NULLS LAST,
                                   show_id ASC NULLS FIRST, title ASC NULLS FIRST) AS rn FROM r)
SELECT type, genre, show_id, title, release_year_int FROM o WHERE rn = 1
"""

NEWEST_TITLE_PER_COUNTRY_SQL = f"""
WITH r AS (SELECT type, unnest({_distinct('country')}) AS country, show_id, title, listed_in,
                  {strict_int('release_year')} AS release_year FROM {SEG}),
o AS (SELECT *, row_number() OVER (PARTITION BY type, country ORDER BY release_year DESC NULLS LAST,
                                   show_id ASC NULLS FIRST, title ASC NULLS FIRST, listed_in ASC NULLS FIRST) AS rn
      FROM r)
SELECT type, country, show_id, title, listed_in, release_year FROM o WHERE rn = 1
"""

LONGEST_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY length DESC, show_id ASC NULLS FIRST, title ASC NULLS FIRST,
                               duration ASC NULLS FIRST) AS INTEGER) AS place, show_id, title, duration, length
FROM (SELECT show_id, title, duration, {first_int('duration')} AS length FROM catalog_titles
      WHERE {VALID} AND type = 'Movie') WHERE length IS NOT NULL
ORDER BY place LIMIT 20
"""

DESCRIPTION_TOP_TERMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, type,
                  list_filter(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}]+'), lambda w: length(w) > 1) AS w
           FROM {SEG} WHERE description IS NOT NULL),
u AS (SELECT rid, type, unnest(w) AS word FROM r),
c AS (SELECT type, word, count(*) AS count, count(DISTINCT rid) AS titles FROM u GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY count DESC, word) AS INTEGER) AS rank FROM c)
SELECT type, rank, word, count, titles FROM k WHERE rank <= 50
"""
