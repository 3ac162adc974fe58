"""DuckDB statements of what the editorial jobs return, over the views catalog_titles, catalog_changes and rating_codes."""

from marquee.plans.editorial import AFTER, BEFORE, PHRASES
from marquee.plans.feed_sql import merged
from marquee.plans.report_sql import ATTRIBUTE_FREQUENCIES_SQL, PROFILE_MATCHES_SQL, SEGMENT_REPORT_SQL
from marquee.plans.sqlparts import CODES, VALID, first_int, half_even, strict_int, tokens

CONCEPT_GAPS_SQL = f"""
WITH r AS (SELECT type, list_distinct({tokens('listed_in')}) AS gs, list_distinct({tokens('country')}) AS cs
           FROM catalog_titles WHERE {VALID} AND type IN ('Movie', 'TV Show')),
k AS (SELECT row_number() OVER () AS id, * FROM r WHERE len(gs) > 0 AND len(cs) > 0),
n AS (SELECT type, count(*) AS n FROM k GROUP BY type),
g AS (SELECT type, genre, count(*) AS genre_titles FROM (SELECT type, unnest(gs) AS genre FROM k) GROUP BY ALL),
c AS (SELECT type, country, count(*) AS country_titles FROM (SELECT type, unnest(cs) AS country FROM k) GROUP BY ALL),
b AS (SELECT type, genre, country, count(*) AS t
      FROM (SELECT type, genre, unnest(cs) AS country FROM (SELECT type, cs, unnest(gs) AS genre FROM k)) GROUP BY ALL),
a AS (SELECT type, genre, country, genre_titles, country_titles, COALESCE(t, 0) AS titles, n,
             genre_titles::HUGEINT * country_titles - COALESCE(t, 0)::HUGEINT * n AS exact
      FROM g JOIN c USING (type) JOIN n USING (type) LEFT JOIN b USING (type, genre, country))
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY exact DESC, genre, country) AS INTEGER) AS rank, genre, country,
       genre_titles, country_titles, titles, genre_titles * country_titles / n AS expected, CAST(exact AS DOUBLE) / n AS gap
FROM a WHERE exact > 0 QUALIFY rank <= 10
"""

TITLE_SEARCH_INDEX_SQL = f"""
WITH m AS (SELECT phrase, show_id, count(*) AS matching_rows
           FROM catalog_titles, (SELECT unnest({list(PHRASES)}) AS phrase)
           WHERE {VALID} AND contains(description, phrase) GROUP BY ALL)
SELECT phrase, show_id, matching_rows, CAST(count(*) OVER (PARTITION BY show_id) AS INTEGER) AS phrases_found FROM m
"""


def _fields_at(instant: str) -> str:
    """type, field, value and support of the report over the catalog at this instant."""
    catalog = merged(f"changed_at <= TIMESTAMP '{instant}'").replace("FROM catalog_titles", "FROM main.catalog_titles")
    top = "(SELECT count FROM f WHERE f.type = r.type AND f.attribute = '{0}' AND f.rank = 1)"
    lengths = f"(SELECT count({first_int('duration')}) FROM catalog_titles t WHERE {VALID} AND t.type = r.type)"
    matches = "(SELECT count(*) FROM m WHERE m.type = r.type)"
    fields = [(a, a, top.format(a)) for a in ("genre", "country", "rating")] + [("typical_length", "typical_length", lengths)]
    fields += [(f, f, matches) for f in ("pick_show_id", "pick_title", "pick_release_year")]
    parts = " UNION ALL ".join(f"SELECT type, '{name}' AS field, CAST({value} AS VARCHAR) AS value, COALESCE({support}, 0) AS support FROM r"
                               for name, value, support in fields)
    return (f"(WITH catalog_titles AS ({catalog}), r AS ({SEGMENT_REPORT_SQL}), f AS ({ATTRIBUTE_FREQUENCIES_SQL}), "
            f"m AS ({PROFILE_MATCHES_SQL}) {parts})")


CATALOG_CHANGE_IMPACT_SQL = f"""
SELECT type, field, a.value AS before, b.value AS after, a.value IS DISTINCT FROM b.value AS changed,
       a.support AS support_before, b.support AS support_after
FROM {_fields_at(BEFORE)} a JOIN {_fields_at(AFTER)} b USING (type, field)
"""

# Counts all earlier rows anew for every year.
CONCEPT_BACKTEST_SQL = f"""
WITH r AS (SELECT *, {strict_int('release_year')} AS y, {first_int('duration')} AS length FROM catalog_titles
           WHERE {VALID} AND type IN ('Movie', 'TV Show') AND {strict_int('release_year')} IS NOT NULL),
g AS (SELECT type, y, {half_even('avg(length)')} AS actual_length FROM r GROUP BY type, y),
p AS (SELECT type, y, 'genre' AS a, unnest({tokens('listed_in')}) AS v FROM r
      UNION ALL SELECT type, y, 'country', unnest({tokens('country')}) FROM r
      UNION ALL SELECT type, y, 'rating', rating FROM r WHERE rating IN (SELECT code FROM {CODES})),
h AS (SELECT g.type, g.y, a, v FROM g JOIN p ON p.type = g.type AND p.y < g.y GROUP BY g.type, g.y, a, v
      QUALIFY row_number() OVER (PARTITION BY g.type, g.y, a ORDER BY count(*) DESC, v) = 1),
f AS (SELECT g.type, g.y, g.actual_length,
             COALESCE((SELECT v FROM h WHERE h.type = g.type AND h.y = g.y AND a = 'genre'),
                      CASE g.type WHEN 'Movie' THEN 'International Movies' ELSE 'International TV Shows' END) AS genre,
             COALESCE((SELECT v FROM h WHERE h.type = g.type AND h.y = g.y AND a = 'country'), 'United States') AS country,
             COALESCE((SELECT v FROM h WHERE h.type = g.type AND h.y = g.y AND a = 'rating'), 'TV-MA') AS rating,
             (SELECT {half_even('avg(length)')} FROM r WHERE r.type = g.type AND r.y < g.y) AS typical_length FROM g)
SELECT f.type, f.y AS release_year, f.genre, f.country, f.rating, f.typical_length, count(*) AS titles,
       count(*) FILTER (WHERE contains(r.listed_in, f.genre)) AS genre_hits, count(*) FILTER (WHERE contains(r.country, f.country)) AS country_hits,
       count(*) FILTER (WHERE r.rating = f.rating) AS rating_hits,
       count(*) FILTER (WHERE contains(r.listed_in, f.genre) AND contains(r.country, f.country) AND r.rating = f.rating) AS hits, f.actual_length
FROM f JOIN r USING (type, y) GROUP BY ALL
"""
