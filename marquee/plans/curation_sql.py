"""DuckDB statements of what the curation jobs return, over the views catalog_titles and rating_codes."""

from marquee.plans.curation import ROLES
from marquee.plans.sqlparts import VALID, tokens
from marquee.sources.tables import CATALOG_COLUMNS

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def _stripped(col: str) -> str:
    return f"trim({col}, ' ' || chr(160) || chr(9))"


def _folded(col: str) -> str:
    return f"translate({_stripped(col)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _length(text: str, units: str = "min|Season|Seasons") -> str:
    return f"COALESCE(regexp_full_match({text}, '[0-9]+ ({units})'), false)"


_OTHERS = ", ".join(c for c in CATALOG_COLUMNS if c not in ("type", "rating", "duration"))

CATALOG_REPAIR_SQL = f"""
WITH a AS (SELECT *, COALESCE({_stripped('duration')} = '', true) AND {_length(_stripped('rating'))} AS moved
           FROM catalog_titles WHERE {VALID}),
b AS (SELECT {_OTHERS}, type AS type0, rating AS rating0, duration AS duration0,
             CASE WHEN moved THEN {_stripped('rating')} ELSE duration END AS duration, CASE WHEN NOT moved THEN rating END AS r FROM a),
c AS (SELECT *, COALESCE((SELECT min(k.rating) FROM rating_codes k WHERE {_folded('k.rating')} = {_folded('r')}), r) AS rating,
             CASE WHEN {_folded('type0')} = 'movie' THEN 'Movie' WHEN {_folded('type0')} = 'tv show' THEN 'TV Show'
                  WHEN {_length('duration', 'min')} THEN 'Movie' WHEN {_length('duration')} THEN 'TV Show' ELSE type0 END AS type FROM b)
SELECT {', '.join(CATALOG_COLUMNS)},
       list_filter([CASE WHEN type IS DISTINCT FROM type0 THEN 'type' END, CASE WHEN rating IS DISTINCT FROM rating0 THEN 'rating' END,
                    CASE WHEN duration IS DISTINCT FROM duration0 THEN 'duration' END], lambda x: x IS NOT NULL) AS repairs
FROM c
"""


def _filled(col: str) -> str:
    return f"CASE WHEN length(trim({col}, ' ')) > 0 THEN {col} END"


_ADDED = (f"CASE WHEN regexp_full_match(trim(date_added, ' '), '({_MONTHS}) [1-9][0-9]?, [0-9]{{4}}') "
          "THEN CAST(try_strptime(trim(date_added, ' '), '%B %-d, %Y') AS DATE) END")
_FIRST = ", ".join(f"first({_filled(c)} ORDER BY place) FILTER (WHERE {_filled(c)} IS NOT NULL AND type IS NOT DISTINCT FROM lead) AS {c}"
                   for c in CATALOG_COLUMNS[1:])
_CONFLICTS = ", ".join(f"CASE WHEN count(DISTINCT {_filled(c)}) > 1 THEN '{c}' END" for c in CATALOG_COLUMNS)

CATALOG_MASTER_RECORDS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY {_ADDED} DESC NULLS LAST,
                                        {', '.join(f'{c} ASC NULLS LAST' for c in CATALOG_COLUMNS)}) AS place
           FROM catalog_titles WHERE {VALID}),
l AS (SELECT o.*, h.type AS lead FROM o JOIN (SELECT show_id, type FROM o WHERE place = 1) h USING (show_id))
SELECT show_id, {_FIRST}, count(*) AS delivered, list_filter([{_CONFLICTS}], lambda x: x IS NOT NULL) AS conflicts
FROM l GROUP BY show_id
"""

_PLACES = " UNION ALL ".join(
    f"SELECT show_id, '{role}' AS role, '{kind}' AS kind, unnest({tokens(role)}) AS name, generate_subscripts({tokens(role)}, 1) AS position "
    f"FROM catalog_titles WHERE {VALID}" for role, kind in ROLES.items())

# Without the keys, whose values are free.
CATALOG_LINKED_TABLES_SQL = f"""
SELECT show_id, role, kind, name, CAST(min(position) AS INTEGER) AS position FROM ({_PLACES}) GROUP BY show_id, role, kind, name
"""
