"""DuckDB statements of what the change-feed jobs return (views catalog_titles, catalog_changes, rating_codes)."""

from marquee.plans.sqlparts import VALID
from marquee.sources.tables import CHANGE_COLUMNS, MERGED_COLUMNS

_CHANGES = ", ".join(CHANGE_COLUMNS)
_MERGED = ", ".join(MERGED_COLUMNS)
DEDUP = f"(SELECT DISTINCT ON (change_id) {_CHANGES} FROM catalog_changes)"

CHANGE_FEED_DEDUP_SQL = f"SELECT * FROM {DEDUP}"

CHANGE_FEED_VALIDATION_SQL = f"""
SELECT change_id, show_id, op,
  list_filter([
    CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op' END,
    CASE WHEN length(trim(show_id, ' ')) = 0 THEN 'blank_id' END,
    CASE WHEN op = 'upsert' AND (type IS NULL OR type NOT IN ('Movie', 'TV Show')) THEN 'bad_type' END,
    CASE WHEN op = 'upsert' AND rating IS NOT NULL AND rating NOT IN (SELECT rating FROM rating_codes) THEN 'bad_rating' END,
    CASE WHEN op = 'upsert' AND release_year IS NOT NULL AND NOT regexp_full_match(release_year, '[0-9]+') THEN 'bad_year' END
  ], lambda r: r IS NOT NULL) AS reasons
FROM {DEDUP}
"""
CHANGE_FEED_VALIDATION_SQL = f"SELECT *, len(reasons) = 0 AS accepted FROM ({CHANGE_FEED_VALIDATION_SQL})"


def merged(changes_filter: str = "true") -> str:
    return f"""
WITH base AS (SELECT {_MERGED} FROM catalog_titles WHERE {VALID}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM catalog_changes WHERE {changes_filter}) WHERE rn = 1)
SELECT {_MERGED} FROM base WHERE show_id NOT IN (SELECT show_id FROM w)
UNION ALL
SELECT {_MERGED} FROM w WHERE op = 'upsert'
"""


CATALOG_APPLY_CHANGES_SQL = merged()
CATALOG_SNAPSHOT_AS_OF_SQL = merged("changed_at <= TIMESTAMP '2026-07-01 00:00:00'")

CATALOG_HISTORY_VERSIONS_SQL = f"""
SELECT change_id, show_id, op, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) IS NULL AS is_current,
       type, title, rating
FROM {DEDUP}
"""

LATE_CHANGES_SQL = f"""
SELECT change_id, show_id, op, changed_at, ingested_at,
       CAST(floor(epoch_us(ingested_at) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM {DEDUP} WHERE epoch_us(ingested_at) - epoch_us(changed_at) > CAST(3600 AS BIGINT) * 1000000
"""

EDIT_SESSIONS_SQL = f"""
WITH o AS (SELECT show_id, changed_at, op,
                  lag(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS prev,
                  change_id FROM {DEDUP}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR changed_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS sid FROM o)
SELECT show_id, min(changed_at) AS session_start, max(changed_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS changes, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM s GROUP BY show_id, sid
"""

BUSIEST_TITLES_SQL = f"""
SELECT show_id, count(*) AS changes, min(changed_at) AS first_change, max(changed_at) AS last_change,
       CAST(row_number() OVER (ORDER BY count(*) DESC, show_id) AS INTEGER) AS rank
FROM {DEDUP} GROUP BY show_id ORDER BY rank LIMIT 20
"""

_FIELDS = ["type", "title", "country", "release_year", "rating", "duration", "listed_in"]

FIELD_CHANGE_COUNTS_SQL = "WITH p AS (SELECT *, " + ", ".join(
    f"lag({c}) OVER w AS p_{c}" for c in _FIELDS) + ", row_number() OVER w AS rn " + \
    f"FROM {DEDUP} WHERE op = 'upsert' WINDOW w AS (PARTITION BY show_id ORDER BY changed_at, change_id))\n" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS field, count(*) FILTER (WHERE rn > 1) AS compared, "
        f"count(*) FILTER (WHERE rn > 1 AND {c} IS DISTINCT FROM p_{c}) AS changed FROM p" for c in _FIELDS)

NEW_TITLES_FROM_FEED_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn,
                                 min(changed_at) OVER (PARTITION BY show_id) AS first_seen FROM catalog_changes)
           WHERE rn = 1)
SELECT show_id, first_seen, type, title, rating FROM w
WHERE op = 'upsert' AND show_id NOT IN (SELECT show_id FROM catalog_titles WHERE {VALID})
"""


def _report_after_changes() -> str:
    from marquee.plans.report_sql import SEGMENT_REPORT_SQL

    body = SEGMENT_REPORT_SQL.replace("catalog_titles", "merged_catalog")
    return f"WITH merged_catalog AS ({merged()}) SELECT * FROM ({body})"


REPORT_AFTER_CHANGES_SQL = _report_after_changes()


def _catalog_of_each_day(known: str) -> str:
    """Per day, type and title that has changes: its rows in the catalog of that day, from the changes that were ``known``."""
    return f"""(
WITH w AS (SELECT day, c.* FROM days JOIN catalog_changes c ON {known}
           QUALIFY row_number() OVER (PARTITION BY day, show_id ORDER BY changed_at DESC, change_id DESC) = 1),
r AS (SELECT day, {_MERGED} FROM w WHERE op = 'upsert'
      UNION ALL SELECT day, {_MERGED} FROM days CROSS JOIN touched t WHERE NOT EXISTS (FROM w WHERE w.day = days.day AND w.show_id = t.show_id))
SELECT day, type, show_id, count(*) AS n, list_sort(list(CAST(({_MERGED}) AS VARCHAR))) AS bag FROM r GROUP BY day, type, show_id)"""


CATALOG_DAILY_RESTATEMENT_SQL = f"""
WITH days AS (SELECT CAST(unnest(range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
base AS (SELECT {_MERGED}, show_id IN (SELECT show_id FROM catalog_changes) AS changes FROM catalog_titles WHERE {VALID}),
touched AS (SELECT * FROM base WHERE changes),
a AS {_catalog_of_each_day("changed_at < day + 1 AND ingested_at < day + 1")},
b AS {_catalog_of_each_day("changed_at < day + 1")},
d AS (SELECT day, type, sum(COALESCE(a.n, 0)) AS reported, sum(COALESCE(b.n, 0)) AS restated,
             count(*) FILTER (WHERE a.bag IS DISTINCT FROM b.bag) AS misreported
      FROM a FULL JOIN b USING (day, type, show_id) GROUP BY day, type),
s AS (SELECT type, (SELECT count(*) FROM base WHERE base.type = k.type AND NOT changes) AS n FROM (VALUES ('Movie'), ('TV Show')) k(type))
SELECT day, type, CAST(n + COALESCE(reported, 0) AS BIGINT) AS reported, CAST(n + COALESCE(restated, 0) AS BIGINT) AS restated,
       COALESCE(misreported, 0) AS misreported
FROM days CROSS JOIN s LEFT JOIN d USING (day, type)
"""
