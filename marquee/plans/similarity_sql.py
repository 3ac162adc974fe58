"""DuckDB statement of the related-titles ranking (views catalog_titles)."""

from marquee.plans.breakdowns_sql import SEG
from marquee.plans.sqlparts import tokens

SIMILAR_TITLES_SQL = f"""
WITH i AS (SELECT show_id, type, list_sort(list_distinct(flatten(list(COALESCE({tokens('listed_in')}, []))))) AS g
           FROM {SEG} GROUP BY show_id, type),
items AS (SELECT * FROM i WHERE len(g) > 0),
k AS (SELECT show_id, type, unnest(g) AS genre FROM items),
p AS (SELECT DISTINCT a.show_id, a.type, b.show_id AS other FROM k a JOIN k b
      ON a.type = b.type AND a.genre = b.genre AND a.show_id <> b.show_id),
s AS (SELECT p.show_id, p.type, p.other,
             len(list_intersect(x.g, y.g)) / len(list_distinct(list_concat(x.g, y.g))) AS jaccard
      FROM p JOIN items x ON x.show_id = p.show_id AND x.type = p.type
             JOIN items y ON y.show_id = p.other AND y.type = p.type),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY show_id, type ORDER BY jaccard DESC, other) AS INTEGER) AS rank FROM s)
SELECT show_id, type, other AS similar_show_id, jaccard, rank FROM r WHERE rank <= 5
"""
