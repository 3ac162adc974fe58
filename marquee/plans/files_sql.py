"""DuckDB statements of what the file jobs return (views catalog_titles, rating_codes)."""

from marquee.plans.quality_sql import CATALOG_TYPED_SQL
from marquee.plans.sqlparts import VALID
from marquee.sources.tables import CATALOG_COLUMNS

CATALOG_CSV_EXPORT_SQL = f"SELECT {', '.join(CATALOG_COLUMNS)} FROM catalog_titles WHERE {VALID}"

CATALOG_PARTITIONED_WRITE_SQL = f"""
SELECT *, CAST(release_year - release_year % 10 AS INTEGER) AS decade FROM ({CATALOG_TYPED_SQL})
"""
