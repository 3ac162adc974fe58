"""Gaps, phrase search and change impact against their DuckDB statements and small cases."""

from __future__ import annotations

import pytest

from marquee.plans import editorial, editorial_sql
from marquee.sources.tables import CATALOG_SCHEMA, read_catalog, read_changes, read_rating_codes
from tests.compare import assert_same_bag


@pytest.mark.parametrize("job", ["concept_gaps", "title_search_index", "catalog_change_impact", "concept_backtest"])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same_bag(getattr(editorial, f"{job}_job")(spark, tables_dir), tables_dir, getattr(editorial_sql, f"{job.upper()}_SQL"))


def titles(spark, rows):
    """Catalog rows from (show_id, type, country, listed_in, description)."""
    return spark.createDataFrame([(i, t, None, None, None, c, None, None, None, None, g, d) for i, t, c, g, d in rows], CATALOG_SCHEMA)


def test_gap_of_a_combination_no_title_has(spark):
    rows = [(f"s{i}", "Movie", "Peru" if i < 6 else "Chad", "Drama" if i < 6 else "Comedy", None) for i in range(10)]
    got = editorial.concept_gaps(titles(spark, rows)).collect()
    assert [(r.rank, r.genre, r.country, r.titles, r.expected, r.gap) for r in got] == [
        (1, "Comedy", "Peru", 0, 2.4, 2.4), (2, "Drama", "Chad", 0, 2.4, 2.4)]


def test_phrases_inside_each_other(spark):
    rows = [("a", None, None, None, "the last secret, the last secret"), ("a", None, None, None, "a secret"), ("b", None, None, None, "Secret"),
            (" ", None, None, None, "secret"), ("c", None, None, None, None)]
    got = editorial.title_search_index(titles(spark, rows), ["secret", "last secret", "secret", "x" * 9]).collect()
    assert sorted(map(tuple, got)) == [("last secret", "a", 1, 2), ("secret", "a", 2, 2)]
    assert editorial.title_search_index(titles(spark, rows), []).count() == 0


def test_impact_of_equal_and_swapped_instants(spark, small_dir):
    tables = [read(spark, small_dir) for read in (read_catalog, read_changes, read_rating_codes)]
    early, late = "2026-03-01 00:00:00", "2026-09-01 00:00:00"
    there = {r.type + r.field: r for r in editorial.change_impact(*tables, early, late).collect()}
    back = {r.type + r.field: r for r in editorial.change_impact(*tables, late, early).collect()}
    assert len(there) == 14 and all((r.before, r.support_before) == (back[k].after, back[k].support_after) for k, r in there.items())
    assert not any(r.changed for r in editorial.change_impact(*tables, late, late).collect())


def test_backtest_learns_from_earlier_years_only(spark, small_dir):
    rows = [("a", "Movie", "Peru", "Drama", "2001", "90 min"), ("b", "Movie", "Peru", "Drama, Comedy", "2003", "100 min"),
            ("c", "Movie", "Chad", "Comedy", "2003", None), ("d", "Movie", None, "Comedy", "2004", "1 min"), ("e", "Movie", "Peru", "Drama", "soon", "5 min")]
    table = spark.createDataFrame([(i, t, None, None, None, c, None, y, "PG", d, g, None) for i, t, c, g, y, d in rows], CATALOG_SCHEMA)
    got = sorted(map(tuple, editorial.concept_backtest(table, read_rating_codes(spark, small_dir)).collect()))
    assert got == [("Movie", 2001, "International Movies", "United States", "TV-MA", 0, 1, 0, 0, 0, 0, 90),
                   ("Movie", 2003, "Drama", "Peru", "PG", 90, 2, 1, 1, 2, 1, 100),
                   ("Movie", 2004, "Comedy", "Peru", "PG", 95, 1, 1, 0, 1, 0, 1)]
