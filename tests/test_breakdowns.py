"""Breakdown jobs against DuckDB, plus small hand-made cases."""

from __future__ import annotations

import pytest

from marquee.plans import breakdowns, breakdowns_sql
from marquee.sources.tables import CATALOG_SCHEMA
from tests.compare import assert_same_bag

JOBS = ["additions_per_month", "release_to_added_lag", "titles_by_release_year", "genre_trend_by_year",
        "top_genres_per_country", "country_type_pivot", "genre_pair_counts", "length_stats_by_genre",
        "movie_length_histogram", "top_directors", "top_cast_members", "director_title_span",
        "rating_audience_mix", "rating_rollup", "type_decade_cube", "segment_profiles_by_country",
        "decade_profiles", "newest_title_per_genre", "newest_title_per_country", "longest_movies",
        "description_top_terms"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(breakdowns, f"{name}_job")(spark, tables_dir)
    assert_same_bag(df, tables_dir, getattr(breakdowns_sql, f"{name.upper()}_SQL"))


def _catalog(spark, rows):
    full = [tuple(r.get(c) for c in CATALOG_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def test_genre_pairs_from_one_row(spark):
    rows = [{"show_id": "a", "type": "Movie", "listed_in": "Dramas, Comedies, Dramas,  , Action"},
            {"show_id": "b", "type": "Movie", "listed_in": "Dramas"}]
    got = {(r.genre_a, r.genre_b): r["count"] for r in breakdowns.genre_pair_counts(_catalog(spark, rows)).collect()}
    assert got == {("Action", "Comedies"): 1, ("Action", "Dramas"): 1, ("Comedies", "Dramas"): 1}


def test_added_dates(spark):
    rows = [{"show_id": "a", "type": "Movie", "date_added": " July 8, 2019"},
            {"show_id": "b", "type": "Movie", "date_added": "July 08, 2019"},
            {"show_id": "c", "type": "Movie", "date_added": "February 30, 2019"},
            {"show_id": "d", "type": "Movie", "date_added": "December 31, 2020 "}]
    got = sorted((str(r.month), r.titles) for r in breakdowns.additions_per_month(_catalog(spark, rows)).collect())
    assert got == [("2019-07-01", 1), ("2020-12-01", 1), ("None", 2)]


def test_cube_levels_keep_nulls_apart(spark, data_root):
    codes = spark.read.parquet(f"{data_root}/sf0.001/rating_codes.parquet")
    rows = [{"show_id": "a", "type": "Movie", "release_year": "x", "rating": "R"},
            {"show_id": "b", "type": "Movie", "release_year": "1999", "rating": "bad"}]
    out = breakdowns.type_decade_cube(_catalog(spark, rows), codes).collect()
    total = [r for r in out if r.level == "111"]
    assert len(total) == 1 and total[0].titles == 2
    per_decade = sorted((r.decade or 0, r.titles) for r in out if r.level == "101")
    assert per_decade == [(0, 1), (1990, 1)]
    kept_null = [r for r in out if r.level == "001" and r.decade is None]
    assert len(kept_null) == 1 and kept_null[0].titles == 1
