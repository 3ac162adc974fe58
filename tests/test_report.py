"""The segment report's analyses against their DuckDB statements."""

from __future__ import annotations

import pytest

from marquee.plans import report, report_sql
from tests.compare import assert_same_bag

CASES = [
    ("type_counts_job", "TYPE_COUNTS_SQL", True),
    ("movie_top_genres_job", "MOVIE_TOP_GENRES_SQL", True),
    ("movie_top_countries_job", "MOVIE_TOP_COUNTRIES_SQL", True),
    ("movie_top_ratings_job", "MOVIE_TOP_RATINGS_SQL", True),
    ("movie_avg_duration_job", "MOVIE_AVG_DURATION_SQL", False),
    ("series_top_genres_job", "SERIES_TOP_GENRES_SQL", True),
    ("series_top_countries_job", "SERIES_TOP_COUNTRIES_SQL", True),
    ("series_top_ratings_job", "SERIES_TOP_RATINGS_SQL", True),
    ("series_avg_seasons_job", "SERIES_AVG_SEASONS_SQL", False),
    ("attribute_frequencies_job", "ATTRIBUTE_FREQUENCIES_SQL", False),
    ("segment_profiles_job", "SEGMENT_PROFILES_SQL", False),
    ("movie_concept_job", "MOVIE_CONCEPT_SQL", False),
    ("series_concept_job", "SERIES_CONCEPT_SQL", False),
    ("profile_matches_job", "PROFILE_MATCHES_SQL", False),
    ("movie_recommendation_job", "MOVIE_RECOMMENDATION_SQL", False),
    ("series_recommendation_job", "SERIES_RECOMMENDATION_SQL", False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, ordered, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(report, job)(spark, tables_dir)
    assert_same_bag(df, tables_dir, getattr(report_sql, sql), ordered=ordered)


def test_segment_report_writes_sections(spark, small_dir, scratch):
    out = f"{scratch}/report"
    df = report.segment_report_job(spark, small_dir, out)
    assert_same_bag(df, small_dir, report_sql.SEGMENT_REPORT_SQL)
    import os
    for section in ("type_counts", "movie_top_genres", "series_top_ratings", "movie_mean_length",
                    "segment_profiles", "concepts", "recommendations"):
        assert os.path.isdir(f"{out}/{section}"), section
