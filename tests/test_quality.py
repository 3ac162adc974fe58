"""Data-quality jobs against DuckDB, plus small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import quality, quality_sql
from marquee.sources.tables import CATALOG_SCHEMA
from tests.compare import assert_same_bag, bag

CASES = [
    ("catalog_typed_job", "CATALOG_TYPED_SQL"),
    ("catalog_quality_summary_job", "CATALOG_QUALITY_SUMMARY_SQL"),
    ("invalid_rating_values_job", "INVALID_RATING_VALUES_SQL"),
    ("unparsable_lengths_job", "UNPARSABLE_LENGTHS_SQL"),
    ("unparsable_years_job", "UNPARSABLE_YEARS_SQL"),
    ("duplicate_show_ids_job", "DUPLICATE_SHOW_IDS_SQL"),
    ("title_text_search_job", "TITLE_TEXT_SEARCH_SQL"),
    ("rating_type_mismatch_job", "RATING_TYPE_MISMATCH_SQL"),
    ("length_outliers_job", "LENGTH_OUTLIERS_SQL"),
]
WRITING = [
    ("catalog_clean_load_job", "CATALOG_CLEAN_LOAD_SQL"),
    ("unexpected_types_job", "UNEXPECTED_TYPES_SQL"),
    ("catalog_exact_dedup_job", "CATALOG_EXACT_DEDUP_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same_bag(getattr(quality, job)(spark, tables_dir), tables_dir, getattr(quality_sql, sql))


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0] for c in WRITING])
def test_writing_jobs_match_sql(spark, data_root, scratch, job, sql):
    tables_dir = f"{data_root}/odd"
    out = f"{scratch}/{job}"
    assert_same_bag(getattr(quality, job)(spark, tables_dir, out), tables_dir, getattr(quality_sql, sql))


def _catalog(spark, rows):
    full = [tuple(r.get(c) for c in CATALOG_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def test_clean_load_splits_into_a_bag_partition(spark, scratch):
    rows = [{"show_id": "s1", "type": "Movie"}, {"show_id": "  ", "type": "Movie"},
            {"show_id": None, "title": "x"}, {"show_id": "\t", "type": "TV Show"},
            {"show_id": "s1", "type": "Movie"}, {"show_id": "", "type": None}]
    titles = _catalog(spark, rows)
    out = f"{scratch}/clean_small"
    cleaned = quality.clean_load(titles, out)
    quarantined = spark.read.parquet(f"{out}/catalog/disposition=quarantine")
    assert sorted(r.show_id for r in cleaned.collect()) == ["\t", "s1", "s1"]
    assert quarantined.count() == 3
    assert bag(cleaned.collect()) + bag(quarantined.collect()) == bag(titles.collect())


def test_duration_forms(spark):
    rows = [{"show_id": "a", "type": "Movie", "duration": "90 min"},
            {"show_id": "b", "type": "Movie", "duration": "90 mins"},
            {"show_id": "c", "type": "TV Show", "duration": "1 Season"},
            {"show_id": "d", "type": "TV Show", "duration": "2 Season"},
            {"show_id": "e", "type": "TV Show", "duration": "3 Seasons"},
            {"show_id": "f", "type": "Movie", "duration": None},
            {"show_id": "g", "type": "Movie", "duration": "1h 30min"},
            {"show_id": "h", "type": "movie", "duration": "junk"},
            {"show_id": "i", "type": "Movie", "duration": "90 min\n"}]
    got = {r.show_id: r.parsed for r in quality.unparsable_lengths(_catalog(spark, rows)).collect()}
    assert got == {"b": 90, "d": 2, "f": None, "g": 1, "i": 90}


def test_quality_summary_sums_to_row_count(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/odd/catalog_titles.parquet")
    n = titles.count()
    for r in quality.quality_summary(titles).collect():
        assert r.nulls + r.blanks + r.filled == n


def test_text_search_rejects_empty_phrase(spark):
    with pytest.raises(ValueError):
        quality.text_search(_catalog(spark, []), "")


def test_length_outliers_flags_far_rows(spark):
    rows = [{"show_id": f"m{i}", "type": "Movie", "listed_in": "Dramas, Comedies",
             "duration": f"{90 + i % 5} min"} for i in range(40)]
    rows.append({"show_id": "far", "type": "Movie", "listed_in": " Dramas", "duration": "900 min"})
    out = quality.length_outliers(_catalog(spark, rows)).collect()
    assert [r.show_id for r in out] == ["far"]
    assert out[0].z > 3
