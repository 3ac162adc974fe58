"""Estimates within their error bounds, exact set counts, the sample and title groups."""

from __future__ import annotations

from collections import defaultdict

import pytest
from marquee.plans import estimates, estimates_sql
from marquee.sources.tables import CATALOG_SCHEMA
from tests.compare import assert_same_bag, duck


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_ids_within_bounds(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = {r.type: (r.distinct_ids, r.rows) for r in estimates.approx_distinct_ids_per_type_job(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, estimates_sql.EXACT_DISTINCT_IDS_PER_TYPE_SQL)
    assert set(got) == {t for t, _, _ in exact}
    for t, ids, rows in exact:
        assert _close(got[t][0], ids) and got[t][1] == rows, (t, got[t], ids, rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_people_within_bounds(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = {(r.type, r.decade, r.role): r.people for r in estimates.approx_distinct_people_job(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, estimates_sql.EXACT_DISTINCT_PEOPLE_SQL)
    assert set(got) == {(t, d, r) for t, d, r, _ in exact}
    for t, d, r, n in exact:
        assert _close(got[(t, d, r)], n), (t, d, r, got[(t, d, r)], n)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    got = {(r.type, r.genre): r.estimated_count for r in estimates.approx_genre_heavy_hitters_job(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, estimates_sql.EXACT_GENRE_COUNTS_SQL)
    for t, g, n, total in exact:
        if n >= 0.01 * total:
            assert (t, g) in got and abs(got[(t, g)] - n) <= 0.005 * total
        if n < 0.005 * total:
            assert (t, g) not in got


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_rank_error(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    out = estimates.approx_length_quantiles_job(spark, tables_dir).collect()
    assert len(out) == 6
    _, rows = duck(tables_dir, estimates_sql.EXACT_LENGTHS_SQL)
    by_type = defaultdict(list)
    for t, length in rows:
        by_type[t].append(length)
    for r in out:
        values = sorted(by_type[r.type])
        n = len(values)
        assert r.n == n
        if n == 0:
            assert r.value is None
            continue
        assert r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_an_absent_segment(spark):
    titles = spark.createDataFrame([("s1", "Movie", "90 min")], "show_id string, type string, duration string")
    out = {(r.type, r.q): (r.value, r.n) for r in estimates.length_quantiles(titles).collect()}
    assert out[("TV Show", 0.5)] == (None, 0) and out[("Movie", 0.99)] == (90, 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_frequent_genre_sets(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same_bag(estimates.frequent_genre_sets_job(spark, tables_dir), tables_dir,
                    estimates_sql.FREQUENT_GENRE_SETS_SQL)


def test_sample_is_reproducible_and_proportional(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    first = estimates.segment_sample_job(spark, tables_dir)
    again = estimates.segment_sample_job(spark, tables_dir)
    a = sorted(tuple(map(str, r)) for r in first.collect())
    assert a == sorted(tuple(map(str, r)) for r in again.collect())
    other = estimates.segment_sample_job(spark, tables_dir, seed=7).collect()
    assert sorted(tuple(map(str, r)) for r in other) != a
    valid = spark.read.parquet(f"{tables_dir}/catalog_titles.parquet").where("length(trim(show_id)) > 0")
    sizes = {r.type: r["count"] for r in valid.groupBy("type").count().collect()}
    kept = {r.type: r["count"] for r in first.groupBy("type").count().collect()}
    for t, n in sizes.items():
        if n >= 10000:
            assert 0.008 * n <= kept.get(t, 0) <= 0.012 * n, (t, n, kept.get(t))
