"""Repairs, master records and delivery differences against DuckDB statements and small cases."""

from __future__ import annotations

import pytest

from marquee.plans import curation, curation_sql
from marquee.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA, PAYLOAD_COLUMNS, read_rating_codes
from tests.compare import assert_same_bag, bag


@pytest.mark.parametrize("job", ["catalog_repair", "catalog_master_records"])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same_bag(getattr(curation, f"{job}_job")(spark, tables_dir), tables_dir, getattr(curation_sql, f"{job.upper()}_SQL"))


def test_repairs_are_logged_and_final(spark, data_root, scratch):
    codes = read_rating_codes(spark, f"{data_root}/odd")
    rows = [(f"s{i}", t, None, None, None, None, None, None, r, d, None, None) for i, (t, r, d) in enumerate([
        ("movie", "90 min\t", " "), ("Series", " tv-ma ", "2 Seasons"), ("Movie", "2 Seasons", None), (None, "PG", "90 min "), ("TV Show", None, "5")])]
    done = curation.repair_catalog(spark.createDataFrame(rows, CATALOG_SCHEMA), codes, f"{scratch}/repair")
    assert {r.show_id: (r.type, r.rating, r.duration, r.repairs) for r in done.collect()} == {
        "s0": ("Movie", None, "90 min", ["type", "rating", "duration"]), "s1": ("TV Show", "TV-MA", "2 Seasons", ["type", "rating"]),
        "s2": ("Movie", None, "2 Seasons", ["rating", "duration"]), "s3": (None, "PG", "90 min ", []), "s4": ("TV Show", None, "5", [])}
    log = {r.show_id: (r.type, r.rating, r.duration) for r in spark.read.parquet(f"{scratch}/repair/repair_log").collect()}
    assert log == {r[0]: (r[1], r[8], r[9]) for r in rows[:3]}
    again = curation.repairs(done, codes)
    assert again.where("size(repairs) > 0").count() == 0 and bag(again.select(CATALOG_COLUMNS).collect()) == bag(done.select(CATALOG_COLUMNS).collect())


def test_master_records_stay_as_they_are(spark, small_dir):
    once = curation.catalog_master_records_job(spark, small_dir)
    twice = curation.master_records(once)
    assert bag(twice.select(CATALOG_COLUMNS).collect()) == bag(once.select(CATALOG_COLUMNS).collect())
    assert twice.where("delivered > 1 or size(conflicts) > 0").count() == 0


def test_delivery_diff(spark):
    def delivery(*rows):
        return spark.createDataFrame([(i, t, title, None, None, None, None, None) for i, t, title in rows],
                                     "show_id string, " + ", ".join(f"{c} string" for c in PAYLOAD_COLUMNS))

    old = delivery(("a", "Movie", "x"), ("a", "Movie", "x"), ("b", "Movie", "y"), ("b", "TV Show", "z"), ("c", None, "c"), ("e", None, None))
    new = delivery(("a", "Movie", "x"), ("b", "Movie", "z"), ("b", "TV Show", "y"), ("d", None, None), ("e", None, "e"))
    want = {("b", "update", ()), ("c", "delete", ()), ("d", "insert", ()), ("e", "update", ("title",))}
    assert {(r[0], r[1], tuple(r[2])) for r in curation.delivery_diff(old, new).collect()} == want
    back = {"insert": "delete", "delete": "insert", "update": "update"}
    assert {(r[0], back[r[1]], tuple(r[2])) for r in curation.delivery_diff(new, old).collect()} == want
    assert curation.delivery_diff(old, old).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_linked_tables(spark, data_root, scratch, scale):
    tables_dir, out = f"{data_root}/{scale}", f"{scratch}/linked-{scale}"
    links = curation.catalog_linked_tables_job(spark, tables_dir, out)
    assert_same_bag(links.drop("title_key", "name_key"), tables_dir, curation_sql.CATALOG_LINKED_TABLES_SQL)
    for key, columns in (("title_key", ["show_id"]), ("name_key", ["kind", "name"])):
        pairs = links.select(key, *columns).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(columns).distinct().count()


def test_keys_last_over_runs(spark, scratch):
    def catalog(*rows):
        return spark.createDataFrame([(i, None, None, d, c, country, None, None, None, None, g, None) for i, d, c, country, g in rows], CATALOG_SCHEMA)

    old = [("a", "Ann", "Bo, Ann", "Chad", "Chad"), ("b", None, " ,Bo", None, "Drama")]
    one = curation.linked_tables(catalog(*old), f"{scratch}/links-1")
    two = curation.linked_tables(catalog(("c", "Cy", "Bo", "Peru", "Drama"), old[1]), f"{scratch}/links-2", f"{scratch}/links-1")
    three = curation.linked_tables(catalog(*old, ("c", "Cy", None, None, None)), f"{scratch}/links-3", f"{scratch}/links-2")
    titles, names = {}, {}
    for r in one.collect() + two.collect() + three.collect():
        assert titles.setdefault(r.show_id, r.title_key) == r.title_key
        assert names.setdefault((r.kind, r.name), r.name_key) == r.name_key
    assert len(titles) == len(set(titles.values())) == 3 and len(names) == len(set(names.values())) == 7
    assert {(r.show_id, r.role, r.name, r.position) for r in one.collect()} >= {("a", "cast_members", "Ann", 2), ("b", "cast_members", "Bo", 1)}
