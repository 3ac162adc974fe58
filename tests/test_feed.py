"""Change-feed jobs against DuckDB, plus merge properties on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes as ch
from marquee.operators import merged_table
from marquee.plans import feed, feed_sql
from marquee.sources.tables import CHANGE_SCHEMA, read_catalog, read_changes
from tests.compare import assert_same_bag, bag

PLAIN = ["late_changes", "edit_sessions", "busiest_titles", "field_change_counts", "new_titles_from_feed",
         "catalog_snapshot_as_of", "catalog_daily_restatement"]
WRITING = ["change_feed_dedup", "change_feed_validation", "catalog_apply_changes", "catalog_history_versions"]


@pytest.mark.parametrize("name", PLAIN)
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(feed, f"{name}_job")(spark, tables_dir)
    assert_same_bag(df, tables_dir, getattr(feed_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", WRITING)
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_writing_jobs_match_sql(spark, data_root, scratch, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(feed, f"{name}_job")(spark, tables_dir, f"{scratch}/{name}-{scale}")
    assert_same_bag(df, tables_dir, getattr(feed_sql, f"{name.upper()}_SQL"))


def test_upsert_is_idempotent_and_ignores_older_changes(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    titles, changes = read_catalog(spark, tables_dir), read_changes(spark, tables_dir)
    out = f"{scratch}/idempotent"
    first = bag(feed.merge_into_table(titles, changes, out).collect())
    merged_table.append_changes(spark, f"{out}/catalog", changes)
    assert bag(merged_table.read_table(spark, f"{out}/catalog").collect()) == first
    older = changes.withColumn("changed_at", F.col("changed_at") - F.expr("INTERVAL 400 DAYS"))
    merged_table.append_changes(spark, f"{out}/catalog", older.withColumn("title", F.lit("stale")))
    assert bag(merged_table.read_table(spark, f"{out}/catalog").collect()) == first


def test_merge_in_pieces_equals_merge_at_once(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    titles, changes = read_catalog(spark, tables_dir), read_changes(spark, tables_dir)
    expected = bag(ch.apply_changes(ch.base_catalog(titles), changes).collect())
    table = f"{scratch}/pieces/catalog"
    merged_table.create_table(ch.base_catalog(titles), table, keep_counts=True)
    # newest deliveries first, so older changes arrive after newer ones
    for i, piece in enumerate(changes.randomSplit([1.0, 1.0, 1.0], seed=7)[::-1]):
        merged_table.append_changes(spark, table, piece)
    assert bag(merged_table.read_table(spark, table).collect()) == expected
    counts = Counter(r[1] for r in expected.elements())
    assert {r.type: r.titles for r in merged_table.type_counts(spark, table).collect()} == counts
    merged_table.compact(spark, table)
    assert bag(merged_table.read_table(spark, table).collect()) == expected


def test_a_step_that_stops_midway_changes_nothing(spark, data_root, scratch, monkeypatch):
    tables_dir = f"{data_root}/odd"
    titles, changes = read_catalog(spark, tables_dir), read_changes(spark, tables_dir)
    table = f"{scratch}/midway/catalog"
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(merged_table, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        merged_table.create_table(ch.base_catalog(titles), table)
    assert merged_table.versions(spark, table) == []
    merged_table.create_table(ch.base_catalog(titles), table)
    for step in (lambda: merged_table.append_changes(spark, table, changes), lambda: merged_table.compact(spark, table)):
        before = bag(merged_table.read_table(spark, table).collect())
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(merged_table, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            step()
        assert bag(merged_table.read_table(spark, table).collect()) == before
        step()
    assert bag(merged_table.read_table(spark, table).collect()) == bag(ch.apply_changes(ch.base_catalog(titles), changes).collect())


def test_a_small_batch_writes_few_rows(spark, data_root, scratch):
    titles, changes = read_catalog(spark, f"{data_root}/sf0.01"), read_changes(spark, f"{data_root}/sf0.01")
    table = f"{scratch}/small-batch/catalog"
    merged_table.create_table(ch.base_catalog(titles), table)
    files = set(glob.glob(f"{table}/**/*.parquet", recursive=True))
    merged_table.append_changes(spark, table, changes.limit(5))
    added = [f for f in glob.glob(f"{table}/**/*.parquet", recursive=True) if f not in files]
    assert 0 < spark.read.parquet(*added).count() <= 5


def test_sessions_split_at_the_gap(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    rows = [(1, "a", "upsert", t0), (2, "a", "upsert", t0 + dt.timedelta(minutes=29)),
            (3, "a", "delete", t0 + dt.timedelta(minutes=50)), (3, "a", "delete", t0 + dt.timedelta(minutes=50)),
            (4, "a", "upsert", t0 + dt.timedelta(minutes=80)), (5, "b", "upsert", t0 + dt.timedelta(hours=5))]
    full = [(i, s, op, ts, ts) + (None,) * 7 for i, s, op, ts in rows]
    out = feed.edit_sessions(spark.createDataFrame(full, CHANGE_SCHEMA)).orderBy("show_id", "session_start").collect()
    assert [(r.show_id, r.changes, r.deletes) for r in out] == [("a", 3, 1), ("a", 1, 0), ("b", 1, 0)]
    assert out[0].session_end == t0 + dt.timedelta(minutes=80)


def test_report_after_changes(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    df = feed.report_after_changes_job(spark, tables_dir, f"{scratch}/after")
    assert_same_bag(df, tables_dir, feed_sql.REPORT_AFTER_CHANGES_SQL)


def test_restatement_without_late_changes(spark, small_dir):
    prompt = read_changes(spark, small_dir).withColumn("ingested_at", F.col("changed_at"))
    days = feed.daily_restatement(read_catalog(spark, small_dir), prompt)
    assert days.count() == 2 * 365
    assert days.where("reported <> restated or misreported <> 0").isEmpty()
