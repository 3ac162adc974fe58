"""Late changes, deliveries with different column orders, clean deliveries and unfinished rounds."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from marquee.plans import estimates, files, quality
from marquee.sources.csv import read_catalog_csv
from marquee.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA, CHANGE_SCHEMA
from marquee.streaming import feed


def _change(number: int, day: int):
    at = dt.datetime(2026, 3, day, 12)
    return (number, f"s{number}", "delete", at, at, *[None] * 7)


def test_a_change_ten_days_late_counts(spark, scratch):
    landing = f"{scratch}/late/landing"

    def land(rows):
        schema = CHANGE_SCHEMA.simpleString()[7:-1].replace("timestamp", "timestamp_ntz").replace(":", " ")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        clean = feed.stream_dedup(spark, landing, f"{scratch}/late/clean", f"{scratch}/late/c1")
        hours = feed.changes_per_hour(spark, landing, f"{scratch}/late/hours", f"{scratch}/late/c2")
        return sorted(r.change_id for r in clean.collect()), sum(r.changes for r in hours.collect())

    assert land([_change(1, 20), _change(2, 21)]) == ([1, 2], 2)
    assert land([_change(3, 10), _change(1, 20)]) == ([1, 2, 3], 3)


def test_each_csv_file_has_its_own_column_order(spark, scratch):
    folder = f"{scratch}/orders"
    os.makedirs(folder)
    for name, columns in (("a", CATALOG_COLUMNS), ("b", CATALOG_COLUMNS[::-1])):
        with open(f"{folder}/{name}.csv", "w", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(columns)
            writer.writerow([f"{c} of {name}" for c in columns])
    for rows in (read_catalog_csv(spark, folder), read_catalog_csv(spark, folder, multiline=True),
                 files.ingest_csv_with_quarantine(spark, folder, f"{folder}-out")):
        assert sorted(map(tuple, rows.collect())) == [tuple(f"{c} of {name}" for c in CATALOG_COLUMNS) for name in "ab"]
    assert files.quarantined_records(spark, f"{folder}-out").count() == 0


def test_clean_delivery_has_an_empty_quarantine(spark, scratch):
    titles = spark.createDataFrame([("s1", "Movie", *[None] * 10)], CATALOG_SCHEMA)
    assert quality.clean_load(titles, f"{scratch}/clean-load").count() == 1
    assert quality.loaded_rows(spark, f"{scratch}/clean-load", "quarantine").count() == 0


def test_sample_does_not_depend_on_the_files(spark, small_dir):
    titles = spark.read.parquet(f"{small_dir}/catalog_titles.parquet")
    first = estimates.segment_sample(titles, 0.1).collect()
    assert len(first) > 20 and sorted(map(str, first)) == sorted(map(str, estimates.segment_sample(titles.repartition(7), 0.1).collect()))
