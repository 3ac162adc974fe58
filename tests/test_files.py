"""CSV export round trip and the partitioned table write."""

from __future__ import annotations

import os

from marquee.plans import files, files_sql
from marquee.sources.csv import read_catalog_csv
from marquee.sources.tables import CATALOG_SCHEMA
from tests.compare import assert_same_bag, bag


def test_export_reads_back_exactly(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    df = files.catalog_csv_export_job(spark, tables_dir, f"{scratch}/export")
    assert_same_bag(df, tables_dir, files_sql.CATALOG_CSV_EXPORT_SQL)


def test_export_keeps_null_empty_and_odd_text_apart(spark, scratch):
    # made-up rows with the text a CSV round trip tends to damage
    texts = [None, "", " ", "\t", '"', '""', "a,b", "line\nbreak", "cr\r\nlf", " padded ", "ünï😀", "\\N",
             "x" * 50000, '"quoted", and more']
    rows = [tuple([f"s{i}"] + [t] * 11) for i, t in enumerate(texts)]
    titles = spark.createDataFrame(rows, CATALOG_SCHEMA)
    back = files.export_csv(titles, f"{scratch}/export-odd")
    assert bag(back.collect()) == bag(titles.collect())


def test_partitioned_write_matches_and_reruns(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    out = f"{scratch}/partitioned"
    first = files.catalog_partitioned_write_job(spark, tables_dir, out)
    assert_same_bag(first, tables_dir, files_sql.CATALOG_PARTITIONED_WRITE_SQL)
    again = files.catalog_partitioned_write_job(spark, tables_dir, out)
    assert_same_bag(again, tables_dir, files_sql.CATALOG_PARTITIONED_WRITE_SQL)


def test_header_order_does_not_matter(spark, scratch):
    cols = list(reversed(CATALOG_SCHEMA.fieldNames()))
    with open(f"{scratch}/reordered.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        fh.write(",".join(f'"{c}-value"' for c in cols) + "\n")
    df = read_catalog_csv(spark, f"{scratch}/reordered.csv")
    row = df.collect()[0]
    assert row.show_id == "show_id-value" and row.description == "description-value"


def test_any_file_name_is_read(spark, scratch):
    cols = CATALOG_SCHEMA.fieldNames()
    folder = f"{scratch}/any names"
    os.makedirs(folder)
    for i, name in enumerate(["a b.csv", "june[1].csv", "50%.csv", "a%20b.csv", "é,;.csv"]):
        header = cols if i % 2 else list(reversed(cols))
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(",".join(header) + "\n" + ",".join(f"{c}{i}" for c in header) + "\n")
    open(f"{folder}/empty.csv", "w").close()
    want = sorted(tuple(f"{c}{i}" for c in cols) for i in range(5))
    assert sorted(map(tuple, read_catalog_csv(spark, folder).collect())) == want
    loaded = files.ingest_csv_with_quarantine(spark, folder, f"{scratch}/checked")
    assert sorted(map(tuple, loaded.collect())) == want
    back = files.export_csv(loaded, f"{scratch}/my out [1] 5%".replace("[1]", "(1)"))
    assert sorted(map(tuple, back.collect())) == want


def test_empty_type_survives_the_partitioned_write(spark, scratch):
    rows = [(x, x and x.strip(), 1999) for x in ("Movie", "", None, "2 Seasons")]
    typed = spark.createDataFrame(rows, "show_id string, type string, release_year int")
    typed = typed.selectExpr("show_id", "type", "'t' title", "'G' rating", "true rating_valid", "array('a') genres",
                             "array('b') countries", "1 length", "release_year")
    back = files.write_partitioned(typed, f"{scratch}/empty-type").select("show_id", "type")
    assert bag(back.collect()) == bag([r[:2] for r in rows])
