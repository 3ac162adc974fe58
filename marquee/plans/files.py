"""Jobs that move the catalog between file formats: CSV ingest and export, partitioned tables.

Ingest jobs read CSV deliveries under a declared all-string schema and write
them as Parquet tables; the export job writes headered CSV that reads back to
the same rows; the partitioned write lays the typed catalog out by type and
release decade and replaces only the partitions a run produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.catalog import decade
from marquee.operators.filters import drop_blank
from marquee.plans.quality import typed_catalog
from marquee.session import run_dir
from marquee.sources.csv import (CORRUPT_COLUMN, read_catalog_csv, read_catalog_csv_checked, read_exported_csv,
                                 write_catalog_csv)
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog, read_rating_codes


def ingest_csv(spark: SparkSession, csv_dir: str, out_dir: str, multiline: bool = False) -> DataFrame:
    """Read the CSV deliveries in ``csv_dir`` and write them as the table ``<out_dir>/catalog``."""
    rows = read_catalog_csv(spark, csv_dir, multiline=multiline)
    rows.write.mode("overwrite").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")


def ingest_csv_with_quarantine(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load well-formed CSV records and set aside records with the wrong field count.

    One pass writes both, partitioned by ``disposition``:
    ``<out_dir>/records/disposition=loaded`` holds the twelve columns of the
    well-formed records and ``<out_dir>/records/disposition=quarantine`` the
    raw text (``_record``) and ``source_file`` of the others.  Returns the
    loaded records.
    """
    checked = read_catalog_csv_checked(spark, csv_dir)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    laid_out = checked.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in CATALOG_COLUMNS], CORRUPT_COLUMN, "source_file",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("loaded")).alias("disposition"))
    laid_out.write.mode("overwrite").partitionBy("disposition").parquet(f"{out_dir}/records")
    return _loaded_records(spark, out_dir)


def _loaded_records(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = ", ".join(f"{c} string" for c in [*CATALOG_COLUMNS, "disposition"])
    return (spark.read.schema(columns).parquet(f"{out_dir}/records").where("disposition = 'loaded'").select(*CATALOG_COLUMNS))


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records ``ingest_csv_with_quarantine`` set aside: raw text and source file."""
    # read as a part of the whole table: a clean delivery has no quarantine folder
    return (spark.read.schema(f"{CORRUPT_COLUMN} string, source_file string, disposition string").parquet(f"{out_dir}/records")
            .where("disposition = 'quarantine'").select(CORRUPT_COLUMN, "source_file"))


def export_csv(titles: DataFrame, out_dir: str) -> DataFrame:
    """Write the valid catalog rows as headered CSV to ``<out_dir>/csv`` and read them back."""
    write_catalog_csv(drop_blank(titles).select(*CATALOG_COLUMNS), f"{out_dir}/csv")
    return read_exported_csv(titles.sparkSession, f"{out_dir}/csv")


PARTITIONED_SCHEMA = T.StructType([
    T.StructField("show_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("rating_valid", T.BooleanType()),
    T.StructField("genres", T.ArrayType(T.StringType())), T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("length", T.IntegerType()), T.StructField("release_year", T.IntegerType()),
    T.StructField("empty_type", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("decade", T.IntegerType())])

TYPED_COLUMNS = ["show_id", "type", "title", "rating", "rating_valid", "genres", "countries", "length",
                 "release_year", "decade"]


def write_partitioned(typed: DataFrame, table_dir: str) -> DataFrame:
    """Write typed rows partitioned by type and decade, replacing only the partitions present.

    The rows are written straight from the scan tasks (each sorts its own
    rows by the partition keys), so a partition holding a large share of the
    catalog is spread over many files and tasks instead of one.  The table is
    read back under a declared schema, so partition values such as '2 Seasons'
    stay text.  A folder name can't tell empty text from NULL, so an empty type
    is also kept in the column ``empty_type``.
    """
    rows = typed.withColumns({"decade": decade("release_year"), "empty_type": F.when(F.col("type") == "", F.lit(""))})
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("type", "decade").parquet(table_dir))
    return (typed.sparkSession.read.schema(PARTITIONED_SCHEMA).parquet(table_dir)
            .withColumn("type", F.coalesce("type", "empty_type")).select(*TYPED_COLUMNS))


# --- jobs over a folder of tables ------------------------------------------------------

def catalog_csv_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return export_csv(read_catalog(spark, tables_dir), out_dir or run_dir(spark, "catalog_csv_export"))


def catalog_partitioned_write_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "catalog_partitioned_write")
    typed = typed_catalog(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))
    return write_partitioned(typed, f"{out_dir}/catalog")
