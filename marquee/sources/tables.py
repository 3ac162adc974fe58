"""The catalog's tables and their column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve text columns of a catalog delivery, in delivery order.
CATALOG_COLUMNS = ["show_id", "type", "title", "director", "cast_members", "country",
                   "date_added", "release_year", "rating", "duration", "listed_in",
                   "description"]

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])

# The seven fields a change can set, and the columns a merged catalog keeps.
PAYLOAD_COLUMNS = ["type", "title", "country", "release_year", "rating", "duration", "listed_in"]
MERGED_COLUMNS = ["show_id"] + PAYLOAD_COLUMNS

CHANGE_COLUMNS = ["change_id", "show_id", "op", "changed_at", "ingested_at"] + PAYLOAD_COLUMNS

CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType(), True),
     T.StructField("show_id", T.StringType(), True),
     T.StructField("op", T.StringType(), True),
     T.StructField("changed_at", T.TimestampType(), True),
     T.StructField("ingested_at", T.TimestampType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in PAYLOAD_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalog, every column a nullable string."""
    return read_table(spark, tables_dir, "catalog_titles").select(*CATALOG_COLUMNS)


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed of catalog corrections."""
    return read_table(spark, tables_dir, "catalog_changes").select(*CHANGE_COLUMNS)


def read_rating_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age-rating vocabulary: rating, audience, min_age, applies_to."""
    return read_table(spark, tables_dir, "rating_codes")
