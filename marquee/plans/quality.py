"""Data-quality jobs over the raw catalog: validation, typing, repair lists, dedup.

These jobs look at a catalog delivery before it is trusted: which rows lack an
identifier, which values do not parse, which identifiers were delivered more
than once, and what a typed view of the valid rows looks like.  Jobs that keep
rows aside write them as tables, in one pass over the input where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.catalog import first_int, is_valid_id, strict_int, token_list
from marquee.operators.filters import MOVIE, SERIES, drop_blank, in_segments
from marquee.plans.report import with_rating_flag
from marquee.session import run_dir
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog, read_rating_codes


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- splitting and typing -------------------------------------------------------

def clean_load(titles: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows as the cleaned catalog and blank-id rows as the quarantine table.

    One scan serves both tables: the rows are written once, partitioned by
    ``disposition``, so ``<out_dir>/catalog/disposition=cleaned`` is the
    cleaned catalog and ``<out_dir>/catalog/disposition=quarantine`` holds the
    rows set aside; ``loaded_rows`` reads either.  Returns the
    cleaned catalog as read back from its table.
    """
    valid = F.coalesce(is_valid_id("show_id"), F.lit(False))
    flagged = titles.select(*CATALOG_COLUMNS).withColumn(
        "disposition", F.when(valid, F.lit("cleaned")).otherwise(F.lit("quarantine")))
    flagged.write.mode("overwrite").partitionBy("disposition").parquet(f"{out_dir}/catalog")
    return loaded_rows(titles.sparkSession, out_dir, "cleaned")


def loaded_rows(spark: SparkSession, out_dir: str, disposition: str) -> DataFrame:
    """The ``cleaned`` or ``quarantine`` rows that ``clean_load`` wrote; none if the delivery had none."""
    columns = ", ".join(f"{c} string" for c in [*CATALOG_COLUMNS, "disposition"])
    return (spark.read.schema(columns).parquet(f"{out_dir}/catalog").where(F.col("disposition") == disposition)
            .select(*CATALOG_COLUMNS))


def typed_catalog(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Valid rows with typed fields: token lists, rating validity, length and strict year."""
    rows = drop_blank(titles).select("show_id", "type", "title", "rating", "listed_in", "country",
                                     "duration", "release_year")
    flagged = with_rating_flag(rows, codes)
    return flagged.select(
        "show_id", "type", "title", "rating", "rating_valid",
        token_list("listed_in").alias("genres"), token_list("country").alias("countries"),
        first_int("duration").alias("length"), strict_int("release_year").alias("release_year"))


# --- column and value profiles --------------------------------------------------

def quality_summary(titles: DataFrame) -> DataFrame:
    """Per column: NULL, blank and filled counts and the number of distinct non-NULL values.

    Each row is unpivoted into (column, value) pairs and counted per pair, so
    every column's distinct count comes from one partial aggregation instead
    of one exchange per column; the second step only sums the pair counts.
    """
    pairs = titles.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in titles.columns])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value").count()
    blank = F.length(F.trim("value")) == 0
    summary = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & blank, F.col("count")).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.col("value").isNotNull() & ~blank, F.col("count")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
    return summary.select("column_name", *[F.col(c).cast("long") for c in
                                           ("nulls", "blanks", "filled", "distinct_values")])


def invalid_rating_values(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """(type, rating) groups of valid rows whose rating is NULL or not a vocabulary code."""
    rows = with_rating_flag(drop_blank(titles).select("type", "rating"), codes)
    return rows.where(~F.col("rating_valid")).groupBy("type", "rating").count()


# Whole-text forms of a well-formed duration per segment.
MOVIE_DURATION_FORM = r"^[0-9]+ min\z"
SERIES_DURATION_FORM = r"^(1 Season|[0-9]+ Seasons)\z"


def unparsable_lengths(titles: DataFrame) -> DataFrame:
    """Segment rows whose duration is NULL or not in the segment's expected form."""
    rows = in_segments(drop_blank(titles))
    well_formed = (F.when(F.col("type") == MOVIE, F.col("duration").rlike(MOVIE_DURATION_FORM))
                   .when(F.col("type") == SERIES, F.col("duration").rlike(SERIES_DURATION_FORM)))
    return (rows.where(~F.coalesce(well_formed, F.lit(False)))
            .select("show_id", "type", "duration", first_int("duration").alias("parsed")))


def unparsable_years(titles: DataFrame) -> DataFrame:
    """Raw release_year values of valid rows that do not parse strictly, with their counts."""
    rows = drop_blank(titles).select("release_year")
    return rows.where(strict_int("release_year").isNull()).groupBy("release_year").count()


def unexpected_types(titles: DataFrame) -> DataFrame:
    """Valid rows whose type is NULL or not exactly one of the two segments."""
    rows = drop_blank(titles)
    return rows.where(~F.coalesce(F.col("type").isin(MOVIE, SERIES), F.lit(False)))


def duplicate_show_ids(titles: DataFrame) -> DataFrame:
    """show_ids with two or more valid rows: row count and number of distinct versions.

    Distinct versions come from grouping on all columns first (NULL equals
    NULL in grouping), so no single task ever holds an identifier's rows.
    """
    versions = drop_blank(titles).groupBy(*CATALOG_COLUMNS).count()
    per_id = versions.groupBy("show_id").agg(F.sum("count").alias("rows"),
                                             F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2)


def exact_dedup(titles: DataFrame) -> DataFrame:
    """One row per distinct row of the catalog, all columns compared, NULL equal to NULL."""
    return titles.select(*CATALOG_COLUMNS).dropDuplicates()


def text_search(titles: DataFrame, phrase: str = "Secret") -> DataFrame:
    """Valid rows whose title or description contains ``phrase`` literally, case-sensitively."""
    if not phrase:
        raise ValueError("phrase must not be empty")
    in_title = F.coalesce(F.col("title").contains(phrase), F.lit(False))
    in_description = F.coalesce(F.col("description").contains(phrase), F.lit(False))
    rows = drop_blank(titles).where(in_title | in_description)
    return rows.select("show_id", "type", "title", "release_year",
                       F.when(in_title, F.lit("title")).otherwise(F.lit("description")).alias("field"))


def rating_type_mismatch(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Segment rows whose valid rating's code applies only to the other segment.

    The vocabulary is a fixed code list, so it is broadcast to the titles.
    """
    vocab = F.broadcast(codes.select(F.col("rating").alias("_code"), "applies_to"))
    rows = in_segments(drop_blank(titles)).select("show_id", "type", "title", "rating")
    joined = rows.join(vocab, F.col("rating") == F.col("_code"), "inner")
    return (joined.where((F.col("applies_to") != "any") & (F.col("applies_to") != F.col("type")))
            .select("show_id", "type", "title", "rating", "applies_to"))


def length_outliers(titles: DataFrame, min_rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """Movies whose length lies more than ``threshold`` population deviations from the
    mean of their first-listed genre, among genres with at least ``min_rows`` measured rows.

    The per-genre statistics are a partial aggregate joined back to the rows;
    Spark's adaptive execution broadcasts them when they are small, and splits
    a dominant genre's partition when they are not.
    """
    rows = (drop_blank(titles).where(F.col("type") == MOVIE)
            .select("show_id", "title", F.try_element_at(token_list("listed_in"), F.lit(1)).alias("genre"),
                    first_int("duration").alias("length"))
            .where(F.col("genre").isNotNull() & F.col("length").isNotNull()))
    stats = (rows.groupBy("genre")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("length").alias("genre_mean"),
                  F.stddev_pop("length").alias("_sd"))
             .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0)))
    joined = rows.join(stats, "genre", "inner")
    z = (F.col("length") - F.col("genre_mean")) / F.col("_sd")
    return (joined.withColumn("z", z).where(F.abs("z") > threshold)
            .select("show_id", "title", "genre", "length", "genre_mean", "z"))


# --- jobs over a folder of tables -----------------------------------------------

def catalog_clean_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_load(read_catalog(spark, tables_dir), out_dir or run_dir(spark, "catalog_clean_load"))


def catalog_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_catalog(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def catalog_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_summary(read_catalog(spark, tables_dir))


def invalid_rating_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_rating_values(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def unparsable_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsable_lengths(read_catalog(spark, tables_dir))


def unparsable_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsable_years(read_catalog(spark, tables_dir))


def unexpected_types_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unexpected-type rows to a repair table and return them from it."""
    out_dir = out_dir or run_dir(spark, "unexpected_types")
    return _write_and_read(unexpected_types(read_catalog(spark, tables_dir)), f"{out_dir}/repair")


def duplicate_show_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_show_ids(read_catalog(spark, tables_dir))


def catalog_exact_dedup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated catalog as a table and return it from there."""
    out_dir = out_dir or run_dir(spark, "catalog_exact_dedup")
    return _write_and_read(exact_dedup(read_catalog(spark, tables_dir)), f"{out_dir}/catalog")


def title_text_search_job(spark: SparkSession, tables_dir: str, phrase: str = "Secret") -> DataFrame:
    return text_search(read_catalog(spark, tables_dir), phrase)


def rating_type_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_type_mismatch(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def length_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_outliers(read_catalog(spark, tables_dir))
