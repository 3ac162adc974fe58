"""Approximate and sampled views of the catalog, plus set-based groupings.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and keep a fixed-size state per group; quantiles use Spark's
Greenwald-Khanna based ``percentile_approx``.  The sample is decided per row
from a hash of the row's content, so it is the same rows wherever the table
lies and however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.catalog import combinations, decade, first_int, name_list, strict_int, token_list
from marquee.functions.text import normal_title
from marquee.operators.filters import SEGMENTS, drop_blank, in_segments
from marquee.sources.tables import CATALOG_COLUMNS, read_catalog

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_ids(titles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per stored type value: estimated distinct show_ids and exact valid rows."""
    return drop_blank(titles).groupBy("type").agg(
        F.approx_count_distinct("show_id", rsd).alias("distinct_ids"), F.count(F.lit(1)).alias("rows"))


def approx_distinct_people(titles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per segment, release decade and role: estimated distinct director or cast names."""
    rows = in_segments(drop_blank(titles)).select(
        "type", decade(strict_int("release_year")).alias("decade"),
        F.concat(F.transform(name_list("director"), lambda n: F.struct(F.lit("director").alias("role"), n.alias("name"))),
                 F.transform(name_list("cast_members"), lambda n: F.struct(F.lit("cast").alias("role"), n.alias("name"))))
        .alias("people"))
    named = rows.select("type", "decade", F.explode("people").alias("p"))
    return named.groupBy("type", "decade", F.col("p.role").alias("role")).agg(
        F.approx_count_distinct("p.name", rsd).alias("people"))


def genre_heavy_hitters(titles: DataFrame, share: float = 0.01) -> DataFrame:
    """Genres holding at least ``share`` of their segment's genre mentions.

    Counts are exact: the partial aggregate keeps one small row per distinct
    genre in each task, so the one pass has no error to bound.
    """
    counts = (in_segments(drop_blank(titles)).select("type", F.explode(token_list("listed_in")).alias("genre"))
              .groupBy("type", "genre").agg(F.count(F.lit(1)).alias("estimated_count")))
    total = F.sum("estimated_count").over(Window.partitionBy("type"))
    return (counts.withColumn("_n", total).where(F.col("estimated_count") >= F.lit(share) * F.col("_n"))
            .select("type", "genre", "estimated_count"))


QUANTILES = (0.5, 0.9, 0.99)


def length_quantiles(titles: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Per segment and quantile, an observed length at that rank (rank error about 1/accuracy)."""
    spark = titles.sparkSession
    lengths = in_segments(drop_blank(titles)).select("type", first_int("duration").alias("length"))
    stats = lengths.groupBy("type").agg(
        F.percentile_approx("length", list(quantiles), accuracy).alias("_values"),
        F.count("length").alias("n"))
    grid = spark.createDataFrame([(s, i, float(q)) for s in SEGMENTS for i, q in enumerate(quantiles)],
                                 "type string, _i int, q double")
    joined = grid.join(F.broadcast(stats), "type", "left")
    return joined.select("type", "q", F.try_element_at("_values", F.col("_i") + 1).alias("value"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def segment_sample(titles: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible ``fraction`` sample of the valid rows.

    Each row is drawn by a hash of its content, its number among exact copies
    and ``seed``, so the same rows are kept wherever the table lies and however
    it is split into files. Every row has the same chance, so each type value
    is represented in proportion (a stratified sample with equal rates).
    """
    rows = drop_blank(titles).select(*CATALOG_COLUMNS).withColumn("_content", F.xxhash64(*CATALOG_COLUMNS))
    draw = F.pmod(F.xxhash64("_content", "_copy", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    wanted = (rows.groupBy("_content").count().withColumn("_copy", F.explode(F.expr("sequence(1L, count)")))
              .where(draw < F.lit(fraction)).groupBy("_content").agg(F.count("*").alias("_wanted")))
    # only the drawn contents are numbered, and all copies of one are alike
    copies = Window.partitionBy("_content").orderBy("_content")
    return (rows.join(wanted, "_content").withColumn("_n", F.row_number().over(copies))
            .where(F.col("_n") <= F.col("_wanted")).select(*CATALOG_COLUMNS))


def duplicate_title_groups(titles: DataFrame) -> DataFrame:
    """(type, normal title) groups held by two or more show_ids, with their ids and stored titles."""
    rows = (drop_blank(titles).where(F.col("title").isNotNull())
            .select("type", "show_id", "title", normal_title(F.col("title")).alias("normal_title"))
            .where(F.col("normal_title").isNotNull()))
    groups = rows.groupBy("type", "normal_title").agg(
        F.array_sort(F.collect_set("show_id")).alias("ids"), F.array_sort(F.collect_set("title")).alias("titles"),
        F.count(F.lit(1)).alias("rows"))
    return groups.where(F.size("ids") >= 2)


def frequent_genre_sets(titles: DataFrame, min_support: float = 0.005, max_size: int = 3) -> DataFrame:
    """Sets of one to ``max_size`` genres contained in at least ``min_support`` of a segment's rows.

    Each row's sorted distinct genres yield their subsets inside the row; the
    subsets are counted with a partial aggregate and compared with the
    segment's row count.
    """
    rows = in_segments(drop_blank(titles)).select("type", F.array_sort(name_list("listed_in")).alias("g"))
    subsets = F.concat(*[combinations("g", k) for k in range(1, max_size + 1)])
    counts = (rows.select("type", F.explode(subsets).alias("genres"))
              .groupBy("type", "genres").agg(F.count(F.lit(1)).alias("titles")))
    sizes = rows.groupBy("type").agg(F.count(F.lit(1)).alias("_rows"))
    joined = counts.join(F.broadcast(sizes), "type")
    support = F.col("titles") / F.col("_rows")
    return joined.where(support >= F.lit(min_support)).select("type", "genres", "titles", support.alias("support"))


# --- jobs over a folder of tables ------------------------------------------------------

def approx_distinct_ids_per_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_ids(read_catalog(spark, tables_dir))


def approx_distinct_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_people(read_catalog(spark, tables_dir))


def approx_genre_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_heavy_hitters(read_catalog(spark, tables_dir))


def approx_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_quantiles(read_catalog(spark, tables_dir))


def segment_sample_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return segment_sample(read_catalog(spark, tables_dir), seed=seed)


def duplicate_title_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_title_groups(read_catalog(spark, tables_dir))


def frequent_genre_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_genre_sets(read_catalog(spark, tables_dir))
