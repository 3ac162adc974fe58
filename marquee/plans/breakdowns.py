"""Catalog breakdowns: how titles spread over time, places, genres, people and ratings.

Every job starts from the valid rows (non-blank show_id) and, unless stated,
keeps the two segments 'Movie' and 'TV Show'.  Multi-valued fields are comma
lists read with the catalog's token rule.  Grouped rankings rank after
aggregating, and per-group picks are partial ``min`` aggregates, so a group
that holds a large share of the catalog is reduced inside every task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.catalog import added_date, decade, first_int, name_list, strict_int, token_list
from marquee.operators.counting import profiles_by, top_k
from marquee.operators.filters import MOVIE, SERIES, drop_blank, in_segments, keep_allowed
from marquee.operators.picking import newest_per_group
from marquee.sources.tables import read_catalog, read_rating_codes


def segment_rows(titles: DataFrame) -> DataFrame:
    """Valid rows of the two segments."""
    return in_segments(drop_blank(titles))


def _valid_rating(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("rating").alias("_code")).distinct()


def rating_if_valid(rows: DataFrame, codes: DataFrame, out: str = "valid_rating") -> DataFrame:
    """Add ``out``: the rating when it equals a vocabulary code exactly, else NULL."""
    joined = rows.join(_valid_rating(codes), F.col("rating") == F.col("_code"), "left")
    return joined.withColumn(out, F.col("_code")).drop("_code")


# --- time ---------------------------------------------------------------------

def additions_per_month(titles: DataFrame) -> DataFrame:
    """Rows per segment and month of date_added (NULL month when it does not parse)."""
    rows = segment_rows(titles)
    month = F.trunc(added_date("date_added"), "month").alias("month")
    return rows.groupBy("type", month).agg(F.count(F.lit(1)).alias("titles"))


def release_to_added_lag(titles: DataFrame) -> DataFrame:
    """Years from release to catalog addition per segment and release decade."""
    year = strict_int("release_year")
    added = added_date("date_added")
    rows = (segment_rows(titles).select("type", year.alias("year"), added.alias("added"))
            .where(F.col("year").isNotNull() & F.col("added").isNotNull())
            .withColumn("lag", F.year("added") - F.col("year")))
    return rows.groupBy("type", decade("year").alias("decade")).agg(
        F.count(F.lit(1)).alias("titles"), F.avg("lag").alias("mean_lag"),
        F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"))


def titles_by_release_year(titles: DataFrame) -> DataFrame:
    """Rows per segment and strict release year, with a running total over the known years.

    The running total is a window over the per-year counts, one short
    partition per segment.
    """
    counts = (segment_rows(titles).groupBy("type", strict_int("release_year").alias("release_year_int"))
              .agg(F.count(F.lit(1)).alias("titles")))
    w = (Window.partitionBy("type").orderBy(F.col("release_year_int").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.when(F.col("release_year_int").isNotNull(), F.col("titles")).otherwise(F.lit(0))
    cumulative = F.when(F.col("release_year_int").isNull(), F.col("titles")).otherwise(F.sum(known).over(w))
    return counts.select("type", "release_year_int", "titles", cumulative.cast("long").alias("cumulative"))


def genre_trend_by_year(titles: DataFrame, k: int = 3) -> DataFrame:
    """Per segment and strict release year, the ``k`` most listed genres and their share."""
    rows = (segment_rows(titles).select("type", strict_int("release_year").alias("release_year"),
                                        "listed_in")
            .where(F.col("release_year").isNotNull()))
    counts = (rows.select("type", "release_year", F.explode(token_list("listed_in")).alias("genre"))
              .groupBy("type", "release_year", "genre").count())
    share = F.col("count") / F.sum("count").over(Window.partitionBy("type", "release_year"))
    ranked = top_k(counts.withColumn("share", share), "genre", k, ["type", "release_year"], rank_col="rank")
    return ranked.select("type", "release_year", "rank", "genre", "count", "share")


# --- places and genres -----------------------------------------------------------

def top_genres_per_country(titles: DataFrame, k: int = 5) -> DataFrame:
    """For each segment and country token, the ``k`` genres it lists most often."""
    rows = segment_rows(titles).select("type", F.explode(token_list("country")).alias("country"),
                                       token_list("listed_in").alias("genres"))
    counts = (rows.select("type", "country", F.explode("genres").alias("genre"))
              .groupBy("type", "country", "genre").count())
    return top_k(counts, "genre", k, ["type", "country"], rank_col="rank").select(
        "type", "country", "genre", "count", "rank")


def country_type_pivot(titles: DataFrame) -> DataFrame:
    """Country tokens of all valid rows with movie, series and other counts side by side."""
    rows = drop_blank(titles).select("type", F.explode(token_list("country")).alias("country"))
    is_movie = F.coalesce(F.col("type") == MOVIE, F.lit(False))
    is_series = F.coalesce(F.col("type") == SERIES, F.lit(False))
    counted = rows.groupBy("country").agg(
        F.count_if(is_movie).alias("movies"), F.count_if(is_series).alias("series"),
        F.count(F.lit(1)).alias("total"))
    return counted.select("country", "movies", "series",
                          (F.col("total") - F.col("movies") - F.col("series")).alias("other"), "total")


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """Per segment, how many rows list each unordered pair of two different genres.

    Each row's distinct genres are sorted, and its pairs are generated from
    that short list inside the row, so no group-wide pairing ever happens.
    """
    rows = segment_rows(titles).select("type", F.array_sort(name_list("listed_in")).alias("g"))
    pairs = F.flatten(F.transform(
        F.col("g"), lambda a, i: F.transform(F.slice(F.col("g"), i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                                             lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (rows.where(F.size("g") >= 2).select("type", F.explode(pairs).alias("p"))
            .groupBy("type", F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).count())


def length_stats_by_genre(titles: DataFrame) -> DataFrame:
    """Length statistics per segment and genre; a row counts once per distinct genre."""
    rows = segment_rows(titles).select("type", F.explode(name_list("listed_in")).alias("genre"),
                                       first_int("duration").alias("length"))
    return rows.groupBy("type", "genre").agg(
        F.count(F.lit(1)).alias("titles"), F.count("length").alias("measured"),
        F.avg("length").alias("mean_length"), F.min("length").alias("min_length"),
        F.max("length").alias("max_length"), F.stddev_samp("length").alias("stddev_length"))


def movie_length_histogram(titles: DataFrame) -> DataFrame:
    """Rows per length bin: ten-minute bins for movies, one bin per season count for series."""
    length = first_int("duration")
    bin_start = F.when(F.col("type") == MOVIE, length - length % 10).otherwise(length)
    return segment_rows(titles).groupBy("type", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("titles"))


# --- people ------------------------------------------------------------------------

def top_people(titles: DataFrame, column: str, out: str, k: int = 20) -> DataFrame:
    """The ``k`` names of a comma list credited on the most rows, per segment."""
    counts = (segment_rows(titles).select("type", F.explode(name_list(column)).alias(out))
              .groupBy("type", out).count())
    return top_k(counts, out, k, ["type"], rank_col="rank").select("type", out, "count", "rank")


def director_title_span(titles: DataFrame) -> DataFrame:
    """Per director: distinct show_ids overall and per segment, and the span of strict years.

    Credits are first reduced to one row per (director, show_id), so the
    distinct counts become plain sums and a prolific director's rows are
    combined map-side.
    """
    credits = drop_blank(titles).select(F.explode(name_list("director")).alias("director"), "show_id",
                                        "type", strict_int("release_year").alias("year"))
    per_title = credits.groupBy("director", "show_id").agg(
        F.max(F.coalesce(F.col("type") == MOVIE, F.lit(False)).cast("int")).alias("m"),
        F.max(F.coalesce(F.col("type") == SERIES, F.lit(False)).cast("int")).alias("s"),
        F.min("year").alias("lo"), F.max("year").alias("hi"))
    return per_title.groupBy("director").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("m").cast("long").alias("movies"),
        F.sum("s").cast("long").alias("series"), F.min("lo").alias("first_year"),
        F.max("hi").alias("last_year"))


# --- ratings --------------------------------------------------------------------------

def rating_audience_mix(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of each segment's rows per audience group of its rating ('invalid' when none)."""
    vocab = F.broadcast(codes.select(F.col("rating").alias("_code"), "audience").dropDuplicates(["_code"]))
    rows = segment_rows(titles).select("type", "rating").join(vocab, F.col("rating") == F.col("_code"), "left")
    counts = (rows.groupBy("type", F.coalesce("audience", F.lit("invalid")).alias("audience"))
              .agg(F.count(F.lit(1)).alias("titles")))
    share = F.col("titles") / F.sum("titles").over(Window.partitionBy("type"))
    return counts.select("type", "audience", "titles", share.alias("share"))


def rating_rollup(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per segment and valid rating, with a subtotal per segment and a grand total.

    The detail counts are aggregated first; the rollup then expands only
    those few rows.
    """
    rows = keep_allowed(segment_rows(titles).select("type", "rating"), "rating", codes)
    detail = rows.groupBy("type", "rating").agg(F.count(F.lit(1)).alias("n"))
    rolled = detail.rollup("type", "rating").agg(F.sum("n").alias("titles"),
                                                 F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("detail")).when(F.col("_gid") == 1, F.lit("type"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "type", "rating", F.col("titles").cast("long"))


def type_decade_cube(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows for every combination of segment, release decade and valid rating, with subtotals.

    level marks rolled-up dimensions with '1' in the order type, decade,
    rating, so a rolled-up value and a NULL value stay apart.
    """
    rows = rating_if_valid(segment_rows(titles).select("type", "release_year", "rating"), codes)
    detail = (rows.groupBy("type", decade(strict_int("release_year")).alias("decade"),
                           F.col("valid_rating").alias("rating"))
              .agg(F.count(F.lit(1)).alias("n")))
    cubed = detail.cube("type", "decade", "rating").agg(
        F.sum("n").alias("titles"),
        F.concat(*[F.grouping(c).cast("string") for c in ("type", "decade", "rating")]).alias("level"))
    return cubed.select("type", "decade", "rating", "level", F.col("titles").cast("long"))


# --- profiles and picks ------------------------------------------------------------------

def _profile_rows(titles: DataFrame, codes: DataFrame) -> DataFrame:
    rows = rating_if_valid(segment_rows(titles).select(
        "type", "country", "listed_in", "rating", "duration", "release_year"), codes)
    return rows.withColumn("length", first_int("duration"))


def segment_profiles_by_country(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Per segment and country token: rows, mode genre, mode valid rating, rounded mean length."""
    rows = _profile_rows(titles, codes).withColumn("country", F.explode(token_list("country")))
    valid = F.filter(F.array(F.col("valid_rating")), lambda v: v.isNotNull())
    return profiles_by(rows, ["type", "country"],
                       {"genre": token_list("listed_in"), "rating": valid})


def decade_profiles(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Per segment and release decade (NULL is one): mode genre, country, valid rating, length."""
    rows = _profile_rows(titles, codes).withColumn("decade", decade(strict_int("release_year")))
    valid = F.filter(F.array(F.col("valid_rating")), lambda v: v.isNotNull())
    out = profiles_by(rows, ["type", "decade"], {"genre": token_list("listed_in"),
                                                 "country": token_list("country"), "rating": valid})
    return out.drop("titles")


def newest_title_per_genre(titles: DataFrame) -> DataFrame:
    """Per segment and genre, the newest member: greatest strict year (NULL last), then show_id, title."""
    rows = segment_rows(titles).select("type", F.explode(name_list("listed_in")).alias("genre"), "show_id",
                                       "title", strict_int("release_year").alias("release_year_int"))
    return newest_per_group(rows, ["type", "genre"], "release_year_int", ["show_id", "title"],
                            ["show_id", "title", "release_year_int"])


def newest_title_per_country(titles: DataFrame) -> DataFrame:
    """Per segment and country token, the newest row, chosen as the recommendation chooses."""
    rows = segment_rows(titles).select("type", F.explode(name_list("country")).alias("country"), "show_id",
                                       "title", "listed_in", strict_int("release_year").alias("release_year"))
    return newest_per_group(rows, ["type", "country"], "release_year", ["show_id", "title", "listed_in"],
                            ["show_id", "title", "listed_in", "release_year"])


def longest_movies(titles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the greatest length, repeats taking a place each."""
    order = [F.col("length").desc(), F.col("show_id").asc_nulls_first(), F.col("title").asc_nulls_first(),
             F.col("duration").asc_nulls_first()]
    rows = (drop_blank(titles).where(F.col("type") == MOVIE)
            .select("show_id", "title", "duration", first_int("duration").alias("length"))
            .where(F.col("length").isNotNull()))
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "show_id", "title",
                      "duration", "length")


# --- synopsis words ----------------------------------------------------------------------

# A word: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def description_top_terms(titles: DataFrame, k: int = 50) -> DataFrame:
    """Per segment, the ``k`` most used words of lower-cased synopses, with the rows using each.

    Each row emits its words once per occurrence and once more per distinct
    word, tagged, so word counts and row counts come from one aggregation.
    """
    words = F.filter(F.regexp_extract_all(F.lower("description"), F.lit(WORD_PATTERN), 0),
                     lambda w: F.length(w) > 1)
    rows = (segment_rows(titles).where(F.col("description").isNotNull())
            .select("type", words.alias("w")))

    def tag(values: Column, occurrence: int, first: int) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("word"), F.lit(occurrence).alias("o"),
                                                      F.lit(first).alias("f")))

    stream = F.concat(tag(F.col("w"), 1, 0), tag(F.array_distinct("w"), 0, 1))
    counts = (rows.select("type", F.explode(stream).alias("x"))
              .groupBy("type", F.col("x.word").alias("word"))
              .agg(F.sum("x.o").cast("long").alias("count"), F.sum("x.f").cast("long").alias("titles")))
    return top_k(counts, "word", k, ["type"], rank_col="rank").select("type", "rank", "word", "count", "titles")


# --- jobs over a folder of tables -----------------------------------------------------------

def additions_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return additions_per_month(read_catalog(spark, tables_dir))


def release_to_added_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_to_added_lag(read_catalog(spark, tables_dir))


def titles_by_release_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_by_release_year(read_catalog(spark, tables_dir))


def genre_trend_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_trend_by_year(read_catalog(spark, tables_dir))


def top_genres_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_genres_per_country(read_catalog(spark, tables_dir))


def country_type_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_type_pivot(read_catalog(spark, tables_dir))


def genre_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_counts(read_catalog(spark, tables_dir))


def length_stats_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_stats_by_genre(read_catalog(spark, tables_dir))


def movie_length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_length_histogram(read_catalog(spark, tables_dir))


def top_directors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_people(read_catalog(spark, tables_dir), "director", "director")


def top_cast_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_people(read_catalog(spark, tables_dir), "cast_members", "performer")


def director_title_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return director_title_span(read_catalog(spark, tables_dir))


def rating_audience_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_audience_mix(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def rating_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rollup(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def type_decade_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_decade_cube(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def segment_profiles_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_profiles_by_country(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def decade_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_profiles(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def newest_title_per_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_title_per_genre(read_catalog(spark, tables_dir))


def newest_title_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_title_per_country(read_catalog(spark, tables_dir))


def longest_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_movies(read_catalog(spark, tables_dir))


def description_top_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return description_top_terms(read_catalog(spark, tables_dir))
