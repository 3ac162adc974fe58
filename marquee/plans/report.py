"""The segment report: what a typical movie and series look like.

For each segment ('Movie' and 'TV Show') the report ranks genres, countries
and valid age ratings, averages the running time (minutes for movies, seasons
for series), condenses those into a profile, proposes a hypothetical new
title from the profile, and recommends the newest real title that matches it.

Design: the segment is a grouping key, so one plan serves both segments; the
three attributes are counted in one aggregation over an exploded array of
(attribute, value) pairs; the two-row profile table is broadcast back to the
titles for matching, and the newest match is a partial ``min`` aggregate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.catalog import first_int, half_even_int, strict_int, token_list, two_decimals
from marquee.operators.counting import token_counts, top_k, value_counts, with_rank
from marquee.operators.filters import MOVIE, SEGMENTS, SERIES, drop_blank, in_segments, keep_allowed, segment
from marquee.operators.picking import newest_key, pick_min
from marquee.sources.tables import read_catalog, read_rating_codes

# Per segment: fallback genre, country and rating used when a ranking is
# empty, and the text the concept title starts with.
SEGMENT_SETTINGS = [
    (MOVIE, "International Movies", "United States", "TV-MA", "Sombras em "),
    (SERIES, "International TV Shows", "United States", "TV-MA", "Conexões em "),
]
SETTINGS_SCHEMA = ("type string, default_genre string, default_country string, "
                   "default_rating string, concept_prefix string")
# Release year given to every concept title.
CONCEPT_YEAR = 2025

ATTRIBUTE_PAIR = T.ArrayType(T.StructType([T.StructField("attribute", T.StringType()),
                                            T.StructField("value", T.StringType())]))

PROFILE_COLUMNS = ["type", "genre", "country", "rating", "typical_length"]
PICK_TIES = ["show_id", "title", "country", "listed_in", "rating", "duration"]
PICK_COLUMNS = ["show_id", "title", "type", "country", "listed_in", "rating", "duration",
                "release_year"]


def segment_settings(spark: SparkSession) -> DataFrame:
    """The two-row table of segments with their defaults."""
    return spark.createDataFrame(SEGMENT_SETTINGS, SETTINGS_SCHEMA)


def with_rating_flag(df: DataFrame, codes: DataFrame, out: str = "rating_valid") -> DataFrame:
    """Add ``out``: the rating equals a vocabulary code exactly (false for NULL).

    The vocabulary is made distinct so the left join never multiplies rows;
    Spark broadcasts it when its size is below the broadcast threshold.
    """
    vocab = codes.select(F.col("rating").alias("_code")).distinct()
    joined = df.join(vocab, F.col("rating") == F.col("_code"), "left")
    return joined.withColumn(out, F.col("_code").isNotNull()).drop("_code")


# --- rankings and means -----------------------------------------------------

def type_counts(titles: DataFrame, k: int = 20) -> DataFrame:
    """Valid rows per stored type value (NULL and junk included), the ``k`` largest."""
    return top_k(value_counts(drop_blank(titles), "type"), "type", k)


def top_tokens(titles: DataFrame, segment_value: str, column: str, out: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of a comma-list column within one segment."""
    rows = segment(drop_blank(titles), segment_value)
    return top_k(token_counts(rows, column, out), out, k)


def top_valid_ratings(titles: DataFrame, codes: DataFrame, segment_value: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ratings of one segment that are vocabulary codes."""
    rows = keep_allowed(segment(drop_blank(titles), segment_value), "rating", codes)
    return top_k(value_counts(rows, "rating"), "rating", k)


def _mean_columns(avg: Column) -> list[Column]:
    return [avg.alias("avg_exact"), two_decimals(avg).alias("avg_text"),
            half_even_int(avg).alias("avg_rounded")]


def mean_length(titles: DataFrame, segment_value: str) -> DataFrame:
    """Mean of the first number in ``duration`` over one segment; always one row."""
    rows = segment(drop_blank(titles), segment_value)
    avg = rows.agg(F.avg(first_int("duration")).alias("_avg"))
    return avg.select(*_mean_columns(F.col("_avg")))


def segment_means(titles: DataFrame) -> DataFrame:
    """Mean length per segment present: type, avg_length."""
    rows = in_segments(drop_blank(titles))
    return rows.groupBy("type").agg(F.avg(first_int("duration")).alias("avg_length"))


# --- frequencies and profiles -----------------------------------------------

def attribute_pairs(rows: DataFrame) -> Column:
    """Every (attribute, value) a row contributes: genre and country tokens and a valid rating.

    Concatenating the lists (instead of exploding one after the other) keeps
    one row's genres from multiplying its country counts.
    """
    def tagged(name: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(name).alias("attribute"), v.alias("value")))

    rating = F.filter(F.array(F.struct(F.lit("rating").alias("attribute"), F.col("rating").alias("value"))),
                      lambda _: F.col("rating_valid"))
    return F.concat(tagged("genre", token_list("listed_in")), tagged("country", token_list("country")),
                    rating.cast(ATTRIBUTE_PAIR))


def attribute_frequencies(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Full frequency tables of genre, country and valid rating per segment, ranked.

    Columns: type, attribute, value, count, rank (1-based within type and
    attribute by count descending, then value ascending).
    """
    rows = with_rating_flag(in_segments(drop_blank(titles)).select(
        "type", "listed_in", "country", "rating"), codes)
    pairs = rows.select("type", F.explode(attribute_pairs(rows)).alias("p"))
    counts = pairs.groupBy("type", F.col("p.attribute").alias("attribute"),
                           F.col("p.value").alias("value")).count()
    return with_rank(counts, "value", ["type", "attribute"])


def profiles_from(frequencies: DataFrame, means: DataFrame, settings: DataFrame) -> DataFrame:
    """Assemble profiles from ranked frequencies and means, with per-segment defaults."""
    heads = (frequencies.where(F.col("rank") == 1).groupBy("type")
             .agg(*[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a)
                    for a in ("genre", "country", "rating")]))
    joined = settings.join(heads, "type", "left").join(means, "type", "left")
    return joined.select(
        "type",
        F.coalesce("genre", "default_genre").alias("genre"),
        F.coalesce("country", "default_country").alias("country"),
        F.coalesce("rating", "default_rating").alias("rating"),
        half_even_int("avg_length").alias("typical_length"))


def segment_profiles(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """One profile per segment, always two rows: modes, rounded mean length, defaults."""
    spark = titles.sparkSession
    return profiles_from(attribute_frequencies(titles, codes), segment_means(titles),
                         segment_settings(spark))


def concepts(profiles: DataFrame) -> DataFrame:
    """A hypothetical new title per profile: prefix plus country, the profile's fields."""
    prefix = None
    for seg, *_, start in SEGMENT_SETTINGS:
        prefix = (F.when(F.col("type") == seg, F.lit(start)) if prefix is None
                  else prefix.when(F.col("type") == seg, F.lit(start)))
    return profiles.select(
        F.concat(prefix, F.col("country")).alias("title"), "type", "genre", "country",
        "typical_length", "rating", F.lit(CONCEPT_YEAR).alias("release_year"))


# --- matching and recommendation --------------------------------------------

def profile_matches(titles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid segment rows whose lists contain the profile's genre and country and whose
    rating equals its rating; raw columns plus ``release_year_int``.

    Matching is by substring, as the profile is a display value ('Niger'
    matches 'Nigeria').  The profile table has one row per segment, so it is
    broadcast and the join keeps the titles where they are.
    """
    rows = in_segments(drop_blank(titles)).select(
        "show_id", "type", "title", "country", "listed_in", "rating", "duration", "release_year")
    p = F.broadcast(profiles.select(F.col("type").alias("_p_type"), F.col("genre").alias("_p_genre"),
                                    F.col("country").alias("_p_country"),
                                    F.col("rating").alias("_p_rating")))
    cond = ((F.col("type") == F.col("_p_type")) & F.col("listed_in").contains(F.col("_p_genre"))
            & F.col("country").contains(F.col("_p_country")) & (F.col("rating") == F.col("_p_rating")))
    matched = rows.join(p, cond, "inner")
    return matched.select("show_id", "type", "title", "country", "listed_in", "rating", "duration",
                          "release_year", strict_int("release_year").alias("release_year_int"))


def recommendations(matches: DataFrame) -> DataFrame:
    """Per segment, the newest match: greatest year (NULL last), then the tie columns."""
    key = newest_key(F.col("release_year_int"), [F.col(c) for c in PICK_TIES])
    carry = ([F.col(c) for c in PICK_COLUMNS[:-1] if c != "type"]
             + [F.col("release_year_int").alias("release_year")])
    return pick_min(matches, ["type"], key, carry).select(*PICK_COLUMNS)


def report_rows(profiles: DataFrame, picks: DataFrame) -> DataFrame:
    """One row per segment: profile, concept title and the recommended title."""
    concept = concepts(profiles).select("type", F.col("title").alias("concept_title"))
    pick = picks.select("type", F.col("show_id").alias("pick_show_id"),
                        F.col("title").alias("pick_title"),
                        F.col("release_year").alias("pick_release_year"))
    return (profiles.join(concept, "type", "left").join(pick, "type", "left")
            .select(*PROFILE_COLUMNS, "concept_title", "pick_show_id", "pick_title",
                    "pick_release_year"))


# --- the whole report ---------------------------------------------------------

def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_all(sections: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write independent sections concurrently (one Spark job each) and read them back."""
    with ThreadPoolExecutor(max_workers=max(1, len(sections))) as pool:
        futures = {name: pool.submit(_write, df, f"{out_dir}/{name}") for name, df in sections.items()}
        return {name: f.result() for name, f in futures.items()}


def write_segment_report(titles: DataFrame, codes: DataFrame, out_dir: str) -> DataFrame:
    """Run the whole report and write every section as a Parquet table under ``out_dir``.

    Sections: type_counts, the six top-10 rankings, both means, the full
    attribute frequencies, segment_profiles, concepts, recommendations and
    segment_report.  Each stage reads the previous stage's written table, so
    the catalog is scanned three times (types, frequencies with means, and
    matching) and no stage recomputes another's lineage.  Sections that do
    not depend on each other are written as concurrent jobs.
    """
    spark = titles.sparkSession
    valid = drop_blank(titles)
    settings = segment_settings(spark)
    first = _write_all({"type_counts": type_counts(valid),
                        "attribute_frequencies": attribute_frequencies(valid, codes),
                        "segment_means": segment_means(valid)}, out_dir)
    freq, means = first["attribute_frequencies"], first["segment_means"]

    sections = {}
    for seg, label in ((MOVIE, "movie"), (SERIES, "series")):
        for attribute in ("genre", "country", "rating"):
            sections[f"{label}_top_{attribute}s"] = (
                freq.where((F.col("type") == seg) & (F.col("attribute") == attribute) & (F.col("rank") <= 10))
                .select(F.col("value").alias(attribute), "count"))
        sections[f"{label}_mean_length"] = (settings.where(F.col("type") == seg).join(means, "type", "left")
                                            .select(*_mean_columns(F.col("avg_length"))))
    sections["segment_profiles"] = profiles_from(freq, means, settings)
    profiles = _write_all(sections, out_dir)["segment_profiles"]

    second = _write_all({"concepts": concepts(profiles),
                         "recommendations": recommendations(profile_matches(valid, profiles))}, out_dir)
    return _write(report_rows(profiles, second["recommendations"]), f"{out_dir}/segment_report")


# --- jobs over a folder of tables ---------------------------------------------

def type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_counts(read_catalog(spark, tables_dir))


def movie_top_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tokens(read_catalog(spark, tables_dir), MOVIE, "listed_in", "genre")


def movie_top_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tokens(read_catalog(spark, tables_dir), MOVIE, "country", "country")


def movie_top_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_valid_ratings(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir), MOVIE)


def series_top_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tokens(read_catalog(spark, tables_dir), SERIES, "listed_in", "genre")


def series_top_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tokens(read_catalog(spark, tables_dir), SERIES, "country", "country")


def series_top_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_valid_ratings(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir), SERIES)


def movie_avg_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_length(read_catalog(spark, tables_dir), MOVIE)


def series_avg_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_length(read_catalog(spark, tables_dir), SERIES)


def attribute_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_frequencies(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def segment_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_profiles(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))


def _concept_job(spark: SparkSession, tables_dir: str, seg: str) -> DataFrame:
    profiles = segment_profiles_job(spark, tables_dir).where(F.col("type") == seg)
    return concepts(profiles)


def movie_concept_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _concept_job(spark, tables_dir, MOVIE)


def series_concept_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _concept_job(spark, tables_dir, SERIES)


def profile_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = read_catalog(spark, tables_dir)
    return profile_matches(titles, segment_profiles(titles, read_rating_codes(spark, tables_dir)))


def _recommendation_job(spark: SparkSession, tables_dir: str, seg: str) -> DataFrame:
    titles = read_catalog(spark, tables_dir)
    profiles = segment_profiles(titles, read_rating_codes(spark, tables_dir)).where(F.col("type") == seg)
    return recommendations(profile_matches(titles, profiles))


def movie_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recommendation_job(spark, tables_dir, MOVIE)


def series_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recommendation_job(spark, tables_dir, SERIES)


def segment_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the report over ``tables_dir`` and write its sections to ``out_dir``
    (a fresh folder in the shared folder when not given)."""
    from marquee.session import run_dir

    out_dir = out_dir or run_dir(spark, "segment_report")
    return write_segment_report(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir),
                                out_dir)
