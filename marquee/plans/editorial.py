"""Jobs for editors: ideas for new titles, phrase search, and what changes did to the report.

``concept_gaps`` finds the genre and country combinations a segment lacks
most, ``title_search_index`` looks up a list of phrases in all synopses at
once, ``change_impact`` compares the segment report at two moments, and
``concept_backtest`` checks how well typical titles foretell the next ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.catalog import first_int, half_even_int, name_list, strict_int
from marquee.operators import changes as ch
from marquee.operators.counting import with_rank
from marquee.operators.filters import drop_blank, in_segments
from marquee.operators.picking import newest_key, pick_min
from marquee.plans import report
from marquee.session import shared_dir
from marquee.sources.tables import MERGED_COLUMNS, PAYLOAD_COLUMNS, read_catalog, read_changes, read_rating_codes

# --- gaps ------------------------------------------------------------------------


def _numbered(counts: DataFrame, value: str) -> DataFrame:
    """Each type's values numbered by size; one row per different value is left by now."""
    return with_rank(counts, value, ["type"], count_col=f"{value}_titles", rank_col="place")


def concept_gaps(titles: DataFrame, k: int = 10) -> DataFrame:
    """Per type the ``k`` genre and country combinations with the largest gap.

    The gap is how many more titles a combination would have if genres and
    countries were independent.  Combinations no title has count too, but they
    are never all formed: a genre found with m countries has its k largest
    missing ones among the m + k largest countries.  Gaps are compared as whole
    numbers, multiplied by the number of titles.
    """
    rows = (in_segments(drop_blank(titles)).select("type", name_list("listed_in").alias("genres"), name_list("country").alias("countries"))
            .where((F.size("genres") > 0) & (F.size("countries") > 0)))
    total = rows.groupBy("type").agg(F.count("*").alias("n"))
    genres = rows.select("type", F.explode("genres").alias("genre")).groupBy("type", "genre").agg(F.count("*").alias("genre_titles"))
    countries = rows.select("type", F.explode("countries").alias("country")).groupBy("type", "country").agg(F.count("*").alias("country_titles"))
    pairs = (rows.select("type", F.explode("genres").alias("genre"), "countries").select("type", "genre", F.explode("countries").alias("country"))
             .groupBy("type", "genre", "country").agg(F.count("*").alias("titles")))
    held = pairs.groupBy("type", "genre").agg(F.count("*").cast("int").alias("held"))
    tried = held.select("type", "genre", F.explode(F.sequence(F.lit(1), F.col("held") + k)).alias("place"))
    missing = (tried.join(_numbered(countries, "country").select("type", "place", "country"), ["type", "place"])
               .join(pairs, ["type", "genre", "country"], "left_anti").select("type", "genre", "country", F.lit(0).cast("long").alias("titles")))
    exact = F.col("genre_titles").cast("decimal(19,0)") * F.col("country_titles") - F.col("titles").cast("decimal(19,0)") * F.col("n")
    gaps = (pairs.union(missing).join(genres, ["type", "genre"]).join(countries, ["type", "country"]).join(F.broadcast(total), "type")
            .withColumn("exact", exact).where("exact > 0").withColumn("pair", F.struct("genre", "country")))
    return (with_rank(gaps, "pair", ["type"], count_col="exact").where(F.col("rank") <= k)
            .select("type", "rank", "genre", "country", "genre_titles", "country_titles", "titles",
                    (F.col("genre_titles").cast("double") * F.col("country_titles") / F.col("n")).alias("expected"),
                    (F.col("exact").cast("double") / F.col("n")).alias("gap")))


# --- phrases -----------------------------------------------------------------------

PHRASES = ("secret", "last secret", "lost city", "the river", "treasure map")


def title_search_index(titles: DataFrame, phrases: Iterable[str] = PHRASES) -> DataFrame:
    """Per phrase and show_id: how many rows have the phrase in their description, and how many phrases the show_id has.

    All phrases are looked for in one pass over each description, by an
    automaton that costs the same for a long list as for a short one.  Phrases
    match literally and case-sensitively, also within each other.
    """
    wanted = sorted(set(phrases))
    if not all(wanted):
        raise ValueError("a phrase is empty")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in wanted:
            automaton.add_word(phrase, phrase)
        if wanted:
            automaton.make_automaton()
        for batch in batches:
            ids, found = [], []
            for show_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for phrase in {phrase for _, phrase in automaton.iter(text)} if wanted else ():
                    ids.append(show_id), found.append(phrase)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(ids, pa.string())], names=["phrase", "show_id"])

    rows = drop_blank(titles).where("description is not null").select("show_id", "description")
    matches = rows.mapInArrow(find, "phrase string, show_id string").groupBy("phrase", "show_id").agg(F.count("*").alias("matching_rows"))
    return matches.withColumn("phrases_found", F.expr("cast(count(*) over (partition by show_id) as int)"))


# --- impact ------------------------------------------------------------------------

BEFORE, AFTER = "2026-07-01 00:00:00", "2027-01-01 00:00:00"
SIDES = ("before", "after")
ATTRIBUTES = ("genre", "country", "rating")


def at_both_instants(titles: DataFrame, changes: DataFrame, before: str, after: str) -> DataFrame:
    """The merged catalog at two instants in one table: its rows, and whether each stood there ``before`` and ``after``."""
    state = F.struct("changed_at", "change_id", "op", *PAYLOAD_COLUMNS)
    winners = changes.groupBy("show_id").agg(*[
        F.max(F.when(F.col("changed_at") <= F.lit(instant).cast("timestamp_ntz"), state)).alias(side)
        for side, instant in zip(SIDES, (before, after))]).where("before is not null or after is not null")
    base = (ch.base_catalog(titles).join(winners, "show_id", "left")
            .select(*MERGED_COLUMNS, F.col("before").isNull().alias("before"), F.col("after").isNull().alias("after")))
    versions = [winners.where(F.col(side)["op"] == "upsert").select(
        "show_id", *[F.col(side)[c].alias(c) for c in PAYLOAD_COLUMNS], *[F.lit(s == side).alias(s) for s in SIDES]) for side in SIDES]
    return base.where("before or after").union(versions[0]).union(versions[1])


def _by_side(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows with a column per side become a row per side, named in ``side``."""
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias(value)) for s in SIDES]))
    return rows.select(*keys, sides.alias("s")).select("s.side", *keys, f"s.{value}")


def _per_field(name: str, value: Column, support: Column) -> Column:
    return F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"), F.coalesce(support, F.lit(0)).cast("long").alias("support"))


def change_impact(titles: DataFrame, changes: DataFrame, codes: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Every field of the segment report at two instants, with what supports it.

    Fields are the profile's genre, country, rating and typical length, and the
    recommended title's id, title and year: always 14 rows.  Titles and changes
    are read once for both instants; counts carry a side for each.
    """
    rows = in_segments(drop_blank(at_both_instants(titles, changes, before, after)))
    rows = report.with_rating_flag(rows, codes).persist()
    counts = (rows.select("type", *SIDES, F.explode(report.attribute_pairs(rows)).alias("p"))
              .groupBy("type", F.col("p.attribute").alias("attribute"), F.col("p.value").alias("value"))
              .agg(*[F.count_if(s).alias(s) for s in SIDES]))
    ranked = with_rank(_by_side(counts, ["type", "attribute", "value"], "count").where("count > 0"), "value", ["side", "type", "attribute"])
    heads = (ranked.where("rank = 1").groupBy("side", "type")
             .agg(*[F.max(F.when(F.col("attribute") == a, F.struct("value", "count"))).alias(a) for a in ATTRIBUTES]))
    length = first_int("duration")
    sums = rows.groupBy("type").agg(*[F.struct(F.avg(F.when(F.col(s), length)).alias("mean"), F.count(F.when(F.col(s), length)).alias("n"))
                                      .alias(s) for s in SIDES])
    sides = rows.sparkSession.createDataFrame([(s,) for s in SIDES], "side string")
    profiles = (F.broadcast(sides).crossJoin(report.segment_settings(rows.sparkSession))
                .join(heads, ["side", "type"], "left").join(_by_side(sums, ["type"], "length"), ["side", "type"], "left")
                .select("side", "type", "length", *[F.struct(F.coalesce(F.col(a)["value"], f"default_{a}").alias("value"),
                                                             F.col(a)["count"].alias("count")).alias(a) for a in ATTRIBUTES]))
    profiles = profiles.persist()  # four rows

    wanted = profiles.select("side", F.col("type").alias("_type"), *[F.col(a)["value"].alias(f"_{a}") for a in ATTRIBUTES])
    present = F.when(F.col("side") == SIDES[0], F.col(SIDES[0])).otherwise(F.col(SIDES[1]))
    matched = (rows.join(F.broadcast(wanted), (F.col("type") == F.col("_type")) & F.col("listed_in").contains(F.col("_genre"))
                         & F.col("country").contains(F.col("_country")) & (F.col("rating") == F.col("_rating")))
               .where(present).withColumn("year", strict_int("release_year")))
    picks = pick_min(matched, ["side", "type"], newest_key(F.col("year"), [F.col(c) for c in report.PICK_TIES]),
                     [F.col("show_id"), F.col("title"), F.col("year")])
    support = matched.groupBy("side", "type").agg(F.count("*").alias("matches"))
    fields = F.array(*[_per_field(a, F.col(a)["value"], F.col(a)["count"]) for a in ATTRIBUTES],
                     _per_field("typical_length", half_even_int(F.col("length.mean")), F.col("length.n")),
                     _per_field("pick_show_id", F.col("show_id"), F.col("matches")), _per_field("pick_title", F.col("title"), F.col("matches")),
                     _per_field("pick_release_year", F.col("year"), F.col("matches")))
    found = (profiles.join(picks, ["side", "type"], "left").join(support, ["side", "type"], "left")
             .select("side", "type", F.explode(fields).alias("f")).select("side", "type", "f.*"))
    one, two = ([F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{name}{s}") for c, name in (("value", ""), ("support", "support_"))]
                for s in SIDES)
    return (found.groupBy("type", "field").agg(one[0], two[0], one[1], two[1])
            .select("type", "field", "before", "after", (~F.col("before").eqNullSafe(F.col("after"))).alias("changed"),
                    "support_before", "support_after"))


# --- backtest -----------------------------------------------------------------------

FEW_YEARS = 20_000

def concept_backtest(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Per type and release year: the profile of all earlier years, and how many of the year's titles match it.

    A value's running total only grows, so the leading value of a year is the
    best of that year's totals and the leader before it.  That takes one count
    per value and year, however many years there are, and no earlier year is
    counted again.
    """
    rows = (in_segments(drop_blank(titles)).withColumn("year", strict_int("release_year")).where("year is not null")
            .select("type", "year", "listed_in", "country", "rating", first_int("duration").alias("length")))
    judged = report.with_rating_flag(rows, codes)
    so_far = Window.partitionBy("type", "attribute", "value").orderBy("year")
    totals = (judged.select("type", "year", F.explode(report.attribute_pairs(judged)).alias("p")).groupBy("type", "year", "p.attribute", "p.value")
              .count().withColumn("lead", F.struct((-F.sum("count").over(so_far)).alias("n"), "value")))
    leads = totals.groupBy("type", "year").agg(*[F.min(F.when(F.col("attribute") == a, F.col("lead"))).alias(a) for a in ATTRIBUTES])
    years = rows.groupBy("type", "year").agg(F.sum("length").alias("sum"), F.count("length").alias("n"))
    earlier = Window.partitionBy("type").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    profiles = (years.join(leads, ["type", "year"], "left").join(F.broadcast(report.segment_settings(titles.sparkSession)), "type")
                .select("type", "year", *[F.coalesce(F.min(a).over(earlier)["value"], f"default_{a}").alias(f"_{a}") for a in ATTRIBUTES],
                        half_even_int(F.sum("sum").over(earlier) / F.nullif(F.sum("n").over(earlier), F.lit(0))).alias("typical_length")))
    shared_dir(titles.sparkSession)
    profiles = profiles.checkpoint()
    if profiles.count() <= FEW_YEARS:  # as good as always; then the titles stay where they are
        profiles = F.broadcast(profiles)
    hit = {"genre": F.col("listed_in").contains(F.col("_genre")), "country": F.col("country").contains(F.col("_country")),
           "rating": F.col("rating") == F.col("_rating")}
    return (rows.join(profiles, ["type", "year"])
            .groupBy("type", F.col("year").alias("release_year"), *[F.col(f"_{a}").alias(f"{a}_") for a in ATTRIBUTES], "typical_length")
            .agg(F.count("*").alias("titles"), *[F.count_if(hit[a]).alias(f"{a}_hits") for a in ATTRIBUTES],
                 F.count_if(hit["genre"] & hit["country"] & hit["rating"]).alias("hits"), half_even_int(F.avg("length")).alias("actual_length"))
            .select("type", "release_year", *[F.col(f"{a}_").alias(a) for a in ATTRIBUTES], "typical_length", "titles",
                    *[f"{a}_hits" for a in ATTRIBUTES], "hits", "actual_length"))


# --- jobs over a folder of tables ---------------------------------------------------

def concept_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concept_gaps(read_catalog(spark, tables_dir))


def title_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_search_index(read_catalog(spark, tables_dir))


def catalog_change_impact_job(spark: SparkSession, tables_dir: str, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    return change_impact(read_catalog(spark, tables_dir), read_changes(spark, tables_dir), read_rating_codes(spark, tables_dir), before, after)


def concept_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concept_backtest(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir))
