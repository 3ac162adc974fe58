"""Jobs over the change feed: cleaning it, merging it into the catalog, and reading its history.

The feed may repeat a delivery (same change_id, same content), deliver
changes out of event-time order, and change a few titles very often.  Jobs
drop repeats by change_id, decide a title's state by event time, and compute
per-title sequences with bucketed windows so that busy titles are spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.catalog import is_blank, is_valid_id
from marquee.operators import changes as ch
from marquee.operators import merged_table
from marquee.operators.counting import top_k
from marquee.operators.filters import SEGMENTS, in_segments
from marquee.operators.sequences import micros_between, time_bucket, with_neighbor, with_running_max
from marquee.plans import report
from marquee.session import run_dir
from marquee.sources.tables import CHANGE_COLUMNS, MERGED_COLUMNS, PAYLOAD_COLUMNS, read_catalog, read_changes, \
    read_rating_codes

SESSION_GAP_SECONDS = 30 * 60
ROW_TYPE = "struct<" + ", ".join(f"{c}: string" for c in PAYLOAD_COLUMNS) + ">"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- cleaning ------------------------------------------------------------------------

def feed_validation(changes: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct change with the list of reasons that make it unsound.

    Reasons, in order: bad_op, blank_id, and for upserts bad_type, bad_rating,
    bad_year.  The rating vocabulary is a fixed code list and is broadcast.
    """
    vocab = F.broadcast(codes.select(F.col("rating").alias("_code")).distinct())
    rows = ch.dedup_changes(changes).join(vocab, F.col("rating") == F.col("_code"), "left")
    upsert = F.col("op") == "upsert"
    checks = [
        ("bad_op", ~F.coalesce(F.col("op").isin("upsert", "delete"), F.lit(False))),
        ("blank_id", F.coalesce(is_blank("show_id"), F.lit(False))),
        ("bad_type", upsert & ~F.coalesce(F.col("type").isin("Movie", "TV Show"), F.lit(False))),
        ("bad_rating", upsert & F.col("rating").isNotNull() & F.col("_code").isNull()),
        ("bad_year", upsert & F.col("release_year").isNotNull() & ~F.col("release_year").rlike(r"^[0-9]+\z")),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                        for name, cond in checks]))
    out = rows.select(*CHANGE_COLUMNS, reasons.alias("reasons"))
    return out.withColumn("accepted", F.size("reasons") == 0)


def validate_feed(changes: DataFrame, codes: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted changes to ``<out_dir>/feed/accepted=true`` (the clean feed) and
    rejected ones with their reasons to ``<out_dir>/feed/accepted=false`` (the
    quarantine), in one pass; return change_id, show_id, op, reasons, accepted."""
    judged = feed_validation(changes, codes)
    judged.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/feed")
    written = judged.sparkSession.read.parquet(f"{out_dir}/feed")
    return written.select("change_id", "show_id", "op", "reasons", F.col("accepted").cast("boolean"))


# --- history ------------------------------------------------------------------------------

def _bucket():
    return time_bucket("changed_at")


def history_versions(changes: DataFrame) -> DataFrame:
    """One row per change with the span during which its version was current."""
    rows = ch.dedup_changes(changes)
    nxt = with_neighbor(rows, "show_id", ["changed_at", "change_id"], F.col("changed_at"), _bucket(),
                        "valid_to", following=True)
    return nxt.select("change_id", "show_id", "op", F.col("changed_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "type", "title", "rating")


def late_changes(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Changes that reached the feed more than ``threshold_seconds`` after they were made."""
    delay = micros_between("changed_at", "ingested_at")
    rows = ch.dedup_changes(changes).where(delay > F.lit(threshold_seconds * 1_000_000))
    return rows.select("change_id", "show_id", "op", "changed_at", "ingested_at",
                       F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


def edit_sessions(changes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per title, runs of changes each less than ``gap_seconds`` after the previous one.

    A change opens a session when it has no predecessor or follows it by at
    least the gap; every change then belongs to the latest opening at or
    before it (a running maximum), and sessions are plain aggregates.
    """
    rows = ch.dedup_changes(changes).select("show_id", "change_id", "changed_at", "op")
    order = ["changed_at", "change_id"]
    prev = with_neighbor(rows, "show_id", order, F.col("changed_at"), _bucket(), "_prev")
    gap = micros_between("_prev", "changed_at")
    opens = F.when(F.col("_prev").isNull() | (gap >= F.lit(gap_seconds * 1_000_000)), F.col("changed_at"))
    located = with_running_max(prev, "show_id", order, opens, _bucket(), "session_start")
    return located.groupBy("show_id", "session_start").agg(
        (F.max("changed_at") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op") == "delete").alias("deletes"))


def busiest_titles(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most distinct changes, with their first and last change."""
    per_title = ch.dedup_changes(changes).groupBy("show_id").agg(
        F.count(F.lit(1)).alias("changes"), F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"))
    return top_k(per_title, "show_id", k, count_col="changes", rank_col="rank").select(
        "show_id", "changes", "first_change", "last_change", "rank")


def field_change_counts(changes: DataFrame) -> DataFrame:
    """Per payload field, how many consecutive upsert pairs of a title compare it and change it."""
    rows = ch.dedup_changes(changes).where(F.col("op") == "upsert")
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    paired = with_neighbor(rows, "show_id", ["changed_at", "change_id"], payload, _bucket(), "_prev")
    paired = paired.where(F.col("_prev").isNotNull())
    per_field = paired.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), (~F.col(c).eqNullSafe(F.col("_prev")[c])).alias("changed"))
        for c in PAYLOAD_COLUMNS])).alias("f")).select("f.*")
    counted = per_field.groupBy("field").agg(F.count(F.lit(1)).alias("compared"),
                                             F.count_if("changed").alias("changed"))
    fields = per_field.sparkSession.createDataFrame([(c,) for c in PAYLOAD_COLUMNS], "field string")
    return fields.join(counted, "field", "left").select(
        "field", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"),
        F.coalesce("changed", F.lit(0)).cast("long").alias("changed"))


def new_titles(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Feed titles unknown to the catalog whose deciding change is an upsert, with first sighting."""
    known = titles.where(is_valid_id("show_id")).select("show_id").distinct()
    winners = ch.latest_changes(changes)
    first_seen = changes.groupBy("show_id").agg(F.min("changed_at").alias("first_seen"))
    fresh = winners.where(F.col("op") == "upsert").join(known, "show_id", "left_anti")
    return fresh.join(first_seen, "show_id", "inner").select("show_id", "first_seen", "type", "title", "rating")


# --- restatement ------------------------------------------------------------------------------

FIRST_DAY, LAST_DAY = "2026-01-01", "2026-12-31"


def _bag(change: Column, delivered: Column, kind: str) -> Column:
    """How many rows of type ``kind`` a title has, and the row if it is a single one: from its deciding change or as delivered."""
    row = F.struct(*[change[c].alias(c) for c in PAYLOAD_COLUMNS])
    changed = F.when((change["op"] == "upsert") & (change["type"] == kind), F.struct(F.lit(1).cast("long").alias("n"), row.alias("row")))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast(ROW_TYPE).alias("row"))
    return F.coalesce(F.when(change.isNull(), delivered).otherwise(changed), none)


def daily_restatement(titles: DataFrame, changes: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per day and type: titles as reported that evening, as known once late changes are in, and titles that differ.

    A change counts from the day it was made in the restated catalog, and from
    the day it has also arrived in the reported one.  Each title yields a row
    for the days on which one of its two states may change; only the steps
    between them are summed up, so the catalog is never rebuilt for a day.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    change = F.struct("changed_at", "change_id", "op", *PAYLOAD_COLUMNS)
    made = F.greatest(F.to_date("changed_at"), first)
    arrived = F.when(F.col("ingested_at").isNotNull(), F.greatest(made, F.to_date("ingested_at")))
    events = F.explode(F.array(F.struct(made.alias("day"), F.lit(True).alias("made")), F.struct(arrived.alias("day"), F.lit(False).alias("made"))))
    days = (changes.where("changed_at is not null").select("show_id", change.alias("change"), events.alias("e")).where(F.col("e.day") <= last)
            .groupBy("show_id", F.col("e.day").alias("day")).agg(F.max(F.when(F.col("e.made"), F.col("change"))).alias("restated"),
                                                                 F.max(F.when(~F.col("e.made"), F.col("change"))).alias("reported")))
    base = in_segments(ch.base_catalog(titles)).groupBy("show_id", "type").agg(F.struct(
        F.count("*").alias("n"), F.min(F.struct(*PAYLOAD_COLUMNS)).alias("row")).alias("bag"))
    delivered = base.groupBy("show_id").agg(*[F.max(F.when(F.col("type") == t, F.col("bag"))).alias(f"_{i}") for i, t in enumerate(SEGMENTS)])

    by_day = Window.partitionBy("show_id").orderBy("day")
    states = days.join(delivered, "show_id", "left").withColumns({side: F.max(side).over(by_day) for side in ("restated", "reported")})
    steps = []
    for i, kind in enumerate(SEGMENTS):
        restated, reported = (_bag(F.col(side), F.col(f"_{i}"), kind) for side in ("restated", "reported"))
        states = states.withColumn(f"now_{i}", F.array(reported["n"], restated["n"], (~restated.eqNullSafe(reported)).cast("long")))
        at_first = F.coalesce(F.col(f"_{i}")["n"], F.lit(0))
        before = F.coalesce(F.lag(f"now_{i}").over(by_day), F.array(at_first, at_first, F.lit(0).cast("long")))
        steps.append(F.struct(F.lit(kind).alias("type"), F.zip_with(f"now_{i}", before, lambda now, was: now - was).alias("step")))
    moves = states.select("day", F.array(*steps).alias("steps")).select("day", F.explode("steps").alias("s")).select("day", "s.type", "s.step")
    start = base.groupBy("type").agg(F.sum("bag.n").alias("n")).select(first.alias("day"), "type", F.array("n", "n", F.lit(0).cast("long")).alias("step"))
    spark = titles.sparkSession
    grid = (spark.createDataFrame([(t,) for t in SEGMENTS], "type string")
            .select(F.explode(F.sequence(first, last)).alias("day"), "type", F.array(*[F.lit(0).cast("long")] * 3).alias("step")))
    counts = ["reported", "restated", "misreported"]
    per_day = moves.unionByName(start).unionByName(grid).groupBy("day", "type").agg(*[F.sum(F.col("step")[i]).alias(c) for i, c in enumerate(counts)])
    return per_day.select("day", "type", *[F.sum(c).over(Window.partitionBy("type").orderBy("day")).alias(c) for c in counts])


# --- merging ----------------------------------------------------------------------------------

def merge_into_table(titles: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Build the catalog table at ``<out_dir>/catalog`` from the valid catalog rows, add
    the whole feed to it, and return the merged catalog."""
    spark = titles.sparkSession
    table = f"{out_dir}/catalog"
    merged_table.create_table(ch.base_catalog(titles), table)
    merged_table.append_changes(spark, table, changes)
    merged_table.compact(spark, table)
    return merged_table.read_table(spark, table)


def snapshot_as_of(titles: DataFrame, changes: DataFrame, instant: str) -> DataFrame:
    """The catalog as it stood at ``instant`` ('YYYY-MM-DD hh:mm:ss', UTC wall clock like
    the feed's timestamps): only changes made at or before it apply."""
    made = changes.where(F.col("changed_at") <= F.lit(instant).cast("timestamp_ntz"))
    return ch.apply_changes(ch.base_catalog(titles), made)


# --- jobs over a folder of tables ---------------------------------------------------------------

def change_feed_dedup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed with one row per change_id as a table and return it."""
    out_dir = out_dir or run_dir(spark, "change_feed_dedup")
    return _write_and_read(ch.dedup_changes(read_changes(spark, tables_dir)), f"{out_dir}/feed")


def change_feed_validation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "change_feed_validation")
    return validate_feed(read_changes(spark, tables_dir), read_rating_codes(spark, tables_dir), out_dir)


def catalog_apply_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "catalog_apply_changes")
    return merge_into_table(read_catalog(spark, tables_dir), read_changes(spark, tables_dir), out_dir)


# Default moment of the snapshot, in UTC.
SNAPSHOT_INSTANT = "2026-07-01 00:00:00"


def catalog_snapshot_as_of_job(spark: SparkSession, tables_dir: str,
                               instant: str = SNAPSHOT_INSTANT) -> DataFrame:
    return snapshot_as_of(read_catalog(spark, tables_dir), read_changes(spark, tables_dir), instant)


def catalog_history_versions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the version history as a table (overwritten on rerun) and return it."""
    out_dir = out_dir or run_dir(spark, "catalog_history_versions")
    return _write_and_read(history_versions(read_changes(spark, tables_dir)), f"{out_dir}/history")


def late_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_changes(read_changes(spark, tables_dir))


def edit_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_sessions(read_changes(spark, tables_dir))


def busiest_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_titles(read_changes(spark, tables_dir))


def field_change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_change_counts(read_changes(spark, tables_dir))


def new_titles_from_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_titles(read_catalog(spark, tables_dir), read_changes(spark, tables_dir))


def report_after_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the catalog table, then write the segment report over the merged catalog."""
    out_dir = out_dir or run_dir(spark, "report_after_changes")
    merged = merge_into_table(read_catalog(spark, tables_dir), read_changes(spark, tables_dir), out_dir)
    return report.write_segment_report(merged, read_rating_codes(spark, tables_dir), f"{out_dir}/report")


def catalog_daily_restatement_job(spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    return daily_restatement(read_catalog(spark, tables_dir), read_changes(spark, tables_dir), first_day, last_day)
