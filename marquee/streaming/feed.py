"""Structured Streaming jobs that consume the change feed as it lands.

The feed lands as Parquet files in a folder, in arrival order.  Each job reads
that folder as a stream, keeps its progress (and any operator state) in a
checkpoint folder, and writes its result table so that a stop and restart
neither loses nor repeats a change:

* ``stream_dedup`` appends each change once to a clean feed table, keeping all
  change_ids it has seen in a state store on disk.
* ``changes_per_hour`` counts distinct changes per event-time hour and op.
* ``stream_merge`` appends every micro-batch to the versioned
  catalog table, so a late older change never overrides a newer one; it can
  also keep per-type title counts up to date.

``run_available`` processes whatever has landed and returns; calling it again
later picks up from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import merged_table

# Every change counts, however late it arrives, so each change_id seen is
# remembered for good. This store keeps them on disk instead of in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(wall_clock: Column) -> Column:
    """A UTC wall-clock timestamp without zone as the same instant with zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def utc_wall_clock(instant: Column) -> Column:
    """The inverse of ``utc_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def change_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landed feed files as a stream, ``files_per_batch`` files per micro-batch."""
    schema = spark.read.parquet(feed_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def run_available(writer, checkpoint_dir: str) -> None:
    """Start ``writer`` on everything that has landed, wait until it is processed, stop."""
    spark = SparkSession.active()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_dedup(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Append each change_id once to the clean feed table ``out_dir`` and return that table."""
    stream = change_stream(spark, feed_dir, files_per_batch)
    once = stream.dropDuplicates(["change_id"])
    run_available(once.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  checkpoint_dir)
    return spark.read.parquet(out_dir)


def changes_per_hour(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Distinct changes per one-hour event-time window and op, kept in the table ``out_dir``.

    Windows stay open for late changes; the table is rewritten with the full
    set of windows after every micro-batch (a year of hours per op is small).
    """
    stream = change_stream(spark, feed_dir, files_per_batch)
    counts = (stream.dropDuplicates(["change_id"])
              .groupBy(F.window(utc_instant(F.col("changed_at")), "1 hour").alias("w"), "op")
              .agg(F.count(F.lit(1)).alias("changes")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_wall_clock(F.col("w.start")).alias("window_start"),
                      utc_wall_clock(F.col("w.end")).alias("window_end"), "op", "changes")
         .write.mode("overwrite").parquet(out_dir))

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    return spark.read.parquet(out_dir)


def stream_merge(spark: SparkSession, base: DataFrame, feed_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, keep_counts: bool = False, compact_after: int = 20,
                 on_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Keep the catalog table ``<out_dir>/catalog`` current with the streamed feed.

    The table starts from ``base`` the first time; every micro-batch appends
    its changes, and ``compact_after`` batches are folded into a new base.  With
    ``keep_counts`` the table keeps the number of titles per type as well.
    Returns the catalog rows.
    """
    table = f"{out_dir}/catalog"
    if not merged_table.versions(spark, table):
        merged_table.create_table(base, table, keep_counts)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged_table.append_changes(spark, table, batch)
        merged_table.compact(spark, table, compact_after)
        if on_batch is not None:
            on_batch(batch, batch_id)

    run_available(change_stream(spark, feed_dir, files_per_batch).writeStream.foreachBatch(apply), checkpoint_dir)
    return merged_table.read_table(spark, table)


def type_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Titles per type of the streamed catalog, if ``stream_merge`` keeps counts."""
    return merged_table.type_counts(spark, f"{out_dir}/catalog")
