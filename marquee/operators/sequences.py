"""Ordered steps within a key (previous row, next row, running maximum) that survive hot keys.

A plain window partitioned by the key sorts each key's rows in one task, so a
key holding a large share of the rows becomes one huge task.  These operators
split every key into time buckets: the window runs per (key, bucket), and the
few values that cross a bucket boundary come from a second, small window over
one row per (key, bucket).  The order must be compatible with the bucket: a
row in an earlier bucket always sorts before a row in a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def time_bucket(ts: Column | str) -> Column:
    """The index of the clock hour that holds ``ts`` (hours since 1970-01-01).

    Built from the calendar fields, so it works the same for timestamps with
    and without a time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    return (days.cast("long") * 24 + F.hour(ts)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _ordered(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]


def with_neighbor(df: DataFrame, key: str, order: Sequence[str], value: Column, bucket: Column,
                  out: str, following: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``
    (the next row when ``following``); NULL for the first (last) row.

    ``order`` must make rows of one key unique and must not decrease with
    ``bucket``.
    """
    framed = df.withColumn("_bucket", bucket).withColumn("_value", value)
    inner = Window.partitionBy(key, "_bucket").orderBy(*_ordered(order, following))
    local = framed.withColumn(out, F.lag("_value").over(inner))

    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col("_value").alias("v"))
    edge_agg = F.min(edge) if following else F.max(edge)
    edges = framed.groupBy(key, "_bucket").agg(edge_agg.alias("_edge"))
    across = Window.partitionBy(key).orderBy(F.col("_bucket").desc() if following else F.col("_bucket").asc())
    carried = edges.select(key, "_bucket", F.lag(F.col("_edge.v")).over(across).alias("_carried"))

    joined = local.join(carried, [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carried"))).drop(
        "_bucket", "_value", "_carried")


def with_running_max(df: DataFrame, key: str, order: Sequence[str], value: Column, bucket: Column,
                     out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over this and all earlier rows of the same ``key``."""
    framed = df.withColumn("_bucket", bucket).withColumn("_value", value)
    inner = (Window.partitionBy(key, "_bucket").orderBy(*_ordered(order, False))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = framed.withColumn(out, F.max("_value").over(inner))
    per_bucket = framed.groupBy(key, "_bucket").agg(F.max("_value").alias("_bmax"))
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(key, "_bucket", F.max("_bmax").over(before).alias("_carried"))
    joined = local.join(carried, [key, "_bucket"], "left")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carried"))).drop(
        "_bucket", "_value", "_carried")
