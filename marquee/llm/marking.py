"""Find or drop rows by a set of ids without shuffling the other rows.

A bitmap of fixed size marks the hashed ids. It is small enough for every task,
however many ids there are; the few rows that it lets through wrongly are
sorted out by an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))


def _marked(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``df`` with the column ``_marked``: False says that the id surely isn't in ``ids``."""
    bit = _bit(key)
    # at most BITS / 64 rows, whatever the number of ids
    marks = (ids.select((bit / 64).cast("long").alias("_slot"), F.pmod(bit, F.lit(64)).cast("int").alias("_at"))
             .groupBy("_slot").agg(F.expr("bit_or(shiftleft(1L, _at))").alias("_mask")))
    return (df.withColumns({"_slot": (bit / 64).cast("long"), "_at": F.pmod(bit, F.lit(64)).cast("int")})
            .join(F.broadcast(marks), "_slot", "left")
            .withColumn("_marked", F.expr("coalesce((_mask & shiftleft(1L, _at)) <> 0, false)"))
            .drop("_slot", "_at", "_mask"))


def rows_in(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids``."""
    return _marked(df, ids, key).where("_marked").drop("_marked").join(ids, key, "left_semi").select(*df.columns)


def rows_not_in(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` isn't in ``ids``; null keys stay."""
    marked = _marked(df, ids, key)
    return (marked.where("not _marked").select(*df.columns)
            .union(marked.where("_marked").drop("_marked").join(ids, key, "left_anti").select(*df.columns)))
