"""Frequency tables and top-k rankings.

Counting uses ``groupBy().count()``, which Spark runs as a partial
(map-side) aggregate before the shuffle, so a value that holds a large share
of the rows never lands whole in one task.  Rankings are taken after the
aggregation, over one row per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.catalog import half_even_int, tokens


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``col`` (NULL is a value), optionally within ``by`` groups."""
    return df.groupBy(*by, col).count()


def explode_tokens(df: DataFrame, col: str, out: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of the comma list ``col`` (stripped, non-empty, repeats kept)."""
    return df.select(*keep, F.explode(tokens(col)).alias(out))


def token_counts(df: DataFrame, col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token of the comma list ``col``, within ``by`` groups."""
    return explode_tokens(df, col, out, by).groupBy(*by, out).count()


def _order(count_col: str, value_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(value_col).asc_nulls_first()]


def top_k(counts: DataFrame, value_col: str, k: int, by: Sequence[str] = (),
          count_col: str = "count", rank_col: str | None = None) -> DataFrame:
    """The ``k`` most frequent values: count descending, then value ascending, NULL first.

    Without ``by`` this plans as a single top-k (``TakeOrderedAndProject``).
    With ``by`` it ranks inside each group; the literal bound lets Spark trim
    every partition to ``k`` rows per group before the window shuffle.
    """
    if not by:
        out = counts.orderBy(*_order(count_col, value_col)).limit(k)
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(
                Window.orderBy(*_order(count_col, value_col))))
        return out
    ranked = with_rank(counts, value_col, by, count_col, rank_col or "_rank")
    ranked = ranked.where(F.col(rank_col or "_rank") <= k)
    return ranked if rank_col else ranked.drop("_rank")


def with_rank(counts: DataFrame, value_col: str, by: Sequence[str],
              count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each value within its ``by`` group."""
    w = Window.partitionBy(*by).orderBy(*_order(count_col, value_col))
    return counts.withColumn(rank_col, F.row_number().over(w))


def tagged(name: str, values: Column) -> Column:
    """An array of (attribute, value) structs: ``name`` paired with each element of ``values``."""
    return F.transform(values, lambda v: F.struct(F.lit(name).alias("attribute"),
                                                  v.cast("string").alias("value")))


def profiles_by(rows: DataFrame, keys: Sequence[str], lists: dict[str, Column],
                length: str = "length") -> DataFrame:
    """Per ``keys`` group: row count, the mode of each named list, and the rounded mean length.

    ``lists`` maps an output name to an array column; every element counts
    once, and the mode is the most frequent element, ties to the smallest
    (NULL when the group has none).  All attributes, the row marker and the
    lengths are exploded into one (attribute, value) stream and counted in a
    single partial aggregation, so the whole profile takes two shuffles and no
    join, however large a group is.  Output: keys, titles, one column per
    list name, typical_length (half-to-even mean, 0 when no length).
    """
    marker = F.array(F.struct(F.lit("_row").alias("attribute"), F.lit(None).cast("string").alias("value")))
    measured = tagged("_length", F.filter(F.array(F.col(length)), lambda v: v.isNotNull()))
    stream = F.concat(marker, measured, *[tagged(name, values) for name, values in lists.items()])
    counts = (rows.select(*keys, F.explode(stream).alias("p"))
              .groupBy(*keys, F.col("p.attribute").alias("attribute"), F.col("p.value").alias("value"))
              .count())
    attr, cnt = F.col("attribute"), F.col("count")
    modes = [F.min(F.when(attr == name, F.struct(F.negative(cnt).alias("n"), F.col("value").alias("v"))))
             .getField("v").alias(name) for name in lists]
    length_sum = F.sum(F.when(attr == "_length", F.col("value").cast("long") * cnt))
    length_n = F.sum(F.when(attr == "_length", cnt))
    out = counts.groupBy(*keys).agg(
        F.sum(F.when(attr == "_row", cnt)).alias("titles"), *modes,
        (length_sum / length_n).alias("_avg"))
    return out.select(*keys, "titles", *lists.keys(), half_even_int("_avg").alias("typical_length"))
