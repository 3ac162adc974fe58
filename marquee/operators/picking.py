"""Choosing one row per group by a total order, without sorting whole groups.

A pick is the minimum of a struct whose fields spell out the order.  ``min``
is a partial aggregate: every task reduces its rows to one candidate per
group before the shuffle, so a group holding a third of the table costs no
more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_key(year: Column, ties: Sequence[Column]) -> list[Column]:
    """Order fields for 'greatest year first, NULL years last, then ties ascending'.

    Struct comparison puts NULL fields first, which is the wanted order for
    the tie columns.
    """
    return [year.isNull().alias("_no_year"), F.negative(year.cast("long")).alias("_neg_year"),
            *ties]


def pick_min(df: DataFrame, by: Sequence[str], key: Sequence[Column],
             carry: Sequence[Column]) -> DataFrame:
    """Per ``by`` group, the ``carry`` columns of the row with the smallest ``key``."""
    packed = F.struct(*key, F.struct(*carry).alias("_row"))
    best = df.groupBy(*by).agg(F.min(packed).alias("_best"))
    return best.select(*by, "_best._row.*")


def newest_per_group(df: DataFrame, by: Sequence[str], year: str, ties: Sequence[str],
                     carry: Sequence[str]) -> DataFrame:
    """Per group, the row with the greatest ``year`` (NULL last), then smallest ``ties``."""
    key = newest_key(F.col(year), [F.col(t) for t in ties])
    return pick_min(df, by, key, [F.col(c) for c in carry])
