"""Samples of bounded size for fitting models and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 40


def bounded_sample(df: DataFrame, key: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows, always the same ones for the same keys and seed.

    Rows are drawn by a hash of ``key``, a little fewer than ``most``, so that
    the final cut sees hardly more than the sample itself however many tasks
    there are.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SPAN))
    total = df.count()
    if total > most:
        df = df.where(draw < int(SPAN * (most - 3 * most ** 0.5) / total))
    return df.orderBy(draw, key).limit(most)
