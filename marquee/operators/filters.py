"""Row filters over catalog rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.catalog import is_valid_id

# The two segments the catalog report describes, as stored in ``type``.
MOVIE = "Movie"
SERIES = "TV Show"
SEGMENTS = (MOVIE, SERIES)


def drop_blank(df: DataFrame, col: str = "show_id") -> DataFrame:
    """Keep rows whose ``col`` is neither NULL nor blank; the value stays untrimmed."""
    return df.where(is_valid_id(col))


def segment(df: DataFrame, value: str, col: str = "type") -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(col) == value)


def in_segments(df: DataFrame, values: Iterable[str] = SEGMENTS, col: str = "type") -> DataFrame:
    """Rows whose ``col`` is exactly one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def keep_allowed(df: DataFrame, col: str, vocabulary: DataFrame, vocab_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` equals, untrimmed and case-sensitively, a vocabulary value.

    The vocabulary is a DataFrame, so Spark sizes the join itself: a small
    code list becomes a broadcast hash join, a large one a shuffled join.
    """
    vocab_col = vocab_col or col
    allowed = vocabulary.select(F.col(vocab_col).alias("_allowed"))
    return df.join(allowed, F.col(col) == F.col("_allowed"), "left_semi")
