"""Thresholds for scores, read off all labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 2000


def best_threshold(scores: DataFrame, labels: DataFrame, score: str, flag: str,
                   clean_weight: float, default: float) -> float:
    """The ``score`` from which a document counts as flagged.

    ``labels`` holds ``doc_id`` and the 0/1 column ``flag``. All labelled
    documents are counted into ``BINS`` equal bins of the score; the threshold
    makes (share of flagged documents caught) - ``clean_weight`` * (share of
    clean documents caught) largest, and lies in the middle of the gap where
    several do. Without labels of both kinds it is ``default``.
    """
    counts = (scores.join(labels.where(F.col(flag).isNotNull()).select("doc_id", flag), "doc_id")
              .groupBy(F.floor(F.col(score) * BINS).cast("int").alias("bin"), F.col(flag).cast("int").alias("flag"))
              .count().collect())
    held = np.zeros((2, BINS + 2))
    for row in counts:
        held[row["flag"], min(max(row["bin"], 0), BINS)] += row["count"]
    if not held.sum(axis=1).all():
        return default
    caught = np.cumsum(held[:, ::-1], axis=1)[:, ::-1] / held.sum(axis=1, keepdims=True)
    gain = caught[1] - clean_weight * caught[0]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    run = best[: np.argmax(np.append(np.diff(best), 2) > 1) + 1]
    return float(run.mean().round() / BINS)
