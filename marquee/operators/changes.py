"""Applying a change feed to the catalog by show_id.

A change feed delivers upserts and deletes per show_id; the change with the
latest ``changed_at`` (ties: largest ``change_id``) decides a title's state,
whatever order the changes arrive in.  Picking that change is a partial
``max`` aggregate, so a title changed very often is reduced inside each task,
and repeated deliveries of one change fall away by themselves.  ``merged_table`` keeps the result
as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.catalog import is_valid_id
from marquee.sources.tables import MERGED_COLUMNS, PAYLOAD_COLUMNS


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (rows sharing a change_id are copies of one delivery)."""
    return changes.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per show_id, the deciding change: changed_at, change_id, op and the payload columns."""
    packed = F.struct(F.col("changed_at"), F.col("change_id"), F.col("op"),
                      *[F.col(c) for c in PAYLOAD_COLUMNS])
    best = changes.groupBy("show_id").agg(F.max(packed).alias("_w"))
    return best.select("show_id", "_w.*")


def base_catalog(titles: DataFrame) -> DataFrame:
    """The merge's starting point: valid catalog rows, the eight merged columns."""
    return titles.where(is_valid_id("show_id")).select(*MERGED_COLUMNS)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after the feed: changed show_ids take their deciding change
    (one row for an upsert, none for a delete); others keep all their rows."""
    winners = latest_changes(changes)
    untouched = base.join(winners.select("show_id"), "show_id", "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select(*MERGED_COLUMNS)
    return untouched.unionByName(upserts)
