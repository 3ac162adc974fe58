"""The merged catalog as a table that takes changes in small steps.

A table folder holds full ``base`` tables, ``changes`` appended to them, and
``versions``: small files that name the base and the changes which make up the
catalog.  A step writes its own rows only and then one version file, so a step
that stops midway leaves the catalog as it was.  Readers let the newest change
of each title decide, in whatever order the changes were appended; ``compact``
folds them into a new base when there are many.

One job at a time writes to a table.  Folders of earlier versions stay, for
readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import latest_changes
from marquee.sources.tables import MERGED_COLUMNS, PAYLOAD_COLUMNS

STATE = {"base": None, "changes": [], "type_counts": None}


def _files(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """The numbers of the table's versions; none if no table was finished here."""
    fs, path = _files(spark, f"{table_dir}/versions")
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def _state(spark: SparkSession, table_dir: str) -> dict:
    file = f"{table_dir}/versions/{versions(spark, table_dir)[-1]:09d}.json"
    return json.loads(spark.read.text(file, wholetext=True).first()[0])


def _commit(spark: SparkSession, table_dir: str, state: dict) -> None:
    """Write the next version under a name of its own and give it its number in one step."""
    number = max(versions(spark, table_dir), default=0) + 1
    fs, draft = _files(spark, f"{table_dir}/versions/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    if not fs.rename(draft, _files(spark, f"{table_dir}/versions/{number:09d}.json")[1]):
        raise RuntimeError(f"version {number} of {table_dir} was written by another job")


def _written(df: DataFrame, table_dir: str, kind: str) -> str:
    name = f"{kind}/{uuid.uuid4().hex}"
    df.write.parquet(f"{table_dir}/{name}")
    return name


def _rows(spark: SparkSession, table_dir: str, state: dict) -> DataFrame:
    """The catalog with the version each title has, and a row for every deleted title."""
    base = spark.read.parquet(f"{table_dir}/{state['base']}")
    if not state["changes"]:
        return base
    version = F.struct("changed_at", "change_id")
    stored = base.where("changed_at is not null").groupBy("show_id").agg(F.max(version).alias("_stored"))
    changes = latest_changes(spark.read.parquet(*[f"{table_dir}/{name}" for name in state["changes"]]))
    newer = changes.join(stored, "show_id", "left").where(F.col("_stored").isNull() | (version > F.col("_stored")))
    return base.join(newer.select("show_id"), "show_id", "left_anti").unionByName(
        newer.select(*MERGED_COLUMNS, "changed_at", "change_id", F.coalesce(F.col("op") != "upsert", F.lit(True)).alias("deleted")))


def _counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.where("not deleted").groupBy("type").agg((sign * F.count("*")).alias("titles"))


def create_table(base: DataFrame, table_dir: str, keep_counts: bool = False) -> None:
    """Start a table with the rows of ``base``; with ``keep_counts`` it also keeps the number of titles per type."""
    spark = base.sparkSession
    rows = base.select(*MERGED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                       F.lit(None).cast("long").alias("change_id"), F.lit(False).alias("deleted"))
    state = STATE | {"base": _written(rows, table_dir, "base")}
    if keep_counts:
        state["type_counts"] = _written(_counts(_rows(spark, table_dir, state), 1), table_dir, "type_counts")
    _commit(spark, table_dir, state)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog rows as of the newest version."""
    return _rows(spark, table_dir, _state(spark, table_dir)).where("not deleted").select(*MERGED_COLUMNS)


def type_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Titles per type, for a table made with ``keep_counts``."""
    return spark.read.parquet(f"{table_dir}/{_state(spark, table_dir)['type_counts']}")


def append_changes(spark: SparkSession, table_dir: str, changes: DataFrame) -> None:
    """Add changes to the table.  Only their deciding ones are written; applying any again changes nothing.

    Kept counts change by what the changed titles had and have, so no other
    title is counted again.
    """
    old = _state(spark, table_dir)
    added = latest_changes(changes).select("show_id", F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
                                           F.col("change_id").cast("long").alias("change_id"), "op", *PAYLOAD_COLUMNS)
    new = old | {"changes": [*old["changes"], _written(added, table_dir, "changes")]}
    if old["type_counts"]:
        touched = spark.read.parquet(f"{table_dir}/{new['changes'][-1]}").select("show_id")
        parts = [_counts(_rows(spark, table_dir, state).join(touched, "show_id", "left_semi"), sign) for state, sign in ((old, -1), (new, 1))]
        total = (spark.read.parquet(f"{table_dir}/{old['type_counts']}").union(parts[0]).union(parts[1])
                 .groupBy("type").agg(F.sum("titles").alias("titles")).where("titles > 0"))
        new["type_counts"] = _written(total, table_dir, "type_counts")
    _commit(spark, table_dir, new)


def compact(spark: SparkSession, table_dir: str, least: int = 1) -> None:
    """Fold the appended changes into a new base if there are ``least`` or more sets of them.

    Deleted titles keep a row with their version: an older change may still come.
    """
    state = _state(spark, table_dir)
    if len(state["changes"]) >= least:
        _commit(spark, table_dir, state | {"base": _written(_rows(spark, table_dir, state), table_dir, "base"), "changes": []})
