"""Shards of near equal size through fixed virtual slots.

A document's id decides its slot, for good. A small map says which shard each
slot lies in. To rebalance, or to use more or fewer shards, a few entries of
the map are edited and it is stored as a new version; documents of all other
slots stay where they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import run_dir
from marquee.sources.tables import read_table

SLOTS = 8192
SWAPS = 2000  # at most, when sizes are evened out


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """For each slot its shard, with as many slots in each."""
    return np.arange(slots) % shards


def rebalanced(shard: np.ndarray, load: np.ndarray, shards: int) -> np.ndarray:
    """The map edited so that all ``shards`` hold nearly the same ``load``; most slots stay.

    Shards above the mean, and those that are no longer in use, give slots
    away, large ones first; each goes to the shard with the most room. Then the
    fullest and the emptiest shard exchange slots as long as that helps.
    """
    shard, load = np.array(shard), np.asarray(load, np.int64)
    mean = load.sum() / shards
    homeless = list(np.flatnonzero(shard >= shards))
    for i in range(shards):
        mine = np.flatnonzero(shard == i)
        excess = load[mine].sum() - mean
        for slot in mine[np.argsort(-load[mine], kind="stable")]:
            if 0 < load[slot] <= excess:
                homeless.append(slot)
                excess -= load[slot]
    held = np.bincount(np.delete(shard, homeless), np.delete(load, homeless), shards).astype(np.int64)
    for slot in sorted(homeless, key=lambda s: (-load[s], s)):
        shard[slot] = held.argmin()
        held[shard[slot]] += load[slot]
    for _ in range(SWAPS):
        high, low = held.argmax(), held.argmin()
        gap = held[high] - held[low]
        # one slot goes, or is exchanged for a smaller one; best is a difference of half the gap
        give = np.flatnonzero(shard == high)
        take = np.append(np.flatnonzero(shard == low), -1)
        back = np.append(load[take[:-1]], 0)
        order = np.argsort(back, kind="stable")
        near = np.searchsorted(back[order], load[give] - gap / 2)
        tries = np.stack([np.clip(near - 1, 0, len(back) - 1), np.clip(near, 0, len(back) - 1)])
        moved = load[give] - back[order][tries]
        miss = np.abs(moved - gap / 2)
        if not len(give) or miss.min() >= gap / 2:
            break
        i, j = np.unravel_index(miss.argmin(), miss.shape)
        other = take[order[tries[i, j]]]
        shard[give[j]] = low
        if other >= 0:
            shard[other] = high
        held[high] -= moved[i, j]
        held[low] += moved[i, j]
    return shard


def save_map(spark: SparkSession, folder: str, version: int, shard: np.ndarray) -> None:
    """Store the map as one version in ``folder``; a version that exists is never changed."""
    rows = [(slot, int(s)) for slot, s in enumerate(shard)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version:06d}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, np.ndarray]:
    """A version of the map, the newest one by default."""
    maps = spark.read.option("recursiveFileLookup", "true").schema("slot int, shard int").parquet(folder)
    named = maps.withColumn("version", F.regexp_extract(F.input_file_name(), r"version=(\d+)", 1).cast("int"))
    version = named.agg(F.max("version")).first()[0] if version is None else version
    rows = named.where(F.col("version") == version).orderBy("slot").collect()  # one row per slot
    return version, np.array([r["shard"] for r in rows])


def slot_loads(docs: DataFrame, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and documents in every slot."""
    load, count = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    sums = docs.groupBy(slot_of(F.col("doc_id"), slots).alias("slot")).agg(F.sum(text_bytes(F.col("text"))), F.count("*"))
    for slot, held, n in sums.collect():  # at most one row per slot
        load[slot], count[slot] = held, n
    return load, count


def write_shards(docs: DataFrame, folder: str, shards: int = 8) -> DataFrame:
    """Write all documents into ``folder``, dealt into ``shards`` of near equal bytes, and read them back.

    The newest map in ``folder``/map is rebalanced if there is one, else a
    first map is made; the edited map is the next version. The documents go to
    ``folder``/documents-<version>, a folder for each shard, sorted by ``place``:
    a document's position in its shard, from 0 without gaps.

    Returns ``record`` (all columns of the document), ``place`` and ``shard``.
    A null text has no bytes; repeated ids lie side by side. An empty table
    gives empty shards.
    """
    spark = docs.sparkSession
    maps = f"{folder}/map"
    load, count = slot_loads(docs)
    version, before = load_map(spark, maps) if _exists(spark, maps) else (0, first_map(shards))
    if version == 0:
        save_map(spark, maps, 0, before)
    shard = rebalanced(before, load, shards)
    save_map(spark, maps, version + 1, shard)

    order = np.lexsort([np.arange(SLOTS), shard])
    start = np.zeros(SLOTS, np.int64)
    start[order] = np.cumsum(count[order]) - count[order]
    start -= np.array([start[shard == i].min() if (shard == i).any() else 0 for i in range(shards)])[shard]
    places = spark.createDataFrame([(i, int(s), int(n)) for i, (s, n) in enumerate(zip(shard, start))], "slot int, shard int, start long")
    rows = docs.select(F.struct(*docs.columns).alias("record"), slot_of(docs["doc_id"]).alias("slot")).join(F.broadcast(places), "slot")
    # tasks hold neighbouring slots of a shard, so each writes few files; no slot is split
    placed = (rows.repartitionByRange("shard", "slot")
              .withColumn("place", F.expr("start - 1 + row_number() over (partition by shard, slot order by record.doc_id, xxhash64(record.text))")))
    path = f"{folder}/documents-{version + 1:06d}"
    placed.select("record", "place", "shard").write.partitionBy("shard").parquet(path)
    schema = f"record {placed.schema['record'].dataType.simpleString()}, place long, shard int"
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def sharded_documents_job(spark: SparkSession, tables_dir: str, folder: str | None = None, shards: int = 8) -> DataFrame:
    """The documents table in shards of near equal bytes.

    Returns for every document ``doc_id``, ``size``, ``text_crc32``, ``law``
    (what the shards have in common: their bytes), ``shard``, ``slot`` (its
    place in the shard) and ``grown_shard``, which this law leaves empty.
    """
    written = write_shards(read_table(spark, tables_dir, "documents"), folder or run_dir(spark, "shards"), shards)
    text = F.col("record.text")
    return written.select("record.doc_id", text_bytes(text).alias("size"),
                          F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
