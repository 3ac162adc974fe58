"""Near-duplicate documents: ProbMinHash signatures, banding and an exact check.

Documents with the same words are one text. Texts that agree in a band of
their signatures may be near copies; they meet in groups, where their sets of
five-word shingles are compared in full. Classes are the connected components
of the pairs that are similar enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts
from marquee.llm.components import connected_components
from marquee.llm.marking import rows_in, rows_not_in
from marquee.llm.meetings import CALL, meetings
from marquee.llm.minhash import band_keys, different_shingles, fingerprints, signatures, text_words
from marquee.llm.storage import saved
from marquee.llm.words import Texts
from marquee.sources.tables import read_table

BANDS = 22
ROWS = 6
BLOCK = 400  # texts compared with each other at once
PACK = 2000  # texts of small groups that share a task's call
USUAL = 2000  # shingles of a text that counts once in a block; longer ones count more often
SLICE = 4096


def _sketch(texts: Texts) -> dict[str, list | np.ndarray]:
    """Fingerprint and band keys. A text without words gets nulls and no keys: it is nobody's copy.

    Shingles weigh more the more often they occur. A text that repeats some has
    the keys of equal weights too, so that it meets copies that repeat others;
    without repeats both are the same.
    """
    words, first = text_words(texts)
    hashes, row, times = different_shingles(words, first)
    weight = 1 + np.bincount(row, minlength=len(texts)) // USUAL
    keys = list(band_keys(signatures(hashes, row, 1 + np.log(times), len(texts), BANDS * ROWS), ROWS))
    repeating = np.unique(row[times > 1])
    if len(repeating):
        theirs = np.isin(row, repeating)
        hashes, row = hashes[theirs], np.searchsorted(repeating, row[theirs])
        equal = band_keys(signatures(hashes, row, np.ones(len(row)), len(repeating), BANDS * ROWS), ROWS)
        for i, more in zip(repeating, equal):
            keys[i] = np.union1d(keys[i], more)
    one, two = fingerprints(words, first)
    some = np.diff(first) > 0
    return {"f1": [int(x) if ok else None for x, ok in zip(one, some)],
            "f2": [int(x) if ok else None for x, ok in zip(two, some)],
            "bands": [k if ok else None for k, ok in zip(keys, some)], "weight": weight}


def _shingle_sets(texts: Texts) -> dict[str, list]:
    words, first = text_words(texts)
    hashes, row, _ = different_shingles(words, first)
    cut = np.searchsorted(row, np.arange(len(texts) + 1))
    return {"shingles": [hashes[a:b].view(np.int64) for a, b in zip(cut[:-1], cut[1:])]}


def _similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For each set the smallest index that it reaches over pairs with a Jaccard similarity of ``least`` or more."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), size)
    shared = np.bincount(column, minlength=len(value)) > 1
    renumbered = np.cumsum(shared) - 1
    row, column = row[shared[column]], renumbered[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), SLICE):
        a, b = np.searchsorted(column, [low, low + SLICE])
        part = np.zeros((n, min(SLICE, int(shared.sum()) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    close = common >= least * (size[:, None] + size[None, :] - common) - 1e-6
    np.fill_diagonal(close, True)
    label = np.arange(n)
    while True:
        low = np.where(close, label[None, :], n).min(axis=1)
        if (low == label).all():
            return label
        label = low


def _link_groups(least: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        for _, group in rows.groupby("grp", sort=False):
            group = group.sort_values("rep")
            if len(group) > 1:
                ids = group["rep"].to_numpy()
                low = ids[_similar(list(group["shingles"]), least)]
                made.append(pd.DataFrame({"a": low, "b": ids})[low != ids])
        return pd.concat(made) if made else pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})

    return link


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id of the documents that it is linked to by
    pairs with ``similarity`` or more of their five-word shingles in common
    (Jaccard); ``kept`` is true for that document. Case and punctuation don't
    count. A text of fewer than five words is one shingle; null texts and texts
    without words are classes of their own. ``doc_id`` must be filled; rows that
    repeat it are in one class and all kept if that document is.

    A group of more than ``BLOCK`` texts is compared block against block, so
    one group of n different near copies costs n * n / BLOCK rows; exact copies
    cost nothing.
    """
    made = saved(map_texts(docs, ["doc_id"], _sketch, "f1 long, f2 long, bands array<long>, weight long"), "sketches")
    copies = made.where("f1 is not null").groupBy("f1", "f2").agg(F.min("doc_id").alias("rep"), F.max("weight").alias("weight"))
    texts = saved(copies, "texts")
    keys = (rows_in(made.select("doc_id", "bands"), texts.select(F.col("rep").alias("doc_id")), "doc_id")
            .select(F.col("doc_id").alias("rep"), F.explode("bands").alias("key")))
    keys = saved(keys, "band-keys")
    met = keys.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("top")).where("a <> top")
    groups = saved(connected_components(keys.join(met, "key").select("a", F.col("rep").alias("b")))
                   .toDF("rep", "grp").join(texts.select("rep", "weight"), "rep"), "groups")

    ids = groups.select(F.col("rep").alias("doc_id"))
    sets = map_texts(rows_in(docs.select("doc_id", "text"), ids, "doc_id"), ["doc_id"], _shingle_sets, "shingles array<long>")
    pairs = (meetings(groups, BLOCK, PACK).join(sets.withColumnRenamed("doc_id", "rep"), "rep")
             .groupBy(*CALL).applyInPandas(_link_groups(similarity), "a long, b long"))
    classes = connected_components(pairs).toDF("rep", "component")

    of_text = texts.join(classes, "rep", "left").select("f1", "f2", F.coalesce("component", "rep").alias("class_id"))
    return (made.select("doc_id", "f1", "f2").join(of_text, ["f1", "f2"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("class_id") == F.col("doc_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns."""
    classes = saved(duplicate_classes(docs, similarity), "classes")
    return rows_not_in(docs, classes.where("not kept").select("doc_id"), "doc_id")


def duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``duplicate_classes`` for the documents table."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
