"""Conversations as a tree of shared beginnings.

Training on a conversation repeats the work on every turn it shares with
others. The tree tells where they part and how many words a shared beginning
saves. Equal conversations are one weighted sequence first, so a conversation
that occurs a million times costs as much as one that occurs once. No
conversation and no tree node is ever gathered whole in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1024  # turns, or ids, worked on together
NODE = ["depth", "k1", "k2"]


def running(rows: DataFrame, key: str, bucket: Column, order: list[Column], sums: dict[str, Column],
            xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and exclusive-ors over this and all earlier rows of the same ``key``.

    A long key is cut by ``bucket``, which never falls in the ``order``: each
    bucket is worked through for itself and takes over the totals before it.
    """
    xors = xors or {}
    named = rows.withColumns({"_bucket": bucket} | {f"_{c}": v for c, v in (sums | xors).items()})
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (named.groupBy(key, "_bucket").agg(*[F.sum(f"_{c}").alias(c) for c in sums], *[F.bit_xor(f"_{c}").alias(c) for c in xors])
              .select(key, "_bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums],
                      *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in xors]))
    return (named.join(totals, [key, "_bucket"])
            .withColumns({c: F.sum(f"_{c}").over(inside) + F.col(f"_{c}_before") for c in sums}
                         | {c: F.bit_xor(f"_{c}").over(inside).bitwiseXOR(F.col(f"_{c}_before")) for c in xors})
            .select(*rows.columns, *sums, *xors))


def numbered_turns(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (the message's place, from 1), ``role`` and ``text``.

    Messages stand in order of ``turn``, null first, then role and text. Null
    roles and texts become empty; repeated rows are turns of their own.
    """
    said = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    bucket = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return running(said, "conv_id", bucket, order, {"depth": F.lit(1).cast("long")}).drop("turn")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ``ends`` of each node, joined by commas; its rows follow each other, also across batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] == node:
                digest.update(b",")
            else:
                done.append((node, digest))
                node, digest = row[:3], hashlib.sha256()
            digest.update(row[3].encode())
        yield _rows(done)
    yield _rows([(node, digest)])


def _rows(done: list) -> pa.RecordBatch:
    done = [(*node, digest.hexdigest()) for node, digest in done if node is not None]
    columns = list(zip(*done)) if done else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], names=[*NODE, "ends_sha256"])


def prefix_tree(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every different beginning of a conversation, from the empty one at ``depth`` 0.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``conversations`` may name further ones in ``conv_id``, which
    then have no turns. Its members are the conversations that begin so.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (of the beginning one turn shorter), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (beginnings below it, or itself, that nothing follows),
    ``saved_tokens`` (words that needn't be worked on again, here and below),
    ``ends_sha256`` (a digest of the members that end here, their ids in order
    joined by commas), and the last turn's ``role`` and ``text``. Without any
    conversation there are no rows. ``conv_id`` must be filled.
    """
    said = F.struct("depth", "role", "text")
    turns = numbered_turns(messages).withColumns({"h1": F.xxhash64(said), "h2": F.xxhash64(said, F.lit(1)),
                                                  "words": F.regexp_count("text", F.lit(WORD)).cast("long")})
    # turns hashed with their places: the exclusive-or of the first ones stands for the beginning
    turns = saved(running(turns, "conv_id", F.floor(F.col("depth") / BLOCK), [F.col("depth")], {},
                          {"k1": F.col("h1"), "k2": F.col("h2")}), "turns")

    whole = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("h1").alias("k1"), F.bit_xor("h2").alias("k2"))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.union(silent.select("conv_id", *[F.lit(0).cast("long") for _ in NODE]))
    whole = saved(whole, "whole-conversations")
    sequences = saved(whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")

    start = sequences.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE], *[F.lit(0).cast("long").alias(c) for c in ("up1", "up2", "words")])
    steps = (turns.join(sequences.select("conv_id"), "conv_id", "left_semi")
             .select("conv_id", *NODE, F.col("k1").bitwiseXOR(F.col("h1")), F.col("k2").bitwiseXOR(F.col("h2")), "words"))
    paths = saved(start.union(steps), "beginnings")
    begun = paths.join(sequences.select("conv_id", F.col("depth").alias("length")), "conv_id").where("depth < length")
    leaves = sequences.join(begun.select(*NODE).distinct(), NODE, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    weights = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left")
    nodes = saved(paths.join(weights, "conv_id").groupBy(*NODE)
                  .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
                       F.max("up1").alias("up1"), F.max("up2").alias("up2"), F.max("words").alias("words")), "nodes")

    # a node's savings belong to the path of its smallest member; each path adds up its own from the end
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    below = running(paths.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left"), "conv_id", F.floor(-F.col("depth") / BLOCK),
                    [-F.col("depth")], {"saved_tokens": F.coalesce("own", F.lit(0))})
    savings = below.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("conv_id").alias("parent_conv_id"))
    ends = (whole.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ends"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ends")
            .mapInArrow(_digests, "depth long, k1 long, k2 long, ends_sha256 string"))
    last = turns.select("conv_id", "depth", "role", "text")
    return (nodes.join(savings, NODE).join(children, NODE, "left").join(ends, NODE, "left").join(parents, ["depth", "up1", "up2"], "left")
            .join(last, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
