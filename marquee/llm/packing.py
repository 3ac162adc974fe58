"""Best-fit packing of documents into training sequences of several lengths.

Longest pieces first, each goes where the least room stays free. Where none
fits, a new sequence is opened, of the length that costs least per token it can
be filled with; at the end every sequence shrinks to the shortest length that
holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts
from marquee.llm.tokens import default_tokenizer, encoder, id_bytes
from marquee.llm.words import Texts
from marquee.session import run_dir
from marquee.sources.tables import read_table

CAPACITIES = (1024, 2048, 4096, 8192)
SHARD = 20_000  # documents packed together
SHARD_BYTES = 16_000_000  # and bytes of text, so that their ids fit in memory


def sequence_cost(capacity: int) -> float:
    """What a sequence costs in token steps: a fixed part, a step per token, and attention, which grows with the square."""
    return 256 + capacity + capacity ** 2 / 32768


def pack(sizes: np.ndarray, capacities: Sequence[int], owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin, its offset there, and the bin's final capacity. No piece is larger than the largest capacity.

    Pieces with the same of the ``owners`` keep out of each other's bins.
    """
    capacities = sorted(capacities)
    order = np.argsort(-sizes, kind="stable")
    bins, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]  # open bins by their free room
    some = 0  # bit r is set if a bin has r free
    filled: list[int] = []
    left = int(sizes.sum())
    taken: dict[int, set[int]] = {}  # the bins of owners with several pieces
    if owners is not None:
        several, times = np.unique(owners, return_counts=True)
        taken = {owner: set() for owner in several[times > 1].tolist()}
        owners = owners[order].tolist()
    for i, (piece, size) in enumerate(zip(order.tolist(), sizes[order].tolist())):
        left -= size
        mine = taken.get(owners[i]) if taken else None
        fits, room, home = some >> size, size - 1, None
        while fits and home is None:  # passes over as many bins as the owner has pieces at most
            step = (fits & -fits).bit_length()
            room, fits = room + step, fits >> step
            at = next((i for i in range(len(free[room]) - 1, -1, -1) if not mine or free[room][i] not in mine), None)
            home = None if at is None else free[room].pop(at)
        if home is not None:
            if not free[room]:
                some &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: sequence_cost(c) / max(min(c, size + left), 1))
            home = len(filled)
            filled.append(0)
        if mine is not None:
            mine.add(home)
        bins[piece], offset[piece] = home, filled[home]
        filled[home] += size
        free[room - size].append(home)
        some |= 1 << (room - size)
    final = np.asarray(capacities)[np.searchsorted(capacities, np.asarray(filled, np.int64))]
    return bins, offset, final[bins]


def _encoded(tokenizer: str, end_id: int):
    """The ids of each text and ``end_id``, as little-endian numbers of ``id_bytes``."""

    def work(texts: Texts) -> dict[str, list | np.ndarray]:
        encode = encoder(tokenizer)
        width = id_bytes(encode.tokenizer.get_vocab_size(), end_id)
        found, first = encode.encode(texts)
        flat = np.insert(found, first[1:], end_id).astype(f"<u{width}").tobytes()
        cut = (width * (first + np.arange(len(first)))).tolist()
        return {"ids": [flat[a:b] for a, b in zip(cut, cut[1:])], "id_bytes": np.full(len(texts), width)}

    return work


def training_sequences(docs: DataFrame, tokenizer: str | None = None, capacities: Sequence[int] = CAPACITIES,
                       end_id: int = 1) -> DataFrame:
    """All documents as token sequences: a row for each, named by ``shard`` and ``bin``.

    ``tokens`` holds the sequence's ids as little-endian numbers of
    ``id_bytes`` bytes, up to its ``capacity``; the rest of that is to be
    padded. ``pieces`` tells the documents' borders: ``offset`` in the sequence,
    ``doc_id``, and which of the document's tokens stand there, ``n_tokens``
    from ``first_token`` on. Every document ends with ``end_id``.

    Documents longer than the largest capacity are cut into pieces of that
    length. Null and empty texts are an end token alone. Repeated rows are
    packed each for itself, and in different sequences. Pieces are dealt at
    random into shards, packed on their own, of about ``SHARD`` documents and
    ``SHARD_BYTES`` bytes at most.
    """
    tokenizer, most = tokenizer or default_tokenizer(), max(capacities)
    encoded = map_texts(docs, ["doc_id"], _encoded(tokenizer, end_id), "ids binary, id_bytes long")
    size = (F.length("ids") / F.col("id_bytes")).cast("long")
    rows, held = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(-(-rows // SHARD), -(-held // SHARD_BYTES), 1)
    pieces = (encoded.withColumn("size", size)
              .withColumn("first_token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long"))))
              .select("doc_id", "first_token", F.least(F.col("size") - F.col("first_token"), F.lit(most)).alias("n_tokens"), "id_bytes",
                      F.expr(f"substring(ids, cast(first_token * id_bytes + 1 as int), cast({most} * id_bytes as int))").alias("ids"),
                      F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(shards)).cast("int").alias("shard")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "first_token"], ascending=False, ignore_index=True)
        rows["bin"], rows["offset"], rows["capacity"] = pack(rows["n_tokens"].to_numpy(), capacities, pd.factorize(rows["doc_id"])[0])
        rows = rows.sort_values(["bin", "offset"], ignore_index=True)
        edges = np.append(np.flatnonzero(np.diff(rows["bin"], prepend=-1)), len(rows)).tolist()
        ids, pieces = rows["ids"].to_list(), rows[["offset", "doc_id", "first_token", "n_tokens"]].to_dict("records")
        return rows.iloc[edges[:-1]][["shard", "bin", "capacity", "id_bytes"]].assign(
            tokens=[b"".join(ids[a:b]) for a, b in zip(edges, edges[1:])], pieces=[pieces[a:b] for a, b in zip(edges, edges[1:])])

    return pieces.groupBy("shard").applyInPandas(
        run, "shard int, bin long, capacity long, id_bytes long, tokens binary, "
             "pieces array<struct<offset: long, doc_id: long, first_token: long, n_tokens: long>>")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacities: Sequence[int] = CAPACITIES,
                     folder: str | None = None) -> DataFrame:
    """Write the ``training_sequences`` to ``folder`` and tell where every token of every document stands in them.

    Returns a row for each piece: ``doc_id``, ``first_token`` and ``n_tokens``
    of the document (with an end token), ``shard`` and ``bin``, which name the
    sequence, ``offset`` in it and its ``capacity``.
    """
    folder = folder or run_dir(docs.sparkSession, "training-sequences")
    training_sequences(docs, tokenizer, capacities).write.parquet(folder)
    return (docs.sparkSession.read.parquet(folder).select("shard", "bin", "capacity", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.first_token", "p.n_tokens", "shard", "bin", "p.offset", "capacity"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``packed_sequences`` of the documents table."""
    return packed_sequences(read_table(spark, tables_dir, "documents"))
