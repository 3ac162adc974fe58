"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from
random hyperplane cells and improve by joins: whoever shares a neighbour is
compared. A list full of vectors above the threshold is too short; it is
enlarged to all vectors reachable over such links, which are compared in full
and in double precision. An audit against all rows tells if more rounds are due; those
bring new random cells too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.meetings import CALL, meetings
from marquee.llm.storage import saved
from marquee.sources.tables import read_table

NEIGHBOURS = 8
TABLES = 12  # at least
MEET = 0.99  # chance that two vectors just above the threshold share a cell in some table
CELL = 96  # vectors wanted in a hyperplane cell
BLOCK = 256
ROWS = 1000  # vectors in a block of the audit
SLACK = 0.01  # the search works on bytes; its cosines are this exact at least
PAIR = "a long, b long, cosine double"


def _bytes_of(x: np.ndarray) -> np.ndarray:
    """Vectors as signed bytes, scaled to use their range."""
    return np.round(x * (127 / np.abs(x).max(axis=1, keepdims=True))).astype(np.int8)


def _tables(bits: int, cosine: float) -> int:
    """Tables of ``bits`` hyperplanes that vectors with this ``cosine`` need to share a cell with the chance ``MEET``."""
    shared = (1 - np.arccos(np.clip(cosine, -0.999, 0.999)) / np.pi) ** bits
    return max(TABLES, int(np.ceil(np.log1p(-MEET) / np.log1p(-shared))))


def _cells(bits: int, tables: int, seed: int):
    """For each vector a row per table, with the cell that random hyperplanes put it in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, part in rows.groupby(rows["unit"].map(len), sort=False):
                x = np.stack(part["unit"].to_list())
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                side = (x @ planes > 0).reshape(len(x), tables, bits)
                cell = side @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
                code = [v.tobytes() for v in _bytes_of(x)]
                for t in range(tables):
                    yield pd.DataFrame({"meet": cell[:, t] * 100_000 + size, "id": part["rep"].to_numpy(), "code": code})

    return run


def _smallest_reached(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest index that it reaches over the links in ``close``, and the first step on a way there."""
    label = step = np.arange(len(close))
    while True:
        reached = np.where(close, label[None, :], len(close))
        low = reached.min(axis=1)
        nearer = low < label
        if not nearer.any():
            return label, step
        step = np.where(nearer, reached.argmin(axis=1), step)
        label = np.where(nearer, low, label)


def _nearest(least: float):
    """Compare neighbouring rows with the same ``meet`` in blocks; each keeps its nearest ones.

    Near ones of its own group can fill a vector's places. One more link each,
    towards the smallest vector reached over cosines of ``least`` or more, holds
    together all that are linked in the block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meet, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            codes = batch.column(2).to_pylist()
            edges = np.append(np.flatnonzero(np.diff(meet, prepend=meet[0] - 1)), len(meet))
            found: list[tuple] = []
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                for a in range(low, high, BLOCK):
                    b = min(a + BLOCK, high)
                    if b - a < 2 or len({len(c) for c in codes[a:b]}) > 1:
                        continue
                    x = np.frombuffer(b"".join(codes[a:b]), np.int8).reshape(b - a, -1).astype(np.float32)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    cosine = x @ x.T
                    mine = ids[a:b]
                    cosine[mine[:, None] == mine[None, :]] = -2
                    k = min(NEIGHBOURS, b - a - 1)
                    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    _, step = _smallest_reached(cosine >= least)
                    near = np.column_stack([near, step])
                    found.append((np.repeat(mine, k + 1), mine[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()))
            if found:
                a, b, cosine = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b, "cosine": cosine.astype(float)})

    return run


def _compare(rows: DataFrame, least: float) -> DataFrame:
    """Neighbours found among the rows that share ``meet``; a large group is spread over many tasks."""
    order = F.xxhash64("id", "meet")
    return (rows.select("meet", "id", "code").repartitionByRange("meet", order).sortWithinPartitions("meet", order)
            .mapInArrow(_nearest(least), PAIR))


def _lists(pairs: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` nearest of each vector."""
    return (pairs.where("a <> b and cosine > -1.5").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .selectExpr("*", "row_number() over (partition by a order by cosine desc, b) as place")
            .where(F.col("place") <= NEIGHBOURS).drop("place"))


def _link_in_full(least: float):
    """Exact links within each call: how many every vector has (copies counted), and the smallest id reached over them."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        for _, group in rows.groupby("grp", sort=False):
            group = group.sort_values("rep")
            x, ids, own = np.stack(group["unit"].to_list()), group["rep"].to_numpy(), group["own"].to_numpy()
            close = x @ x.T >= least
            np.fill_diagonal(close, False)
            if group["i"].iat[0] != group["j"].iat[0]:
                close &= own[:, None] != own[None, :]
            made.append(pd.DataFrame({"rep": ids, "links": close @ group["copies"].to_numpy(),
                                      "low": ids[_smallest_reached(close)[0]]}))
        return pd.concat(made)

    return link


def _true_links(units: DataFrame, least: float, every: int) -> DataFrame:
    """All links of the vectors whose id ``every`` divides, found by comparing them with all rows, block by block."""
    asked = units.where(F.col("rep") % every == 0)
    blocks, parts = (max(df.count() // ROWS, 1) for df in (asked, units))
    asked = asked.select("rep", "unit", F.pmod(F.xxhash64("rep"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    rows = units.select("rep", "unit", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("rep"), F.lit(parts)).alias("part"))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})]
        for size, part in rows.groupby(rows["unit"].map(len), sort=False):
            fits = asked[asked["unit"].map(len) == size]
            if len(fits):
                q, v = np.nonzero(np.stack(fits["unit"].to_list()) @ np.stack(part["unit"].to_list()).T >= least)
                found.append(pd.DataFrame({"a": fits["rep"].to_numpy()[q], "b": part["rep"].to_numpy()[v]}))
        return pd.concat(found)

    return (asked.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
            .applyInPandas(compare, "a long, b long").where("a <> b"))


def _audit(links: DataFrame, groups: DataFrame) -> float | None:
    """The share of its true links that a vector has within its group, on average; None if there is no link.

    Vectors with few links and with many have averages of their own, so that a
    dense group can't hide what small ones lack; the lower one counts.
    """
    return (links.join(groups.toDF("a", "ga"), "a", "left").join(groups.toDF("b", "gb"), "b", "left")
            .groupBy("a").agg(F.count("*").alias("n"), F.count_if(F.col("ga") == F.col("gb")).alias("found"))
            .groupBy(F.col("n") > NEIGHBOURS).agg(F.avg(F.col("found") / F.col("n")).alias("share"))
            .agg(F.min("share")).first()[0])


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, rounds: int = 2, recall: float = 0.98,
                   audit_every: int = 100, most_rounds: int = 6, seed: int = 7) -> DataFrame:
    """Links between vectors with at least this ``cosine``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable over links), ``kept`` (true for
    that vector) and ``recall``, the audited share of a vector's links found.
    The audit compares every vector whose id ``audit_every`` divides with all
    others; if none of them has a link, ``recall`` is null. After ``rounds``
    neighbour joins, further ones with new random cells follow while less than
    ``recall`` is found. If that still holds after ``most_rounds``, it is an
    error.

    Equal vectors are compared once and link with each other, as do rows that
    repeat an id. Vectors that are null, zero, or hold null
    or non-finite components link with nothing, as do those of other lengths.
    """
    fine = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                  " and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    named = rows.select("vec_id", "embedding", F.when(fine, F.xxhash64("embedding")).alias("h1"),
                        F.when(fine, F.xxhash64("embedding", F.lit(1))).alias("h2"))
    copies = saved(named.where("h1 is not null").groupBy("h1", "h2").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")),
                   "vector-copies")

    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            scaled = [v / np.abs(v).max() for v in part["embedding"]]
            yield part.assign(unit=[v / np.linalg.norm(v) for v in scaled])[["rep", "copies", "unit"]]

    units = saved(named.join(copies.select(F.col("rep").alias("vec_id"), "rep", "copies"), "vec_id")
                  .select("rep", "copies", "embedding").mapInPandas(unit, "rep long, copies long, unit array<double>"), "unit-vectors")
    bits = max(int(np.ceil(np.log2(max(units.count() / CELL, 1)))), 1)
    tables = _tables(bits, cosine)

    def met_in_cells(seed: int) -> DataFrame:
        cells = units.select("rep", "unit").mapInPandas(_cells(bits, tables, seed), "meet long, id long, code binary")
        return _compare(cells, cosine - SLACK)

    found = saved(met_in_cells(seed), "neighbours")

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"id": part["rep"], "code": [_bytes_of(v[None])[0].tobytes() for v in part["unit"]]})

    true_links = saved(_true_links(units, cosine, audit_every), "true-links")
    codes = saved(units.select("rep", "unit").mapInPandas(code, "id long, code binary"), "vector-codes")
    done = 0
    while True:
        lists = saved(_lists(found), "neighbour-lists")
        if done >= rounds:
            groups = saved(connected_components(found.where(F.col("cosine") >= cosine - SLACK)).toDF("rep", "grp"), "linked-groups")
            share = _audit(true_links, groups)
            if share is None or share >= recall:
                break
            if done >= most_rounds:
                raise RuntimeError(f"only {share:.3f} of a vector's links are found after {done} rounds, not {recall}")
        # all neighbours of a vector, in either direction, meet there with it
        guests = lists.select(F.col("a").alias("meet"), F.col("b").alias("id")).union(lists.select("b", "a"))
        guests = guests.union(codes.select("id", "id")).distinct()
        links = found.where(F.col("cosine") >= cosine - SLACK)
        met = _compare(guests.join(codes, "id"), cosine - SLACK)
        if done >= rounds:
            met = met.union(met_in_cells(seed + done))
        found = saved(met.union(lists).union(links).groupBy("a", "b")
                      .agg(F.max("cosine").alias("cosine")), "neighbours")
        done += 1

    exact = saved(meetings(groups.withColumn("weight", F.lit(1)), BLOCK * 2, 4000).join(units, "rep").groupBy(*CALL)
                  .applyInPandas(_link_in_full(cosine), "rep long, links long, low long"), "exact-links")
    classes = connected_components(exact.select(F.col("rep").alias("a"), F.col("low").alias("b"))).toDF("rep", "component")
    counts = exact.groupBy("rep").agg(F.sum("links").alias("links"))
    of_vector = (copies.join(counts, "rep", "left").join(classes, "rep", "left")
                 .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "rep").alias("component_id")))
    return (named.select("vec_id", "h1", "h2").join(of_vector, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")).withColumn("recall", F.lit(share).cast("double")))


def linked_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``linked_vectors`` for the embeddings table."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
