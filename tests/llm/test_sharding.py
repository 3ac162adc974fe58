"""Shards: sizes, places and maps that change little."""

from __future__ import annotations

import random
import zlib

import numpy as np

from llm_prose import prose
from marquee.llm import sharding


def test_shards_are_whole_and_even(spark, make_docs, scratch):
    rng = random.Random(20)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(500)] + [None, "", "é" * 3, prose(rng, 3000)]
    folder = f"{scratch}/shards"
    docs = make_docs(texts).withColumnRenamed("n_chars", "shard")  # a column whose name the result uses too
    rows = sharding.write_shards(docs, folder, 4).collect()
    assert {(r.record.doc_id, r.record.text) for r in rows} == set(enumerate(texts)) and len(rows) == len(texts)
    held = np.zeros(4, int)
    for r in rows:
        held[r.shard] += len((r.record.text or "").encode()) + 1
    assert held.max() - held.min() <= 20
    for i in range(4):
        assert sorted(r.place for r in rows if r.shard == i) == list(range(sum(r.shard == i for r in rows)))
    again = {r.record.doc_id: r.shard for r in sharding.write_shards(docs, folder, 5).collect()}
    stayed = sum(len(texts[r.record.doc_id] or "") for r in rows if again[r.record.doc_id] == r.shard)
    assert stayed >= 0.7 * sum(len(t or "") for t in texts) and set(again.values()) == set(range(5))
    assert [sharding.load_map(spark, f"{folder}/map", v)[0] for v in (None, 1)] == [2, 1]
    assert sharding.write_shards(docs.limit(0), f"{scratch}/no-shards", 3).count() == 0


def test_rebalancing_moves_few_slots():
    rng = np.random.default_rng(21)
    load = rng.integers(0, 1000, 4096)
    even = sharding.rebalanced(sharding.first_map(8, 4096), load, 8)
    held = np.bincount(even, load)
    assert held.max() - held.min() <= 2 and load[even != np.arange(4096) % 8].sum() < 0.05 * load.sum()
    grown = sharding.rebalanced(even, load, 9)
    held = np.bincount(grown, load)
    assert held.max() - held.min() <= 2 and load[(grown != even) & (grown != 8)].sum() < 0.01 * load.sum()
    assert set(sharding.rebalanced(even, load, 3)) == {0, 1, 2}
    assert (sharding.rebalanced(even, np.zeros(4096, int), 8) == even).all()


def test_digest_of_the_documents_table(spark, small_dir):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = sharding.sharded_documents_job(spark, small_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in docs.items()}
