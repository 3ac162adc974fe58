"""The tree of shared beginnings against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from marquee.llm import prefixes


def brute_force(convs):
    nodes = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in members if convs[c] == node)
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n and m for m in below) for n in below),
                  sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(), *(node[-1] if node else ("", ""))))
    return rows


@pytest.mark.parametrize("block", [1024, 2])
def test_tree_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)  # small blocks cut every conversation and list of ids
    rng = random.Random(40)
    rows = []
    for conv in range(150):  # made-up turns from few words, so that many beginnings agree
        turns = [(rng.choice(["user", None]), rng.choice(["a b", "c", None, "d  e f"])) for _ in range(rng.choice([1, 2, 2, 3, 7]))]
        rows += [(conv, i * 700 if i else None, *t, "x") for i, t in enumerate(turns)]
    rows += [(500 + i, j, "user", "same words", "x") for i in range(40) for j in range(5)] + [(600, 1, "user", "twice", "x")] * 2
    convs = {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[conv] = convs.get(conv, ()) + ((role or "", text or ""),)
    convs |= {700: (), 701: ()}
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(700,), (701,), (701,), (3,)], "conv_id long")
    got = prefixes.prefix_tree(messages, ids).collect()
    want = brute_force(convs)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(empty).count() == 0
