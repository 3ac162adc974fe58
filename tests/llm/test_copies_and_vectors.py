"""Near copies and linked vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from llm_prose import prose
from marquee.llm import components, copies, vectors


def classes(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds, save = [], components.saved
    monkeypatch.setattr(components, "saved", lambda df, name: rounds.append(name) or save(df, name))

    def found(pairs):
        rounds.clear()
        return {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}

    assert found([(i, i + 1) for i in range(999)] + [(7, 7)]) == dict.fromkeys(range(1000), 0) and rounds.count("points") <= 12
    mixed = random.Random(12).sample(range(1000), 1000)
    assert found([*zip(mixed, mixed[1:]), (5000, 5001), (5001, 5000)]) == dict.fromkeys(range(1000), 0) | {5000: 5000, 5001: 5000}
    assert len(rounds) <= 40


def test_duplicate_classes(make_docs, monkeypatch):
    rng = random.Random(4)
    texts = [prose(rng, 120) for _ in range(20)]
    for _ in range(60):  # near copies of one text, each with edits of its own
        words = texts[0].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [None, None, "", "", "...", "Two words", "two WORDS!", texts[3].upper()]
    sets = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    want = classes(len(texts), lambda i, j: bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    docs = make_docs(texts)
    assert {r.doc_id: r.class_id for r in copies.duplicate_classes(docs).collect()} == dict(enumerate(want))
    monkeypatch.setattr(copies, "BLOCK", 7)  # a group of many blocks gives the same classes
    assert {r.doc_id: r.class_id for r in copies.duplicate_classes(docs).collect()} == dict(enumerate(want))
    kept = copies.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == docs.columns
    assert copies.duplicate_classes(docs.limit(0)).count() == 0


def test_copies_that_repeat_a_passage(make_docs):
    rng = random.Random(8)
    texts = []
    for _ in range(60):  # made up: the second text says its first fifth fifty times and ends in words of its own
        words = prose(rng, 200).split()
        texts += [" ".join(words), " ".join(words[:40] * 50 + words[:180] + prose(rng, 8).split())]
    got = {r.doc_id: r.class_id for r in copies.duplicate_classes(make_docs(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 16))
    x[40:120] = x[0] + 0.2 * rng.standard_normal((80, 16))
    x[200] = 3 * x[201]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, x[5].tolist()), (301, None), (302, []), (303, [0.0] * 16), (304, [float("nan")] * 16),
             (305, [None] + [1.0] * 15), (306, [1.0, 2.0])]
    got = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.vstack([x, x[5]]).astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    label = classes(301, lambda i, j: close[i, j])
    assert all((got[i].n_links, got[i].component_id) == (close[i].sum() - 1, label[i]) for i in range(301))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(301, 307))


def test_recall_is_null_if_nothing_was_measured(spark):
    rows = [(1, [1.0, 0.0, 9.0]), (2, [1.0, 0.1, 9.0]), (100, [0.0, 1.0, 0.0])]
    data = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, rep string")
    assert {(r.vec_id, r.component_id, r.recall) for r in vectors.linked_vectors(data).collect()} == {(1, 1, None), (2, 1, None), (100, 100, None)}
    assert vectors.linked_vectors(data.limit(0)).count() == 0


def test_vectors_linked_through_a_larger_id(spark):
    angles = np.radians([0, 30, 15, 90, 135, 120, 105])  # 15 degrees apart are linked, 30 are not
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        0: (1, 0, True), 1: (1, 0, False), 2: (2, 0, False),
        3: (1, 3, True), 4: (1, 3, False), 5: (2, 3, False), 6: (2, 3, False)}


def test_links_between_tight_groups(spark):
    rng = np.random.default_rng(9)
    x = np.zeros((40, 16))
    x[:, 0], x[20:, 1] = 1, np.tan(np.arccos(0.953))  # all are linked, but each one's nearest are in its own half
    x += 1e-4 * rng.standard_normal(x.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_lost_pairs_are_found_by_new_cells_or_an_error(spark, monkeypatch):
    x = np.random.default_rng(10).standard_normal((260, 16))
    x[:100] = x[0] + 0.01 * x[:100]  # a dense group, and 80 pairs
    x[180:] = x[100:180] + 0.01 * x[180:]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    made = vectors._cells

    def poor_at_first(bits, tables, seed):  # the first cells hold the dense group only
        cells = made(bits, tables, seed)
        return cells if seed > 7 else lambda batches: cells(b[b["rep"] < 100] for b in batches)

    monkeypatch.setattr(vectors, "_cells", poor_at_first)
    with pytest.raises(RuntimeError, match="links are found"):
        vectors.linked_vectors(rows, rounds=0, most_rounds=0)
    got = {r.vec_id: r.component_id for r in vectors.linked_vectors(rows, rounds=0).collect()}
    assert got == {i: 0 if i < 100 else i if i < 180 else i - 80 for i in range(260)}


def test_more_hyperplanes_need_more_tables():
    for bits in (1, 10, 17, 19, 25):
        shared = (1 - np.arccos(0.95) / np.pi) ** bits
        assert 1 - (1 - shared) ** vectors._tables(bits, 0.95) >= 0.99
