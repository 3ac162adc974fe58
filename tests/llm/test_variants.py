"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.mark.parametrize("most", [2000, 3])
def test_variants_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(variants, "WORDS", most)  # small partitions get windows of one letter
    rng = random.Random(30)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(400)}
    words |= {"a" * n for n in (5, 6, 7, 8, 80, 81, 82)} | {"a" * 40 + "b" + "a" * 40, "b" + "a" * 80, "a" * 80 + "b"}
    counts = {w: rng.choice([3, 4, 8, 9, 20, 50, 200]) for w in sorted(words)}
    got = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts)


def test_vocabulary(make_docs):
    rng = random.Random(31)
    words = ["Planet", "ÉTOILE", "étoile", "river9bank", "sun", "x-raying", "Straße"]  # made up
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(80)] + [None, "", "..."]
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for run in runs)
    got = {r.word: r.n for r in variants.vocabulary(make_docs(texts)).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert variants.spelling_variants(variants.vocabulary(make_docs([None]))).count() == 0
