"""Quality rules, toxicity and language: base values by brute force, models by held-out accuracy."""

from __future__ import annotations

import random
import re

import pytest

from llm_prose import prose
from marquee.llm.anomalies import document_verdicts, keep_good_documents
from marquee.llm.languages import document_languages
from marquee.llm.toxicity import keep_civil_documents, toxic_documents

ODD = [None, "", " \n\t\n ", "one", "a\na\n a\nb c\nb c\n", "ab# $x y é<|>", "w1 w2 w3 w4 w5 w6 w7 w8 z w1 w2 w3 w4 w5 w6 w7 w8 " * 3]


def rule_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_brute_force(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in document_verdicts(make_docs(ODD), labels).collect()}
    for i, text in enumerate(ODD):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == rule_counts(text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (not row.base_failed)  # no labels: only the base rules reject


@pytest.mark.parametrize("seed", [7, 1, 2, 3, 4])
def test_forest_rejects_junk_it_has_not_seen(spark, make_docs, seed):
    rng = random.Random(1)
    junk = [i % 6 == 0 for i in range(600)]
    texts = [prose(rng, 60).replace(" ", " #*% " if j else " ") for j in junk]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(not j)) for i, j in enumerate(junk) if i % 2 or i % 12 == 0], "doc_id long, quality int")
    kept = {r.doc_id for r in document_verdicts(docs, labels, seed=seed).where("kept").collect()}
    assert len([i for i in kept if junk[i]]) <= 5 and len(kept) >= 490
    assert {r.doc_id for r in keep_good_documents(docs, labels, seed=seed).collect()} == kept
    assert keep_good_documents(docs.limit(0), labels).columns == docs.columns


def test_toxic_words_are_learned(spark, make_docs):
    rng = random.Random(2)
    insults = ["zorgblat", "quibnard", "frumpel"]  # made up: the tests need no real ones
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [f"{prose(rng, 30)} {rng.choice(insults).upper() if t else ''} {prose(rng, 30)}" for t in toxic]
    docs = make_docs(texts + [None, ""])
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic) if i % 3] + [(1, None, None)],
                                   "doc_id long, quality int, toxic int")
    flagged = {r.doc_id for r in toxic_documents(docs, labels).where("toxic").collect()}
    assert flagged == {i for i, t in enumerate(toxic) if t}
    assert keep_civil_documents(docs, labels).count() == 602 - len(flagged)
    assert toxic_documents(docs, labels.limit(0)).where("toxic").count() == 0


def test_language_field(spark, make_docs):
    rng = random.Random(3)
    letters = {"xa": "aeioulmnr", "xb": "aöükzschw", "xc": "yñoqgpdbi"}
    langs = [rng.choice(list(letters)) for _ in range(400)]
    texts = [prose(rng, rng.randint(20, 90), letters[x]) for x in langs]
    odd = [None, "", "12 345 !?", "— …"]
    docs = make_docs(texts + odd + texts[:2], langs + [None] * 6)
    rows = document_languages(docs).collect()
    assert len(rows) == 406 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held) > 0
    assert {r.lang_pred for r in rows if 400 <= r.doc_id < 404} == {"und"}
    assert {r.lang_pred for r in document_languages(docs.where("lang is null")).collect()} == {"und"}


def test_languages_of_short_texts_and_unspaced_ones(make_docs):
    rng = random.Random(11)
    letters = {"xa": "aeioulmnr", "xb": "\u0e01\u0e02\u0e04\u0e07\u0e08\u0e0a\u0e0d\u0e14"}  # made up; the second has no spaces
    langs = [rng.choice(list(letters)) for _ in range(300)]
    texts = [prose(rng, 3 if x == "xa" else 40, letters[x]).replace(" ", " " if x == "xa" else "") for x in langs]
    rows = document_languages(make_docs(texts, langs)).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert document_languages(make_docs([]).select("doc_id", "text", "lang")).count() == 0
