"""License scan: known phrases, and notices matched against marked-up templates.

A template is the wording of a notice with marks: ``<<optional>>...<<end>>``
may be missing, ``<<words 1-4>>`` stands for one to four words of any text. It
is compiled into an automaton over words; a passage is accepted if all its
mandatory wording is there, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.batches import map_texts
from marquee.llm.words import LOWER, WORD_BYTES, Texts, span_hash, word_hash
from marquee.sources.tables import read_table

# Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording that two short licenses share.
PERMISSION = ("Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without "
              "fee is hereby granted ")
DISCLAIMER = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND <<words 1-8>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
              "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<words 1-8>> BE LIABLE FOR ANY SPECIAL, DIRECT, "
              "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
              "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
              "THIS SOFTWARE")

# Notices by the label they add.
TEMPLATES = {
    "mit-notice": [
        "Released under the <<optional>>terms of the<<end>> MIT License",
        "Licensed under the <<optional>>terms of the<<end>> MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <<words 1-8>> (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "<<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "<<words 1-8>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 <<optional>>(the \"License\"); you may not use <<words 1-4>> except "
        "in compliance with the License<<end>>",
    ],
    "gpl-3.0": [
        "<<optional>>This <<words 1-4>> is<<end>> licensed under the <<optional>>terms of the<<end>> GNU General Public "
        "License, <<optional>>either<<end>> version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: <<optional>>1<<end>> Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. <<optional>>2<<end>> Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. <<optional>><<optional>>3<<end>> Neither the name of <<words 1-12>> may "
        "be used to endorse or promote products derived from this software without specific prior written permission.<<end>> "
        "THIS SOFTWARE IS PROVIDED BY <<words 1-8>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
        "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
    ],
    "isc": [PERMISSION + " provided that the above copyright notice and this permission notice appear in all copies. " + DISCLAIMER],
    "0bsd": [PERMISSION + DISCLAIMER],
    "cc-by-nc-4.0": ["Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-4.0": ["Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY 4.0",
                  "Creative Commons Attribution 4.0 International License"],
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARK = re.compile(r"<<(optional|end|words (\d+)-(\d+))>>")


def _words_of(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


@dataclass
class Automaton:
    """``reads[s]`` is the hash that state ``s`` takes (None: any word); ``after[s]`` the states that follow.

    State -1 accepts. ``starts`` are the states that may take the first word.
    """

    reads: list[int | None]
    after: list[frozenset[int]]
    starts: frozenset[int]

    def longest(self, words: Iterable[int]) -> int:
        """How many words from the first on make the longest accepted passage; 0 if none does."""
        states, best = self.starts, 0
        for n, word in enumerate(words, 1):
            states = frozenset(t for s in states if s >= 0 and self.reads[s] in (None, word) for t in self.after[s])
            if -1 in states:
                best = n
            if not states or states == {-1}:
                break
        return best


def compile_template(template: str) -> Automaton:
    """The automaton of one template; optional regions may lie in each other."""
    parts: list[int | None] = []  # what each state takes
    skips: list[tuple[int, int]] = []  # regions that may be left out
    opened: list[int] = []
    at = 0
    for mark in [*MARK.finditer(template), None]:
        parts += [word_hash(w) for w in _words_of(template[at:mark.start() if mark else None])]
        if mark is None:
            break
        at = mark.end()
        if mark[1] == "optional":
            opened.append(len(parts))
        elif mark[1] == "end":
            skips.append((opened.pop(), len(parts)))
        else:
            low, high = int(mark[2]), int(mark[3])
            for i in range(high):
                if i >= low:
                    skips.append((len(parts), len(parts) + high - i))
                parts.append(None)
    if opened:
        raise ValueError("an optional region isn't closed")
    jumps: dict[int, set[int]] = {}
    for a, b in skips:
        jumps.setdefault(a, set()).add(b)

    def reachable(state: int) -> frozenset[int]:
        seen, todo = set(), [state]
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += jumps.get(s, ())
        return frozenset(-1 if s == len(parts) else s for s in seen)

    return Automaton(parts, [reachable(i + 1) for i in range(len(parts))], reachable(0))


@cache
def _compiled(templates: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, Automaton]], np.ndarray]:
    """All automata, and the hashes a passage can begin with."""
    made = [(label, compile_template(t)) for label, t in templates]
    first = {a.reads[s] for _, a in made for s in a.starts if s >= 0}
    if None in first:
        raise ValueError("a template must begin with mandatory wording")
    return made, np.array(sorted(first), np.uint64)


def scan(texts: Texts, phrases: Mapping[str, str], templates: tuple[tuple[str, str], ...]) -> dict[str, list | np.ndarray]:
    lower = Texts(LOWER[texts.data], texts.rows)
    start, end, first = lower.runs(WORD_BYTES[lower.data])
    words = span_hash(lower.prefix_hash(), start, end)
    n, row_end = len(texts), np.repeat(first[1:], np.diff(first))
    base, found = [set() for _ in range(n)], []
    for phrase, label in phrases.items():
        wanted = [np.uint64(word_hash(w)) for w in phrase.split()]
        at = np.flatnonzero(words == wanted[0])
        at = at[at + len(wanted) <= row_end[at]]
        for i, w in enumerate(wanted[1:], 1):
            at = at[words[at + i] == w]
        found.append(at)
        for row in np.unique(np.searchsorted(first, at, "right") - 1):
            base[row].add(label)
    found = np.concatenate([*found, np.zeros(0, np.int64)])
    row = np.searchsorted(first, found, "right") - 1
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    np.minimum.at(low, row, found - first[row])
    np.maximum.at(high, row, found - first[row])

    automata, begins = _compiled(templates)
    more, covered = [set(b) for b in base], np.zeros(len(words) + 1, np.int64)
    for at in np.flatnonzero(np.isin(words, begins)).tolist():
        stop = int(row_end[at])
        for label, automaton in automata:
            if not any(automaton.reads[s] == int(words[at]) for s in automaton.starts if s >= 0):
                continue
            length = automaton.longest(int(words[i]) for i in range(at, stop))
            if length:
                more[int(np.searchsorted(first, at, "right")) - 1].add(label)
                covered[at:at + length] = 1
    total = np.concatenate([[0], np.cumsum(covered[:-1])])
    size = np.diff(first)
    return {"n_words": size, "n_base": np.bincount(row, minlength=n),
            "first_word": [int(x) if h >= 0 else None for x, h in zip(low, high)],
            "last_word": [int(h) if h >= 0 else None for h in high],
            "base_labels": [",".join(sorted(b)) for b in base], "labels": [",".join(sorted(m)) for m in more],
            "score": np.diff(total[first]) / np.maximum(size, 1)}


def license_labels(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                   templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """What licenses every document names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase),
    ``first_word`` and ``last_word`` (where the first and last of them starts,
    null without any), ``base_labels`` from the phrases, ``labels`` from
    phrases and templates, and ``score``, the share of the words that lie in
    accepted notices. Labels are sorted and joined by commas. A null text
    counts as empty; repeated rows are scanned each for itself.
    """
    flat = tuple((label, text) for label, texts in templates.items() for text in texts)
    return map_texts(docs, ["doc_id"], lambda texts: scan(texts, phrases, flat),
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``license_labels`` for the documents table."""
    return license_labels(read_table(spark, tables_dir, "documents"))
