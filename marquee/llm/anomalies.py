"""Quality rules: an isolation forest over rule statistics of whole texts.

Random splits separate an unusual document from the others after few steps.
The forest learns from labelled documents; the score above which a document is
rejected is read off all labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import filter_texts, map_texts
from marquee.llm.calibration import best_threshold
from marquee.llm.samples import bounded_sample
from marquee.llm.storage import saved
from marquee.llm.words import NOT_SPACE, Texts, mix, span_hash, window_hash
from marquee.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
MARKS = np.zeros(256, bool)
MARKS[list(b"!?")] = True
NEW_LINE = 10
CONTINUES = np.zeros(256, bool)  # bytes that go on with a character
CONTINUES[128:192] = True

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = BASE + ["n_capitals", "n_marks", "n_echoes"]
MOST_JUNK = 0.05  # share of junk among the documents that the forest learns from
COUNTS_DDL = ", ".join(f"{name} long" for name in COUNTS)


def _row_of(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _within(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell the row apart."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def rule_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS`` of each text."""
    data, n = texts.data, len(texts)
    inside = NOT_SPACE[data]
    start, end, first = texts.runs(inside)
    prefix = texts.prefix_hash()
    words = span_hash(prefix, start, end)
    windows, at = window_hash(words, first, REPEAT_WINDOW)
    order = np.argsort(keys := _within(_row_of(first)[at], windows))
    same = np.diff(keys[order]) == 0
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    echo = np.zeros(len(words) + 1, np.int64)
    np.cumsum((words[1:] == words[:-1]) & (np.diff(_row_of(first)) == 0), out=echo[2:])
    cover = np.zeros(len(words) + REPEAT_WINDOW + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + REPEAT_WINDOW] -= 1
    repeated = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.cumsum(cover)[:len(words)] > 0, out=repeated[1:])

    line, line_end, line_first = texts.runs(data != NEW_LINE)
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=seen[1:])
    worded = seen[line_end] > seen[line]
    line_row = _row_of(line_first)[worded]
    _, once = np.unique(_within(line_row, span_hash(prefix, line[worded], line_end[worded])), return_index=True)
    return {
        "n_words": np.diff(first),
        "word_chars": texts.per_row(inside & ~CONTINUES[data]),
        "n_symbols": texts.per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row, minlength=n) - np.bincount(line_row[once], minlength=n),
        "n_repeat_words": np.diff(repeated[first]),
        "n_capitals": texts.per_row(CAPITALS[data]),
        "n_marks": texts.per_row(MARKS[data]),
        "n_echoes": np.diff(echo[first]),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too large a share of them in repeated passages."""
    n = counts["n_words"]
    return (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of rates per text: they compare texts of any length. On a log scale, small rates differ as well as large ones."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.log(0.01 + np.column_stack([
        counts["word_chars"] / words,
        counts["n_symbols"] / words,
        counts["n_capitals"] / chars,
        counts["n_marks"] / words,
        counts["n_echoes"] / words,
    ]))


def _usual_depth(n: int | np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over ``n`` points ends."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Isolation trees as flat arrays. A leaf has feature -1 and keeps its path length in ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    roots: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 to 1: 1 for paths that end at once, 0.5 for usual ones."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            while True:
                feature = self.feature[node]
                if (feature < 0).all():
                    break
                right = (x[rows, feature] >= self.cut[node]) & (feature >= 0)
                node = np.where(feature < 0, node, self.child[node] + right)
            total += self.cut[node]
        return 2.0 ** (-total / max(len(self.roots), 1) / max(self.usual, 1e-9))


def grow_forest(x: np.ndarray, trees: int, points: int, seed: int) -> Forest:
    """``trees`` trees, each over ``points`` random rows of ``x``, with random splits of random features."""
    rng = np.random.default_rng(seed)
    feature, cut, child, roots = [], [], [], []
    points = min(points, len(x))
    deepest = int(np.ceil(np.log2(max(points, 2))))

    def add() -> int:
        feature.append(-1), cut.append(0.0), child.append(0)
        return len(feature) - 1

    for _ in range(trees if points else 0):
        roots.append(add())
        todo = [(roots[-1], rng.choice(len(x), points, replace=False), 0)]
        while todo:
            node, rows, depth = todo.pop()
            low, high = x[rows].min(axis=0), x[rows].max(axis=0)
            spread = np.flatnonzero(high > low)
            if depth >= deepest or len(spread) == 0:
                cut[node] = depth + float(_usual_depth(len(rows)))
                continue
            f = int(rng.choice(spread))
            at = rng.uniform(low[f], high[f])
            at = high[f] if at <= low[f] else at
            left, right = add(), add()
            feature[node], cut[node], child[node] = f, at, left
            todo += [(left, rows[x[rows, f] < at], depth + 1), (right, rows[x[rows, f] >= at], depth + 1)]
    return Forest(np.array(feature, np.int64), np.array(cut), np.array(child, np.int64), np.array(roots, np.int64),
                  float(_usual_depth(points)))


@dataclass
class QualityRules:
    """A fitted forest with the score from which a text is rejected."""

    forest: Forest
    threshold: float

    def judge(self, texts: Texts) -> dict[str, np.ndarray]:
        counts = rule_counts(texts)
        failed, score = base_failed(counts), self.forest.scores(features(counts))
        return counts | {"base_failed": failed, "anomaly": score, "kept": ~failed & (score < self.threshold)}


def fit_quality_rules(counts: DataFrame, labels: DataFrame, sample: int = 20_000, trees: int = 500,
                      points: int = 128, clean_weight: float = 20.0, seed: int = 7) -> QualityRules:
    """Fit a forest on at most ``sample`` labelled documents; set its threshold by all of them.

    Junk is easy to isolate only while it is rare, so the forest sees no more
    of it than ``MOST_JUNK`` of its documents.

    ``counts`` has ``doc_id`` and the columns ``COUNTS``; ``labels`` has
    ``doc_id`` and ``quality`` (1: fine, 0: junk, null: not labelled). A clean
    document lost weighs as much as ``clean_weight`` junk ones missed. With no
    labelled documents only the base rules reject.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("junk"))
    known = counts.join(labels, "doc_id")
    rows = bounded_sample(known, "doc_id", sample, seed).select("junk", *COUNTS).toPandas()
    clean, junk = rows[rows["junk"] == 0], rows[rows["junk"] != 0]
    if len(clean):
        rows = pd.concat([clean, junk.head(int(len(clean) * MOST_JUNK / (1 - MOST_JUNK)))])
    forest = grow_forest(features({c: rows[c].to_numpy() for c in COUNTS}), trees, points, seed)

    def score(batches):
        for rows in batches:
            made = forest.scores(features({c: rows[c].to_numpy() for c in COUNTS}))
            yield rows[["doc_id", "junk"]].assign(anomaly=made)

    scored = known.select("doc_id", "junk", *COUNTS).mapInPandas(score, "doc_id long, junk int, anomaly double")
    return QualityRules(forest, best_threshold(scored.select("doc_id", "anomaly"), labels, "anomaly", "junk",
                                               clean_weight, default=2.0))


def document_verdicts(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Rule statistics, anomaly score and verdict for every document.

    Returns ``doc_id``, the counts in ``BASE``, ``base_failed``, ``kept``,
    ``anomaly`` and the other counts.
    A null or empty text has no words and fails the base rules. Other columns
    of ``docs`` are ignored; repeated rows are judged each for itself.
    """
    counts = saved(map_texts(docs, ["doc_id"], rule_counts, COUNTS_DDL), "rule-counts")
    rules = fit_quality_rules(counts, labels, **settings)

    def judge(batches):
        for rows in batches:
            held = {c: rows[c].to_numpy() for c in COUNTS}
            failed, score = base_failed(held), rules.forest.scores(features(held))
            yield rows.assign(base_failed=failed, anomaly=score, kept=~failed & (score < rules.threshold))

    judged = counts.mapInPandas(judge, f"doc_id long, {COUNTS_DDL}, base_failed boolean, anomaly double, kept boolean")
    return judged.select("doc_id", *BASE, "base_failed", "kept", "anomaly", *COUNTS[len(BASE):])


def keep_good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that pass, with all their columns."""
    counts = saved(map_texts(docs, ["doc_id"], rule_counts, COUNTS_DDL), "rule-counts")
    rules = fit_quality_rules(counts, labels, **settings)
    return filter_texts(docs, lambda texts: rules.judge(texts)["kept"])


def document_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``document_verdicts`` for the documents table."""
    return document_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
