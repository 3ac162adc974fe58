"""Toxicity by a classifier chain over the words of whole texts.

The categories are predicted one after the other. Each linear model sees which
telling words a text has and the probabilities of the categories before it. To
train on such probabilities as they will be for new texts, every document gets
them from models that were fitted without it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import filter_texts, map_texts
from marquee.llm.calibration import best_threshold
from marquee.llm.samples import bounded_sample
from marquee.llm.storage import saved
from marquee.llm.words import LETTER_BYTES, LOWER, Texts, span_hash
from marquee.sources.tables import read_table

FOLDS = 5


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of letters, whatever its case, and the runs before each text."""
    lower = Texts(LOWER[texts.data], texts.rows)
    start, end, first = lower.runs(LETTER_BYTES[lower.data])
    return span_hash(lower.prefix_hash(), start, end).view(np.int64), first


def _different_words(texts: Texts) -> dict[str, list]:
    hashes, first = _word_hashes(texts)
    return {"words": [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]}


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


@dataclass
class Chain:
    """Linear models for ``categories`` in order; each takes the words and all earlier probabilities."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    def presence(self, texts: Texts) -> np.ndarray:
        """For each text and each telling word, 1 if the text has the word."""
        x = np.zeros((len(texts), len(self.words)))
        if len(self.words):
            hashes, first = _word_hashes(texts)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[place] == hashes)
            x[np.searchsorted(first, hit, "right") - 1, place[hit]] = 1
        return x

    def probabilities(self, texts: Texts) -> dict[str, np.ndarray]:
        x, made = self.presence(texts), {}
        for category, weights in zip(self.categories, self.weights):
            made[f"p_{category}"] = p = _probability(x, weights)
            x = np.column_stack([x, p])
        return made


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 12_000,
              words: int = 200, seed: int = 7) -> tuple[Chain, DataFrame]:
    """Fit the chain on at most ``sample`` labelled documents.

    Also returns their ``doc_id`` with ``unseen``, the probability of the last
    category from models that were fitted without the document.

    ``labels`` has ``doc_id`` and a 0/1 column per category; a document counts
    as labelled if all are filled. Of the sample's words, the ``words`` that
    tell most about each category become features. A category that the sample
    holds only one value of is predicted with that value's share.
    """
    categories = list(categories)
    known = labels.dropna(subset=categories).groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories])
    known = bounded_sample(known, "doc_id", sample, seed)
    # the sample's size is bounded, so its ids fit in every task
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = saved(map_texts(texts, ["doc_id", *categories], _different_words, "words array<long>"), "labelled-words")
    total = rows.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories]).first()
    unseen = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, unseen double"
    if not total["n"]:
        none = Chain(categories, np.zeros(0, np.int64), [np.array([-30.0] + [0.0] * i) for i in range(len(categories))])
        return none, rows.sparkSession.createDataFrame([], unseen)
    counts = (rows.select(F.explode("words").alias("word"), *categories)
              .groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5"))
    telling = set()
    for c in categories:
        # how far the word's count in the category is from what chance gives
        rate = total[c] / total["n"]
        far = F.abs(F.col(c) - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
        telling |= {r["word"] for r in counts.orderBy(far.desc(), "word").limit(words).select("word").collect()}
    chain = Chain(categories, np.array(sorted(telling), np.int64), [])
    found = F.array_intersect("words", F.lit(chain.words.tolist()).cast("array<long>"))
    held = rows.select("doc_id", *categories, found.alias("words")).toPandas()
    held = held.sort_values("doc_id", ignore_index=True)
    x = np.zeros((len(held), len(chain.words)))
    for i, found in enumerate(held["words"]):
        x[i, np.searchsorted(chain.words, np.asarray(found, np.int64))] = 1
    fold = np.random.default_rng(seed).permutation(len(held)) % FOLDS
    for c in categories:
        y = held[c].to_numpy(float)
        outside = np.zeros(len(held))
        for k in range(FOLDS):
            train = fold != k
            if train.any():
                outside[~train] = _probability(x[~train], _fit_linear(x[train], y[train]))
        chain.weights.append(_fit_linear(x, y))
        x = np.column_stack([x, outside])
    last = dict(zip(held["doc_id"].tolist(), x[:, -1].tolist()))
    return chain, rows.sparkSession.createDataFrame(list(last.items()), unseen)


def _label_categories(labels: DataFrame) -> DataFrame:
    """The categories that the labels table holds: junk first, as it helps to tell what toxic words stand in."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic").cast("int").alias("toxic"))


def toxicity_scores(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every document; a null or empty text has no words."""
    return map_texts(docs, ["doc_id"], chain.probabilities, ", ".join(f"p_{c} double" for c in chain.categories))


def _threshold(scores: DataFrame, unseen: DataFrame, labels: DataFrame, clean_weight: float) -> float:
    """The threshold over all labelled documents; those of the sample count with their ``unseen`` scores, as new texts will."""
    # as many rows as the bounded sample
    scores = (scores.join(F.broadcast(unseen), "doc_id", "left")
              .select("doc_id", F.coalesce("unseen", "p_toxic").alias("p_toxic")))
    return best_threshold(scores, labels, "p_toxic", "toxic", clean_weight, default=0.5)


def toxic_documents(docs: DataFrame, labels: DataFrame, clean_weight: float = 5.0, **settings) -> DataFrame:
    """Category probabilities and the verdict ``toxic`` for every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, of which any may be
    null. The threshold is read off all labelled documents; there a clean
    document flagged weighs as much as ``clean_weight`` toxic ones missed.
    Repeated rows are judged each for itself. Without labels nothing is toxic.
    """
    labels = _label_categories(labels)
    chain, unseen = fit_chain(docs, labels, ["junk", "toxic"], **settings)
    scores = saved(toxicity_scores(docs, chain), "toxicity")
    threshold = _threshold(scores, unseen, labels, clean_weight)
    return scores.withColumn("toxic", F.col("p_toxic") >= threshold)


def keep_civil_documents(docs: DataFrame, labels: DataFrame, clean_weight: float = 5.0, **settings) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    labels = _label_categories(labels)
    chain, unseen = fit_chain(docs, labels, ["junk", "toxic"], **settings)
    threshold = _threshold(toxicity_scores(docs, chain), unseen, labels, clean_weight)
    return filter_texts(docs, lambda texts: chain.probabilities(texts)["p_toxic"] < threshold)


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``toxic_documents`` for the documents table."""
    return toxic_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
