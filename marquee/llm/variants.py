"""Spelling variants: words one edit apart, grouped under their most frequent form.

The vocabulary grows with the corpus, so no task holds its whole automaton. Two
words one edit apart are the same before and after the window in which the edit
lies. Words that agree outside a window form a partition with an initial state
of its own, and its pairs are found by composing automata (``automata``).
Partitions with too many words get smaller windows, of one letter in the end.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.automata import Acceptor
from marquee.llm.components import follow_pointers
from marquee.llm.storage import saved

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
WINDOW = 32  # letters in a window at most
WORDS = 2000  # words in a partition at most, unless its window is one letter
PACK = 20_000  # words of small partitions that share a call


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: every word of at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences in the texts.

    Words are runs of Latin letters with A-Z in lower case.
    """
    low = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(low, F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _in_windows(rows: DataFrame) -> DataFrame:
    """Each row's ``window`` cut into halves, with the words' rest there and the partition they fall in.

    ``short`` is the length of the shorter word of a pair; a word takes part as
    the shorter (or equally long) and as the longer one.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
    cut = (rows.withColumn("half", F.explode(F.filter(halves, lambda h: h["low"] < h["high"])))
           .select("word", "n", "short", "half.low", "half.high"))
    after = F.col("short") - F.col("high")
    size = F.length("word")
    return cut.withColumns({
        "part": F.xxhash64("short", "low", "high", F.substring("word", F.lit(1), F.col("low")),
                           F.substring("word", size - after + 1, after)),
        "rest": F.substring("word", F.col("low") + 1, size - after - F.col("low"))})


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words one edit apart in every partition of the rows."""
    acceptor, found = Acceptor(), []
    for _, part in rows.sort_values(["part", "rest"]).groupby("part", sort=False):
        longer = part["longer"].to_numpy()
        short, long = part[~longer], part[longer]
        if not len(short):
            continue
        a = acceptor.add(short["rest"].tolist())
        sides = [(short, acceptor.one_replaced(a))]
        if len(long):
            sides.append((long, acceptor.one_inserted(a, acceptor.add(long["rest"].tolist()), bool(part["ends"].iat[0]))))
        for other, pairs in sides:
            if pairs:
                i, j = map(list, zip(*pairs))
                one, two = short.iloc[i], other.iloc[j]
                for x, y in ((one, two), (two, one)):
                    found.append(pd.DataFrame({"word": x["word"].to_numpy(), "near": y["word"].to_numpy(), "near_n": y["n"].to_numpy()}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": pd.Series(dtype="int64")})


def near_words(words: DataFrame) -> DataFrame:
    """Every ``word`` with each word ``near`` it: exactly one code point inserted, deleted or replaced.

    ``words`` has different ones in ``word`` and their count ``n``, which the
    result has as ``near_n``.
    """
    size = F.length("word")
    todo = saved(_in_windows(words.withColumn("short", F.explode(F.array(size, size - 1)))
                             .select("word", "n", "short", F.lit(0).alias("low"), F.col("short").alias("high"))), "word-windows")
    ready = []
    while True:
        sizes = todo.groupBy("part").agg(F.count("*").alias("words")).where("words > 1")
        width = F.col("high") - F.col("low")
        todo = saved(todo.join(sizes, "part").withColumn("large", (width > WINDOW) | ((F.col("words") > WORDS) & (width > 1))), "word-parts")
        ready.append(todo.where("not large"))
        todo = todo.where("large")
        if todo.isEmpty():
            break
        todo = saved(_in_windows(todo), "word-windows")
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.union(more)
    packs = max(rows.count() // PACK, 1)
    return (rows.select("word", "n", "part", "rest", (F.length("word") > F.col("short")).alias("longer"),
                        (F.col("high") == F.col("short")).alias("ends"), F.pmod("part", F.lit(packs)).alias("pack"))
            .groupBy("pack").applyInPandas(_pairs, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """For every ``word`` with count ``n`` the form it is a variant of.

    ``form`` is the near word of largest count (``form_n``; ties: the smallest
    by code points), if it is at least twice as frequent as the word, else
    null. ``root`` is where the forms lead in the end, the word itself if it
    has none. ``n_near`` counts the near words.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    known = (words.join(near, "word", "left")
             .withColumn("form_n", F.when(-F.col("best.less") >= 2 * F.col("n"), -F.col("best.less")))
             .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
    known = saved(known, "word-forms")
    roots = follow_pointers(known.select(F.col("word").alias("node"), F.coalesce("form", "word").alias("to")))
    return known.join(roots.toDF("word", "root"), "word").select("word", "form", "root", "n", "n_near", "form_n")
