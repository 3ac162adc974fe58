"""Mix sources to target weights down a tree of domains, languages and sources.

The token budget is shared out from the top by weight. Where a branch can't
give its share, its brothers take over what is missing; only what they can't
give either goes back up. Every leaf then gives whole epochs of its documents
and the first part of one more, in a random order fixed by the seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts
from marquee.llm.storage import saved
from marquee.llm.tokens import default_tokenizer, encoder
from marquee.sources.tables import read_table

LEVELS = ["domain", "language", "origin"]
STEPS = 1 << 14
WEIGHTS = {("web",): 0.6, ("reference",): 0.4,
           ("web", "en"): 0.55, ("web", "de"): 0.15, ("web", "fr"): 0.15, ("web", "es"): 0.15,
           ("reference", "en"): 0.55, ("reference", "de"): 0.15, ("reference", "fr"): 0.15, ("reference", "es"): 0.15}
OTHER_WEIGHT = 0.05


def source_domain() -> Column:
    """The domain of a document: numbered sources below 10 are web crawls, all others reference works."""
    number = F.regexp_extract("source", "([0-9]+)$", 1).try_cast("int")
    return F.when(number < 10, "web").otherwise("reference")


def share_budget(capacity: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float,
                 other: float = OTHER_WEIGHT) -> dict[tuple, float]:
    """How much of ``budget`` each leaf gives.

    ``capacity`` has what a leaf, named by its path, can give at most.
    ``weights`` has a weight for each path; brothers of which none has one
    count alike, and one without it among others counts ``other``.
    """
    given = {}

    def share(path: tuple, leaves: dict[tuple, float], budget: float) -> None:
        if path in leaves:
            given[path] = min(budget, leaves[path])
            return
        children: dict[tuple, dict] = {}
        for leaf, most in leaves.items():
            children.setdefault(leaf[:len(path) + 1], {})[leaf] = most
        named = any(c in weights for c in children)
        weight = {c: weights.get(c, other if named else 1.0) for c in children}
        room = {c: sum(below.values()) for c, below in children.items()}
        part, open_, left = {}, {c for c in children if weight[c] > 0}, budget
        while open_:
            total = sum(weight[c] for c in open_)
            short = {c for c in open_ if room[c] <= left * weight[c] / total}
            if not short:
                part |= {c: left * weight[c] / total for c in open_}
                break
            part |= {c: room[c] for c in short}
            left -= sum(room[c] for c in short)
            open_ -= short
        for c, below in children.items():
            share(c, below, part.get(c, 0.0))

    if capacity:
        share((), dict(capacity), budget)
    return given


def _named(docs: DataFrame, domain: Column) -> DataFrame:
    return docs.withColumns({"_domain": F.coalesce(domain, F.lit("none")), "_language": F.coalesce("lang", F.lit("none")),
                             "_origin": F.coalesce("source", F.lit("none"))})


def _draw(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def _step(draw: Column) -> Column:
    return F.pmod(F.shiftright(draw, 40), F.lit(STEPS)).cast("int")


def leaf_cuts(docs: DataFrame, tokenizer: str, weights: Mapping[tuple, float], budget_share: float = 1.0,
              most_epochs: int = 4, domain: Column | None = None, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Document sizes, and for every leaf how far its documents are taken.

    The second table has a row per leaf: its path, ``whole`` (epochs taken in
    full) and the last document of the started one as ``cut_step``,
    ``cut_draw`` and ``cut_id``, all null if no further epoch is started.
    """
    named = _named(docs, domain if domain is not None else source_domain())
    sizes = map_texts(named.select("doc_id", "text", *[F.col(f"_{c}").alias(c) for c in LEVELS]), ["doc_id", *LEVELS],
                      lambda texts: {"n_tokens": encoder(tokenizer).counts(texts) + 1}, "n_tokens long")
    sizes = saved(sizes.withColumn("draw", _draw(seed)).withColumn("step", _step(F.col("draw"))), "document-sizes")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("held")).collect()  # one row per leaf of the tree
    held = {tuple(row[c] for c in LEVELS): row["held"] for row in leaves}
    given = share_budget({leaf: n * most_epochs for leaf, n in held.items()}, weights, budget_share * sum(held.values()))
    quotas = [(*leaf, int(given[leaf] // n), float(given[leaf] % n)) for leaf, n in held.items()]
    quotas = docs.sparkSession.createDataFrame(quotas, "domain string, language string, origin string, whole int, rest double")

    # find the step in which the rest runs out from sums per step, then the document within that step
    path = ", ".join(LEVELS)
    steps = (sizes.groupBy(*LEVELS, "step").agg(F.sum("n_tokens").alias("n")).join(quotas, LEVELS)
             .withColumn("before", F.expr(f"sum(n) over (partition by {path} order by step) - n"))
             .where("before < rest and before + n >= rest").select(*LEVELS, F.col("step"), "before", "rest"))
    last = (sizes.join(steps, [*LEVELS, "step"])
            .withColumn("before", F.expr(f"before + sum(n_tokens) over (partition by {path}, step order by draw, doc_id"
                                         " rows between unbounded preceding and current row) - n_tokens"))
            .where("before < rest").groupBy(*LEVELS)
            .agg(F.max(F.struct("step", "draw", "doc_id")).alias("cut")))
    cuts = quotas.join(last, LEVELS, "left").select(*LEVELS, "whole", F.col("cut.step").alias("cut_step"),
                                                    F.col("cut.draw").alias("cut_draw"), F.col("cut.doc_id").alias("cut_id"))
    return sizes, saved(cuts, "leaf-cuts")


def _epochs() -> Column:
    """How often a document with ``step``, ``draw`` and ``doc_id`` is taken."""
    inside = F.struct("step", "draw", "doc_id") <= F.struct("cut_step", "cut_draw", "cut_id")
    return F.col("whole") + F.when(F.col("cut_step").isNotNull() & inside, 1).otherwise(0)


def mixture(docs: DataFrame, tokenizer: str | None = None, weights: Mapping[tuple, float] = WEIGHTS, seed: int = 7,
            **settings) -> DataFrame:
    """The mixture: a row for every document and epoch in which it is taken.

    Returns ``doc_id``, the leaf (``domain``, ``language``, ``origin``),
    ``epoch`` from 1, ``n_tokens`` with an end token, and ``place``, by which
    an epoch's documents are put in random order. The last document of a leaf
    is taken whole. A null language or source is the leaf ``none``; null texts
    count as empty; repeated rows are taken each for itself.
    """
    sizes, cuts = leaf_cuts(docs, tokenizer or default_tokenizer(), weights, seed=seed, **settings)
    return (sizes.join(cuts, LEVELS).withColumn("epoch", F.expr("explode(sequence(1, 1 + whole))"))
            .where(F.col("epoch") <= _epochs())
            .select("doc_id", *LEVELS, "epoch", "n_tokens", F.xxhash64("doc_id", "epoch", F.lit(seed)).alias("place")))


def mixed_documents(docs: DataFrame, tokenizer: str | None = None, weights: Mapping[tuple, float] = WEIGHTS, seed: int = 7,
                    **settings) -> DataFrame:
    """The mixture as documents with all their columns; a document stands there once for every epoch."""
    _, cuts = leaf_cuts(docs, tokenizer or default_tokenizer(), weights, seed=seed, **settings)
    domain = settings.get("domain")
    named = _named(docs, source_domain() if domain is None else domain).withColumn("_draw", _draw(seed))
    taken = named.join(cuts.select(*[F.col(c).alias(f"_{c}") for c in LEVELS], F.col("whole").alias("_whole"),
                                   F.struct("cut_step", "cut_draw", "cut_id").alias("_cut")), [f"_{c}" for c in LEVELS])
    inside = F.struct(_step(F.col("_draw")), F.col("_draw"), F.col("doc_id")) <= F.col("_cut")
    times = F.col("_whole") + F.when(F.col("_cut.cut_step").isNotNull() & inside, 1).otherwise(0)
    return (taken.withColumn("_times", times).where("_times > 0")
            .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mixture`` of the documents table, as large as the table itself."""
    return mixture(read_table(spark, tables_dir, "documents"))
