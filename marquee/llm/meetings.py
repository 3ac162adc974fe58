"""Bring the members of groups together in calls of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL = ["large", "pack", "i", "j"]


def meetings(groups: DataFrame, block: int, pack: int) -> DataFrame:
    """Calls in which every two members of a group meet.

    ``groups`` has ``rep``, its group ``grp``, and ``weight``: for how many
    usual members it counts. Small groups share calls of about ``pack``
    members. A group of more than ``block`` is cut into blocks at random; each two blocks ``i`` <= ``j`` have a call of their own, and
    ``own`` is the member's block. Group by ``CALL``, and by ``grp`` within it.
    """
    sizes = groups.groupBy("grp").agg(F.sum("weight").alias("size"), F.count("*").alias("members"))
    packs = F.lit(max((groups.agg(F.sum("weight")).first()[0] or 0) // pack, 1))
    return (groups.join(sizes, "grp").withColumn("blocks", F.least(F.ceil(F.col("size") / block), "members").cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("rep", "grp", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("grp"), packs)).otherwise(F.col("grp")).alias("pack"),
                    (F.col("blocks") > 1).alias("large")))
