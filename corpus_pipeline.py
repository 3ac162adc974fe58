"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.anomalies import keep_good_documents
from marquee.llm.copies import keep_one_of_each
from marquee.llm.mixing import mixed_documents
from marquee.llm.packing import packed_sequences
from marquee.llm.storage import saved
from marquee.llm.toxicity import keep_civil_documents
from marquee.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk: documents that fail the base rules or look unlike the others."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return keep_civil_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_one_of_each(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the target weights; one taken in several epochs stands there as often."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packed_sequences(docs)


STAGES = [("quality_rules", quality_rules), ("toxicity", toxicity), ("near_duplicates", near_duplicates),
          ("source_mixture", source_mixture), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
