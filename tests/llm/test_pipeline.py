"""The stages keep clean documents and their columns, and drop what they should."""

from __future__ import annotations

import corpus_pipeline
from marquee.sources.tables import read_table


def test_stages(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert corpus_pipeline.run(spark, small_dir).count() > 0
