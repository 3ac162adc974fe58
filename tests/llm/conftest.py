"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts. ``n_words`` is a column whose name an operator uses too."""

    def make(texts, langs=None, sources=None):
        rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, None, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer() -> str:
    from marquee.llm.tokens import default_tokenizer

    return default_tokenizer()
