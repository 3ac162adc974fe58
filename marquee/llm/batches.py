"""Run NumPy work on the text column of a table, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import Texts, slices

ARROW = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
         "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
ROWS = 1000
Work = Callable[[Texts], dict[str, np.ndarray]]


def _few_at_a_time(df: DataFrame) -> None:
    """Hand ``ROWS`` rows to Python at once in this session: whole texts are long, and both sides hold a batch in memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)


def map_texts(df: DataFrame, keep: list[str], work: Work, added: str) -> DataFrame:
    """The columns ``keep`` of ``df`` with the columns that ``work`` makes of its ``text``.

    ``work`` gets some texts and returns one value per text for every column
    named in ``added`` (a DDL string). Null texts arrive as empty ones.
    """
    _few_at_a_time(df)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    kinds = {name: ARROW[kind] for name, kind in (part.split() for part in added.split(", "))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, texts in slices(batch.column(batch.num_columns - 1)):
                made = work(texts)
                columns = [batch.column(i).slice(row, stop - row) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(made[name], kind) for name, kind in kinds.items()],
                                                names=keep + list(kinds))

    return df.select(*keep, df["text"].alias("_text")).mapInArrow(run, ", ".join(fields + [added]))


def filter_texts(df: DataFrame, wanted: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, for whose ``text`` the function says True."""
    _few_at_a_time(df)
    at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, texts in slices(batch.column(at)):
                yield batch.slice(row, stop - row).filter(pa.array(wanted(texts)))

    return df.mapInArrow(run, df.schema)
