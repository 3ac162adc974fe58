"""Reading and writing catalog deliveries as headered CSV.

Deliveries are RFC 4180 style: fields in double quotes, inner quotes doubled,
UTF-8.  Every column is read as a nullable string under a declared schema
(never inferred), and columns are matched to the header by name, so a
delivery may order its columns differently.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import CATALOG_COLUMNS

# Quoting rules shared by every read and write of catalog CSV.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

# What a quoted empty field reads as before it is turned back into empty text.
# U+FFFF is a Unicode noncharacter, which text data never holds.
EMPTY_MARK = "￿"

CORRUPT_COLUMN = "_record"
HEADER_BYTES = 1 << 20  # a header ends within these


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The column names in each file's first record; only the start of a file is read."""
    for files in batches:
        headers = []
        for path in files["path"]:
            store, inside = fs.FileSystem.from_uri(quote(path, safe="/:"))
            with store.open_input_stream(inside, compression="detect") as stream:
                start = stream.read(HEADER_BYTES).decode("utf-8-sig", "replace")
            headers.append(next(csv.reader(io.StringIO(start, newline="")), None))
        yield files.assign(header=headers)[["file", "header"]]


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``header`` of the CSV files at ``path``; files named as in ``_metadata.file_path``."""
    files = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("file"))
    return files.mapInPandas(_read_headers, "file string, header array<string>").where("header is not null")


def _column_names(header: Sequence[str]) -> list[str]:
    """Names for the fields of a header. Empty and repeated ones, which can't be told apart by name, get their place."""
    return [name if name and name not in header[:i] else f"_c{i}" for i, name in enumerate(header)]


def _string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _by_header(spark: SparkSession, path: str, columns: Sequence[str], read: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Read ``path`` with ``read(names)`` for each different header and keep the rows of its own files.

    ``read`` reads all files and adds ``_file``. Deliveries mostly have one
    header, and then nothing is filtered.
    """
    headers = file_headers(spark, path)
    kinds = [row["header"] for row in headers.select("header").distinct().orderBy("header").collect()]
    parts = []
    for header in kinds:
        names = _column_names(header)
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"a CSV header at {path} lacks columns {missing}")
        rows = read(names)
        if len(kinds) > 1:
            mine = headers.where(F.col("header") == F.lit(header)).select(F.col("file").alias("_file"))
            rows = rows.join(mine, "_file", "left_semi")
        parts.append(rows.drop("_file"))
    if not parts:
        raise ValueError(f"no CSV file at {path} has a header")
    return reduce(DataFrame.unionByName, parts)


def read_catalog_csv(spark: SparkSession, path: str, multiline: bool = False,
                     columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Catalog rows from headered CSV: ``columns`` as nullable strings, matched by header name.

    Empty fields, quoted or not, read as NULL.  With ``multiline`` a quoted
    field may span lines; the files are then split per file rather than per
    byte range.
    """
    options = CSV_OPTIONS | {"multiLine": str(multiline).lower()}
    return _by_header(spark, path, columns, lambda names: (
        spark.read.schema(_string_schema(names)).options(**options).csv(path).select(*columns, F.col("_metadata.file_path").alias("_file"))))


def read_catalog_csv_checked(spark: SparkSession, path: str,
                             columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Catalog rows with a record check: ``columns``, ``_record`` (the raw text of a
    record whose field count differs from the header's, else NULL) and
    ``source_file``."""
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    return _by_header(spark, path, columns, lambda names: (
        spark.read.schema(_string_schema([*names, CORRUPT_COLUMN])).options(**options).csv(path)
        .select(*columns, CORRUPT_COLUMN, F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_path").alias("_file"))))


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files that read back exactly with ``read_exported_csv``.

    Leading and trailing white space is kept, NULL is written as an unquoted
    empty field and empty text as a quoted one.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_exported_csv(spark: SparkSession, path: str, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Read files written by ``write_catalog_csv``: NULL stays NULL and empty text stays empty."""
    options = CSV_OPTIONS | {"multiLine": "true", "nullValue": "", "emptyValue": EMPTY_MARK}
    rows = _by_header(spark, path, columns, lambda names: (
        spark.read.schema(_string_schema(names)).options(**options).csv(path).select(*columns, F.col("_metadata.file_path").alias("_file"))))
    return rows.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                         for c in columns])
