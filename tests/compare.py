"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("catalog_titles", "catalog_changes", "rating_codes")


def duck(tables_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_bag(spark_df, tables_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same columns and rows."""
    cols, expected = duck(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [_norm(r, digits) for r in got] == [_norm(r, digits) for r in expected]
    else:
        b_got, b_exp = bag(got, digits), bag(expected, digits)
        missing = b_exp - b_got
        extra = b_got - b_exp
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
