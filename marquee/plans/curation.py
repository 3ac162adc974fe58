"""Jobs that put a delivered catalog in order.

``repair_catalog`` moves and mends fields that a delivery got wrong,
``master_records`` merges contradictory deliveries of a title into one record,
``delivery_diff`` derives from two full deliveries what has changed, and
``linked_tables`` splits the flat catalog into tables linked by lasting keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.catalog import added_date, is_blank, token_list
from marquee.operators.filters import MOVIE, SERIES, drop_blank
from marquee.session import run_dir
from marquee.sources.tables import CATALOG_COLUMNS, PAYLOAD_COLUMNS, read_catalog, read_rating_codes

# --- repairs -------------------------------------------------------------------------

PADDING = "  \t"  # space, no-break space and tab
LENGTH = r"^[0-9]+ (min|Season|Seasons)\z"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REPAIRED = ["type", "rating", "duration"]


def _stripped(c: Column) -> Column:
    return F.btrim(c, F.lit(PADDING))


def _folded(c: Column) -> Column:
    """Text to compare without padding and ASCII case."""
    return F.translate(_stripped(c), UPPER, LOWER)


def repairs(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """Valid rows with mended fields, ``repairs`` (the changed ones) and ``original`` (their values before).

    A length that stands in the rating of a row without one moves to the
    duration.  Ratings and types that differ from a known one in padding or
    ASCII case become that one; other types are read off the unit of the
    duration.  Repairing the result again changes nothing.
    """
    known = codes.select("rating").distinct()
    # of codes that differ in case only, the smallest stands for a spelling that is none of them
    vocab = known.groupBy(_folded(F.col("rating")).alias("_folded")).agg(F.min("rating").alias("_code"), F.collect_set("rating").alias("_codes"))
    moved = F.coalesce(_stripped(F.col("duration")) == "", F.lit(True)) & F.coalesce(_stripped(F.col("rating")).rlike(LENGTH), F.lit(False))
    rows = drop_blank(titles).select(*CATALOG_COLUMNS, F.struct(*REPAIRED).alias("original"))
    rows = (rows.withColumns({"duration": F.when(moved, _stripped(F.col("rating"))).otherwise(F.col("duration")),
                              "rating": F.when(~moved, F.col("rating"))})
            .withColumn("_folded", _folded(F.col("rating"))).join(F.broadcast(vocab), "_folded", "left"))
    exact = F.array_contains("_codes", F.col("rating"))
    unit = F.when(F.col("duration").rlike(LENGTH), F.when(F.col("duration").endswith("min"), MOVIE).otherwise(SERIES))
    folded = _folded(F.col("type"))
    kind = reduce(lambda rest, known_type: F.when(folded == known_type.lower(), known_type).otherwise(rest), (MOVIE, SERIES),
                  F.coalesce(unit, F.col("type")))
    rows = rows.withColumns({"rating": F.when(exact | F.col("_code").isNull(), F.col("rating")).otherwise(F.col("_code")), "type": kind})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("original")[c]), F.lit(c)) for c in REPAIRED]))
    return rows.select(*CATALOG_COLUMNS, changed.alias("repairs"), "original")


def repair_catalog(titles: DataFrame, codes: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired catalog to ``<out_dir>/catalog`` and return it.

    ``<out_dir>/repair_log`` keeps, for every changed row, its show_id, the
    names of the changed columns and all three columns as they were delivered.
    """
    spark = titles.sparkSession
    repairs(titles, codes).write.mode("overwrite").parquet(f"{out_dir}/repaired")
    done = spark.read.parquet(f"{out_dir}/repaired")
    (done.where(F.size("repairs") > 0).select("show_id", "repairs", "original.*")
     .write.mode("overwrite").parquet(f"{out_dir}/repair_log"))
    done.drop("original").write.mode("overwrite").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")


# --- one record per title ------------------------------------------------------------------


def master_records(titles: DataFrame) -> DataFrame:
    """One record per show_id, with ``delivered`` rows and the columns they contradict each other in (``conflicts``).

    Most titles are delivered once: their rows only lose blank fields, and
    just the others are merged.
    """
    rows = drop_blank(titles).select(*CATALOG_COLUMNS)
    several = rows.groupBy("show_id").count().where("count > 1").select("show_id")
    single = rows.join(several, "show_id", "left_anti").select(
        "show_id", *[F.when(~is_blank(c), F.col(c)).alias(c) for c in CATALOG_COLUMNS[1:]],
        F.lit(1).cast("long").alias("delivered"), F.array().cast("array<string>").alias("conflicts"))
    return single.unionByName(_merged(rows.join(several, "show_id", "left_semi")))


def _merged(titles: DataFrame) -> DataFrame:
    """The records of titles whose rows may differ.

    The row added last leads (ties: the smallest columns, nulls last); blank
    fields take the first filled value among the later rows of the leading
    row's type.  Every field is a minimum over (order, value), which each task
    takes of its own rows first: a title delivered very often is no obstacle.
    """
    added = added_date("date_added")
    order = F.struct(added.isNull().alias("undated"), (-F.unix_date(added)).alias("age"),
                     *[part for i, c in enumerate(CATALOG_COLUMNS) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"c{i}"))])
    rows = titles.select(*CATALOG_COLUMNS, order.alias("_order"))
    filled = {c: F.when(~F.coalesce(is_blank(c), F.lit(True)), F.col(c)) for c in CATALOG_COLUMNS}
    at_type = f"_order.c{CATALOG_COLUMNS.index('type')}"
    heads = rows.groupBy("show_id").agg(
        F.min("_order").alias("_order"), F.count("*").alias("delivered"),
        F.array_compact(F.array(*[F.when(F.min(v) != F.max(v), F.lit(c)) for c, v in filled.items()])).alias("conflicts"))
    heads = heads.select("show_id", F.col(at_type).alias("_lead"), "delivered", "conflicts")
    alike = rows.join(heads.select("show_id", "_lead"), "show_id").where(F.col("type").eqNullSafe(F.col("_lead")))
    first = alike.groupBy("show_id").agg(*[F.min(F.when(v.isNotNull(), F.struct("_order", v.alias("v"))))["v"].alias(f"_{c}")
                                           for c, v in filled.items() if c != "show_id"])
    return (heads.join(first, "show_id")
            .select("show_id", *[F.col(f"_{c}").alias(c) for c in CATALOG_COLUMNS[1:]], "delivered", "conflicts"))


# --- differences between deliveries ---------------------------------------------------------


def delivery_diff(old: DataFrame, new: DataFrame, key: str = "show_id", columns: list[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """What has to be inserted, updated and deleted to come from delivery ``old`` to ``new``.

    Returns ``key``, ``op`` and, for updates, ``changed_columns``: those with
    another set of values.  The rows of a key are compared as sets.  Rows and
    values are counted by aggregates over both deliveries together, so no key's
    rows are gathered.
    """
    both = (old.select(key, *columns).withColumn("_new", F.lit(False)).union(new.select(key, *columns).withColumn("_new", F.lit(True))))
    was, now = F.max(~F.col("_new")), F.max("_new")
    rows = both.groupBy(key, *columns).agg(was.alias("was"), now.alias("now"))
    keys = rows.groupBy(key).agg(F.max("was").alias("was"), F.max("now").alias("now"), F.max(F.col("was") != F.col("now")).alias("differs"))
    ops = keys.where("differs").select(key, F.when(~F.col("was"), "insert").when(~F.col("now"), "delete").otherwise("update").alias("op"))
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                 for i, c in enumerate(columns)]))
    changed = (rows.where("was <> now or was").join(ops.where("op = 'update'").select(key), key, "left_semi")
               .select(key, "was", "now", values.alias("v")).groupBy(key, "v").agg(F.max("was").alias("was"), F.max("now").alias("now"))
               .where("was <> now").groupBy(key).agg(F.array_sort(F.collect_set(F.struct("v.at", "v.column"))).alias("changed")))
    return ops.join(changed, key, "left").select(key, "op", F.coalesce(F.col("changed.column"), F.array().cast("array<string>")).alias("changed_columns"))


def write_delivery_diff(old: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Write the differences to ``<out_dir>/diff`` and return them.

    ``<out_dir>/new_rows`` gets the new delivery's rows of inserted and updated
    titles: a copy of the catalog replaces those titles by them.
    """
    delivery_diff(old, new).write.mode("overwrite").parquet(f"{out_dir}/diff")
    diff = new.sparkSession.read.parquet(f"{out_dir}/diff")
    new.join(diff.where("op <> 'delete'").select("show_id"), "show_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/new_rows")
    return diff


# --- linked tables ----------------------------------------------------------------------------

ROLES = {"director": "person", "cast_members": "person", "country": "country", "listed_in": "genre"}
NAME_TABLES = {"person": "people", "country": "countries", "genre": "genres"}


def _credited(titles: DataFrame, keys: DataFrame) -> DataFrame:
    """Every name of every title with its role, kind and first place in a list, and the title's key.

    The keys join whole rows, which are smaller than the names they hold, and
    the names are grouped where that leaves them.
    """
    names = [F.transform(token_list(c), lambda name, i: F.struct(
        F.lit(c).alias("role"), F.lit(kind).alias("kind"), name.alias("name"), (i + 1).cast("int").alias("position"))) for c, kind in ROLES.items()]
    return (drop_blank(titles).select("show_id", *ROLES).join(keys, "show_id")
            .select("show_id", "title_key", F.explode(F.concat(*names)).alias("n")).select("show_id", "title_key", "n.*")
            .groupBy("show_id", "title_key", "role", "kind", "name").agg(F.min("position").alias("position")))


def linked_tables(titles: DataFrame, out_dir: str, earlier_dir: str | None = None) -> DataFrame:
    """Write the tables ``titles``, ``people``, ``countries``, ``genres`` and ``links`` to ``out_dir``; return the links with their texts.

    Titles and names known from the run in ``earlier_dir`` keep their keys, also
    if the catalog no longer has them; new ones get higher keys than all before.
    A run writes to a folder of its own, so one that fails leaves the earlier
    tables as they were.
    """
    spark = titles.sparkSession
    tables = {"titles": "title_key"} | dict.fromkeys(NAME_TABLES.values(), "name_key")
    known = {table: spark.read.parquet(f"{earlier_dir}/{table}") for table in tables} if earlier_dir else {}
    last = max([df.agg(F.max(tables[table])).first()[0] or 0 for table, df in known.items()], default=0)

    def keyed(table: str, values: DataFrame) -> DataFrame:
        nonlocal last
        key = tables[table]
        if known:
            values = values.join(known[table], values.columns, "left_anti")
        new = values.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias(key), *values.columns)
        (known[table].unionByName(new) if known else new).write.mode("overwrite").parquet(f"{out_dir}/{table}")
        done = spark.read.parquet(f"{out_dir}/{table}")
        last = max(last, done.agg(F.max(key)).first()[0] or 0)
        return done

    _credited(titles, keyed("titles", drop_blank(titles).select("show_id").distinct())).write.mode("overwrite").parquet(f"{out_dir}/credited")
    credited = spark.read.parquet(f"{out_dir}/credited")
    for kind, table in NAME_TABLES.items():
        keyed(table, credited.where(F.col("kind") == kind).select("name").distinct())
    (credited.join(_names(spark, out_dir), ["kind", "name"])
     .select("show_id", "title_key", "role", "kind", "name", "name_key", "position").write.mode("overwrite").parquet(f"{out_dir}/named_links"))
    named = spark.read.parquet(f"{out_dir}/named_links")
    named.select("title_key", "name_key", "role", "position").write.mode("overwrite").parquet(f"{out_dir}/links")
    return named


def _names(spark: SparkSession, out_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{out_dir}/{table}").withColumn("kind", F.lit(kind)) for kind, table in NAME_TABLES.items()])


def read_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """The links between titles and names in ``out_dir``, with the texts that their keys stand for."""
    return (spark.read.parquet(f"{out_dir}/links").join(_names(spark, out_dir), "name_key").join(spark.read.parquet(f"{out_dir}/titles"), "title_key")
            .select("show_id", "title_key", "role", "kind", "name", "name_key", "position"))


# --- jobs over a folder of tables -----------------------------------------------------------


def catalog_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return repair_catalog(read_catalog(spark, tables_dir), read_rating_codes(spark, tables_dir), out_dir or run_dir(spark, "catalog_repair"))


def catalog_master_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged records as a table and return it."""
    out_dir = out_dir or run_dir(spark, "catalog_master_records")
    master_records(read_catalog(spark, tables_dir)).write.mode("overwrite").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")


def catalog_linked_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, earlier_dir: str | None = None) -> DataFrame:
    return linked_tables(read_catalog(spark, tables_dir), out_dir or run_dir(spark, "catalog_linked_tables"), earlier_dir)
