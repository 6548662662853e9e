"""Keyed merges: full-row upsert, column upsert and insert-if-absent.

Parquet has no row-level writes, so a merge is a function from the old table
to the new one. The change side is a day's rows and is broadcast under a size
check; the large target is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placesync.operators.sizing import bounded_broadcast


def require_unique_key(df: DataFrame, key: str, what: str = "source") -> DataFrame:
    """Pass rows through, failing the query if a non-NULL key repeats."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    msg = F.concat(F.lit(f"{what} repeats key {key}="), F.col(key).cast("string"))
    return (
        df.withColumn("__n", n)
        .where(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.raise_error(msg)).otherwise(F.lit(True)))
        .drop("__n")
    )


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key: str = "geonameid",
    known_rows: int | None = None,
    unique_source: bool = False,
) -> DataFrame:
    """Insert new keys and replace every other column of existing ones, NULLs included.

    There is no version check: the source row always wins. A source that
    repeats a key fails the query, as a conflicting upsert would. With
    `unique_source` the caller's plan already yields one row per key (such as
    a newest-row-per-key window), and the check and its shuffle are left out.
    """
    src = source.select(*target.columns)
    if not unique_source:
        src = require_unique_key(src, key)
    keys = bounded_broadcast(src.select(F.col(key).alias("__k")), known_rows=known_rows)
    return target.join(keys, F.col(key) == keys["__k"], "left_anti").unionByName(src)


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    key: str,
    set_columns: Mapping[str, Column],
    prepare_inserts: Callable[[DataFrame], DataFrame],
    known_rows: int | None = None,
    change: str | None = None,
) -> DataFrame:
    """Update `set_columns` of existing keys and insert the other source rows.

    `set_columns` maps a target column to an expression over the source's
    columns; NULL results overwrite old values (the match flag, not the
    value, decides). Other target columns, such as ids and timestamps, are
    kept. `prepare_inserts` turns new source rows into full target rows.
    The source must hold one row per key; `known_rows` bounds its size. With
    `change`, a column of that name says which rows were 'updated' or 'inserted'.
    """
    src = bounded_broadcast(source, known_rows=known_rows)
    hit = src.select(
        F.col(key).alias("__k"), F.lit(True).alias("__hit"), *[e.alias(f"__new_{c}") for c, e in set_columns.items()]
    )
    joined = target.join(hit, F.col(key) == F.col("__k"), "left")
    updated = joined.select(
        *[
            (F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) if c in set_columns else F.col(c)).alias(c)
            for c in target.columns
        ],
        *([F.when(F.col("__hit"), "updated").alias(change)] if change else []),
    )
    present = target.select(F.col(key).alias("__k")).join(src.select(F.col(key).alias("__k")), "__k", "left_semi")
    new = src.join(present, F.col(key) == present["__k"], "left_anti")
    inserted = prepare_inserts(new).select(*target.columns, *([F.lit("inserted").alias(change)] if change else []))
    return updated.unionByName(inserted)


def insert_if_absent(target: DataFrame, source: DataFrame, key: str = "name") -> DataFrame:
    """`ON CONFLICT DO NOTHING`: add source rows whose key is new; existing rows win."""
    src = source.dropDuplicates([key])
    return target.unionByName(src.join(target.select(key), key, "left_anti").select(*target.columns))
