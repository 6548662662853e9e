"""Key joins of the gazetteer: region lookups, deletes, reference pruning.

All joins are equi-joins and a NULL key never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placesync.functions.columns import hierarchy_key
from placesync.operators.sizing import bounded_broadcast


def lookup(
    df: DataFrame, table: DataFrame, key: Column, value: str = "name", code: str = "code", alias: str | None = None
) -> DataFrame:
    """Left join a unique-keyed lookup on a computed key; the row count is kept.

    The lookup is a small dimension; the planner broadcasts it when its stored
    size is under the threshold and shuffles (with AQE skew splits) otherwise.
    """
    alias = alias or value
    tag = f"__lk_{alias}"
    right = table.select(F.col(code).alias(tag), F.col(value).alias(alias))
    return df.join(right, key == F.col(tag), "left").drop(tag)


def admin1_key(country: str = "country_code", admin1: str = "admin1_code") -> Column:
    return hierarchy_key(country, admin1)


def admin2_key(country: str = "country_code", admin1: str = "admin1_code", admin2: str = "admin2_code") -> Column:
    return hierarchy_key(country, admin1, admin2)


def lookup_admin1(places: DataFrame, admin1: DataFrame, alias: str = "admin1_name") -> DataFrame:
    """Attach the first-level region name for key 'CC.A1'."""
    return lookup(places, admin1, admin1_key(), alias=alias)


def lookup_admin2(places: DataFrame, admin2: DataFrame, alias: str = "admin2_name") -> DataFrame:
    """Attach the second-level region name for key 'CC.A1.A2'."""
    return lookup(places, admin2, admin2_key(), alias=alias)


def unresolved_places(
    places: DataFrame,
    admin1: DataFrame,
    admin2: DataFrame,
    admin5: DataFrame,
    code: str = "admin1_code",
    level5_code: str = "adm5code",
) -> DataFrame:
    """Places matching none of the three lookups (same rows, no fan-out).

    The level-5 test compares the bare first-level code with `adm5code`,
    ignoring the country. First-level codes have few distinct values, so a
    shuffle on them would put a large share of all places in one task. The
    lookup is reduced to its distinct codes first and broadcast within the size
    bound, so places are read once and not shuffled.
    """
    a1 = admin1.select(F.col("code").alias("__a1"))
    a2 = admin2.select(F.col("code").alias("__a2"))
    level5 = bounded_broadcast(admin5.select(F.col(level5_code).alias("__c")).where(F.col("__c").isNotNull()).distinct())
    return (
        places.join(a1, admin1_key() == F.col("__a1"), "left_anti")
        .join(a2, admin2_key() == F.col("__a2"), "left_anti")
        .join(level5, F.col(code) == level5["__c"], "left_anti")
    )


def delete_by_keys(
    target: DataFrame, keys: DataFrame, on: str = "geonameid", bounded: bool = True, known_rows: int | None = None
) -> DataFrame:
    """Remove target rows whose key is listed; unknown or repeated keys are harmless.

    Rows with a NULL key stay. A day's delete list is small next to the table,
    so it is de-duplicated and broadcast under a size check.
    """
    k = keys.select(F.col(on).alias("__del")).where(F.col("__del").isNotNull()).distinct()
    if bounded:
        k = bounded_broadcast(k, known_rows=known_rows)
    return target.join(k, F.col(on) == k["__del"], "left_anti")


def referenced_keys(df: DataFrame, column: str = "city_id") -> DataFrame:
    """The non-NULL foreign keys, repeats kept."""
    return df.where(F.col(column).isNotNull()).select(column)


def keep_referenced(target: DataFrame, refs: DataFrame, on: str = "id", ref_column: str = "city_id") -> DataFrame:
    """Target rows whose key some reference uses, each kept once.

    A few rows draw most references, so the references are reduced to
    distinct keys (partial aggregation before the shuffle) before the join.
    """
    keys = referenced_keys(refs, ref_column).distinct()
    return target.join(keys, F.col(on) == keys[ref_column], "left_semi")


def insert_missing(target: DataFrame, source: DataFrame, key: str = "geonameid", null_aware: bool = False) -> DataFrame:
    """Append source rows whose key is not among the target's keys.

    By default NULL target keys are ignored. With `null_aware=True` the SQL
    `NOT IN` rule applies: one NULL target key means nothing is appended, and
    a NULL source key is never appended. That rule is decided from a one-row
    aggregate instead of a broadcast subquery, so it scales with the target.
    """
    tkeys = target.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    new = source.join(tkeys, F.col(key) == tkeys["__k"], "left_anti")
    if null_aware:
        if target.where(F.col(key).isNull()).limit(1).count() > 0:
            new = new.limit(0)
        elif target.limit(1).count() > 0:
            new = new.where(F.col(key).isNotNull())
    return target.unionByName(new.select(*target.columns))
