"""Data-quality and monitoring reports over the gazetteer tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placesync.operators.joins import admin1_key, referenced_keys, unresolved_places
from placesync.operators.sizing import bounded_broadcast
from placesync.plans.flatten import with_region
from placesync.plans.quarantine import split_quarantine, typed_fields
from placesync.plans.sync import newest_changes


def count_unresolved(places: DataFrame, admin1: DataFrame, admin2: DataFrame, admin5: DataFrame) -> DataFrame:
    """One row, `invalid_admin_codes`: how many places resolve in no lookup."""
    return unresolved_places(places, admin1, admin2, admin5).agg(
        F.count(F.lit(1)).alias("invalid_admin_codes")
    )


def unresolved_by_country(places: DataFrame, admin1: DataFrame, admin2: DataFrame, admin5: DataFrame) -> DataFrame:
    """Unresolved places per country code (NULL is its own group)."""
    return (
        unresolved_places(places, admin1, admin2, admin5)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("unresolved"))
    )


def unresolved_by_code(places: DataFrame, admin1: DataFrame, admin2: DataFrame, admin5: DataFrame) -> DataFrame:
    """Unresolved places per (country code, first-level code), with the dotted key.

    Each group names a first-level lookup row (`admin1_key`) whose absence
    leaves its places unresolved; NULL codes form their own groups. The count
    is aggregated map-side, so a large group costs one partial row per task.
    """
    return (
        unresolved_places(places, admin1, admin2, admin5)
        .groupBy("country_code", "admin1_code")
        .agg(F.count(F.lit(1)).alias("unresolved"))
        .select("country_code", "admin1_code", admin1_key().alias("admin1_key"), "unresolved")
    )


def orphan_admin2_codes(admin1: DataFrame, admin2: DataFrame) -> DataFrame:
    """Second-level codes whose parent (text before the last '.') is no first-level code."""
    parent = F.when(
        F.instr(F.col("code"), ".") > 0, F.expr("substring(code, 1, length(code) - length(substring_index(code, '.', -1)) - 1)")
    )
    codes = admin2.select("code", parent.alias("parent_code"))
    a1 = admin1.select(F.col("code").alias("__a1"))
    return codes.join(a1, F.col("parent_code") == F.col("__a1"), "left_anti")


def dangling_account_refs(accounts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Accounts whose city id is set but held by no legacy row.

    The distinct referenced ids are checked first (map-side pre-aggregation
    folds the few very popular cities), and only the dangling ids, a small
    set, are joined back to the accounts by broadcast.
    """
    ids = referenced_keys(accounts, "city_id").distinct()
    dangling = ids.join(legacy.select(F.col("id").alias("city_id")), "city_id", "left_anti")
    small = bounded_broadcast(dangling)
    return accounts.join(small, "city_id", "left_semi").select("account_id", "city_id")


def duplicate_legacy_coordinates(legacy: DataFrame) -> DataFrame:
    """Coordinate pairs held by two or more legacy rows, with their ids ascending."""
    return (
        legacy.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
    )


def conflicting_change_keys(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """(geonameid, feed_date) both modified and deleted on that day, once each."""
    m = changes.select("geonameid", "feed_date").distinct()
    d = deletes.select("geonameid", "feed_date").distinct()
    return m.join(d, ["geonameid", "feed_date"], "inner")


def feature_class_changes(changes: DataFrame, places: DataFrame) -> DataFrame:
    """Newest change rows per (place, feed day) that move a stored place to another feature class.

    A NULL class on either side counts as a class of its own. Places new to
    the table are not changes of class. The change rows are reduced to one per
    place and day (partial top-1 before the shuffle) before they meet the
    table, so a place changed many times weighs at most one row per day.
    """
    newest = newest_changes(changes)
    stored = places.select(F.col("geonameid").alias("__g"), F.col("feature_class").alias("old_feature_class"))
    moved = newest.join(stored, F.col("geonameid") == F.col("__g"), "inner").where(
        ~F.col("old_feature_class").eqNullSafe(F.col("feature_class"))
    )
    return moved.select(
        "geonameid", "feed_date", "name", "old_feature_class", F.col("feature_class").alias("new_feature_class")
    )


def stale_modifications(changes: DataFrame, max_lag_days: int) -> DataFrame:
    """Change rows dated more than `max_lag_days` before their feed day, with the lag.

    Only rows whose fields can be typed are judged (the others are
    quarantined); undated rows have no lag. Every shipped row is reported,
    repeats included, so the count shows how much of a day arrived late.
    """
    good, _ = split_quarantine(changes)
    lag = F.datediff(F.col("feed_date"), F.col("modification_date"))
    return (
        typed_fields(good)
        .where(lag > F.lit(max_lag_days))
        .select("geonameid", "feed_date", "modification_date", lag.alias("lag_days"))
    )


def feed_day_summary(changes: DataFrame, deletes: DataFrame, first_day: date | str, last_day: date | str) -> DataFrame:
    """Rows and distinct keys per feed day in both files, every day of the range."""
    days = changes.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))).alias("feed_date")
    )
    mods = changes.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("modification_rows"), F.countDistinct("geonameid").alias("modified_keys")
    )
    dels = deletes.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("delete_rows"), F.countDistinct("geonameid").alias("deleted_keys")
    )
    counts = ["modification_rows", "modified_keys", "delete_rows", "deleted_keys"]
    out = days.join(mods, "feed_date", "left").join(dels, "feed_date", "left")
    return out.select("feed_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def account_places(accounts: DataFrame, serving: DataFrame) -> DataFrame:
    """Each account with a city, and the publisher place that city maps to.

    City ids are skewed (a few cities draw many accounts); adaptive execution
    splits the hot partitions of this join.
    """
    cities = serving.select(F.col("id").alias("city_id"), "geonameid", "city", "region")
    return (
        accounts.where(F.col("city_id").isNotNull())
        .select("account_id", "city_id")
        .join(cities, "city_id", "left")
        .select("account_id", "city_id", "geonameid", "city", "region")
    )


def stranded_accounts(accounts: DataFrame, before: DataFrame, after: DataFrame, removed: DataFrame) -> DataFrame:
    """Accounts whose city was deleted between two serving tables, and the row that now holds the same place.

    `removed` says which feed day's deletes removed which row. Without a row of
    the same place, replacement_id is NULL. Few cities are deleted, so accounts
    meet that short list, however many of them share one.
    """
    gone = before.select("id", "geonameid", "city").join(after.select("id"), "id", "left_anti")
    days = removed.groupBy("id").agg(F.max("feed_date").alias("deleted_on"))
    now = after.where(F.col("geonameid").isNotNull()).select("geonameid", F.col("id").alias("replacement_id"))
    cities = bounded_broadcast(gone.join(days, "id", "left").join(now, "geonameid", "left"))
    return accounts.join(cities, F.col("city_id") == F.col("id")).select(
        "account_id", "city_id", "geonameid", "city", "deleted_on", "replacement_id"
    )


def accounts_by_region(
    accounts: DataFrame, serving: DataFrame, places: DataFrame, admin1: DataFrame, admin2: DataFrame
) -> DataFrame:
    """Accounts and their cities in total (level 0), per country, first-level and second-level region (3).

    An account counts where its city's place lies; without a place in its
    city's country; without a city under no code at all. A few cities draw most
    accounts, so accounts are counted per city before anything is joined.
    """
    per_city = accounts.groupBy("city_id").agg(F.count(F.lit(1)).alias("accounts"))
    cities = serving.select("id", "geonameid", F.col("country_code").alias("city_country"))
    codes = places.select(F.col("geonameid").alias("place"), "country_code", "admin1_code", "admin2_code")
    located = per_city.join(cities, F.col("city_id") == F.col("id"), "left").join(codes, F.col("geonameid") == F.col("place"), "left")
    country = F.when(F.col("place").isNotNull(), F.col("country_code")).otherwise(F.col("city_country"))
    levels = located.withColumn("country_code", country).rollup("country_code", "admin1_code", "admin2_code")
    # Codes that a level leaves out count 1 from the right.
    left_out = F.grouping_id()
    counted = levels.agg(
        F.when(left_out == 7, 0).when(left_out == 3, 1).when(left_out == 1, 2).otherwise(3).alias("level"),
        F.sum("accounts").alias("accounts"),
        F.count("id").alias("cities"),
    )
    columns = ["level", "country_code", "admin1_code", "admin2_code", "region", "accounts", "cities"]
    # Without accounts, there is no total either.
    return with_region(counted, admin1, admin2).where(F.col("accounts").isNotNull()).select(*columns)
