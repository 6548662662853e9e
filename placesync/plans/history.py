"""Every version of every place, so that the raw table can be read as of any day.

A history has the columns of places and the days from which and up to which a
row was so: `valid_from` is NULL for what the history started with, `valid_to`
is NULL for what still holds. New feed days are added in one pass over their
change rows; no table per day is needed. Places that no change row names are
copied as they are, and versions that have ended never change again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placesync.operators.sizing import bounded_broadcast
from placesync.plans.sync import newest_changes, rows_per_day
from placesync.schemas import PLACE_COLUMNS

HISTORY_COLUMNS = [*PLACE_COLUMNS, "valid_from", "valid_to"]


def new_history(places: DataFrame) -> DataFrame:
    """A history that starts with the rows of a places table."""
    never = F.lit(None).cast("date")
    return places.select(*PLACE_COLUMNS, never.alias("valid_from"), never.alias("valid_to"))


def extend_history(history: DataFrame, changes: DataFrame, deletes: DataFrame, days: Sequence[date]) -> DataFrame:
    """The history after applying feed `days`, all later than those it holds, by the raw table's rule.

    On each day a place takes the values of its newest change row, and a delete
    removes it whatever else the day says. A version lasts until another day
    changes a value (NULL equals NULL) or removes the place; one that comes
    back starts anew. Days without rows change nothing.
    """
    on_days = F.col("feed_date").isin([str(d) for d in days])
    # Every touched place takes one row of these files at least.
    bound = sum(m + d for m, d in rows_per_day(changes, deletes, list(days)).values())
    removed = deletes.where(on_days).select("geonameid", "feed_date").where(F.col("geonameid").isNotNull()).distinct()
    newest = newest_changes(changes.where(on_days)).join(removed, ["geonameid", "feed_date"], "left_anti")
    values = F.struct(*PLACE_COLUMNS).alias("place")
    events = newest.select("geonameid", F.col("feed_date").alias("day"), values).unionByName(
        removed.select("geonameid", F.col("feed_date").alias("day")), allowMissingColumns=True
    )

    keys = bounded_broadcast(events.select(F.col("geonameid").alias("touched")).distinct(), known_rows=bound)
    still = F.col("valid_to").isNull()
    open_ = history.where(still)
    start = open_.join(keys, F.col("geonameid") == F.col("touched"), "left_semi").select(
        "geonameid", F.lit(None).cast("date").alias("day"), values, F.col("valid_from").alias("since")
    )
    by_day = Window.partitionBy("geonameid").orderBy(F.asc_nulls_first("day"))
    states = start.unionByName(events, allowMissingColumns=True)
    turns = states.withColumn("before", F.lag("place").over(by_day)).where(~F.col("place").eqNullSafe(F.col("before")))
    versions = (
        turns.withColumn("valid_to", F.lead("day").over(by_day))
        .where(F.col("place").isNotNull())
        .select("place.*", F.coalesce("day", "since").alias("valid_from"), "valid_to")
    )
    untouched = open_.join(keys, F.col("geonameid") == F.col("touched"), "left_anti")
    return history.where(~still).unionByName(untouched).unionByName(versions).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, day: date | None) -> DataFrame:
    """The places table as it was after `day`; None gives what the history started with."""
    if day is None:
        return history.where(F.col("valid_from").isNull()).select(*PLACE_COLUMNS)
    at = F.lit(str(day)).cast("date")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*PLACE_COLUMNS)
