"""Which feed days a sync run applies, and how the state advances.

The publisher ships one modification and one delete file per day; a fetch log
(`feed_days`) records each attempt to get them. These operators decide, in
Spark, what is pending and what never landed; only the handful of pending
dates returns to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FEED = "cities1000"
DEFAULT_LAST_SYNCED = date(2025, 9, 15)
FEED_KINDS = ("modifications", "deletes")
# Fetch statuses that mean the day's file of that kind is known.
ARRIVED = ("landed", "empty")


def _date_lit(d: date | str) -> Column:
    return F.lit(str(d)).cast("date")


def last_synced(state: DataFrame, feed: str = DEFAULT_FEED, default: date = DEFAULT_LAST_SYNCED) -> DataFrame:
    """One row: the feed's last applied date, or `default` when it has no state row."""
    return state.where(F.col("name") == feed).agg(
        F.coalesce(F.max("last_synced"), _date_lit(default)).alias("last_synced")
    )


def with_last_synced(
    changes: DataFrame,
    deletes: DataFrame,
    state: DataFrame,
    feed: str = DEFAULT_FEED,
    default: date = DEFAULT_LAST_SYNCED,
) -> DataFrame:
    """Each feed day present in the change files, tagged with the feed's state."""
    days = changes.select("feed_date").union(deletes.select("feed_date")).distinct()
    last = last_synced(state, feed, default).scalar()
    return days.select("feed_date", last.alias("last_synced"), (F.col("feed_date") > last).alias("pending"))


def latest_fetch(feed_days: DataFrame) -> DataFrame:
    """Per (feed_date, kind): latest status, number of attempts and last check time."""
    return feed_days.groupBy("feed_date", "kind").agg(
        F.max_by("status", "checked_at").alias("status"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("checked_at").alias("last_checked_at"),
    )


def missing_feed_days(feed_days: DataFrame) -> DataFrame:
    """Feed days and kinds whose latest fetch attempt found no file."""
    return (
        latest_fetch(feed_days)
        .where(F.col("status") == "missing")
        .select("feed_date", "kind", "attempts", "last_checked_at")
    )


def day_status(feed_days: DataFrame) -> DataFrame:
    """Per feed day: 'ready' when some kind's latest attempt arrived, else 'missing'."""
    arrived = F.max(F.when(F.col("status").isin(*ARRIVED), 1).otherwise(0))
    return latest_fetch(feed_days).groupBy("feed_date").agg(arrived.alias("__arrived"))


def pending_changes(
    state: DataFrame,
    feed_days: DataFrame,
    run_date: date | str,
    catch_up: bool = True,
    feed: str = DEFAULT_FEED,
    default: date = DEFAULT_LAST_SYNCED,
) -> DataFrame:
    """The feed days a run on `run_date` must apply, with 'ready' or 'missing'.

    Pending days run from the day after the state to the day before the run,
    or only the day before the run with `catch_up=False`; none when the state
    is at or past it. A day is 'missing' when, for both kinds, there is no
    fetch row or the latest attempt is 'missing'.
    """
    stop = F.date_sub(_date_lit(run_date), 1)
    last = last_synced(state, feed, default)
    start = F.date_add(F.col("last_synced"), 1) if catch_up else F.greatest(F.date_add(F.col("last_synced"), 1), stop)
    days = last.select(
        F.explode(F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<date>"))).alias(
            "feed_date"
        )
    )
    status = day_status(feed_days)
    return days.join(status, "feed_date", "left").select(
        "feed_date",
        F.when(F.coalesce(F.col("__arrived"), F.lit(0)) == 1, "ready").otherwise("missing").alias("status"),
    )


def applicable_days(pending: DataFrame) -> DataFrame:
    """The pending days before the first missing one: what a run can apply."""
    stop = pending.where(F.col("status") == "missing").agg(F.min("feed_date")).scalar()
    return pending.where(stop.isNull() | (F.col("feed_date") < stop)).select("feed_date")


def advance_state(state: DataFrame, applied_days: DataFrame, feed: str = DEFAULT_FEED) -> DataFrame:
    """Record the last applied day for `feed`; the date never moves backwards.

    Other feeds are unchanged; a feed without a row gets one.
    """
    newest = applied_days.agg(F.max("feed_date").alias("last_synced")).where(F.col("last_synced").isNotNull())
    return (
        state.select("name", "last_synced")
        .unionByName(newest.select(F.lit(feed).alias("name"), "last_synced"))
        .groupBy("name")
        .agg(F.max("last_synced").alias("last_synced"))
    )


def seed_state(state: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add a state row for each seeded feed that has none; existing rows win."""
    from placesync.operators.merges import insert_if_absent

    return insert_if_absent(state.select("name", "last_synced"), seeds.select("name", "last_synced"), "name")
