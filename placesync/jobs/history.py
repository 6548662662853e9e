"""What the synced feed days did: the versions of all places, and each day's counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placesync.jobs.changes import daily_sync_serving
from placesync.jobs.params import RUN_DATE, SCHEDULED_RUNS
from placesync.plans.history import extend_history, new_history
from placesync.plans.incremental import DEFAULT_FEED, applicable_days, pending_changes
from placesync.plans.store import DAY_COUNTS, TableStore
from placesync.session import new_work_dir
from placesync.tables import Tables


def place_history(spark: SparkSession, root: str, run_date: date = RUN_DATE) -> DataFrame:
    """Every version of every place, from the stored table on, over the days pending on `run_date`."""
    tables = Tables(spark, root)
    pending = applicable_days(pending_changes(tables.sync_state, tables.feed_days, run_date))
    days = sorted(r["feed_date"] for r in pending.collect())
    return extend_history(new_history(tables.places), tables.place_changes, tables.place_deletes, days)


def scheduled_sync_history(
    spark: SparkSession, root: str, store: TableStore | None = None, run_dates: tuple[date, ...] = SCHEDULED_RUNS
) -> DataFrame:
    """What each feed day did to the serving table, over several runs of the daily sync.

    Each run goes on from the table, state and ids that the one before it
    stored. A day is listed with the run that applied it; a run that finds
    nothing to apply adds none.
    """
    store = store or TableStore(spark, new_work_dir(spark, "scheduled_sync_history"))
    for run_date in run_dates:
        daily_sync_serving(spark, root, store=store, run_date=run_date)
    return store.day_counts(DEFAULT_FEED, "serving").select("feed_date", "run_date", *DAY_COUNTS, "last_id")
