"""Jobs over the sync state and the fetch log of feed days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placesync.jobs.params import RUN_DATE
from placesync.plans import incremental
from placesync.tables import Tables

WITH_LAST_SYNCED_SQL = """
SELECT d.feed_date, s.last_synced, d.feed_date > s.last_synced AS pending
FROM (SELECT feed_date FROM place_changes UNION SELECT feed_date FROM place_deletes) d,
     (SELECT COALESCE(max(last_synced), DATE '2025-09-15') AS last_synced
      FROM sync_state WHERE name = 'cities1000') s
"""


def with_last_synced(spark: SparkSession, root: str) -> DataFrame:
    """Each feed day present in the change files with the feed's last applied date."""
    t = Tables(spark, root)
    return incremental.with_last_synced(t.place_changes, t.place_deletes, t.sync_state)


MISSING_FEED_DAYS_SQL = """
SELECT feed_date, kind, count(*) AS attempts, max(checked_at) AS last_checked_at
FROM feed_days GROUP BY feed_date, kind
HAVING arg_max(status, checked_at) = 'missing'
"""


def missing_feed_days(spark: SparkSession, root: str) -> DataFrame:
    """Feed days and kinds whose files never landed."""
    return incremental.missing_feed_days(Tables(spark, root).feed_days)


PENDING_CHANGES_SQL = f"""
WITH s AS (SELECT COALESCE(max(last_synced), DATE '2025-09-15') AS last_synced
           FROM sync_state WHERE name = 'cities1000'),
days AS (SELECT CAST(d AS DATE) AS feed_date FROM s,
         generate_series(s.last_synced + 1, DATE '{RUN_DATE}' - 1, INTERVAL 1 DAY) g(d)),
latest AS (SELECT feed_date, kind, arg_max(status, checked_at) AS status FROM feed_days GROUP BY feed_date, kind)
SELECT days.feed_date,
       CASE WHEN EXISTS (SELECT 1 FROM latest l WHERE l.feed_date = days.feed_date
                          AND l.status IN ('landed', 'empty')) THEN 'ready' ELSE 'missing' END AS status
FROM days
"""


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed days a run must apply, each 'ready' or 'missing'."""
    t = Tables(spark, root)
    return incremental.pending_changes(t.sync_state, t.feed_days, RUN_DATE, catch_up=True)


ADVANCE_STATE_SQL = f"""
WITH p AS ({PENDING_CHANGES_SQL}),
applied AS (SELECT feed_date FROM p
            WHERE feed_date < COALESCE((SELECT min(feed_date) FROM p WHERE status = 'missing'), DATE '9999-12-31'))
SELECT name, max(last_synced) AS last_synced FROM (
  SELECT name, last_synced FROM sync_state
  UNION ALL SELECT 'cities1000', max(feed_date) FROM applied HAVING max(feed_date) IS NOT NULL) u
GROUP BY name
"""


def advance_state(spark: SparkSession, root: str) -> DataFrame:
    """The sync state after recording the days a run applies, never moving back."""
    t = Tables(spark, root)
    pending = incremental.pending_changes(t.sync_state, t.feed_days, RUN_DATE)
    return incremental.advance_state(t.sync_state, incremental.applicable_days(pending))


# The seeds a fresh installation starts from.
STATE_SEEDS = [("cities1000", date(2025, 9, 18)), ("alternatenames", date(2025, 9, 18))]

INSERT_IF_ABSENT_SQL = """
SELECT name, last_synced FROM sync_state
UNION ALL
SELECT name, last_synced FROM (VALUES ('cities1000', DATE '2025-09-18'), ('alternatenames', DATE '2025-09-18'))
  v(name, last_synced)
WHERE name NOT IN (SELECT name FROM sync_state)
"""


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The sync state with default rows added for feeds that have none."""
    seeds = spark.createDataFrame(STATE_SEEDS, "name string, last_synced date")
    return incremental.seed_state(Tables(spark, root).sync_state, seeds)
