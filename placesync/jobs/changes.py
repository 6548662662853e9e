"""Jobs over the daily modification and delete files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placesync.functions import columns as fn
from placesync.jobs.params import (
    APPLY_DAY,
    FIRST_FEED_DAY,
    LAST_FEED_DAY,
    RUN_DATE,
    RUN_TS,
    STALE_AFTER_DAYS,
    largest_id,
)
from placesync.jobs import snapshot as snapshot_sql
from placesync.jobs.snapshot import flat_table
from placesync.operators import checks, joins, merges, projections
from placesync.plans import quarantine, reports, sync
from placesync.plans.incremental import DEFAULT_FEED
from placesync.plans.store import TableStore
from placesync.schemas import PLACE_COLUMNS
from placesync.session import new_work_dir
from placesync.sources.sinks import append_rows as append_table
from placesync.sources.sinks import write_new
from placesync.tables import Tables

PROJECT_DELTA_SQL = """
SELECT geonameid, feed_date, name AS city, country_code AS country, timezone, population,
       latitude, longitude, country_code,
       CASE WHEN alternatenames IS NULL OR alternatenames = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(alternatenames, ',') END AS alternate_city_names,
       admin1_code AS region
FROM place_changes
"""


def project_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each change row in serving form, region as the bare first-level code."""
    return projections.project_delta(Tables(spark, root).place_changes)


SPLIT_LIST_OR_EMPTY_SQL = """
SELECT geonameid, feed_date,
       CASE WHEN alternatenames IS NULL OR alternatenames = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(alternatenames, ',') END AS names
FROM place_changes
"""


def split_list_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Each change row's alternate names as an array, never NULL."""
    c = Tables(spark, root).place_changes
    return c.select("geonameid", "feed_date", fn.split_list_or_empty("alternatenames").alias("names"))


def quarantine_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows whose elevation, dem or modification cannot be typed.

    Good and flagged rows are stored apart; the flagged rows are returned.
    """
    work = new_work_dir(spark, "quarantine")
    changes = Tables(spark, root).place_changes
    _, bad = quarantine.store_quarantine(changes, f"{work}/good", f"{work}/flagged")
    return bad.select(
        "geonameid", "feed_date", "elevation", "dem", "modification", "bad_elevation", "bad_dem", "bad_modification"
    )


def typed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Unflagged change rows with elevation and dem as int and modification as a date."""
    good, _ = quarantine.split_quarantine(Tables(spark, root).place_changes)
    return quarantine.typed_fields(good).select("geonameid", "feed_date", "elevation", "dem", "modification_date")


# Newest change per (place, day): greatest modification with NULL highest,
# then the remaining columns in table order, each descending with NULL highest.
LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY geonameid, feed_date
    ORDER BY modification DESC NULLS FIRST, name DESC NULLS FIRST, asciiname DESC NULLS FIRST,
             alternatenames DESC NULLS FIRST, latitude DESC NULLS FIRST, longitude DESC NULLS FIRST,
             feature_class DESC NULLS FIRST, feature_code DESC NULLS FIRST, country_code DESC NULLS FIRST,
             cc2 DESC NULLS FIRST, admin1_code DESC NULLS FIRST, admin2_code DESC NULLS FIRST,
             admin3_code DESC NULLS FIRST, admin4_code DESC NULLS FIRST, population DESC NULLS FIRST,
             elevation DESC NULLS FIRST, dem DESC NULLS FIRST, timezone DESC NULLS FIRST) AS rn
  FROM place_changes) t
WHERE rn = 1
"""


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest change row per place and feed day."""
    return sync.newest_changes(Tables(spark, root).place_changes)


def _latest_on(day) -> str:
    return f"(SELECT * EXCLUDE (feed_date) FROM ({LATEST_PER_KEY_SQL}) l WHERE feed_date = DATE '{day}')"


UPSERT_ROWS_SQL = f"""
SELECT p.* FROM places p
WHERE p.geonameid NOT IN (SELECT geonameid FROM {_latest_on(APPLY_DAY)} s)
UNION ALL
SELECT * FROM {_latest_on(APPLY_DAY)} s
"""


def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Places with one day's newest change rows inserted or fully replacing old rows."""
    t = Tables(spark, root)
    src = sync.newest_changes(sync.day_rows(t.place_changes, APPLY_DAY)).select(*PLACE_COLUMNS)
    return merges.upsert_rows(t.places, src, "geonameid")


DELETE_BY_KEYS_SQL = """
SELECT * FROM places WHERE geonameid NOT IN (SELECT geonameid FROM place_deletes)
"""


def delete_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Places minus every key listed in any delete file."""
    t = Tables(spark, root)
    return joins.delete_by_keys(t.places, t.place_deletes)


APPLY_RAW_CHANGES_SQL = f"""
SELECT * FROM ({UPSERT_ROWS_SQL}) u
WHERE geonameid NOT IN (SELECT geonameid FROM place_deletes WHERE feed_date = DATE '{APPLY_DAY}')
"""


def apply_raw_changes(spark: SparkSession, root: str) -> DataFrame:
    """One feed day applied to the raw table (upserts, then deletes), written in one step."""
    t = Tables(spark, root)
    out = sync.apply_raw_changes(
        t.places, sync.day_rows(t.place_changes, APPLY_DAY), sync.day_rows(t.place_deletes, APPLY_DAY)
    )
    path = write_new(out, new_work_dir(spark, "apply_raw_changes"))
    return spark.read.parquet(path)


def _serving_day(spark: SparkSession, root: str, named: bool, deletes: bool = True) -> DataFrame:
    t = Tables(spark, root)
    flat = spark.read.parquet(write_new(flat_table(spark, root), new_work_dir(spark, "flat")))
    dels = sync.day_rows(t.place_deletes, APPLY_DAY)
    if not deletes:
        dels = dels.limit(0)
    lookups = (t.admin1_codes, t.admin2_codes) if named else (None, None)
    out = sync.apply_serving_changes(
        flat, sync.day_rows(t.place_changes, APPLY_DAY), dels, largest_id(flat), RUN_TS, *lookups
    )
    return spark.read.parquet(write_new(out, new_work_dir(spark, "serving_day")))


def apply_serving_changes(spark: SparkSession, root: str) -> DataFrame:
    """One feed day applied to the flat serving table (deletes, then upserts)."""
    return _serving_day(spark, root, named=False)


def apply_serving_changes_named(spark: SparkSession, root: str) -> DataFrame:
    """As `apply_serving_changes`, but regions of changed rows resolved to names."""
    return _serving_day(spark, root, named=True)


def upsert_columns(spark: SparkSession, root: str) -> DataFrame:
    """One feed day's upserts on the flat serving table, without its deletes."""
    return _serving_day(spark, root, named=False, deletes=False)


CHECK_UNIQUE_SQL = """
SELECT geonameid, count(*) AS n FROM place_deletes WHERE geonameid IS NOT NULL
GROUP BY geonameid HAVING count(*) > 1
"""


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Delete keys listed more than once over all feed days."""
    return checks.check_unique(Tables(spark, root).place_deletes.select("geonameid"), "geonameid")


CONFLICTING_CHANGE_KEYS_SQL = """
SELECT DISTINCT c.geonameid, c.feed_date FROM place_changes c
JOIN place_deletes d ON d.geonameid = c.geonameid AND d.feed_date = c.feed_date
"""


def conflicting_change_keys(spark: SparkSession, root: str) -> DataFrame:
    """Places both modified and deleted on the same feed day."""
    t = Tables(spark, root)
    return reports.conflicting_change_keys(t.place_changes, t.place_deletes)


FEATURE_CLASS_CHANGES_SQL = f"""
SELECT c.geonameid, c.feed_date, c.name, p.feature_class AS old_feature_class, c.feature_class AS new_feature_class
FROM ({LATEST_PER_KEY_SQL}) c JOIN places p ON p.geonameid = c.geonameid
WHERE p.feature_class IS DISTINCT FROM c.feature_class
"""


def feature_class_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places whose feature class a change row moves, to review before they leave a city extract."""
    t = Tables(spark, root)
    return reports.feature_class_changes(t.place_changes, t.places)


# Typable change rows dated more than STALE_AFTER_DAYS before their feed day.
STALE_MODIFICATIONS_SQL = f"""
SELECT geonameid, feed_date, TRY_CAST(modification AS DATE) AS modification_date,
       datediff('day', TRY_CAST(modification AS DATE), feed_date) AS lag_days
FROM place_changes
WHERE (elevation IS NULL OR (regexp_full_match(elevation, ' *[+-]?[0-9]+ *')
                             AND TRY_CAST(trim(elevation) AS INTEGER) IS NOT NULL))
  AND (dem IS NULL OR (regexp_full_match(dem, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(dem) AS INTEGER) IS NOT NULL))
  AND regexp_full_match(modification, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND datediff('day', TRY_CAST(modification AS DATE), feed_date) > {STALE_AFTER_DAYS}
"""


def stale_modifications(spark: SparkSession, root: str) -> DataFrame:
    """Change rows dated more than a week before their feed day, to watch publisher lag."""
    return reports.stale_modifications(Tables(spark, root).place_changes, STALE_AFTER_DAYS)


FEED_DAY_SUMMARY_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS feed_date
  FROM generate_series(DATE '{FIRST_FEED_DAY}', DATE '{LAST_FEED_DAY}', INTERVAL 1 DAY) g(d)),
m AS (SELECT feed_date, count(*) AS r, count(DISTINCT geonameid) AS k FROM place_changes GROUP BY feed_date),
x AS (SELECT feed_date, count(*) AS r, count(DISTINCT geonameid) AS k FROM place_deletes GROUP BY feed_date)
SELECT days.feed_date,
       COALESCE(m.r, 0) AS modification_rows, COALESCE(m.k, 0) AS modified_keys,
       COALESCE(x.r, 0) AS delete_rows, COALESCE(x.k, 0) AS deleted_keys
FROM days LEFT JOIN m ON m.feed_date = days.feed_date LEFT JOIN x ON x.feed_date = days.feed_date
"""


def feed_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys of each feed day's change and delete files."""
    t = Tables(spark, root)
    return reports.feed_day_summary(t.place_changes, t.place_deletes, FIRST_FEED_DAY, LAST_FEED_DAY)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append each feed day's change rows to a stored table, one append per day.

    The first append creates the table; the accumulated table is returned.
    """
    changes = Tables(spark, root).place_changes
    path = new_work_dir(spark, "append_rows") + "/place_changes"
    days = [r["feed_date"] for r in changes.select("feed_date").distinct().orderBy("feed_date").collect()]
    for day in days:
        append_table(sync.day_rows(changes, day), path)
    return spark.read.parquet(path)


def _sync(
    spark: SparkSession,
    root: str,
    kind: str,
    collapse: bool = False,
    store: TableStore | None = None,
    run_date: date = RUN_DATE,
    run_ts: str = RUN_TS,
) -> DataFrame:
    """The table after the days that are pending on `run_date`.

    With the `store` of an earlier run, the sync goes on from where that run
    ended; a new store starts from the tables under `root`.
    """
    t = Tables(spark, root)
    store = store or TableStore(spark, new_work_dir(spark, f"daily_sync_{kind}"))
    table = "places" if kind == "raw" else "serving"
    base = store.version_path(table, "base")
    if store.current(DEFAULT_FEED, table) is None and not store.is_complete(base):
        # What a killed run left unfinished stays; the table goes to the next free folder.
        base = write_new(t.places if kind == "raw" else flat_table(spark, root), store.new_path(table, "base"))
    inputs = (store, base, t.place_changes, t.place_deletes, t.sync_state, t.feed_days, run_date)
    if kind == "raw":
        return sync.daily_sync_raw(*inputs, collapse=collapse).table
    return sync.daily_sync_serving(*inputs, run_ts, collapse=collapse).table


def daily_sync_raw(spark: SparkSession, root: str, **run) -> DataFrame:
    """The raw places table after every pending feed day, applied in order.

    `run` may hold the store of earlier runs, run_date and run_ts.
    """
    return _sync(spark, root, "raw", **run)


def daily_sync_serving(spark: SparkSession, root: str, **run) -> DataFrame:
    """The flat serving table after every pending feed day, applied in order; `run` as for the raw table."""
    return _sync(spark, root, "serving", **run)


def daily_sync_raw_catch_up(spark: SparkSession, root: str, **run) -> DataFrame:
    """As `daily_sync_raw`, with the backlog applied in one pass and one table rewrite."""
    return _sync(spark, root, "raw", collapse=True, **run)


def daily_sync_serving_catch_up(spark: SparkSession, root: str, **run) -> DataFrame:
    """As `daily_sync_serving`, with the backlog applied in one pass and one table rewrite."""
    return _sync(spark, root, "serving", collapse=True, **run)


# One serving day in SQL: {target} is the serving table, {day} the feed day,
# {start_after} the id high-water mark. Rows whose elevation, dem or
# modification cannot be typed are left out before the newest row is chosen.
SERVING_DAY_SQL_TEMPLATE = """
WITH target AS ({target}),
dels AS (SELECT geonameid FROM place_deletes WHERE feed_date = DATE '{day}'),
kept AS (SELECT * FROM target WHERE geonameid IS NULL OR geonameid NOT IN (SELECT geonameid FROM dels)),
good AS (
  SELECT * FROM place_changes
  WHERE feed_date = DATE '{day}'
    AND (elevation IS NULL OR (regexp_full_match(elevation, ' *[+-]?[0-9]+ *')
                               AND TRY_CAST(trim(elevation) AS INTEGER) IS NOT NULL))
    AND (dem IS NULL OR (regexp_full_match(dem, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(dem) AS INTEGER) IS NOT NULL))
    AND (modification IS NULL OR (regexp_full_match(modification, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                  AND TRY_CAST(modification AS DATE) IS NOT NULL))),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid
      ORDER BY modification DESC NULLS FIRST, name DESC NULLS FIRST, asciiname DESC NULLS FIRST,
               alternatenames DESC NULLS FIRST, latitude DESC NULLS FIRST, longitude DESC NULLS FIRST,
               feature_class DESC NULLS FIRST, feature_code DESC NULLS FIRST, country_code DESC NULLS FIRST,
               cc2 DESC NULLS FIRST, admin1_code DESC NULLS FIRST, admin2_code DESC NULLS FIRST,
               admin3_code DESC NULLS FIRST, admin4_code DESC NULLS FIRST, population DESC NULLS FIRST,
               elevation DESC NULLS FIRST, dem DESC NULLS FIRST, timezone DESC NULLS FIRST) AS rn
    FROM good) x WHERE rn = 1),
delta AS (
  SELECT geonameid, name AS city, country_code AS country, timezone, population,
         CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) AS latitude,
         CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) AS longitude,
         country_code,
         CASE WHEN alternatenames IS NULL OR alternatenames = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(alternatenames, ',') END AS alternate_city_names,
         {region} AS region
  FROM latest l),
updated AS (
  SELECT k.id, d.city, d.country, COALESCE(d.timezone, 'UTC') AS timezone, d.population, d.latitude, d.longitude,
         d.country_code, d.alternate_city_names, k.inserted_at, k.updated_at, d.region, k.geonameid
  FROM kept k JOIN delta d ON d.geonameid = k.geonameid),
untouched AS (
  SELECT * FROM kept k WHERE k.geonameid IS NULL OR k.geonameid NOT IN (SELECT geonameid FROM delta)),
inserted AS (
  SELECT {start_after} + row_number() OVER (ORDER BY d.geonameid) AS id, d.city, d.country, d.timezone,
         d.population, d.latitude, d.longitude, d.country_code, d.alternate_city_names,
         TIMESTAMP '{run_ts}' AS inserted_at, TIMESTAMP '{run_ts}' AS updated_at, d.region, d.geonameid
  FROM delta d WHERE d.geonameid NOT IN (SELECT geonameid FROM kept WHERE geonameid IS NOT NULL))
SELECT * FROM untouched UNION ALL SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""

# The region of a change row: the bare first-level code, or its resolved name.
BARE_REGION_SQL = "l.admin1_code"
NAMED_REGION_SQL = """COALESCE(
    (SELECT a2.name FROM admin2_codes a2
     WHERE a2.code = l.country_code || '.' || l.admin1_code || '.' || l.admin2_code),
    (SELECT a1.name FROM admin1_codes a1 WHERE a1.code = l.country_code || '.' || l.admin1_code),
    l.admin1_code)"""

_FLAT_MAX_ID_SQL = f"(SELECT max(id) FROM ({snapshot_sql.FLATTEN_SNAPSHOT_SQL}) f)"

APPLY_SERVING_CHANGES_SQL = SERVING_DAY_SQL_TEMPLATE.format(
    target=snapshot_sql.FLATTEN_SNAPSHOT_SQL, day=APPLY_DAY, start_after=_FLAT_MAX_ID_SQL, run_ts=RUN_TS,
    region=BARE_REGION_SQL,
)
APPLY_SERVING_CHANGES_NAMED_SQL = SERVING_DAY_SQL_TEMPLATE.format(
    target=snapshot_sql.FLATTEN_SNAPSHOT_SQL, day=APPLY_DAY, start_after=_FLAT_MAX_ID_SQL, run_ts=RUN_TS,
    region=NAMED_REGION_SQL,
)
UPSERT_COLUMNS_SQL = SERVING_DAY_SQL_TEMPLATE.replace(
    "WHERE feed_date = DATE '{day}'),\nkept", "WHERE FALSE),\nkept"
).format(
    target=snapshot_sql.FLATTEN_SNAPSHOT_SQL, day=APPLY_DAY, start_after=_FLAT_MAX_ID_SQL, run_ts=RUN_TS,
    region=BARE_REGION_SQL,
)
