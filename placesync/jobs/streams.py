"""Streaming sync jobs: the change files and fetch log read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placesync.jobs.params import RUN_TS
from placesync.jobs.snapshot import flat_table
from placesync.plans.incremental import DEFAULT_FEED
from placesync.plans.store import TableStore
from placesync.schemas import FEED_COUNTS_SCHEMA
from placesync.session import new_work_dir
from placesync.sources.sinks import write_new
from placesync.streaming.arrivals import arrivals, start_arrival_check
from placesync.streaming.stream_sync import read_table_stream, start_stream_sync, stream_tables
from placesync.tables import Tables


def _run(spark: SparkSession, root: str, kind: str) -> DataFrame:
    t = Tables(spark, root)
    work = new_work_dir(spark, f"stream_sync_{kind}")
    store = TableStore(spark, work)
    if kind == "serving":
        base = write_new(flat_table(spark, root), store.version_path("serving", "base"))
    else:
        base = write_new(t.places, store.version_path("places", "base"))
    changes, deletes, fetches = stream_tables(spark, root)
    query = start_stream_sync(
        changes, deletes, fetches, store, base, t.sync_state, f"{work}/_checkpoint", kind=kind, run_ts=RUN_TS
    )
    query.awaitTermination()
    return store.read(store.current(DEFAULT_FEED, "serving" if kind == "serving" else "places").table_path)


def stream_sync(spark: SparkSession, root: str) -> DataFrame:
    """The serving table after applying every complete feed day as it streams in."""
    return _run(spark, root, "serving")


def stream_sync_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw places table after applying every complete feed day as it streams in."""
    return _run(spark, root, "raw")


# What the streams add up to once everything has arrived.
FEED_ARRIVAL_CHECK_SQL = """
WITH pieces AS (
  SELECT feed_date, kind, row_count AS announced, 0 AS received FROM feed_counts
  UNION ALL SELECT feed_date, 'modifications', 0, 1 FROM place_changes
  UNION ALL SELECT feed_date, 'deletes', 0, 1 FROM place_deletes)
SELECT feed_date, kind, CAST(sum(announced) AS BIGINT) AS announced_rows, CAST(sum(received) AS BIGINT) AS received_rows,
       sum(announced) = sum(received) AS complete
FROM pieces GROUP BY feed_date, kind
"""


def feed_arrival_check(spark: SparkSession, root: str) -> DataFrame:
    """Which feed days have arrived completely, by the publisher's announced row counts."""
    work = new_work_dir(spark, "feed_arrival_check")
    changes, deletes, _ = stream_tables(spark, root)
    counts = read_table_stream(spark, root, FEED_COUNTS_SCHEMA, "feed_counts*.parquet")
    start_arrival_check(counts, changes, deletes, f"{work}/sums", f"{work}/_checkpoint").awaitTermination()
    return arrivals(spark, f"{work}/sums")
