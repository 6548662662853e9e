"""The daily sync as a Structured Streaming query.

Modification rows, delete rows and the fetch log arrive as three streams.
They are unioned into one tagged stream, and each micro-batch:

1. lands its rows under `landing/feed_date=<day>/epoch=<id>` (rewriting the
   same epoch on a retry, so a replayed batch lands once); days that are
   applied already aren't listed again, unless more of their rows arrive;
2. finds the days that are complete: the latest fetch of each kind is
   'landed' or 'empty';
3. applies, in date order from the day after the stored state, every
   complete day, stopping at the first day that is not complete, so a day
   that never lands blocks later ones; days at or before the state are
   reported and skipped;
4. writes each day's table before the state row that publishes it.

The checkpoint records what has been consumed; the landing folder and the
state make a restarted query finish exactly as an uninterrupted one, and the
final table doesn't depend on the order in which the rows arrive.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placesync.plans.incremental import ARRIVED, DEFAULT_FEED, DEFAULT_LAST_SYNCED, FEED_KINDS
from placesync.plans.store import StateRow, TableStore
from placesync.plans.sync import (
    DayApplier,
    apply_pending_day,
    day_rows,
    part_by_day,
    raw_day_applier,
    serving_day_applier,
    start_state,
)
from placesync.schemas import CHANGE_SCHEMA, DELETE_SCHEMA, FEED_DAYS_SCHEMA, PLACE_COLUMNS
from placesync.sources.sinks import list_folders

log = logging.getLogger(__name__)

OPS = ("upsert", "delete", "fetch")


def read_table_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files arriving in `folder`.

    With `name_glob`, only files of such names, and all files in folders of such names.
    """
    return spark.readStream.schema(schema).parquet(f"{folder}/{name_glob}" if name_glob else folder)


def tagged_stream(changes: DataFrame, deletes: DataFrame, fetches: DataFrame) -> DataFrame:
    """The three inputs as one stream tagged `op` = 'upsert', 'delete' or 'fetch'."""
    a = changes.withColumn("op", F.lit("upsert"))
    b = deletes.select("geonameid", "name", "comment", "feed_date").withColumn("op", F.lit("delete"))
    c = fetches.select("feed_date", "kind", "checked_at", "status").withColumn("op", F.lit("fetch"))
    return a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)


class FeedDayBatches:
    """The `foreachBatch` function that folds complete days onto the published table."""

    def __init__(
        self,
        store: TableStore,
        base_path: str,
        state: DataFrame,
        apply_day: DayApplier,
        table: str,
        with_ids: bool,
        feed: str = DEFAULT_FEED,
        default: date = DEFAULT_LAST_SYNCED,
    ):
        self.store = store
        self.base_path = base_path
        self.state = state
        self.apply_day = apply_day
        self.table = table
        self.with_ids = with_ids
        self.feed = feed
        self.default = default
        self.landing = f"{store.root}/_landing"
        self.skipped: list[date] = []

    def start(self) -> StateRow:
        """Current state of the table; on first use the base table is published for the feed's stored day."""
        return start_state(self.store, self.feed, self.table, self.base_path, self.state, self.default, self.with_ids)

    def _landed_after(self, day: date, batch: DataFrame) -> DataFrame:
        """Landed rows of the feed days after `day`; only those days' folders are listed."""
        folders = [path for path, name in list_folders(batch.sparkSession, self.landing, "feed_date=*") if name > f"feed_date={day}"]
        if not folders:
            return batch.limit(0)
        return batch.sparkSession.read.schema(batch.schema).option("basePath", self.landing).parquet(*folders)

    def _complete_days(self, later: DataFrame) -> tuple[set[date], dict[date, tuple[int, int]]]:
        """Days whose files were all fetched, and the modification and delete rows of each day that has any."""
        latest = (
            later.where((F.col("op") == "fetch") & F.col("kind").isin(*FEED_KINDS))
            .groupBy("feed_date", "kind")
            .agg(F.max_by("status", "checked_at").alias("status"))
            .collect()
        )
        counts = (
            later.where(F.col("op") != "fetch")
            .groupBy("feed_date")
            .agg(F.count_if(F.col("op") == "upsert").alias("m"), F.count_if(F.col("op") == "delete").alias("d"))
            .collect()
        )
        busy = {r["feed_date"]: (int(r["m"]), int(r["d"])) for r in counts}
        arrived = Counter(r["feed_date"] for r in latest if r["status"] in ARRIVED)
        return {d for d, n in arrived.items() if n == len(FEED_KINDS)}, busy

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        by_day = batch.withColumn("epoch", F.lit(epoch_id)).write.partitionBy("feed_date", "epoch")
        by_day.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.landing)
        now = self.start()
        last, current, hw = now.last_synced, now.table_path, now.max_issued_id
        start = self.store.first_day(self.feed, self.table)
        past = batch.where(F.col("feed_date") <= F.lit(last)).groupBy("feed_date").agg(F.max(F.col("op") != "fetch").alias("data"))
        late = []
        for r in past.collect():
            if r["feed_date"] <= start:
                log.warning("feed day %s is at or before the state %s; skipped", r["feed_date"], start)
                self.skipped.append(r["feed_date"])
            elif r["data"]:
                late.append(r["feed_date"])
        revision = ""
        if late:
            log.warning("more rows of feed day %s arrived; applying the days from there again", min(late))
            before = self.store.current(self.feed, self.table, before=min(late))
            last, current, revision = before.last_synced, before.table_path, f"-{epoch_id}"
            hw = before.max_issued_id
        later = self._landed_after(last, batch)
        ready, busy = self._complete_days(later)
        days = []
        while (day := last + timedelta(days=len(days) + 1)) in ready:
            days.append(day)
        mods = later.where(F.col("op") == "upsert").select(*PLACE_COLUMNS, "feed_date")
        dels = later.where(F.col("op") == "delete").select("geonameid", "name", "comment", "feed_date")
        busy_days, backlog = [d for d in days if d in busy], None
        if len(busy_days) > 1:
            rows = sum(sum(busy[d]) for d in busy_days)
            label = busy_days[0].isoformat() + revision
            backlog = part_by_day(self.store, self.table, current, mods, dels, busy_days, rows, label)
            current = backlog.address()
        for day in days:
            current, hw = apply_pending_day(
                self.store, self.feed, self.table, day, current, hw, day_rows(mods, day), day_rows(dels, day),
                busy.get(day), self.apply_day, revision=revision, backlog=backlog,
            )


def start_stream_sync(
    changes: DataFrame,
    deletes: DataFrame,
    fetches: DataFrame,
    store: TableStore,
    base_path: str,
    state: DataFrame,
    checkpoint: str,
    kind: str = "serving",
    run_ts: datetime | str | None = None,
    admin1: DataFrame | None = None,
    admin2: DataFrame | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming sync of the serving (`kind='serving'`) or raw table."""
    if kind == "serving":
        if run_ts is None:
            raise ValueError("the serving sync needs run_ts")
        applier, table, with_ids = serving_day_applier(store, run_ts, admin1, admin2), "serving", True
    else:
        applier, table, with_ids = raw_day_applier(), "places", False
    batches = FeedDayBatches(store, base_path, state, applier, table, with_ids)
    # The base table is published at once: Spark runs no batch until a file arrives.
    batches.start()
    writer = tagged_stream(changes, deletes, fetches).writeStream.foreachBatch(batches).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_tables(spark: SparkSession, folder: str, per_table_folders: bool = False):
    """Streams of `place_changes`, `place_deletes` and `feed_days` under `folder`.

    Either each table arrives as `<folder>/<table>*.parquet`, files or folders
    of files, or, with `per_table_folders=True`, as files in `<folder>/<table>`.
    """
    tables = (("place_changes", CHANGE_SCHEMA), ("place_deletes", DELETE_SCHEMA), ("feed_days", FEED_DAYS_SCHEMA))
    if per_table_folders:
        return tuple(read_table_stream(spark, f"{folder}/{name}", schema) for name, schema in tables)
    return tuple(read_table_stream(spark, folder, schema, f"{name}*.parquet") for name, schema in tables)
