"""Applying daily change files to the raw and the serving tables.

Two rules exist and both are kept:

* raw (`apply_raw_changes`): upsert every column from the day's newest
  change rows, then delete; a key both modified and deleted is gone.
* serving (`apply_serving_changes`): delete first, then upsert nine columns of
  the newest valid change row per key, keeping ids and audit times; a key both
  deleted and modified comes back as a new row with a new id.

`daily_sync_raw` and `daily_sync_serving` fold pending days one at a time,
writing each day's table before recording the state row that publishes it.
Where several days are pending, the table is first stored in parts, by the next
day that names a row's place. Then each day reads and writes only the rows of
places that it names, and its table shares all others with the days before. So
a backlog costs one rewrite of the table, and each day only its own changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from placesync.functions.columns import most_specific_name, to_coordinate
from placesync.operators.ids import assign_ids
from placesync.operators.joins import admin1_key, admin2_key, delete_by_keys, lookup
from placesync.operators.merges import upsert_columns, upsert_rows
from placesync.operators.projections import project_delta
from placesync.operators.sizing import bounded_broadcast
from placesync.operators.windows import latest_per_key
from placesync.plans.flatten import run_timestamp
from placesync.plans.incremental import DEFAULT_FEED, DEFAULT_LAST_SYNCED, pending_changes
from placesync.plans.quarantine import split_quarantine
from placesync.plans.store import DAY_COUNTS, NEVER, QUARANTINE, REMOVED, UNTIL, StateRow, TableStore, WrittenTable
from placesync.schemas import PLACE_COLUMNS, PLACE_SCHEMA, SERVING_COLUMNS, SERVING_SCHEMA
from placesync.sources.sinks import list_folders, path_exists, write_new, write_together

log = logging.getLogger(__name__)


class MissingFeedDay(RuntimeError):
    """A pending day whose files never landed stops the run."""


def _as_date(d: date | str | None) -> date | None:
    return date.fromisoformat(d) if isinstance(d, str) else d


def _day(d: date | str) -> Column:
    return F.lit(str(d)).cast("date")


def day_rows(df: DataFrame, day: date | str) -> DataFrame:
    """Rows of one feed day (a pushed-down filter, or a partition when stored by day)."""
    return df.where(F.col("feed_date") == _day(day))


def newest_changes(changes: DataFrame) -> DataFrame:
    """One change row per (geonameid, feed_date) by the descending-modification rule."""
    keys = ["geonameid", "feed_date"] if "feed_date" in changes.columns else ["geonameid"]
    return latest_per_key(changes, keys, "modification")


# --------------------------------------------------------------------------- raw


def day_bounds(mods: DataFrame, deletes: DataFrame) -> tuple[int, int]:
    """Row counts of one day's modification and delete rows (upper bounds of derived sets)."""
    return mods.count(), deletes.count()


def apply_raw_changes(
    places: DataFrame, mods: DataFrame, deletes: DataFrame, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """One day on the raw table: upsert the newest row per key, then delete.

    `mods` and `deletes` are one feed day's rows. Within a day the newest row
    per (key, day) is the newest row per key, so the window keys on the place
    alone and its output needs no separate unique-key check (one shuffle of
    the day's rows instead of two). `bounds` are the day's (modification,
    delete) row counts when known.
    """
    n_mods, n_dels = bounds if bounds is not None else day_bounds(mods, deletes)
    newest = latest_per_key(mods, ["geonameid"], "modification").select(*PLACE_COLUMNS)
    upserted = upsert_rows(
        places.select(*PLACE_COLUMNS), newest, "geonameid", known_rows=n_mods, unique_source=True
    )
    return delete_by_keys(upserted, deletes, known_rows=n_dels)


# ----------------------------------------------------------------------- serving

# The nine columns a change sets on an existing serving row.
UPDATED_COLUMNS = (
    "city",
    "country",
    "timezone",
    "population",
    "latitude",
    "longitude",
    "country_code",
    "alternate_city_names",
    "region",
)


def serving_delta(
    changes: DataFrame, admin1: DataFrame | None = None, admin2: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Change rows in serving form with decimal coordinates.

    The region is the bare first-level code, or with lookups given, the most
    specific region name as the flat table has it.
    """
    region = None
    if admin1 is not None and admin2 is not None:
        changes = lookup(lookup(changes, admin1, admin1_key(), alias="__a1name"), admin2, admin2_key(), alias="__a2name")
        region = most_specific_name("__a2name", "__a1name", "admin1_code")
    delta = project_delta(changes, region, keep=keep)
    return delta.withColumns({"latitude": to_coordinate("latitude"), "longitude": to_coordinate("longitude")})


@dataclass
class ServingDay:
    """A day's serving table, with `change` telling 'updated' and 'inserted' rows; the rows that deletes removed;
    and the change rows set aside."""

    table: DataFrame
    removed: DataFrame
    quarantined: DataFrame


def apply_serving_day(
    serving: DataFrame,
    mods: DataFrame,
    deletes: DataFrame,
    start_after: int,
    run_ts: datetime | str,
    admin1: DataFrame | None = None,
    admin2: DataFrame | None = None,
    bounds: tuple[int, int] | None = None,
) -> ServingDay:
    """One day on the serving table; see `apply_serving_changes`."""
    n_mods, n_dels = bounds if bounds is not None else day_bounds(mods, deletes)
    serving = serving.select(*SERVING_COLUMNS)
    kept = delete_by_keys(serving, deletes, known_rows=n_dels)
    gone = bounded_broadcast(deletes.select(F.col("geonameid").alias("__gone")).distinct(), known_rows=n_dels)
    removed = serving.select("id", "geonameid", "city").join(gone, F.col("geonameid") == F.col("__gone"), "left_semi")
    good, bad = split_quarantine(mods)
    delta = serving_delta(newest_changes(good), admin1, admin2)
    ts = run_timestamp(run_ts)
    sets = {c: F.col(c) for c in UPDATED_COLUMNS}
    sets["timezone"] = F.coalesce(F.col("timezone"), F.lit("UTC"))

    def inserts(new: DataFrame) -> DataFrame:
        return assign_ids(new, "geonameid", start_after, known_rows=n_mods).withColumns({"inserted_at": ts, "updated_at": ts})

    table = upsert_columns(kept, delta, "geonameid", sets, inserts, known_rows=n_mods, change="change")
    return ServingDay(table, removed, bad)


def apply_serving_changes(
    serving: DataFrame,
    mods: DataFrame,
    deletes: DataFrame,
    start_after: int,
    run_ts: datetime | str,
    admin1: DataFrame | None = None,
    admin2: DataFrame | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """One day on the serving table: deletes, then the newest valid change per key.

    Rows whose elevation, dem or modification cannot be typed are set aside.
    Existing keys get nine columns set (a NULL time zone becomes 'UTC') and keep
    id and audit times; new keys get ids after `start_after` in key order, the
    run time, and their time zone as is. With `admin1`/`admin2` the region is
    resolved to a name instead of the bare first-level code.
    """
    day = apply_serving_day(serving, mods, deletes, start_after, run_ts, admin1, admin2, bounds)
    return day.table.select(*SERVING_COLUMNS)


# --------------------------------------------------------------------- the fold


@dataclass
class SyncResult:
    table: DataFrame
    applied: list[date] = field(default_factory=list)
    skipped: list[date] = field(default_factory=list)
    missing: date | None = None
    last_synced: date | None = None
    max_issued_id: int | None = None


DayHook = Callable[[date, str], None]
DayApplier = Callable[..., WrittenTable]
SpanApplier = Callable[..., WrittenTable]


def _plan_days(state: DataFrame, feed_days: DataFrame, run_date, catch_up: bool, feed: str, default: date):
    rows = pending_changes(state, feed_days, run_date, catch_up, feed, default).orderBy("feed_date").collect()
    return [(r["feed_date"], r["status"]) for r in rows]


def rows_per_day(changes: DataFrame, deletes: DataFrame, days: list[date]) -> dict[date, tuple[int, int]]:
    """(modification rows, delete rows) of each listed day that has any, in one aggregate."""
    if not days:
        return {}
    wanted = F.col("feed_date").isin([str(d) for d in days])
    tagged = changes.where(wanted).select("feed_date", F.lit(1).alias("m"), F.lit(0).alias("d")).unionByName(
        deletes.where(wanted).select("feed_date", F.lit(0).alias("m"), F.lit(1).alias("d"))
    )
    counts = tagged.groupBy("feed_date").agg(F.sum("m").alias("m"), F.sum("d").alias("d")).collect()
    return {r["feed_date"]: (int(r["m"]), int(r["d"])) for r in counts}


def start_state(
    store: TableStore, feed: str, table: str, base_path: str, state: DataFrame, default: date, with_ids: bool
) -> StateRow:
    """Current state of a feed's table, seeding the store on first use.

    A table that was published without a day (by an import or a cutover) starts
    at the feed's stored day and keeps its id high-water mark.
    """
    cur = store.current(feed, table)
    if cur is not None and cur.last_synced is not None:
        return cur
    seeded = state.where(F.col("name") == feed).agg(F.max("last_synced")).first()[0] or default
    if cur is None:
        issued = (store.read(base_path).agg(F.max("id")).first()[0] or 0) if with_ids else None
        cur = StateRow(None, base_path, issued)
    store.record(feed, table, seeded, cur.table_path, WrittenTable(cur.max_issued_id))
    return StateRow(seeded, cur.table_path, cur.max_issued_id)


def _with_end(rows: DataFrame, ends: DataFrame, known_rows: int) -> DataFrame:
    """Add the day, from `ends` (geonameid, until), that next names a row's place."""
    days = ends.select(F.col("geonameid").alias("__named"), F.col(UNTIL).alias("__end"))
    found = rows.join(bounded_broadcast(days, known_rows=known_rows), F.col("geonameid") == F.col("__named"), "left")
    return found.withColumn(UNTIL, F.coalesce(F.col("__end").cast("string"), F.lit(NEVER))).drop("__named", "__end")


@dataclass
class Backlog:
    """A table stored in parts, by the pending day that next names a row's place.

    `named` is where each day's places lie, with the next day that names them;
    `columns` is a part without rows, so that a table that has lost all its
    rows can still be read.
    """

    store: TableStore
    days: list[date]
    named: str
    columns: str
    folders: list[str]
    rows: int

    def address(self, after: date | None = None) -> str:
        """The table after one of the days (before all of them by default)."""
        return self.store.joined(self.folders, [str(d) for d in self.days if after is None or d > after] + [NEVER])

    def rows_of(self, day: date) -> DataFrame:
        """The rows of places that a day names."""
        parts = list_folders(self.store.spark, *self.store.joined(self.folders, [str(day)]).rsplit("/", 1))
        return self.store.spark.read.parquet(f"{self.columns}/{UNTIL}={NEVER}", *[path for path, _ in parts])

    def ends(self, day: date) -> DataFrame:
        """The places that a day names, with the next day that does."""
        return self.store.read(f"{self.named}/feed_date={day}")


def part_by_day(
    store: TableStore, table: str, path: str, changes: DataFrame, deletes: DataFrame, days: list[date], rows: int, label: str
) -> Backlog:
    """Store a table in parts, by the first of the feed `days` that names a row's place.

    `rows` bounds the change and delete rows of these days.
    """
    on_days = F.col("feed_date").isin([str(d) for d in days])
    keys = ["geonameid", "feed_date"]
    named = changes.where(on_days).select(*keys).unionByName(deletes.where(on_days).select(*keys)).distinct()
    in_order = Window.partitionBy("geonameid").orderBy("feed_date")
    named = named.select(
        *keys, F.lead("feed_date").over(in_order).alias(UNTIL), F.lag("feed_date").over(in_order).isNull().alias("first")
    )
    places = write_new(named, store.new_path(f"{table}_named", label), by="feed_date")
    first = store.read(places).where("first").select("geonameid", F.col("feed_date").alias(UNTIL))
    whole, count = store.read(path), Observation()
    columns, parted = store.new_path(table, f"{label}-columns"), store.new_path(table, f"{label}-parted")
    write_new(whole.limit(0), f"{columns}/{UNTIL}={NEVER}")
    write_new(_with_end(whole, first, rows).observe(count, F.count(F.lit(1)).alias("n")), parted, by=UNTIL)
    return Backlog(store, days, places, columns, [columns, parted], count.get["n"])


def apply_pending_day(
    store: TableStore,
    feed: str,
    table: str,
    day: date,
    current_path: str,
    hw: int | None,
    mods: DataFrame,
    deletes: DataFrame,
    bounds: tuple[int, int] | None,
    apply_day: DayApplier,
    on_table_written: DayHook | None = None,
    revision: str = "",
    run_date: date | str | None = None,
    backlog: Backlog | None = None,
) -> tuple[str, int | None]:
    """Apply one ready day and record it; returns the new (table path, high-water id).

    `bounds` are the day's row counts, None when it has no rows; such a day
    only advances the state. Otherwise the day's table is written to a new
    folder, and then its state row is recorded. A day that an interrupted run
    wrote but never recorded was never published: it is applied to the table
    before it again, which gives the same rows and ids. A `revision` names
    another version of the day, for rows that arrived after it was first
    applied. With `backlog`, only the rows of places that the day names are
    read and written; its table shares the others.
    """
    label = day.isoformat() + revision
    if bounds is None:
        path = current_path
        written = WrittenTable(hw, {**dict.fromkeys(DAY_COUNTS, 0), "table_rows": store.read(path).count()})
    else:
        path = store.new_path(table, label)
        if backlog is None:
            written = apply_day(store.read(current_path), mods, deletes, hw, day, path, bounds)
        else:
            before = backlog.rows_of(day)
            written = apply_day(before, mods, deletes, hw, day, path, bounds, backlog.ends(day))
            backlog.rows += written.counts["table_rows"] - before.count()
            backlog.folders.append(path)
            written = replace(written, counts={**written.counts, "table_rows": backlog.rows})
            path = backlog.address(after=day)
        if on_table_written is not None:
            on_table_written(day, path)
    store.record(feed, table, day, path, written, _as_date(run_date))
    return path, written.max_issued_id


def daily_sync(
    store: TableStore,
    base_path: str,
    changes: DataFrame,
    deletes: DataFrame,
    state: DataFrame,
    feed_days: DataFrame,
    run_date: date | str,
    apply_day: DayApplier,
    table: str,
    catch_up: bool = True,
    missing_ok: bool = False,
    feed: str = DEFAULT_FEED,
    default: date = DEFAULT_LAST_SYNCED,
    with_ids: bool = False,
    on_table_written: DayHook | None = None,
    apply_span: SpanApplier | None = None,
) -> SyncResult:
    """Fold the pending days onto the table published in `store`.

    For each pending day in date order: a day that never landed stops the run
    (or is skipped with `missing_ok`); a ready day goes through
    `apply_pending_day`. Days at or before the state are never applied, so a
    rerun changes nothing.

    With `apply_span` (a backlog catch-up), all applicable days are applied in
    one pass and one table is written and recorded for the last of them; the
    result equals the day-by-day fold.
    """
    spark = changes.sparkSession
    start = start_state(store, feed, table, base_path, state, default, with_ids)
    last, current_path, hw = start.last_synced, start.table_path, start.max_issued_id
    recorded = spark.createDataFrame([(feed, last)], "name string, last_synced date")
    plan = _plan_days(recorded, feed_days, run_date, catch_up, feed, default)
    busy = rows_per_day(changes, deletes, [d for d, s in plan if s == "ready"])
    result = SyncResult(table=store.read(current_path), last_synced=last, max_issued_id=hw)
    todo = []
    for day, status in plan:
        if status == "missing":
            if missing_ok:
                log.warning("feed day %s never landed; skipped", day)
                result.skipped.append(day)
                continue
            log.warning("feed day %s never landed; stopping before it", day)
            result.missing = day
            break
        todo.append(day)
    busy_days = [d for d in todo if d in busy]
    bound = sum(m + d for m, d in (busy[x] for x in busy_days))
    if apply_span is not None:
        if todo:
            label = f"{todo[0].isoformat()}_{todo[-1].isoformat()}"
            path, written = current_path, WrittenTable(hw)
            if busy_days:
                path = store.new_path(table, label)
                written = apply_span(store.read(current_path), changes, deletes, busy_days, hw, path, bound)
                if on_table_written is not None:
                    on_table_written(todo[-1], path)
            hw = written.max_issued_id
            store.record(feed, table, todo[-1], path, written)
            current_path, last = path, todo[-1]
            result.applied.extend(todo)
        result.table = store.read(current_path)
        result.last_synced, result.max_issued_id = last, hw
        return result
    backlog = None
    if len(busy_days) > 1:
        backlog = part_by_day(store, table, current_path, changes, deletes, busy_days, bound, busy_days[0].isoformat())
        current_path = backlog.address()
    for day in todo:
        current_path, hw = apply_pending_day(
            store, feed, table, day, current_path, hw, day_rows(changes, day), day_rows(deletes, day),
            busy.get(day), apply_day, on_table_written, run_date=run_date, backlog=backlog,
        )
        last = day
        result.applied.append(day)
    result.table = store.read(current_path)
    result.last_synced, result.max_issued_id = last, hw
    return result


def _in_parts(rows: DataFrame, ends: DataFrame | None, bounds: tuple[int, int]) -> DataFrame:
    """A day's rows, dealt by the day that next names their place where `ends` tells it; few files per part.

    Rows are to be observed after this: Spark leaves out what lies before a shuffle that turns out to be empty.
    """
    return rows if ends is None else _with_end(rows, ends, sum(bounds)).hint("rebalance", UNTIL)


def raw_day_applier() -> DayApplier:
    """Applies one day with the raw rule and writes the day's table."""

    def apply_day(table, mods, dels, hw, day, path, bounds, ends=None):
        after = Observation()
        rows = _in_parts(apply_raw_changes(table, mods, dels, bounds), ends, bounds)
        write_new(rows.observe(after, F.count(F.lit(1)).alias("table_rows")), path, by=UNTIL)
        return WrittenTable(hw, after.get)

    return apply_day


def raw_span_applier() -> SpanApplier:
    """Applies a span of days in one pass with the raw rule."""
    from placesync.plans.catchup import catch_up_raw

    def apply_span(table, changes, deletes, days, hw, path, bound):
        write_new(catch_up_raw(table, changes, deletes, days, bound), path)
        return WrittenTable(hw)

    return apply_span


def serving_span_applier(
    store: TableStore, run_ts: datetime | str, admin1: DataFrame | None = None, admin2: DataFrame | None = None
) -> SpanApplier:
    """Applies a span of days in one pass with the serving rule."""
    from placesync.plans.catchup import catch_up_serving

    def apply_span(table, changes, deletes, days, hw, path, bound):
        out, numbered, bad = catch_up_serving(table, changes, deletes, days, hw, run_ts, admin1, admin2, bound)
        # A row inserted and deleted within the span has used up its id.
        issued = max(hw or 0, numbered.agg(F.max("__id")).first()[0] or 0)
        write_new(out, path)
        write_new(bad, store.beside(path, QUARANTINE))
        return WrittenTable(issued)

    return apply_span


def serving_day_applier(
    store: TableStore, run_ts: datetime | str, admin1: DataFrame | None = None, admin2: DataFrame | None = None
) -> DayApplier:
    """Applies one day with the serving rule, storing quarantined and removed rows beside the table.

    All rows are counted while they are written.
    """

    def apply_day(table, mods, dels, hw, day, path, bounds, ends=None):
        out = apply_serving_day(table, mods, dels, hw, run_ts, admin1, admin2, bounds)
        aside, gone, after = Observation(), Observation(), Observation()
        rows = F.count(F.lit(1))
        counts = {
            "updated_rows": F.count_if(F.col("change") == "updated"),
            "inserted_rows": F.count_if(F.col("change") == "inserted"),
            "table_rows": rows,
            "last_id": F.max("id"),
        }
        marked = _in_parts(out.table, ends, bounds).observe(after, *[c.alias(name) for name, c in counts.items()])
        removed = out.removed.withColumn("feed_date", _day(day)).observe(gone, rows.alias("n"))
        write_together(
            {
                path: marked.drop("change"),
                store.beside(path, QUARANTINE): out.quarantined.observe(aside, rows.alias("n")),
                store.beside(path, REMOVED): removed,
            },
            by=UNTIL,
        )
        found = dict(after.get)
        last_id = max(hw or 0, found.pop("last_id") or 0)
        return WrittenTable(last_id, {**found, "deleted_rows": gone.get["n"], "quarantined_rows": aside.get["n"]})

    return apply_day


def removed_rows(store: TableStore, feed: str = DEFAULT_FEED) -> DataFrame:
    """id, geonameid, city and feed_date of the serving rows that the deletes of synced days removed."""
    days = store.state().where((F.col("name") == feed) & (F.col("table") == "serving") & F.col("run_date").isNotNull())
    latest = days.groupBy("last_synced").agg(F.max_by("table_path", "recorded_at").alias("path")).select("path").distinct()
    logs = [store.beside(r["path"], REMOVED) for r in latest.collect()]
    logs = [log_path for log_path in logs if path_exists(store.spark, log_path)]
    schema = "id long, geonameid long, city string, feed_date date"
    return store.spark.read.schema(schema).parquet(*logs) if logs else store.spark.createDataFrame([], schema)


def daily_sync_raw(
    store: TableStore,
    base_path: str,
    changes: DataFrame,
    deletes: DataFrame,
    state: DataFrame,
    feed_days: DataFrame,
    run_date: date | str,
    **options,
) -> SyncResult:
    """Bring the raw places table up to date, one pending day at a time.

    `collapse=True` applies a backlog of days in one pass (one table rewrite).
    """
    span = raw_span_applier() if options.pop("collapse", False) else None
    return daily_sync(
        store, base_path, changes, deletes, state, feed_days, run_date, raw_day_applier(), "places",
        apply_span=span, **options,
    )


def daily_sync_serving(
    store: TableStore,
    base_path: str,
    changes: DataFrame,
    deletes: DataFrame,
    state: DataFrame,
    feed_days: DataFrame,
    run_date: date | str,
    run_ts: datetime | str,
    admin1: DataFrame | None = None,
    admin2: DataFrame | None = None,
    **options,
) -> SyncResult:
    """Bring the flat serving table up to date, one pending day at a time.

    New ids continue after the largest id ever issued, which is stored with
    the state, so the id of a deleted row is never reused. Quarantined change
    rows of each day are written beside the day's table.
    """
    applier = serving_day_applier(store, run_ts, admin1, admin2)
    span = serving_span_applier(store, run_ts, admin1, admin2) if options.pop("collapse", False) else None
    return daily_sync(
        store, base_path, changes, deletes, state, feed_days, run_date, applier, "serving", with_ids=True,
        apply_span=span, **options,
    )
