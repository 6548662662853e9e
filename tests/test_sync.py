"""The daily syncs equal a brute-force fold, day by day, in DuckDB."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from placesync.jobs import changes, snapshot, state
from placesync.jobs.params import RUN_TS
from placesync.plans import sync
from placesync.operators.merges import upsert_columns
from placesync.plans.store import TableStore
from placesync.session import new_work_dir
from placesync.sources.sinks import list_folders, write_new
from placesync.tables import Tables
from tests.compare import rows_of_spark, _key
from tests.conftest import duck_for


def _applied_days(con):
    pending = con.execute(state.PENDING_CHANGES_SQL + " ORDER BY feed_date").fetchall()
    days = []
    for day, status in pending:
        if status == "missing":
            break
        days.append(day)
    return days


def _fold_raw(con):
    con.execute("CREATE OR REPLACE TABLE cur AS SELECT * FROM places")
    for day in _applied_days(con):
        latest = f"(SELECT * EXCLUDE (feed_date) FROM ({changes.LATEST_PER_KEY_SQL}) l WHERE feed_date = DATE '{day}')"
        con.execute(
            f"""CREATE OR REPLACE TABLE nxt AS
            SELECT * FROM (
              SELECT * FROM cur WHERE geonameid NOT IN (SELECT geonameid FROM {latest} s)
              UNION ALL SELECT * FROM {latest} s)
            WHERE geonameid NOT IN (SELECT geonameid FROM place_deletes WHERE feed_date = DATE '{day}')"""
        )
        con.execute("CREATE OR REPLACE TABLE cur AS SELECT * FROM nxt")
    return con.execute("SELECT * FROM cur").fetchall()


def _fold_serving(con):
    con.execute(f"CREATE OR REPLACE TABLE cur AS {snapshot.FLATTEN_SNAPSHOT_SQL}")
    hw = con.execute("SELECT max(id) FROM cur").fetchone()[0]
    for day in _applied_days(con):
        sql = changes.SERVING_DAY_SQL_TEMPLATE.format(
            target="SELECT * FROM cur", day=day, start_after=hw, run_ts=RUN_TS, region=changes.BARE_REGION_SQL
        )
        con.execute(f"CREATE OR REPLACE TABLE nxt AS {sql}")
        con.execute("CREATE OR REPLACE TABLE cur AS SELECT * FROM nxt")
        hw = max(hw, con.execute("SELECT max(id) FROM cur").fetchone()[0])
    return con.execute("SELECT * FROM cur").fetchall()


def _same(df, rows):
    from tests.compare import _norm

    expected = sorted([tuple(_norm(x) for x in r) for r in rows], key=_key)
    got = sorted(rows_of_spark(df), key=_key)
    assert len(got) == len(expected)
    assert got == expected


def test_daily_sync_raw_equals_fold(spark, small_root):
    _same(changes.daily_sync_raw(spark, small_root), _fold_raw(duck_for(small_root)))


def test_daily_sync_serving_equals_fold(spark, small_root):
    _same(changes.daily_sync_serving(spark, small_root), _fold_serving(duck_for(small_root)))


def test_rerun_with_advanced_state_changes_nothing(spark, small_root):
    t = Tables(spark, small_root)
    store = TableStore(spark, new_work_dir(spark, "rerun"))
    base = write_new(t.places, store.version_path("places", "base"))
    args = (store, base, t.place_changes, t.place_deletes, t.sync_state, t.feed_days, "2026-04-30")
    first = sync.daily_sync_raw(*args)
    assert first.applied[0].isoformat() == "2026-03-11"
    assert first.applied[-1].isoformat() == "2026-03-29"
    assert first.missing.isoformat() == "2026-03-30"
    again = sync.daily_sync_raw(*args)
    assert again.applied == []
    assert again.table.exceptAll(first.table).count() == 0
    assert store.current("cities1000", "places").last_synced.isoformat() == "2026-03-29"


def test_a_backlog_rewrites_untouched_rows_once(spark, small_root):
    store = TableStore(spark, new_work_dir(spark, "backlog"))
    rows = changes.daily_sync_raw(spark, small_root, store=store).count()
    stored = sum(store.read(path).count() for path, _ in list_folders(spark, f"{store.root}/places"))
    days = store.state().where("table_path LIKE '%{%'").select("last_synced", "table_path", "table_rows").collect()
    assert len(days) > 10 and stored < rows * len(days) / 2
    assert all(store.read(r["table_path"]).count() == r["table_rows"] for r in days[:3])


def test_each_day_of_a_backlog_writes_only_rows_that_it_names(spark, small_root):
    t, store = Tables(spark, small_root), TableStore(spark, new_work_dir(spark, "named"))
    changes.daily_sync_serving(spark, small_root, store=store, run_date=dt.date(2026, 3, 14))
    days = store.state().where("run_date IS NOT NULL").select("last_synced", "table_path", "table_rows").collect()
    assert len(days) == 3
    for r in days:
        named = t.place_changes.where(F.col("feed_date") == F.lit(r["last_synced"])).select("geonameid").distinct()
        assert store.read(store.parts(r["table_path"])[-1]).count() <= named.count()
        assert store.read(r["table_path"]).count() == r["table_rows"]


def test_missing_ok_skips_the_missing_day(spark, small_root):
    t = Tables(spark, small_root)
    store = TableStore(spark, new_work_dir(spark, "skip"))
    base = write_new(t.places, store.version_path("places", "base"))
    out = sync.daily_sync_raw(
        store, base, t.place_changes, t.place_deletes, t.sync_state, t.feed_days, "2026-04-03", missing_ok=True
    )
    assert [d.isoformat() for d in out.skipped] == ["2026-03-30"]
    assert out.applied[-1].isoformat() == "2026-04-02"


def test_ids_are_never_reused(spark, small_root):
    out = changes.daily_sync_serving(spark, small_root)
    assert out.select("id").distinct().count() == out.count()
    assert out.where(F.col("id").isNull()).count() == 0


def _collapsed(spark, root, kind):
    t = Tables(spark, root)
    store = TableStore(spark, new_work_dir(spark, f"collapse-{kind}"))
    if kind == "raw":
        base = write_new(t.places, store.version_path("places", "base"))
        return sync.daily_sync_raw(
            store, base, t.place_changes, t.place_deletes, t.sync_state, t.feed_days, "2026-04-30", collapse=True
        )
    base = write_new(snapshot.flat_table(spark, root), store.version_path("serving", "base"))
    return sync.daily_sync_serving(
        store, base, t.place_changes, t.place_deletes, t.sync_state, t.feed_days, "2026-04-30", RUN_TS, collapse=True
    )


def test_collapsed_raw_catch_up_equals_fold(spark, small_root):
    out = _collapsed(spark, small_root, "raw")
    assert out.last_synced.isoformat() == "2026-03-29"
    _same(out.table, _fold_raw(duck_for(small_root)))


def test_collapsed_serving_catch_up_equals_fold(spark, small_root):
    out = _collapsed(spark, small_root, "serving")
    assert out.last_synced.isoformat() == "2026-03-29"
    _same(out.table, _fold_serving(duck_for(small_root)))


def test_collapsed_serving_catch_up_equals_fold_at_larger_scale(spark, root):
    _same(_collapsed(spark, root, "serving").table, _fold_serving(duck_for(root)))


def test_two_tables_share_a_store_and_go_on_from_day_to_day(spark, small_root):
    store = TableStore(spark, new_work_dir(spark, "shared"))
    for day in (12, 13):
        run = {"store": store, "run_date": dt.date(2026, 3, day)}
        raw = changes.daily_sync_raw(spark, small_root, **run)
        serving = changes.daily_sync_serving(spark, small_root, **run)
        assert store.current("cities1000", "places").last_synced == dt.date(2026, 3, day - 1)
    assert raw.exceptAll(changes.daily_sync_raw(spark, small_root, run_date=dt.date(2026, 3, 13))).count() == 0
    assert serving.exceptAll(changes.daily_sync_serving(spark, small_root, run_date=dt.date(2026, 3, 13))).count() == 0


def test_a_killed_first_write_does_not_block_the_store(spark, small_root):
    store = TableStore(spark, new_work_dir(spark, "killed"))
    # A folder without the mark of a complete table, as a killed write leaves it.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.version_path("places", "base"))
    raw = changes.daily_sync_raw(spark, small_root, store=store, run_date=dt.date(2026, 3, 12))
    assert raw.exceptAll(changes.daily_sync_raw(spark, small_root, run_date=dt.date(2026, 3, 12))).count() == 0


def test_long_lists_of_names_are_not_broadcast(spark):
    """A few rows can be large: the day's rows are measured in bytes, not counted."""
    names = F.array_repeat(F.lit("x" * 1000), 1000)
    changed = spark.range(100).select("id", names.alias("names"))
    target = spark.range(1000).select("id", F.array(F.lit("a")).alias("names"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    wide = upsert_columns(target, changed, "id", {"names": F.col("names")}, lambda new: new, known_rows=100)
    assert "broadcast" not in plan(wide)
    short = upsert_columns(target, changed.withColumn("names", F.array(F.lit("b"))), "id", {"names": F.col("names")}, lambda new: new, known_rows=100)
    assert "broadcast" in plan(short)


def test_unresolved_places_reads_places_once(spark, root):
    plan = snapshot.count_unresolved(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("places.parquet") == 1
