"""The streaming sync gives the batch result however the input arrives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from placesync.jobs import changes, streams
from placesync.jobs.params import RUN_TS
from placesync.jobs.snapshot import flat_table
from placesync.plans.store import TableStore
from placesync.session import new_work_dir
from placesync.sources.sinks import write_new
from placesync.streaming.stream_sync import start_stream_sync, stream_tables
from placesync.tables import Tables

CUTS = [dt.date(2026, 3, 14), dt.date(2026, 3, 24), dt.date(2026, 5, 1)]


def test_stream_in_three_arrivals_equals_batch(spark, small_root):
    t = Tables(spark, small_root)
    work = new_work_dir(spark, "stream-test")
    inbox = f"{work}/inbox"
    store = TableStore(spark, f"{work}/store")
    base = write_new(flat_table(spark, small_root), store.version_path("serving", "base"))
    lo = dt.date(2000, 1, 1)
    for i, hi in enumerate(CUTS):
        window = (F.col("feed_date") >= F.lit(lo)) & (F.col("feed_date") < F.lit(hi))
        # Data files land before the fetch log that declares them.
        for name in ("place_changes", "place_deletes", "feed_days"):
            getattr(t, name).where(window).write.mode("append").parquet(f"{inbox}/{name}")
        lo = hi
        streams = stream_tables(spark, inbox, per_table_folders=True)
        q = start_stream_sync(*streams, store, base, t.sync_state, f"{work}/checkpoint", run_ts=RUN_TS)
        q.awaitTermination()
    final = store.read(store.current("cities1000", "serving").table_path)
    batch = changes.daily_sync_serving(spark, small_root)
    assert store.current("cities1000", "serving").last_synced == dt.date(2026, 3, 29)
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0


def test_tables_may_be_files_or_folders_of_files(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    for name in ("place_changes", "place_deletes", "feed_days"):
        getattr(t, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for root in (small_root, str(tmp_path)):
        for name, stream in zip(("place_changes", "place_deletes", "feed_days"), stream_tables(spark, root), strict=True):
            counts = []
            stream.writeStream.foreachBatch(lambda df, _: counts.append(df.count())).trigger(availableNow=True).start().awaitTermination()
            assert sum(counts) == getattr(t, name).count() > 0


LAST = dt.date(2026, 3, 13)
HALF = "geonameid % 2 = 0"


def test_raw_job_on_folders_of_files_equals_batch(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    for name in ("places", "sync_state", "place_changes", "place_deletes", "feed_days"):
        rows = getattr(t, name)
        rows = rows.where(F.col("feed_date") <= F.lit(LAST)) if "feed_date" in rows.columns else rows
        rows.repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    final = streams.stream_sync_raw(spark, str(tmp_path))
    batch = changes.daily_sync_raw(spark, small_root, run_date=LAST + dt.timedelta(days=1))
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0


def test_raw_job_before_anything_arrives_gives_the_base_table(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    for name in ("places", "sync_state"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("place_changes", "place_deletes", "feed_days"):
        (tmp_path / f"{name}.parquet").mkdir()
    final = streams.stream_sync_raw(spark, str(tmp_path))
    assert final.count() == t.places.count() > 0
    assert final.exceptAll(t.places.select(*final.columns)).count() == 0


ORDERS = {
    "log first": [("feed_days", None), ("place_deletes", None), ("place_changes", None)],
    "deletes last": [("place_changes", None), ("feed_days", None), ("place_deletes", None)],
    "days in two parts": [("place_deletes", None), ("feed_days", None), ("place_changes", HALF), ("place_changes", f"not ({HALF})")],
}


@pytest.mark.parametrize("kind", ["serving", "raw"])
@pytest.mark.parametrize("order", ORDERS)
def test_any_order_of_arrival_equals_batch(spark, small_root, order, kind):
    t = Tables(spark, small_root)
    work = new_work_dir(spark, "stream-order")
    store = TableStore(spark, f"{work}/store")
    table = "serving" if kind == "serving" else "places"
    base = write_new(flat_table(spark, small_root) if kind == "serving" else t.places, store.version_path(table, "base"))
    days = F.col("feed_date") <= F.lit(LAST)
    for name in ("place_changes", "place_deletes", "feed_days"):
        write_new(getattr(t, name).where(days).limit(0), f"{work}/inbox/{name}")
    for name, part in ORDERS[order]:
        rows = getattr(t, name).where(days)
        (rows if part is None else rows.where(part)).coalesce(1).write.mode("append").parquet(f"{work}/inbox/{name}")
        streams = stream_tables(spark, f"{work}/inbox", per_table_folders=True)
        start_stream_sync(*streams, store, base, t.sync_state, f"{work}/checkpoint", kind=kind, run_ts=RUN_TS).awaitTermination()
    final = store.read(store.current("cities1000", table).table_path)
    job = changes.daily_sync_serving if kind == "serving" else changes.daily_sync_raw
    batch = job(spark, small_root, run_date=LAST + dt.timedelta(days=1))
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0
