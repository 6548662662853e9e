"""Edge cases of the operators, on small made-up tables the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placesync.operators import ids, joins, merges, windows
from placesync.plans import incremental, sync
from placesync.schemas import ADMIN5_SCHEMA, ADMIN_SCHEMA, CHANGE_SCHEMA, SERVING_SCHEMA


def _place(spark, rows):
    return spark.createDataFrame(rows, "geonameid long, country_code string, admin1_code string, admin2_code string")


def test_assign_ids_independent_of_partitioning(spark):
    keys = spark.createDataFrame([(30,), (10,), (20,)], "geonameid long")
    for parts in (1, 3):
        got = sorted(tuple(r) for r in ids.assign_ids(keys.repartition(parts), "geonameid", 5).collect())
        assert got == [(10, 6), (20, 7), (30, 8)]


def test_assign_ids_many_buckets_are_contiguous(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("geonameid"))
    out = ids.assign_ids(keys.repartition(7), "geonameid", 100, rows_per_bucket=50)
    got = out.orderBy("geonameid").select("id").collect()
    assert [r[0] for r in got] == list(range(101, 5101))


def test_assign_ids_crowded_keys_spread_over_buckets(spark):
    # nearly every key sits at the low end of a wide range, and a few far above
    crowded = spark.range(0, 3000).select(F.col("id").alias("geonameid"))
    far = spark.createDataFrame([(10**12 + i,) for i in range(5)], "geonameid long")
    keys = crowded.unionByName(far).repartition(5)
    sizes = ids.key_buckets(keys, "geonameid", 3005, 100).groupBy("__bucket").count().collect()
    assert len(sizes) >= 20
    assert max(r["count"] for r in sizes) <= 200
    out = ids.assign_ids(keys, "geonameid", 7, rows_per_bucket=100)
    got = [tuple(r) for r in out.orderBy("geonameid").collect()]
    assert got == [(g, 8 + i) for i, g in enumerate([*range(3000), *(10**12 + i for i in range(5))])]


def test_assign_ids_by_group_follows_group_then_key(spark):
    # one day holds most rows; a key may come back on a later day
    rows = [(dt.date(2026, 3, 2), g) for g in range(0, 900, 3)]
    rows += [(dt.date(2026, 3, 1), g) for g in (5, 1, 7)] + [(dt.date(2026, 3, 3), g) for g in (3, 0)]
    df = spark.createDataFrame(rows, "feed_date date, geonameid long").repartition(4)
    want = [(d, g, 51 + i) for i, (d, g) in enumerate(sorted(rows))]
    for known in (None, len(rows)):
        out = ids.assign_ids_by_group(df, "feed_date", "geonameid", 50, rows_per_bucket=40, known_rows=known)
        assert sorted(tuple(r) for r in out.collect()) == want


def test_unresolved_places_ignores_repeats_in_level5(spark):
    places = _place(spark, [(1, "XU", "98", None), (2, "XU", "99", None), (3, "XU", "01", None)])
    a1 = spark.createDataFrame([("XU.01", "One", "one", 1)], ADMIN_SCHEMA)
    a2 = spark.createDataFrame([], ADMIN_SCHEMA)
    a5 = spark.createDataFrame([(7, "98"), (8, "98"), (9, None)], ADMIN5_SCHEMA)
    out = joins.unresolved_places(places, a1, a2, a5)
    assert [r[0] for r in out.select("geonameid").collect()] == [2]


def test_keep_referenced(spark):
    legacy = spark.createDataFrame([(1,), (2,)], "id long")
    refs = spark.createDataFrame([(1,), (1,), (None,)], "city_id long")
    assert [r[0] for r in joins.keep_referenced(legacy, refs).collect()] == [1]
    empty = spark.createDataFrame([], "city_id long")
    assert joins.keep_referenced(legacy, empty).count() == 0


def test_insert_missing_null_rule(spark):
    target = spark.createDataFrame([(1,), (None,)], "geonameid long")
    source = spark.createDataFrame([(1,), (2,)], "geonameid long")
    plain = sorted((r[0] is None, r[0] or 0) for r in joins.insert_missing(target, source).collect())
    assert plain == [(False, 1), (False, 2), (True, 0)]
    assert joins.insert_missing(target, source, null_aware=True).count() == 2


def test_delete_by_keys_keeps_null_keys(spark):
    target = spark.createDataFrame([(1,), (2,), (None,)], "geonameid long")
    keys = spark.createDataFrame([(2,), (2,), (9,)], "geonameid long")
    got = sorted((r[0] is None, r[0] or 0) for r in joins.delete_by_keys(target, keys).collect())
    assert got == [(False, 1), (True, 0)]


def test_latest_per_key_prefers_undated(spark):
    rows = [(1, "2026-01-01", "a"), (1, "2026-01-02", "b"), (1, None, "c"), (2, "2026-01-01", "x"), (2, "2026-01-01", "y")]
    df = spark.createDataFrame(rows, "k long, m string, v string")
    got = sorted(tuple(r) for r in windows.latest_per_key(df, ["k"], "m").collect())
    assert got == [(1, None, "c"), (2, "2026-01-01", "y")]


def test_upsert_rows_fails_on_repeated_source_key(spark):
    target = spark.createDataFrame([(1, "a")], "geonameid long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "geonameid long, v string")
    with pytest.raises(PySparkException):
        merges.upsert_rows(target, source).collect()


def test_upsert_rows_replaces_with_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "geonameid long, v string")
    source = spark.createDataFrame([(1, None), (3, "c")], "geonameid long, v string")
    got = sorted(tuple(r) for r in merges.upsert_rows(target, source).collect())
    assert got == [(1, None), (2, "b"), (3, "c")]


def test_insert_if_absent_keeps_existing(spark):
    state = spark.createDataFrame([("cities1000", dt.date(2026, 3, 10))], "name string, last_synced date")
    seeds = spark.createDataFrame(
        [("cities1000", dt.date(2025, 9, 18)), ("alternatenames", dt.date(2025, 9, 18))], "name string, last_synced date"
    )
    got = dict(tuple(r) for r in incremental.seed_state(state, seeds).collect())
    assert got == {"cities1000": dt.date(2026, 3, 10), "alternatenames": dt.date(2025, 9, 18)}


def _fetch(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), k, dt.datetime.fromisoformat(t), s) for d, k, t, s in rows],
        "feed_date date, kind string, checked_at timestamp_ntz, status string",
    )


def test_pending_changes_catch_up_and_yesterday_only(spark):
    state = spark.createDataFrame([("cities1000", dt.date(2026, 1, 1))], "name string, last_synced date")
    fetch = _fetch(spark, [(f"2026-01-0{d}", k, f"2026-01-0{d + 1} 05:00:00", "landed") for d in (2, 3, 4) for k in ("modifications", "deletes")])
    days = [r[0].isoformat() for r in incremental.pending_changes(state, fetch, "2026-01-05").orderBy("feed_date").collect()]
    assert days == ["2026-01-02", "2026-01-03", "2026-01-04"]
    only = [r[0].isoformat() for r in incremental.pending_changes(state, fetch, "2026-01-05", catch_up=False).collect()]
    assert only == ["2026-01-04"]
    current = spark.createDataFrame([("cities1000", dt.date(2026, 1, 4))], "name string, last_synced date")
    assert incremental.pending_changes(current, fetch, "2026-01-05").count() == 0


def test_missing_then_landed_is_ready(spark):
    state = spark.createDataFrame([], "name string, last_synced date")
    fetch = _fetch(
        spark,
        [("2025-09-16", "modifications", "2025-09-17 05:00:00", "missing"),
         ("2025-09-16", "modifications", "2025-09-18 05:00:00", "landed"),
         ("2025-09-17", "deletes", "2025-09-18 05:00:00", "missing")],
    )
    got = {r[0].isoformat(): r[1] for r in incremental.pending_changes(state, fetch, "2025-09-19").collect()}
    assert got == {"2025-09-16": "ready", "2025-09-17": "missing", "2025-09-18": "missing"}
    assert incremental.missing_feed_days(fetch).count() == 1


def test_advance_state_never_moves_back(spark):
    state = spark.createDataFrame([("cities1000", dt.date(2026, 3, 10)), ("x", dt.date(2020, 1, 1))], "name string, last_synced date")
    older = spark.createDataFrame([(dt.date(2026, 3, 1),)], "feed_date date")
    got = dict(tuple(r) for r in incremental.advance_state(state, older).collect())
    assert got == {"cities1000": dt.date(2026, 3, 10), "x": dt.date(2020, 1, 1)}


def _change(spark, rows):
    full = []
    for g, tz, mod, day in rows:
        full.append((g, f"n{g}", f"n{g}", None, 1.0, 2.0, "P", "PPL", "XU", None, "01", None, None, None, 5, None, None, tz, mod, day))
    return spark.createDataFrame(full, CHANGE_SCHEMA)


def _serving(spark, rows):
    ts = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, "old", "XU", "Zone/x", 1, None, None, "XU", [], ts, ts, "r", g) for i, g in rows], SERVING_SCHEMA
    )


def test_serving_day_rules(spark):
    day = dt.date(2026, 3, 11)
    target = _serving(spark, [(1, 100), (2, 200)])
    mods = _change(spark, [(100, None, "2026-03-11", day), (200, None, "2026-03-11", day), (300, None, "2026-03-10", day)])
    dels = spark.createDataFrame([(200, None, None, day)], "geonameid long, name string, comment string, feed_date date")
    out = sync.apply_serving_changes(target, mods, dels, 10, "2026-05-01 00:00:00")
    got = {r["geonameid"]: (r["id"], r["timezone"], r["city"]) for r in out.collect()}
    # updated: id kept, NULL time zone becomes UTC; deleted and modified: new id; new key: NULL kept
    assert got == {100: (1, "UTC", "n100"), 200: (11, None, "n200"), 300: (12, None, "n300")}


def test_raw_day_deletes_win(spark):
    day = dt.date(2026, 3, 11)
    places = _change(spark, [(100, "a", "2026-01-01", day)]).drop("feed_date")
    mods = _change(spark, [(100, "b", "2026-03-11", day), (300, "c", "2026-03-11", day)])
    dels = spark.createDataFrame([(100, None, None, day)], "geonameid long, name string, comment string, feed_date date")
    out = sync.apply_raw_changes(places, mods, dels)
    assert [r["geonameid"] for r in out.collect()] == [300]
