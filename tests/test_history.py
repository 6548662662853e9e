"""The history of places against the table that is kept day by day."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from placesync.jobs import changes as change_jobs
from placesync.jobs.history import place_history
from placesync.plans.history import HISTORY_COLUMNS, as_of, extend_history, new_history
from placesync.plans.sync import apply_raw_changes, day_rows
from placesync.schemas import CHANGE_SCHEMA, DELETE_SCHEMA, PLACE_COLUMNS, PLACE_SCHEMA
from placesync.tables import Tables
from tests.compare import rows_of_spark

FIRST = date(2026, 3, 11)


def place(key, name, **other):
    return tuple({"geonameid": key, "name": name, **other}.get(c) for c in PLACE_COLUMNS)


def change(day, key, name, **other):
    return (*place(key, name, **other), FIRST + timedelta(day))


def test_hand_worked_versions(spark):
    """Invented places: changed twice, changed to the same, deleted and back, new and gone on one day, and back at once."""
    places = spark.createDataFrame([place(1, "a"), place(2, "b"), place(3, "c"), place(4, None)], PLACE_SCHEMA)
    changes = spark.createDataFrame(
        [
            change(0, 1, "a2"), change(2, 1, "a"), change(1, 2, "b"), change(3, 3, "c"), change(1, 5, "e"), change(2, 6, "f"),
            change(0, 4, None), change(4, 4, None, latitude=float("nan")), change(5, 4, None, latitude=float("nan")),
        ],
        CHANGE_SCHEMA,
    )
    deletes = spark.createDataFrame(
        [(3, None, None, FIRST + timedelta(1)), (5, None, None, FIRST + timedelta(1)), (6, None, None, FIRST + timedelta(4)), (99, None, None, FIRST)],
        DELETE_SCHEMA,
    )
    days = [FIRST + timedelta(n) for n in range(7)]
    day = lambda n: None if n is None else FIRST + timedelta(n)
    want = {
        (1, "a", day(None), day(0)), (1, "a2", day(0), day(2)), (1, "a", day(2), None), (2, "b", None, None),
        (3, "c", None, day(1)), (3, "c", day(3), None), (4, None, None, day(4)), (4, None, day(4), None), (6, "f", day(2), day(4)),
    }
    history = extend_history(new_history(places), changes, deletes, days)
    assert history.columns == HISTORY_COLUMNS
    got = [tuple(r) for r in history.select("geonameid", "name", "valid_from", "valid_to").collect()]
    assert len(got) == len(want) and set(got) == want

    # Adding the days in two runs gives the same.
    twice = extend_history(extend_history(new_history(places), changes, deletes, days[:3]), changes, deletes, days[3:])
    assert sorted(map(str, twice.collect())) == sorted(map(str, history.collect()))
    assert sorted(map(str, extend_history(history, changes, deletes, []).collect())) == sorted(map(str, history.collect()))


@pytest.fixture(scope="module")
def stored(spark, root, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('history')}/history"
    place_history(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def test_each_day_reads_as_the_table_was(spark, root, stored):
    """The rows that held after a day equal the table after applying the days up to it one by one."""
    t = Tables(spark, root)
    table = t.places
    assert sorted(map(repr, rows_of_spark(as_of(stored, None)))) == sorted(map(repr, rows_of_spark(table.select(*PLACE_COLUMNS))))
    for n in range(6):
        day = FIRST + timedelta(n)
        table = apply_raw_changes(table, day_rows(t.place_changes, day), day_rows(t.place_deletes, day)).checkpoint()
        assert sorted(map(repr, rows_of_spark(as_of(stored, day)))) == sorted(map(repr, rows_of_spark(table)))


def test_what_still_holds_is_the_synced_table(spark, root, stored):
    now = stored.where(F.col("valid_to").isNull()).select(*PLACE_COLUMNS)
    synced = change_jobs.daily_sync_raw_catch_up(spark, root)
    assert sorted(map(repr, rows_of_spark(now))) == sorted(map(repr, rows_of_spark(synced)))
    assert stored.groupBy("geonameid", "valid_from").count().where("count > 1").isEmpty()
