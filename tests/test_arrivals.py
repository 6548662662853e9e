"""Arriving rows against announced counts: order, pieces and restarts make no difference."""

from __future__ import annotations

from datetime import date

import pytest

from placesync.jobs import streams
from placesync.schemas import CHANGE_SCHEMA, DELETE_SCHEMA, FEED_COUNTS_SCHEMA
from placesync.streaming.arrivals import arrivals, complete_days, start_arrival_check
from placesync.streaming.stream_sync import read_table_stream
from tests.compare import assert_same_rows

ONE, TWO, THREE = date(2026, 4, 1), date(2026, 4, 2), date(2026, 4, 3)
SCHEMAS = {"counts": FEED_COUNTS_SCHEMA, "changes": CHANGE_SCHEMA, "deletes": DELETE_SCHEMA}


def change(day):
    return (*[None] * (len(CHANGE_SCHEMA) - 1), day)


# Made-up pieces of feed days: announced twice, one row too many, never announced, of an unknown kind.
PIECES = [
    ("counts", [(ONE, "modifications", 2), (ONE, "deletes", 0), (TWO, "deletes", 1)]),
    ("counts", [(ONE, "modifications", 1), (TWO, "Deletes", 4), (TWO, "modifications", 0)]),
    ("changes", [change(ONE), change(ONE)]),
    ("changes", [change(ONE), change(THREE)]),
    ("deletes", [(7, None, None, TWO), (7, None, None, TWO)]),
]
WANT = {
    (ONE, "modifications", 3, 3, True), (ONE, "deletes", 0, 0, True), (TWO, "deletes", 1, 2, False), (TWO, "Deletes", 4, 0, False),
    (TWO, "modifications", 0, 0, True), (THREE, "modifications", 0, 1, False),
}


@pytest.mark.parametrize("order,restarts", [([0, 1, 2, 3, 4], 1), ([4, 3, 1, 2, 0], 5), ([2, 4, 0, 3, 1], 3)])
def test_any_order_split_or_restart_gives_the_same(spark, tmp_path, order, restarts):
    for name in SCHEMAS:
        (tmp_path / name).mkdir()

    def run():
        inputs = [read_table_stream(spark, f"{tmp_path}/{name}", schema) for name, schema in SCHEMAS.items()]
        start_arrival_check(*inputs, f"{tmp_path}/sums", f"{tmp_path}/checkpoint").awaitTermination()

    for n, piece in enumerate(order, 1):
        name, rows = PIECES[piece]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        if n > len(order) - restarts:
            run()
    run()
    got = arrivals(spark, f"{tmp_path}/sums")
    assert {tuple(r) for r in got.collect()} == WANT and got.count() == len(WANT)
    assert [r.feed_date for r in complete_days(got).collect()] == [ONE]


def test_nothing_arrived(spark, tmp_path):
    assert arrivals(spark, f"{tmp_path}/none").collect() == []


def test_feed_arrival_check_matches_sql(spark, root, duck):
    assert_same_rows(streams.feed_arrival_check(spark, root), duck, streams.FEED_ARRIVAL_CHECK_SQL)
