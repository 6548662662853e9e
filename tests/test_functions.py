"""Edge cases of the column functions, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placesync.functions import columns as fn


def test_hierarchy_key_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([("XU", "01", "0048"), ("XU", None, "0048"), ("XU", "", "x")], "c string, a string, b string")
    got = [r[0] for r in df.select(fn.hierarchy_key("c", "a", "b")).collect()]
    assert got == ["XU.01.0048", None, "XU..x"]


def test_most_specific_name(spark):
    df = spark.createDataFrame(
        [("two", "one", "01"), (None, "one", "01"), (None, None, "99"), (None, None, None)], "a2 string, a1 string, c string"
    )
    assert [r[0] for r in df.select(fn.most_specific_name("a2", "a1", "c")).collect()] == ["two", "one", "99", None]


def test_split_list_keeps_empty_items(spark):
    df = spark.createDataFrame([(None,), ("",), ("a,,b,",), (" a, b",)], "s string")
    got = [r[0] for r in df.select(fn.split_list("s")).collect()]
    assert got == [None, [], ["a", "", "b", ""], [" a", " b"]]


def test_split_list_or_empty_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("a, b",)], "s string")
    assert [r[0] for r in df.select(fn.split_list_or_empty("s")).collect()] == [[], [], ["a", " b"]]


def test_to_coordinate_keeps_15_digits(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (42.57952,), (None,), (-0.0,), (-179.99999999999997,)], "x double")
    got = [r[0] for r in df.select(fn.to_coordinate("x")).collect()]
    assert got[0] == Decimal("0.3")
    assert got[1] == Decimal("42.57952")
    assert got[2] is None
    assert got[3] == Decimal(0)
    assert got[4] == Decimal("-180")


def test_audit_timestamp_rounds_half_up(spark):
    base = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [(base + dt.timedelta(microseconds=us),) for us in (400_000, 500_000, 600_000, 999_999)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(fn.audit_timestamp("t")).collect()]
    assert got == [base, base + dt.timedelta(seconds=1), base + dt.timedelta(seconds=1), base + dt.timedelta(seconds=1)]


def test_bad_text_flags(spark):
    df = spark.createDataFrame(
        [(" 12 ", "2026-02-28"), ("+7", "2026-02-30"), ("12m", "2026-3-1"), ("1,204", None), (None, "2026"),
         ("99999999999", "0012-01-01"), ("\t5", "2026-12-31")],
        "e string, m string",
    )
    got = df.select(fn.bad_int_text("e"), fn.bad_date_text("m")).collect()
    assert [tuple(r) for r in got] == [
        (False, False), (False, True), (True, True), (True, False), (False, True), (True, False), (True, False),
    ]


def test_typing_fails_on_flagged_text(spark):
    ok = spark.createDataFrame([(" -3 ", "2026-01-02")], "e string, m string")
    r = ok.select(fn.typed_int("e", "e"), fn.typed_date("m", "m")).first()
    assert (r[0], r[1]) == (-3, dt.date(2026, 1, 2))
    bad = spark.createDataFrame([("12m",)], "e string")
    with pytest.raises(PySparkException):
        bad.select(fn.typed_int("e", "elevation")).collect()
    bad_date = spark.createDataFrame([("2026-3-1",)], "m string")
    with pytest.raises(PySparkException):
        bad_date.select(fn.typed_date("m", "modification")).collect()


def test_fill_null_leaves_empty_values(spark):
    df = spark.createDataFrame([(None, None), ("", [])], "tz string, names array<string>")
    got = df.select(fn.fill_null("tz", "UTC"), fn.fill_null("names", fn.empty_names())).collect()
    assert [tuple(r) for r in got] == [("UTC", []), ("", [])]
    assert df.select(F.col("tz")).count() == 2


def test_text_before_a_newline_is_no_number_or_date(spark):
    from placesync.functions.columns import bad_date_text, bad_int_text

    df = spark.createDataFrame([("12\n", "2026-01-02\n"), (" 12 ", "2026-01-02")], "n string, d string")
    assert [tuple(r) for r in df.select(bad_int_text("n"), bad_date_text("d")).collect()] == [(True, True), (False, False)]
