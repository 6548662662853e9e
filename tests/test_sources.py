"""File scanners and sinks, on small made-up files written by the tests."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import types as T

from placesync.sources import  sinks

SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]
)


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_replace_and_append(spark, tmp_path):
    target = str(tmp_path / "t")
    now = lambda: [tuple(r) for r in spark.read.parquet(sinks.current_version(spark, target)).collect()]
    assert sinks.current_version(spark, target) is None
    sinks.replace_table(spark.createDataFrame([(1, "old", None)], SCHEMA), target)
    assert now() == [(1, "old", None)]
    # A refresh that fails leaves the old table readable, and the next one isn't in its way.
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(spark.read.parquet(sinks.current_version(spark, target)).selectExpr("raise_error('stopped') AS k"), target)
    assert now() == [(1, "old", None)]
    sinks.replace_table(spark.createDataFrame([(2, "new", "x")], SCHEMA), target)
    assert now() == [(2, "new", "x")]
    log = str(tmp_path / "log")
    sinks.append_rows(spark.createDataFrame([(1, "a", "b")], SCHEMA), log)
    sinks.append_rows(spark.createDataFrame([("c", 2, "d")], "b string, k long, a string"), log)
    assert sorted(tuple(r) for r in spark.read.parquet(log).collect()) == [(1, "a", "b"), (2, "d", "c")]
