"""Setting aside change rows whose typed fields cannot be typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placesync.functions.columns import bad_date_text, bad_int_text, typed_date, typed_int


def flag_bad_changes(changes: DataFrame) -> DataFrame:
    """Add `bad_elevation`, `bad_dem` and `bad_modification` flags to every row."""
    return changes.withColumns(
        {
            "bad_elevation": bad_int_text("elevation"),
            "bad_dem": bad_int_text("dem"),
            "bad_modification": bad_date_text("modification"),
        }
    )


def _any_bad():
    return F.col("bad_elevation") | F.col("bad_dem") | F.col("bad_modification")


def split_quarantine(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with their original columns, flagged rows with the flags)."""
    flagged = flag_bad_changes(changes)
    good = flagged.where(~_any_bad()).select(*changes.columns)
    bad = flagged.where(_any_bad())
    return good, bad


def quarantine_bad_changes(changes: DataFrame) -> DataFrame:
    """Flagged rows only, with the fields as stored and the three flags."""
    keep = [c for c in ("geonameid", "feed_date", "elevation", "dem", "modification") if c in changes.columns]
    return split_quarantine(changes)[1].select(*keep, "bad_elevation", "bad_dem", "bad_modification")


def typed_fields(changes: DataFrame) -> DataFrame:
    """Elevation and dem as int and modification as a date; fails on flagged text."""
    return changes.withColumns(
        {
            "elevation": typed_int("elevation", "elevation"),
            "dem": typed_int("dem", "dem"),
            "modification_date": typed_date("modification", "modification"),
        }
    ).drop("modification")


def store_quarantine(changes: DataFrame, good_path: str, bad_path: str) -> tuple[DataFrame, DataFrame]:
    """Write good and flagged rows to separate folders and read them back."""
    good, bad = split_quarantine(changes)
    spark = changes.sparkSession
    bad.write.mode("errorifexists").parquet(bad_path)
    good.write.mode("errorifexists").parquet(good_path)
    return spark.read.parquet(good_path), spark.read.parquet(bad_path)
