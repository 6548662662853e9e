"""Column-level reshaping of place and serving rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.functions.columns import split_list, split_list_or_empty


def add_missing_columns(df: DataFrame, columns: Mapping[str, T.DataType]) -> DataFrame:
    """Add each named column as a typed NULL unless it is already present."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill **omitted** columns with defaults; explicit NULLs in present columns stay."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def project_snapshot(enriched: DataFrame, region: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serving form of a snapshot place: names split, NULL lists stay NULL."""
    return enriched.select(
        *keep,
        "geonameid",
        F.col("name").alias("city"),
        F.col("country_code").alias("country"),
        "timezone",
        "population",
        "latitude",
        "longitude",
        "country_code",
        split_list("alternatenames").alias("alternate_city_names"),
        region.alias("region"),
    )


def project_delta(changes: DataFrame, region: Column | None = None, keep: tuple[str, ...] = ("feed_date",)) -> DataFrame:
    """Serving form of a change row: region is the bare first-level code by default,
    and missing or empty name lists become empty arrays."""
    extra = [c for c in keep if c in changes.columns]
    return changes.select(
        "geonameid",
        *extra,
        F.col("name").alias("city"),
        F.col("country_code").alias("country"),
        "timezone",
        "population",
        "latitude",
        "longitude",
        "country_code",
        split_list_or_empty("alternatenames").alias("alternate_city_names"),
        (region if region is not None else F.col("admin1_code")).alias("region"),
    )
