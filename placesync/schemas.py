"""Declared schemas of the gazetteer tables.

Files bind to these by position (delimited dumps) or by name (Parquet).
Codes stay strings: '01' is not '1', and 'NA' is a country, not a NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_DBL = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_COORD = T.DecimalType(38, 18)
_NAMES = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The publisher's 19-column place record, in file order.
PLACE_SCHEMA = _struct(
    ("geonameid", _LONG),
    ("name", _STR),
    ("asciiname", _STR),
    ("alternatenames", _STR),
    ("latitude", _DBL),
    ("longitude", _DBL),
    ("feature_class", _STR),
    ("feature_code", _STR),
    ("country_code", _STR),
    ("cc2", _STR),
    ("admin1_code", _STR),
    ("admin2_code", _STR),
    ("admin3_code", _STR),
    ("admin4_code", _STR),
    ("population", _LONG),
    ("elevation", _STR),
    ("dem", _STR),
    ("timezone", _STR),
    ("modification", _STR),
)
PLACE_COLUMNS = [f.name for f in PLACE_SCHEMA.fields]

# A day's modification rows: full place images plus the file's day.
CHANGE_SCHEMA = T.StructType(PLACE_SCHEMA.fields + [T.StructField("feed_date", _DATE, True)])
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

# Delete-file lines, and the same tagged with the file's day.
DELETE_FILE_SCHEMA = _struct(("geonameid", _LONG), ("name", _STR), ("comment", _STR))
DELETE_SCHEMA = T.StructType(DELETE_FILE_SCHEMA.fields + [T.StructField("feed_date", _DATE, True)])

# Region lookups: admin1 codes are 'CC.A1', admin2 codes 'CC.A1.A2'.
ADMIN_SCHEMA = _struct(("code", _STR), ("name", _STR), ("asciiname", _STR), ("geonameid", _LONG))
ADMIN5_SCHEMA = _struct(("geonameid", _LONG), ("adm5code", _STR))

STATE_SCHEMA = _struct(("name", _STR), ("last_synced", _DATE))
FEED_DAYS_SCHEMA = _struct(("feed_date", _DATE), ("kind", _STR), ("checked_at", _TS), ("status", _STR))
# The publisher's own row counts of the daily files; a day's file may be announced in several pieces.
FEED_COUNTS_SCHEMA = _struct(("feed_date", _DATE), ("kind", _STR), ("row_count", _LONG))

# The live serving table before it learns about publisher keys.
LEGACY_SCHEMA = _struct(
    ("id", _LONG),
    ("city", _STR),
    ("country", _STR),
    ("timezone", _STR),
    ("population", _LONG),
    ("latitude", _COORD),
    ("longitude", _COORD),
    ("country_code", _STR),
    ("alternate_city_names", _NAMES),
    ("inserted_at", _TS),
    ("updated_at", _TS),
)
LEGACY_COLUMNS = [f.name for f in LEGACY_SCHEMA.fields]

# The flat serving table: the legacy columns plus region and publisher key.
SERVING_EXTRA = _struct(("region", _STR), ("geonameid", _LONG))
SERVING_SCHEMA = T.StructType(LEGACY_SCHEMA.fields + SERVING_EXTRA.fields)
SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]

ACCOUNT_SCHEMA = _struct(("account_id", _LONG), ("city_id", _LONG), ("created_at", _TS))

COORDINATE_TYPE = _COORD
NAMES_TYPE = _NAMES

# Table name -> declared schema, for reading stored tables strictly.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "places": PLACE_SCHEMA,
    "admin1_codes": ADMIN_SCHEMA,
    "admin2_codes": ADMIN_SCHEMA,
    "admin5_codes": ADMIN5_SCHEMA,
    "place_changes": CHANGE_SCHEMA,
    "place_deletes": DELETE_SCHEMA,
    "sync_state": STATE_SCHEMA,
    "feed_days": FEED_DAYS_SCHEMA,
    "feed_counts": FEED_COUNTS_SCHEMA,
    "legacy_cities": LEGACY_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
}
