"""Jobs over the snapshot and its region lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placesync.functions.columns import split_list, to_coordinate
from placesync.jobs.params import RUN_TS, largest_id
from placesync.operators import checks, ids, joins, projections
from placesync.plans import flatten, reports
from placesync.plans.store import TableStore
from placesync.session import new_work_dir
from placesync.tables import Tables

# Region keys of a place; NULL when any part is NULL.
HIERARCHY_KEY_SQL = """
SELECT geonameid,
       country_code || '.' || admin1_code AS admin1_key,
       country_code || '.' || admin1_code || '.' || admin2_code AS admin2_key
FROM places
"""


def hierarchy_key(spark: SparkSession, root: str) -> DataFrame:
    """Each place's dotted first- and second-level region keys."""
    p = Tables(spark, root).places
    return p.select("geonameid", joins.admin1_key().alias("admin1_key"), joins.admin2_key().alias("admin2_key"))


LOOKUP_ADMIN1_SQL = """
SELECT p.geonameid, p.country_code || '.' || p.admin1_code AS admin1_key, a.name AS admin1_name
FROM places p LEFT JOIN admin1_codes a ON a.code = p.country_code || '.' || p.admin1_code
"""


def lookup_admin1(spark: SparkSession, root: str) -> DataFrame:
    """Each place's first-level region name, NULL when its key is unknown."""
    t = Tables(spark, root)
    out = joins.lookup_admin1(t.places, t.admin1_codes)
    return out.select("geonameid", joins.admin1_key().alias("admin1_key"), "admin1_name")


LOOKUP_ADMIN2_SQL = """
SELECT p.geonameid, p.country_code || '.' || p.admin1_code || '.' || p.admin2_code AS admin2_key,
       a.name AS admin2_name
FROM places p LEFT JOIN admin2_codes a ON a.code = p.country_code || '.' || p.admin1_code || '.' || p.admin2_code
"""


def lookup_admin2(spark: SparkSession, root: str) -> DataFrame:
    """Each place's second-level region name, NULL when its key is unknown."""
    t = Tables(spark, root)
    out = joins.lookup_admin2(t.places, t.admin2_codes)
    return out.select("geonameid", joins.admin2_key().alias("admin2_key"), "admin2_name")


# The most specific region name of a place.
MOST_SPECIFIC_NAME_SQL = """
SELECT p.geonameid, COALESCE(a2.name, a1.name, p.admin1_code) AS region
FROM places p
LEFT JOIN admin1_codes a1 ON a1.code = p.country_code || '.' || p.admin1_code
LEFT JOIN admin2_codes a2 ON a2.code = p.country_code || '.' || p.admin1_code || '.' || p.admin2_code
"""


def most_specific_name(spark: SparkSession, root: str) -> DataFrame:
    """Each place's most specific known region name, else its first-level code."""
    t = Tables(spark, root)
    return flatten.with_region(t.places, t.admin1_codes, t.admin2_codes).select("geonameid", "region")


SPLIT_LIST_SQL = """
SELECT geonameid,
       CASE WHEN alternatenames = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(alternatenames, ',') END AS names
FROM places
"""


def split_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Each place's alternate names as an array (NULL stays NULL, '' is empty)."""
    p = Tables(spark, root).places
    return p.select("geonameid", split_list("alternatenames").alias("names"))


TO_COORDINATE_SQL = """
SELECT geonameid,
       CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) AS latitude,
       CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) AS longitude
FROM places
"""


def to_coordinate_job(spark: SparkSession, root: str) -> DataFrame:
    """Each place's coordinates as the serving table stores them."""
    p = Tables(spark, root).places
    return p.select("geonameid", to_coordinate("latitude").alias("latitude"), to_coordinate("longitude").alias("longitude"))


PROJECT_SNAPSHOT_SQL = """
SELECT p.geonameid, p.name AS city, p.country_code AS country, p.timezone, p.population,
       p.latitude, p.longitude, p.country_code,
       CASE WHEN p.alternatenames = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(p.alternatenames, ',') END
         AS alternate_city_names,
       COALESCE(a2.name, a1.name, p.admin1_code) AS region
FROM places p
LEFT JOIN admin1_codes a1 ON a1.code = p.country_code || '.' || p.admin1_code
LEFT JOIN admin2_codes a2 ON a2.code = p.country_code || '.' || p.admin1_code || '.' || p.admin2_code
"""


def project_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every place with its most specific region name and alternate names, in serving form."""
    t = Tables(spark, root)
    return flatten.snapshot_rows(t.places, t.admin1_codes, t.admin2_codes)


APPLY_DEFAULTS_SQL = f"""
SELECT s.*, TIMESTAMP '{RUN_TS}' AS inserted_at, TIMESTAMP '{RUN_TS}' AS updated_at
FROM ({PROJECT_SNAPSHOT_SQL}) s
"""


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot projection with omitted audit columns filled by the run time."""
    ts = flatten.run_timestamp(RUN_TS)
    return projections.apply_defaults(
        project_snapshot(spark, root), {"population": F.lit(0).cast("long"), "inserted_at": ts, "updated_at": ts}
    )


ASSIGN_IDS_SQL = """
SELECT geonameid, (SELECT max(id) FROM legacy_cities) + row_number() OVER (ORDER BY geonameid) AS id
FROM places
"""


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids for places continuing the legacy table's sequence."""
    t = Tables(spark, root)
    return ids.assign_ids(t.places.select("geonameid"), "geonameid", largest_id(t.legacy_cities))


FLATTEN_SNAPSHOT_SQL = f"""
SELECT (SELECT max(id) FROM legacy_cities) + row_number() OVER (ORDER BY p.geonameid) AS id,
       p.name AS city, p.country_code AS country, p.timezone, p.population,
       CAST(printf('%.14e', p.latitude) AS DECIMAL(38,18)) AS latitude,
       CAST(printf('%.14e', p.longitude) AS DECIMAL(38,18)) AS longitude,
       p.country_code,
       CASE WHEN p.alternatenames = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(p.alternatenames, ',') END
         AS alternate_city_names,
       TIMESTAMP '{RUN_TS}' AS inserted_at, TIMESTAMP '{RUN_TS}' AS updated_at,
       COALESCE(a2.name, a1.name, p.admin1_code) AS region,
       p.geonameid
FROM places p
LEFT JOIN admin1_codes a1 ON a1.code = p.country_code || '.' || p.admin1_code
LEFT JOIN admin2_codes a2 ON a2.code = p.country_code || '.' || p.admin1_code || '.' || p.admin2_code
"""


def flat_table(spark: SparkSession, root: str) -> DataFrame:
    """The flat table built from the tables under `root` (not stored)."""
    t = Tables(spark, root)
    return flatten.flatten_snapshot(t.places, t.admin1_codes, t.admin2_codes, largest_id(t.legacy_cities), RUN_TS)


def flatten_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The 13-column flat serving table with region names and surrogate ids."""
    return flat_table(spark, root)


def full_import(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load, check, store and flatten the snapshot; returns the stored flat table.

    The raw tables are read by their declared schemas, keys are checked before
    anything is written, the raw tables are replaced, and the flat table is
    replaced as a whole, so a rerun on the same `store` never holds two copies
    of a place.
    """
    t = Tables(spark, root, declared=True)
    places, a1, a2, a5 = t.places, t.admin1_codes, t.admin2_codes, t.admin5_codes
    store = store or TableStore(spark, new_work_dir(spark, "full_import"))
    return flatten.import_snapshot(store, places, a1, a2, a5, largest_id(t.legacy_cities), RUN_TS)


UNRESOLVED_PLACES_SQL = """
SELECT p.geonameid FROM places p
WHERE NOT EXISTS (SELECT 1 FROM admin1_codes a WHERE a.code = p.country_code || '.' || p.admin1_code)
  AND NOT EXISTS (SELECT 1 FROM admin2_codes a WHERE a.code = p.country_code || '.' || p.admin1_code || '.' || p.admin2_code)
  AND NOT EXISTS (SELECT 1 FROM admin5_codes a WHERE a.adm5code = p.admin1_code)
"""


def unresolved_places(spark: SparkSession, root: str) -> DataFrame:
    """Places whose admin codes resolve in none of the three region lookups."""
    t = Tables(spark, root)
    return joins.unresolved_places(t.places, t.admin1_codes, t.admin2_codes, t.admin5_codes).select("geonameid")


COUNT_UNRESOLVED_SQL = f"SELECT count(*) AS invalid_admin_codes FROM ({UNRESOLVED_PLACES_SQL}) u"


def count_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """How many places resolve in no region lookup: the data-quality figure."""
    t = Tables(spark, root)
    return reports.count_unresolved(t.places, t.admin1_codes, t.admin2_codes, t.admin5_codes)


UNRESOLVED_BY_COUNTRY_SQL = f"""
SELECT p.country_code, count(*) AS unresolved
FROM places p JOIN ({UNRESOLVED_PLACES_SQL}) u ON u.geonameid = p.geonameid
GROUP BY p.country_code
"""


def unresolved_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved places per country code."""
    t = Tables(spark, root)
    return reports.unresolved_by_country(t.places, t.admin1_codes, t.admin2_codes, t.admin5_codes)


UNRESOLVED_BY_CODE_SQL = f"""
SELECT p.country_code, p.admin1_code, p.country_code || '.' || p.admin1_code AS admin1_key, count(*) AS unresolved
FROM places p JOIN ({UNRESOLVED_PLACES_SQL}) u ON u.geonameid = p.geonameid
GROUP BY p.country_code, p.admin1_code
"""


def unresolved_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved places per (country code, first-level code): the lookup rows to add."""
    t = Tables(spark, root)
    return reports.unresolved_by_code(t.places, t.admin1_codes, t.admin2_codes, t.admin5_codes)


ORPHAN_ADMIN2_CODES_SQL = """
WITH c AS (
  SELECT code,
         CASE WHEN strpos(code, '.') > 0
              THEN substr(code, 1, length(code) - length(split_part(code, '.', -1)) - 1) END AS parent_code
  FROM admin2_codes)
SELECT code, parent_code FROM c
WHERE NOT EXISTS (SELECT 1 FROM admin1_codes a WHERE a.code = c.parent_code)
"""


def orphan_admin2_codes(spark: SparkSession, root: str) -> DataFrame:
    """Second-level codes whose first-level parent is not in the first-level lookup."""
    t = Tables(spark, root)
    return reports.orphan_admin2_codes(t.admin1_codes, t.admin2_codes)


CHECK_PRIMARY_KEY_SQL = """
SELECT geonameid, count(*) AS n FROM admin5_codes GROUP BY geonameid
HAVING count(*) > 1 OR geonameid IS NULL
"""


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking a primary key on admin5_codes.geonameid: repeated or NULL."""
    return checks.check_primary_key(Tables(spark, root).admin5_codes.select("geonameid"), "geonameid")
