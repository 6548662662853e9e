"""Full import: from the raw snapshot and region lookups to the flat serving table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placesync.functions.columns import audit_timestamp, most_specific_name, to_coordinate
from placesync.operators.checks import require_primary_key
from placesync.operators.ids import assign_ids
from placesync.operators.joins import lookup_admin1, lookup_admin2
from placesync.operators.projections import apply_defaults, project_snapshot
from placesync.plans.incremental import DEFAULT_FEED
from placesync.plans.store import TableStore
from placesync.schemas import SERVING_COLUMNS
from placesync.sources.sinks import replace_table


def run_timestamp(run_ts: datetime | str) -> Column:
    """The job's audit time as a `timestamp_ntz` literal, rounded to whole seconds."""
    text = run_ts if isinstance(run_ts, str) else run_ts.isoformat(sep=" ")
    return audit_timestamp(F.lit(text).cast("timestamp_ntz"))


def with_region(places: DataFrame, admin1: DataFrame, admin2: DataFrame, region: str = "region") -> DataFrame:
    """Add the most specific region name: level 2, else level 1, else the bare code."""
    enriched = lookup_admin2(lookup_admin1(places, admin1, "__a1name"), admin2, "__a2name")
    return enriched.withColumn(region, most_specific_name("__a2name", "__a1name", "admin1_code")).drop(
        "__a1name", "__a2name"
    )


def snapshot_rows(places: DataFrame, admin1: DataFrame, admin2: DataFrame) -> DataFrame:
    """Every place in serving form with its region name and split alternate names."""
    return project_snapshot(with_region(places, admin1, admin2), F.col("region"))


def flat_rows(places: DataFrame, admin1: DataFrame, admin2: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every place in serving form with decimal coordinates, but for ids and audit times."""
    snap = project_snapshot(with_region(places, admin1, admin2), F.col("region"), keep=keep)
    return snap.withColumns({"latitude": to_coordinate("latitude"), "longitude": to_coordinate("longitude")})


def flatten_snapshot(
    places: DataFrame, admin1: DataFrame, admin2: DataFrame, start_after: int, run_ts: datetime | str
) -> DataFrame:
    """The 13-column flat table, one row per place.

    Ids continue the legacy sequence in ascending publisher-key order and are
    assigned on the key column before the lookups, so sizing reads one column.
    Coordinates become 15-significant-digit decimals; NULL time zones and name
    lists stay NULL; both audit times are the run time.
    """
    ided = assign_ids(places, "geonameid", start_after)
    ts = run_timestamp(run_ts)
    flat = apply_defaults(flat_rows(ided, admin1, admin2, keep=("id",)), {"inserted_at": ts, "updated_at": ts})
    return flat.select(*SERVING_COLUMNS)


def import_snapshot(
    store: TableStore,
    places: DataFrame,
    admin1: DataFrame,
    admin2: DataFrame,
    admin5: DataFrame,
    start_after: int,
    run_ts: datetime | str,
    feed: str = DEFAULT_FEED,
) -> DataFrame:
    """Replace the stored raw tables and the flat table built from them; returns the stored flat table.

    A NULL or repeated key in the places or in the first- or second-level
    lookup stops the import before anything is written.
    """
    require_primary_key(places, "geonameid", "places")
    require_primary_key(admin1, "code", "admin1_codes")
    require_primary_key(admin2, "code", "admin2_codes")
    raw = {"places": places, "admin1_codes": admin1, "admin2_codes": admin2, "admin5_codes": admin5}
    stored = {name: store.read(replace_table(df, f"{store.root}/raw/{name}")) for name, df in raw.items()}
    flat = flatten_snapshot(stored["places"], stored["admin1_codes"], stored["admin2_codes"], start_after, run_ts)
    path = replace_table(flat, f"{store.root}/flat")
    store.record(feed, "flat", None, path)
    return store.read(path)
