"""Column expressions used across the gazetteer jobs (no Python UDFs)."""

from placesync.functions.columns import (
    audit_timestamp,
    bad_date_text,
    bad_int_text,
    empty_names,
    fill_null,
    hierarchy_key,
    most_specific_name,
    split_list,
    split_list_or_empty,
    to_coordinate,
    typed_date,
    typed_int,
)

__all__ = [
    "bad_date_text",
    "bad_int_text",
    "empty_names",
    "hierarchy_key",
    "most_specific_name",
    "split_list",
    "split_list_or_empty",
    "to_coordinate",
    "typed_date",
    "typed_int",
]
