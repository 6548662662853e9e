"""Broadcasting only what has a proven size bound.

Lookups stored as files are sized by the planner (their file size against
`spark.sql.autoBroadcastJoinThreshold`) and re-sized by adaptive execution.
Sides derived at run time (one day's keys, pre-aggregated code sets) carry no
usable estimate. Where the caller knows how many rows there can be and every
column has a fixed width, that bounds their bytes. Otherwise they are
materialised once under the shared checkpoint folder, and their values are
measured. Beyond the bound the join stays a shuffle join, split by AQE on skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.session import ensure_checkpoint_dir

# Bytes of a derived side that may be broadcast; executors hold a few times as much.
DEFAULT_BROADCAST_BYTES = 48 << 20
# What any value takes, however short: its slot and a share of the row's header.
SLOT_BYTES = 16


def _has_fixed_width(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.StructType):
        return all(_has_fixed_width(f.dataType) for f in data_type.fields)
    return not isinstance(data_type, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.VariantType))


def value_bytes(df: DataFrame) -> Column:
    """About the bytes of a row's values, long strings and lists in full."""
    total = F.lit(SLOT_BYTES * (1 + len(df.columns))).cast("long")
    for f in df.schema.fields:
        if not _has_fixed_width(f.dataType):
            text = F.col(f.name) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.to_json(F.struct(f.name))
            total = total + F.coalesce(F.octet_length(text), F.lit(0))
    return total


def bounded_broadcast(
    df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, known_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast of `df` if its values take at most `max_bytes`.

    `known_rows` is an upper bound the caller already holds (such as the row
    count of the day's input, from one aggregate over all days). It spares the
    measuring where all columns have a fixed width; otherwise `df` is stored
    first, and what uses the result reads the stored rows.
    """
    if known_rows is not None and all(_has_fixed_width(f.dataType) for f in df.schema.fields):
        return F.broadcast(df) if known_rows * SLOT_BYTES * (1 + len(df.columns)) <= max_bytes else df
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    size = stored.agg(F.sum(value_bytes(stored))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored
