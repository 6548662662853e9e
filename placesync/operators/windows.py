"""Newest row per key, with the reference's descending-sort NULL rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str = "modification", tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per `keys`: the greatest `version`, NULL above every value.

    Ties go to the greatest `tie_break` columns (by default every remaining
    column in table order), each descending with NULL highest, so the result
    does not depend on input order. `row_number() == 1` is planned as a
    partial window-group limit before the shuffle.
    """
    keys = list(keys)
    rest = list(tie_break) if tie_break is not None else [c for c in df.columns if c not in keys and c != version]
    order = [F.col(c).desc_nulls_first() for c in [version, *rest]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
