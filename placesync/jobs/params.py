"""Default run parameters of the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One audit time for the whole run.
RUN_TS = "2026-05-01 00:00:00"
# The sync runs on this date and applies days up to the day before.
RUN_DATE = date(2026, 4, 30)
# Run dates of a scheduler that missed some days and once ran twice.
SCHEDULED_RUNS = (date(2026, 3, 12), date(2026, 3, 20), date(2026, 3, 20), date(2026, 4, 30), date(2026, 5, 1))
# The feed day the single-day jobs apply.
APPLY_DAY = date(2026, 3, 11)
# The span of feed days the publisher ships.
FIRST_FEED_DAY = date(2026, 3, 1)
LAST_FEED_DAY = date(2026, 4, 29)
# Change rows dated more than this many days before their feed day count as stale.
STALE_AFTER_DAYS = 7


def largest_id(table: DataFrame, column: str = "id") -> int:
    """The sequence high-water mark of a table (0 when empty)."""
    return table.agg(F.max(column)).first()[0] or 0
