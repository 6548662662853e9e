"""Published tables and sync state in a shared folder.

No table format is needed: every version of a table is written to a new
folder, and a small append-only state table records which folder is current.
Versions may share a folder with the rows that are the same in all of them.
A version becomes visible only when its state row is written, after the data,
so readers never see a half-applied day. A run that was stopped in between
leaves a folder that nothing refers to; the next run writes another one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.sources.sinks import is_complete, path_exists

# The folders of a table's parts: the feed day that next changes the rows, if it is known.
UNTIL, NEVER = "until", "never"
# What is stored beside a table: change rows set aside, and rows that deletes removed.
QUARANTINE, REMOVED = "quarantine", "removed"
# What a feed day did to a table, as counted while the table was written.
DAY_COUNTS = ("deleted_rows", "updated_rows", "inserted_rows", "quarantined_rows", "table_rows")
_COUNT_FIELDS = [T.StructField(c, T.LongType(), True) for c in DAY_COUNTS]

STORE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("last_synced", T.DateType(), True),
        T.StructField("table_path", T.StringType(), True),
        T.StructField("max_issued_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        *_COUNT_FIELDS,
        T.StructField("recorded_at", T.TimestampNTZType(), False),
    ]
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StateRow:
    last_synced: date | None
    table_path: str | None
    max_issued_id: int | None


@dataclass(frozen=True)
class WrittenTable:
    """What is known of a table that was written for a feed day: the largest id issued so far, and its counts."""

    max_issued_id: int | None = None
    counts: dict[str, int] = field(default_factory=dict)


class TableStore:
    """Versioned tables under `root`, with their state rows in `root/_state`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def state_path(self) -> str:
        return f"{self.root}/_state"

    def version_path(self, table: str, label: str) -> str:
        return f"{self.root}/{table}/as_of={label}"

    def beside(self, path: str, what: str) -> str:
        """Where the version of a table at `path` keeps what belongs to it: its quarantined or removed rows."""
        folder, version = self.parts(path)[-1].rsplit("/", 1)
        return f"{folder}_{what}/{version}"

    def joined(self, paths: list[str], ends: list[str]) -> str:
        """One address for the rows in several folders that hold until one of `ends`; Spark reads it as any other."""
        folder, names = paths[0].rsplit("/", 1)[0], ",".join(p.rsplit("/", 1)[1] for p in paths)
        return f"{folder}/{{{names}}}/{UNTIL}={{{','.join(ends)}}}"

    def parts(self, path: str) -> list[str]:
        """The folders of a version of a table, the newest last."""
        folder, version = path.split(f"/{UNTIL}=")[0].rsplit("/", 1)
        return [f"{folder}/{name}" for name in version.strip("{}").split(",")]

    def new_path(self, table: str, label: str) -> str:
        """A folder for a version of a table; nothing lies in it or beside it yet."""
        path, n = self.version_path(table, label), 1
        while any(path_exists(self.spark, p) for p in (path, self.beside(path, QUARANTINE), self.beside(path, REMOVED))):
            n += 1
            path = f"{self.version_path(table, label)}.{n}"
        if n > 1:
            log.warning("%s of %s was begun before but never recorded; writing it anew", table, label)
        return path

    def is_complete(self, path: str) -> bool:
        return is_complete(self.spark, path)

    def state(self) -> DataFrame:
        """All recorded state rows (empty before the first record)."""
        if not self.is_complete(self.state_path):
            return self.spark.createDataFrame([], STORE_STATE_SCHEMA)
        return self.spark.read.schema(STORE_STATE_SCHEMA).parquet(self.state_path)

    def _rows(self, name: str, table: str) -> DataFrame:
        return self.state().where((F.col("name") == name) & (F.col("table") == table))

    def first_day(self, name: str, table: str) -> date | None:
        """The day that the first dated state row of a feed's table started from."""
        row = self._rows(name, table).where("last_synced IS NOT NULL").orderBy("recorded_at").select("last_synced").first()
        return row["last_synced"] if row else None

    def current(self, name: str, table: str, before: date | None = None) -> StateRow | None:
        """The newest state row of a feed's table (of a day before `before`): latest day, then latest record."""
        rows = self._rows(name, table).where(F.lit(True) if before is None else F.col("last_synced") < F.lit(before))
        newest = rows.orderBy(F.col("last_synced").desc_nulls_last(), F.col("recorded_at").desc())
        r = newest.select("last_synced", "table_path", "max_issued_id").first()
        return StateRow(*r) if r else None

    def day_counts(self, name: str, table: str) -> DataFrame:
        """What each applied feed day did to a feed's table, by its latest record."""
        latest = F.max_by(F.struct("run_date", *DAY_COUNTS, F.col("max_issued_id").alias("last_id")), "recorded_at").alias("day")
        applied = self._rows(name, table).where("run_date IS NOT NULL")
        return applied.groupBy(F.col("last_synced").alias("feed_date")).agg(latest).select("feed_date", "day.*")

    def record(
        self,
        name: str,
        table: str,
        last_synced: date | None,
        table_path: str | None,
        written: WrittenTable = WrittenTable(),
        run_date: date | None = None,
    ) -> None:
        """Append one state row of feed `name`; this publishes `table_path` as the current `table`."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        counts = [written.counts.get(c) for c in DAY_COUNTS]
        row = (name, table, last_synced, table_path, written.max_issued_id, run_date, *counts, now)
        self._append(row, STORE_STATE_SCHEMA, self.state_path)

    def _append(self, row: tuple, schema: T.StructType, path: str) -> None:
        values = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)]
        self.spark.range(1, numPartitions=1).select(*values).write.mode("append").parquet(path)

    def _append(self, row: tuple, schema: T.StructType, path: str) -> None:
        values = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)]
        self.spark.range(1, numPartitions=1).select(*values).write.mode("append").parquet(path)

    def noted(self, table: str, label: str) -> tuple[str, WrittenTable] | None:
        """Address and facts of the table that `note` kept for a label, if any."""
        notes = f"{self.root}/_written"
        if not self.is_complete(notes):
            return None
        r = self.read(notes, NOTE_SCHEMA).where((F.col("table") == table) & (F.col("label") == label)).first()
        return r and (r["table_path"], WrittenTable(r["max_issued_id"], {c: r[c] for c in DAY_COUNTS if r[c] is not None}))

    def read(self, path: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)
