"""Arrow batches between Spark and Python, and tables stored between steps."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from placesync.session import new_work_dir

# Text that one call of a batch function gets at most, unless a single row is longer.
SLICE_BYTES = 8 << 20


def give_back_memory() -> None:
    """Return freed memory to the system.

    A Python worker runs one task after another, also of other jobs, and would
    keep the most that any of them needed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that `column` holds about `max_bytes` (list items, for a list) in each part."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    yield batch.slice(start)


def add_columns(
    df: DataFrame,
    column: str,
    fields: list[T.StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep: bool = True,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add `fields`, computed from `column` in Python, batch by batch.

    `make` runs once per task and returns the function from the column's values
    to the new columns. Other columns pass through, and so does `column` unless
    `keep` is false; one that has the name of a new one is replaced, as
    `withColumn` does.
    """
    new = {f.name for f in fields}
    stay = [f for f in df.schema.fields if f.name not in new and (keep or f.name != column)]
    names = [f.name for f in stay]
    at = names.index(column) if column in names else len(stay)
    source = df.select(*names, *([df[column].alias("__in")] if at == len(stay) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        compute = make()
        for batch in batches:
            batch = batch.rename_columns([f"c{i}" for i in range(batch.num_columns)])
            for part in slices(batch, f"c{at}", max_bytes):
                made = compute(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(stay)], *made], names=names + [f.name for f in fields])
        compute = batch = part = made = None
        give_back_memory()

    return source.mapInArrow(run, T.StructType([*stay, *fields]))


class Scratch:
    """Intermediate tables of one run, under the cluster's shared folder.

    A stored table cuts the lineage: a lost executor costs a re-read, never a
    recomputation of what came before.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self._count = 0

    def folder(self, name: str) -> str:
        """Address of a folder of this run, for files that Spark doesn't write."""
        return f"{self.root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to a new folder and read it back."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
