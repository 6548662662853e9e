"""Reading the stored gazetteer tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placesync.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read one stored table.

    With `declared=True` the file is bound to the table's declared schema, so a
    file whose columns or types drifted fails instead of being silently widened.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, declared: bool = False):
        self.spark = spark
        self.root = root
        self.declared = declared

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.declared)
