"""Reading and writing place tables in a relational database by JDBC URL.

Reads are split into parallel range queries on a numeric column (such as
`geonameid` or `id`) so a large table is not pulled through one connection.
Array columns are written as comma-joined text, which every database accepts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `table`; with `partition_column`, in `num_partitions` range queries.

    The range bounds come from one `min`/`max` query against the database.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
    ).first()
    # By position: databases differ in the case of column names.
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def flatten_arrays(df: DataFrame, sep: str = ",") -> DataFrame:
    """Array columns as `sep`-joined text, for databases without array types."""
    return df.select(
        *[
            F.array_join(F.col(f.name), sep).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write `df` to `table` with batched inserts from every partition."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    flatten_arrays(df).write.jdbc(url, table, mode=mode, properties=props)
