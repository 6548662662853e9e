"""Surrogate ids that continue a sequence, independent of partitioning.

`monotonically_increasing_id` depends on the partitioning, and a global
`row_number()` moves every row into one task. Instead the key range is cut into
buckets of about `rows_per_bucket` rows, rows are numbered inside each bucket,
and each bucket is offset by the running total of the bucket sizes. The result
equals `start_after + row_number() OVER (ORDER BY key)`.

Bucket edges are approximate quantiles of the key, not an even split of its
range, so keys crowded into a narrow part of the range still spread over
many buckets. Any edges give exact ids, since the bucket number only has to
grow with the key; the quantiles only keep the buckets even.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 250_000


def key_buckets(df: DataFrame, key: str, n: int, rows_per_bucket: int) -> DataFrame:
    """Add `__bucket`, a number that grows with `key`, about `rows_per_bucket` rows each.

    The edges are approximate quantiles of the key (one pass over the key
    column; their count, n / rows_per_bucket, is small). Each bucket holds its
    share of rows within a quarter bucket, however the keys are spread.
    """
    k = -(-n // rows_per_bucket)
    if k <= 1:
        return df.withColumn("__bucket", F.lit(0).cast("long"))
    probs = [i / k for i in range(1, k)]
    edges = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * k))))
    splits = [float("-inf"), *edges, float("inf")]
    out = Bucketizer(splits=splits, inputCol=key, outputCol="__bucket_d").transform(df)
    return out.withColumn("__bucket", F.col("__bucket_d").cast("long")).drop("__bucket_d")


def assign_ids(
    df: DataFrame,
    key: str = "geonameid",
    start_after: int = 0,
    id_col: str = "id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    known_rows: int | None = None,
) -> DataFrame:
    """Add `id_col` = `start_after` + rank of `key` ascending (1 for the smallest).

    Keys must be unique and not NULL. Only the key column is read for sizing.
    When the caller knows the input has at most `rows_per_bucket` rows (such as
    one day's new keys), the rows are numbered in one bucket without sizing.
    """
    if known_rows is not None and known_rows <= rows_per_bucket:
        return df.withColumn(id_col, F.lit(start_after) + F.row_number().over(Window.orderBy(F.col(key))))
    n = df.select(key).count()
    if not n:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    keyed = key_buckets(df, key, n, rows_per_bucket)
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    running = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(F.col(key))
    return (
        keyed.join(F.broadcast(offsets), "__bucket")
        .withColumn(id_col, F.lit(start_after) + F.col("__offset") + F.row_number().over(within))
        .drop("__bucket", "__offset")
    )


def assign_ids_by_group(
    df: DataFrame,
    group: str,
    key: str = "geonameid",
    start_after: int = 0,
    id_col: str = "id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    known_rows: int | None = None,
) -> DataFrame:
    """Add `id_col` = `start_after` + rank of (`group`, `key`) ascending.

    `key` is unique within a group (such as a place within a feed day). Rows
    are numbered inside (group, key bucket) cells, so a group holding most of
    the rows is still spread over many tasks; the cell sizes (groups times
    buckets, a small table) give the offsets. Under `rows_per_bucket` known
    rows there is one bucket per group.
    """
    if known_rows is not None and known_rows <= rows_per_bucket:
        keyed = df.withColumn("__bucket", F.lit(0).cast("long"))
    else:
        n = df.select(key).count()
        if not n:
            return df.withColumn(id_col, F.lit(None).cast("long"))
        keyed = key_buckets(df, key, n, rows_per_bucket)
    sizes = keyed.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    running = Window.orderBy(group, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__bucket", F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(group, "__bucket").orderBy(F.col(key))
    return (
        keyed.join(F.broadcast(offsets), [group, "__bucket"])
        .withColumn(id_col, F.lit(start_after) + F.col("__offset") + F.row_number().over(within))
        .drop("__bucket", "__offset")
    )
