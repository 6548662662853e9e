"""Following the daily files as they arrive, to know when a feed day is complete.

The publisher announces how many rows a day's file holds. Announcements,
modifications and deletes arrive as three streams, in any order and in pieces.
Their sums per feed day and kind live in Spark's state store, so a restarted
query goes on from its checkpoint and counts no row twice. Each trigger stores
the sums that it changed; the newest ones are the state of affairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placesync.plans.incremental import FEED_KINDS
from placesync.sources.sinks import path_exists

MODIFICATIONS, DELETES = FEED_KINDS
COLUMNS = ["feed_date", "kind", "announced_rows", "received_rows", "complete"]
STORED = "feed_date date, kind string, announced_rows long, received_rows long, trigger long"


def arrival_counts(counts: DataFrame, changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Announced and received rows per feed day and kind, over tables or streams.

    A kind is compared exactly; one that has no files receives nothing.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    announced = counts.select("feed_date", "kind", F.col("row_count").alias("announced"), none.alias("received"))
    # The state store needs `kind` to be nullable whichever streams bring rows. So a row without a day has no kind.
    known = lambda kind: F.when(F.col("feed_date").isNotNull(), kind).alias("kind")
    received = lambda rows, kind: rows.select("feed_date", known(kind), none.alias("announced"), one.alias("received"))
    pieces = announced.unionByName(received(changes, MODIFICATIONS)).unionByName(received(deletes, DELETES))
    total = lambda c: F.coalesce(F.sum(c), none)
    return pieces.groupBy("feed_date", "kind").agg(total("announced").alias("announced_rows"), total("received").alias("received_rows"))


def start_arrival_check(
    counts: DataFrame, changes: DataFrame, deletes: DataFrame, target: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Follow the three streams; `target` gets the sums that each trigger changed.

    Without `processing_time`, the query stops once it has read all that is there.
    """

    def store(batch: DataFrame, trigger: int) -> None:
        # A trigger that is run again after a failure replaces what it wrote.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{target}/trigger={trigger}")

    writer = arrival_counts(counts, changes, deletes).writeStream.outputMode("update").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def arrivals(spark: SparkSession, target: str) -> DataFrame:
    """The newest sums per feed day and kind, and whether all announced rows have arrived, no more and no fewer."""
    if not path_exists(spark, target):
        stored = spark.createDataFrame([], STORED)
    else:
        stored = spark.read.schema(STORED).parquet(target)
    newest = F.max_by(F.struct("announced_rows", "received_rows"), "trigger").alias("newest")
    sums = stored.groupBy("feed_date", "kind").agg(newest).select("feed_date", "kind", "newest.*")
    return sums.withColumn("complete", F.col("announced_rows") == F.col("received_rows")).select(*COLUMNS)


def complete_days(arrived: DataFrame) -> DataFrame:
    """The feed days whose files are all complete, which a sync can apply."""
    whole = F.count_if(F.col("kind").isin(*FEED_KINDS) & F.col("complete")) == len(FEED_KINDS)
    return arrived.groupBy("feed_date").agg(whole.alias("whole")).where("whole").select("feed_date")
