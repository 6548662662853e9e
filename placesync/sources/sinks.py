"""Writing tables: fresh folders, full replacement and appends.

Each write goes to a folder of its own; Spark's commit protocol makes the
folder complete (with a `_SUCCESS` marker) or leaves it unpublished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[tuple[str, str, int]]:
    """(path, name, length) of the files in `folder` matching a glob `pattern`."""
    p, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{pattern}")
    statuses = fs.globStatus(p) or []
    return [(str(st.getPath()), st.getPath().getName(), int(st.getLen())) for st in statuses if st.isFile()]


def list_folders(spark: SparkSession, folder: str, pattern: str = "*") -> list[tuple[str, str]]:
    """(path, name) of the folders in `folder` matching a glob `pattern`."""
    p, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{pattern}")
    return [(str(st.getPath()), st.getPath().getName()) for st in fs.globStatus(p) or [] if st.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder was fully committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_new(df: DataFrame, path: str, by: str | None = None) -> str:
    """Write `df` to a new folder in one job; readers see all of it or none.

    If `df` has a column `by`, each of its values gets a folder of its own.
    """
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(by) if by in df.columns else writer).parquet(path)
    return path


def write_together(tables: dict[str, DataFrame], by: str | None = None) -> None:
    """Write several tables, by path, as `write_new` does, at the same time; an error in one is raised after all have ended."""
    with ThreadPoolExecutor(len(tables)) as pool:
        jobs = [pool.submit(write_new, df, path, by) for path, df in tables.items()]
    for job in jobs:
        job.result()


def _versions(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, f"{path.rstrip('/')}/v*")
    return sorted(str(st.getPath()) for st in fs.globStatus(p) or [])


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder with the newest complete version of a table kept by `replace_table`."""
    return next((v for v in reversed(_versions(spark, path)) if is_complete(spark, v)), None)


def replace_table(df: DataFrame, path: str) -> str:
    """Full refresh: the table at `path` now holds exactly the rows of `df`.

    Each refresh is a new folder in `path`, and the newest complete one is the
    table. So a failed write leaves the old table readable, and `df` may read
    the table that it replaces. Nothing is removed.
    """
    spark = df.sparkSession
    last = _versions(spark, path)[-1:]
    number = int(last[0].rsplit("/v", 1)[1]) + 1 if last else 1
    return write_new(df, f"{path.rstrip('/')}/v{number:06d}")


def append_rows(df: DataFrame, path: str) -> str:
    """Append `df` to the table at `path`, creating it on the first append.

    Columns bind by name to an existing table's columns, in its order.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        existing = spark.read.parquet(path).columns
        df = df.select(*existing)
    df.write.mode("append").parquet(path)
    return path
