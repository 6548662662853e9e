"""Runnable jobs: each reads the stored tables under a folder and returns a DataFrame.

Every job has the signature `job(spark, root)`, where `root` holds the tables
as `<root>/<name>.parquet`. Parameters of a run (the run time, the run date,
the day applied) are module constants that a caller can override by calling
the plan functions directly.
"""
