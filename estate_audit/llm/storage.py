"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estate_audit.jobs import work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that survive the loss of any executor. The table
    stays there, because the returned frame reads it lazily.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
