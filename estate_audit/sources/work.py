"""Folders and intermediate tables of the jobs themselves, under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own output, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="estate-audit-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def written_table(table: DataFrame, name: str) -> DataFrame:
    """The table written once and read back, so that all its uses start from the same files."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
