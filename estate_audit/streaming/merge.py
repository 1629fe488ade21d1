"""Batch upserts of usage facts into a standing table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from estate_audit.plans.evidence import FACT_KEYS
from estate_audit.streaming.rank_table import raise_ranks, read_ranks


def upsert_facts_table(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merges ``batch`` into the facts table at ``table``, keeping the higher rank per key.

    The table is started if it does not exist. Returns the merged facts; ``changed`` is
    true where the key is new or the batch raised its rank.
    """
    name = uuid.uuid4().hex
    raise_ranks(spark, table, batch, FACT_KEYS, name)
    return read_ranks(spark, table, FACT_KEYS, name)


def read_usage_facts_table(spark: SparkSession, table: str) -> DataFrame:
    """The current facts of a table kept by the stream or by upserts."""
    return read_ranks(spark, table, FACT_KEYS)
