"""Long views of the raw_data blobs across the VM, host and cluster exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from estate_audit.functions.blobs import parse_raw_data, recovered_literal_json


def blob_rows(exports: Mapping[str, DataFrame]) -> DataFrame:
    """(source, device_name, raw_data) of every row of the given exports, unioned."""
    parts = [df.select(F.lit(name).alias("source"), "device_name", "raw_data") for name, df in exports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_data_key_values(blobs: DataFrame) -> DataFrame:
    """One row per top-level key of each parsed blob; unparseable blobs give none.

    A key that a blob repeats gives one row, with its first value.
    """
    parsed = blobs.select("source", "device_name", parse_raw_data("raw_data").alias("parsed"))
    keys = parsed.select("*", F.explode(F.array_distinct(F.map_keys("parsed"))).alias("key"))
    return keys.select("source", "device_name", "key", F.try_element_at("parsed", F.col("key")).alias("value"))


def literal_blob_recovery(blobs: DataFrame) -> DataFrame:
    """Blobs that are Python dict literals rather than JSON, each with its JSON text."""
    return (
        blobs.withColumn("json", recovered_literal_json("raw_data"))
        .where(F.col("json").isNotNull())
        .select("source", "device_name", "raw_data", "json")
    )
