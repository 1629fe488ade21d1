"""Samples of labelled rows that are the same at every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(frame: DataFrame, label: Column, key: str, rows: int) -> DataFrame:
    """About `rows` rows of each label, chosen by a hash of their key.

    Only the labels' counts reach the driver. Rows with a null label are left out.
    """
    counts = {row["label"]: row["count"] for row in frame.groupBy(label.alias("label")).count().collect()}
    counts.pop(None, None)
    if not counts:
        return frame.limit(0)
    share = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, min(1.0, rows / n))))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return frame.where(label.isNotNull() & (place < share[label]))
