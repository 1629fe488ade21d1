"""Row-level operations that depend on table order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

# Row-order columns attached at read time: source file and row position in it.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"
ORDER_COLS = (ORDER_FILE, ORDER_ROW)


def with_table_order(df: DataFrame) -> DataFrame:
    """Ensures the row-order columns exist.

    Tables read through ``estate_audit.sources`` already carry them; for other
    DataFrames the current partition order stands in for table order.
    """
    if all(c in df.columns for c in ORDER_COLS):
        return df
    return df.withColumns({ORDER_FILE: F.lit(""), ORDER_ROW: F.monotonically_increasing_id()})


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ORDER_COLS if c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keeps the first row in table order of each key (null keys group together).

    ``row_number() == 1`` plans as a window group limit that also runs before the
    shuffle, so each task forwards at most one row per key even for a hot key.
    """
    df = with_table_order(df)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in ORDER_COLS])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def global_position(df: DataFrame, order: Sequence[str], bucket: Sequence[str], name: str = "position") -> DataFrame:
    """Numbers rows 1..n by ``order`` without funnelling the table through one task.

    ``bucket`` must be a prefix-compatible coarsening of ``order`` (rows of an
    earlier bucket sort before rows of a later one). Rows are counted per bucket,
    the small per-bucket table gets running offsets, and each bucket is numbered
    in its own task.
    """
    counts = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    within = Window.partitionBy(*bucket).orderBy(*order)
    return (
        df.join(offsets, list(bucket), "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )
