"""What changed between two audit runs, counted from their written reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from estate_audit import schemas
from estate_audit.operators.options import option_facts
from estate_audit.sources.sinks import read_run_report

# Level -> report, the columns that name an entity there, and the report's own columns.
LEVELS = {
    "database": ("database_details", ["device_name", "database_name"], schemas.DATABASE_DETAILS_FIXED.fieldNames()),
    "vm": ("virtual_devices", ["virtual_device"], [*schemas.VIRTUAL_DEVICES_FIXED.fieldNames(), "domain"]),
    "host": ("hosts", ["physical_device"], [*schemas.HOSTS_FIXED.fieldNames(), schemas.SIZING_NOTE]),
    "cluster": ("clusters", ["cluster_name"], schemas.CLUSTERS_FIXED.fieldNames()),
}


def run_usage_counts(spark: SparkSession, root: str, run_ts: str, fmt: str = "parquet") -> DataFrame:
    """Entities per level, option and symbol in the reports of one run.

    The option columns, which differ from run to run, are what a report has beside its own
    columns. They are turned back into facts; blank cells are none, and repeated rows of an
    entity count once.
    """
    def counted(level: str) -> DataFrame:
        report, keys, own = LEVELS[level]
        table = read_run_report(spark, root, report, run_ts, fmt)
        facts = option_facts(table, keys, [c for c in table.columns if c not in own])
        entities = facts.select(*keys, "option", "symbol").distinct()
        return entities.groupBy(F.lit(level).alias("level"), "option", "symbol").agg(F.count(F.lit(1)).alias("entities"))

    return reduce(DataFrame.unionByName, map(counted, LEVELS))


def option_usage_by_run(spark: SparkSession, root: str, earlier: str, later: str, fmt: str = "parquet") -> DataFrame:
    """The counts of two runs under ``root`` side by side, with their difference.

    ``earlier`` and ``later`` are run stamps. Counts that only one run has are 0 in the other.
    """
    keys = ["level", "option", "symbol"]
    both = [run_usage_counts(spark, root, stamp, fmt).withColumnRenamed("entities", name)
            for stamp, name in ((earlier, "earlier"), (later, "later"))]
    before, after = (F.coalesce(F.col(name), F.lit(0)) for name in ("earlier", "later"))
    return both[0].join(both[1], keys, "full").select(
        *keys, before.alias("earlier"), after.alias("later"), (after - before).alias("change"))
