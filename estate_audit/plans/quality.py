"""Data-quality views: what the reports drop, duplicate or cannot place, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from estate_audit.functions.keys import present
from estate_audit.operators.columns import select_names
from estate_audit.operators.rows import drop_order


def databases_without_vm(installed: DataFrame, vms: DataFrame) -> DataFrame:
    """Distinct raw database pairs whose device is not in the VM inventory by exact name.

    VM names are joined as they are, repeats included: Spark can then split the join of a
    device that holds very many databases, which an aggregate below the join prevents.
    """
    names = vms.where(F.col("device_name").isNotNull()).select("device_name")
    pairs = installed.select("device_name", "database_name").distinct()
    return pairs.join(names, "device_name", "left_anti")


DATABASES_WITHOUT_VM_SQL = """
SELECT DISTINCT d.device_name, d.database_name FROM installed_databases d
WHERE d.device_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM virtual_devices v WHERE v.device_name = d.device_name)
"""


def vms_on_unknown_hosts(db_vms: DataFrame, hosts: DataFrame) -> DataFrame:
    """Database VMs naming a host that the host export does not list."""
    names = hosts.where(F.col("device_name").isNotNull()).select(F.col("device_name").alias("physical_host")).distinct()
    return db_vms.where(present("physical_host")).join(names, "physical_host", "left_anti") \
        .select("device_name", "physical_host")


VMS_ON_UNKNOWN_HOSTS_SQL = """
SELECT v.device_name, v.physical_host FROM virtual_devices v
WHERE v.device_name IN (SELECT device_name FROM installed_databases WHERE device_name IS NOT NULL)
  AND v.physical_host IS NOT NULL AND v.physical_host <> ''
  AND NOT EXISTS (SELECT 1 FROM physical_hosts h WHERE h.device_name = v.physical_host)
"""


def hosts_outside_cluster_export(hosts_report: DataFrame, clusters: DataFrame) -> DataFrame:
    """Hosts report rows whose cluster is missing from the cluster export."""
    names = clusters.where(F.col("device_name").isNotNull()).select(F.col("device_name").alias("cluster_name")).distinct()
    return hosts_report.where(F.col("cluster_name") != "").join(names, "cluster_name", "left_anti") \
        .select("physical_device", "cluster_name")


def duplicate_host_specs(hosts: DataFrame) -> DataFrame:
    """Hosts listed more than once: row count, distinct specs and the first row's CPU model."""
    named = hosts.where(F.col("device_name").isNotNull())
    spec_cols = [c for c in drop_order(named).columns]
    first_cpu = F.min_by(F.col("cpu_model"), F.struct("_src_file", "_src_row")) if "_src_row" in named.columns \
        else F.first("cpu_model")
    per_host = named.groupBy("device_name").agg(F.count(F.lit(1)).alias("spec_rows"),
                                                first_cpu.alias("first_cpu_model"))
    distinct = (
        select_names(named, spec_cols).distinct()
        .groupBy("device_name").agg(F.count(F.lit(1)).alias("distinct_specs"))
    )
    return (
        per_host.where(F.col("spec_rows") >= 2).join(distinct, "device_name", "inner")
        .select("device_name", F.col("spec_rows").cast("long"), F.col("distinct_specs").cast("long"),
                "first_cpu_model")
    )


def declaration_conflicts(declarations: DataFrame) -> DataFrame:
    """VMs declared more than once: rows, distinct hosts and distinct CPU models."""
    return (
        declarations.where(F.col("virtual_device").isNotNull())
        .groupBy("virtual_device").agg(
            F.count(F.lit(1)).alias("declared_rows"),
            F.count_distinct("physical_device").alias("hosts"),
            F.count_distinct("cpu_model").alias("cpu_models"),
        )
        .where(F.col("declared_rows") >= 2)
        .select("virtual_device", *[F.col(c).cast("long") for c in ("declared_rows", "hosts", "cpu_models")])
    )


DECLARATION_CONFLICTS_SQL = """
SELECT virtual_device, CAST(count(*) AS BIGINT) AS declared_rows,
  CAST(count(DISTINCT physical_device) AS BIGINT) AS hosts,
  CAST(count(DISTINCT cpu_model) AS BIGINT) AS cpu_models
FROM host_declarations WHERE virtual_device IS NOT NULL
GROUP BY virtual_device HAVING count(*) >= 2
"""


def estate_placement(installed: DataFrame, vms: DataFrame, specs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each installed database with its device's inventory hosts and their clusters.

    A device can hold a large share of all databases (a consolidation VM). Both sides of
    the join to its hosts are distinct by more than the device name, so they are shuffled
    for the join alone and Spark can split such a device's rows.
    """
    pairs = installed.select("device_name", "database_name").distinct()
    vm_hosts = vms.where(present("physical_host")).select(
        "device_name", F.col("physical_host").alias("physical_device")).distinct()
    names = clusters.where(F.col("device_name").isNotNull()).select(
        F.col("device_name").alias("cluster_name")).distinct().withColumn("_in", F.lit(True))
    return (
        pairs.join(vm_hosts, "device_name", "left")
        .join(specs.select("physical_device", "cluster_name"), "physical_device", "left")
        .join(names, "cluster_name", "left")
        .select("device_name", "database_name", "physical_device", "cluster_name",
                F.when(F.col("cluster_name").isNull(), F.lit(None).cast("boolean"))
                .otherwise(F.coalesce("_in", F.lit(False))).alias("in_cluster_export"))
    )


def option_usage_counts(db_symbols: DataFrame, vm_facts: DataFrame, vm_report: DataFrame,
                        host_facts: DataFrame, cluster_facts: DataFrame, cluster_specs: DataFrame) -> DataFrame:
    """How many databases, VMs, hosts and clusters show each option at each symbol."""
    def counted(level: str, facts: DataFrame) -> DataFrame:
        return (
            facts.where(F.col("rank") > 0).groupBy("option", "symbol")
            .agg(F.count(F.lit(1)).alias("entities"))
            .select(F.lit(level).alias("level"), "option", "symbol", F.col("entities").cast("long"))
        )

    listed_vms = vm_report.select("virtual_device").distinct()
    exported = cluster_specs.select("cluster_name").distinct()
    return (
        counted("database", db_symbols)
        .unionByName(counted("vm", vm_facts.join(listed_vms, "virtual_device", "left_semi")))
        .unionByName(counted("host", host_facts))
        .unionByName(counted("cluster", cluster_facts.join(exported, "cluster_name", "left_semi")))
    )
