"""Cluster-level plans: cluster settings from blobs, roll-up and the Clusters report.

Cluster size comes from the cluster export itself and is never summed from hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from estate_audit import schemas
from estate_audit.functions.blobs import blob_value, parse_raw_data
from estate_audit.functions.keys import present
from estate_audit.functions.numbers import fill_from_blob
from estate_audit.operators.columns import fill_blanks, select_names
from estate_audit.operators.options import attach_symbols, check_option_names, max_rank
from estate_audit.operators.rows import drop_order, first_per_key

CLUSTER_SPEC_COLUMNS = [
    "cluster_name", "visdk_server", "instance_uuid", "number_of_hosts", "admission_control_enabled",
    "num_vmotions", "ha_enabled", "drs_enabled", "overall_status", "config_status", "failover_level",
    "total_number_of_processors", "total_number_of_cores", "total_number_of_threads",
]
BLOB = "_blob"


def unpack_cluster_fields(clusters: DataFrame) -> DataFrame:
    """Fills cluster settings from raw_data keys through the key-to-column map.

    Member count, cores and threads start from their columns; the other settings
    start null. A null start takes the key's value, 0 or false only a usable one.
    """
    df = clusters.withColumn(BLOB, parse_raw_data("raw_data")).withColumnsRenamed(
        {"device_name": "cluster_name", "number_of_cluster_members": "number_of_hosts"})
    fills = {}
    for key, (column, dtype) in schemas.CLUSTER_BLOB_KEYS.items():
        start = F.col(column) if column in df.columns else F.lit(None).cast(dtype)
        fills[column] = fill_from_blob(start, blob_value(BLOB, key), dtype).cast(dtype)
    return df.withColumns(fills).drop(BLOB, "raw_data")


def cluster_specs(clusters: DataFrame) -> DataFrame:
    """One settings and size row per exported cluster, from its first row in table order."""
    named = clusters.where(F.col("device_name").isNotNull())
    first = drop_order(first_per_key(named, ["device_name"]))
    return unpack_cluster_fields(first).select(*CLUSTER_SPEC_COLUMNS)


def cluster_option_rollup(host_facts: DataFrame, host_clusters: DataFrame) -> DataFrame:
    """Highest rank per cluster and option over its hosts.

    ``host_clusters`` maps ``physical_device`` to ``cluster_name``; hosts with no
    cluster (null or '') reach none.
    """
    links = host_clusters.where(present("cluster_name")).select("physical_device", "cluster_name").distinct()
    joined = host_facts.join(links, "physical_device", "inner")
    return max_rank(joined.select("cluster_name", "option", "rank"), ["cluster_name"])


def clusters_report(specs: DataFrame, cluster_facts: DataFrame, options: Sequence[str]) -> DataFrame:
    """Clusters report: every exported cluster with its settings, size and symbols."""
    fixed = schemas.CLUSTERS_FIXED.fieldNames()
    check_option_names(options, fixed)
    with_symbols = attach_symbols(specs.select(*fixed), "cluster_name", cluster_facts, options)
    return fill_blanks(select_names(with_symbols, [*fixed, *options]))
