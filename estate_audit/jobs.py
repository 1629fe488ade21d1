"""Runnable jobs: each takes a Spark session and the folder holding the exports.

The folder holds one export per name (``option_evidence``, ``installed_databases``,
``virtual_devices``, ``all_devices``, ``physical_hosts``, ``virtualization_clusters``,
``host_declarations``) as Parquet, JSON, JSON Lines or CSV. Every job returns a
lazy DataFrame; jobs that write (streams, upserts, report runs) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from estate_audit.operators.rows import drop_order
from estate_audit.plans import blobs as bl
from estate_audit.plans import clusters as cl
from estate_audit.plans import databases as db
from estate_audit.plans import evidence as ev
from estate_audit.plans import findings as fi
from estate_audit.plans import hosts as ho
from estate_audit.plans import licensing as li
from estate_audit.plans import quality as qa
from estate_audit.plans import vms as vm
from estate_audit.plans.audit import audit_rollup_run as run_audit
from estate_audit.plans.estate import Estate
from estate_audit.sources.exports import format_of, read_table, resolve_export
from estate_audit.sources.work import checkpoint_dir, work_dir, written_table


def _estate(spark: SparkSession, source_dir: str) -> Estate:
    return Estate.from_path(spark, source_dir)


# Evidence -----------------------------------------------------------------------------

def evidence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every evidence row in the fixed 24-column layout, with exact "nan" cells nulled."""
    return ev.evidence_report(read_table(spark, source_dir, "option_evidence"))


def evidence_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence rows with their normalized device, database and option keys, usage rank and symbol."""
    return ev.evidence_ranked(_estate(spark, source_dir).evidence)


def option_usage_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest usage rank and symbol per normalized (device, database, option)."""
    return _estate(spark, source_dir).facts


def evidence_result_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw result word with its rank and how many evidence rows carry it."""
    return ev.result_vocabulary(_estate(spark, source_dir).evidence)


def option_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per option: evidence rows, databases covered, databases where used, and raw spellings."""
    return ev.option_catalog(_estate(spark, source_dir).evidence)


def distinct_database_dbids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct database ids seen per normalized device and database, null ids included."""
    return ev.distinct_dbids(_estate(spark, source_dir).evidence)


def conflicting_dbids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Databases whose evidence carries several usable ids, with the id the reports choose."""
    return ev.conflicting_dbids(_estate(spark, source_dir).evidence)


def approx_option_device_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of devices using each option (HyperLogLog sketch)."""
    return ev.approx_option_device_counts(_estate(spark, source_dir).evidence)


def evidence_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence rows that match no installed database."""
    e = _estate(spark, source_dir)
    return ev.evidence_orphans(e.evidence, e.installed)


# Databases ----------------------------------------------------------------------------

def database_option_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage rank and symbol per installed database and option (long form)."""
    return _estate(spark, source_dir).db_symbols


def database_option_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbol matrix with one column per option, one row per normalized database key."""
    facts = written_table(_estate(spark, source_dir).facts, "usage-facts")
    return db.database_option_matrix(facts, ev.option_names(facts))


def database_dbid_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The database id chosen for each installed database, or null."""
    e = _estate(spark, source_dir)
    return db.database_dbid_choice(e.installed, e.dbids)


def dedupe_installed_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """One metadata row per installed database: the first row of each exact name pair."""
    return drop_order(db.dedupe_installed(_estate(spark, source_dir).installed))


def database_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct device names that host an installed database."""
    return db.database_devices(_estate(spark, source_dir).installed)


def database_details_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Database Details report: metadata, chosen id and one symbol column per option."""
    return _estate(spark, source_dir).database_details


def ordered_database_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write position of each Database Details row (ids first, then arrival order)."""
    return db.ordered_database_details(_estate(spark, source_dir).ordered_details)


# VMs ----------------------------------------------------------------------------------

def database_vms(spark: SparkSession, source_dir: str) -> DataFrame:
    """VM inventory rows of devices that host a database (exact names)."""
    e = _estate(spark, source_dir)
    return drop_order(vm.database_vms(e.table("virtual_devices"), e.installed))


def vm_option_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest usage per VM and option over the databases it hosts."""
    return _estate(spark, source_dir).vm_facts


def vm_sizing_coalesced(spark: SparkSession, source_dir: str) -> DataFrame:
    """VM sizing from both device exports, gaps filled from total counts."""
    e = _estate(spark, source_dir)
    return vm.vm_sizing_coalesced(e.table("virtual_devices") if e.has("virtual_devices") else None,
                                  e.table("all_devices") if e.has("all_devices") else None)


def vm_blob_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """OS and CPU details per VM from its columns or its raw_data blob."""
    return vm.vm_blob_fields(_estate(spark, source_dir).table("virtual_devices"))


def virtual_devices_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Virtual Devices report from the VM inventory, else the full device export."""
    return _estate(spark, source_dir).vm_report


def virtual_devices_report_from_all_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Virtual Devices report built from the full device export."""
    e = _estate(spark, source_dir).summarize()
    rows = vm.vm_rows_from_all_devices(e.table("all_devices"))
    return vm.virtual_devices_report(rows, db.database_devices(e.installed), e.vm_facts, e.options)


def all_vms_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Virtual Devices report for every inventory VM, hosting a database or not."""
    e = _estate(spark, source_dir).summarize()
    return vm.virtual_devices_report(e.vm_rows, None, e.vm_facts, e.options)


def unmapped_vms(spark: SparkSession, source_dir: str) -> DataFrame:
    """VMs of the Virtual Devices report that name no host."""
    return vm.unmapped_vms(_estate(spark, source_dir).listed_vms)


# Hosts --------------------------------------------------------------------------------

def vmware_host_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host spec rows with VMware counts, version and vendor repaired from the blob."""
    return ho.vmware_host_repair(read_table(spark, source_dir, "physical_hosts"))


def first_host_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One repaired spec per host: its first row in the host export."""
    return ho.first_host_specs(read_table(spark, source_dir, "physical_hosts"))


def host_option_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest usage per host and option over the database VMs placed on it."""
    return _estate(spark, source_dir).host_facts


def host_thread_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host, the summed thread counts of its database VMs."""
    return ho.host_thread_sums(_estate(spark, source_dir).listed_vms)


def host_core_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host of the Hosts report, its own core factor or else its VMs' largest."""
    e = _estate(spark, source_dir)
    return ho.host_core_factor(e.listed_vms, e.host_specs)


def hosts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts report from the host export."""
    return _estate(spark, source_dir).hosts_report


def declared_vm_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct declared VM-to-host pairs."""
    return ho.declared_vm_placement(read_table(spark, source_dir, "host_declarations"))


def declared_vm_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared host, the number of database VMs declared on it."""
    e = _estate(spark, source_dir)
    listed = vm.database_vms(e.table("virtual_devices"), e.installed).select(
        F.col("device_name").alias("virtual_device"))
    return ho.declared_vm_counts(e.table("host_declarations"), listed)


def declared_host_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host specs built from the first declaration of each host."""
    return ho.declared_host_specs(read_table(spark, source_dir, "host_declarations"))


def declared_host_option_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest usage per host and option, placing VMs by the declarations."""
    return _estate(spark, source_dir).declared_host_facts


def declared_hosts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts report built from the hand-written declarations."""
    return _estate(spark, source_dir).declared_hosts_report


def declared_unmapped_vms(spark: SparkSession, source_dir: str) -> DataFrame:
    """VMs with neither a declared host nor one of their own."""
    e = _estate(spark, source_dir)
    return ho.declared_unmapped_vms(e.listed_vms, e.table("host_declarations"))


def hosts_report_auto_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts report from the host export, else the declarations, else empty."""
    return _estate(spark, source_dir).hosts_report_auto


# Clusters -----------------------------------------------------------------------------

def cluster_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One settings and size row per exported cluster."""
    return cl.cluster_specs(read_table(spark, source_dir, "virtualization_clusters"))


def cluster_option_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest usage per cluster and option over its hosts."""
    return _estate(spark, source_dir).cluster_facts


def clusters_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters report: exported clusters with settings, size and symbols.

    Hosts come from the host export, else from the declarations.
    """
    return _estate(spark, source_dir).clusters_report_for_hosts()


# Blobs and data quality ---------------------------------------------------------------

def _blob_exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = ("virtual_devices", "physical_hosts", "virtualization_clusters")
    return {n: read_table(spark, source_dir, n) for n in names if resolve_export(spark, source_dir, n)}


def raw_data_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every top-level key and value of the VM, host and cluster blobs."""
    return bl.raw_data_key_values(bl.blob_rows(_blob_exports(spark, source_dir)))


def literal_blob_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blobs written as Python dict literals, each with its JSON text."""
    return bl.literal_blob_recovery(bl.blob_rows(_blob_exports(spark, source_dir)))


def databases_without_vm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installed databases whose device is not in the VM inventory."""
    e = _estate(spark, source_dir)
    return qa.databases_without_vm(e.installed, e.table("virtual_devices"))


def vms_on_unknown_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Database VMs naming a host the host export does not list."""
    e = _estate(spark, source_dir)
    return qa.vms_on_unknown_hosts(vm.database_vms(e.table("virtual_devices"), e.installed),
                                   e.table("physical_hosts"))


def hosts_outside_cluster_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts of the Hosts report whose cluster is not in the cluster export."""
    e = _estate(spark, source_dir)
    return qa.hosts_outside_cluster_export(ho.host_clusters(e.listed_vms, e.host_specs), e.table("virtualization_clusters"))


def duplicate_host_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts listed more than once in the host export."""
    return qa.duplicate_host_specs(read_table(spark, source_dir, "physical_hosts"))


def declaration_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """VMs declared more than once."""
    return qa.declaration_conflicts(read_table(spark, source_dir, "host_declarations"))


def estate_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each installed database with its device's hosts and their clusters."""
    e = _estate(spark, source_dir)
    return qa.estate_placement(e.installed, e.table("virtual_devices"), e.host_specs,
                               e.table("virtualization_clusters"))


def option_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Databases, VMs, hosts and clusters per option and symbol."""
    e = _estate(spark, source_dir)
    return qa.option_usage_counts(e.db_symbols, e.vm_facts, e.listed_vms, e.host_facts, e.cluster_facts,
                                  e.cluster_specs)


# Findings -----------------------------------------------------------------------------

def declared_vs_inventory_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Database VMs whose declared host differs from the host in the VM inventory."""
    e = _estate(spark, source_dir)
    return fi.declared_vs_inventory_hosts(vm.database_vms(e.table("virtual_devices"), e.installed),
                                          read_table(spark, source_dir, "host_declarations"))


def evidence_sample_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest sample day of each installed database, and how far it lies behind the newest."""
    e = _estate(spark, source_dir)
    return fi.evidence_sample_freshness(e.installed, e.evidence)


def broken_name_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that miss their inventory only by case or white space, with the right name."""
    names = ("installed_databases", "virtual_devices", "physical_hosts", "virtualization_clusters", "host_declarations")
    return fi.broken_name_links(*(read_table(spark, source_dir, name) for name in names))


def host_usage_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The databases, evidence rows and features behind each symbol of the Hosts report."""
    e = _estate(spark, source_dir)
    return fi.host_usage_trail(e.evidence, e.db_symbols, ho.inventory_placement(e.listed_vms), e.host_facts)


def option_hardware_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts and clusters per option and symbol, with the size of that hardware."""
    e = _estate(spark, source_dir)
    hosts = ho.hosts_report(e.listed_vms, e.host_specs, e.vm_facts, [])
    return fi.option_hardware_exposure(hosts, e.host_facts, cl.clusters_report(e.cluster_specs, e.cluster_facts, []),
                                       e.cluster_facts)


# Licences -----------------------------------------------------------------------------

def licensable_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every host that needs a licence for an option: it runs it, is a partner node, or shares a cluster."""
    e = _estate(spark, source_dir)
    return li.licensable_hosts(e.host_facts, e.db_symbols, e.installed, e.table("virtual_devices"), e.host_specs)


def option_use_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which each option was in use on the same number of databases, hosts and cores."""
    e = _estate(spark, source_dir)
    return li.option_use_timeline(e.evidence, e.installed, e.table("virtual_devices"), e.host_specs)


def lost_usage_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage that names no installed database, given back to the database its id points to."""
    e = _estate(spark, source_dir)
    return li.lost_usage_recovery(e.evidence, e.installed, e.facts)


def vm_removal_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """VMs whose move would clear or lower an option on their host or cluster."""
    e = _estate(spark, source_dir)
    return li.vm_removal_effect(e.vm_facts, ho.inventory_placement(e.listed_vms), e.host_specs, e.cluster_specs)


# Streams, upserts and runs ------------------------------------------------------------

def evidence_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the evidence export into a fresh Evidence table and returns the table."""
    from estate_audit.streaming import read_evidence_table, start_evidence_ingest
    root = work_dir(spark, "evidence-stream")
    source = resolve_export(spark, source_dir, "option_evidence")
    query = start_evidence_ingest(spark, source, f"{root}/evidence", f"{root}/_checkpoint", format_of(source))
    query.awaitTermination()
    return read_evidence_table(spark, f"{root}/evidence")


def evidence_stream_usage_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the evidence export into a fresh usage-facts table and returns the table."""
    from estate_audit.streaming import read_usage_facts_table, start_usage_facts_stream
    root = work_dir(spark, "facts-stream")
    source = resolve_export(spark, source_dir, "option_evidence")
    query = start_usage_facts_stream(spark, source, f"{root}/facts", f"{root}/_checkpoint", format_of(source))
    query.awaitTermination()
    return read_usage_facts_table(spark, f"{root}/facts")


def usage_facts_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds a standing facts table from 2024-2025 samples, then upserts every other row.

    The split by sample year stands in for evidence arriving after the standing
    table was built; the merged table equals the facts over all evidence.
    """
    from estate_audit.streaming import upsert_facts_table
    e = _estate(spark, source_dir)
    older = F.coalesce(F.substring(F.col("last_sample_date"), 1, 4).isin("2024", "2025"), F.lit(False))
    table = f"{work_dir(spark, 'facts-merge')}/facts"
    upsert_facts_table(spark, table, ev.usage_facts(e.evidence.where(older)))
    return upsert_facts_table(spark, table, ev.usage_facts(e.evidence.where(~older)))


def audit_rollup_run(spark: SparkSession, source_dir: str, run_ts: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Builds and writes all reports under a run stamp; returns one row per dataset.

    All runs of a session share one folder, so a stamp that already has output is refused.
    """
    stamp = run_ts or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return run_audit(spark, _estate(spark, source_dir), f"{checkpoint_dir(spark)}/audit-runs", stamp, fmt)
