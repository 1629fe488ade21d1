"""One set of exports and the plans built over it.

``Estate`` holds the export DataFrames and builds each intermediate table once
(as a lazy plan), so the five reports share their evidence facts and roll-ups.
Whatever needs the option names, such as every report, reads evidence once: a summary
of it is written to the session's checkpoint folder, and all else starts from there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from estate_audit import schemas
from estate_audit.operators.columns import empty_report, fill_blanks
from estate_audit.operators.rows import drop_order
from estate_audit.plans import clusters as cl
from estate_audit.plans import databases as db
from estate_audit.plans import evidence as ev
from estate_audit.plans import hosts as ho
from estate_audit.plans import vms as vm
from estate_audit.sources.exports import (
    MissingExport, exported_any, load_exports, read_with_fallback, resolve_export,
)
from estate_audit.sources.work import written_table


class Estate:
    def __init__(self, spark: SparkSession, exports: Mapping[str, DataFrame],
                 options: Sequence[str] | None = None, host_source: str | None = None,
                 root: str | None = None):
        self.spark = spark
        self.exports = dict(exports)
        self._options = list(options) if options is not None else None
        self._host_source = host_source
        self._root = root
        self._looked_up: set[str] = set(self.exports)
        self._persisted_vms = False
        self._replaced: set[str] = set()

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, options: Sequence[str] | None = None) -> "Estate":
        """Exports under ``root`` (Parquet, JSON, JSON Lines or CSV), each read when first used.

        The host export is checked for malformed records when first needed; if it is
        missing or malformed the declarations stand in for it.
        """
        return cls(spark, {}, options, root=root)

    def replace(self, name: str, table: DataFrame) -> "Estate":
        """Puts another table in place of an export, before any plan has used it."""
        self._looked_up.add(name)
        self._replaced.add(name)
        self.exports[name] = table
        return self

    def _look_up(self, name: str) -> None:
        if name in self._looked_up or self._root is None:
            return
        self._looked_up.add(name)
        if name in ("physical_hosts", "host_declarations"):
            self._resolve_hosts()
            return
        found = load_exports(self.spark, self._root, {name: schemas.EXPORTS[name]})
        self.exports.update(found)

    def _resolve_hosts(self) -> None:
        self._looked_up.update({"physical_hosts", "host_declarations"})
        hosts_path = resolve_export(self.spark, self._root, "physical_hosts")
        decl_path = resolve_export(self.spark, self._root, "host_declarations")
        source, hosts = read_with_fallback(self.spark, hosts_path, schemas.PHYSICAL_HOSTS, decl_path)
        if source == "primary":
            self.exports["physical_hosts"] = hosts
            if decl_path:
                self.exports["host_declarations"] = load_exports(
                    self.spark, self._root, {"host_declarations": schemas.HOST_DECLARATIONS})["host_declarations"]
        elif source == "fallback":
            self.exports["host_declarations"] = hosts
        self._host_source = source

    def table(self, name: str) -> DataFrame:
        self._look_up(name)
        if name not in self.exports:
            raise MissingExport(f"export {name!r} is not available")
        return self.exports[name]

    def has(self, name: str) -> bool:
        self._look_up(name)
        return name in self.exports

    # Evidence ---------------------------------------------------------------------

    @cached_property
    def evidence(self) -> DataFrame:
        return ev.clean_evidence(self.table("option_evidence"))

    @cached_property
    def evidence_summary(self) -> DataFrame:
        return written_table(ev.evidence_summary(self.evidence), "evidence-summary")

    def summarize(self) -> "Estate":
        """Scans evidence now, so that plans built from here on start from its summary."""
        self.evidence_summary
        return self

    @property
    def summarized(self) -> bool:
        return "evidence_summary" in self.__dict__

    @cached_property
    def facts(self) -> DataFrame:
        return ev.facts_of_summary(self.evidence_summary) if self.summarized else ev.usage_facts(self.evidence)

    @cached_property
    def dbids(self) -> DataFrame:
        return ev.dbids_of_summary(self.evidence_summary) if self.summarized else ev.usable_dbids(self.evidence)

    @property
    def options(self) -> list[str]:
        if self._options is None:
            self._options = ev.option_names(self.evidence_summary)
        return self._options

    def persist_vm_report(self) -> "Estate":
        """Keeps the Virtual Devices report, which the Hosts, Clusters and unmapped-VM
        outputs all read, so VM blobs are parsed once per run."""
        self.vm_report = self.vm_report.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted_vms = True
        return self

    def unpersist(self) -> None:
        """Releases what ``persist_vm_report`` kept."""
        if self._persisted_vms:
            self.vm_report.unpersist()

    # Databases --------------------------------------------------------------------

    @cached_property
    def installed(self) -> DataFrame:
        return self.table("installed_databases")

    @cached_property
    def db_symbols(self) -> DataFrame:
        return db.database_option_symbols(self.installed, self.facts)

    @cached_property
    def database_details(self) -> DataFrame:
        return drop_order(self.ordered_details)

    @cached_property
    def ordered_details(self) -> DataFrame:
        """Database Details with the row-order columns of each database's first appearance."""
        options = self.options
        return db.database_details(self.installed, self.dbids, self.facts, options)

    # VMs --------------------------------------------------------------------------

    @cached_property
    def vm_facts(self) -> DataFrame:
        return vm.vm_option_rollup(self.db_symbols)

    @property
    def vm_source(self) -> str:
        """'virtual_devices' when the VM inventory exists, else 'all_devices', else an error."""
        for name in ("virtual_devices", "all_devices"):
            if self.has(name):
                return name
        raise MissingExport("neither the VM inventory nor the full device export is available")

    @cached_property
    def vm_rows(self) -> DataFrame:
        if self.vm_source == "virtual_devices":
            return vm.vm_rows_from_inventory(self.table("virtual_devices"))
        return vm.vm_rows_from_all_devices(self.table("all_devices"))

    @cached_property
    def vm_report(self) -> DataFrame:
        options = self.options
        return vm.virtual_devices_report(self.vm_rows, db.database_devices(self.installed), self.vm_facts, options)

    @property
    def listed_vms(self) -> DataFrame:
        """The rows of the Virtual Devices report for plans that need no option columns.

        Unless the report is persisted anyway, they are built without evidence.
        """
        if self._persisted_vms:
            return self.vm_report
        return fill_blanks(vm.hosting_databases(self.vm_rows, db.database_devices(self.installed)))

    # Hosts ------------------------------------------------------------------------

    @property
    def host_source(self) -> str:
        """'primary' (host export), 'fallback' (declarations) or 'none'."""
        if self._host_source is None and self._root is not None:
            self._resolve_hosts()
        if self._host_source is None:
            if self.has("physical_hosts"):
                self._host_source = "primary"
            elif self.has("host_declarations"):
                self._host_source = "fallback"
            else:
                self._host_source = "none"
        return self._host_source

    @cached_property
    def host_specs(self) -> DataFrame:
        return ho.first_host_specs(self.table("physical_hosts"))

    @cached_property
    def host_facts(self) -> DataFrame:
        return ho.host_option_rollup(self.vm_facts, ho.inventory_placement(self.listed_vms))

    @cached_property
    def hosts_report(self) -> DataFrame:
        vms = self.vm_report if self.has_vm_sizing else self.vm_report.drop("lscpu_total_threads")
        return ho.hosts_report(vms, self.host_specs, self.vm_facts, self.options)

    @property
    def has_vm_sizing(self) -> bool:
        """False if the VM export came without any column that tells a VM's size."""
        own, name = schemas.VM_SIZING_COLUMNS, self.vm_source
        if self._root is None or name in self._replaced:
            return any(c in own for c in self.table(name).columns)
        return exported_any(self.spark, resolve_export(self.spark, self._root, name), own)

    @cached_property
    def declared_hosts_report(self) -> DataFrame:
        return ho.declared_hosts_report(self.vm_report, self.table("host_declarations"), self.vm_facts,
                                        self.options)

    @cached_property
    def declared_host_facts(self) -> DataFrame:
        return ho.declared_host_option_rollup(self.listed_vms, self.table("host_declarations"), self.vm_facts)

    @cached_property
    def hosts_report_auto(self) -> DataFrame:
        """Hosts report from the host export, else the declarations, else empty with all columns."""
        if self.host_source == "primary":
            return self.hosts_report
        if self.host_source == "fallback":
            return self.declared_hosts_report
        return empty_report(self.spark, schemas.HOSTS_FIXED, self.options)

    @property
    def unmapped(self) -> DataFrame:
        if self.host_source == "fallback":
            return ho.declared_unmapped_vms(self.listed_vms, self.table("host_declarations"))
        return vm.unmapped_vms(self.listed_vms)

    # Clusters ---------------------------------------------------------------------

    @cached_property
    def cluster_specs(self) -> DataFrame:
        return cl.cluster_specs(self.table("virtualization_clusters"))

    def cluster_facts_for(self, hosts_report: DataFrame, host_facts: DataFrame) -> DataFrame:
        return cl.cluster_option_rollup(host_facts, hosts_report.select("physical_device", "cluster_name"))

    @cached_property
    def cluster_facts(self) -> DataFrame:
        return cl.cluster_option_rollup(self.host_facts, self.host_specs)

    @cached_property
    def clusters_report(self) -> DataFrame:
        options = self.options
        if not self.has("virtualization_clusters"):
            return empty_report(self.spark, schemas.CLUSTERS_FIXED, options)
        return cl.clusters_report(self.cluster_specs, self.cluster_facts, options)

    def clusters_report_for_hosts(self) -> DataFrame:
        """Clusters report over whichever host source the Hosts report used."""
        if not self.has("virtualization_clusters"):
            return empty_report(self.spark, schemas.CLUSTERS_FIXED, self.options)
        if self.host_source == "primary":
            return self.clusters_report
        if self.host_source == "fallback":
            facts = self.cluster_facts_for(self.declared_hosts_report, self.declared_host_facts)
        else:
            facts = self.spark.createDataFrame([], "cluster_name string, option string, rank int, symbol string")
        return cl.clusters_report(self.cluster_specs, facts, self.options)

    # All reports ------------------------------------------------------------------

    def reports(self, ordered: bool = False) -> dict[str, DataFrame]:
        """The five audit reports and the unmapped VMs, keyed by dataset name.

        With ``ordered`` the reports that have a row order are sorted for writing:
        Database Details with an id first, then by arrival; Hosts by name.
        """
        details, hosts = self.database_details, self.hosts_report_auto
        if ordered:
            details = db.sort_database_details(self.ordered_details)
            hosts = hosts.orderBy("physical_device")
        return {
            "evidence": ev.evidence_report(self.table("option_evidence")),
            "database_details": details,
            "virtual_devices": self.vm_report,
            "hosts": hosts,
            "clusters": self.clusters_report_for_hosts(),
            "unmapped_vms": self.unmapped,
        }
