"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from compare import diff, duckdb_result, rows_of, spark_rows
from estate_audit import jobs
from estate_audit.plans import databases, evidence, findings, hosts, quality, vms

CASES = {
    "evidence_report": (jobs.evidence_report, evidence.EVIDENCE_REPORT_SQL),
    "evidence_ranked": (jobs.evidence_ranked, evidence.EVIDENCE_RANKED_SQL),
    "option_usage_facts": (jobs.option_usage_facts, evidence.OPTION_USAGE_FACTS_SQL),
    "evidence_result_vocabulary": (jobs.evidence_result_vocabulary, evidence.EVIDENCE_RESULT_VOCABULARY_SQL),
    "option_catalog": (jobs.option_catalog, evidence.OPTION_CATALOG_SQL),
    "distinct_database_dbids": (jobs.distinct_database_dbids, evidence.DISTINCT_DATABASE_DBIDS_SQL),
    "conflicting_dbids": (jobs.conflicting_dbids, evidence.CONFLICTING_DBIDS_SQL),
    "evidence_orphans": (jobs.evidence_orphans, evidence.EVIDENCE_ORPHANS_SQL),
    "database_devices": (jobs.database_devices, databases.DATABASE_DEVICES_SQL),
    "database_option_symbols": (jobs.database_option_symbols, databases.DATABASE_OPTION_SYMBOLS_SQL),
    "database_dbid_choice": (jobs.database_dbid_choice, databases.DATABASE_DBID_CHOICE_SQL),
    "database_vms": (jobs.database_vms, vms.DATABASE_VMS_SQL),
    "vm_option_rollup": (jobs.vm_option_rollup, vms.VM_OPTION_ROLLUP_SQL),
    "vm_sizing_coalesced": (jobs.vm_sizing_coalesced, vms.VM_SIZING_COALESCED_SQL),
    "unmapped_vms": (jobs.unmapped_vms, vms.UNMAPPED_VMS_SQL),
    "host_option_rollup": (jobs.host_option_rollup, hosts.HOST_OPTION_ROLLUP_SQL),
    "declared_vm_placement": (jobs.declared_vm_placement, hosts.DECLARED_VM_PLACEMENT_SQL),
    "declared_vm_counts": (jobs.declared_vm_counts, hosts.DECLARED_VM_COUNTS_SQL),
    "declared_host_option_rollup": (jobs.declared_host_option_rollup, hosts.DECLARED_HOST_OPTION_ROLLUP_SQL),
    "declared_unmapped_vms": (jobs.declared_unmapped_vms, hosts.DECLARED_UNMAPPED_VMS_SQL),
    "databases_without_vm": (jobs.databases_without_vm, quality.DATABASES_WITHOUT_VM_SQL),
    "vms_on_unknown_hosts": (jobs.vms_on_unknown_hosts, quality.VMS_ON_UNKNOWN_HOSTS_SQL),
    "declaration_conflicts": (jobs.declaration_conflicts, quality.DECLARATION_CONFLICTS_SQL),
    "declared_vs_inventory_hosts": (jobs.declared_vs_inventory_hosts, findings.DECLARED_VS_INVENTORY_HOSTS_SQL),
    "evidence_sample_freshness": (jobs.evidence_sample_freshness, findings.EVIDENCE_SAMPLE_FRESHNESS_SQL),
    "broken_name_links": (jobs.broken_name_links, findings.BROKEN_NAME_LINKS_SQL),
    "host_usage_trail": (jobs.host_usage_trail, findings.HOST_USAGE_TRAIL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    cols, got = spark_rows(job(spark, folder))
    expected = rows_of(duckdb_result(sql, folder), cols)
    assert got == expected, diff(expected, got)
