"""Order- and blob-dependent queries, compared with row-by-row Python versions."""

import json

import pytest

import brute
from compare import _norm, diff, spark_rows
from estate_audit import jobs


@pytest.fixture(scope="module")
def estates():
    return {}


def brute_estate(estates, folder):
    if folder not in estates:
        estates[folder] = brute.Estate(folder)
    return estates[folder]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def expected_rows(rows, cols):
    if rows and isinstance(rows[0], dict):
        return _sorted([tuple(_norm(r.get(c)) for c in cols) for r in rows])
    return _sorted([tuple(_norm(x) for x in r) for r in rows])


CASES = {
    "dedupe_installed_databases": (jobs.dedupe_installed_databases, lambda b: b.dedupe_installed()),
    "database_details_report": (jobs.database_details_report, lambda b: b.database_details()),
    "ordered_database_details": (jobs.ordered_database_details, lambda b: b.ordered_details()),
    "vm_blob_fields": (jobs.vm_blob_fields,
                       lambda b: [dict(device_name=r["device_name"], **b.blob_fields(r)) for r in b.vms]),
    "virtual_devices_report": (jobs.virtual_devices_report, lambda b: b.vm_report()),
    "all_vms_report": (jobs.all_vms_report, lambda b: b.vm_report(allowed=False)),
    "virtual_devices_report_from_all_devices": (jobs.virtual_devices_report_from_all_devices,
                                                lambda b: b.vm_report(source="all_devices")),
    "first_host_specs": (jobs.first_host_specs,
                         lambda b: [dict(physical_device=k, **v) for k, v in b.first_specs().items()]),
    "vmware_host_repair": (jobs.vmware_host_repair, lambda b: [b.repair(r) for r in b.hosts]),
    "hosts_report": (jobs.hosts_report, lambda b: b.hosts_report()),
    "hosts_report_auto_source": (jobs.hosts_report_auto_source, lambda b: b.hosts_report()),
    "declared_hosts_report": (jobs.declared_hosts_report, lambda b: b.declared_hosts_report()),
    "cluster_specs": (jobs.cluster_specs, lambda b: list(b.cluster_specs().values())),
    "clusters_report": (jobs.clusters_report, lambda b: b.clusters_report()),
    "estate_placement": (jobs.estate_placement, lambda b: b.placement_rows()),
    "host_thread_sums": (jobs.host_thread_sums, lambda b: b.thread_sums()),
    "host_core_factor": (jobs.host_core_factor, lambda b: b.core_factors()),
    "hosts_outside_cluster_export": (jobs.hosts_outside_cluster_export, lambda b: b.outside_clusters()),
    "duplicate_host_specs": (jobs.duplicate_host_specs, lambda b: b.duplicate_specs()),
    "declared_host_specs": (jobs.declared_host_specs, lambda b: b.declared_host_specs()),
    "option_usage_counts": (jobs.option_usage_counts, lambda b: b.usage_counts()),
    "database_option_matrix": (jobs.database_option_matrix, lambda b: b.matrix()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force(spark, folder, estates, name):
    job, build = CASES[name]
    cols, got = spark_rows(job(spark, folder))
    expected = expected_rows(build(brute_estate(estates, folder)), cols)
    assert got == expected, diff(expected, got)


def _json_text(v):
    if v and v[:1] in "[{":
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def test_raw_data_key_values(spark, folder, estates):
    _, got = spark_rows(jobs.raw_data_key_values(spark, folder))
    got = sorted(((s, d, k, _json_text(v)) for s, d, k, v in got), key=repr)
    expected = sorted(((s, d, k, _json_text(v)) for s, d, k, v in brute_estate(estates, folder).key_values()),
                      key=repr)
    assert got == expected, diff(expected, got)


def test_literal_blob_recovery(spark, folder, estates):
    rows = jobs.literal_blob_recovery(spark, folder).collect()
    got = sorted(((r.source, r.device_name, r.raw_data, json.dumps(json.loads(r.json), sort_keys=True))
                  for r in rows), key=repr)
    expected = sorted(((s, d, raw, json.dumps(v, sort_keys=True))
                       for s, d, raw, v in brute_estate(estates, folder).literal_blobs()), key=repr)
    assert got == expected, diff(expected, got)


def test_cluster_option_rollup_is_max_over_hosts(spark, folder):
    hosts = {(r.physical_device, r.option): r.rank for r in jobs.host_option_rollup(spark, folder).collect()}
    specs = {r.physical_device: r.cluster_name for r in jobs.first_host_specs(spark, folder).collect()}
    expected = {}
    for (host, option), rank in hosts.items():
        cluster = specs.get(host)
        if cluster:
            expected[(cluster, option)] = max(expected.get((cluster, option), 0), rank)
    got = {(r.cluster_name, r.option): r.rank for r in jobs.cluster_option_rollup(spark, folder).collect()}
    assert got == expected


def test_approx_device_counts_within_five_percent(spark, folder, estates):
    b = brute_estate(estates, folder)
    exact = {}
    for r in b.ev:
        opt, dev = brute.key(r["option_name"]), brute.key(r["device_name"])
        if brute.present(opt):
            exact.setdefault(opt, set())
            if brute.present(dev) and brute.rank_of(r["result"]) >= 1:
                exact[opt].add(dev)
    got = {r.option: r.devices_estimate for r in jobs.approx_option_device_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for opt, devices in exact.items():
        assert abs(got[opt] - len(devices)) <= 0.05 * len(devices), opt
