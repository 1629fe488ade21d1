"""Plan shape: no Cartesian products, Python only for blob parsing, pushed-down scans."""

import os

import pytest

from estate_audit import jobs
from estate_audit.sources.work import written_table


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    "option_usage_facts", "database_details_report", "virtual_devices_report", "hosts_report",
    "declared_hosts_report", "clusters_report", "estate_placement", "option_usage_counts",
    "evidence_orphans", "ordered_database_details", "host_core_factor",
]


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_products(spark, sample, name):
    plan = physical(getattr(jobs, name)(spark, sample))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["option_usage_facts", "database_details_report", "evidence_report",
                                  "option_catalog", "conflicting_dbids"])
def test_evidence_plans_stay_in_the_jvm(spark, sample, name):
    plan = physical(getattr(jobs, name)(spark, sample))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_facts_scan_reads_only_the_key_columns(spark, sample):
    plan = physical(jobs.option_usage_facts(spark, sample))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("feature_info" not in line and "evidence:" not in line for line in read)


def test_first_row_per_host_limits_before_the_shuffle(spark, sample):
    plan = physical(jobs.first_host_specs(spark, sample))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("device", ["'hot'", "CAST(NULL AS STRING)"])
def test_joins_split_a_device_with_most_databases(spark, small_splits, device):
    from estate_audit.plans import evidence, quality

    # Made-up rows: two of three databases are on one device, or on none.
    name = f"if(id % 3 > 0, {device}, concat('device ', id)) AS device_name"
    installed = spark.range(0, 600000, 1, 8).selectExpr(name, "concat('database ', id) AS database_name")
    vms = spark.range(0, 600000, 6, 8).selectExpr("concat('device ', id) AS device_name", "'host' AS physical_host")
    specs = spark.createDataFrame([("host", "cluster")], "physical_device string, cluster_name string")
    clusters = spark.createDataFrame([("cluster",)], "device_name string")
    used = spark.range(0, 600000, 1, 8).selectExpr(
        name, "if(id % 3 > 0, 'database 1', concat('database ', id)) AS database_name", "concat('option ', id) AS option_name", "'used' AS result")
    for rows in (
        quality.databases_without_vm(installed, vms),
        quality.estate_placement(installed, vms, specs, clusters),
        evidence.evidence_orphans(evidence.clean_evidence(used), installed),
    ):
        rows.collect()
        assert "skew=true" in physical(rows)


@pytest.mark.parametrize("name", ["database_details_report", "virtual_devices_report", "hosts_report", "clusters_report"])
def test_reports_scan_evidence_once(spark, sample, monkeypatch, name):
    from estate_audit.plans import estate

    written = []
    monkeypatch.setattr(estate, "written_table", lambda table, label: written.append(label) or written_table(table, label))
    plan = physical(getattr(jobs, name)(spark, sample))
    assert written == ["evidence-summary"] and "option_evidence" not in plan
