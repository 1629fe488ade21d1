"""The command-line entry point, run in this process against the test session."""

import os

from estate_audit.__main__ import main, query_names


def test_query_names_cover_the_jobs():
    names = query_names()
    assert "hosts_report" in names and "audit_rollup_run" in names and "work_dir" not in names


def test_run_and_query_commands(spark, data_root, tmp_path, capsys):
    exports = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "reports")
    assert main(["run", "--exports", exports, "--out", out, "--stamp", "20270103_000000", "--format", "csv"]) == 0
    printed = dict(line.split("\t")[:2] for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"evidence", "database_details", "virtual_devices", "hosts", "clusters", "unmapped_vms"}
    hosts = spark.read.option("header", True).csv(os.path.join(out, "run_ts=20270103_000000", "hosts"))
    assert hosts.count() == int(printed["hosts"])

    target = str(tmp_path / "facts")
    assert main(["query", "option_usage_facts", "--exports", exports, "--out", target]) == 0
    name, rows = capsys.readouterr().out.strip().split("\t")
    assert name == "option_usage_facts" and spark.read.parquet(target).count() == int(rows)
