"""Exports as collectors write them, on small made-up files: loading, loose numbers and blobs."""

import json

import pytest

from estate_audit import jobs, schemas
from estate_audit.functions.numbers import digits_to_int, integer_value, usable_digits
from estate_audit.plans.blobs import raw_data_key_values
from estate_audit.sources.exports import read_export, read_with_fallback

TEXTS = [" padded\t", "two\nlines\r\nand \"quotes\", 'both'", "", "nan", "ünïcode 漢字 😀", "back\\slash", None]


@pytest.fixture
def exports(tmp_path):
    """A folder under the exporter's own names, with one export elsewhere."""
    folder = tmp_path / "exports"
    folder.mkdir()
    evidence = [{"device_name": text, "database_name": "db", "detected_usages": i} for i, text in enumerate(TEXTS)]
    (folder / "Options Usage Evidence.json").write_text(json.dumps(evidence + evidence[:2]))
    hosts = [{"device_name": "h1", "total_number_of_cores": 8.0, "oracle_core_factor": 0.5},
             {"device_name": "h1", "total_number_of_cores": "16", "oracle_core_factor": None}]
    (folder / "Physical Hosts.json").write_text(json.dumps(hosts))
    vms = [{"device_name": "vm-1", "capped": True}, {"device_name": "vm-2", "capped": False}, {"device_name": None}]
    (tmp_path / "other.json").write_text(json.dumps(vms))
    declared = ('Virtual Device, Physical Host ,Manufacturer,Model,CPU Model,# Processors,Cores per CPU,Total Cores\n'
                '" vm-1","host ""A""\nsecond line",Dell,"",CPU,2,8.0,16\nvm-2,host-b,,,,,,\n')
    (folder / "host_declaration_template.csv").write_text(declared)
    return folder, tmp_path / "other.json"


def test_whole_numbers_survive_json_and_csv(spark, tmp_path):
    values = [8.0, "2.0", "1e3", 7, "9007199254740993", "2.5", -3.9, "n/a", "", None, True]
    want = [8, 2, 1000, 7, 9007199254740993, 2, -3, None, None, None, None]
    (tmp_path / "hosts.json").write_text(json.dumps([{"device_name": str(i), "number_of_vms": v} for i, v in enumerate(values)]))
    (tmp_path / "hosts.csv").write_text("device_name,number_of_vms\n" + "".join(f"{i},{'' if v is None else v}\n" for i, v in enumerate(values)))
    for file in ("hosts.json", "hosts.csv"):
        rows = read_export(spark, str(tmp_path / file), schemas.PHYSICAL_HOSTS).collect()
        assert {int(r.device_name): r.number_of_vms for r in rows} == dict(enumerate(want)), file


def test_bare_numbers_cost_no_second_read(spark, tmp_path, bytes_read):
    path = tmp_path / "hosts.json"
    path.write_text(json.dumps([{"device_name": f"h{i}", "number_of_vms": i, "oracle_core_factor": 0.5} for i in range(5000)]))
    before = bytes_read()
    hosts = read_export(spark, str(path), schemas.PHYSICAL_HOSTS).collect()
    assert bytes_read() - before < 3 * path.stat().st_size
    assert sum(r.number_of_vms for r in hosts) == sum(range(5000)) and {r.oracle_core_factor for r in hosts} == {0.5}


def test_hosts_report_counts_decimal_points(spark, tmp_path):
    """Collectors write counts as 8.0 where a column has gaps."""
    tables = {
        "Options Usage Evidence": [{"device_name": "vm", "database_name": "db", "option_name": "opt", "result": "used"}],
        "Oracle Databases Installed": [{"device_name": "vm", "database_name": "db"}],
        "Virtual Devices": [{"device_name": "vm", "physical_host": "h", "lscpu_total_threads": 8.0},
                            {"device_name": "vm", "physical_host": "h", "lscpu_total_threads": "1e1"}],
        "Physical Hosts": [{"device_name": "h", "total_number_of_cores": "2.0"}],
    }
    for name, rows in tables.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(rows))
    row, = jobs.hosts_report(spark, str(tmp_path)).collect()
    assert (row.lscpu_total_threads, row.total_number_of_cores, row.opt) == (18, 2, "+")


def test_only_json_and_python_literals_have_keys(spark):
    texts = ['{"a": 1}', "{'a': True, 'b': None}", '{"a": NaN}', '{"a": Infinity}', "{'a': true}", "{'a': null}", '{"a": True}', "{'a': NaN}"]
    blobs = spark.createDataFrame([("vms", str(i), t) for i, t in enumerate(texts)], "source string, device_name string, raw_data string")
    found = {(r.device_name, r.key, r.value) for r in raw_data_key_values(blobs).collect()}
    assert found == {("0", "a", "1"), ("1", "a", "true"), ("1", "b", None), ("6", "a", "true")}


def test_digits_end_where_the_value_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("\n12",), ("-1",), ("-1\n",)], "v string")
    got = rows.select(digits_to_int("v", 7), usable_digits("v"), integer_value("v")).collect()
    assert list(map(tuple, got)) == [(12, 12, 12), (7, None, None), (7, None, None), (7, None, -1), (7, None, None)]


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_hosts_get_a_note_if_vms_came_without_sizing(spark, tmp_path, fmt):
    tables = {
        "option_evidence": [{"device_name": "vm", "database_name": "db", "option_name": "opt", "result": "used"}],
        "installed_databases": [{"device_name": "vm", "database_name": "db"}],
        "virtual_devices": [{"device_name": "vm", "physical_host": "h"}],
        "physical_hosts": [{"device_name": "h", "cpu_model": "cpu"}],
    }
    for name, rows in tables.items():
        if fmt == "json":
            (tmp_path / f"{name}.json").write_text(json.dumps(rows))
        else:
            spark.createDataFrame(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    row, = jobs.hosts_report(spark, str(tmp_path)).collect()
    assert row.sizing_note == schemas.NO_SIZING_NOTE and "lscpu_total_threads" not in row and row.opt == "+"


def test_a_damaged_file_among_others_falls_back(spark, tmp_path):
    hosts = spark.createDataFrame([(f"h{i}",) for i in range(40)], "device_name string")
    hosts.repartition(4).write.parquet(f"{tmp_path}/physical_hosts.parquet")
    spark.createDataFrame([("vm", "h")], "virtual_device string, physical_device string").write.parquet(f"{tmp_path}/host_declarations.parquet")
    paths = f"{tmp_path}/physical_hosts.parquet", f"{tmp_path}/host_declarations.parquet"
    assert read_with_fallback(spark, paths[0], schemas.PHYSICAL_HOSTS, paths[1])[0] == "primary"
    last = sorted((tmp_path / "physical_hosts.parquet").glob("part-*"))[-1]
    (tmp_path / "physical_hosts.parquet" / f".{last.name}.crc").unlink()
    last.write_bytes(last.read_bytes()[:-30])
    source, table = read_with_fallback(spark, paths[0], schemas.PHYSICAL_HOSTS, paths[1])
    assert source == "fallback" and table.count() == 1
