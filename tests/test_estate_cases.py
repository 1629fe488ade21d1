"""Small hand-built estates (all rows made up for the tests) through the reports."""

import json
import os

import pytest

from estate_audit import jobs, schemas
from estate_audit.operators.options import OptionNameClash
from estate_audit.plans import blobs, evidence, hosts, vms
from estate_audit.plans.estate import Estate


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ev_row(device, database, option, result, dbid=None):
    return dict(device_name=device, database_name=database, option_name=option, result=result, dbid=dbid)


EVIDENCE = [
    ev_row(" VM-A ", "Sales", "Partitioning", "verify"),
    ev_row("vm-a", "sales", "partitioning", "Historical", "11"),
    ev_row("vm-a", "hr", "Partitioning", "USED", "12"),
    ev_row("vm-a", "hr", "Tuning Pack", "cloned", "12"),
    ev_row("vm-b", "ops", "Tuning Pack", "historical", "22"),
    ev_row("vm-b", "ops", "Tuning Pack", "unknown", "21"),
    ev_row("vm-c", "dw", "Partitioning", "verify", "nan"),
    ev_row("vm-z", "gone", "Spatial", "used", "99"),
]
DATABASES = [dict(device_name=d, database_name=n) for d, n in
             [("vm-a", "sales"), ("vm-a", "hr"), ("vm-b", "ops"), ("vm-c", "dw"), ("vm-d", "lab")]]
VMS = [
    dict(device_name="vm-a", physical_host="host-1", lscpu_total_threads=4, total_number_of_cores=2),
    dict(device_name="vm-b", physical_host="host-1", lscpu_total_threads=None, total_number_of_cores=8),
    dict(device_name="vm-c", physical_host="host-2", lscpu_total_threads=2, total_number_of_cores=2),
    dict(device_name="vm-d", physical_host=None, lscpu_total_threads=2, total_number_of_cores=2),
    dict(device_name="vm-e", physical_host="host-3", lscpu_total_threads=16, total_number_of_cores=8),
]
HOSTS = [
    dict(device_name="host-1", virtualization_type="VMWare", cluster_name="cl-1", total_number_of_processors=1,
         total_number_of_cores=1,
         raw_data='{"# CPU": 2, "# Cores": 32, "Cores per CPU": 16, "Vendor": "Acme"}'),
    dict(device_name="host-2", virtualization_type="Xen", cluster_name="cl-1", total_number_of_processors=1,
         total_number_of_cores=1, raw_data='{"# CPU": 4}'),
    dict(device_name="host-3", virtualization_type="VMWare", cluster_name="cl-2", total_number_of_processors=2,
         total_number_of_cores=24, raw_data="junk"),
]
CLUSTERS = [
    dict(device_name="cl-1", total_number_of_cores=0, raw_data='{"NumCpuCores": 33, "HA Enabled": true}'),
    dict(device_name="cl-2", total_number_of_cores=24, raw_data="{'NumCpuCores': 99, 'HA Enabled': False}"),
]


@pytest.fixture(scope="module")
def estate(spark):
    return Estate(spark, {
        "option_evidence": frame(spark, schemas.EVIDENCE, EVIDENCE),
        "installed_databases": frame(spark, schemas.INSTALLED_DATABASES, DATABASES),
        "virtual_devices": frame(spark, schemas.VIRTUAL_DEVICES, VMS),
        "physical_hosts": frame(spark, schemas.PHYSICAL_HOSTS, HOSTS),
        "virtualization_clusters": frame(spark, schemas.VIRTUALIZATION_CLUSTERS, CLUSTERS),
    })


def by(rows, key):
    return {r[key] if isinstance(key, str) else tuple(r[k] for k in key): r for r in rows}


def test_hand_worked_estate_reports(estate):
    assert estate.options == ["partitioning", "spatial", "tuning pack"]
    assert estate.evidence.count() == 8
    assert estate.evidence.where("dbid IS NULL").count() == 2

    details = by([r.asDict() for r in estate.database_details.collect()], ("device_name", "database_name"))
    assert (details["vm-a", "sales"]["partitioning"], details["vm-a", "sales"]["dbid"]) == ("~", "11")
    assert (details["vm-a", "hr"]["partitioning"], details["vm-a", "hr"]["tuning pack"]) == ("+", "#")
    assert (details["vm-b", "ops"]["tuning pack"], details["vm-b", "ops"]["dbid"]) == ("~", "21")
    assert (details["vm-c", "dw"]["partitioning"], details["vm-c", "dw"]["dbid"]) == ("^", "")
    assert details["vm-d", "lab"]["dbid"] == "" and details["vm-d", "lab"]["partitioning"] == ""
    assert all(r["spatial"] == "" for r in details.values())

    vm = by([r.asDict() for r in estate.vm_report.collect()], "virtual_device")
    assert set(vm) == {"vm-a", "vm-b", "vm-c", "vm-d"}
    assert (vm["vm-a"]["partitioning"], vm["vm-a"]["tuning pack"], vm["vm-a"]["lscpu_total_threads"]) == ("+", "#", 4)
    assert (vm["vm-b"]["tuning pack"], vm["vm-b"]["lscpu_total_threads"]) == ("~", 8)
    assert (vm["vm-c"]["partitioning"], vm["vm-c"]["lscpu_total_threads"]) == ("^", 2)
    assert vm["vm-d"]["physical_device"] == ""

    hs = by([r.asDict() for r in estate.hosts_report.collect()], "physical_device")
    assert set(hs) == {"host-1", "host-2"}
    h1 = hs["host-1"]
    assert (h1["partitioning"], h1["tuning pack"]) == ("+", "~")
    assert (h1["total_number_of_processors"], h1["cores_per_cpu"], h1["total_number_of_cores"]) == (2, 16, 32)
    assert (h1["manufacturer"], h1["lscpu_total_threads"], h1["data_source"]) == ("Acme", 12, "discovered")
    h2 = hs["host-2"]
    assert (h2["partitioning"], h2["total_number_of_processors"], h2["total_number_of_cores"]) == ("^", 1, 1)
    assert h2["lscpu_total_threads"] == 2

    cl = by([r.asDict() for r in estate.clusters_report.collect()], "cluster_name")
    assert (cl["cl-1"]["partitioning"], cl["cl-1"]["tuning pack"]) == ("+", "~")
    assert (cl["cl-1"]["total_number_of_cores"], cl["cl-1"]["ha_enabled"]) == (33, True)
    assert (cl["cl-2"]["partitioning"], cl["cl-2"]["total_number_of_cores"], cl["cl-2"]["ha_enabled"]) == ("", 24, False)

    assert [r.virtual_device for r in estate.unmapped.collect()] == ["vm-d"]


def test_keys_ignore_case_and_unicode_padding(spark):
    # Made-up evidence rows padded with a tab and a no-break space.
    rows = [ev_row("\tVM-1 ", " DB ", " Opt\t", "USED"), ev_row("vm-1", "db", "opt", "verify")]
    facts = evidence.usage_facts(evidence.clean_evidence(frame(spark, schemas.EVIDENCE, rows))).collect()
    assert [(r.device_key, r.db_key, r.opt_key, r.rank, r.symbol) for r in facts] == [("vm-1", "db", "opt", 4, "+")]


def test_result_words_rank_zero_when_padded_or_blank(spark):
    rows = [ev_row("d", "b", f"o{i}", word) for i, word in enumerate([" used", "", None, "not used", "VERIFY"])]
    ranked = evidence.evidence_ranked(evidence.clean_evidence(frame(spark, schemas.EVIDENCE, rows)))
    assert {r.opt_key: r.rank for r in ranked.collect()} == {"o0": 0, "o1": 0, "o2": 0, "o3": 0, "o4": 1}


def test_only_exact_nan_is_nulled(spark):
    rows = [dict(device_name=v) for v in ("nan", "NaN", "banana", " nan")]
    report = evidence.evidence_report(frame(spark, schemas.EVIDENCE, rows))
    assert sorted((r.device_name or "<null>") for r in report.collect()) == [" nan", "<null>", "NaN", "banana"]


def test_unparseable_blobs_have_no_keys(spark):
    rows = [dict(device_name=f"vm{i}", raw_data=raw) for i, raw in
            enumerate(["[1, 2]", "junk", "", None, "{broken", '{"a": 1}', "{'b': None, 'c': [True]}"])]
    df = frame(spark, schemas.VIRTUAL_DEVICES, rows)
    kv = blobs.raw_data_key_values(blobs.blob_rows({"virtual_devices": df})).collect()
    assert sorted((r.device_name, r.key, r.value) for r in kv) == [
        ("vm5", "a", "1"), ("vm6", "b", None), ("vm6", "c", "[true]")]


def test_vmware_repair_rules(spark):
    rows = [
        dict(device_name="h1", virtualization_type="vmware", total_number_of_processors=4,
             total_number_of_cores=None, raw_data='{"# CPU": 2, "# Cores": "n/a"}'),
        dict(device_name="h2", virtualization_type="VMware", total_number_of_processors=1,
             total_number_of_cores=1, total_number_of_threads=1, raw_data='{"# CPU": "2.0", "# Cores": "-1"}'),
        dict(device_name="h3", virtualization_type="KVM", total_number_of_processors=1, raw_data='{"# CPU": 8}'),
    ]
    got = by([r.asDict() for r in hosts.vmware_host_repair(frame(spark, schemas.PHYSICAL_HOSTS, rows)).collect()],
             "device_name")
    assert (got["h1"]["total_number_of_processors"], got["h1"]["total_number_of_cores"]) == (2, None)
    assert (got["h2"]["total_number_of_processors"], got["h2"]["total_number_of_cores"],
            got["h2"]["total_number_of_threads"]) == (1, 1, 2)
    assert got["h3"]["total_number_of_processors"] == 1


def test_first_spec_row_wins(spark):
    rows = [dict(device_name="h", cpu_model="first"), dict(device_name="h", cpu_model="second")]
    specs = hosts.first_host_specs(frame(spark, schemas.PHYSICAL_HOSTS, rows)).collect()
    assert [r.cpu_model for r in specs] == ["first"]


def test_blob_fills_null_and_zero_only_with_a_value(spark):
    rows = [
        dict(device_name="a", lscpu_total_threads=0, raw_data='{"siblings": 2}'),
        dict(device_name="b", lscpu_total_threads=None, total_number_of_cores=None,
             raw_data='{"lscpu_total_threads": "6"}'),
        dict(device_name="c", lscpu_total_threads=0, raw_data='{"lscpu_total_threads": 12}'),
        dict(device_name="d", lscpu_total_threads=3, raw_data='{"lscpu_total_threads": 12}'),
    ]
    got = {r.device_name: r.lscpu_total_threads
           for r in vms.vm_blob_fields(frame(spark, schemas.VIRTUAL_DEVICES, rows)).collect()}
    assert got == {"a": 0, "b": 6, "c": 12, "d": 3}


def test_option_names_with_dots_and_clashes(spark):
    rows = [ev_row("vm-a", "db", "a.b", "used"), ev_row("vm-a", "db", "a b", "cloned")]
    e = Estate(spark, {
        "option_evidence": frame(spark, schemas.EVIDENCE, rows),
        "installed_databases": frame(spark, schemas.INSTALLED_DATABASES, [dict(device_name="vm-a", database_name="db")]),
        "virtual_devices": frame(spark, schemas.VIRTUAL_DEVICES, [dict(device_name="vm-a", physical_host="h")]),
    })
    row = e.vm_report.collect()[0].asDict()
    assert (row["a.b"], row["a b"]) == ("+", "#")
    clash = Estate(spark, e.exports, options=["model"])
    with pytest.raises(OptionNameClash):
        clash.vm_report


def test_database_name_case_does_not_select_vm(spark):
    e = Estate(spark, {
        "option_evidence": frame(spark, schemas.EVIDENCE, [ev_row("vm-a", "db", "opt", "used")]),
        "installed_databases": frame(spark, schemas.INSTALLED_DATABASES, [dict(device_name="VM-A", database_name="db")]),
        "virtual_devices": frame(spark, schemas.VIRTUAL_DEVICES, [dict(device_name="vm-a", physical_host="h")]),
    })
    assert e.vm_report.count() == 0
    assert e.database_details.collect()[0]["opt"] == "+"


def test_declared_path_counts_and_unmapped(spark):
    decl = [
        dict(virtual_device="vm-a", physical_device="host-x", cpu_model="first"),
        dict(virtual_device="vm-a", physical_device="host-x", cpu_model="second"),
        dict(virtual_device="vm-b", physical_device="host-x", cpu_model="third"),
        dict(virtual_device="vm-b", physical_device="host-y", cpu_model="fourth"),
    ]
    e = Estate(spark, {
        "option_evidence": frame(spark, schemas.EVIDENCE, [ev_row("vm-a", "db", "opt", "used"),
                                                           ev_row("vm-b", "db", "opt", "verify")]),
        "installed_databases": frame(spark, schemas.INSTALLED_DATABASES, [
            dict(device_name=d, database_name="db") for d in ("vm-a", "vm-b", "vm-c")]),
        "virtual_devices": frame(spark, schemas.VIRTUAL_DEVICES, [
            dict(device_name="vm-a", lscpu_total_threads=4), dict(device_name="vm-b", lscpu_total_threads=2),
            dict(device_name="vm-c")]),
        "host_declarations": frame(spark, schemas.HOST_DECLARATIONS, decl),
    })
    assert e.host_source == "fallback"
    got = by([r.asDict() for r in e.hosts_report_auto.collect()], "physical_device")
    assert set(got) == {"host-x", "host-y"}
    assert (got["host-x"]["number_of_vms"], got["host-x"]["cpu_model"], got["host-x"]["opt"]) == (2, "first", "+")
    assert (got["host-x"]["lscpu_total_threads"], got["host-x"]["data_source"]) == (6, "declared")
    assert (got["host-y"]["number_of_vms"], got["host-y"]["opt"], got["host-y"]["cluster_name"]) == (1, "^", "DECLARED")
    assert [r.virtual_device for r in e.unmapped.collect()] == ["vm-c"]


def write_json(path, rows):
    with open(path, "w") as f:
        json.dump(rows, f)


def test_missing_vm_sources_is_an_error(spark, tmp_path):
    write_json(tmp_path / "option_evidence.json", [ev_row("vm-a", "db", "Opt", "used")])
    write_json(tmp_path / "installed_databases.json", [dict(device_name="vm-a", database_name="db")])
    e = Estate.from_path(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        e.vm_report


def test_ordered_details_positions(spark, data_root):
    rows = jobs.ordered_database_details(spark, os.path.join(data_root, "sf0.01")).collect()
    positions = sorted(r.position for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    by_pos = sorted(rows, key=lambda r: r.position)
    seen_blank = False
    for r in by_pos:
        seen_blank = seen_blank or r.dbid == ""
        assert not (seen_blank and r.dbid != "")


def test_parquet_export_with_drifted_types(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from estate_audit.sources.exports import read_export
    # A made-up host export whose collector wrote counts as doubles and added a column.
    table = pa.table({"device_name": ["h1", "h2"], "total_number_of_cores": [16.0, None],
                      "collector": ["x", "y"]})
    pq.write_table(table, tmp_path / "physical_hosts.parquet")
    df = read_export(spark, str(tmp_path / "physical_hosts.parquet"), schemas.PHYSICAL_HOSTS)
    assert df.schema["total_number_of_cores"].dataType == schemas.PHYSICAL_HOSTS["total_number_of_cores"].dataType
    assert "collector" not in df.columns
    assert sorted((r.device_name, r.total_number_of_cores) for r in df.collect()) == [("h1", 16), ("h2", None)]


def test_json_export_with_nested_blob_objects(spark, tmp_path):
    # Made-up VM export rows: one blob as a nested object, one as a Python literal string.
    write_json(tmp_path / "virtual_devices.json", [
        {"device_name": "vm-1", "raw_data": {"cpu_speed": "2100 MHz", "siblings": "4", "lscpu_total_threads": 8}},
        {"device_name": "vm-2", "lscpu_total_threads": "0", "raw_data": "{'siblings': 2, 'hyper_threading': None}"},
    ])
    from estate_audit.sources.exports import read_export
    df = read_export(spark, str(tmp_path / "virtual_devices.json"), schemas.VIRTUAL_DEVICES)
    got = {r.device_name: r for r in vms.vm_blob_fields(df).collect()}
    assert (got["vm-1"].cpu_speed, got["vm-1"].siblings, got["vm-1"].lscpu_total_threads) == ("2100 MHz", 4, 8)
    assert (got["vm-2"].siblings, got["vm-2"].hyper_threading, got["vm-2"].lscpu_total_threads) == (2, None, 0)


def test_unreadable_parquet_host_export_falls_back(spark, tmp_path, data_root):
    import shutil

    src = os.path.join(data_root, "sf0.001")
    for name in ("option_evidence", "installed_databases", "virtual_devices", "host_declarations"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # A made-up broken export: the first bytes of a real file, cut off before its footer.
    with open(os.path.join(src, "physical_hosts.parquet"), "rb") as f:
        (tmp_path / "physical_hosts.parquet").write_bytes(f.read(500))
    e = Estate.from_path(spark, str(tmp_path))
    assert e.host_source == "fallback"
    assert e.hosts_report_auto.count() == e.declared_hosts_report.count() > 0


def test_existing_blob_field_columns_are_filled_by_the_rules(spark):
    from pyspark.sql import functions as F

    rows = [dict(device_name="a", raw_data='{"cpu_threads": 8, "cpu_speed": "2 GHz"}'),
            dict(device_name="b", raw_data='{"cpu_threads": 8}')]
    df = frame(spark, schemas.VIRTUAL_DEVICES, rows).withColumns({
        "cpu_threads": F.when(F.col("device_name") == "a", F.lit(0)).otherwise(F.lit(4)).cast("long"),
        "cpu_speed": F.lit("").cast("string"),
    })
    got = {r.device_name: (r.cpu_threads, r.cpu_speed) for r in vms.vm_blob_fields(df).collect()}
    assert got == {"a": (8, "2 GHz"), "b": (4, "")}


def test_literals_after_white_space_are_recovered(spark):
    from estate_audit.plans.blobs import literal_blob_recovery

    blobs = spark.createDataFrame(
        [("vms", "a", "\t{'x': None}"), ("vms", "b", "\n{'x': True}"), ("vms", "c", "[{'x': 1}]")],
        "source string, device_name string, raw_data string",
    )
    assert {r.device_name for r in literal_blob_recovery(blobs).collect()} == {"a", "b"}


def test_repeated_blob_keys_give_one_row(spark):
    from estate_audit.plans.blobs import raw_data_key_values

    blobs = spark.createDataFrame([("vms", "a", '{"x": 1, "x": 2, "y": null}')], "source string, device_name string, raw_data string")
    assert {(r.key, r.value) for r in raw_data_key_values(blobs).collect()} in ({("x", "1"), ("y", None)}, {("x", "2"), ("y", None)})
    assert raw_data_key_values(blobs).count() == 2


def test_text_around_a_json_object_leaves_no_keys(spark):
    from estate_audit.plans.blobs import raw_data_key_values

    texts = ['{"x": 1} trailing', '{"x": 1} {"y": 2}', '{"x": 1}}', '{"x": 1}, "y": 2', ' {"x": {"y": [1, 2]}}\n', "{'x': 1}"]
    blobs = spark.createDataFrame([("vms", str(i), t) for i, t in enumerate(texts)], "source string, device_name string, raw_data string")
    assert {(r.device_name, r.key, r.value) for r in raw_data_key_values(blobs).collect()} == {("4", "x", '{"y":[1,2]}'), ("5", "x", "1")}


def test_sizing_plans_need_no_evidence(spark, data_root):
    e = Estate.from_path(spark, os.path.join(data_root, "sf0.001"))
    names = ("installed_databases", "virtual_devices", "physical_hosts", "host_declarations")
    e = Estate(spark, {name: e.table(name) for name in names})
    assert hosts.host_thread_sums(e.listed_vms).count() > 0
    assert hosts.host_core_factor(e.listed_vms, e.host_specs).count() > 0
    assert e.unmapped.columns == ["virtual_device"]


def test_small_option_counts_are_estimated_closely(spark):
    # Made-up evidence: option n is used on 10 to 19 devices.
    rows = spark.range(4000).selectExpr("id AS n", "explode(sequence(1, 10 + int(id % 10))) AS d").selectExpr(
        "concat('device ', n, ' ', d) AS device_name", "'db' AS database_name", "concat('option ', n) AS option_name", "'used' AS result")
    counts = evidence.approx_option_device_counts(evidence.clean_evidence(rows)).collect()
    exact = {f"option {n}": 10 + n % 10 for n in range(4000)}
    assert len(counts) == 4000 and all(abs(r.devices_estimate - exact[r.option]) <= 0.05 * exact[r.option] for r in counts)


def test_hardware_exposure_sums_each_entity_once(spark):
    from estate_audit.plans.findings import option_hardware_exposure

    sizes = "string, total_number_of_processors long, total_number_of_cores long"
    facts = "string, option string, rank int, symbol string"
    got = option_hardware_exposure(
        spark.createDataFrame([("a", 2, 8, 0.5), ("b", None, 4, None), ("c", 1, 1, 1.0)], f"physical_device {sizes}, oracle_core_factor double"),
        spark.createDataFrame([("a", "x", 4, "+"), ("b", "x", 4, "+"), ("c", "x", 0, "")], f"physical_device {facts}"),
        spark.createDataFrame([("k", 9, None)], f"cluster_name {sizes}"),
        spark.createDataFrame([("k", "x", 4, "+"), ("gone", "x", 4, "+")], f"cluster_name {facts}"),
    )
    assert {tuple(r) for r in got.collect()} == {("host", "x", "+", 2, 2, 12, 4.0, 1), ("cluster", "x", "+", 1, 9, 0, None, 1)}
