"""VM-level plans: database VMs, sizing, blob fields, roll-up and the Virtual Devices report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from estate_audit import schemas
from estate_audit.functions.blobs import blob_value, parse_raw_data
from estate_audit.functions.keys import present
from estate_audit.functions.numbers import fill_from_blob
from estate_audit.operators.columns import fill_blanks, qcol, select_names
from estate_audit.operators.options import attach_symbols, check_option_names, max_rank
from estate_audit.plans.databases import database_devices
from estate_audit.plans import sql_text

VM_REPORT_COLUMNS = schemas.VIRTUAL_DEVICES_FIXED.fieldNames() + ["domain"]
ALL_DEVICES_REPORT_COLUMNS = schemas.VIRTUAL_DEVICES_FIXED.fieldNames()
BLOB = "_blob"


def database_vms(vms: DataFrame, installed: DataFrame) -> DataFrame:
    """Inventory rows whose device_name exactly names a device hosting a database."""
    return vms.join(database_devices(installed), "device_name", "left_semi")


def vm_sizing_coalesced(vms: DataFrame | None, all_devices: DataFrame | None) -> DataFrame:
    """VM sizing from either device export, gaps filled from the total counts.

    ``lscpu_total_threads`` falls back to the total *core* count, ahead of any
    blob value, as the audit layout has always done.
    """
    parts = []
    if vms is not None:
        parts.append(vms.select(
            F.lit("virtual_devices").alias("source"), "device_name",
            "number_of_virtual_processors",
            F.coalesce("number_of_virtual_cores", "total_number_of_cores").alias("number_of_virtual_cores"),
            "number_of_virtual_threads",
            F.coalesce("lscpu_total_threads", "total_number_of_cores").alias("lscpu_total_threads"),
        ))
    if all_devices is not None:
        parts.append(all_devices.select(
            F.lit("all_devices").alias("source"), "device_name",
            F.col("total_number_of_processors").alias("number_of_virtual_processors"),
            F.col("total_number_of_cores").alias("number_of_virtual_cores"),
            F.col("total_number_of_threads").alias("number_of_virtual_threads"),
            F.col("total_number_of_cores").alias("lscpu_total_threads"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpack_vm_fields(vms: DataFrame) -> DataFrame:
    """Fills the eleven OS and CPU fields from same-named raw_data keys.

    A field's own value wins unless it is null, or 0 / '' while the blob has a
    usable value. ``lscpu_total_threads`` starts from its column, else the total
    core count. The blob is parsed once per row.
    """
    df = vms.withColumn(BLOB, parse_raw_data("raw_data"))
    fills = {}
    for key in schemas.VM_BLOB_TEXT_KEYS:
        start = qcol(key) if key in df.columns else F.lit(None).cast("string")
        fills[key] = fill_from_blob(start, blob_value(BLOB, key), T.StringType())
    for key in schemas.VM_BLOB_INT_KEYS:
        if key == "lscpu_total_threads":
            start = F.coalesce(F.col("lscpu_total_threads"), F.col("total_number_of_cores"))
        else:
            start = qcol(key) if key in df.columns else F.lit(None).cast("long")
        fills[key] = fill_from_blob(start, blob_value(BLOB, key), T.LongType())
    return df.withColumns(fills).drop(BLOB)


def vm_blob_fields(vms: DataFrame) -> DataFrame:
    keys = list(schemas.VM_BLOB_TEXT_KEYS) + list(schemas.VM_BLOB_INT_KEYS)
    return unpack_vm_fields(vms).select("device_name", *keys)


def vm_option_rollup(db_symbols: DataFrame) -> DataFrame:
    """Highest rank per raw device name and option over its databases."""
    return max_rank(db_symbols.select(F.col("device_name").alias("virtual_device"), "option", "rank"),
                    ["virtual_device"])


def vm_rows_from_inventory(vms: DataFrame) -> DataFrame:
    """Virtual Devices layout of VM inventory rows, hardware recovered from blobs."""
    u = unpack_vm_fields(vms)
    return u.select(
        F.col("physical_host").alias("physical_device"),
        F.col("device_name").alias("virtual_device"),
        "virtualization_type", "model", "capped", "device_model", "device_manufacturer",
        "lscpu_hypervisor", "hyper_threading", "operating_system_type", "operating_system_release",
        "cpu_model", "cpu_speed", "lscpu_cores_per_socket", "lscpu_threads_per_core",
        "lscpu_total_threads", "number_of_virtual_processors", "oracle_core_factor", "domain",
    )


def vm_rows_from_all_devices(devices: DataFrame) -> DataFrame:
    """Virtual Devices layout of full device export rows (no host column, no blob)."""
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    return devices.select(
        none_s.alias("physical_device"), F.col("device_name").alias("virtual_device"),
        "virtualization_type", "model", "capped",
        none_s.alias("device_model"), none_s.alias("device_manufacturer"),
        none_s.alias("lscpu_hypervisor"), none_s.alias("hyper_threading"),
        "operating_system_type", none_s.alias("operating_system_release"), "cpu_model",
        none_s.alias("cpu_speed"), none_l.alias("lscpu_cores_per_socket"),
        none_l.alias("lscpu_threads_per_core"),
        F.col("total_number_of_cores").alias("lscpu_total_threads"),
        F.col("total_number_of_processors").alias("number_of_virtual_processors"),
        "oracle_core_factor",
    )


def hosting_databases(vm_rows: DataFrame, devices: DataFrame) -> DataFrame:
    """VM rows whose exact name is among ``devices`` (one ``device_name`` column)."""
    return vm_rows.join(devices.select(F.col("device_name").alias("virtual_device")), "virtual_device", "left_semi")


def virtual_devices_report(vm_rows: DataFrame, allowed: DataFrame | None, vm_facts: DataFrame,
                           options: Sequence[str]) -> DataFrame:
    """Virtual Devices report from laid-out VM rows.

    ``allowed`` (one ``device_name`` column) keeps VMs hosting a database; ``None``
    keeps every VM.
    """
    fixed = [c for c in vm_rows.columns]
    check_option_names(options, fixed)
    rows = vm_rows if allowed is None else hosting_databases(vm_rows, allowed)
    with_symbols = attach_symbols(rows, "virtual_device", vm_facts, options)
    return fill_blanks(select_names(with_symbols, [*fixed, *options]))


def unmapped_vms(vm_report: DataFrame) -> DataFrame:
    """VM report rows naming no physical host."""
    return vm_report.where(~present("physical_device")).select("virtual_device")


DATABASE_VMS_SQL = sql_text.DATABASE_VMS

VM_OPTION_ROLLUP_SQL = f"""
SELECT virtual_device, option, rank, {sql_text.symbol('rank')} AS symbol FROM ({sql_text.VM_FACTS})
"""

VM_SIZING_COALESCED_SQL = """
SELECT 'virtual_devices' AS source, device_name, number_of_virtual_processors,
  coalesce(number_of_virtual_cores, total_number_of_cores) AS number_of_virtual_cores,
  number_of_virtual_threads,
  coalesce(lscpu_total_threads, total_number_of_cores) AS lscpu_total_threads
FROM virtual_devices
UNION ALL
SELECT 'all_devices', device_name, total_number_of_processors, total_number_of_cores,
  total_number_of_threads, total_number_of_cores
FROM all_devices
"""

UNMAPPED_VMS_SQL = f"""
SELECT device_name AS virtual_device FROM ({sql_text.DATABASE_VMS})
WHERE physical_host IS NULL OR physical_host = ''
"""
