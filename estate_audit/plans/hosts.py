"""Host-level plans: repaired host specs, VM placement, roll-up and the Hosts report.

Two placement sources exist: the host export (VMs name their host) and the
hand-written declarations (used when no host export is usable).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from estate_audit import schemas
from estate_audit.functions.blobs import blob_has_key, blob_value, parse_raw_data
from estate_audit.functions.keys import present
from estate_audit.functions.numbers import usable_digits
from estate_audit.operators.columns import fill_blanks, select_names
from estate_audit.operators.options import attach_symbols, check_option_names, max_rank
from estate_audit.operators.rows import drop_order, first_per_key
from estate_audit.plans import sql_text

SPEC_COLUMNS = [c for c in schemas.PHYSICAL_HOSTS.fieldNames() if c != "raw_data"]
HOSTS_REPORT_COLUMNS = schemas.HOSTS_FIXED.fieldNames()
BLOB = "_blob"


def repair_vmware_hosts(hosts: DataFrame) -> DataFrame:
    """Repairs implausible VMware processor and core counts from the host blob.

    Step 1 (blob parses): counts of at most 1 take '# CPU' / '# Cores' (default 1;
    threads twice the cores); 'Cores per CPU' and 'ESX Version' are lifted when
    present; a null manufacturer takes a non-empty 'Vendor'. Step 2: a usable
    '# CPU', 'Cores per CPU' or '# Cores' replaces its count outright. Counts are
    usable only when made of digits. Other hypervisors pass unchanged.
    """
    df = hosts.withColumn(BLOB, parse_raw_data("raw_data"))
    vmware = F.coalesce(F.lower(F.col("virtualization_type")) == "vmware", F.lit(False))
    parsed = vmware & F.col(BLOB).isNotNull()
    cpu = usable_digits(blob_value(BLOB, schemas.HOST_CPU_KEY))
    cores = usable_digits(blob_value(BLOB, schemas.HOST_CORES_KEY))
    per_cpu = usable_digits(blob_value(BLOB, schemas.HOST_CORES_PER_CPU_KEY))
    esx = blob_value(BLOB, schemas.HOST_ESX_VERSION_KEY)
    vendor = blob_value(BLOB, schemas.HOST_VENDOR_KEY)

    procs1 = F.when(parsed & (F.col("total_number_of_processors") <= 1), F.coalesce(cpu, F.lit(1))) \
        .otherwise(F.col("total_number_of_processors"))
    cores1 = F.when(parsed & (F.col("total_number_of_cores") <= 1), F.coalesce(cores, F.lit(1))) \
        .otherwise(F.col("total_number_of_cores"))
    threads1 = F.when(parsed & (F.col("total_number_of_threads") <= 1), F.coalesce(cores, F.lit(1)) * 2) \
        .otherwise(F.col("total_number_of_threads"))
    per_cpu1 = F.when(parsed & blob_has_key(BLOB, schemas.HOST_CORES_PER_CPU_KEY), F.coalesce(per_cpu, F.lit(0))) \
        .otherwise(F.col("cores_per_cpu"))
    esx1 = F.when(parsed & blob_has_key(BLOB, schemas.HOST_ESX_VERSION_KEY), esx).otherwise(F.col("esx_version"))
    maker1 = F.when(parsed & F.col("manufacturer").isNull() & present(vendor), vendor) \
        .otherwise(F.col("manufacturer"))

    repaired = df.withColumns({
        "total_number_of_processors": F.when(vmware, F.coalesce(cpu, procs1)).otherwise(procs1).cast("long"),
        "cores_per_cpu": F.when(vmware, F.coalesce(per_cpu, per_cpu1)).otherwise(per_cpu1).cast("long"),
        "total_number_of_cores": F.when(vmware, F.coalesce(cores, cores1)).otherwise(cores1).cast("long"),
        "total_number_of_threads": threads1.cast("long"),
        "esx_version": esx1,
        "manufacturer": maker1,
    })
    return repaired.drop(BLOB, "raw_data")


def vmware_host_repair(hosts: DataFrame) -> DataFrame:
    return drop_order(repair_vmware_hosts(hosts)).select(*SPEC_COLUMNS)


def first_host_specs(hosts: DataFrame) -> DataFrame:
    """One repaired spec per host: its first row in table order."""
    named = hosts.where(F.col("device_name").isNotNull())
    first = drop_order(first_per_key(named, ["device_name"]))
    return repair_vmware_hosts(first).select(
        F.col("device_name").alias("physical_device"), *[c for c in SPEC_COLUMNS if c != "device_name"])


def inventory_placement(vm_rows: DataFrame) -> DataFrame:
    """Distinct (virtual_device, physical_device) pairs of VM rows naming a host."""
    return vm_rows.where(present("physical_device")).select("virtual_device", "physical_device").distinct()


def host_option_rollup(vm_facts: DataFrame, placement: DataFrame) -> DataFrame:
    """Highest rank per host and option over the VMs placed on it."""
    joined = vm_facts.join(placement, "virtual_device", "inner")
    return max_rank(joined.select("physical_device", "option", "rank"), ["physical_device"])


def host_vm_sizing(placed_rows: DataFrame) -> DataFrame:
    """Per host: sum of VM thread counts (null as 0) and the largest VM core factor."""
    return placed_rows.groupBy("physical_device").agg(
        F.sum(F.coalesce(F.col("lscpu_total_threads"), F.lit(0))).cast("long").alias("lscpu_total_threads"),
        F.max("oracle_core_factor").alias("_vm_core_factor"),
    )


def data_source(cluster: str = "cluster_name") -> F.Column:
    return F.when(F.col(cluster) == schemas.DECLARED_CLUSTER, F.lit("declared")).otherwise(F.lit("discovered"))


def _layout(hosts: DataFrame, host_facts: DataFrame, options: Sequence[str], has_sizing: bool) -> DataFrame:
    fixed = list(HOSTS_REPORT_COLUMNS) if has_sizing else [c for c in HOSTS_REPORT_COLUMNS if c != "lscpu_total_threads"] + [schemas.SIZING_NOTE]
    check_option_names(options, fixed)
    with_symbols = attach_symbols(hosts, "physical_device", host_facts, options)
    return fill_blanks(select_names(with_symbols, [*fixed, *options]))


def hosts_report(vm_report: DataFrame, specs: DataFrame, vm_facts: DataFrame, options: Sequence[str]) -> DataFrame:
    """Hosts report over the host export: one row per host running a listed VM.

    ``specs`` is ``first_host_specs``. Hosts with no spec row stay, with null
    hardware. Without any VM sizing column each host gets a ``sizing_note``.
    """
    has_sizing = "lscpu_total_threads" in vm_report.columns
    placed = vm_report.where(present("physical_device"))
    if has_sizing:
        sizing = host_vm_sizing(placed)
    else:
        sizing = placed.groupBy("physical_device").agg(F.max("oracle_core_factor").alias("_vm_core_factor")) \
            .withColumn(schemas.SIZING_NOTE, F.lit(schemas.NO_SIZING_NOTE))
    hosts = (
        sizing.join(specs, "physical_device", "left")
        .withColumn("oracle_core_factor", F.coalesce(F.col("oracle_core_factor"), F.col("_vm_core_factor")))
        .withColumn("data_source", data_source())
    )
    facts = host_option_rollup(vm_facts, inventory_placement(vm_report))
    return _layout(hosts, facts, options, has_sizing)


def host_clusters(vm_report: DataFrame, specs: DataFrame) -> DataFrame:
    """The Hosts report's hosts that have a spec, with the cluster it names."""
    hosts = vm_report.where(present("physical_device")).select("physical_device").distinct()
    return hosts.join(specs.select("physical_device", "cluster_name"), "physical_device")


def host_thread_sums(vm_report: DataFrame) -> DataFrame:
    return host_vm_sizing(vm_report.where(present("physical_device"))).select("physical_device", "lscpu_total_threads")


def host_core_factor(vm_report: DataFrame, specs: DataFrame) -> DataFrame:
    sizing = host_vm_sizing(vm_report.where(present("physical_device")))
    return sizing.join(specs.select("physical_device", "oracle_core_factor"), "physical_device", "left").select(
        "physical_device", F.coalesce("oracle_core_factor", "_vm_core_factor").alias("oracle_core_factor"))


# Declaration path -----------------------------------------------------------------

def declared_vm_placement(declarations: DataFrame) -> DataFrame:
    """Distinct exact (virtual_device, physical_device) pairs, both non-null."""
    return (
        declarations.where(F.col("virtual_device").isNotNull() & F.col("physical_device").isNotNull())
        .select("virtual_device", "physical_device").distinct()
    )


DECLARED_VM_PLACEMENT_SQL = """
SELECT DISTINCT virtual_device, physical_device FROM host_declarations
WHERE virtual_device IS NOT NULL AND physical_device IS NOT NULL
"""


def declared_vm_counts(declarations: DataFrame, listed_vms: DataFrame) -> DataFrame:
    """Distinct listed VMs per declared host. ``listed_vms`` has a ``virtual_device`` column."""
    pairs = declared_vm_placement(declarations).join(listed_vms.select("virtual_device").distinct(),
                                                     "virtual_device", "left_semi")
    return pairs.groupBy("physical_device").agg(F.count_distinct("virtual_device").alias("number_of_vms"))


def declared_host_specs(declarations: DataFrame) -> DataFrame:
    """Host specs from the first declaration row of each host, with the declared-path constants."""
    named = declarations.where(F.col("physical_device").isNotNull())
    first = drop_order(first_per_key(named, ["physical_device"]))
    return first.select(
        "physical_device",
        F.lit(schemas.DECLARED_VIRTUALIZATION_TYPE).alias("virtualization_type"),
        F.lit(schemas.DECLARED_CLUSTER).alias("cluster_name"),
        F.lit(schemas.DECLARED_OS_TYPE).alias("operating_system_type"),
        F.lit(schemas.DECLARED_ESX_VERSION).alias("esx_version"),
        "manufacturer", "model", "cpu_model", "total_number_of_processors", "cores_per_cpu",
        "total_number_of_cores",
    )


def declared_placement(vm_report: DataFrame, declarations: DataFrame) -> DataFrame:
    """VM report rows placed on their declared hosts, else on their own named host.

    A VM declared on two hosts yields a row for each; a repeated pair yields one.
    VMs with neither are left out.
    """
    declared = declared_vm_placement(declarations).withColumnRenamed("physical_device", "_declared_host")
    joined = vm_report.join(declared, "virtual_device", "left")
    host = F.coalesce(F.col("_declared_host"), F.when(present("physical_device"), F.col("physical_device")))
    return joined.withColumn("physical_device", host).where(F.col("physical_device").isNotNull()).drop("_declared_host")


def declared_host_option_rollup(vm_report: DataFrame, declarations: DataFrame, vm_facts: DataFrame) -> DataFrame:
    placement = declared_placement(vm_report, declarations).select("virtual_device", "physical_device").distinct()
    return host_option_rollup(vm_facts, placement)


def declared_hosts_report(vm_report: DataFrame, declarations: DataFrame, vm_facts: DataFrame,
                          options: Sequence[str]) -> DataFrame:
    """Hosts report placed by the hand-written declarations."""
    placed = declared_placement(vm_report, declarations)
    sizing = host_vm_sizing(placed)
    counts = declared_vm_counts(declarations, vm_report)
    hosts = (
        sizing.join(declared_host_specs(declarations), "physical_device", "left")
        .join(counts, "physical_device", "left")
        .withColumn("oracle_core_factor", F.col("_vm_core_factor"))
        .withColumn("data_source", data_source())
    )
    facts = host_option_rollup(vm_facts, placed.select("virtual_device", "physical_device").distinct())
    return _layout(hosts, facts, options, True)


def declared_unmapped_vms(vm_report: DataFrame, declarations: DataFrame) -> DataFrame:
    """VM report rows with neither a declared host nor one of their own."""
    declared = declared_vm_placement(declarations).select("virtual_device").distinct()
    return vm_report.join(declared, "virtual_device", "left_anti").where(~present("physical_device")) \
        .select("virtual_device")


HOST_OPTION_ROLLUP_SQL = f"""
WITH p AS (
  SELECT DISTINCT device_name AS virtual_device, physical_host AS physical_device
  FROM ({sql_text.DATABASE_VMS}) WHERE {sql_text.present('physical_host')}
)
SELECT p.physical_device, v.option, CAST(max(v.rank) AS INTEGER) AS rank,
  {sql_text.symbol('max(v.rank)')} AS symbol
FROM p JOIN ({sql_text.VM_FACTS}) v ON p.virtual_device = v.virtual_device
GROUP BY p.physical_device, v.option
"""

DECLARED_VM_COUNTS_SQL = f"""
SELECT physical_device, CAST(count(DISTINCT virtual_device) AS BIGINT) AS number_of_vms
FROM (SELECT DISTINCT virtual_device, physical_device FROM host_declarations
      WHERE virtual_device IS NOT NULL AND physical_device IS NOT NULL)
WHERE virtual_device IN (SELECT device_name FROM ({sql_text.DATABASE_VMS}))
GROUP BY physical_device
"""

DECLARED_HOST_OPTION_ROLLUP_SQL = f"""
WITH d AS (
  SELECT DISTINCT virtual_device, physical_device FROM host_declarations
  WHERE virtual_device IS NOT NULL AND physical_device IS NOT NULL
), vm AS (
  SELECT DISTINCT device_name AS virtual_device, physical_host FROM ({sql_text.DATABASE_VMS})
), p AS (
  SELECT DISTINCT vm.virtual_device, coalesce(d.physical_device,
    CASE WHEN {sql_text.present('vm.physical_host')} THEN vm.physical_host END) AS physical_device
  FROM vm LEFT JOIN d ON vm.virtual_device = d.virtual_device
)
SELECT p.physical_device, v.option, CAST(max(v.rank) AS INTEGER) AS rank,
  {sql_text.symbol('max(v.rank)')} AS symbol
FROM p JOIN ({sql_text.VM_FACTS}) v ON p.virtual_device = v.virtual_device
WHERE p.physical_device IS NOT NULL
GROUP BY p.physical_device, v.option
"""

DECLARED_UNMAPPED_VMS_SQL = f"""
SELECT device_name AS virtual_device FROM ({sql_text.DATABASE_VMS}) v
WHERE (physical_host IS NULL OR physical_host = '')
  AND NOT EXISTS (SELECT 1 FROM host_declarations d
                  WHERE d.virtual_device = v.device_name AND d.physical_device IS NOT NULL)
"""
