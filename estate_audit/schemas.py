"""Declared schemas of the inventory exports and the fixed column blocks of the reports.

Every export column is nullable. Exports are read against these schemas, so an
absent column arrives as null and an undeclared one is dropped, unless a report
says it passes through.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 24 evidence columns, in the order of the Evidence report.
EVIDENCE = struct(
    ("device_name", S), ("database_name", S), ("db_version", S), ("option_name", S),
    ("feature_name", S), ("file_name", S), ("result", S), ("note", S), ("dbid", S),
    ("name", S), ("version", S), ("detected_usages", L), ("total_samples", L),
    ("currently_used", S), ("first_usage_date", S), ("last_usage_date", S),
    ("feature_info", S), ("last_sample_date", S), ("last_sample_period", S),
    ("sample_interval", S), ("description", S), ("host_name", S), ("instance_name", S),
    ("evidence", S),
)

INSTALLED_DATABASES = struct(
    ("device_name", S), ("database_name", S), ("product_name", S), ("product_edition", S),
    ("product_version", S), ("full_version", S), ("instance_status", S),
    ("goldengate_enabled", S), ("source", S), ("rac_hosts", S), ("rac_instances", S),
    ("rac_members_count", L),
)

VIRTUAL_DEVICES = struct(
    ("device_name", S), ("physical_host", S), ("virtualization_type", S), ("model", S),
    ("capped", B), ("operating_system_type", S), ("cpu_model", S), ("oracle_core_factor", D),
    ("number_of_virtual_processors", L), ("number_of_virtual_cores", L),
    ("number_of_virtual_threads", L), ("lscpu_total_threads", L), ("total_number_of_cores", L),
    ("domain", S), ("raw_data", S),
)

ALL_DEVICES = struct(
    ("capped", B), ("cpu_model", S), ("device_type", S), ("manufacturer", S), ("model", S),
    ("operating_system_caption", S), ("operating_system_type", S), ("oracle_core_factor", D),
    ("source", S), ("total_number_of_cores", L), ("total_number_of_processors", L),
    ("total_number_of_threads", L), ("virtualization_type", S), ("device_name", S),
)

PHYSICAL_HOSTS = struct(
    ("device_name", S), ("virtualization_type", S), ("cluster_name", S),
    ("operating_system_type", S), ("esx_version", S), ("total_number_of_processors", L),
    ("cores_per_cpu", L), ("total_number_of_cores", L), ("total_number_of_threads", L),
    ("cpu_model", S), ("oracle_core_factor", D), ("manufacturer", S), ("model", S),
    ("number_of_vms", L), ("raw_data", S),
)

VIRTUALIZATION_CLUSTERS = struct(
    ("device_name", S), ("number_of_cluster_members", L), ("total_number_of_processors", L),
    ("total_number_of_cores", L), ("total_number_of_threads", L), ("raw_data", S),
)

HOST_DECLARATIONS = struct(
    ("virtual_device", S), ("physical_device", S), ("manufacturer", S), ("model", S),
    ("cpu_model", S), ("total_number_of_processors", L), ("cores_per_cpu", L),
    ("total_number_of_cores", L),
)

# Export name -> declared schema. The names are also the default file stems.
EXPORTS: dict[str, T.StructType] = {
    "option_evidence": EVIDENCE,
    "installed_databases": INSTALLED_DATABASES,
    "virtual_devices": VIRTUAL_DEVICES,
    "all_devices": ALL_DEVICES,
    "physical_hosts": PHYSICAL_HOSTS,
    "virtualization_clusters": VIRTUALIZATION_CLUSTERS,
    "host_declarations": HOST_DECLARATIONS,
}

# Export name -> file name, without its suffix, that the exporter gives it.
EXPORTER_NAMES = {
    "option_evidence": "Options Usage Evidence",
    "installed_databases": "Oracle Databases Installed",
    "virtual_devices": "Virtual Devices",
    "all_devices": "All Devices",
    "physical_hosts": "Physical Hosts",
    "virtualization_clusters": "Virtualization Clusters",
    "host_declarations": "host_declaration_template",
}

# Header of the hand-written declaration CSV (trimmed, lower-cased) -> column.
DECLARATION_HEADERS = {
    "virtual device": "virtual_device",
    "physical host": "physical_device",
    "manufacturer": "manufacturer",
    "model": "model",
    "cpu model": "cpu_model",
    "# processors": "total_number_of_processors",
    "cores per cpu": "cores_per_cpu",
    "total cores": "total_number_of_cores",
}

# Fixed column blocks of the reports; option columns follow each block in name order.
DATABASE_DETAILS_FIXED = struct(
    ("device_name", S), ("dbid", S), ("database_name", S), ("product_edition", S),
    ("product_version", S), ("full_version", S), ("instance_status", S),
    ("goldengate_enabled", S), ("source", S), ("rac_hosts", S), ("rac_instances", S),
    ("rac_members_count", L),
)

VIRTUAL_DEVICES_FIXED = struct(
    ("physical_device", S), ("virtual_device", S), ("virtualization_type", S), ("model", S),
    ("capped", B), ("device_model", S), ("device_manufacturer", S), ("lscpu_hypervisor", S),
    ("hyper_threading", S), ("operating_system_type", S), ("operating_system_release", S),
    ("cpu_model", S), ("cpu_speed", S), ("lscpu_cores_per_socket", L),
    ("lscpu_threads_per_core", L), ("lscpu_total_threads", L),
    ("number_of_virtual_processors", L), ("oracle_core_factor", D),
)

HOSTS_FIXED = struct(
    ("cluster_name", S), ("physical_device", S), ("number_of_vms", L),
    ("operating_system_type", S), ("esx_version", S), ("manufacturer", S), ("model", S),
    ("cpu_model", S), ("total_number_of_processors", L), ("cores_per_cpu", L),
    ("total_number_of_cores", L), ("oracle_core_factor", D), ("data_source", S),
    ("lscpu_total_threads", L),
)

CLUSTERS_FIXED = struct(
    ("visdk_server", S), ("cluster_name", S), ("instance_uuid", S), ("number_of_hosts", L),
    ("admission_control_enabled", B), ("num_vmotions", L), ("ha_enabled", B),
    ("drs_enabled", B), ("overall_status", S), ("total_number_of_processors", L),
    ("total_number_of_cores", L),
)

# Blob keys of a VM's raw_data that fill the column of the same name.
VM_BLOB_TEXT_KEYS = (
    "operating_system_release", "cpu_speed", "hyper_threading", "device_model",
    "device_manufacturer", "lscpu_hypervisor",
)
VM_BLOB_INT_KEYS = (
    "cpu_threads", "siblings", "lscpu_total_threads", "lscpu_cores_per_socket",
    "lscpu_threads_per_core",
)

# Cluster raw_data key -> (column, type) filled from it.
CLUSTER_BLOB_KEYS: dict[str, tuple[str, T.DataType]] = {
    "VI SDK Server": ("visdk_server", S),
    "InstanceUUID": ("instance_uuid", S),
    "NumHosts": ("number_of_hosts", L),
    "AdmissionControlEnabled": ("admission_control_enabled", B),
    "Num Vmotions": ("num_vmotions", L),
    "HA Enabled": ("ha_enabled", B),
    "DRS enabled": ("drs_enabled", B),
    "OverallStatus": ("overall_status", S),
    "NumCpuCores": ("total_number_of_cores", L),
    "NumCpuThreads": ("total_number_of_threads", L),
    "Config status": ("config_status", S),
    "FailoverLevel": ("failover_level", L),
}

# Host raw_data keys used to repair VMware host specs.
HOST_CPU_KEY = "# CPU"
HOST_CORES_KEY = "# Cores"
HOST_CORES_PER_CPU_KEY = "Cores per CPU"
HOST_ESX_VERSION_KEY = "ESX Version"
HOST_VENDOR_KEY = "Vendor"

# Constants of host specs built from the hand-written declarations.
DECLARED_VIRTUALIZATION_TYPE = "declared"
DECLARED_CLUSTER = "DECLARED"
DECLARED_OS_TYPE = "unknown"
DECLARED_ESX_VERSION = "N/A"

# Export columns that tell a VM's size, directly or in the blob.
VM_SIZING_COLUMNS = ("lscpu_total_threads", "total_number_of_cores", "raw_data")

# Column of the Hosts report that stands in for the thread sum when VMs have no sizing.
SIZING_NOTE = "sizing_note"
NO_SIZING_NOTE = "NO VIRTUAL SIZING DATA FOUND"
