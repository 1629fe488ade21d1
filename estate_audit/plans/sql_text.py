"""SQL fragments for the DuckDB statements that state what a query returns."""

from __future__ import annotations

# Outer Unicode white space (as in ``functions.keys``), in RE2 syntax.
OUTER_WS = r"^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$"


def nan_null(col: str) -> str:
    return f"CASE WHEN {col} = 'nan' THEN NULL ELSE {col} END"


def key(col: str) -> str:
    """Normalized key of a raw name: lower-cased, outer white space removed."""
    return f"lower(regexp_replace({col}, '{OUTER_WS}', '', 'g'))"


def rank(col: str) -> str:
    return (f"CAST(CASE lower({col}) WHEN 'used' THEN 4 WHEN 'historical' THEN 3 WHEN 'cloned' THEN 2 "
            f"WHEN 'verify' THEN 1 ELSE 0 END AS INTEGER)")


def symbol(col: str) -> str:
    return f"CASE {col} WHEN 4 THEN '+' WHEN 3 THEN '~' WHEN 2 THEN '#' WHEN 1 THEN '^' ELSE '' END"


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '')"


EVIDENCE_COLUMNS = (
    "device_name", "database_name", "db_version", "option_name", "feature_name", "file_name", "result",
    "note", "dbid", "name", "version", "detected_usages", "total_samples", "currently_used",
    "first_usage_date", "last_usage_date", "feature_info", "last_sample_date", "last_sample_period",
    "sample_interval", "description", "host_name", "instance_name", "evidence",
)
NUMERIC_EVIDENCE = ("detected_usages", "total_samples")

# Evidence with exact "nan" nulled, as a subquery body.
CLEAN_EVIDENCE = "SELECT " + ", ".join(
    c if c in NUMERIC_EVIDENCE else f"{nan_null(c)} AS {c}" for c in EVIDENCE_COLUMNS
) + " FROM option_evidence"

# Ranked evidence keys (device_key, db_key, opt_key, rank) plus the cleaned columns.
KEYED_EVIDENCE = (
    f"SELECT *, {key('device_name')} AS device_key, {key('database_name')} AS db_key, "
    f"{key('option_name')} AS opt_key, {rank('result')} AS rank FROM ({CLEAN_EVIDENCE})"
)

# Facts: strongest rank per present (device_key, db_key, opt_key).
FACTS = (
    f"SELECT device_key, db_key, opt_key, CAST(max(rank) AS INTEGER) AS rank FROM ({KEYED_EVIDENCE}) "
    f"WHERE {present('device_key')} AND {present('db_key')} AND {present('opt_key')} "
    f"GROUP BY device_key, db_key, opt_key"
)

# Raw (device_name, database_name) pairs of installed databases with both names, and their keys.
DB_PAIRS = (
    f"SELECT DISTINCT device_name, database_name, {key('device_name')} AS device_key, "
    f"{key('database_name')} AS db_key FROM installed_databases "
    f"WHERE device_name IS NOT NULL AND database_name IS NOT NULL"
)

# Long database symbols: (device_name, database_name, option, rank).
DB_SYMBOLS = (
    f"SELECT p.device_name, p.database_name, f.opt_key AS option, f.rank "
    f"FROM ({DB_PAIRS}) p JOIN ({FACTS}) f ON p.device_key = f.device_key AND p.db_key = f.db_key"
)

# VM facts: highest rank per raw device name and option.
VM_FACTS = (
    f"SELECT device_name AS virtual_device, option, CAST(max(rank) AS INTEGER) AS rank "
    f"FROM ({DB_SYMBOLS}) GROUP BY device_name, option"
)

# Database VM rows of the VM inventory (exact device name match).
DATABASE_VMS = (
    "SELECT * FROM virtual_devices WHERE device_name IN "
    "(SELECT device_name FROM installed_databases WHERE device_name IS NOT NULL)"
)
