"""Findings for the auditor: the proof behind the reports' symbols, the hardware they stand
for, and where names, hosts or dates in the exports disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from estate_audit.functions.dates import sample_day
from estate_audit.functions.keys import normalize_key, present
from estate_audit.plans import sql_text
from estate_audit.plans.databases import PAIR, installed_keys
from estate_audit.plans.evidence import FACT_KEYS, KEYS, keyed_where_present, with_keys
from estate_audit.plans.hosts import HOST_OPTION_ROLLUP_SQL, declared_vm_placement


def declared_vs_inventory_hosts(db_vms: DataFrame, declarations: DataFrame) -> DataFrame:
    """Database VMs whose declared host differs from the host in the VM inventory."""
    inventory = db_vms.where(present("physical_host")).select(
        F.col("device_name").alias("virtual_device"), F.col("physical_host").alias("inventory_host")).distinct()
    declared = declared_vm_placement(declarations).where(present("physical_device")).select(
        "virtual_device", F.col("physical_device").alias("declared_host"))
    return declared.join(inventory, "virtual_device").where("declared_host != inventory_host")


DECLARED_VS_INVENTORY_HOSTS_SQL = f"""
SELECT DISTINCT d.virtual_device, d.physical_device AS declared_host, v.physical_host AS inventory_host
FROM host_declarations d JOIN ({sql_text.DATABASE_VMS}) v ON d.virtual_device = v.device_name
WHERE d.physical_device <> '' AND v.physical_host <> '' AND d.physical_device <> v.physical_host
"""


def evidence_sample_freshness(installed: DataFrame, clean: DataFrame) -> DataFrame:
    """Each installed database's latest sample day, and its distance from the newest sample.

    Evidence is reduced to one day per database key first; the newest day of all comes from
    those days.
    """
    days = with_keys(clean).select(*KEYS, sample_day(F.col("last_sample_date")).alias("day"))
    latest = days.groupBy(*KEYS).agg(F.max("day").alias("latest_sample_date"))
    newest = latest.agg(F.max("latest_sample_date")).scalar()
    known = latest.where(present("device_key") & present("db_key"))
    return installed_keys(installed.select(*PAIR).distinct()).join(known, list(KEYS), "left").select(
        *PAIR, "latest_sample_date", F.date_diff(newest, F.col("latest_sample_date")).alias("days_behind"))


EVIDENCE_SAMPLE_FRESHNESS_SQL = f"""
WITH e AS (
  SELECT device_key, db_key, CASE
    WHEN regexp_full_match(last_sample_date, '\\d{{4}}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
      THEN TRY_CAST(substr(last_sample_date, 1, 10) AS DATE)
    WHEN regexp_full_match(last_sample_date, '\\d\\d-[A-Za-z]{{3}}-\\d\\d')
      THEN CAST(try_strptime(substr(last_sample_date, 1, 7) || '20' || substr(last_sample_date, 8), '%d-%b-%Y') AS DATE)
    END AS day
  FROM ({sql_text.KEYED_EVIDENCE})
), k AS (
  SELECT device_key, db_key, max(day) AS day FROM e
  WHERE {sql_text.present('device_key')} AND {sql_text.present('db_key')} GROUP BY device_key, db_key
)
SELECT p.device_name, p.database_name, k.day AS latest_sample_date,
  CAST((SELECT max(day) FROM e) - k.day AS INTEGER) AS days_behind
FROM (SELECT DISTINCT device_name, database_name FROM installed_databases) p
LEFT JOIN k ON {sql_text.key('p.device_name')} = k.device_key AND {sql_text.key('p.database_name')} = k.db_key
"""


def broken_name_links(installed: DataFrame, vms: DataFrame, hosts: DataFrame, clusters: DataFrame,
                      declarations: DataFrame) -> DataFrame:
    """Names that miss their inventory only by case or outer white space, with the right name."""
    def broken(link: str, naming: DataFrame, column: str, inventory: DataFrame) -> DataFrame:
        names = naming.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        known = inventory.where(F.col("device_name").isNotNull()).select(
            F.col("device_name").alias("inventory_name")).distinct()
        missing = names.join(known.withColumnRenamed("inventory_name", "name"), "name", "left_anti")
        return (
            missing.withColumn("key", normalize_key("name")).where(present("key"))
            .join(known.withColumn("key", normalize_key("inventory_name")), "key")
            .select(F.lit(link).alias("link"), "name", "inventory_name", "rows")
        )

    return reduce(DataFrame.unionByName, [
        broken("database_vm", installed, "device_name", vms),
        broken("vm_host", vms, "physical_host", hosts),
        broken("host_cluster", hosts, "cluster_name", clusters),
        broken("declared_vm", declarations, "virtual_device", vms),
    ])


def _broken_sql(link: str, naming: str, column: str, inventory: str) -> str:
    return f"""
SELECT '{link}' AS link, n.name, i.device_name AS inventory_name, n.rows
FROM (SELECT {column} AS name, count(*) AS rows FROM {naming} GROUP BY {column}) n
JOIN (SELECT DISTINCT device_name FROM {inventory}) i ON {sql_text.key('n.name')} = {sql_text.key('i.device_name')}
WHERE {sql_text.key('n.name')} <> '' AND n.name NOT IN (SELECT device_name FROM {inventory} WHERE device_name IS NOT NULL)
"""


BROKEN_NAME_LINKS_SQL = " UNION ALL ".join([
    _broken_sql("database_vm", "installed_databases", "device_name", "virtual_devices"),
    _broken_sql("vm_host", "virtual_devices", "physical_host", "physical_hosts"),
    _broken_sql("host_cluster", "physical_hosts", "cluster_name", "virtualization_clusters"),
    _broken_sql("declared_vm", "host_declarations", "virtual_device", "virtual_devices"),
])


def host_usage_trail(clean: DataFrame, db_symbols: DataFrame, placement: DataFrame, host_facts: DataFrame) -> DataFrame:
    """The databases, evidence rows and features that give each host its usage levels.

    ``placement`` holds distinct (virtual_device, physical_device) pairs. Evidence is counted
    per key and rank before it meets the hosts.
    """
    levels = host_facts.where("rank > 0").join(placement, "physical_device")
    databases = db_symbols.select(F.col("device_name").alias("virtual_device"), "database_name", "option", "rank")
    trail = levels.join(databases, ["virtual_device", "option", "rank"]).withColumns({
        "device_key": normalize_key("virtual_device"),
        "db_key": normalize_key("database_name"),
        "opt_key": F.col("option"),
    })
    proof = keyed_where_present(clean, *FACT_KEYS).where("rank > 0").groupBy(*FACT_KEYS, "rank").agg(
        F.count(F.lit(1)).alias("evidence_rows"), F.array_sort(F.collect_set("feature_name")).alias("features"))
    return trail.join(proof, [*FACT_KEYS, "rank"]).select(
        "physical_device", "option", "virtual_device", "database_name", "symbol", "evidence_rows", "features")


HOST_USAGE_TRAIL_SQL = f"""
SELECT h.physical_device, h.option, s.device_name AS virtual_device, s.database_name, h.symbol, e.evidence_rows, e.features
FROM ({HOST_OPTION_ROLLUP_SQL}) h
JOIN (SELECT DISTINCT device_name, physical_host FROM ({sql_text.DATABASE_VMS})) p ON p.physical_host = h.physical_device
JOIN ({sql_text.DB_SYMBOLS}) s ON s.device_name = p.device_name AND s.option = h.option AND s.rank = h.rank
JOIN (
  SELECT device_key, db_key, opt_key, rank, count(*) AS evidence_rows,
    coalesce(list_sort(list(DISTINCT feature_name) FILTER (WHERE feature_name IS NOT NULL)), []) AS features
  FROM ({sql_text.KEYED_EVIDENCE}) GROUP BY device_key, db_key, opt_key, rank
) e ON e.device_key = {sql_text.key('s.device_name')} AND e.db_key = {sql_text.key('s.database_name')}
  AND e.opt_key = h.option AND e.rank = h.rank
WHERE h.rank > 0
"""


def option_hardware_exposure(hosts: DataFrame, host_facts: DataFrame, clusters: DataFrame,
                             cluster_facts: DataFrame) -> DataFrame:
    """How many hosts and clusters show each option at each symbol, and their size.

    ``hosts`` and ``clusters`` are the reports' rows; option columns aren't needed.
    """
    cores, factor = F.col("total_number_of_cores"), F.col("oracle_core_factor")

    def exposed(level: str, facts: DataFrame, entities: DataFrame, key: str, factored, sized) -> DataFrame:
        return (
            facts.where("rank > 0").select(key, "option", "symbol").join(entities, key)
            .groupBy(F.lit(level).alias("level"), "option", "symbol").agg(
                F.count(F.lit(1)).alias("entities"),
                F.coalesce(F.sum("total_number_of_processors"), F.lit(0)).alias("total_number_of_processors"),
                F.coalesce(F.sum("total_number_of_cores"), F.lit(0)).alias("total_number_of_cores"),
                factored.alias("factored_cores"),
                F.count_if(~sized).alias("unsized"),
            )
        )

    return exposed(
        "host", host_facts, hosts, "physical_device",
        F.sum(F.coalesce(cores * factor, F.lit(0.0))), cores.isNotNull() & factor.isNotNull(),
    ).unionByName(exposed(
        "cluster", cluster_facts, clusters, "cluster_name", F.lit(None).cast("double"), cores.isNotNull()))
