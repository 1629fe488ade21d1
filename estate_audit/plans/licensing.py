"""What the usage levels mean for licences: which hosts need one, since when, and which
moves or missing links would change that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from estate_audit.functions.dates import sample_day
from estate_audit.functions.keys import normalize_key, present, strip_outer_whitespace
from estate_audit.functions.usage import rank_symbol
from estate_audit.plans.databases import PAIR, installed_keys
from estate_audit.plans.evidence import FACT_KEYS, KEYS, keyed_where_present, usable_dbid, usable_dbids, with_keys

#: How an option reaches a host, the most direct way first.
REACHES = ("runs", "partner", "cluster")


def vm_placement(vms: DataFrame) -> DataFrame:
    """Distinct pairs of a device and the host that the VM inventory places it on."""
    placed = vms.where(F.col("device_name").isNotNull() & present("physical_host"))
    return placed.select("device_name", F.col("physical_host").alias("physical_device")).distinct()


def licensable_hosts(host_facts: DataFrame, db_symbols: DataFrame, installed: DataFrame, vms: DataFrame,
                     specs: DataFrame) -> DataFrame:
    """Every host that needs a licence for an option, and how the option reaches it.

    An option reaches the hosts that run it, the hosts of all nodes of a clustered database,
    and all other hosts in the clusters of these. ``specs`` is ``first_host_specs``.
    """
    def reached(rows: DataFrame, reach: str) -> DataFrame:
        return rows.select("option", "physical_device", "rank", F.lit(REACHES.index(reach)).alias("way"))

    def strongest(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("option", *keys).agg(F.max("rank").alias("rank"))

    nodes = installed.select(*PAIR, F.explode(F.split("rac_hosts", ",")).alias("node"))
    nodes = nodes.withColumn("node", strip_outer_whitespace("node")).where("node != ''").distinct()
    on_nodes = strongest(db_symbols.where("rank > 0").join(nodes, list(PAIR)), "node")
    partners = on_nodes.join(vm_placement(vms).withColumnRenamed("device_name", "node"), "node")
    direct = reached(host_facts.where("rank > 0 AND physical_device != ''"), "runs").union(reached(partners, "partner"))

    members = specs.where(present("cluster_name") & present("physical_device")).select("physical_device", "cluster_name")
    clusters = strongest(direct.join(members, "physical_device"), "cluster_name")
    hosts = direct.union(reached(clusters.join(members, "cluster_name"), "cluster")).groupBy("option", "physical_device").agg(
        F.max("rank").alias("rank"), F.min("way").alias("way"))
    sizes = ("cluster_name", "total_number_of_processors", "total_number_of_cores", "oracle_core_factor")
    return hosts.join(specs.select("physical_device", *sizes), "physical_device", "left").select(
        "option", "physical_device", F.element_at(F.array(*map(F.lit, REACHES)), F.col("way") + 1).alias("reach"),
        rank_symbol("rank").alias("symbol"), *sizes)


def unbroken(spans: DataFrame, *keys: str) -> DataFrame:
    """The spans of days of each key, merged where they overlap or touch.

    Spans with the same first day are combined before the shuffle, so a key has no more rows
    than there are days.
    """
    longest = spans.groupBy(*keys, "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy(*keys).orderBy("first_day")
    before = F.max("last_day").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = longest.withColumn("starts", F.coalesce(F.date_diff("first_day", before) > 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(earlier))
    return runs.groupBy(*keys, "run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("run")


def option_use_timeline(clean: DataFrame, installed: DataFrame, vms: DataFrame, specs: DataFrame) -> DataFrame:
    """When each option was in use, and on how many databases, hosts and cores at once.

    An evidence row puts its option in use from its first to its last usage day; with one
    valid date, on that day. Each row of the result is a run of days with the same figures.
    """
    days = sample_day(F.col("first_usage_date")), sample_day(F.col("last_usage_date"))
    used = keyed_where_present(clean, *FACT_KEYS).where("rank > 0").select(
        *KEYS, F.col("opt_key").alias("option"), F.least(*days).alias("first_day"), F.greatest(*days).alias("last_day"))
    use = unbroken(used.where("first_day IS NOT NULL"), *KEYS, "option")
    pairs = installed.where("device_name IS NOT NULL AND database_name IS NOT NULL").select(*PAIR).distinct()
    on_databases = use.join(installed_keys(pairs), list(KEYS))
    on_devices = on_databases.groupBy("option", "device_name", "first_day").agg(F.max("last_day").alias("last_day"))
    on_hosts = unbroken(on_devices.join(vm_placement(vms), "device_name"), "option", "physical_device")
    on_hosts = on_hosts.join(specs.select("physical_device", "total_number_of_cores"), "physical_device", "left")

    def changes(spans: DataFrame, databases: int, hosts: int, cores: Column) -> DataFrame:
        """What each span adds on its first day and takes away on the day after its last."""
        figures = {"databases": F.lit(databases), "hosts": F.lit(hosts), "total_number_of_cores": cores}
        ends = [F.struct(day.alias("first_day"), *((sign * figure).cast("long").alias(name) for name, figure in figures.items()))
                for day, sign in ((F.col("first_day"), 1), (F.date_add("last_day", 1), -1))]
        return spans.select("option", F.inline(F.array(*ends)))

    figures = ("databases", "hosts", "total_number_of_cores")
    changed = changes(on_databases, 1, 0, F.lit(0)).union(
        changes(on_hosts, 0, 1, F.coalesce("total_number_of_cores", F.lit(0))))
    by_day = changed.groupBy("option", "first_day").agg(*(F.sum(name).alias(name) for name in figures))
    in_order = Window.partitionBy("option").orderBy("first_day")
    at_once = by_day.select("option", "first_day", *(F.sum(name).over(in_order).alias(name) for name in figures))
    state = F.struct(*figures)
    new = at_once.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("NOT same")
    return new.withColumn("last_day", F.date_sub(F.lead("first_day").over(in_order), 1)).where("databases > 0").select(
        "option", "first_day", "last_day", *figures)


def lost_usage_recovery(clean: DataFrame, installed: DataFrame, facts: DataFrame) -> DataFrame:
    """Usage whose evidence names no installed database, given back by its database id.

    An id that matched evidence carries for one database points to it. If it does for
    several, the one on the device that the lost row's host name gives is meant; rows that
    still fit none or several stay lost. Lost rows and ids are counted before they meet, so
    an id that very many rows share costs no more than others.
    """
    known = installed_keys(installed).where(present("device_key") & present("db_key")).select(*KEYS).distinct()
    owners = usable_dbids(clean).join(known, list(KEYS), "left_semi")

    def only_one(*keys: str) -> DataFrame:
        found = owners.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct(*KEYS)).alias("owner"))
        return found.where("n = 1").drop("n")

    host = F.substring_index(normalize_key("host_name"), ".", 1)
    used = with_keys(clean.withColumn("dbid", usable_dbid())).where(present("opt_key") & (F.col("rank") > 0) & F.col("dbid").isNotNull())
    lost = used.withColumn("host", host).groupBy(*KEYS, "opt_key", "dbid", "host").agg(
        F.count("*").alias("rows"), F.max("rank").alias("rank")).join(known, list(KEYS), "left_anti")
    lost = lost.groupBy("opt_key", "dbid", "host").agg(F.sum("rows").alias("rows"), F.max("rank").alias("rank"))
    on_host = only_one("dbid", "device_key").select("dbid", F.col("device_key").alias("host"), F.col("owner").alias("on_host"))
    found = lost.join(only_one("dbid"), "dbid", "left").join(on_host, ["dbid", "host"], "left")
    found = found.withColumn("owner", F.coalesce("owner", "on_host")).where("owner IS NOT NULL")
    recovered = found.groupBy("owner.device_key", "owner.db_key", "opt_key").agg(
        F.sum("rows").alias("recovered_rows"), F.max("rank").alias("found"))
    now = facts.select(*FACT_KEYS, "rank")
    return recovered.join(now, list(FACT_KEYS), "left").select(
        *KEYS, F.col("opt_key").alias("option"), "recovered_rows", rank_symbol("rank").alias("symbol_now"),
        rank_symbol(F.greatest("rank", "found")).alias("symbol_recovered"))


def vm_removal_effect(vm_facts: DataFrame, placement: DataFrame, specs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Where moving one VM away would clear or lower an option, and the cores that this frees.

    ``placement`` holds distinct (virtual_device, physical_device) pairs, ``clusters`` is
    ``cluster_specs``. Only a VM that alone has the highest rank makes a difference; what
    remains is the next rank. VMs are counted per rank, so a group has five rows at most.
    """
    used = vm_facts.where("rank > 0").select("virtual_device", "option", "rank")
    members = specs.where(present("cluster_name")).select("physical_device", "cluster_name")

    def lowered(level: str, places: DataFrame, sizes: DataFrame) -> DataFrame:
        per_rank = used.join(places, "virtual_device").groupBy("name", "option", "rank").agg(
            F.count("*").alias("vms"), F.min("virtual_device").alias("virtual_device"))
        ranks = per_rank.groupBy("name", "option").agg(
            F.sort_array(F.collect_list(F.struct("rank", "vms", "virtual_device")), asc=False).alias("ranks"))
        top, left = F.col("ranks")[0], F.coalesce(F.get("ranks", F.lit(1))["rank"], F.lit(0))
        alone = ranks.where(top["vms"] == 1).select(
            top["virtual_device"].alias("virtual_device"), "name", "option", top["rank"].alias("rank"), left.alias("left"))
        return alone.join(sizes, "name", "left").select(
            "virtual_device", F.lit(level).alias("level"), "name", "option", rank_symbol("rank").alias("symbol"),
            rank_symbol("left").alias("symbol_without"),
            F.when(F.col("left") == 0, F.col("total_number_of_cores")).otherwise(0).cast("long").alias("cores_cleared"))

    in_clusters = placement.join(members, "physical_device").select("virtual_device", F.col("cluster_name").alias("name")).distinct()
    return lowered(
        "host", placement.withColumnRenamed("physical_device", "name"),
        specs.select(F.col("physical_device").alias("name"), "total_number_of_cores"),
    ).union(lowered(
        "cluster", in_clusters, clusters.select(F.col("cluster_name").alias("name"), "total_number_of_cores")))
