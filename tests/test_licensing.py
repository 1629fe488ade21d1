"""Licence findings, compared with row-by-row versions and on small estates made up for the tests."""

import datetime
import re
from collections import defaultdict

import pytest

import brute
from compare import diff, spark_rows
from estate_audit import jobs
from estate_audit.plans import licensing

DAY = datetime.timedelta(days=1)
RANK = {symbol: rank for rank, symbol in brute.SYMBOLS.items()}


def hosts_of(estate):
    hosts = defaultdict(set)
    for vm in estate.vms:
        if vm["device_name"] is not None and brute.present(vm["physical_host"]):
            hosts[vm["device_name"]].add(vm["physical_host"])
    return hosts


def host_ranks(estate, without=None):
    ranks = defaultdict(int)
    hosts = hosts_of(estate)
    for (device, option), rank in estate.vm_facts().items():
        for host in hosts[device] if device != without else ():
            ranks[host, option] = max(ranks[host, option], rank)
    return ranks


def licensable_hosts(estate):
    hosts, specs, nodes = hosts_of(estate), estate.first_specs(), defaultdict(set)
    for row in estate.db:
        nodes[row["device_name"], row["database_name"]] |= {brute.WS.sub("", n) for n in (row["rac_hosts"] or "").split(",")}
    found = [(option, host, "runs", rank) for (host, option), rank in host_ranks(estate).items() if rank]
    for (device, database, option), rank in estate.db_symbols().items():
        found += [(option, host, "partner", rank) for node in nodes[device, database] if rank for host in hosts[node]]
    clusters = defaultdict(int)
    for option, host, _, rank in found:
        cluster = specs.get(host, {}).get("cluster_name")
        if cluster:
            clusters[option, cluster] = max(clusters[option, cluster], rank)
    found += [(o, host, "cluster", rank) for (o, c), rank in clusters.items() for host, s in specs.items() if s["cluster_name"] == c]
    best = defaultdict(list)
    for option, host, reach, rank in found:
        best[option, host].append((rank, reach))
    columns = ("cluster_name", "total_number_of_processors", "total_number_of_cores", "oracle_core_factor")
    for (option, host), ways in best.items():
        reach = next(r for r in ("runs", "partner", "cluster") if r in {way[1] for way in ways})
        yield (option, host, reach, brute.SYMBOLS[max(ways)[0]], *(specs.get(host, {}).get(c) for c in columns))


def day_of(text):
    for pattern, form in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d\d-[A-Za-z]{3}-\d\d", "%d-%b-%y")):
        if text and re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.datetime.strptime(text, form).date()
            except ValueError:
                return None


def option_use_timeline(estate):
    pairs, hosts, specs = defaultdict(set), hosts_of(estate), estate.first_specs()
    for row in estate.db:
        if row["device_name"] is not None and row["database_name"] is not None:
            pairs[brute.key(row["device_name"]), brute.key(row["database_name"])].add((row["device_name"], row["database_name"]))
    used = defaultdict(set)
    for row in estate.ev:
        key = [brute.key(row[c]) for c in ("device_name", "database_name", "option_name")]
        days = [d for d in (day_of(row["first_usage_date"]), day_of(row["last_usage_date"])) if d]
        if days and all(map(brute.present, key)) and brute.rank_of(row["result"]):
            for n in range((max(days) - min(days)).days + 1):
                used[key[2], min(days) + n * DAY] |= pairs[key[0], key[1]]
    figures = {}
    for (option, day), databases in used.items():
        on = {host for device, _ in databases for host in hosts[device]}
        if databases:
            figures[option, day] = len(databases), len(on), sum(specs.get(h, {}).get("total_number_of_cores") or 0 for h in on)
    for (option, day), figure in figures.items():
        if figures.get((option, day - DAY)) != figure:
            last = day
            while figures.get((option, last + DAY)) == figure:
                last += DAY
            yield (option, day, last, *figure)


def lost_usage_recovery(estate):
    installed = {(brute.key(r["device_name"]), brute.key(r["database_name"])) for r in estate.db}
    owners, lost = defaultdict(set), []
    for row in estate.ev:
        key = brute.key(row["device_name"]), brute.key(row["database_name"])
        if all(map(brute.present, key)) and key in installed:
            owners[row["dbid"]].add(key)
        else:
            lost.append(row)
    ranks, facts = defaultdict(list), estate.facts()
    for row in lost:
        option, rank = brute.key(row["option_name"]), brute.rank_of(row["result"])
        if rank and brute.present(option) and row["dbid"] not in (None, "", "nan", "0"):
            found = owners[row["dbid"]]
            if len(found) > 1:
                found = {k for k in found if k[0] == (brute.key(row["host_name"]) or "").split(".")[0]}
            if len(found) == 1:
                ranks[(*min(found), option)].append(rank)
    for key, found in ranks.items():
        now = facts.get(key, 0)
        yield (*key, len(found), brute.SYMBOLS[now], brute.SYMBOLS[max(now, *found)])


def vm_removal_effect(estate):
    specs, clusters = estate.first_specs(), estate.cluster_specs()
    places = [(h, s["cluster_name"]) for h, s in specs.items()]

    def levels(without=None):
        ranks = host_ranks(estate, without)
        by_cluster = estate.cluster_facts(places, ranks)
        return {("host", *k): r for k, r in ranks.items()} | {("cluster", *k): r for k, r in by_cluster.items()}

    now = levels()
    for vm in {device for device, _ in estate.vm_facts()} & set(hosts_of(estate)):
        then = levels(vm)
        for (level, name, option), rank in now.items():
            left = then.get((level, name, option), 0)
            if left < rank:
                cores = (specs if level == "host" else clusters).get(name, {}).get("total_number_of_cores")
                yield vm, level, name, option, brute.SYMBOLS[rank], brute.SYMBOLS[left], 0 if left else cores


@pytest.mark.parametrize("expected", [licensable_hosts, option_use_timeline, lost_usage_recovery, vm_removal_effect])
def test_matches_brute_force(spark, folder, expected):
    estate = brute.Estate(folder)
    facts = estate.vm_facts()
    estate.vm_facts = lambda: facts
    _, got = spark_rows(getattr(jobs, expected.__name__)(spark, folder))
    wanted = sorted(expected(estate), key=lambda r: tuple((x is None, repr(x)) for x in r))
    assert got == wanted and got, diff(wanted, got)


def test_laws_of_licences(spark, folder):
    clusters = defaultdict(set)
    for row in jobs.licensable_hosts(spark, folder).collect():
        if row.cluster_name:
            clusters[row.option, row.cluster_name].add(row.symbol)
    assert clusters and all(len(symbols) == 1 for symbols in clusters.values())
    assert all(RANK[r.symbol_recovered] >= RANK[r.symbol_now] for r in jobs.lost_usage_recovery(spark, folder).collect())


def test_days_that_touch_are_one_run(spark):
    days = [(1, 3), (4, 5), (2, 2), (7, 9), (8, 8), (7, 7)]
    rows = [("k", datetime.date(2024, 1, a), datetime.date(2024, 1, b)) for a, b in days]
    got = licensing.unbroken(spark.createDataFrame(rows, "key string, first_day date, last_day date"), "key").collect()
    assert {(r.first_day.day, r.last_day.day) for r in got} == {(1, 5), (7, 9)}
