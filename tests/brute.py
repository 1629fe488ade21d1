"""Row-by-row Python versions of the audit queries, used as test oracles.

They follow the query definitions literally, reading each export in file order
with pandas, and share no code with the library.
"""

from __future__ import annotations

import ast
import json
import re
from collections import defaultdict

import pandas as pd

WS_CLASS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WS = re.compile(f"^{WS_CLASS}+|{WS_CLASS}+$")
RANKS = {"used": 4, "historical": 3, "cloned": 2, "verify": 1}
SYMBOLS = {4: "+", 3: "~", 2: "#", 1: "^", 0: ""}


def load(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: clean_value(v) for k, v in rec.items()} for rec in df.to_dict("records")]


def clean_value(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def nan_null(v):
    return None if v == "nan" else v


def key(v):
    if v is None:
        return None
    return WS.sub("", v).lower()


def present(v):
    return v is not None and v != ""


def rank_of(result):
    return RANKS.get(result.lower(), 0) if isinstance(result, str) else 0


def parse_blob(text):
    if not isinstance(text, str):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return value if isinstance(value, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def digits(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int) and v >= 0:
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def as_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def fill(start, value, zero):
    if start is None:
        return value
    if type(start) is type(zero) and start == zero and value is not None:
        return value
    return start


class Estate:
    def __init__(self, folder: str):
        self.folder = folder
        self.ev = [{k: nan_null(v) for k, v in r.items()} for r in load(folder, "option_evidence")]
        self.db = load(folder, "installed_databases")
        self.vms = load(folder, "virtual_devices")
        self.alldev = load(folder, "all_devices")
        self.hosts = load(folder, "physical_hosts")
        self.clusters = load(folder, "virtualization_clusters")
        self.decl = load(folder, "host_declarations")

    # evidence -------------------------------------------------------------------
    def facts(self):
        out = {}
        for r in self.ev:
            k = (key(r["device_name"]), key(r["database_name"]), key(r["option_name"]))
            if all(present(x) for x in k):
                out[k] = max(out.get(k, 0), rank_of(r["result"]))
        return out

    def options(self):
        return sorted({key(r["option_name"]) for r in self.ev if present(key(r["option_name"]))})

    def dbid_choice(self):
        cands = defaultdict(set)
        for r in self.ev:
            dk, bk = key(r["device_name"]), key(r["database_name"])
            if dk is not None and bk is not None and r["dbid"] not in (None, "", "nan", "0"):
                cands[(dk, bk)].add(r["dbid"])
        return {k: min(v) for k, v in cands.items()}

    # databases ------------------------------------------------------------------
    def dedupe_installed(self):
        seen = {}
        for r in self.db:
            pair = (r["device_name"], r["database_name"])
            if pair not in seen:
                seen[pair] = {k: v for k, v in r.items() if k != "product_name"}
        return list(seen.values())

    def db_symbols(self):
        facts = self.facts()
        by_db = defaultdict(dict)
        for (dk, bk, ok), rk in facts.items():
            by_db[(dk, bk)][ok] = rk
        out = {}
        for r in self.db:
            if r["device_name"] is None or r["database_name"] is None:
                continue
            pair = (r["device_name"], r["database_name"])
            for ok, rk in by_db.get((key(pair[0]), key(pair[1])), {}).items():
                out[(pair[0], pair[1], ok)] = rk
        return out

    def database_details(self):
        opts, choice, facts = self.options(), self.dbid_choice(), self.facts()
        rows = []
        for r in self.dedupe_installed():
            dk, bk = key(r["device_name"]), key(r["database_name"])
            out = {c: ("" if v is None and c != "rac_members_count" else v) for c, v in r.items()}
            out["dbid"] = choice.get((dk, bk), "") if dk is not None and bk is not None else ""
            for o in opts:
                out[o] = SYMBOLS[facts.get((dk, bk, o), 0)] if dk is not None and bk is not None else ""
            rows.append(out)
        return rows

    def ordered_details(self):
        rows = self.database_details()
        ordered = [r for r in rows if r["dbid"] != ""] + [r for r in rows if r["dbid"] == ""]
        return [(i + 1, r["device_name"], r["database_name"], r["dbid"]) for i, r in enumerate(ordered)]

    # vms ------------------------------------------------------------------------
    def db_devices(self):
        return {r["device_name"] for r in self.db if r["device_name"] is not None}

    def vm_facts(self):
        out = {}
        for (dev, _db, opt), rk in self.db_symbols().items():
            out[(dev, opt)] = max(out.get((dev, opt), 0), rk)
        return out

    def blob_fields(self, r):
        blob = parse_blob(r.get("raw_data")) or {}
        out = {}
        for k in ("operating_system_release", "cpu_speed", "hyper_threading", "device_model",
                  "device_manufacturer", "lscpu_hypervisor"):
            out[k] = as_text(blob.get(k))
        for k in ("cpu_threads", "siblings", "lscpu_cores_per_socket", "lscpu_threads_per_core"):
            out[k] = as_int(blob.get(k))
        start = r["lscpu_total_threads"] if r["lscpu_total_threads"] is not None else r["total_number_of_cores"]
        out["lscpu_total_threads"] = fill(start, as_int(blob.get("lscpu_total_threads")), 0)
        return out

    def vm_report(self, allowed=True, source="virtual_devices"):
        opts, vf, devs = self.options(), self.vm_facts(), self.db_devices()
        rows = []
        for r in (self.vms if source == "virtual_devices" else self.alldev):
            if allowed and r["device_name"] not in devs:
                continue
            if source == "virtual_devices":
                b = self.blob_fields(r)
                out = {"physical_device": r["physical_host"], "virtual_device": r["device_name"],
                       "virtualization_type": r["virtualization_type"], "model": r["model"], "capped": r["capped"],
                       "device_model": b["device_model"], "device_manufacturer": b["device_manufacturer"],
                       "lscpu_hypervisor": b["lscpu_hypervisor"], "hyper_threading": b["hyper_threading"],
                       "operating_system_type": r["operating_system_type"],
                       "operating_system_release": b["operating_system_release"], "cpu_model": r["cpu_model"],
                       "cpu_speed": b["cpu_speed"], "lscpu_cores_per_socket": b["lscpu_cores_per_socket"],
                       "lscpu_threads_per_core": b["lscpu_threads_per_core"],
                       "lscpu_total_threads": b["lscpu_total_threads"],
                       "number_of_virtual_processors": r["number_of_virtual_processors"],
                       "oracle_core_factor": r["oracle_core_factor"], "domain": r["domain"]}
            else:
                out = {"physical_device": None, "virtual_device": r["device_name"],
                       "virtualization_type": r["virtualization_type"], "model": r["model"], "capped": r["capped"],
                       "device_model": None, "device_manufacturer": None, "lscpu_hypervisor": None,
                       "hyper_threading": None, "operating_system_type": r["operating_system_type"],
                       "operating_system_release": None, "cpu_model": r["cpu_model"], "cpu_speed": None,
                       "lscpu_cores_per_socket": None, "lscpu_threads_per_core": None,
                       "lscpu_total_threads": r["total_number_of_cores"],
                       "number_of_virtual_processors": r["total_number_of_processors"],
                       "oracle_core_factor": r["oracle_core_factor"]}
            text = {"physical_device", "virtual_device", "virtualization_type", "model", "device_model",
                    "device_manufacturer", "lscpu_hypervisor", "hyper_threading", "operating_system_type",
                    "operating_system_release", "cpu_model", "cpu_speed", "domain"}
            out = {k: ("" if v is None and k in text else v) for k, v in out.items()}
            for o in opts:
                out[o] = SYMBOLS[vf.get((r["device_name"], o), 0)]
            rows.append(out)
        return rows

    # hosts ----------------------------------------------------------------------
    def repair(self, r):
        r = dict(r)
        if not isinstance(r["virtualization_type"], str) or r["virtualization_type"].lower() != "vmware":
            r.pop("raw_data", None)
            return r
        blob = parse_blob(r.pop("raw_data", None))
        if blob is not None:
            cpu, cores = digits(blob.get("# CPU")), digits(blob.get("# Cores"))
            if r["total_number_of_processors"] is not None and r["total_number_of_processors"] <= 1:
                r["total_number_of_processors"] = cpu if cpu is not None else 1
            if r["total_number_of_cores"] is not None and r["total_number_of_cores"] <= 1:
                r["total_number_of_cores"] = cores if cores is not None else 1
            if r["total_number_of_threads"] is not None and r["total_number_of_threads"] <= 1:
                r["total_number_of_threads"] = 2 * (cores if cores is not None else 1)
            if "Cores per CPU" in blob:
                v = digits(blob["Cores per CPU"])
                r["cores_per_cpu"] = v if v is not None else 0
            if "ESX Version" in blob:
                r["esx_version"] = as_text(blob["ESX Version"])
            if r["manufacturer"] is None and present(as_text(blob.get("Vendor"))):
                r["manufacturer"] = as_text(blob.get("Vendor"))
            for k, col in (("# CPU", "total_number_of_processors"), ("Cores per CPU", "cores_per_cpu"),
                           ("# Cores", "total_number_of_cores")):
                v = digits(blob.get(k))
                if v is not None:
                    r[col] = v
        return r

    def first_specs(self):
        seen = {}
        for r in self.hosts:
            if r["device_name"] is not None and r["device_name"] not in seen:
                seen[r["device_name"]] = self.repair(r)
        return seen

    def vm_rows_placed(self):
        return [r for r in self.vm_report() if present(r["physical_device"])]

    def host_facts(self, placement):
        vf, out = self.vm_facts(), {}
        for vm, host in placement:
            for (dev, opt), rk in vf.items():
                if dev == vm:
                    out[(host, opt)] = max(out.get((host, opt), 0), rk)
        return out

    def hosts_report(self):
        opts, specs = self.options(), self.first_specs()
        placed = self.vm_rows_placed()
        placement = {(r["virtual_device"], r["physical_device"]) for r in placed}
        hf = self.host_facts(placement)
        by_host = defaultdict(list)
        for r in placed:
            by_host[r["physical_device"]].append(r)
        rows = []
        for host, vms in by_host.items():
            s = specs.get(host, {})
            factors = [v["oracle_core_factor"] for v in vms if v["oracle_core_factor"] is not None]
            out = {"cluster_name": s.get("cluster_name"), "physical_device": host,
                   "number_of_vms": s.get("number_of_vms"), "operating_system_type": s.get("operating_system_type"),
                   "esx_version": s.get("esx_version"), "manufacturer": s.get("manufacturer"),
                   "model": s.get("model"), "cpu_model": s.get("cpu_model"),
                   "total_number_of_processors": s.get("total_number_of_processors"),
                   "cores_per_cpu": s.get("cores_per_cpu"), "total_number_of_cores": s.get("total_number_of_cores"),
                   "oracle_core_factor": s.get("oracle_core_factor") if s.get("oracle_core_factor") is not None
                   else (max(factors) if factors else None),
                   "data_source": "declared" if s.get("cluster_name") == "DECLARED" else "discovered",
                   "lscpu_total_threads": sum(v["lscpu_total_threads"] or 0 for v in vms)}
            out = {k: ("" if v is None and k in TEXT_HOST else v) for k, v in out.items()}
            for o in opts:
                out[o] = SYMBOLS[hf.get((host, o), 0)]
            rows.append(out)
        return rows

    def declared_pairs(self):
        return {(r["virtual_device"], r["physical_device"]) for r in self.decl
                if r["virtual_device"] is not None and r["physical_device"] is not None}

    def declared_specs(self):
        seen = {}
        for r in self.decl:
            if r["physical_device"] is not None and r["physical_device"] not in seen:
                seen[r["physical_device"]] = r
        return seen

    def declared_hosts_report(self):
        opts, pairs, specs = self.options(), self.declared_pairs(), self.declared_specs()
        vm_rows = self.vm_report()
        listed = {r["virtual_device"] for r in vm_rows}
        by_vm = defaultdict(set)
        for vm, host in pairs:
            by_vm[vm].add(host)
        by_host = defaultdict(list)
        placement = set()
        for r in vm_rows:
            hosts = by_vm.get(r["virtual_device"]) or ({r["physical_device"]} if present(r["physical_device"]) else set())
            for h in hosts:
                by_host[h].append(r)
                placement.add((r["virtual_device"], h))
        hf = self.host_facts(placement)
        counts = defaultdict(set)
        for vm, host in pairs:
            if vm in listed:
                counts[host].add(vm)
        rows = []
        for host, vms in by_host.items():
            s = specs.get(host)
            factors = [v["oracle_core_factor"] for v in vms if v["oracle_core_factor"] is not None]
            out = {"cluster_name": "DECLARED" if s else None, "physical_device": host,
                   "number_of_vms": len(counts[host]) if host in counts else None,
                   "operating_system_type": "unknown" if s else None, "esx_version": "N/A" if s else None,
                   "manufacturer": s["manufacturer"] if s else None, "model": s["model"] if s else None,
                   "cpu_model": s["cpu_model"] if s else None,
                   "total_number_of_processors": s["total_number_of_processors"] if s else None,
                   "cores_per_cpu": s["cores_per_cpu"] if s else None,
                   "total_number_of_cores": s["total_number_of_cores"] if s else None,
                   "oracle_core_factor": max(factors) if factors else None,
                   "data_source": "declared" if s else "discovered",
                   "lscpu_total_threads": sum(v["lscpu_total_threads"] or 0 for v in vms)}
            out = {k: ("" if v is None and k in TEXT_HOST else v) for k, v in out.items()}
            for o in opts:
                out[o] = SYMBOLS[hf.get((host, o), 0)]
            rows.append(out)
        return rows

    # clusters -------------------------------------------------------------------
    def cluster_specs(self):
        seen = {}
        keymap = {"VI SDK Server": ("visdk_server", "s"), "InstanceUUID": ("instance_uuid", "s"),
                  "NumHosts": ("number_of_hosts", "i"), "AdmissionControlEnabled": ("admission_control_enabled", "b"),
                  "Num Vmotions": ("num_vmotions", "i"), "HA Enabled": ("ha_enabled", "b"),
                  "DRS enabled": ("drs_enabled", "b"), "OverallStatus": ("overall_status", "s"),
                  "NumCpuCores": ("total_number_of_cores", "i"), "NumCpuThreads": ("total_number_of_threads", "i"),
                  "Config status": ("config_status", "s"), "FailoverLevel": ("failover_level", "i")}
        for r in self.clusters:
            name = r["device_name"]
            if name is None or name in seen:
                continue
            blob = parse_blob(r["raw_data"]) or {}
            out = {"cluster_name": name, "total_number_of_processors": r["total_number_of_processors"]}
            starts = {"number_of_hosts": r["number_of_cluster_members"],
                      "total_number_of_cores": r["total_number_of_cores"],
                      "total_number_of_threads": r["total_number_of_threads"]}
            for k, (col, kind) in keymap.items():
                conv = {"s": as_text, "i": as_int, "b": as_bool}[kind](blob.get(k))
                zero = {"s": "", "i": 0, "b": False}[kind]
                start = starts.get(col)
                out[col] = fill(start, conv, zero)
            seen[name] = out
        return seen

    def cluster_facts(self, host_rows, host_facts):
        out = {}
        cl = {h: c for h, c in host_rows if present(c)}
        for (host, opt), rk in host_facts.items():
            if host in cl:
                out[(cl[host], opt)] = max(out.get((cl[host], opt), 0), rk)
        return out

    def clusters_report(self):
        opts, specs = self.options(), self.cluster_specs()
        first = self.first_specs()
        placed = self.vm_rows_placed()
        hf = self.host_facts({(r["virtual_device"], r["physical_device"]) for r in placed})
        cf = self.cluster_facts([(h, s["cluster_name"]) for h, s in first.items()], hf)
        rows = []
        for name, s in specs.items():
            out = {k: s[k] for k in ("visdk_server", "cluster_name", "instance_uuid", "number_of_hosts",
                                     "admission_control_enabled", "num_vmotions", "ha_enabled", "drs_enabled",
                                     "overall_status", "total_number_of_processors", "total_number_of_cores")}
            out = {k: ("" if v is None and k in ("visdk_server", "cluster_name", "instance_uuid", "overall_status")
                       else v) for k, v in out.items()}
            for o in opts:
                out[o] = SYMBOLS[cf.get((name, o), 0)]
            rows.append(out)
        return rows

    # blobs ----------------------------------------------------------------------
    def blob_sources(self):
        for name, rows in (("virtual_devices", self.vms), ("physical_hosts", self.hosts),
                           ("virtualization_clusters", self.clusters)):
            for r in rows:
                yield name, r["device_name"], r["raw_data"]

    def key_values(self):
        out = []
        for src, dev, raw in self.blob_sources():
            blob = parse_blob(raw)
            for k, v in (blob or {}).items():
                out.append((src, dev, k, as_text(v)))
        return out

    def literal_blobs(self):
        out = []
        for src, dev, raw in self.blob_sources():
            if not isinstance(raw, str):
                continue
            try:
                value = json.loads(raw)
                if isinstance(value, dict):
                    continue
            except ValueError:
                pass
            try:
                value = ast.literal_eval(raw.strip())
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                continue
            if isinstance(value, dict):
                out.append((src, dev, raw, value))
        return out


TEXT_HOST = {"cluster_name", "physical_device", "operating_system_type", "esx_version", "manufacturer", "model",
             "cpu_model", "data_source"}


def _placement_rows(b):
    specs = b.first_specs()
    cluster_names = {r["device_name"] for r in b.clusters if r["device_name"] is not None}
    out = set()
    for dev, dbn in {(r["device_name"], r["database_name"]) for r in b.db}:
        hosts = {v["physical_host"] for v in b.vms
                 if dev is not None and v["device_name"] == dev and present(v["physical_host"])}
        for h in (hosts or {None}):
            cl = specs.get(h, {}).get("cluster_name") if h is not None else None
            out.add((dev, dbn, h, cl, None if cl is None else cl in cluster_names))
    return sorted(out, key=repr)


def _thread_sums(b):
    sums = defaultdict(int)
    for r in b.vm_rows_placed():
        sums[r["physical_device"]] += r["lscpu_total_threads"] or 0
    return [(h, s) for h, s in sums.items()]


def _core_factors(b):
    specs, out = b.first_specs(), []
    for r in b.hosts_report():
        h = r["physical_device"]
        own = specs.get(h, {}).get("oracle_core_factor")
        vm = [v["oracle_core_factor"] for v in b.vms if v["physical_host"] == h
              and v["device_name"] in b.db_devices() and v["oracle_core_factor"] is not None]
        out.append((h, own if own is not None else (max(vm) if vm else None)))
    return out


def _outside_clusters(b):
    names = {r["device_name"] for r in b.clusters}
    return [(r["physical_device"], r["cluster_name"]) for r in b.hosts_report()
            if r["cluster_name"] != "" and r["cluster_name"] not in names]


def _duplicate_specs(b):
    groups = defaultdict(list)
    for r in b.hosts:
        if r["device_name"] is not None:
            groups[r["device_name"]].append(r)
    return [(h, len(rows), len({tuple(sorted(r.items())) for r in rows}), rows[0]["cpu_model"])
            for h, rows in groups.items() if len(rows) >= 2]


def _declared_specs(b):
    return [dict(physical_device=h, virtualization_type="declared", cluster_name="DECLARED",
                 operating_system_type="unknown", esx_version="N/A", **{k: r[k] for k in (
                     "manufacturer", "model", "cpu_model", "total_number_of_processors", "cores_per_cpu",
                     "total_number_of_cores")})
            for h, r in b.declared_specs().items()]


def _usage_counts(b):
    counts = defaultdict(int)
    for (_d, _n, opt), rk in b.db_symbols().items():
        if rk:
            counts[("database", opt, SYMBOLS[rk])] += 1
    opts = b.options()
    for level, rows, key_col in (("vm", b.vm_report(), "virtual_device"), ("host", b.hosts_report(), None),
                                 ("cluster", b.clusters_report(), None)):
        if level == "vm":
            seen = {}
            for r in rows:
                seen[r[key_col]] = r
            rows = list(seen.values())
        for r in rows:
            for o in opts:
                if r[o]:
                    counts[(level, o, r[o])] += 1
    return [(lv, o, s, n) for (lv, o, s), n in counts.items()]


def _matrix(b):
    opts = sorted({k[2] for k in b.facts()})
    rows = defaultdict(dict)
    for (dk, bk, ok), rk in b.facts().items():
        rows[(dk, bk)][ok] = SYMBOLS[rk]
    return [dict(device_key=dk, db_key=bk, **{o: cells.get(o, "") for o in opts}) for (dk, bk), cells in rows.items()]


Estate.placement_rows = _placement_rows
Estate.thread_sums = _thread_sums
Estate.core_factors = _core_factors
Estate.outside_clusters = _outside_clusters
Estate.duplicate_specs = _duplicate_specs
Estate.declared_host_specs = _declared_specs
Estate.usage_counts = _usage_counts
Estate.matrix = _matrix
