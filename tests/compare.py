"""Helpers that compare a Spark result with an expected table as a multiset of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("option_evidence", "installed_databases", "virtual_devices", "all_devices", "physical_hosts",
          "virtualization_clusters", "host_declarations")


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date()  # pandas holds days as timestamps
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, repr(x)) for x in r))


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; unexpected {extra}"
