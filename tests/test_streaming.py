"""Streaming ingest, streaming facts and the facts upsert, over evidence split into files."""

import os

import pyarrow.parquet as pq

from compare import _norm, duckdb_result
from estate_audit.plans import evidence
from estate_audit.streaming import (
    read_usage_facts_table,
    upsert_facts_table,
)


def split_evidence(src_folder, out_folder, parts):
    """Writes the evidence table as ``parts`` files in table order."""
    table = pq.read_table(os.path.join(src_folder, "option_evidence.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(out_folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out_folder, f"part-{i:03d}.parquet"))
    return table


def copy_file(folder, src, dst):
    pq.write_table(pq.read_table(os.path.join(folder, src)), os.path.join(folder, dst))


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def expected(sql, folder):
    return sorted((tuple(_norm(v) for v in r) for r in duckdb_result(sql, folder).itertuples(index=False)), key=_key)


def rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def test_upsert_keeps_highest_and_flags_changes(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    clean = evidence.clean_evidence(spark.read.parquet(os.path.join(folder, "option_evidence.parquet")))
    older = clean["last_sample_date"].substr(1, 4).isin("2024", "2025")
    standing = evidence.usage_facts(clean.where(older))
    batch = evidence.usage_facts(clean.where(~older | clean["last_sample_date"].isNull()))
    table = str(tmp_path / "facts")
    upsert_facts_table(spark, table, standing)
    merged = upsert_facts_table(spark, table, batch)
    cols = ["device_key", "db_key", "opt_key", "rank", "symbol"]
    want = expected(evidence.OPTION_USAGE_FACTS_SQL, folder)
    assert rows(merged, cols) == want
    assert rows(read_usage_facts_table(spark, table), cols) == want
    old = {(r.device_key, r.db_key, r.opt_key): r.rank for r in standing.collect()}
    for r in merged.collect():
        key = (r.device_key, r.db_key, r.opt_key)
        assert r.changed == (key not in old or r.rank > old[key])
    again = upsert_facts_table(spark, table, batch)
    assert again.where("changed").count() == 0
    assert rows(again, cols) == want
    assert rows(read_usage_facts_table(spark, table), cols) == want
