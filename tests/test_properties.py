"""Properties that hold for any input: key normalization, order and duplicate insensitivity,
and the matrix/fact round trip."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estate_audit import jobs
from estate_audit.functions.keys import has_text, normalize_key, present
from estate_audit.plans import databases, evidence

WHITE = "\t\n\x0b\x0c\r \x85\xa0        　"
NOT_WHITE = "aZ.-_\x1c​"  # \x1c and the zero-width space are not Unicode white space


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=WHITE + NOT_WHITE, max_size=8)), min_size=1, max_size=60))
def test_presence_test_agrees_with_the_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "name string")
    rows = df.select("name", normalize_key("name").alias("key"), has_text("name").alias("has"),
                     present(normalize_key("name")).alias("present")).collect()
    for r in rows:
        assert bool(r.has) == bool(r.present), repr(r.name)
        if r.name is not None:
            expected = r.name
            while expected and expected[0] in WHITE:
                expected = expected[1:]
            while expected and expected[-1] in WHITE:
                expected = expected[:-1]
            assert r.key == expected.lower(), repr(r.name)


def test_facts_ignore_order_duplicates_and_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(folder, "option_evidence.parquet"))
    once = evidence.usage_facts(evidence.clean_evidence(raw))
    doubled = evidence.usage_facts(evidence.clean_evidence(raw.unionByName(raw).repartition(3, "result")))
    assert sorted(once.collect()) == sorted(doubled.collect())


def test_matrix_unpivots_to_used_facts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    matrix = jobs.database_option_matrix(spark, folder)
    options = [c for c in matrix.columns if c not in ("device_key", "db_key")]
    stacked = matrix.unpivot(["device_key", "db_key"], options, "option", "symbol").where(F.col("symbol") != "")
    facts = jobs.option_usage_facts(spark, folder).where("rank > 0").select(
        "device_key", "db_key", F.col("opt_key").alias("option"), "symbol")
    assert sorted(stacked.collect()) == sorted(facts.collect())
    assert set(options) == set(databases.database_option_matrix(
        evidence.usage_facts(evidence.clean_evidence(spark.read.parquet(os.path.join(folder, "option_evidence.parquet")))),
        options).columns) - {"device_key", "db_key"}
