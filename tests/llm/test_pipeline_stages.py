"""The stages of the corpus pipeline on small made-up documents, odd rows and clashing columns included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estate_audit.llm import language_id, toxicity, url_rules

GOOD = "the harbour was quiet and the boats came home before the evening rain".split()
INSULTS = ["blorfing", "grumkin", "snarfwit"]  # made-up insults
SECRET = "password = hunter2hunter2"  # made up for this test


def text(seed, insult="", length=30):
    words = list(np.random.default_rng(seed).choice(GOOD, length))
    return " ".join(words[: length // 2] + [f"you {insult}"] * bool(insult) + words[length // 2 :])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i, INSULTS[i % 3] if i % 4 == 0 else "", 9000 if i % 40 == 0 else 30), "en", "s") for i in range(400)]
    rows += [(900, None, None, "s"), (901, "", None, "s"), (902, text(1), "en", "s"), (903, f"{text(5000)} {SECRET}", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    clashing = {name: F.lit("own") for name in ("found", "score", "key", "row", "doc", "_row", "letters", "label", "fingerprint")}
    docs.withColumns(clashing).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.where("found != 'own' OR row != 'own' OR key != 'own'").isEmpty(), name
        docs = corpus_pipeline.saved(after, "stage")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {900, 901}.isdisjoint(kept["language identification"]) and len(kept["language identification"]) == 402
    clean = {i for i in range(400) if i % 4}
    assert clean <= set(kept["toxicity"]) and len(set(kept["toxicity"]) - clean - {902, 903}) <= 4
    assert 902 not in kept["near-duplicates"] and clean <= set(kept["near-duplicates"])
    assert "hunter2" not in kept["secret scans"][903] and kept["secret scans"][1] == text(1)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["secret scans"])


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_labelled_texts_teach_toxicity(spark):
    """All toxic texts are long, and only one window of each is toxic."""
    rows = [(i, text(i, INSULTS[i % 3] if i % 2 else "", 5000 if i % 2 else 300)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    short = toxicity.fit_toxicity(docs, labels, longest=10_000)
    scores = docs.select(F.pmod("doc_id", F.lit(2)).alias("toxic"), toxicity.toxicity(F.col("text"), short).alias("score"))
    found = {r.toxic: r.score for r in scores.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert found[1] > 0.8 and found[0] < 0.3


def test_labelled_texts_without_words_teach_nothing(spark):
    docs = spark.createDataFrame([(1, " \n"), (2, ""), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()} == {0.5}


def test_long_texts_teach_languages(spark):
    rows = [("en", " ".join(GOOD * 9000)), ("de", "der hafen war still und die boote kamen vor dem regen heim"), ("xx", "12 34"), (None, "x")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    profiles = language_id.fit_languages(docs)
    assert profiles.languages == ["de", "en", "xx"]
    found = docs.select("lang", language_id.language(F.col("text"), profiles).alias("f")).where("lang IN ('de', 'en')").collect()
    assert all(r.lang == r.f.lang for r in found)


def test_url_rules_keep_columns_of_the_pages(spark):
    pages = spark.createDataFrame([("http://a.example.net/en/x", 7, 8, 9)], "url string, length int, host_length int, best_rule int")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    row, = url_rules.judge_urls(pages, rules).collect()
    assert (row.length, row.host_length, row.best_rule, row.rule, row.verdict) == (7, 8, 9, "example.net/en/", "allow")
