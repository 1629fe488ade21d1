"""Queries over the tables of a folder: each applies one operator to a whole table.

The columns with digests let two runs be compared without moving texts or token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_audit.llm import (
    archives,
    fill_in_middle,
    language_id,
    language_model,
    packing,
    pieces,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    toxicity,
    url_rules,
    vectors,
)
from estate_audit.llm.storage import saved

URL_RULES = """
SELECT * FROM VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: a checksum of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def packed(docs: DataFrame) -> DataFrame:
    """Sequences of up to 1,024 tokens, with a checksum of each piece's ids; id 0 ends a document."""
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of up to 1,024 tokens, balanced by attention cost."""
    return packed(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, and the texts decoded from them, as digests."""
    coded = pieces.coded(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
    )


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and all spans as text."""
    spans = table(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found")).select(
        "doc_id", "found.spans"
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    known = F.filter("spans", lambda span: span["kind"] != "novel")
    return spans.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    profiles = language_id.fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels of four of five folds."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, over all documents' similarity fingerprints."""
    groups = simhash.duplicate_groups(table(spark, folder, "documents"), shingle=4, distance=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL of every page, judged by a small set of block and allow rules."""
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with quality measures, and whether the rules keep them.

    Short texts and texts that repeat themselves fail outright. Other cut-offs come from all
    documents of each language that are labelled as good. Only the measures meet the labels.
    """
    docs = saved(quality_rules.measured(table(spark, folder, "documents").select("doc_id", "text", "lang")).drop("text"), "measures")
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    cutoffs = quality_rules.fit_cutoffs(docs.join(good, "doc_id", "left_semi"), "lang")
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.passes(F.col("lang"), cutoffs)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels, and the vector that each group keeps."""
    groups = vectors.duplicate_vectors(table(spark, folder, "embeddings"), similarity=0.93)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of all documents under a model of six of seven folds."""
    scores = language_model.score_texts(table(spark, folder, "documents"), training=fold("doc_id", 7) != 2)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged to train filling in a middle, as digests of the new and the restored texts."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.col("tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links between byte-level and SentencePiece tokens of all documents, rated by corpus-wide counts."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.align_tokens(table(spark, folder, "documents"), *paths, digests=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, in the order of their URLs."""
    found = archives.archive_pages(table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "position")
