"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it kept. Between stages, documents are
written to the cluster's shared folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_audit.llm import language_id, secret_scan, simhash, toxicity
from estate_audit.llm.queries import packed, table
from estate_audit.llm.storage import saved

#: Long texts in a learned language are far above it, random letters and most other languages far below.
LEAST_LIKENESS = 1 / 3
#: The likeness of few letters is mostly chance; so many letters weigh as much as the doubt about them.
DOUBTED_LETTERS = 60


def rows_of(docs: DataFrame) -> DataFrame:
    """Each row as one column `doc`, so that columns added beside it replace none of its own."""
    return docs.select(F.struct("*").alias("doc"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus names; texts without letters go.

    The fewer letters a text has, the less it needs to be like the language. If the corpus
    names no language, all texts with letters stay.
    """
    profiles = language_id.fit_languages(docs)
    if not profiles.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = rows_of(docs).withColumn("found", language_id.language(F.col("doc.text"), profiles))
    letters = F.length(F.regexp_replace("doc.text", r"\P{L}+", ""))
    alike = F.col("found.likeness") >= LEAST_LIKENESS * letters / (letters + DOUBTED_LETTERS)
    return found.where((F.col("found.lang") != language_id.UNDETERMINED) & alike).select("doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, as the labelled ones teach."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    scored = rows_of(docs).withColumn("score", toxicity.toxicity(F.col("doc.text"), model))
    return scored.where("score < 0.5").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.

    One row of each group stays, also if ids are repeated or null. Rows are numbered once and
    saved with their numbers, which would differ if they were numbered again.
    """
    row = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = saved(rows_of(docs).withColumn("key", row), "numbered-documents")
    groups = simhash.duplicate_groups(numbered.select("key", "doc.text"), shingle=4, distance=4, key="key")
    copies = groups.where("key != component_id").select("key.row")
    return numbered.join(copies, numbered["key.row"] == copies["row"], "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    scanned = rows_of(docs).withColumn("found", secret_scan.secrets(F.col("doc.text")))
    length = F.when(F.size("found.spans") > 0, F.length("found.masked").cast("long")).otherwise(F.col("doc.n_chars"))
    changed = {"text": F.col("found.masked"), "n_chars": length}
    return scanned.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, balanced by attention cost."""
    return packed(docs)


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("secret scans", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
