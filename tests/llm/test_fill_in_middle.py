"""Rearranged texts against a direct computation on small made-up texts."""

import hashlib
import re

import pytest

from estate_audit.llm import fill_in_middle
from estate_audit.llm.queries import infilled_documents

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PASSAGE = "It was said that the rain would stop before dawn; it did not. "
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "trailing space \n",
    " two  spaces\x1cinside and ünïcode 漢字 😀 ",
    "has a <M> marker",
    "almost <S a marker> <P",
    "a" * 30_000,
    "漢" * 20_000,
    "é " * 9_000,
    " " * 20_000 + "x",
    PASSAGE * 900,
    "Other words first. " + PASSAGE * 900,
    PASSAGE,
    PASSAGE,
]


def expected(key, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return key, len(units), "plain", text, None, None
    if draws[3] % 100 < 80:
        return key, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return key, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def docs(spark):
    """Each text under several ids and once without one; other columns have names that clash."""
    rows = [(copy * len(TEXTS) + i, text, "x", -1) for copy in range(8) for i, text in enumerate(TEXTS)]
    rows += [(None, text, "x", -1) for text in TEXTS] + rows[:5]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, cut long")


def test_cuts_forms_and_texts_equal_a_direct_computation(docs):
    got = sorted(map(tuple, fill_in_middle.fill_in_middle(docs).collect()), key=str)
    assert got == sorted((expected(r.doc_id, r.text) for r in docs.collect()), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_texts_are_restored(docs):
    out = fill_in_middle.fill_in_middle(docs, rate=100, suffix_first=50)
    found = out.select("doc_id", fill_in_middle.restored(out.output, out.form).alias("text"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)


def test_shared_passages_are_counted_once():
    counts = fill_in_middle.ChunkCounts()
    passage = " ".join(f"number{i}" for i in range(5000)).encode()
    counts.cuts(passage, (1, 2))
    before = len(counts.known)
    counts.cuts(b"Quite another beginning. " + passage, (1, 2))
    assert before > 50 and len(counts.known) - before <= 4


def test_all_documents_of_a_folder(spark, docs, tmp_path):
    docs.where("doc_id IS NOT NULL").write.parquet(f"{tmp_path}/documents.parquet")
    for row in infilled_documents(spark, str(tmp_path)).collect():
        key, tokens, form, output, prefix, middle = expected(row.doc_id, TEXTS[row.doc_id % len(TEXTS)])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (tokens, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((TEXTS[row.doc_id % len(TEXTS)] or "").encode()).hexdigest()


def test_an_empty_table_gives_no_rows(docs):
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
