"""Aligned tokens against a direct computation with both libraries, on small made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estate_audit.llm import token_alignment
from estate_audit.llm.queries import aligned_documents

TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "word",
    "trailing space ",
    " leading space",
    "two  spaces, a tab\t and \n a line \n\n break\r\n",
    "ends in a line\n",
    "\nbegins with a line",
    "Ünïcode ² wörds, 漢字 and 😀!     ▁ already",
    "<|endoftext|> is text, <s> too</s> <unk> <0x41>",
    "a" * 3000,
    "misspeled wrods tokenise diferently, antidisestablishmentarianism",
    "the same words and the same words and the same words",
    "the same words and the same words and the same words",
    "zero\x00byte",
]


def expected(rows, byte_path, piece_path):
    """All links from a loop over all pairs of tokens."""
    a_side = Tokenizer.from_file(byte_path)
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=piece_path)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for key, text in rows:
        spaced = (" " + (text or "")).encode()
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(map(value.get, a_side.id_to_token(i))) for i in a]
        names = [(i, b_side.id_to_piece(i)) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        if not b"".join(bytes_a) == b"".join(bytes_b) == spaced:
            found.append((key, [], [], [], ""))
            continue
        spans = [[(sum(map(len, side[:i])), sum(map(len, side[: i + 1]))) for i in range(len(side))] for side in (bytes_a, bytes_b)]
        links = [(a[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        groups, last = [], 0
        for end in sorted({y for _, y in spans[0]} & {y for _, y in spans[1]}):
            inside = [[str(t) for t, (x, y) in zip(ids, side) if last <= x and y <= end] for ids, side in zip((a, b), spans)]
            groups.append("|".join(",".join(part) for part in inside))
            last = end
        found.append((key, a, b, links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return sorted(
        (
            (key, len(a), len(b), groups.count("|") if links else 0, len(links), groups)
            + (sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links))
            for key, a, b, links, groups in found
        ),
        key=str,
    )


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    """Each text once, some repeated and one without an id; other columns have names that clash."""
    rows = [(i, text, "x", -1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[12:] + [(None, "no id", "x", -1)], "doc_id long, text string, groups string, block long")


def test_links_and_counts_equal_a_direct_computation(docs, paths, monkeypatch):
    got = sorted(map(tuple, token_alignment.align_tokens(docs, *paths).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], *paths)


def test_small_blocks_give_the_same_links(docs, paths, monkeypatch):
    rows = docs.collect()
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 60)
    monkeypatch.setattr(token_alignment, "JOINED_BYTES", 20)
    key = docs.toArrow().schema.field("doc_id").type
    condense = token_alignment.blocks_of(*paths, False, key)
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "TaskContext", type("Task", (), {"get": classmethod(lambda c: c), "partitionId": lambda: 0}))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([r.doc_id for r in rows], key), "text": pa.array([r.text for r in rows])})
    blocks = list(condense(iter([batch])))
    assert len(blocks) > 3
    got = [row for block in blocks for row in zip(*(block[name][0].as_py() for name in ("ids", "n_a", "n_b", "n_groups", "n_links", "groups")))]
    assert sorted(got, key=str) == [row[:6] for row in expected([(r.doc_id, r.text) for r in rows], *paths)]


def test_all_documents_of_a_folder(spark, docs, paths, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, aligned_documents(spark, str(tmp_path)).collect()), key=str)
    for row, (*counts, groups, best, total) in zip(got, expected([(r.doc_id, r.text) for r in docs.collect()], *paths)):
        assert row == (*counts, best, total, hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_an_empty_table_gives_no_rows(docs, paths):
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0
