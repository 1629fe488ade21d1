"""Tokens of two tokenizers matched by the bytes that they cover.

Each token's start is looked up among the other tokenizer's starts with an as-of join, whose
key is a document and a place in it. That gives the token that covers the start. Both
directions together give every pair of tokens that overlap, and where two tokens start
together, a new group begins. How well two token ids fit is told by the number of documents
in the whole corpus that hold them linked.

Documents are kept in blocks that list each of their pairs once. A block asks for the
counts of just these, so no row is shuffled for a single link.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estate_audit.llm.language_model import squeezed, unsqueezed
from estate_audit.llm.storage import saved
from estate_audit.llm.tokens import PATTERN, byte_ranks

#: Bytes of text in one block, and in one as-of join.
BLOCK_BYTES, JOINED_BYTES = 8_000_000, 1_000_000
CACHED_WORDS = 400_000
#: Where white space stands around a space, words can't be encoded one by one.
RUN_OF_SPACES = re.compile(r" (?=\s)(?<=\s )")


class TokenSide:
    """One tokenizer. Words between single spaces are encoded once per worker."""

    def __init__(self, encode: Callable[[str], list[int]], encode_words: Callable[[str], list[int]], pieces: list[bytes]):
        """Both functions encode a text with a space before it; the second may be quicker for plain words."""
        self.encode, self.encode_words, self.pieces = encode, encode_words, pieces
        self.lengths = np.array([len(piece) for piece in pieces])
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encodes new words as one text; the bytes that tokens cover tell whose they are."""
        text = " ".join(words)
        ids = np.array(self.encode_words(text), np.int32)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        covered = np.cumsum(self.lengths[ids])
        last = np.searchsorted(covered, ends)
        if not self.covers(ids, text) or not np.array_equal(covered[last], ends):
            if len(words) == 1:
                self.known[text] = np.array([-1], np.int32).tobytes()  # its tokens are not its bytes
            else:
                for word in words:
                    self.learn([word])
            return
        data = ids.tobytes()
        start = 0
        for word, end in zip(words, (4 * (last + 1)).tolist()):
            self.known[word] = data[start:end]
            start = end

    def covers(self, ids: np.ndarray, text: str) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())) == f" {text}".encode()

    def whole(self, text: str) -> bytes:
        ids = np.array(self.encode(text), np.int32)
        return (ids if self.covers(ids, text) else np.array([-1], np.int32)).tobytes()


class TokenSides:
    """A byte-level tokenizer and a SentencePiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        library = Tokenizer.from_file(byte_path)
        library.encode_special_tokens = True  # their strings in a text are plain text
        special = {i: token.content for i, token in library.get_added_tokens_decoder().items()}
        ranks = byte_ranks(library, set(special.values()))
        quick = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = {i: piece for piece, i in ranks.items()} | {i: text.encode() for i, text in special.items()}
        self.a = TokenSide(
            lambda text: library.encode(" " + text, add_special_tokens=False).ids,
            lambda text: quick.encode_ordinary(" " + text),
            [pieces.get(i, b"") for i in range(max(pieces) + 1)],
        )
        model = SentencePieceProcessor(model_file=piece_path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.reach_over_spaces = any("▁" in name.lstrip("▁") for name in names)
        values = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.b = TokenSide(model.encode, model.encode, values)
        room = max(len(self.a.pieces), len(values))
        self.written = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(room)])

    def by_words(self, text: str) -> bool:
        """Whether the text's tokens are those of its words, each with the space before it."""
        spaced = "  " in text or text.startswith(" ") or text.endswith(" ") or RUN_OF_SPACES.search(text)
        return not (spaced or self.reach_over_spaces)

    def encoded(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Each text's ids on both sides as 32-bit integers."""
        words = [text.split(" ") if self.by_words(text) else None for text in texts]
        if len(self.a.known) > CACHED_WORDS:
            self.a.known.clear()
            self.b.known.clear()
        if new := set().union(*filter(None, words)).difference(self.a.known):
            plain = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
            for some in ([plain] if plain else []) + [[word] for word in new.difference(plain)]:
                self.a.learn(some)
                self.b.learn(some)
        a, b = self.a.known.__getitem__, self.b.known.__getitem__
        return [
            (self.a.whole(text), self.b.whole(text)) if known is None else (b"".join(map(a, known)), b"".join(map(b, known)))
            for text, known in zip(texts, words)
        ]


@lru_cache(maxsize=2)
def token_sides(byte_path: str, piece_path: str) -> TokenSides:
    return TokenSides(byte_path, piece_path)


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token's start the number of the other side's token that covers it.

    Starts are keyed by document: they count on from one document to the next, and each
    document has tokens of both sides at its start, so none finds another document's.
    """
    left = pd.DataFrame({"start": starts})
    right = pd.DataFrame({"start": others, "token": np.arange(len(others))})
    return pd.merge_asof(left, right, on="start")["token"].to_numpy()


def aligned(sides: TokenSides, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of some texts.

    Returns for each text its numbers of tokens a and b, groups and links, and its groups in
    writing; then the distinct pairs of each text as text, pair of ids in one number, and times.
    """
    none = b"\xff\xff\xff\xff"
    found = sides.encoded(texts)
    sizes = np.array(
        [
            (len(x) // 4, len(y) // 4) if text and none not in x and none not in y else (0, 0) for text, (x, y) in zip(texts, found)
        ]
    ).reshape(-1, 2)
    counts = np.zeros((len(texts), 4), np.int64)
    groups = [b""] * len(texts)
    used = np.flatnonzero(sizes[:, 0])
    if not len(used):
        return counts, groups, *np.zeros((3, 0), np.int64)
    a, b = (np.frombuffer(b"".join([found[i][side] for i in used]), np.int32).astype(np.int64) for side in (0, 1))
    ends_a, ends_b = sizes[used].cumsum(axis=0).T
    start_a, start_b = (np.cumsum(side.lengths[ids]) - side.lengths[ids] for side, ids in ((sides.a, a), (sides.b, b)))
    b_of_a, a_of_b = covering(start_a, start_b), covering(start_b, start_a)
    first_a, first_b = start_b[b_of_a] == start_a, start_a[a_of_b] == start_b  # tokens that begin a group

    text_of_a, text_of_b = np.repeat(used, sizes[used, 0]), np.repeat(used, sizes[used, 1])
    pair = np.concatenate([a << 32 | b[b_of_a], a[a_of_b[~first_b]] << 32 | b[~first_b]])
    text = np.concatenate([text_of_a, text_of_b[~first_b]])
    order = np.lexsort((pair, text))
    pair, text = pair[order], text[order]
    new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])))
    times = np.diff(new, append=len(pair))

    counts[:, :2] = sizes
    counts[:, 2] = np.bincount(text_of_a[first_a], minlength=len(texts))
    counts[:, 3] = np.bincount(text, minlength=len(texts))

    # In writing, each group's tokens a stand before its tokens b.
    group_a, group_b = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    begin_a, begin_b = np.flatnonzero(first_a), np.flatnonzero(first_b)
    next_a, next_b = np.append(begin_a[1:], len(a)), np.append(begin_b[1:], len(b))
    room = len(sides.written) // 3
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + begin_b[group_a]] = a + room * (np.arange(1, len(a) + 1) == next_a[group_a])
    codes[np.arange(len(b)) + next_a[group_b]] = b + 2 * room * (np.arange(1, len(b) + 1) == next_b[group_b])
    start = 0
    for number, end in zip(used.tolist(), (ends_a + ends_b).tolist()):
        groups[number] = sides.written[codes[start:end]].tobytes().translate(None, b"\0")[:-1]
        start = end
    return counts, groups, text[new], pair[new], times


BLOCK = (
    "block bigint, ids array<{key}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups array<string>, pairs array<bigint>, documents array<int>, ends array<bigint>, places binary, times binary"
)


def blocks_of(byte_path: str, piece_path: str, digests: bool, key_type: pa.DataType) -> Callable:
    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of aligned documents, with each document's distinct pairs by their place in the block's list."""
        sides = token_sides(byte_path, piece_path)
        number = TaskContext.get().partitionId() << 32
        ids, texts, parts, size, total = [], [], [], 0, 0

        def join() -> None:
            nonlocal texts, size
            counts, groups, *links = aligned(sides, texts)
            written = [hashlib.sha256(g).hexdigest() if g and digests else g.decode() for g in groups]
            parts.append((counts, written, *links))
            texts, size = [], 0

        def block() -> pa.RecordBatch:
            counts = np.concatenate([part[0] for part in parts])
            before = np.cumsum([0, *(len(part[0]) for part in parts)])
            document = np.concatenate([part[2] + n for part, n in zip(parts, before)])
            pairs, places, holders = np.unique(np.concatenate([part[3] for part in parts]), return_inverse=True, return_counts=True)
            values = {
                "block": pa.array([number]),
                "ids": pa.array([ids], pa.list_(key_type)),
                **{name: pa.array([column]) for name, column in zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)},
                "groups": pa.array([[g for part in parts for g in part[1]]], pa.list_(pa.string())),
                "pairs": pa.array([pairs], pa.list_(pa.int64())),
                "documents": pa.array([holders], pa.list_(pa.int32())),
                "ends": pa.array([np.cumsum(np.bincount(document, minlength=len(ids)))], pa.list_(pa.int64())),
                "places": pa.array([squeezed(places)]),
                "times": pa.array([squeezed(np.concatenate([part[4] for part in parts]))]),
            }
            return pa.RecordBatch.from_pydict(values)

        for batch in batches:
            for row in range(batch.num_rows):
                ids.append(batch[0][row].as_py())
                texts.append(batch[1][row].as_py() or "")
                size += len(texts[-1])
                total += len(texts[-1])
                if size > JOINED_BYTES:
                    join()
                if total > BLOCK_BYTES:
                    join()
                    yield block()
                    number += 1
                    ids, parts, total = [], [], 0
        if ids:
            join()
            yield block()

    return condense


def align_tokens(
    docs: DataFrame, byte_path: str, piece_path: str, digests: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Links between the tokens that two tokenizers make of each document.

    Tokens a come from the byte-level tokenizer file and the text with a space before it,
    tokens b from the SentencePiece model, which adds that space. Two tokens are linked if
    they cover a common byte. A document is cut into groups where tokens of both sides end.

    Returns the key, `n_a`, `n_b`, `n_groups`, `n_links`, and `groups`: the ids as
    ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that text with `digests`. `count_sum` adds up,
    over all links, how many documents hold the link's pair of ids; `n_best` counts the links
    for which no other partner of the same id a is held by more documents. Null and empty
    texts, and texts that a tokenizer changes, have no tokens: zeros and an empty `groups`.
    Repeated rows count as documents of their own, null keys stay, and other columns are left out.
    """
    key_type = docs.schema[key].dataType.simpleString()
    arrow_key = docs.select(key).limit(0).toArrow().schema.field(0).type
    condense = blocks_of(byte_path, piece_path, digests, arrow_key)
    blocks = saved(docs.select(key, text).mapInArrow(condense, BLOCK.format(key=key_type)), "aligned-blocks")

    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "entry")).select(
        "block", "place", F.col("entry.pairs").alias("pair"), F.col("entry.documents").alias("documents")
    )
    counts = saved(listed.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("total").alias("best"))
    rated = saved(counts.join(best, "a").select("pair", "total", (F.col("total") == F.col("best")).alias("is_best")), "rated-pairs")
    answers = listed.join(rated, "pair").select(F.col("block").alias("asked"), "place", "total", "is_best")

    def add_counts(block: pa.Table, answers: pa.Table) -> pa.Table:
        of_document = {name: block[name].combine_chunks().flatten() for name in ("ids", "n_a", "n_b", "n_groups", "n_links", "groups")}
        place = answers["place"].to_numpy()
        total, is_best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        total[place], is_best[place] = answers["total"].to_numpy(), answers["is_best"].to_numpy()
        places, times = (unsqueezed(block[name][0].as_py()) for name in ("places", "times"))
        ends = block["ends"].combine_chunks().flatten().to_numpy()

        def summed(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)

        of_document |= {"n_best": summed(is_best[places] * times), "count_sum": summed(total[places] * times)}
        return pa.table({key if name == "ids" else name: column for name, column in of_document.items()})

    return blocks.drop("pairs", "documents").groupBy("block").cogroup(answers.groupBy("asked")).applyInArrow(
        add_counts,
        f"`{key}` {key_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, n_best bigint, count_sum bigint",
    )
