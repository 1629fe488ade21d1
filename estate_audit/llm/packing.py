"""Cost-balanced packing of documents into training sequences.

Attention costs grow with the square of a document's length, so sequences with equally
many tokens can differ much in cost. Pieces are placed in descending order, each in the
sequence that is cheapest so far and has room left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from estate_audit.llm.tokens import text_encoder

PIECES = (
    "doc_id {key}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "`offset` bigint, tokens binary"
)
#: Pieces of less than a full sequence that one task gathers before it packs them.
WINDOW = 8192
#: Sequences that one task can number.
IDS_PER_TASK = 1 << 40


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then powers of two for the rest, which need no padding."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def balanced(lengths: list[int], capacity: int, linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Places of all pieces as (piece, start in the piece, length, sequence, offset).

    The sequences together have room for exactly the given tokens. A piece that is longer
    than the room left in the cheapest sequence is cut there, and its rest is placed next.
    """
    sizes = sequence_sizes(sum(lengths), capacity)
    used = [0] * len(sizes)
    cheapest = [(0.0, number) for number in range(len(sizes))]
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[piece]:
            cost, number = cheapest[0]
            length = min(lengths[piece] - start, sizes[number] - used[number])
            yield piece, start, length, number, used[number]
            used[number] += length
            start += length
            if used[number] < sizes[number]:
                heapq.heapreplace(cheapest, (cost + linear * length + quadratic * length * length, number))
            else:
                heapq.heappop(cheapest)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every token of every document, placed once in a sequence of at most `capacity` tokens.

    A document's tokens are its ids and then `end_id`; a null or empty text has `end_id`
    alone. Documents are cut into full sequences first, and what remains of them is packed
    by cost. Returns one row per piece: the document's key, the piece's start and length
    there, the document's tokens, the sequence, the offset there, and the token ids as
    little-endian unsigned 32-bit integers. Repeated rows and null keys are packed like
    others, an empty table gives no pieces, and other columns are ignored.

    Each task packs the documents that it reads, in windows of bounded size, so nothing is
    shuffled. Sequences are full but for at most ten short ones per window, whose lengths
    are powers of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() * IDS_PER_TASK
        rest: list[tuple[object, int, int, bytes]] = []

        def packed() -> list[tuple]:
            nonlocal next_id
            rows = []
            last = -1
            for piece, start, length, number, offset in balanced([len(r[3]) // 4 for r in rest], capacity, linear, quadratic):
                doc, before, total, tokens = rest[piece]
                rows.append((doc, before + start, length, total, next_id + number, offset, tokens[4 * start : 4 * (start + length)]))
                last = max(last, number)
            next_id += last + 1
            rest.clear()
            return rows

        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                docs, texts = (column.slice(part, 1000) for column in batch.columns)
                rows = []
                for doc, tokens in zip(docs.to_pylist(), encoder.encode([t or "" for t in texts.to_pylist()])):
                    tokens += end
                    total = len(tokens) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        rows.append((doc, start, capacity, total, next_id, 0, tokens[4 * start : 4 * (start + capacity)]))
                        next_id += 1
                    if whole < total:
                        rest.append((doc, whole, total, tokens[4 * whole :]))
                    if len(rest) >= WINDOW:
                        rows += packed()
                yield as_batch(rows, docs.type)
        if rest:
            yield as_batch(packed(), docs.type)

    schema = PIECES.format(key=docs.schema[key].dataType.simpleString())
    return docs.select(key, text).mapInArrow(pack, schema)


def as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    types = [key_type, *[pa.int64()] * 5, pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
