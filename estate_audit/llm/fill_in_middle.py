"""Texts rearranged to train models that fill in a missing middle.

A text is cut at two places between tokens, which are words with the white space before
them. To find the places, the text is split into chunks where a rolling hash of its bytes
says so. Passages that many documents share then give the same chunks, whatever stands
around them, and each worker counts the tokens of a chunk only once. The counts of a text's
chunks add up to the chunk that holds a cut; only that one is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a chunk: a cut is looked for after the least, and made after the most.
LEAST, MOST = 64, 8192
#: One place in 512 ends a chunk.
CUT_BITS = 9
#: Bytes of text hashed at a time, so that a very long text needs little memory.
SLICE = 1 << 20
CACHED_BYTES = 64_000_000
BYTE_VALUES = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
WORD_END = re.compile(rb"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")


class Summary(NamedTuple):
    """What a chunk's neighbours need to know of it."""

    closed: int  # words that white space ends within the chunk
    starts_with_space: bool
    ends_in_word: bool
    characters: int


def chunk_ends(text: bytes) -> list[int]:
    """Where a text is cut: after 32 bytes whose rolling hash begins with zeros, never within a character."""
    data = np.frombuffer(text, np.uint8)
    places = []
    for start in range(0, len(data), SLICE):
        first = max(0, start - 31)
        rolled = BYTE_VALUES[data[first : start + SLICE]]
        for step in (1, 2, 4, 8, 16):
            rolled[step:] += rolled[:-step] << np.uint32(step)
        found = np.flatnonzero(rolled[start - first :] >> np.uint32(32 - CUT_BITS) == 0) + start + 1
        places += found[found < len(data)].tolist()
    ends, last = [], 0
    for place in [*places, len(data)]:
        while place - last > MOST:
            last = character_start(text, last + MOST)
            ends.append(last)
        if place == len(data) or place - last >= LEAST and text[place] & 0xC0 != 0x80:
            ends.append(place)
            last = place
    return ends


def character_start(text: bytes, place: int) -> int:
    while text[place] & 0xC0 == 0x80:
        place -= 1
    return place


def characters(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode("utf-8", "surrogatepass"))


class ChunkCounts:
    """Summaries of chunks by their content; the cache is emptied when full."""

    def __init__(self):
        self.known: dict[bytes, Summary] = {}
        self.size = 0

    def of(self, chunk: bytes) -> Summary:
        if (summary := self.known.get(chunk)) is None:
            if self.size > CACHED_BYTES:
                self.known.clear()
                self.size = 0
            ends_in_word = not chunk[-1:].isspace()
            summary = Summary(len(chunk.split()) - ends_in_word, chunk[:1].isspace(), ends_in_word, characters(chunk))
            self.known[chunk] = summary
            self.size += len(chunk)
        return summary

    def cuts(self, text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
        """The number of tokens, and after how many characters the two drawn cuts fall."""
        if not text:
            return 0, 0, 0
        chunks, closed, length = [], [0], [0]
        start, in_word = 0, False
        for end in chunk_ends(text):
            summary = self.of(text[start:end])
            at_border = in_word and summary.starts_with_space
            chunks.append((start, end, at_border))
            closed.append(closed[-1] + summary.closed + at_border)
            length.append(length[-1] + summary.characters)
            start, in_word = end, summary.ends_in_word
        tokens = closed[-1] + 1  # the last word, or white space after it

        def place(cut: int) -> int:
            if cut in (0, tokens):
                return length[-1] if cut else 0
            number = bisect_left(closed, cut) - 1
            start, end, at_border = chunks[number]
            rank = cut - closed[number] - at_border
            if rank == 0:
                return length[number]
            word = next(islice(WORD_END.finditer(text, start, end), rank - 1, None))
            return length[number] + characters(text[start : word.end()])

        first, second = sorted(draw % (tokens + 1) for draw in draws)
        return tokens, place(first), place(second)


@lru_cache(maxsize=1)
def chunk_counts() -> ChunkCounts:
    """The worker's own cache, which lasts over all of its tasks."""
    return ChunkCounts()


@lru_cache(maxsize=1)
def _cutter() -> Callable[[Column, Column, Column], Column]:
    @arrow_udf("tokens bigint, first bigint, second bigint")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counts = chunk_counts()
        for texts, one, other in batches:
            rows = zip(texts.cast(pa.binary()), one.to_pylist(), other.to_pylist())
            found = np.array([counts.cuts(text.as_py() or b"", (a, b)) for text, a, b in rows], np.int64).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["tokens", "first", "second"])

    return cuts


def draw(key: Column, number: int, seed: int) -> Column:
    """A number below 2**32 that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 1 + 8 * number, 8), 16, 10).cast("bigint")


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's text with its middle moved to the end, as `output`.

    Of 100 texts about `rate` are rearranged, of these `suffix_first` in 100 with the suffix
    before the prefix (`form` is spm) and the others with the prefix first (psm). Texts that
    are empty or contain a marker stay as they are (plain), and so do the rest. What happens
    to a document depends on its key alone; null keys count as empty text, and null texts
    as empty ones. Also returns the key, the number of `tokens`, and `prefix_chars` and
    `middle_chars`, which are null for plain texts. Other columns are left out.
    """
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.withColumn("cut", _cutter()(F.col("text"), draw(F.col(key), 0, seed), draw(F.col(key), 1, seed)))
    whole = F.col("text")
    marked = (whole == "") | F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = marked | (draw(F.col(key), 2, seed) % 100 >= rate)
    form = F.when(plain, "plain").when(draw(F.col(key), 3, seed) % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substr(whole, F.lit(1), first), F.substr(whole, first + 1, second - first)
    suffix = F.substr(whole, second + 1)
    return found.withColumn("form", form).select(
        key,
        F.col("cut.tokens").alias("tokens"),
        "form",
        F.when(F.col("form") == "plain", whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .alias("output"),
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
