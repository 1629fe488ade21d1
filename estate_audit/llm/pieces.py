"""SentencePiece encoding and decoding with merge-type vocabularies.

A text starts as single characters. Of all pairs of neighbours that together form a piece,
the pair with the best score is merged first, the leftmost one among equals, until no pair
is left. Characters without a piece become one piece per UTF-8 byte. Each word is merged
once while it is remembered: common words by a faster encoder with the same pieces and
order, others here.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Runs of letters and runs of other characters, raised digits among these, each with the
#: spaces before it. No piece reaches from one run into the next, so each is merged alone.
RUNS = re.compile(rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:(?!{SPACE})[\W\d_¹²³])+|{SPACE}+")
#: The first space of each row of spaces.
GAPS = re.compile("(?<! ) ")
CACHED_WORDS = 400_000
#: So many texts at once are also encoded and decoded by the library.
CHECKED_TEXTS = 256


class PieceModel:
    """Encodes and decodes like the library; raises ValueError for models it can't follow."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        names = {i: self.library.id_to_piece(i) for i in ids}
        self.bytes_at = {int(names[i][1:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.ids = {names[i]: i for i in ids if i not in special and not self.library.is_byte(i)}
        self.order = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        if len(self.bytes_at) != 256 or self.library.normalize(" a  b") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b":
            raise ValueError("the model needs a piece for every byte, and must keep all white space")
        if not all(piece == SPACE * len(piece) or RUNS.fullmatch(piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach over the ends of words")
        value = {i: bytes([b]) for b, i in self.bytes_at.items()}
        text = [value.get(i, b"" if i in special else names[i].replace(SPACE, " ").encode()) for i in ids]
        self.text = pa.array(text, pa.binary())
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        words = [piece for piece in self.ids if piece[0] == SPACE]
        found = self.library.encode([word[1:] for word in words], num_threads=1)
        self.unreached = {word for word, ids in zip(words, found) if ids != [self.ids[word]]}
        ranks = self.ranks()
        self.merges = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.id_at = {ranks[piece.encode()]: i for piece, i in self.ids.items() if piece.encode() in ranks}
        self.known: dict[str, bytes] = {}

    def ranks(self) -> dict[bytes, int]:
        """The order of merges from bytes: first into characters, then into pieces without rows of spaces."""
        starts = {c.encode()[:end] for c in self.characters for end in range(2, len(c.encode()) + 1)}
        pieces = [p.encode() for p in sorted(self.ids, key=self.order.get) if len(p) > 1 and SPACE * 2 not in p]
        parts = [*(bytes([b]) for b in range(256)), *sorted(starts, key=len), *pieces]
        return {part: rank for rank, part in enumerate(parts)}

    def merged(self, run: str) -> list[str]:
        """The pieces and single characters of a run after all merges."""
        symbols: list[str | None] = list(run)
        after = list(range(1, len(run) + 1))
        before = list(range(-1, len(run) - 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                pair = symbols[left] + symbols[after[left]]
                if pair in self.order:
                    heapq.heappush(agenda, (self.order[pair], left, pair))

        for left in range(len(run) - 1):
            propose(left)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left])
            propose(left)
        return [symbol for symbol in symbols if symbol is not None]

    def word_ids(self, word: str) -> bytes:
        """The ids of a word that starts with one or more spaces."""
        if SPACE * 2 not in word and word not in self.unreached and self.characters.issuperset(word):
            return array("i", map(self.id_at.__getitem__, self.merges.encode_ordinary(word))).tobytes()
        ids = array("i")
        for run in RUNS.findall(word):
            for symbol in self.merged(run):
                ids.extend([self.ids[symbol]] if symbol in self.ids else map(self.bytes_at.get, symbol.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as signed 32-bit integers.

        A word is what follows one space, further spaces included; a text starts with a space.
        """
        if not text:
            return b""
        known, found = self.known, []
        spaced = " " + text.replace(SPACE, " ")
        for word in GAPS.split(spaced)[1:] if "  " in spaced else spaced[1:].split(" "):
            ids = known.get(word)
            if ids is None:
                ids = self.word_ids(SPACE + word.replace(" ", SPACE))
                if len(word) <= 64:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids."""
        parts = pa.ListArray.from_arrays(ids.offsets, self.text.take(ids.values))
        return pc.replace_substring_regex(pc.binary_join(parts, b"").cast(pa.string()), "^ ", "")

    def check(self, texts: list[str], ids: list[bytes], decoded: list[str]) -> None:
        for text, *found in zip(texts, ids, decoded):
            expected = self.library.encode(text, out_type="numpy")
            if found != [expected.tobytes(), self.library.decode(expected)]:
                raise ValueError(f"ids differ from the library's for a text that starts with {text[:80]!r}")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def coded(text: Column, model_path: str) -> Column:
    """A struct of a text's `ids` and of the text `decoded` from them.

    A null or empty text has no ids and decodes to an empty text. All texts are
    also encoded and decoded by the library; a difference is an error.
    """
    return _coder(model_path)(text)


@lru_cache(maxsize=8)
def _coder(model_path: str) -> Callable[[Column], Column]:
    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_path)
        for batch in batches:
            coded = []
            for part in range(0, len(batch) or 1, CHECKED_TEXTS):
                if len(model.known) > CACHED_WORDS:
                    model.known.clear()
                texts = [text or "" for text in batch.slice(part, CHECKED_TEXTS).to_pylist()]
                found = [model.encode(text) for text in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                decoded = model.decode(ids)
                model.check(texts, found, decoded.to_pylist())
                coded.append(pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"]))
            yield pa.concat_arrays(coded)

    return code
