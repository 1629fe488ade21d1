"""Byte-level BPE token ids of whole texts, with words encoded once per worker."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space around a space: the one place where splitting at single spaces could
#: separate characters that the pattern keeps in one run.
INSIDE_A_RUN = re.compile(r"\s \s|\s \Z")
CACHED_WORDS = 500_000


def byte_ranks(tokenizer: Tokenizer, special: set[str]) -> dict[bytes, int]:
    """The vocabulary with bytes as keys; its files write unprintable bytes as later letters."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    value = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    return {bytes(map(value.get, piece)): rank for piece, rank in tokenizer.get_vocab().items() if piece not in special}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer file says.

    The pattern never joins a space to what stands before it, unless both are white space,
    so a text is the sum of its first word and its later words with their leading space.
    Each distinct word is merged once, by a faster encoder with the same vocabulary; the
    cache is emptied when full. Texts with runs of spaces or with special tokens are
    encoded as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = byte_ranks(self.tokenizer, self.special)
        self.merges = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.later: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.later) > CACHED_WORDS:
            self.later.clear()
        known, merge = self.later, self.merges.encode_ordinary
        ids = []
        for text in texts:
            if INSIDE_A_RUN.search(text) or any(token in text for token in self.special):
                ids.append(array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
                continue
            first, *later = text.split(" ")
            for word in set(later).difference(known):
                known[word] = array("I", merge(" " + word)).tobytes()
            ids.append(array("I", merge(first)).tobytes() + b"".join(map(known.__getitem__, later)))
        return ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
