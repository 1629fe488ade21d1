"""Secret scans: known patterns, and strings that text compression finds new.

A password or key is random, so a compressor that has seen the text before it and a
dictionary of common identifiers still needs almost all of its bytes. Names, paths and
words cost little. All long strings with a sensitive word in or before them are measured.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: Runs of this length are the same as all runs without the shorter ones.
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: What an ASSIGNED match contains, for a quick look before the slower pattern.
WORDS = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
SENSITIVE = re.compile(
    r"password|passwd|pwd|secret|token|api[_-]?key|credential|private|auth|bearer|signature", re.IGNORECASE | re.ASCII
)
#: Strings that may be secrets, and the parts of one that names a host, path or setting too.
STRINGS = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
PARTS = re.compile(r"[^/=.]{16,}")
#: Characters before a string in which a sensitive word counts, and that the compressor has seen.
CONTEXT = 256
#: Characters before a string in which a sensitive word most likely names it.
CLOSE = 36
KINDS = ("assign", "access", "hex", "novel")

#: Names, words and snippets that programs and settings are full of.
IDENTIFIERS = " ".join(
    """
    password passwd secret token api_key apiKey access_key client_secret private_key authorization bearer
    username email address config configuration settings environment production development staging default
    import from return class function const public private static void string integer boolean true false null none
    self this value values index length count number name names type types object array list dict map set get put
    post delete update create insert select where order group limit offset table column schema database connection
    request response header headers content message status error exception timeout retry session context handler
    controller service manager factory builder provider repository component application module package version
    http https www localhost example com org net html json xml yaml path file files directory folder user users
    account admin login logout register callback redirect uri url host port server client socket stream buffer
    placeholder changeme your_password_here your_token_here xxxxxxxxxxxxxxxx 0000000000000000 1234567890
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef
    """.split()
)


class Novelty:
    """Compressed bytes that a string adds to the text before it."""

    def __init__(self) -> None:
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        bare = {"level": 19, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
        self.compressor = zstandard.ZstdCompressor(dict_data=primed, **bare)
        self.reader = zstandard.ZstdCompressor(**bare)

    def bytes_added(self, before: str, string: str) -> int:
        return self._added(self.compressor, before, string)

    def bytes_added_to_words(self, before: str, string: str) -> int:
        """The same after the identifiers as text, from which the letters of words become cheap."""
        return self._added(self.reader, f"{IDENTIFIERS} {before}", string)

    @staticmethod
    def _added(compressor: zstandard.ZstdCompressor, before: str, string: str) -> int:
        context = before.encode()
        return len(compressor.compress(context + string.encode())) - len(compressor.compress(context))


def novel_spans(text: str, novelty: Novelty, share: float) -> Iterator[tuple[int, int]]:
    """Where long strings near a sensitive word are new to the compressor.

    A string that follows another one without a word between them, as the lines of a key
    do, is as near as that one. Farther from the sensitive word, long words of plain text
    are likelier than secrets, so a string must also cost more than words do. A secret that
    is repeated is still a secret.
    """

    def novel(start: int, end: int) -> bool:
        string, before, least = text[start:end], text[max(0, start - CONTEXT) : start], share * (end - start)
        if string not in secrets and novelty.bytes_added(before, string) >= least:
            if SENSITIVE.search(text, max(0, start - CLOSE), start) or novelty.bytes_added_to_words(before, string) >= least:
                secrets.add(string)
        return string in secrets

    secrets: set[str] = set()
    near, last = False, 0
    for match in STRINGS.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip("."))
        follows = near and not any(map(str.isalnum, text[last:start]))
        near, last = follows or bool(SENSITIVE.search(text, max(0, start - CONTEXT), end)), end
        if not near or end - start < 16:
            continue
        if novel(start, end):
            yield start, end
        else:
            yield from (part.span() for part in PARTS.finditer(text, start, end) if novel(*part.span()))


def spans_of(text: str, novelty: Novelty, share: float) -> list[tuple[str, int, int]]:
    found = []
    if WORDS.search(text):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    found += [("novel", *span) for span in novel_spans(text, novelty, share)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def without(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced by the mask."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def secrets(text: Column, share: float = 0.6, mask: str = "[secret]") -> Column:
    """A struct of the `spans` of secrets in a whole text, and of the text `masked`.

    A span has a kind, a start and an exclusive end in code points. Kinds are assign (a
    value given to a password, secret, token or API key), access (an access key), hex (24
    or more hexadecimal digits) and novel: a string of 16 or more characters near a
    sensitive word that adds at least `share` of its length in compressed bytes. Spans of
    different kinds may overlap. A null text has no spans and stays null.
    """
    return _scanner(share, mask)(text)


@lru_cache(maxsize=8)
def _scanner(share: float, mask: str) -> Callable[[Column], Column]:
    @arrow_udf("struct<spans: array<struct<kind: string, start: int, end: int>>, masked: string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty()
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            rows = []
            for text in batch:
                text = text.as_py()
                spans = spans_of(text, novelty, share) if text else []
                listed = [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
                rows.append({"spans": listed, "masked": without(text, spans, mask) if spans else text})
            yield pa.array(rows, pa.struct([("spans", pa.list_(span)), ("masked", pa.string())]))

    return scan.asNondeterministic()  # else a filter on the spans runs the scan twice
