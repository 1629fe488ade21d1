"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints within a small distance are found by multi-index hashing. A fingerprint is
cut into segments. If two differ in few bits, then they are nearly equal in one segment at
least, so each looks up all values close to its own there and compares whole fingerprints
with what it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estate_audit.llm.components import components
from estate_audit.llm.storage import saved

BITS = 64
#: With more and shorter segments, large groups of near copies have no leader in common.
MOST_SEGMENTS = 3


def text_fingerprint(text: str, shingle: int, seed: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)].tolist()
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], seed) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())])
    bits = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 8 * 4096):
        bits += np.unpackbits(np.frombuffer(hashes[part : part + 8 * 4096], np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """A text's fingerprint: the bits that are set in over half of its shingles' hashes.

    A shingle is a run of `shingle` words, A-Z in lower case, joined by spaces and hashed
    with XXH64; a shorter text is one shingle. Null texts and texts without words have
    fingerprint 0.
    """
    return _fingerprinter(shingle, seed)(text)


@lru_cache(maxsize=8)
def _fingerprinter(shingle: int, seed: int) -> Callable[[Column], Column]:
    @arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(text.as_py() or "", shingle, seed) for text in batch], pa.int64())

    return fingerprints


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """Segments to look up as (first bit, width, radius).

    If all segments differed by more than their radius, the sum would exceed the distance.
    """
    low, more = divmod(distance, segments)
    bounds = [BITS * i // segments for i in range(segments + 1)]
    radii = [low if i <= more else low - 1 for i in range(segments)]
    return [(a, b - a, radius) for a, b, radius in zip(bounds, bounds[1:], radii) if radius >= 0]


def cheapest_segments(distance: int, count: int) -> int:
    """How many segments find the links between `count` fingerprints with the least work.

    Fewer and longer segments need more look-ups for each fingerprint, and return fewer that
    are not close. All links are found with any number of them.
    """
    def work(segments: int) -> float:
        lookups = [(sum(comb(width, n) for n in range(radius + 1)), width) for _, width, radius in segment_plan(distance, segments)]
        return sum(asked * (1 + count / 2**width) for asked, width in lookups)

    return min(range(2, MOST_SEGMENTS + 1), key=work)


def places(values: Column, segment: int) -> Column:
    """Places of a segment's values in the index."""
    return F.transform(values, lambda value: F.struct(F.lit(segment).alias("segment"), value.alias("part")))


def ball(part: Column, width: int, radius: int) -> Column:
    """All values of a segment that differ from its own in at most `radius` bits."""
    flips = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(width), size)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: part.bitwiseXOR(flip.cast("long")))


def close_links(fingerprints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links between fingerprints of different `component`, all those within the distance.

    Spark takes the look-ups for as small as the fingerprints they are made from, and would
    broadcast them. Hence the hint to sort and merge.
    """
    value, component = F.col("fingerprint"), F.col("component")
    kept, asked = [], []
    for number, (first, width, radius) in enumerate(segment_plan(distance, segments)):
        part = F.shiftrightunsigned(value, first).bitwiseAND((1 << width) - 1)
        kept.append(places(F.array(part), number))
        asked.append(places(ball(part, width, radius), number))
    stored = fingerprints.select(value.alias("a"), component.alias("of_a"), F.inline(F.concat(*kept)))
    wanted = fingerprints.select(value.alias("b"), component.alias("of_b"), F.inline(F.concat(*asked)))
    near = (F.col("a") > F.col("b")) & (F.col("of_a") != F.col("of_b"))
    near &= F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    on = (stored["segment"] == wanted["segment"]) & (stored["part"] == wanted["part"])
    return stored.join(wanted.hint("merge"), on & near).select("a", "b").distinct()


def links_to_leaders(fingerprints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links of fingerprints to the smallest one that is equal in a segment.

    They join most of a large group of near copies with few links, so that the full search
    needs to return none between its members. The join is merged for the same reason as there.
    """
    value = F.col("fingerprint")
    parts = [
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(value, first).bitwiseAND((1 << width) - 1).alias("part"))
        for i, (first, width, _) in enumerate(segment_plan(distance, segments))
    ]
    placed = fingerprints.select(value.alias("a"), F.inline(F.array(*parts)))
    leaders = saved(placed.groupBy("segment", "part").agg(F.min("a").alias("b")), "leaders")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, distance)
    return placed.hint("merge").join(leaders, ["segment", "part"]).where(near).select("a", "b")


def duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    segments: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's `fingerprint`, and the smallest key reachable over close ones.

    Fingerprints are linked at `distance` or fewer differing bits. Equal fingerprints are
    compared once, however many documents have them. `segments` of the index follow the number
    of fingerprints if not given, and change no result. Returns the key, `fingerprint` and
    `component_id`, one row per document; repeated rows stay repeated, null keys keep a
    group but never name one, and other columns are left out.
    """
    marked = saved(docs.select(key, fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min(key).alias("smallest")), "distinct")
    segments = segments or cheapest_segments(distance, distinct.count())
    coarse = components(links_to_leaders(distinct, distance, segments))
    joined = distinct.join(coarse, distinct["fingerprint"] == coarse["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = saved(joined, "coarse")
    rest = joined.where("fingerprint != component").toDF("a", "b")
    groups = components(close_links(joined, distance, segments).union(rest))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("group")
    )
    named = saved(named, "groups")
    names = saved(named.groupBy("group").agg(F.min("smallest").alias("component_id")), "names")
    found = saved(named.join(names, "group").select("fingerprint", "component_id"), "found")
    return marked.join(found, "fingerprint").select(key, "fingerprint", "component_id")
