"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms. Of a turned vector only
the largest coordinate and its sign are kept; close vectors mostly agree in it. Two such
hashes form a bucket. Each vector is placed in its own bucket of several tables and in the
next best ones, and vectors that share a bucket are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estate_audit.llm.components import components
from estate_audit.llm.storage import saved

TABLES = 6
PROBES = 3
#: Vectors of one bucket that a task compares with as many others at a time.
BLOCK = 512
#: Places in buckets that one call compares, about; a vector with several of them is sent once.
PLACES = 8192


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the length must be a power of two."""
    size = rows.shape[1]
    step = 1
    while step < size:
        pairs = rows.reshape(len(rows), size // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        step *= 2
    return rows


def corners(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best and second best corner of the cross-polytope for each row, and what the second loses."""
    size = 1 << max(1, (rows.shape[1] - 1).bit_length())
    turned = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    random = np.random.default_rng(seed)
    for _ in range(3):
        turned = hadamard(turned * random.choice([-1.0, 1.0], size)) / np.sqrt(size)
    order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
    values = np.take_along_axis(turned, order, axis=1)
    swap = np.abs(values[:, 0]) < np.abs(values[:, 1])
    order[swap], values[swap] = order[swap][:, ::-1], values[swap][:, ::-1]
    found = order * 2 + (values < 0)
    return found[:, 0], found[:, 1], np.abs(values[:, 0]) - np.abs(values[:, 1])


def buckets_of(rows: np.ndarray) -> np.ndarray:
    """For each row the buckets of every table, each with its number in the upper bits."""
    found = []
    for table in range(TABLES):
        (a, next_a, _), (b, next_b, _) = corners(rows, 2 * table), corners(rows, 2 * table + 1)
        found += [table << 50 | x.astype(np.int64) << 25 | y for x, y in ((a, b), (next_a, b), (a, next_b))]
    return np.stack(found, axis=1)


@lru_cache(maxsize=1)
def _bucketer() -> Callable[[Column], Column]:
    @arrow_udf("array<bigint>")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lists = batch.to_pylist()
            rows = np.empty((len(lists), TABLES * PROBES), np.int64)
            lengths = np.array([len(x) for x in lists], int)
            for size in np.unique(lengths):
                same = np.flatnonzero(lengths == size)
                rows[same] = buckets_of(np.array([lists[i] for i in same], float))
            yield pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))

    return buckets


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of an array."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of very small or large values are lost
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def roots_of(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` nodes the smallest one that the links lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[first], root[second])
        after = root.copy()
        np.minimum.at(after, first, low)
        np.minimum.at(after, second, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def linked_by(similarity: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        """Links within parts of buckets, or between two parts of one.

        A pair is counted in the first bucket that both vectors share.
        """
        table = table.sort_by("id")
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        rows, buckets = unit(flat(table["embedding"])), flat(table["buckets"])
        places = table["places"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), places.value_lengths().to_numpy())
        bucket, part, one, two = (field.to_numpy() for field in places.flatten().flatten())
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()[row]
        order = np.lexsort((two, one, bucket, label))
        row, bucket, part, one, two, label = (x[order] for x in (row, bucket, part, one, two, label))
        ends = np.flatnonzero(np.any([x[1:] != x[:-1] for x in (label, bucket, one, two)], axis=0)) + 1

        pairs = [np.zeros((3, 0), np.int64)]
        for start, end in zip([0, *ends], [*ends, len(row)]):
            left = right = row[start:end]
            if one[start] != two[start]:
                first = part[start:end] == one[start]
                left, right = left[first], right[~first]
            a, b = np.nonzero(rows[left] @ rows[right].T >= similarity)
            if one[start] == two[start]:
                a, b = a[a < b], b[a < b]
            if len(a):
                pairs.append(np.stack([left[a], right[b], np.full(len(a), bucket[start])]))
        first, second, bucket = np.concatenate(pairs, axis=1)

        root = ids[roots_of(first, second, len(ids))]
        counted = np.ones(len(first), bool)
        for table_start in range(0, TABLES * PROBES, PROBES):
            for a in range(table_start, table_start + PROBES):
                shared = buckets[first, a]
                for b in range(table_start, table_start + PROBES):
                    counted &= ~((shared == buckets[second, b]) & (shared < bucket))
        first, second = first[counted], second[counted]
        links = np.bincount(first, copies[second], len(ids)) + np.bincount(second, copies[first], len(ids))
        used = (links > 0) | (root != ids)
        return pa.table({"id": ids[used], "links": links[used].astype(np.int64), "root": root[used]})

    return compare


def duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.93, key: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """Each vector's number of links, and the smallest key reachable over links.

    Vectors are linked if their labels are equal and their cosine is at least `similarity`.
    Null, empty and zero vectors, vectors with null or non-finite components, and vectors
    without a label link with nothing, and vectors of different lengths not with each other.
    Returns the key, `n_links` and `component_id`, one row per vector; other columns are left
    out. Keys are integers.

    Equal vectors are hashed and compared once. A bucket with many vectors is cut into parts,
    and each pair of parts is compared on its own. Many small buckets, or few pairs of parts,
    make up one call, of which only counts and roots are returned.
    """
    usable = F.expr("size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x != 0)")
    rows = vectors.select(F.col(key).alias("id"), F.col(embedding).alias("v"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", F.coalesce(usable & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False)))
    distinct = rows.where("usable").groupBy("label", F.col("v").alias("embedding"))
    distinct = saved(distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    hashed = saved(distinct.withColumn("buckets", _bucketer()(F.col("embedding"))), "hashed-vectors")

    bucket = ["label", "length", "bucket"]
    placed = hashed.select("id", "label", F.size("embedding").alias("length"), F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = saved(placed.groupBy(*bucket).count().where("count > 1"), "buckets")
    parts = F.ceil(F.col("count") / BLOCK)
    calls = 1 + (sizes.agg(F.sum(F.col("count") * parts)).first()[0] or 0) // PLACES
    members = placed.join(sizes, bucket).withColumn("part", F.pmod(F.xxhash64("id"), parts))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns(
        {"one": F.least("part", "other"), "two": F.greatest("part", "other")}
    )
    call = F.pmod(F.xxhash64(*bucket, "one", "two"), F.lit(calls))
    sent = members.repartition("id").groupBy("id", "length", call.alias("call")).agg(
        F.collect_list(F.struct("bucket", "part", "one", "two")).alias("places")
    )
    compared = sent.join(hashed, "id").groupBy("length", "call")
    links = saved(compared.applyInArrow(linked_by(similarity), "id bigint, links bigint, root bigint"), "vector-links")

    groups = components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = saved(
        found.select(
            "label",
            F.col("embedding").alias("v"),
            F.lit(True).alias("usable"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "linked-vectors",
    )
    return rows.join(found, ["label", "v", "usable"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
