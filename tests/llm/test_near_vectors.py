"""Groups of near copies that fill many parts of buckets, compared with all pairs of vectors."""

import numpy as np

from estate_audit.llm import vectors


def brute_force(rows, similarity):
    """Links and the smallest reachable id of each vector, from all pairs."""
    links = {i: set() for i, _, _ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i != j and label == other and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= similarity:
                    links[i].add(j)
    lowest = {}
    for i in sorted(links):
        reached, left = set(), [i]
        while left:
            node = left.pop()
            if node not in reached:
                reached.add(node)
                left += links[node]
        lowest[i] = min(reached)
    return {i: (len(links[i]), lowest[i]) for i in links}


def test_large_groups_link_as_all_pairs_do(spark, monkeypatch):
    # Made-up vectors: near copies of a few centres, exact copies, and vectors like no other.
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "PLACES", 500)
    random = np.random.default_rng(1)
    rows = []
    for length, label, copies in ((32, "a", 150), (32, "b", 90), (24, "a", 60), (32, "a", 3)):
        centre = random.normal(size=length)
        rows += [(centre + random.normal(size=length) * 0.03, label) for _ in range(copies)]
        rows += [(centre, label)] * 3 + [(random.normal(size=length), label) for _ in range(20)]
    numbers = random.permutation(len(rows))
    rows = [(int(i), v.tolist(), label) for i, (v, label) in zip(numbers, rows)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.duplicate_vectors(frame).collect()}
    assert found == brute_force(rows, 0.93)
    assert max(n for n, _ in found.values()) >= 152
