"""Clusters compared with measuring every vector against every centroid in Python's own integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from quarry.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, id long"


def plain_clusters(vectors: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    order = sorted(vectors, key=lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    middle = [list(vector) for _, vector in order[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(middle))

    for _ in range(rounds):
        which = [nearest(vector)[1] for _, vector in vectors]
        for number in set(which):
            members = [vector for (_, vector), w in zip(vectors, which) if w == number]
            middle[number] = [sum(column) // len(members) for column in zip(*members)]
    found = [(ident, *nearest(vector)[::-1]) for ident, vector in vectors]
    total = lambda some: sum(distance for _, _, distance in some)
    return [(i, c, d, total([f for f in found if f[1] == c]), total(found), middle[c]) for i, c, d in found]


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(6) * 2 + i % 5).tolist(), "x", 7) for i in range(300)]
    rows += [(300 + i, rows[7][1], None, None) for i in range(200)] + [(7, rows[7][1], None, 1), (None, rows[8][1], None, 1), (900, [1e6] * 6, None, 1)]
    odd = [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0] * 5 + [None]), (604, [1.0] * 5 + [math.nan]), (605, [1.0] * 5 + [math.inf]), (606, [-1e300] * 6)]
    table = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], SCHEMA).repartition(4)
    kept = [(row[0], [math.floor(64 * x) for x in row[1]]) for row in rows]
    got = centroids.clusters(centroids.integer_vectors(table, dimensions=6), k=7, rounds=3).collect()
    order = lambda found: sorted(found, key=lambda row: (row[0] is None, row))
    assert order([tuple(row) for row in got]) == order(plain_clusters(kept, 7, 3))


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5]), (2, [-0.5, 0.25])], "vec_id long, embedding array<double>")
    found = centroids.clusters(centroids.integer_vectors(two, dimensions=2)).collect()
    assert [row["distance"] for row in found] == [0, 0] and len({row["cluster"] for row in found}) == 2
    assert centroids.clusters(centroids.integer_vectors(two.limit(0), dimensions=2)).collect() == []


@settings(max_examples=60, deadline=None)
@given(
    arrays(np.int64, (12, 5), elements=st.one_of(st.integers(-2, 2), st.integers(-(1 << 27), (1 << 27) - 1))),
    arrays(np.int64, (4, 5), elements=st.one_of(st.integers(-2, 2), st.integers(-(1 << 27), (1 << 27) - 1))),
)
def test_filter_never_loses_the_nearest_centroid(vectors, middle):
    axes = centroids.principal_axes(vectors.astype(float))
    which, distance = centroids.nearest(vectors, *centroids.leading_part(vectors, axes, 2), middle, axes)
    whole = [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in middle] for v in vectors]
    assert list(zip(distance, which)) == [min((d, n) for n, d in enumerate(row)) for row in whole]
