"""Clusters of vectors around centroids, worked out in integers so that every run agrees.

Each vector is rotated to the principal axes of a sample and stored with its ``LEADING`` first
coordinates there and the length of the rest. The distance within those coordinates, plus the
squared difference of the two lengths, is never above the whole distance. A centroid for which
that bound exceeds the distance to a nearer one is passed over; only the others are measured in
full, as integers. Rounding in the rotation is allowed for, so the filter changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import run_folder

DIMENSIONS, SCALE, CENTROIDS, ROUNDS = 64, 64, 16, 3
# Rotated coordinates that are stored, and vectors that the rotation is fitted to.
LEADING, SAMPLE_ROWS = 8, 4_096
# Largest component, up to which squared distances fit into 64 bits.
LARGEST = 1 << 27
# Share of the vectors' squared lengths that a bound may be off by rounding.
ROUNDING = 1e-9


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(id, vector)``: the vectors' components times ``scale``, rounded down to integers.

    Left out are vectors that are null or have another number of components, a component that
    is null or not finite, or an integer beyond ``LARGEST``, with which distances would overflow.
    """
    value = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))) * scale
    usable = (F.size(vector_col) == dimensions) & F.forall(vector_col, lambda x: (value(x) >= -LARGEST) & (value(x) < LARGEST))
    # NaN is greater than any number in comparisons, so it fails the second one.
    return vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(value(x)).cast("int")).alias("vector"))


def hash_order(id_col: str = "id", seed: int = 1) -> Column:
    """A fixed random order of ids: the hash of ``seed:id``, in hexadecimal digits."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Directions of greatest spread in ``sample``, one a column, the greatest first."""
    return np.linalg.eigh(np.atleast_2d(np.cov(sample.T, bias=True)))[1][:, ::-1]


def leading_part(vectors: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """First ``leading`` coordinates of ``vectors`` along ``axes``, and the length of the others."""
    turned = vectors @ axes
    return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)


def nearest(vectors: np.ndarray, leads: np.ndarray, rests: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest of ``centroids``, for each vector; the smaller number on ties."""
    c_leads, c_rests = leading_part(centroids.astype(float), axes, leads.shape[1])
    bounds = np.stack([((leads - lead) ** 2).sum(axis=1) + (rests - rest) ** 2 for lead, rest in zip(c_leads, c_rests)])
    slack = ROUNDING * (1 + (leads**2).sum(axis=1) + rests**2 + (c_leads**2).sum(axis=1).max() + (c_rests**2).max())
    which = bounds.argmin(axis=0)
    least = ((vectors - centroids[which]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[number] <= least + slack) & (which != number))
        distance = ((vectors[near] - centroid) ** 2).sum(axis=1)
        closer = (distance < least[near]) | (distance == least[near]) & (number < which[near])
        which[near[closer]], least[near[closer]] = number, distance[closer]
    return which, least


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def _stored(vectors: DataFrame, axes: np.ndarray, path: str) -> DataFrame:
    """Writes ``vectors`` with the leading coordinates and the length of the rest, and reads them back."""
    width, leading = len(axes), min(LEADING, len(axes))

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads, rests = leading_part(_matrix(batch.column("vector"), width, float), axes, leading)
            packed = pa.ListArray.from_arrays(pa.array(np.arange(0, leads.size + 1, leading), pa.int32()), pa.array(leads.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, pa.array(rests)], [*batch.schema.names, "lead", "rest"])

    kind = vectors.schema["id"].dataType.simpleString()
    vectors.mapInArrow(turned, f"id {kind}, vector array<int>, lead array<double>, rest double").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"), len(axes), np.int64)
    leads, rests = _matrix(batch.column("lead"), min(LEADING, len(axes)), float), batch.column("rest").to_numpy(zero_copy_only=False)
    return (vectors, *nearest(vectors, leads, rests, centroids, axes))


def moved_centroids(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids moved to the means of their vectors, rounded down; one without vectors stays.

    Each task adds up its vectors by cluster, so only a row for each task and cluster is shuffled.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors, which, _ = _assigned(batch, centroids, axes)
            order = np.argsort(which, kind="stable")
            found, first = np.unique(which[order], return_index=True)
            total[found] += np.add.reduceat(vectors[order], first, axis=0) if len(order) else 0
            counts += np.bincount(which, minlength=len(centroids))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), pa.array(list(total[some]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = stored.select("vector", "lead", "rest").mapInArrow(sums, "cluster int, n long, total array<long>")
    # Each sum is taken as a decimal, which no number of vectors overflows.
    exact = [F.sum(F.col("total")[i].cast("decimal(20,0)")).alias(f"d{i}") for i in range(len(axes))]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        moved[row["cluster"]] = [int(row[f"d{i}"]) // row["n"] for i in range(len(axes))]
    return moved


def clusters(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Assigns integer ``vectors`` (``id``, ``vector``) to ``k`` centroids: ``id, cluster, distance, cluster_inertia, inertia, centroid``.

    The first centroids are the vectors whose ids come first in ``hash_order``, rows without an
    id last. Each round assigns every vector to its nearest centroid by squared distance, the
    smaller number on ties, and moves the centroids; then vectors are assigned once more. With
    fewer than ``k`` vectors there are fewer centroids, and with none the result is empty. An
    inertia, the sum of distances in a cluster or in all, is null where it exceeds 64 bits.

    The driver holds a sample of ``SAMPLE_ROWS`` vectors and the centroids. The vectors with
    their rotated coordinates, and the last assignment, are written to the shared checkpoint
    folder, so that lost executors cost no earlier round.
    """
    spark, order = vectors.sparkSession, hash_order(seed=seed)
    sample = vectors.select("vector", order.alias("order")).orderBy(F.col("order").asc_nulls_last(), "vector").limit(max(SAMPLE_ROWS, k)).collect()
    kind = vectors.schema["id"].dataType.simpleString()
    if not sample:
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    first = np.array([row["vector"] for row in sample], np.int64)
    centroids, axes = first[:k].copy(), principal_axes(first.astype(float))
    path = run_folder(spark, "centroids")
    stored = _stored(vectors, axes, f"{path}/vectors")
    for _ in range(rounds):
        centroids = moved_centroids(stored, centroids, axes)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, which, distance = _assigned(batch, centroids, axes)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(which, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    stored.mapInArrow(assigned, f"id {kind}, cluster int, distance long").write.parquet(f"{path}/assigned")
    found = spark.read.parquet(f"{path}/assigned")
    sums = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    rows = [(number, fits(total), fits(sum(sums.values())), centroids[number].tolist()) for number, total in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
