"""Clusters of embedding vectors around centroids, with a pivot table to skip distances.

Each vector's distances to a few fixed pivots are worked out once and stored beside it. By the
triangle inequality, the difference between a vector's and a centroid's distance to the same
pivot is a lower bound on the distance between the two. In every round only the centroids whose
bound leaves them a chance get an exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored
from tidelake.llm.vectors import (
    lists,
    matrix,
    per_group,
    squared_distances,
    summed,
    task_sums,
    whole_vectors,
)

DIMENSIONS = 64
SLACK = 1e-6   # far above the rounding of the stored distances, far below one unit of any squared distance's root


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and the exact squared distance."""
    between = np.sqrt(squared_distances(centroids, pivots))
    bounds = np.stack([np.abs(to_pivots - own).max(axis=1) for own in between], axis=1)
    likeliest = bounds.argmin(axis=1)
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)

    def measure(chosen: np.ndarray, centroid: int) -> None:
        exact[chosen, centroid] = squared_distances(rows[chosen], centroids[centroid:centroid + 1])[:, 0]

    for centroid in range(len(centroids)):
        measure(np.flatnonzero(likeliest == centroid), centroid)
    within = np.sqrt(exact.min(axis=1)) * (1 + SLACK) + SLACK
    for centroid in range(len(centroids)):
        measure(np.flatnonzero((bounds[:, centroid] <= within) & (likeliest != centroid)), centroid)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(rows)), cluster]


def _pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their distances to all pivots: ``id, vector, to_pivots array<double>``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = np.sqrt(squared_distances(matrix(batch["vector"], pivots.shape[1]), pivots))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists(distances)],
                                             ["id", "vector", "to_pivots"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return stored(vectors.mapInArrow(measure, f"id {id_type}, vector array<int>, to_pivots array<double>"), "pivots")


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """One row per usable vector with its cluster.

    Components are taken times 1024 and rounded down; unusable vectors are left out, see
    ``whole_vectors``. The first centroids are the vectors whose ids, with the seed, have the smallest
    SHA-256 digests. Each round moves every centroid to the mean of its vectors, rounded down; one
    without vectors stays where it is. With fewer ids than ``clusters`` there are fewer centroids.
    Rows without an id are clustered but start no centroid, and when there is no id at all the
    only centroid is the origin. Repeated rows count as often as they occur, other columns are
    ignored, and an empty table gives an empty result.

    Returns ``<id_col>, cluster int, distance long, cluster_inertia long, inertia long,
    centroid_sha256 string``: the squared distance, its sum over the cluster and over all vectors,
    and a digest of the final centroid.
    """
    vectors = whole_vectors(rows, id_col, vector_col, dimensions)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.where("id is not null").orderBy(digest, "vector").limit(clusters).collect()
    pivots = np.array([row["vector"] for row in first] or [[0] * dimensions], np.int64)
    table = _pivot_table(vectors, pivots)

    centroids = pivots
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                own = matrix(batch["vector"], dimensions)
                cluster, _ = nearest(own, matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
                np.add.at(totals, cluster, np.insert(own.astype(np.int64), dimensions, 1, axis=1))
            yield from task_sums(totals)

        totals = summed(table.mapInArrow(add_up, "slot int, sums array<long>"), len(centroids), dimensions + 1)
        sizes = totals[:, -1:]
        moved = np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)
        if (moved == centroids).all():   # further rounds would change nothing
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch["vector"], dimensions), matrix(batch["to_pivots"], len(pivots)),
                                        centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    assigned = stored(table.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())   # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance",
        per_group(F.col("cluster"), [inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        per_group(F.col("cluster"), digests).alias("centroid_sha256"))
