"""Vector codes and clusters against plain Python restatements with whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelake.llm import centroid_clusters, vector_codes
from tidelake.llm.vectors import squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, distance int"


def _rows(count: int, wild: float = 1.0):
    """Vectors around a few centres with copies, ties and some that cannot be used."""
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3 * wild, (5, 64))
    rows = [[k, (centres[k % 5] + rng.normal(0, 0.05, 64)).astype(np.float32).tolist(), k % 3 or None, "kept", None] for k in range(count)]
    for k in range(0, count, 4):
        rows[k][1] = rows[0][1]
    for k, bad in ((3, None), (7, [float("nan")] * 64), (11, [float("inf")] + [0.0] * 63), (13, [None] + [0.5] * 63), (17, [])):
        if k < count:
            rows[k][1] = bad
    return rows


def _usable(rows):
    """Ids, labels and whole numbers of the vectors that count."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return [r[0] for r in kept], [r[2] for r in kept], [[math.floor(1024 * x) for x in r[1]] for r in kept]


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def _nearest(vector, points):
    return min((_distance(vector, point), k) for k, point in enumerate(points))


def _moved(points, vectors, owners):
    """Each point at the mean of its vectors, rounded down."""
    out = []
    for k, point in enumerate(points):
        own = [v for v, owner in zip(vectors, owners, strict=True) if owner == k]
        out.append([sum(c) // len(own) for c in zip(*own, strict=True)] if own else point)
    return out


def _spell(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


@pytest.mark.parametrize("count,wild", [(400, 1.0), (5, 1.0), (60, 100_000.0)])
def test_clusters(spark, count, wild):
    rows = _rows(count, wild)
    ids, _, vectors = _usable(rows)
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest())
    centroids = [vectors[k] for k in order[:8]]
    for _ in range(10):
        centroids = _moved(centroids, vectors, [_nearest(v, centroids)[1] for v in vectors])
    near = [_nearest(v, centroids) for v in vectors]
    total = sum(d for d, _ in near)
    want = {i: (c, d, sum(e for e, other in near if other == c), total, _spell(centroids[c]))
            for i, (d, c) in zip(ids, near, strict=True)}
    got = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == want and len(got) == len(want)


@pytest.mark.parametrize("count", [700, 6])
def test_codes(spark, count):
    rows = _rows(count)
    ids, labels, vectors = _usable(rows)
    codes, errors, entries = [""] * len(ids), [0] * len(ids), []
    for part in range(4):
        own = [v[16 * part:16 * part + 16] for v in vectors]
        book = own[:256]
        for _ in range(4):
            book = _moved(book, own, [_nearest(v, book)[1] for v in own])
        for k, v in enumerate(own):
            distance, entry = _nearest(v, book)
            codes[k] += f"{entry:02x}"
            errors[k] += distance
        entries += [x for entry in book for x in entry]
    by_label = {label: sum(e for e, other in zip(errors, labels, strict=True) if other == label) for label in set(labels)}
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == {
        i: (code, error, by_label[label], _spell(entries)) for i, code, error, label in zip(ids, codes, errors, labels, strict=True)}
    assert len(got) == len(ids)


def test_no_vectors_and_no_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    nameless = spark.createDataFrame([(None, [0.5] * 64, None, "", 1), (None, [0.25] * 64, None, "", 1), (1, [0.5] * 64, 1, "", 1),
                                      (1, [0.5] * 64, 1, "", 1)], SCHEMA)
    for operator in (centroid_clusters.cluster_vectors, vector_codes.compress_vectors):
        assert operator(none).count() == 0
        assert operator(nameless).count() == 4
        assert operator(nameless.where(F.col("vec_id").isNull())).count() == 2


def test_curve_visits_neighbours():
    """Each step on the curve through a grid goes to an adjacent cell."""
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = vector_codes.hilbert_keys(cells, bits)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shortlists_keep_the_nearest_entry_and_drop_others():
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (30, 16))
    blocks = centres[:, None] + rng.integers(-20, 20, (30, 64, 16))
    listed = vector_codes.shortlists(blocks.min(axis=1), blocks.max(axis=1), centres)
    for block, allowed in zip(blocks, listed, strict=True):
        assert allowed[squared_distances(block, centres).argmin(axis=1)].all()
    assert listed.mean() < 0.2


def test_bounds_spare_distances():
    """Vectors near their centroids need few exact distances."""
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (8, 64))
    rows = centroids[rng.integers(0, 8, 800)] + rng.integers(-9, 9, (800, 64))
    measured, plain = [], centroid_clusters.squared_distances
    centroid_clusters.squared_distances = lambda a, b: measured.append(len(a) * len(b)) or plain(a, b)
    try:
        cluster, _ = centroid_clusters.nearest(rows, np.sqrt(plain(rows, centroids)), centroids, centroids)
    finally:
        centroid_clusters.squared_distances = plain
    assert (cluster == plain(rows, centroids).argmin(axis=1)).all() and sum(measured) < 2 * len(rows)
