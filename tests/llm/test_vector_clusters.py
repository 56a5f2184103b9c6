"""Zone-map clustering against plain k-means, and the pruning and curve behind it."""

import hashlib
from itertools import product

import numpy as np
import pytest

from tickbars.llm import vector_clusters as V

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int):
    x = np.array(list(vectors.values()))
    chosen = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = np.array([vectors[i] for i in chosen])
    for k in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        for c in set(nearest) if k < rounds else ():
            centroids[c] = x[nearest == c].sum(0) // (nearest == c).sum()
    return dict(zip(vectors, zip(nearest.tolist(), distances.min(1).tolist()))), centroids


def test_clusters_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 5))
    rows = [(i, (middles[i % 6] + 0.1 * rng.normal(size=5)).tolist(), "x") for i in range(300)]
    rows += [(1000 + i, rows[0][1], "copy") for i in range(150)]
    odd = [(1, None, ""), (2, [], ""), (3, [1.0] * 4, ""), (4, [1.0, None, 1.0, 1.0, 1.0], ""), (5, [float("nan")] * 5, ""), (6, [float("-inf")] * 5, "")]
    table = spark.createDataFrame(rows + [(5000 + i, *rest) for i, *rest in odd], SCHEMA).repartition(7)
    vectors = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    expected, centroids = plain_clusters(vectors, 6, 3)
    got = {r["vec_id"]: r for r in V.cluster_vectors(table, clusters=6, components=5).collect()}
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == expected
    inertia = sum(d for _, d in expected.values())
    for r in got.values():
        assert r["inertia"] == inertia
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_empty_missing_ids_ties_and_huge_components(spark):
    assert V.cluster_vectors(spark.createDataFrame([], SCHEMA), components=2).collect() == []
    rows = [(None, [0.0, 0.0], ""), (7, [1.0, 1.0], ""), (7, [1.0, 1.0], ""), (8, [1.0, 1.0], ""), (9, [1e30, -1e30], "")]
    got = V.cluster_vectors(spark.createDataFrame(rows, SCHEMA), components=2).collect()
    assert len(got) == 5
    # equal vectors go to the smallest of the equal centroids
    assert len({r["cluster"] for r in got if r["vec_id"] in (7, 8)}) == 1
    assert [r["distance"] for r in got if r["vec_id"] == 9] == [0]


def test_box_bounds_never_lose_the_nearest_centroid_and_leave_few():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (40, 3))
    left = []
    for _ in range(200):
        low = rng.integers(-100, 100, 3)
        high = low + rng.integers(0, 30, 3)
        points = rng.integers(low, high + 1, (50, 3))
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        found = V.candidates(low, high, centroids)
        assert set(nearest) <= set(found)
        left.append(len(found))
    assert np.mean(left) < 10


@pytest.mark.parametrize("components, bits", [(2, 4), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(components, bits):
    grid = np.array(list(product(range(1 << bits), repeat=components)))
    order = sorted(range(len(grid)), key=lambda i: V.hilbert_keys(grid, bits)[i].tobytes())
    steps = np.abs(np.diff(grid[order], axis=0)).sum(1)
    assert (steps == 1).all()
