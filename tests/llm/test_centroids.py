import hashlib
import math
import random

import numpy as np

from mergelens.llm import centroids


def plain_clusters(rows, clusters, rounds, seed):
    """Lloyd's algorithm over (id, whole components), every vector with every centroid."""
    drawn = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in rows]
        for i in range(len(centres)):
            if own := [v for (_, v), c in zip(rows, found, strict=True) if c == i]:
                centres[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, *nearest(v)[::-1]) for i, v in rows], centres


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, distance int")


def test_bounds_change_no_assignment(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.15) for x in rng.choice(middles)] for _ in range(700)]
    vectors += vectors[:40]  # ties
    odd = [None, [], [0.1] * 3, [0.1, None, 0.2, 0.3], [0.1, math.nan, 0.2, 0.3], [0.1, -math.inf, 0.2, 0.3]]
    found, centres = centroids.cluster_vectors(
        table(spark, [(i, v, "x", 1) for i, v in enumerate(vectors + odd)]), clusters=9, rounds=5, dimensions=4, seed=7)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in enumerate(vectors)]
    want, want_centres = plain_clusters(whole, 9, 5, 7)
    assert sorted(map(tuple, found.collect())) == want
    for r in centres.collect():
        own = [d for _, c, d in want if c == r.cluster]
        assert (r.centroid, r.vectors, r.inertia) == (want_centres[r.cluster], len(own), sum(own))


def test_loosening_is_safe_and_below_the_full_move():
    rng = np.random.default_rng(4)
    for _ in range(200):
        old = rng.normal(size=(5, 3)) * 10
        new = old + rng.normal(size=(5, 3))
        radii = rng.uniform(0, 6, 5)
        radii[0] = 0
        allowed = centroids.loosening(old, new, radii)
        full = np.linalg.norm(new - old, axis=1)
        assert (allowed <= full.max() + 1e-6).all()
        inside = rng.normal(size=(5, 300, 3))
        inside *= (radii[:, None] / np.linalg.norm(inside, axis=2))[:, :, None]
        points = old[:, None] + inside
        for i in range(5):
            for j in set(range(5)) - {i}:
                closer = np.linalg.norm(points[i] - old[j], axis=1) - np.linalg.norm(points[i] - new[j], axis=1)
                assert closer.max() <= allowed[i]


def test_fewer_vectors_than_clusters_and_none(spark):
    few = centroids.cluster_vectors(table(spark, [(None, [1.0, 0.0], None, None), (None, [1.0, 0.0], None, None),
                                                  (3, [-2.0, 0.5], None, None)]), dimensions=2)
    assert sorted(r.distance for r in few[0].collect()) == [0, 0, 0]
    assert centroids.cluster_digests(table(spark, [])).collect() == []
