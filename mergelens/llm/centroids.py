"""Clusters of vectors around their means (Lloyd's algorithm), with bounds that spare most comparisons.

Each vector keeps a lower bound on its distance to every centroid but its own. When the centroids move, that bound must
be loosened. How much a move from p to q can bring a vector x closer depends on where x is: with the angle a that x has
to the direction of the move, seen from the midpoint of p and q, it is at most |pq| * cos(a), since x lies on a hyperbola
with foci p and q inside its asymptotes. A cluster's vectors lie in a sphere around its old centroid, so the plane through
the sphere's centre, p and q gives the smallest such angle, and with it a loosening that is usually far below |pq|. Only
vectors that may be closer to another centroid after that are compared with all of them. Results equal those of comparing
every vector with every centroid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.llm.vectors import finite_vectors, matrix, whole_components
from mergelens.session import fresh_path

#: Relative margin for rounding in square roots.
MARGIN = 1e-9


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, by how much its vectors may have come closer to any other centroid.

    ``radii``: the largest distance of a cluster's vectors from its old centroid.
    """
    move = new - old
    length = np.linalg.norm(move, axis=1)
    to_centre = old[:, None] - (old + new) / 2  # of cluster i, seen from the midpoint of move j
    away = np.linalg.norm(to_centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * move).sum(axis=2) / (away * length), -1, 1))
        spread = np.where(radii[:, None] < away, np.arcsin(np.clip(radii[:, None] / away, 0, 1)), np.pi)
    nearest = np.clip(np.nan_to_num(angle - spread), 0, np.pi / 2)
    closer = length * np.cos(nearest)
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0) * (1 + MARGIN) + MARGIN


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (of several the first), its squared distance, and the distance of the second nearest."""
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    first = squares.argmin(axis=1)
    at = np.arange(len(vectors))
    least = squares[at, first]
    squares[at, first] = np.inf
    return first, least, np.sqrt(squares.min(axis=1))


def assign(rows: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """``rows`` with each vector's nearest centroid, squared distance and lower bound to the others.

    Without ``loosened`` no vector has a cluster yet, and all are compared with all centroids.
    """
    names = [f.name for f in rows.schema]

    def run(batches):
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            vectors = matrix(columns["vector"], centroids.shape[1])
            if loosened is None:
                cluster, squares, lower = nearest_two(vectors, centroids)
            else:
                cluster = columns["cluster"].to_numpy().copy()
                squares = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                lower = columns["lower"].to_numpy() - loosened[cluster]
                unsure = np.flatnonzero(np.sqrt(squares) * (1 + MARGIN) >= lower)
                cluster[unsure], squares[unsure], lower[unsure] = nearest_two(vectors[unsure], centroids)
            columns |= {"cluster": pa.array(cluster, pa.int32()), "distance": pa.array(squares.astype(np.int64)),
                        "lower": pa.array(lower)}
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in names})

    return rows.mapInArrow(run, rows.schema)


def summary(assigned: DataFrame, dimensions: int) -> DataFrame:
    """Per cluster: its vectors, their summed and largest squared distance, and the sum of each component."""
    totals = [F.sum(F.col("vector")[i].cast("long")) for i in range(dimensions)]
    return assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia"),
                                           F.max("distance").alias("farthest"), F.array(*totals).alias("totals"))


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, dimensions: int = 64, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to one of ``clusters`` centroids that move to their vectors' means ``rounds`` times.

    Vectors with another number of components than ``dimensions``, or with a component that is null or not finite, are
    left out. The first centroids are the vectors whose ids have the smallest SHA-256 with ``seed``; there are fewer if
    there are fewer vectors. Means are rounded down, ties go to the smaller number, and a centroid without vectors stays.

    Returns (id, ``cluster``, squared ``distance``) per vector, and per centroid that has vectors ``cluster``,
    ``centroid``, its number of ``vectors`` and their summed distance, ``inertia``. Distances are those of components in
    steps of 1/256. Rows with repeated or null ids stay apart.
    """
    spark = rows.sparkSession
    kept = finite_vectors(rows, vector_col).where(F.size(f"`{vector_col}`") == dimensions)
    vectors = kept.select(F.col(f"`{id_col}`").alias("id"), whole_components(vector_col).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], float).reshape(-1, dimensions)
    state = vectors.select("id", "vector", F.lit(None).cast("int").alias("cluster"),
                           F.lit(None).cast("long").alias("distance"), F.lit(None).cast("double").alias("lower"))
    loosened = None
    for left in range(rounds if first else -1, -1, -1):
        path = fresh_path(spark, "clusters")
        assign(state, centroids, loosened).write.parquet(path)
        state = spark.read.parquet(path)
        if left:
            moved = centroids.copy()
            radii = np.zeros(len(centroids))
            for r in summary(state, dimensions).collect():  # one row per cluster
                moved[r.cluster] = [total // r.vectors for total in r.totals]
                radii[r.cluster] = np.sqrt(r.farthest)
            loosened, centroids = loosening(centroids, moved, radii), moved
    numbered = spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)],
                                     "cluster int, centroid array<long>")
    return (state.select(F.col("id").alias(id_col), "cluster", "distance"),
            summary(state, dimensions).join(numbered, "cluster").select("cluster", "centroid", "vectors", "inertia"))


def cluster_digests(embeddings: DataFrame) -> DataFrame:
    """Per vector its cluster and squared distance, the summed distances of its cluster and of all, and a digest of its
    centroid's components."""
    assigned, centroids = cluster_vectors(embeddings)
    parts = F.array_join(F.col("centroid").cast("array<string>"), ",")
    # one row per cluster
    known = centroids.withColumn("total", F.sum("inertia").over(Window.partitionBy())).select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.col("total").alias("inertia"),
        F.sha2(parts, 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
