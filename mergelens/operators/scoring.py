"""Vectorised forest scoring from the node table.

Every Arrow batch of rows walks one tree after the other, level by level,
with NumPy gathers; one tree's arrays fit into a core's cache.  The forest
travels to the executors as one flat array per tree, built there, which is far
lighter than shipping the serialised MLlib model with every job.  The result
is the MLlib probability - the mean over trees of the reached leaf's share
of accepted training weight - and it is checked against MLlib in the tests.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.session import fresh_path

# Runs in Python workers; ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A node of a packed tree. Leaves have -1 as children and feature; children are places in the tree's array.
NODE = np.dtype([("feature", "i4"), ("left", "i4"), ("right", "i4"), ("threshold", "f8"), ("cover", "f8"), ("value", "f8")])
#: Nodes of the trees that are broadcast together.
BLOCK_NODES = 1_000_000


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    """One tree as an array that starts with its root."""
    pdf = pdf.sort_values("node_id")
    ids = pdf["node_id"].to_numpy(np.int64)
    nodes = np.zeros(len(pdf), NODE)
    for side in ("left", "right"):
        child = pdf[f"{side}_id"].to_numpy(dtype=float)
        nodes[side] = np.where(np.isnan(child), -1, np.searchsorted(ids, np.nan_to_num(child)))
    nodes["feature"] = pdf["feature_index"].fillna(-1)
    nodes["threshold"], nodes["cover"], nodes["value"] = pdf["threshold"].fillna(0.0), pdf["cover"], pdf["p_accepted"]
    return pd.DataFrame({"tree_id": pdf["tree_id"].iloc[:1], "size": len(pdf), "nodes": [nodes.tobytes()]})


def packed_trees(nodes: DataFrame) -> DataFrame:
    """One row per tree: tree_id, size and its nodes as an array of ``NODE``; written once.

    Nodes are numbered so that a tree's root has its smallest number.
    """
    spark, path = nodes.sparkSession, fresh_path(nodes.sparkSession, "packed-trees")
    cover = "cover" if "cover" in nodes.columns else F.lit(0.0).alias("cover")
    nodes.select("tree_id", "node_id", "feature_index", "threshold", "left_id", "right_id", cover, "p_accepted").repartition(
        python_partitions(spark), "tree_id").groupBy("tree_id").applyInPandas(
        _pack, "tree_id INT, size LONG, nodes BINARY").write.parquet(path)
    return spark.read.parquet(path)


def broadcast_trees(nodes: DataFrame, block_nodes: int = BLOCK_NODES) -> tuple[list, int]:
    """The packed trees in broadcasts of about ``block_nodes`` nodes, and how many trees there are.

    The driver holds one block at a time.
    """
    spark, packed = nodes.sparkSession, packed_trees(nodes)
    blocks, size = [[]], 0
    sizes = packed.select("tree_id", "size").orderBy("tree_id").collect()  # one small row per tree
    for tree, nodes_of_tree in sizes:
        if blocks[-1] and size + nodes_of_tree > block_nodes:
            blocks.append([])
            size = 0
        blocks[-1].append(tree)
        size += nodes_of_tree

    def fetched(block):
        found = packed.where(F.col("tree_id").isin(block)).orderBy("tree_id").select("nodes").toArrow()
        return [nodes.as_py() for nodes in found["nodes"]]

    return [spark.sparkContext.broadcast(fetched(block)) for block in blocks], len(sizes)


def reached_values(tree: np.ndarray, X: np.ndarray, tested: np.ndarray | None = None) -> np.ndarray:
    """The value of the leaf that each row of X reaches. ``tested``, if given, gets the features that its path tests.

    Rows still at an inner node are kept in a shrinking active list, so the work is the total path length.
    """
    feature, threshold, left, right = (np.ascontiguousarray(tree[c]) for c in ("feature", "threshold", "left", "right"))
    node, active = np.zeros(len(X), np.int64), np.arange(len(X))
    while True:
        at = node[active]
        inner = feature[at] >= 0
        active, at = active[inner], at[inner]
        if not active.size:
            return tree["value"][node]
        if tested is not None:
            tested[active, feature[at]] = True
        node[active] = np.where(X[active, feature[at]] <= threshold[at], left[at], right[at])


def values_after_swaps(tree: np.ndarray, X: np.ndarray, swaps) -> np.ndarray:
    """``reached_values`` of X, then of X with each swap: a column and its other values.

    Only rows whose path tests the column go through the tree again.
    """
    tested = np.zeros(X.shape, bool)
    found = np.tile(reached_values(tree, X, tested), (1 + len(swaps), 1))
    for values, (column, others) in zip(found[1:], swaps):
        again = np.flatnonzero(tested[:, column] & (others != X[:, column]))
        if again.size:
            rows = X[again]
            rows[:, column] = others[again]
            values[again] = reached_values(tree, rows)
    return found


def python_partitions(spark: SparkSession) -> int:
    """Partitions for a CPU-heavy Python stage: at least two per core, and
    never fewer than the shuffle partitions the cluster is configured for.
    (Adaptive execution would otherwise merge small inputs into one or two
    partitions, which suits JVM stages but leaves Python work on one core.)"""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * spark.sparkContext.defaultParallelism, shuffle)


def matrix_scorer(spark: SparkSession, nodes: DataFrame):
    """A function for Python workers: feature matrix in, probabilities out.

    With ``swaps``, pairs of a column and other values for it, the first row of the result is for the matrix as it is and
    one more row for each swap."""
    blocks, trees = broadcast_trees(nodes)

    def probability(X, swaps=None):
        packed = (np.frombuffer(t, NODE) for block in blocks for t in block.value)
        return sum(reached_values(t, X) if swaps is None else values_after_swaps(t, X, swaps) for t in packed) / trees

    return probability


def node_scorer(spark: SparkSession, nodes: DataFrame, features):
    """``row_scorer`` of the forest with these nodes."""
    return row_scorer(matrix_scorer(spark, nodes), features)


def row_scorer(probability, features):
    """A scoring function: the same rows minus the feature columns, plus
    ``probability`` and ``prediction`` (1 when probability > 0.5).  Rows are
    scored where they are read, without a shuffle."""
    features = list(features)

    def score(df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c not in features]
        schema = ", ".join(f"`{c}` {t}" for c, t in df.select(*keep).dtypes)
        schema = (schema + ", " if schema else "") + "probability DOUBLE, prediction INT"

        def run(batches):
            for pdf in batches:
                X = pdf[features].to_numpy(dtype=float)
                p = probability(X)
                out = pdf[keep].copy()
                out["probability"] = p
                out["prediction"] = (p > 0.5).astype(np.int32)
                yield out

        return (df.select(*keep, *[F.col(f).cast("double") for f in features])
                .mapInPandas(run, schema))

    return score
