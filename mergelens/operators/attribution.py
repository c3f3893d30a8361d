"""Tree Shapley values for the forest's acceptance probability, computed on
the executors.

Path-dependent tree SHAP in its leaf-path form.  For one leaf with value v
whose root path tests the distinct features j (conditions merged into one
interval lo < x_j <= hi), let z_j be the product of the cover ratios of the
splits on j and o_j = 1 when the row satisfies j's interval.  The tree's
worth of a feature set S is the multilinear polynomial
sum_leaves v * prod_{j in S} o_j * prod_{j not in S} z_j, whose Shapley
values are (Owen, "Multilinear Extensions of Games", 1972)

    phi_i = sum_leaves v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt

and base = sum_leaves v * prod_j z_j (Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018).  The
integrand is a polynomial of degree d-1, so Gauss-Legendre quadrature with
ceil(d/2) nodes is exact.  Every task explains a block of rows by some of the
trees, and the sums of these parts are added up per block, so neither the rows
nor the forest pass through the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.dataset import ID, LABEL, INDICATOR_PREFIX
from mergelens.operators.model import top_features
from mergelens.operators.reports import APPROX_ACCURACY
from mergelens.operators.scoring import BLOCK_NODES, NODE, packed_trees, python_partitions, reached_values
from mergelens.session import fresh_path

ATTRIBUTION_SCHEMA = ("id BIGINT, feature STRING, value DOUBLE, phi DOUBLE, "
                      "base_value DOUBLE, prediction DOUBLE")

# The per-row code of this module runs in Python workers; ship it with the
# task so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that go through a tree together, so that the arrays of a node stay in a core's cache.
_WORK_ROWS = 2000
# Inner nodes up to which a subtree is worked out for each combination of its rows' states, not for each row.
_SMALL = 7
# Share of a child without covered rows, so that no factor is zero.
_NEVER = 1e-60


def tree_levels(tree: np.ndarray, p: int) -> tuple[list, int]:
    """The inner nodes of a packed tree by level, with what their splits need, and the greatest number of distinct
    features on a path. z, lo and hi are those of the split's feature on the path above the node. A level's children are
    numbered with all left ones first."""
    at = np.zeros(1, np.int64)
    z, lo, hi = np.ones((1, p)), np.full((1, p), -np.inf), np.full((1, p), np.inf)
    used, levels, distinct = np.zeros((1, p), bool), [], 0
    while True:
        inner = np.flatnonzero(tree["feature"][at] >= 0)
        distinct = max(distinct, int(used.sum(axis=1).max()))
        if not inner.size:
            return levels, distinct
        q, n = tree[at[inner]], np.arange(len(inner))
        f, thr = q["feature"], q["threshold"]
        z, lo, hi, used = z[inner], lo[inner], hi[inner], used[inner]
        at = np.concatenate([q["left"], q["right"]])
        cover = q["cover"]
        ratio = np.maximum(np.divide(tree["cover"][at].reshape(2, -1), cover, out=np.zeros((2, len(q))), where=cover > 0), _NEVER)
        ends = np.where(tree["feature"][at] < 0, tree["value"][at], 0.0).reshape(2, -1)
        levels.append((inner, f, thr, z[n, f], lo[n, f], hi[n, f], ratio, ends))
        used[n, f] = True
        z, lo, hi, used = (np.concatenate([a, a]) for a in (z, lo, hi, used))
        z[np.arange(len(at)), np.concatenate([f, f])] *= ratio.reshape(-1)
        hi[n, f], lo[len(n) + n, f] = np.minimum(hi[n, f], thr), np.maximum(lo[len(n) + n, f], thr)


def _factors(z: np.ndarray, ratio: np.ndarray, t: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By side, node, state of the row and quadrature node: what a split multiplies the path's product by, and its part
    in the Shapley value of its feature."""
    times, gains = np.empty((2, 2, len(z), 3, len(t)))
    above = 1 / (z[:, None] + t * (1 - z[:, None]))
    lost = (1 - z[:, None]) * above
    for side in (0, 1):
        here = (z * ratio[side])[:, None]
        for state in (0, 1):
            o = float(side == state)
            times[side, :, state] = (here + t * (o - here)) * above
            gains[side, :, state] = w * ((o - here) * above - lost * times[side, :, state])
        times[side, :, 2], gains[side, :, 2] = ratio[side][:, None], 0.0
    return times, gains


def work_space(most_nodes: int, p: int) -> np.ndarray:
    """Memory for ``explain_rows`` on trees of up to ``most_nodes`` nodes and common depth."""
    return np.empty(2 * min(most_nodes // 2 + 1, 31) * _WORK_ROWS * ((p + 1) // 2))


def _split_tables(levels, t: np.ndarray, w: np.ndarray) -> tuple[list, float]:
    """What ``explain_rows`` needs of each inner node, and the tree's base value.

    A node has its feature, its limits, its inner children (-1 for leaves), and tables by state: the sum over its leaves and
    their part in the feature's value, then by side the factor of the path's product and the part per sum below. States
    count the limits that a value exceeds, so 0 and 3 lie outside the feature's interval.
    """
    nodes, base, share = [], 0.0, np.ones(1)
    for i, (inner, f, thr, z, lo, hi, ratio, ends) in enumerate(levels):
        share = share[inner] * ratio
        base += float((share * ends).sum())
        share = share.reshape(-1)
        times, gains = (a[:, :, [2, 0, 1, 2]] for a in _factors(z, ratio, t, w))
        leaf_sums, leaf_gains = ((a * ends[:, :, None, None]).sum(axis=0) for a in (times, gains))
        hi = np.maximum(lo, hi)  # no value lies in an interval that ends before it starts
        children = np.full(2 * len(f), -1)
        if i + 1 < len(levels):
            below = levels[i + 1][0]
            children[below] = len(nodes) + len(f) + np.arange(len(below))
        nodes += zip(f.tolist(), np.stack([lo, np.clip(thr, lo, hi), hi], axis=1).tolist(), children.reshape(2, -1).T.tolist(), leaf_sums, leaf_gains,
                     times.swapaxes(0, 1), (gains / times).swapaxes(0, 1))
    return nodes, base


def _small_subtrees(nodes: list) -> dict[int, list[int]]:
    """The inner nodes of the largest subtrees with at most ``_SMALL`` of them, by root, parents first."""
    members: list = [None] * len(nodes)
    for v in range(len(nodes) - 1, -1, -1):  # children come after their parents
        below = [members[c] for c in nodes[v][2] if c >= 0]
        if None not in below and sum(map(len, below)) < _SMALL:
            members[v] = [v, *(u for part in below for u in part)]
    inside = {c for v, own in enumerate(members) if own for c in nodes[v][2]}
    return {v: own for v, own in enumerate(members) if own and v not in inside}


def explain_rows(tree: np.ndarray, X: np.ndarray, work: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """phi (rows x features) and the base value of one packed tree.

    At an inner node a row's value lies left or right of the threshold, or outside the feature's interval on the path. The
    products over the path are carried down the tree and the sums over the leaves up, both at every quadrature node, so the
    work grows with the nodes, not with leaves x depth. In a small subtree many rows have the same states at all nodes; its
    sums are computed once for each combination that occurs. ``work`` comes from ``work_space``.
    """
    (n, p), phi = X.shape, np.zeros(X.shape[::-1])
    levels, distinct = tree_levels(tree, p)
    if not levels:
        return phi.T, float(tree["value"][0])
    x, w = np.polynomial.legendre.leggauss((distinct + 1) // 2)
    nodes, base = _split_tables(levels, (x + 1) / 2, w / 2)
    small, m, most = _small_subtrees(nodes), len(x), min(n, _WORK_ROWS)
    size = 2 * len(levels) * most * m
    work = np.empty(size) if work is None or work.size < size else work
    columns = np.ascontiguousarray(X.T)

    def states(v, rows):
        values = rows[nodes[v][0]]
        low, middle, high = nodes[v][1]
        return (values > low).view(np.int8) + (values > middle).view(np.int8) + (values > high).view(np.int8)

    def by_combination(root, rows):
        """The combination of each row, the subtree's sums by combination, and by feature its part in the value."""
        own = small[root]
        code = np.zeros(rows.shape[1], np.int64)
        for i, v in enumerate(own):
            code += states(v, rows).astype(np.int64) << 2 * i
        place = np.zeros(4 ** len(own), np.int64)
        place[code] = 1
        found = np.flatnonzero(place)
        place[found] = np.arange(len(found))
        state = {v: found >> 2 * i & 3 for i, v in enumerate(own)}
        product, sums, parts = {root: np.ones((len(found), m))}, {}, {}
        for v in own:
            for side, child in enumerate(nodes[v][2]):
                if child >= 0:
                    product[child] = product[v] * nodes[v][5][side].take(state[v], axis=0)
        for v in reversed(own):
            f, _, children, leaf_sums, leaf_gains, _, gains = nodes[v]
            sums[v], part = (a.take(state[v], axis=0) * product[v] for a in (leaf_sums, leaf_gains))
            for side, child in enumerate(children):
                if child >= 0:
                    sums[v] += sums[child]
                    part += gains[side].take(state[v], axis=0) * sums[child]
            parts[f] = parts[f] + part if f in parts else part
        return place[code], sums[root], parts

    def visit(v, depth, rows, out, products, totals, buffer):
        """Adds what the nodes from v on give to ``out``; returns the sums over the leaves below v, times the path's product."""
        product, total = products[depth], totals[depth]
        if v in small:
            code, sums, parts = by_combination(v, rows)
            for f, part in parts.items():
                out[f] += np.einsum("rk,rk->r", part.take(code, axis=0, out=buffer, mode="clip"), product)
            return np.multiply(sums.take(code, axis=0, out=total, mode="clip"), product, out=total)
        f, _, children, leaf_sums, leaf_gains, times, gains = nodes[v]
        state = states(v, rows).astype(np.intp)
        if -1 in children:
            out[f] += np.einsum("rk,rk->r", leaf_gains.take(state, axis=0, out=buffer, mode="clip"), product)
            np.multiply(leaf_sums.take(state, axis=0, out=total, mode="clip"), product, out=total)
        else:
            total[:] = 0
        for side, child in enumerate(children):
            if child >= 0:
                below = times[side].take(state, axis=0, out=products[depth + 1], mode="clip")
                np.multiply(below, product, out=below)
                sums = visit(child, depth + 1, rows, out, products, totals, buffer)
                total += sums
                out[f] += np.einsum("rk,rk->r", gains[side].take(state, axis=0, out=buffer, mode="clip"), sums)
        return total

    for start in range(0, n, _WORK_ROWS):
        rows = np.ascontiguousarray(columns[:, start:start + _WORK_ROWS])
        k = rows.shape[1]
        products, totals = work[:2 * len(levels) * k * m].reshape(2, len(levels), k, m)
        products[0] = 1
        visit(0, 0, rows, phi[:, start:start + k], products, totals, np.empty((k, m)))
    return phi.T, base


def _row_blocks(names):
    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for pdf in batches:
            for start in range(0, len(pdf), _WORK_ROWS):
                part = pdf.iloc[start:start + _WORK_ROWS]
                yield pd.DataFrame({"block": [number], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                    "unknown": [part["unknown"].to_numpy(bool).tobytes()],
                                    "data": [part[names].to_numpy(dtype=float).tobytes()]})
                number += 1
    return run


def _explain_blocks(p):
    """Sums of phi, the base value and the prediction over the trees that meet a block of rows."""
    def run(batches):
        block, work = None, None
        for pdf in batches:
            for number, data, tree_id, nodes in pdf[["block", "data", "tree_id", "nodes"]].itertuples(index=False):
                if number != block:
                    if block is not None:
                        yield pd.DataFrame({"block": [block], "first_tree": [first], "sums": [sums.tobytes()]})
                    block, first, X = number, tree_id, np.frombuffer(data).reshape(-1, p)
                    sums = np.zeros((len(X), p + 2))
                tree = np.frombuffer(nodes, NODE)
                work = work_space(len(tree), p) if work is None else work
                phi, base = explain_rows(tree, X, work)
                sums[:, :p] += phi
                sums[:, p] += base
                sums[:, p + 1] += reached_values(tree, X)
        if block is not None:
            yield pd.DataFrame({"block": [block], "first_tree": [first], "sums": [sums.tobytes()]})
    return run


def _add_parts(names, trees):
    p = len(names)

    def run(block, parts):
        X = np.frombuffer(block["data"].iloc[0]).reshape(-1, p)
        sums = sum(np.frombuffer(s) for s in parts.sort_values("first_tree")["sums"]).reshape(-1, p + 2) / trees
        ids, unknown = np.frombuffer(block["ids"].iloc[0], np.int64), np.frombuffer(block["unknown"].iloc[0], bool)
        return pd.DataFrame({
            "id": pd.arrays.IntegerArray(np.repeat(ids, p), np.repeat(unknown, p)),
            "feature": np.tile(np.array(names, dtype=object), len(X)),
            "value": X.reshape(-1),
            "phi": sums[:, :p].reshape(-1),
            "base_value": np.repeat(sums[:, p], p),
            "prediction": np.repeat(sums[:, p + 1], p),
        })
    return run


def shapley_attributions(rows: DataFrame, nodes: DataFrame, features, id_col: str = ID,
                         max_block_entries: int = BLOCK_NODES) -> DataFrame:
    """One row per (input row, model feature): id, feature, value, phi,
    base_value and prediction, with base_value + sum(phi) = prediction.

    ``nodes`` is the forest's node table (``node_table``).  A task explains a
    block of rows by whole trees with about ``max_block_entries`` nodes, or by
    fewer of them when there are more cores than blocks.
    """
    spark, features = rows.sparkSession, list(features)
    path = fresh_path(spark, "rows-to-explain")
    rows.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.col(id_col).isNull().alias("unknown"),
                *[F.col(f).cast("double").alias(f) for f in features]).mapInPandas(
        _row_blocks(features), "block LONG, ids BINARY, unknown BINARY, data BINARY").write.parquet(path)
    blocks, trees = spark.read.parquet(path), packed_trees(nodes)
    n_blocks, (n_trees, size) = max(1, blocks.count()), trees.agg(F.count("*"), F.sum("size")).first()
    parts = min(n_trees, max(-(-size // max_block_entries), -(-python_partitions(spark) // n_blocks)))
    pairs = blocks.select("block", "data").repartitionByRange(n_blocks, "block").crossJoin(
        trees.select("tree_id", "nodes").repartitionByRange(parts, "tree_id").hint("shuffle_replicate_nl"))
    sums = pairs.mapInPandas(_explain_blocks(len(features)), "block LONG, first_tree INT, sums BINARY")
    out = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(_add_parts(features, n_trees), ATTRIBUTION_SCHEMA)
    return out.select(F.col("id").alias(id_col), "feature", "value", "phi", "base_value", "prediction")


def global_attribution(attr: DataFrame, k: int = 20) -> DataFrame:
    """Top-k features by mean |phi|, ranked from 1."""
    means = attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    return top_features(means, k, value_col="mean_abs_phi")


def attribution_distribution(attr: DataFrame) -> DataFrame:
    """Per feature: rank by mean |phi|, rows, min, lower median, max and mean
    of phi, and the Pearson correlation of value and phi (NULL when either is
    constant).  The median is exact, so use it on the bounded explanation
    sample; ``approx_attribution_quantiles`` covers all training rows."""
    from pyspark.sql import Window
    stats = attr.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("phi").alias("phi_min"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY phi)").alias("phi_median"),
        F.max("phi").alias("phi_max"),
        F.avg("phi").alias("mean_phi"),
        F.avg(F.abs("phi")).alias("_mean_abs"),
        F.stddev_pop("value").alias("_sv"), F.stddev_pop("phi").alias("_sp"),
        F.corr("value", "phi").alias("_corr"))
    w = Window.orderBy(F.desc("_mean_abs"), F.asc("feature"))  # one row per feature
    corr = F.when((F.col("_sv") > 0) & (F.col("_sp") > 0), F.col("_corr"))
    return stats.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "rows", "phi_min",
                        "phi_median", "phi_max", "mean_phi", corr.alias("value_phi_corr"))


def agent_attribution(attr: DataFrame, prefix: str = INDICATOR_PREFIX) -> DataFrame:
    """The attribution rows of the agent indicators, sliced, not recomputed."""
    return attr.where(F.col("feature").startswith(prefix)).select("id", "feature", "value", "phi")


def explain_agent_effect(attr: DataFrame, prefix: str = INDICATOR_PREFIX) -> DataFrame:
    """Per (agent indicator, value): rows, mean phi and mean |phi|."""
    return (agent_attribution(attr, prefix).groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("phi").alias("mean_phi"),
                 F.avg(F.abs("phi")).alias("mean_abs_phi")))


def approx_attribution_quantiles(attr: DataFrame) -> DataFrame:
    """Per feature: exact row count and approximate p10, p50, p90 of phi."""
    q = F.percentile_approx("phi", [0.1, 0.5, 0.9], APPROX_ACCURACY)
    return (attr.groupBy("feature").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("feature", "rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
