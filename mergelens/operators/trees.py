"""Growing the trees of a random forest.

A node with many rows is split by histograms that every partition of the rows
counts for itself and that are added up per node. As soon as a node has at
most ``rows_per_task`` rows, these travel to one task, which grows everything
below it (Panda et al., "PLANET: Massively Parallel Learning of Tree
Ensembles", 2009). So the data that travels grows with rows x trees, not with
the nodes of the forest, of which deep trees have about as many as rows.

Feature values are numbered by up to ``max_bins`` ranges. How often a tree
draws a row follows from hashes of the row and the tree, so the same rows give
the same forest.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.operators.scoring import python_partitions
from mergelens.session import fresh_path

# Runs in Python workers; ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows from which the ranges of feature values are chosen.
RANGE_ROWS = 10_000
#: Chances of being drawn at most 0, 1, 2, ... times by a bootstrap sample of as many rows.
_DRAWN = np.exp(-1) * np.cumsum(1 / np.cumprod([1, *range(1, 12)]))
#: Smaller gains in purity are rounding errors.
_NO_GAIN = 1e-12
_NODES = ("tree INT, root INT, node INT, left INT, right INT, feature INT, threshold DOUBLE, rejected DOUBLE, "
          "accepted DOUBLE, rows LONG, gain DOUBLE")


def value_ranges(rows: DataFrame, features, seed: int, max_bins: int) -> list[np.ndarray]:
    """Per feature, the limits between ranges with about equally many rows of a hashed sample; all limits if they are few."""
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "key"), "key").limit(RANGE_ROWS).select(*features).toPandas()
    limits = []
    for f in features:
        values, counts = np.unique(sample[f].to_numpy(dtype=float), return_counts=True)
        between = (values[:-1] + values[1:]) / 2
        if len(between) >= max_bins:
            places = np.searchsorted(np.cumsum(counts), np.arange(1, max_bins) * len(sample) / max_bins)
            between = between[np.unique(np.minimum(places, len(between) - 1))]
        limits.append(between)
    return limits


def _row_type(n_features: int) -> np.dtype:
    return np.dtype([("key", "i8"), ("accepted", "?"), ("weight", "f8"), ("times", "u1"), ("bins", "u1", (n_features,))])


def _times_drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the tree's bootstrap sample has each row."""
    x = keys.view(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right").astype(np.uint8)


def _candidates(seed: int, tree: int, root: int, level: int, nodes: int, n_features: int, tried: int) -> np.ndarray:
    """Features tried at each of ``nodes`` nodes."""
    draws = np.random.default_rng([seed, tree, root, level]).random((nodes, n_features))
    return np.argsort(draws, axis=1)[:, :tried]


def _amounts(rows: np.ndarray) -> np.ndarray:
    """What each row adds to the rejected weight, the accepted weight and the number of rows."""
    weight = rows["weight"] * rows["times"]
    return np.stack([np.where(rows["accepted"], 0, weight), np.where(rows["accepted"], weight, 0), rows["times"]])


def _histograms(bins: np.ndarray, amounts: np.ndarray, place: np.ndarray, tried: np.ndarray, n_bins: int) -> np.ndarray:
    """The sums of ``amounts`` by node, tried feature and bin."""
    nodes, k = tried.shape
    out = np.empty((3, k, nodes, n_bins))
    at, first = np.arange(len(bins)), place * n_bins
    for j in range(k):
        cell = first + bins[at, tried[place, j]]
        for i, s in enumerate(amounts):
            out[i, j] = np.bincount(cell, s, nodes * n_bins).reshape(nodes, n_bins)
    return out.transpose(0, 2, 1, 3)


def _impurity(rejected, accepted):
    total = np.maximum(rejected + accepted, 1e-300)
    return 2 * (rejected / total) * (accepted / total)


def _best_splits(counts: np.ndarray, least: int):
    """Per node: the place of its best feature among the tried ones, the last bin that goes left, and the gain."""
    left, total = np.cumsum(counts, axis=3)[..., :-1], counts.sum(axis=3, keepdims=True)
    # A bin without rows parts the node as the bin before it does, and most bins of a small node are such.
    parting = np.nonzero((counts[2, ..., :-1] > 0) & (left[2] >= least) & (total[2] - left[2] >= least))
    total, left = total[(slice(None), *parting[:2], 0)], left[(slice(None), *parting)]
    right = np.maximum(total - left, 0)  # rounding can leave less than nothing
    gain = np.zeros((*counts.shape[1:3], counts.shape[3] - 1))
    gain[parting] = _impurity(total[0], total[1]) - ((left[0] + left[1]) * _impurity(left[0], left[1]) + (
        right[0] + right[1]) * _impurity(right[0], right[1])) / (total[0] + total[1])
    gain = gain.reshape(counts.shape[1], -1)
    best = gain.argmax(axis=1)
    feature, last = np.divmod(best, counts.shape[3] - 1)
    return feature, last, gain[np.arange(len(best)), best]


def grow_below(rows: np.ndarray, tree: int, root: int, depth: int, limits, tried: int, seed: int, max_depth: int,
               least: int) -> pd.DataFrame:
    """All nodes of the tree below ``root``, which stands at ``depth`` and has the ``rows``; numbered by level from 0.

    Each split tries ``tried`` features and leaves at least ``least`` rows on both sides."""
    rows = rows[np.lexsort((rows["accepted"], rows["key"]))]
    n_bins = max(2, 1 + max(map(len, limits)))
    bins, amounts = np.ascontiguousarray(rows["bins"]), _amounts(rows)
    place, levels, first = np.zeros(len(rows), np.int64), [], 0
    nodes = 1
    while nodes:
        rejected, accepted, count = (np.bincount(place, s, nodes) for s in amounts)
        left, feature, threshold, gain = np.full(nodes, -1), np.full(nodes, -1), np.zeros(nodes), np.full(nodes, -1.0)
        levels.append((left, feature, threshold, rejected, accepted, count, gain))
        first += nodes
        mixed = (accepted > 0) & (rejected > 0) & (depth < max_depth)
        if not mixed.any():
            break
        kept = np.flatnonzero(mixed[place])
        bins, amounts, place = bins[kept], amounts[:, kept], (np.cumsum(mixed) - 1)[place[kept]]
        features = _candidates(seed, tree, root, depth, int(mixed.sum()), len(limits), tried)
        choice, last, gains = _best_splits(_histograms(bins, amounts, place, features, n_bins), least)
        chosen = features[np.arange(len(choice)), choice]
        split = gains > _NO_GAIN
        parents = np.flatnonzero(mixed)[split]
        feature[parents], gain[parents], left[parents] = chosen[split], gains[split], first + 2 * np.arange(len(parents))
        threshold[parents] = [limits[f][b] for f, b in zip(chosen[split], last[split])]
        kept = np.flatnonzero(split[place])
        bins, amounts, place = bins[kept], amounts[:, kept], place[kept]
        goes_right = bins[np.arange(len(bins)), chosen[place]] > last[place]
        place = 2 * (np.cumsum(split) - 1)[place] + goes_right
        nodes, depth = 2 * len(parents), depth + 1
    left, feature, threshold, rejected, accepted, count, gain = map(np.concatenate, zip(*levels))
    return pd.DataFrame({"tree": tree, "root": root, "node": np.arange(len(left)), "left": left,
                         "right": np.where(left < 0, -1, left + 1), "feature": feature, "threshold": threshold,
                         "rejected": rejected, "accepted": accepted, "rows": count.astype(np.int64), "gain": gain})


def _reached(top: list[dict], rows: np.ndarray) -> np.ndarray:
    """The node of a tree's upper part that each row reaches."""
    at = np.zeros(len(rows), np.int64)
    for n in top:  # parents come before their children
        if n["feature"] >= 0:
            here = at == n["node"]
            at[here] = np.where(rows["bins"][here, n["feature"]] > n["last"], n["right"], n["left"])
    return at


def grow_forest(train: DataFrame, features, params, label: str, weight: str | None, ids: str) -> DataFrame:
    """The forest's nodes: tree, node, left, right, feature, threshold, rejected, accepted, rows and gain.

    Nodes of a tree are numbered from 0, the root, without gaps, and children after their parents. Leaves have -1 as
    children and feature. The upper part of the trees, a few nodes for each, passes through the driver.
    """
    spark, features = train.sparkSession, list(features)
    p, tried, parts = len(features), int(params.subset_strategy(len(features))), python_partitions(train.sparkSession)
    kind, trees = _row_type(p), range(params.num_trees)
    seed, max_depth, least = params.seed, params.max_depth, params.min_instances_per_node
    path = fresh_path(spark, "forest-rows")
    train.select(F.xxhash64(F.lit(seed), ids, *features).alias("key"), F.col(label).cast("int").alias("accepted"),
                 (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"),
                 *[F.col(f).cast("double").alias(f) for f in features]).repartition(parts, "key").write.parquet(path)
    rows = spark.read.parquet(path)
    limits = value_ranges(rows, features, seed, params.max_bins)
    n_bins = max(2, 1 + max(map(len, limits)))

    def numbered(pdf):
        out = np.zeros(len(pdf), kind)
        out["key"], out["accepted"], out["weight"] = pdf["key"], pdf["accepted"] == 1, pdf["weight"]
        for i, f in enumerate(features):
            out["bins"][:, i] = np.searchsorted(limits[i], pdf[f].to_numpy(dtype=float))
        return out

    def drawn(data, tree):
        data = data.copy()
        data["times"] = _times_drawn(data["key"], tree, seed)
        return data[data["times"] > 0]

    tops = {t: [{"node": 0, "feature": -1, "left": -1, "right": -1, "depth": 0}] for t in trees}
    large = {(t, 0) for t in trees} if rows.count() > params.rows_per_task else set()
    while large:
        def count(batches, tops=tops, large=large):
            sums = {}
            for pdf in batches:
                data = numbered(pdf)
                for t in sorted({t for t, _ in large}):
                    own = drawn(data, t)
                    at = _reached(tops[t], own)
                    for n in (n for tree, n in large if tree == t):
                        here, options = own[at == n], _candidates(seed, t, n, -1 % 2**32, 1, p, tried)
                        found = _histograms(here["bins"], _amounts(here), np.zeros(len(here), np.int64), options, n_bins)
                        sums[t, n] = sums.get((t, n), 0) + found
            part = TaskContext.get().partitionId()
            yield pd.DataFrame([(t, n, part, s.tobytes()) for (t, n), s in sums.items()],
                               columns=["tree", "node", "part", "counts"])

        def choose(pdf):
            t, n = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
            counts = sum(np.frombuffer(c).reshape(3, 1, tried, n_bins) for c in pdf.sort_values("part")["counts"])
            (choice,), (last,), (gain,) = _best_splits(counts, least)
            feature = int(_candidates(seed, t, n, -1 % 2**32, 1, p, tried)[0, choice])
            rejected, accepted, total = counts[:, 0, 0].sum(axis=1)
            left = counts[2, 0, choice, :last + 1].sum()
            return pd.DataFrame([(t, n, feature if gain > _NO_GAIN else -1, int(last), float(gain), rejected, accepted,
                                  int(left), int(total))],
                                columns=["tree", "node", "feature", "last", "gain", "rejected", "accepted", "below", "rows"])

        found = rows.mapInPandas(count, "tree INT, node INT, part INT, counts BINARY").groupBy("tree", "node").applyInPandas(
            choose, "tree INT, node INT, feature INT, last INT, gain DOUBLE, rejected DOUBLE, accepted DOUBLE, below LONG, "
                    "rows LONG").collect()
        large = set()
        for r in sorted(found):
            top = tops[r.tree]
            node = top[r.node]
            if r.feature < 0 or node["depth"] >= max_depth:
                continue  # grown below like a small node, which tries other features
            node |= r.asDict() | {"left": len(top), "right": len(top) + 1}
            for size in (r.below, r.rows - r.below):
                if size > params.rows_per_task:
                    large.add((r.tree, len(top)))
                top.append({"node": len(top), "feature": -1, "left": -1, "right": -1, "depth": node["depth"] + 1})

    def deal(batches):
        for pdf in batches:
            data = numbered(pdf)
            for t in trees:
                own = drawn(data, t)
                at = _reached(tops[t], own)
                yield pd.DataFrame([(t, int(n), own[at == n].tobytes()) for n in np.unique(at)], columns=["tree", "root", "data"])

    def grow(pdf):
        t, root = int(pdf["tree"].iloc[0]), int(pdf["root"].iloc[0])
        own = np.concatenate([np.frombuffer(d, kind) for d in pdf["data"]])
        return grow_below(own, t, root, tops[t][root]["depth"], limits, tried, seed, max_depth, least)

    grown_path = fresh_path(spark, "forest-nodes")
    rows.mapInPandas(deal, "tree INT, root INT, data BINARY").repartition(max(parts, len(trees)), "tree", "root").groupBy(
        "tree", "root").applyInPandas(grow, _NODES).write.parquet(grown_path)
    grown = spark.read.parquet(grown_path)
    # The root of a lower part keeps its number in the upper part; its other nodes follow those of earlier lower parts.
    upper = spark.createDataFrame([(t, len(top)) for t, top in tops.items()], "tree INT, upper INT")
    earlier = Window.partitionBy("tree").orderBy("root").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grown.groupBy("tree", "root").agg((F.count("*") - 1).alias("more")).join(upper, "tree").select(
        "tree", "root", (F.col("upper") - 1 + F.coalesce(F.sum("more").over(earlier), F.lit(0))).cast("int").alias("shift"))

    def moved(name):
        return F.when(F.col(name) > 0, F.col(name) + F.col("shift")).when(F.col(name) == 0, F.col("root")).otherwise(-1).alias(name)

    columns = ["feature", "threshold", "rejected", "accepted", "rows", "gain"]
    lower = grown.join(F.broadcast(shifts), ["tree", "root"]).select("tree", moved("node"), moved("left"), moved("right"), *columns)
    split = [(t, n["node"], n["left"], n["right"], n["feature"], float(limits[n["feature"]][n["last"]]), n["rejected"],
              n["accepted"], n["rows"], n["gain"]) for t, top in tops.items() for n in top if n["feature"] >= 0]
    return lower.union(spark.createDataFrame(split, _NODES.replace("root INT, ", "")))
