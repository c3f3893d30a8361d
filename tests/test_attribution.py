import itertools
import math
import random

import numpy as np
import pytest

from mergelens.operators import attribution
from mergelens.operators.scoring import NODE, reached_values

NODE_SCHEMA = ("tree_id INT, node_id INT, feature_index INT, threshold DOUBLE, left_id INT, right_id INT, "
               "cover DOUBLE, p_accepted DOUBLE")

# A hand-made tree over (pr_duration_days, num_reviews); feature 0 repeats
# on the path 0 -> 2.
FIXED_TREE = [
    (0, 0, 0, 1.0, 1, 2, 100.0, 0.0), (0, 1, 1, 0.5, 3, 4, 40.0, 0.0), (0, 2, 0, 4.0, 5, 6, 60.0, 0.0),
    (0, 3, None, None, None, None, 10.0, 0.2), (0, 4, None, None, None, None, 30.0, 0.6),
    (0, 5, None, None, None, None, 45.0, 0.9), (0, 6, None, None, None, None, 15.0, 0.1),
]


def _attr(spark, nodes, rows, features):
    df = spark.createDataFrame(rows, "id BIGINT, " + ", ".join(f"{f} DOUBLE" for f in features))
    nd = spark.createDataFrame(nodes, NODE_SCHEMA)
    out = attribution.shapley_attributions(df, nd, features).collect()
    res = {}
    for r in out:
        res.setdefault(r["id"], {})[r["feature"]] = r
    return res


def test_fixed_tree_values(spark):
    feats = ["pr_duration_days", "num_reviews"]
    res = _attr(spark, FIXED_TREE, [(1, 1.5, 3.0), (2, 0.25, 1.0), (3, 0.0, 0.0)], feats)
    expected = {1: (0.9, 0.26, 0.02), 2: (0.6, -0.09, 0.07), 3: (0.2, -0.21, -0.21)}
    for i, (pred, p0, p1) in expected.items():
        r = res[i]
        assert math.isclose(r[feats[0]]["base_value"], 0.62, abs_tol=1e-12)
        assert math.isclose(r[feats[0]]["prediction"], pred, abs_tol=1e-12)
        assert math.isclose(r[feats[0]]["phi"], p0, abs_tol=1e-12)
        assert math.isclose(r[feats[1]]["phi"], p1, abs_tol=1e-12)


def _random_tree(rng, tree_id, n_features, depth):
    nodes, next_id = [], [1]

    def grow(node_id, cover, level):
        if level == depth or rng.random() < 0.2:
            nodes.append((tree_id, node_id, None, None, None, None, cover, rng.random()))
            return
        left, right = next_id[0], next_id[0] + 1
        next_id[0] += 2
        share = rng.uniform(0.1, 0.9)
        nodes.append((tree_id, node_id, rng.randrange(n_features), float(rng.randint(0, 4)) + 0.5, left, right,
                      cover, 0.0))
        grow(left, cover * share, level + 1)
        grow(right, cover * (1 - share), level + 1)

    grow(0, 100.0, 0)
    return nodes


def _brute_force(nodes_by_tree, x, p):
    def worth(tree, node_id, subset):
        n = tree[node_id]
        if n[4] is None:
            return n[7]
        left, right = tree[n[4]], tree[n[5]]
        if n[2] in subset:
            return worth(tree, n[4] if x[n[2]] <= n[3] else n[5], subset)
        return (left[6] * worth(tree, n[4], subset) + right[6] * worth(tree, n[5], subset)) / n[6]

    phi = np.zeros(p)
    for tree in nodes_by_tree:
        for i in range(p):
            others = [j for j in range(p) if j != i]
            for k in range(p):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                    phi[i] += w * (worth(tree, 0, set(s) | {i}) - worth(tree, 0, set(s)))
    return phi / len(nodes_by_tree)


def test_random_forests_match_brute_force(spark):
    rng = random.Random(7)
    p = 4
    nodes = [n for t in range(3) for n in _random_tree(rng, t, p, 5)]
    trees = [{n[1]: n for n in nodes if n[0] == t} for t in range(3)]
    rows = [(i, *[float(rng.randint(0, 5)) for _ in range(p)]) for i in range(6)]
    feats = [f"f{j}" for j in range(p)]
    res = _attr(spark, nodes, rows, feats)
    for row in rows:
        expect = _brute_force(trees, row[1:], p)
        got = [res[row[0]][f]["phi"] for f in feats]
        assert np.allclose(got, expect, atol=1e-12)
        r0 = res[row[0]][feats[0]]
        assert math.isclose(r0["base_value"] + sum(got), r0["prediction"], abs_tol=1e-9)


def test_blocks_of_trees_add_up(spark):
    rng = random.Random(11)
    nodes = [n for t in range(4) for n in _random_tree(rng, t, 3, 4)]
    rows = [(i, *[float(rng.randint(0, 5)) for _ in range(3)]) for i in range(5)]
    feats = ["a", "b", "c"]
    df = spark.createDataFrame(rows, "id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE")
    nd = spark.createDataFrame(nodes, NODE_SCHEMA)
    whole = {(r["id"], r["feature"]): r["phi"] for r in attribution.shapley_attributions(df, nd, feats).collect()}
    blocked = {(r["id"], r["feature"]): r["phi"] for r in
               attribution.shapley_attributions(df, nd, feats, max_block_entries=10).collect()}
    assert whole.keys() == blocked.keys()
    assert all(math.isclose(whole[k], blocked[k], abs_tol=1e-12) for k in whole)


def test_forest_reaches_its_tasks_without_the_driver(spark, monkeypatch):
    nodes = spark.createDataFrame(_random_tree(random.Random(3), 0, 2, 3), NODE_SCHEMA)
    rows = spark.createDataFrame([(1, 2.0, 3.0), (None, 0.0, 5.0)], "id BIGINT, a DOUBLE, b DOUBLE")
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", None)
    found = attribution.shapley_attributions(rows, nodes, ["a", "b"]).collect()
    assert sorted((r["id"] or 0, r["feature"], r["value"]) for r in found) == [
        (0, "a", 0.0), (0, "b", 5.0), (1, "a", 2.0), (1, "b", 3.0)]


def test_trees_of_any_size_share_one_work_space():
    rng = random.Random(5)
    X = np.array([[float(rng.randint(0, 5)) for _ in range(4)] for _ in range(70)])
    nodes = [_random_tree(rng, 0, 4, depth) for depth in (7, 2, 5)]
    trees = []
    for tree in nodes:
        packed = np.zeros(len(tree), NODE)
        for _, i, feature, threshold, left, right, cover, value in tree:
            packed[i] = (-1, -1, -1, 0, cover, value) if left is None else (feature, left, right, threshold, cover, 0)
        trees.append(packed)
    work = attribution.work_space(max(map(len, trees)), 4)
    for tree, packed in zip(nodes, trees):
        phi, base = attribution.explain_rows(packed, X, work)
        assert np.allclose(phi.sum(axis=1) + base, reached_values(packed, X), atol=1e-12)
        for i in (0, 69):
            assert np.allclose(phi[i], _brute_force([{n[1]: n for n in tree}], X[i], 4), atol=1e-12)


def test_summaries(spark):
    attr = spark.createDataFrame(
        [(1, "a", 0.0, 0.5), (2, "a", 1.0, -0.1), (3, "a", 2.0, 0.2), (1, "agent_x", 1.0, 0.3),
         (2, "agent_x", 0.0, -0.3), (3, "agent_x", 0.0, -0.1)],
        "id BIGINT, feature STRING, value DOUBLE, phi DOUBLE")
    top = attribution.global_attribution(attr).collect()
    assert [r["feature"] for r in top] == ["a", "agent_x"] or [r["feature"] for r in top] == ["agent_x", "a"]
    dist = {r["feature"]: r for r in attribution.attribution_distribution(attr).collect()}
    assert dist["a"]["phi_median"] == pytest.approx(0.2)
    assert dist["agent_x"]["phi_median"] == pytest.approx(-0.1)
    eff = {(r["feature"], r["value"]): r for r in attribution.explain_agent_effect(attr).collect()}
    assert eff[("agent_x", 0.0)]["rows"] == 2 and eff[("agent_x", 0.0)]["mean_phi"] == pytest.approx(-0.2)
    assert attribution.agent_attribution(attr).count() == 3
