import math

import pytest
from pyspark.sql import functions as F

from mergelens.operators import model as forest
from mergelens.operators.scoring import python_partitions


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """A forest whose upper nodes have too many rows for one task; only the first feature counts."""
    rows = spark.range(3000).select("id", (F.col("id") % 100 > 60).cast("int").alias("accepted_pr"),
                                    (F.col("id") % 100).cast("double").alias("decides"), F.rand(3).alias("noise"))
    path = f"{tmp_path_factory.mktemp('forest')}/model"
    params = forest.ForestParams(num_trees=5, rows_per_task=400)
    forest.save_forest(rows, ["decides", "noise"], path, params, weight_col=None)
    return rows, params, path, forest.node_table(spark, path, ["decides", "noise"])


def test_trees_grown_by_several_tasks_are_whole(grown):
    trees = {}
    for r in grown[3].collect():
        trees.setdefault(r.tree_id, {})[r.node_id] = r
    assert sorted(trees) == [0, 1, 2, 3, 4]
    for nodes in trees.values():
        assert sorted(nodes) == list(range(len(nodes))) and len(nodes) > 1
        assert 2700 < nodes[0].cover < 3300
        inner = [n for n in nodes.values() if n.feature]
        assert sorted(c for n in inner for c in (n.left_id, n.right_id)) == list(range(1, len(nodes)))
        for n in inner:
            left, right = nodes[n.left_id], nodes[n.right_id]
            assert n.node_id < min(n.left_id, n.right_id) and left.cover + right.cover == pytest.approx(n.cover)
            assert left.p_accepted * left.cover + right.p_accepted * right.cover == pytest.approx(n.p_accepted * n.cover)
        assert all(n.p_accepted in (0, 1) for n in nodes.values() if not n.feature)


def test_same_rows_give_the_same_forest_in_any_order(spark, grown, scratch):
    rows, params, _, nodes = grown
    forest.save_forest(rows.orderBy(F.desc("id")), ["decides", "noise"], f"{scratch}/model", params, weight_col=None)
    again = forest.node_table(spark, f"{scratch}/model", ["decides", "noise"])
    assert sorted(map(str, again.collect())) == sorted(map(str, nodes.collect()))


def test_importance_of_nodes_equals_that_of_the_loaded_model(spark, grown):
    model = forest.RandomForestClassificationModel.load(grown[2])
    theirs = {r.feature: r.importance for r in forest.impurity_importance(model, ["decides", "noise"], spark).collect()}
    for r in forest.importance_of_nodes(grown[3], ["decides", "noise"]).collect():
        assert math.isclose(r.importance, theirs[r.feature], abs_tol=1e-9)
    assert theirs["decides"] > 0.5


def test_many_trees_are_spread_over_more_tasks_than_the_cluster_has_partitions(spark, grown):
    params = forest.ForestParams(num_trees=60, max_depth=2)
    nodes = forest.grow_forest(grown[0].limit(200), ["decides", "noise"], params, "accepted_pr", None, "id")
    assert nodes.select("tree").distinct().count() == 60
    assert len(nodes.inputFiles()) > python_partitions(spark)  # each task that grows trees writes a file
