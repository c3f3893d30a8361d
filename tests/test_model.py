import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergelens.operators import attribution, dataset, model as forest, scoring
from mergelens.plans import acceptance
from mergelens.sources import artifacts


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    root = f"{data_root}/sf0.001"
    path = str(tmp_path_factory.mktemp("model"))
    params = forest.ForestParams(num_trees=12, max_depth=8, max_bins=32)
    return acceptance.train(spark, root, path, params), path, root


def test_forest_trains_saves_and_reloads(spark, trained):
    tm, path, root = trained
    assert artifacts.latest_committed(spark, path) == tm.path
    again, fitted = acceptance.load_or_train(spark, root, path)
    assert not fitted
    a = forest.predict(tm.model, tm.test_rows(), tm.features).collect()
    b = forest.predict(again.model, again.test_rows(), again.features).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for r in a:
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_node_table_laws(spark, trained):
    tm, _, _ = trained
    nodes = tm.nodes(spark)
    assert nodes.select("tree_id").distinct().count() == 12
    inner = nodes.where("feature IS NOT NULL").alias("p")
    kids = nodes.alias("c")
    joined = inner.join(kids, (F.col("c.tree_id") == F.col("p.tree_id")) &
                        ((F.col("c.node_id") == F.col("p.left_id")) | (F.col("c.node_id") == F.col("p.right_id"))))
    sums = joined.groupBy("p.tree_id", "p.node_id", "p.cover").agg(F.sum("c.cover").alias("s")).collect()
    assert all(math.isclose(r["s"], r["cover"], rel_tol=1e-9) for r in sums)
    assert nodes.where("p_accepted < 0 OR p_accepted > 1").count() == 0
    assert {r[0] for r in nodes.where("feature IS NOT NULL").select("feature").distinct().collect()} <= set(tm.features)


def test_shapley_adds_up_to_mllib_probability(spark, trained):
    tm, _, _ = trained
    rows = tm.test_rows().dropDuplicates(["id"]).orderBy("id").limit(20)
    attr = attribution.shapley_attributions(rows, tm.nodes(spark), tm.features)
    sums = attr.groupBy("id").agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"),
                                  F.first("prediction").alias("p"))
    probs = {r["id"]: r["probability"] for r in forest.predict(tm.model, rows, tm.features).collect()}
    for r in sums.collect():
        assert math.isclose(r["b"] + r["s"], r["p"], abs_tol=1e-9)
        assert math.isclose(r["p"], probs[r["id"]], abs_tol=1e-9)


def test_one_example_of_each_class_is_explained(spark, trained):
    tm, _, _ = trained
    rows = acceptance.explain_examples(spark, tm).collect()
    predicted = {(r["id"], r["accepted_pr"]): r["probability"] for r in tm.predict(spark, tm.test_rows()).collect()}
    by_pr = {}
    for r in rows:
        by_pr.setdefault((r["id"], r["accepted_pr"]), []).append(r)
    assert sorted(label for _, label in by_pr) == [0, 1]
    for key, own in by_pr.items():
        assert sorted(r["feature"] for r in own) == sorted(tm.features)
        assert math.isclose(own[0]["base_value"] + sum(r["phi"] for r in own), predicted[key], abs_tol=1e-9)


def test_chosen_prs_are_explained_and_unknown_ids_give_nothing(spark, trained):
    tm, _, _ = trained
    known = [r["id"] for r in tm.matrix.select("id").distinct().orderBy("id").limit(3).collect()]
    ids = spark.createDataFrame([(i,) for i in [*known, known[0], -5]], "id long")
    rows = tm.explain(spark, ids).collect()
    predicted = {r["id"]: r["probability"] for r in tm.predict(spark, tm.matrix).collect()}
    assert {r["id"] for r in rows} == set(known)
    for i in known:
        own = [r for r in rows if r["id"] == i]
        copies = len(own) // len(tm.features)
        assert math.isclose(own[0]["base_value"] + sum(r["phi"] for r in own) / copies, predicted[i], abs_tol=1e-9)


def test_importances(spark, trained):
    tm, _, _ = trained
    imp = forest.impurity_importance(tm.model, tm.features, spark).collect()
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, abs_tol=1e-9)
    top = forest.top_features(forest.impurity_importance(tm.model, tm.features, spark), 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(top[i]["importance"] >= top[i + 1]["importance"] for i in range(4))


def test_report_beats_nothing_worse_than_zero(spark, trained):
    tm, _, _ = trained
    rep = {r["row"]: r for r in acceptance.hold_out_report(tm).collect()}
    n_test = tm.test_rows().count()
    assert rep["accuracy"]["support"] == n_test
    assert rep["accuracy"]["f1"] == pytest.approx(
        tm.predict(spark, tm.test_rows()).select(F.avg((F.col("prediction") == F.col("accepted_pr")).cast("int")))
        .first()[0])


def test_forest_beats_the_majority_class(spark, data_root, scratch):
    tm = acceptance.train(spark, f"{data_root}/sf0.01", scratch, forest.ForestParams(num_trees=20, max_depth=12))
    accuracy, accepted = tm.predict(spark, tm.test_rows()).select(
        F.avg((F.col("prediction") == F.col("accepted_pr")).cast("int")), F.avg("accepted_pr")).first()
    assert accuracy >= max(accepted, 1 - accepted) + 0.05


def test_swapped_columns_send_only_the_rows_that_they_can_change_through_the_tree(monkeypatch):
    tree = np.array([(0, 1, 2, 0.5, 1, 0), (-1, -1, -1, 0, 1, 0.1), (1, 3, 4, 0.5, 1, 0), (-1, -1, -1, 0, 1, 0.2),
                     (-1, -1, -1, 0, 1, 0.9)], scoring.NODE)
    X = np.array([[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [1.0, 1.0, 0.0], [1.0, 1.0, 1.0]])
    swaps = [(0, np.array([1.0, 1.0, 0.0, 1.0])), (1, np.array([1.0, 1.0, 1.0, 0.0])), (2, np.ones(4))]
    expected = [scoring.reached_values(tree, X)]
    for column, values in swaps:
        swapped = X.copy()
        swapped[:, column] = values
        expected.append(scoring.reached_values(tree, swapped))
    sent, walk = [], scoring.reached_values
    monkeypatch.setattr(scoring, "reached_values", lambda tree, X, *more: sent.append(len(X)) or walk(tree, X, *more))
    assert np.array_equal(scoring.values_after_swaps(tree, X, swaps), expected)
    assert sent == [4, 2, 2]


def test_rows_of_the_fit_are_bounded(spark, scratch):
    rows = spark.range(4000).select("id", (F.col("id") % 2).alias("accepted_pr"), F.rand(1).alias("x"))
    model = forest.fit_forest(rows, ["x"], forest.ForestParams(num_trees=2, max_depth=3, max_rows=400), weight_col=None)
    model.save(f"{scratch}/model")
    roots = forest.node_table(spark, f"{scratch}/model", ["x"]).where("node_id = 0").collect()
    assert all(250 < r["cover"] < 550 for r in roots)


def test_manifest_round_trip_and_missing_features(spark, trained, scratch):
    tm, _, _ = trained
    path = f"{scratch}/features"
    artifacts.write_manifest(spark, tm.features, path)
    assert artifacts.read_manifest(spark, path) == tm.features
    with pytest.raises(artifacts.ManifestError, match="nope.*also_missing|also_missing.*nope"):
        artifacts.apply_manifest(tm.test_rows(), tm.features + ["nope", "also_missing"])
    wide = f"{scratch}/wide"
    tm.test_rows().select(*tm.features).limit(3).write.option("header", True).csv(wide)
    assert artifacts.read_manifest(spark, wide) == tm.features


def test_vectorised_scoring_equals_mllib(spark, trained):
    tm, _, _ = trained
    rows = tm.test_rows()
    mllib = {(r["id"], r["probability"]) for r in forest.predict(tm.model, rows, tm.features).collect()}
    ours = tm.predict(spark, rows).collect()
    assert len(ours) == rows.count()
    ml = {}
    for i, p in mllib:
        ml.setdefault(i, []).append(p)
    for r in ours:
        assert any(math.isclose(r["probability"], p, abs_tol=1e-12) for p in ml[r["id"]])
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_forest_is_broadcast_once_for_predictions_and_permutations(spark, trained, monkeypatch):
    tm, _, _ = trained
    saved, sent = acceptance.TrainedModel(tm.path, tm.features, tm.matrix), []
    broadcast = scoring.broadcast_trees
    monkeypatch.setattr(scoring, "broadcast_trees", lambda nodes, *size: sent.append(1) or broadcast(nodes, *size))
    saved.predict(spark, saved.test_rows())
    saved.probability(spark)
    assert len(sent) == 1


def test_partly_written_attempt_is_never_loaded(spark, trained):
    import os
    tm, path, root = trained
    partial = os.path.join(path, "attempt-99991231T235959-partial")
    os.makedirs(os.path.join(partial, "model"))
    with open(os.path.join(partial, "model", "part"), "w") as fh:
        fh.write("incomplete")
    assert artifacts.latest_committed(spark, path) == tm.path


def test_saved_model_gives_the_report_of_its_training_and_writes_its_results(spark, trained, scratch):
    tm, path, root = trained
    report = {tuple(r) for r in acceptance.hold_out_report(tm).collect()}
    assert {tuple(r) for r in acceptance.evaluate_saved(spark, root, path, scratch).collect()} == report
    assert artifacts.latest_committed(spark, path) == tm.path
    written = artifacts.read_csv_table(spark, f"{scratch}/permutation_importances").collect()
    expected = {r["feature"]: r["importance_mean"] for r in acceptance.permutation_importances(spark, tm).collect()}
    assert {r["feature"]: float(r["importance_mean"]) for r in written} == pytest.approx(expected)
    rows = {r["row"]: r for r in artifacts.read_csv_table(spark, f"{scratch}/classification_report").collect()}
    assert len(rows) == len(report)
