"""The acceptance-model flows: train, evaluate a saved model, or load the
saved model when a complete one exists and train otherwise.

A model folder holds committed attempts.  Each attempt contains the MLlib
forest (``model``), the ordered feature list (``features``), the
id-to-split table (``split``), the split model matrix (``matrix``, the
written table later steps read instead of recomputing the features) and the
top impurity importances (``importances``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergelens.operators import attribution, metrics, model as forest, permutation, scoring
from mergelens.operators.dataset import (
    ID,
    LABEL,
    explanation_sample,
    feature_columns,
    first_per_class,
    model_matrix,
    stratified_split,
    with_class_weights,
)
from mergelens.operators.features import build_pr_features, enrich_pr_features
from mergelens.session import fresh_path, shared_path
from mergelens.sources import artifacts, fs
from mergelens.sources.reader import load_tables, table_path
from mergelens.sources.schemas import MODEL_TABLES

TEST_SIZE = 0.2
SEED = 42
PERMUTATION_REPEATS = 10
SAMPLE_ROWS = 2000


@dataclass
class TrainedModel:
    """A committed model attempt and what it was trained on.

    The MLlib model object is loaded only when asked for: scoring and
    explanations work from the forest's node table, so most jobs never
    deserialise the whole model on the driver.
    """
    path: str
    features: list[str]
    matrix: DataFrame  # model matrix with the split column, read from the attempt
    _model: RandomForestClassificationModel | None = None
    _probability: Callable | None = None

    @property
    def model(self) -> RandomForestClassificationModel:
        if self._model is None:
            self._model = RandomForestClassificationModel.load(self.model_path)
        return self._model

    @property
    def model_path(self) -> str:
        return f"{self.path}/model"

    def train_rows(self) -> DataFrame:
        return self.matrix.where(F.col("split") == "train").drop("split")

    def test_rows(self) -> DataFrame:
        return self.matrix.where(F.col("split") == "test").drop("split")

    def nodes(self, spark: SparkSession) -> DataFrame:
        return forest.node_table(spark, self.model_path, self.features)

    def attributions(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        return attribution.shapley_attributions(rows, self.nodes(spark), self.features)

    def explain(self, spark: SparkSession, ids: DataFrame) -> DataFrame:
        """Attributions of the model rows with the ids in ``ids``; unknown ids give nothing."""
        return self.attributions(spark, self.matrix.join(ids.select(ID).distinct(), ID, "left_semi"))

    def scorer(self, spark: SparkSession):
        """Vectorised scoring from the node table (equal to MLlib's)."""
        return scoring.row_scorer(self.probability(spark), self.features)

    def probability(self, spark: SparkSession):
        """The forest as a function of a feature matrix, for Python workers. It is sent to them once."""
        if self._probability is None:
            self._probability = scoring.matrix_scorer(spark, self.nodes(spark))
        return self._probability

    def predict(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """id, label, probability and prediction for model rows."""
        cols = [c for c in (ID, LABEL) if c in rows.columns]
        return self.scorer(spark)(rows.select(*cols, *self.features))


def enriched_features(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, MODEL_TABLES)
    return enrich_pr_features(build_pr_features(t, keep_created_at=True), t["user"], t["repo"])


def matrix_for(spark: SparkSession, root: str) -> DataFrame:
    return model_matrix(enriched_features(spark, root))


def split_matrix(spark: SparkSession, root: str, test_size: float = TEST_SIZE,
                 seed: int = SEED) -> DataFrame:
    """The model matrix with its split.  The split reads the matrix twice
    (class counts, then ranks), so the matrix is written to the shared folder
    once; each call reads the tables as they are then."""
    path = fresh_path(spark, "matrix")
    matrix_for(spark, root).write.parquet(path)
    return stratified_split(spark.read.parquet(path), test_size, seed)


def _load(spark: SparkSession, attempt: str) -> TrainedModel:
    features = artifacts.read_manifest(spark, f"{attempt}/features")
    matrix = spark.read.parquet(f"{attempt}/matrix")
    return TrainedModel(attempt, features, matrix)


def train(spark: SparkSession, root: str, model_dir: str,
          params: forest.ForestParams = forest.ForestParams(),
          test_size: float = TEST_SIZE, seed: int = SEED) -> TrainedModel:
    """Build features, split 80/20 (stratified, seeded), fit on the training
    rows only, and save the model, feature list, split and importances into a
    new attempt that is committed last."""
    attempt = artifacts.new_attempt(model_dir)
    split_matrix(spark, root, test_size, seed).write.parquet(f"{attempt}/matrix")
    matrix = spark.read.parquet(f"{attempt}/matrix")
    features = feature_columns(matrix)
    matrix.select(ID, LABEL, "split").write.parquet(f"{attempt}/split")
    train_rows = with_class_weights(matrix.where(F.col("split") == "train"))
    forest.save_forest(train_rows, features, f"{attempt}/model", params)
    artifacts.write_manifest(spark, features, f"{attempt}/features")
    nodes = forest.node_table(spark, f"{attempt}/model", features)
    top = forest.top_features(forest.importance_of_nodes(nodes, features), 25)
    artifacts.write_csv_table(top, f"{attempt}/importances")
    artifacts.commit(spark, attempt)
    return TrainedModel(attempt, features, matrix)


def load_or_train(spark: SparkSession, root: str, model_dir: str,
                  params: forest.ForestParams = forest.ForestParams()) -> tuple[TrainedModel, bool]:
    """The newest committed model in ``model_dir``, or a newly trained one.

    Returns the model and whether it was trained now.  Partly written
    attempts are never loaded.
    """
    attempt = artifacts.latest_committed(spark, model_dir)
    if attempt is not None:
        return _load(spark, attempt), False
    return train(spark, root, model_dir, params), True


def explain_examples(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """Attributions and label of one test row per class.

    An author listed twice gives a PR several rows; the smallest of them is explained. The examples are written to the
    shared folder first, so that the explanation doesn't start from the plan that picked them.
    """
    test = trained.test_rows()
    path = fresh_path(spark, "examples")
    test.join(first_per_class(test, SEED), [ID, LABEL], "left_semi").write.parquet(path)
    smallest = Window.partitionBy(ID).orderBy(LABEL, *trained.features)
    chosen = spark.read.parquet(path).withColumn("place", F.row_number().over(smallest)).where("place = 1")
    labels = spark.read.parquet(path).select(ID, LABEL).distinct()
    return trained.attributions(spark, chosen).join(labels, ID).select(
        ID, LABEL, "feature", "value", "phi", "base_value", "prediction")


def load_saved(spark: SparkSession, model_dir: str) -> TrainedModel:
    attempt = artifacts.latest_committed(spark, model_dir)
    if attempt is None:
        raise FileNotFoundError(f"no complete saved model under {model_dir}")
    return _load(spark, attempt)


def hold_out_report(trained: TrainedModel, spark: SparkSession | None = None) -> DataFrame:
    spark = spark or trained.matrix.sparkSession
    return metrics.classification_report(trained.predict(spark, trained.test_rows()))


def used_features(spark: SparkSession, trained: TrainedModel) -> list[str]:
    """Features the forest splits on at least once (bounded by the feature
    count, so collected)."""
    rows = trained.nodes(spark).where(F.col("feature").isNotNull()).select("feature").distinct().collect()
    return [r[0] for r in rows]


def permutation_importances(spark: SparkSession, trained: TrainedModel, test: DataFrame | None = None,
                            repeats: int = PERMUTATION_REPEATS, seed: int = SEED) -> DataFrame:
    test = trained.test_rows() if test is None else test
    return permutation.permutation_importance(
        trained.probability(spark), test, trained.features,
        repeats=repeats, seed=seed, used_features=used_features(spark, trained))


def sample_attributions(spark: SparkSession, trained: TrainedModel, n: int = SAMPLE_ROWS,
                        seed: int = SEED) -> DataFrame:
    sample = explanation_sample(trained.train_rows(), n, seed)
    return trained.attributions(spark, sample)


def write_evaluation_results(spark: SparkSession, report: DataFrame, importances: DataFrame,
                             out_dir: str) -> DataFrame:
    """Write both tables as CSV with a header (replacing earlier output) and
    report the data rows read back from each."""
    outputs = {"classification_report": report, "permutation_importances": importances}
    counts = []
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        artifacts.write_csv_table(df, path)
        counts.append((name, artifacts.read_csv_table(spark, path).count()))
    return spark.createDataFrame(counts, "output STRING, rows BIGINT")


def evaluate_saved(spark: SparkSession, root: str, model_dir: str, out_dir: str,
                   test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Reload the saved model and feature list (no refit), rebuild the model
    matrix and split from the data, validate the features, rescore the test
    rows and write the report, permutation importances and Shapley summary."""
    saved = load_saved(spark, model_dir)
    rebuilt = split_matrix(spark, root, test_size, seed)
    selected = artifacts.apply_manifest(rebuilt, saved.features, keep=(ID, LABEL, "split"))
    evaluated = TrainedModel(saved.path, saved.features, selected)
    report = hold_out_report(evaluated)
    importances = permutation_importances(spark, evaluated, seed=seed)
    write_evaluation_results(spark, report, importances, out_dir)
    summary = attribution.global_attribution(sample_attributions(spark, evaluated, seed=seed))
    artifacts.write_csv_table(summary, f"{out_dir.rstrip('/')}/shap_summary")
    return report


def model_dir_for(spark: SparkSession, root: str,
                  params: forest.ForestParams = forest.ForestParams()) -> str:
    """A model folder under the shared folder, named by the input files
    (sizes and modification times) and the forest settings, so changed data
    or settings never reuse a stale model."""
    prints = [fs.file_fingerprint(spark, table_path(root, k)) for k in MODEL_TABLES]
    digest = hashlib.sha256(("\n".join(prints) + repr(params)).encode()).hexdigest()[:16]
    return shared_path(spark, "models", digest)


def shared_model(spark: SparkSession, root: str,
                 params: forest.ForestParams = forest.ForestParams()) -> TrainedModel:
    """The committed model for this data and these settings, trained once."""
    trained, _ = load_or_train(spark, root, model_dir_for(spark, root, params), params)
    return trained
