"""Model, evaluation and explanation jobs over one folder of raw tables.

Each function takes ``(spark, root)``.  Jobs that need the trained forest
share one committed model per input and settings (``shared_model``): the
first job trains and saves it under the cluster's shared folder, later jobs
load it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.operators import attribution, dataset, metrics, model as forest, reports
from mergelens.plans import acceptance
from mergelens.plans.acceptance import shared_model
from mergelens.session import fresh_path
from mergelens.sources import artifacts
from mergelens.sources.reader import load_tables
from mergelens.sources.schemas import TABLES


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The numeric model input: id, label and the model features as finite doubles."""
    return acceptance.matrix_for(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Each model row's side of the seeded 80/20 split, stratified by label, saved and read back."""
    path = fresh_path(spark, "split")
    acceptance.split_matrix(spark, root).select("id", "accepted_pr", "split").write.parquet(path)
    return spark.read.parquet(path)


def _split_rows(spark, root, side):
    return acceptance.split_matrix(spark, root).where(F.col("split") == side).drop("split")


def explanation_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to 2,000 training rows, drawn by seeded hash, for Shapley explanations."""
    return dataset.explanation_sample(_split_rows(spark, root, "train"), acceptance.SAMPLE_ROWS,
                                      acceptance.SEED)


def first_per_class(spark: SparkSession, root: str) -> DataFrame:
    """One test row per label, chosen by seeded hash, as examples to explain."""
    return dataset.first_per_class(_split_rows(spark, root, "test"), acceptance.SEED)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights on the training rows."""
    return dataset.class_weights(_split_rows(spark, root, "train"))


def feature_means_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every model feature for accepted and for rejected PRs."""
    matrix = acceptance.matrix_for(spark, root)
    return reports.feature_means_by_label(matrix, dataset.feature_columns(matrix))


def apply_feature_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Save the model matrix's own feature list, read it back and apply it."""
    matrix = acceptance.matrix_for(spark, root)
    path = fresh_path(spark, "manifest")
    artifacts.write_manifest(spark, dataset.feature_columns(matrix), path)
    return artifacts.apply_manifest(matrix, artifacts.read_manifest(spark, path))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every raw table and of the derived tables."""
    raw = load_tables(spark, root, parse=False, as_stored=True)
    t = load_tables(spark, root)
    # The feature rows feed every derived table counted here, so they are written once.
    path = fresh_path(spark, "features")
    acceptance.build_pr_features(t, keep_created_at=True).write.parquet(path)
    wide = spark.read.parquet(path)
    features = wide.drop("created_at")
    enriched = acceptance.enrich_pr_features(wide, t["user"], t["repo"])
    matrix = dataset.model_matrix(enriched)
    split = dataset.stratified_split(matrix, acceptance.TEST_SIZE, acceptance.SEED)
    named = [(TABLES[k].file, df, len(df.columns)) for k, df in raw.items()]
    named += [("features", features, len(features.columns)), ("enriched", enriched, len(enriched.columns)),
              ("matrix", matrix, len(matrix.columns))]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("name"), "rows", F.lit(ncols).alias("columns"))
             for name, df, ncols in named]
    parts.append(split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.col("split").alias("name"), "rows", F.lit(len(matrix.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts).select("name", "rows", F.col("columns").cast("int"))


# ---- the forest ----------------------------------------------------------------

def train_acceptance_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a new forest; return its hold-out classification report."""
    trained = acceptance.train(spark, root, acceptance.model_dir_for(spark, root))
    return acceptance.hold_out_report(trained)


def load_or_train_model(spark: SparkSession, root: str) -> DataFrame:
    """Reuse the committed forest for this input, or train one; return the hold-out report."""
    trained, _ = acceptance.load_or_train(spark, root, acceptance.model_dir_for(spark, root))
    return acceptance.hold_out_report(trained)


def evaluate_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Rescore the saved forest on a rebuilt split and write report, importances and Shapley summary."""
    model_dir = acceptance.model_dir_for(spark, root)
    acceptance.load_or_train(spark, root, model_dir)
    return acceptance.evaluate_saved(spark, root, model_dir, fresh_path(spark, "evaluation"))


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """The trained forest as a node table (one row per node)."""
    trained = shared_model(spark, root)
    return trained.nodes(spark).select("tree_id", "node_id", "feature", "threshold", "left_id",
                                       "right_id", "cover", "p_accepted")


def predict_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance probability and predicted class for every test row."""
    trained = shared_model(spark, root)
    return trained.predict(spark, trained.test_rows())


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out precision, recall, F1 and support per class with averages."""
    return metrics.classification_report(predict_acceptance(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows by true and predicted class, empty cells included."""
    return metrics.confusion_matrix(predict_acceptance(spark, root))


def impurity_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean impurity decrease per model feature."""
    trained = shared_model(spark, root)
    return forest.importance_of_nodes(trained.nodes(spark), trained.features)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The 25 features with the highest impurity importance, ranked."""
    return forest.top_features(impurity_importance(spark, root), 25)


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """Drop in hold-out accuracy when each feature is permuted, over 10 seeded repeats."""
    return acceptance.permutation_importances(spark, shared_model(spark, root))


def write_evaluation_results(spark: SparkSession, root: str) -> DataFrame:
    """Write the report and permutation importances as CSV and count the rows read back."""
    trained = shared_model(spark, root)
    report = acceptance.hold_out_report(trained)
    importances = acceptance.permutation_importances(spark, trained)
    return acceptance.write_evaluation_results(spark, report, importances, fresh_path(spark, "results"))


# ---- explanations --------------------------------------------------------------

def shapley_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Shapley value of every feature for every row of the explanation sample."""
    return acceptance.sample_attributions(spark, shared_model(spark, root))


def global_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The 20 features with the largest mean absolute Shapley value, ranked."""
    return attribution.global_attribution(shapley_attributions(spark, root))


def attribution_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: spread of Shapley values and their correlation with the feature value."""
    return attribution.attribution_distribution(shapley_attributions(spark, root))


def agent_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The agent indicators' Shapley values, sliced from the sample's attributions."""
    return attribution.agent_attribution(shapley_attributions(spark, root))


def explain_agent_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per agent indicator and value: rows, mean and mean absolute Shapley value."""
    return attribution.explain_agent_effect(shapley_attributions(spark, root))


def instance_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attributions for every test row, chosen by id."""
    trained = shared_model(spark, root)
    return trained.explain(spark, trained.test_rows())


def explain_example_prs(spark: SparkSession, root: str) -> DataFrame:
    """Attributions of one accepted and one rejected test PR."""
    return acceptance.explain_examples(spark, shared_model(spark, root))


def approx_attribution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, approximate p10, p50 and p90 of Shapley values over all training rows."""
    trained = shared_model(spark, root)
    attr = trained.attributions(spark, trained.train_rows())
    return attribution.approx_attribution_quantiles(attr)


def calibration_by_decile(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows by predicted-probability decile against observed acceptance."""
    trained = shared_model(spark, root)
    return reports.calibration_by_decile(trained.predict(spark, trained.test_rows()))
