"""The acceptance forest: fitting, scoring, its node table and importances.

The trees are grown by ``trees.grow_forest`` on the executors and saved in
MLlib's format, so MLlib can load the model.  ``ForestParams.max_rows`` bounds
the forest and with it every broadcast of it.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergelens.operators.dataset import ID, LABEL
from mergelens.operators.trees import grow_forest
from mergelens.session import fresh_path


@dataclass(frozen=True)
class ForestParams:
    """Forest settings.  The defaults are the pipeline's model: 300 trees,
    Gini impurity, bootstrap samples, floor(sqrt(p)) candidate features per
    split and no practical depth limit (MLlib's maximum depth is 30).

    A forest's size grows with the rows it is fitted on, and scoring sends all
    of it to the executors.  ``max_rows`` bounds both: of more training rows,
    about this many, chosen by seeded hash, are used.  Nodes with more than
    ``rows_per_task`` rows are split by many tasks together."""
    num_trees: int = 300
    max_depth: int = 30
    max_bins: int = 64
    seed: int = 42
    min_instances_per_node: int = 1
    max_rows: int = 100_000
    rows_per_task: int = 25_000

    def subset_strategy(self, p: int) -> str:
        return str(max(1, math.isqrt(max(1, p))))


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def save_forest(train: DataFrame, features, path: str, params: ForestParams = ForestParams(),
                label: str = LABEL, weight_col: str | None = "weight", id_col: str = ID) -> None:
    """Fit the forest on the training rows (with ``weight`` when given) and
    save it at ``path``, a new folder, as an MLlib model.

    The nodes go from the executors to the folder. MLlib writes the rest of
    it, for a forest of single leaves whose place the nodes take.
    """
    spark = train.sparkSession
    share = min(1.0, params.max_rows / max(1, train.count()))
    drawn = F.pmod(F.xxhash64(F.lit(params.seed), id_col, *features), F.lit(2**31)) < int(share * 2**31)
    leaves = spark.createDataFrame([(float(c), Vectors.dense([0.0] * len(features))) for c in (0, 1)], ["label", "features"])
    single = RandomForestClassifier(numTrees=params.num_trees, maxDepth=0, seed=params.seed)
    with ThreadPoolExecutor(1) as beside:  # takes seconds of one core, and the trees don't need it
        saved = beside.submit(inheritable_thread_target(spark)(lambda: single.fit(leaves.coalesce(1)).write().save(path)))
        nodes = grow_forest(train.where(drawn), features, params, label, weight_col, id_col)
        saved.result()
    inner = F.col("feature") >= 0
    total = F.col("rejected") + F.col("accepted")
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    nodes.select(F.col("tree").alias("treeID"), F.struct(
        F.col("node").alias("id"), (F.col("accepted") > F.col("rejected")).cast("double").alias("prediction"),
        (2 * F.col("rejected") * F.col("accepted") / total / total).alias("impurity"),
        F.array("rejected", "accepted").alias("impurityStats"), F.col("rows").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")
    ).write.mode("overwrite").parquet(f"{path}/data")


def fit_forest(train: DataFrame, features, params: ForestParams = ForestParams(),
               label: str = LABEL, weight_col: str | None = "weight", id_col: str = ID
               ) -> RandomForestClassificationModel:
    """The forest of ``save_forest`` as an MLlib model object, which the driver holds as a whole."""
    path = fresh_path(train.sparkSession, "forest")
    save_forest(train, features, path, params, label, weight_col, id_col)
    return RandomForestClassificationModel.load(path)


def predict(model, df: DataFrame, features, label: str = LABEL, id_col: str = ID,
            keep=()) -> DataFrame:
    """id, label, probability of acceptance (mean of the trees' leaf shares)
    and prediction (1 when the probability exceeds 0.5)."""
    cols = [c for c in (id_col, label, *keep) if c in df.columns]
    scored = model.transform(assemble(df, features))
    prob = vector_to_array("probability")[1]
    return scored.select(*cols, prob.alias("probability"),
                         (prob > F.lit(0.5)).cast("int").alias("prediction"))


def node_table(spark: SparkSession, model_path: str, features) -> DataFrame:
    """One row per node of a saved forest.

    tree_id, node_id, feature (NULL on leaves), feature_index, threshold (a
    row goes left when value <= threshold), left_id, right_id, cover (the
    weighted training rows reaching the node) and p_accepted (their weighted
    share of accepted rows).  Read from the model's Parquet node data, so it
    is built by executors, not by walking trees on the driver.
    """
    names = F.array(*[F.lit(f) for f in features])
    raw = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    n = F.col("nodeData")
    leaf = n["leftChild"] < 0
    cover = F.aggregate(n["impurityStats"], F.lit(0.0), lambda acc, x: acc + x)
    idx = F.when(~leaf, n["split"]["featureIndex"])
    return raw.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].cast("int").alias("node_id"),
        F.when(~leaf, F.element_at(names, idx + 1)).alias("feature"),
        idx.cast("int").alias("feature_index"),
        F.when(~leaf, F.element_at(n["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(~leaf, n["leftChild"]).cast("int").alias("left_id"),
        F.when(~leaf, n["rightChild"]).cast("int").alias("right_id"),
        cover.alias("cover"),
        F.when(cover > 0, F.element_at(n["impurityStats"], 2) / cover).otherwise(F.lit(0.0))
        .alias("p_accepted"),
    )


def impurity_importance(model, features, spark: SparkSession | None = None) -> DataFrame:
    """Mean decrease in weighted Gini impurity per feature, normalised per
    tree, averaged over the trees and summing to one."""
    spark = spark or SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)],
                                 "feature STRING, importance DOUBLE")


def importance_of_nodes(nodes: DataFrame, features) -> DataFrame:
    """``impurity_importance`` from the node table, without the model object."""
    p = F.col("p_accepted")
    impure = (2 * p * (1 - p) * F.col("cover")).alias("impure")
    parents = nodes.where("feature IS NOT NULL").select("tree_id", "feature", impure, F.explode(F.array("left_id", "right_id"))
                                                        .alias("child"))
    children = nodes.select("tree_id", F.col("node_id").alias("child"), impure.alias("left_over"))
    gains = parents.join(children, ["tree_id", "child"]).groupBy("tree_id", "feature").agg(
        F.sum(F.col("impure") / 2 - F.col("left_over")).alias("gain"))
    shares = gains.withColumn("share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree_id")))
    found = dict(shares.groupBy("feature").agg(F.sum("share")).collect())  # one row per feature
    total = sum(found.values()) or 1.0
    return nodes.sparkSession.createDataFrame([(f, found.get(f, 0.0) / total) for f in features],
                                              "feature STRING, importance DOUBLE")


def top_features(importances: DataFrame, k: int | None = 25, value_col: str = "importance",
                 name_col: str = "feature") -> DataFrame:
    """The k most important features, highest first (ties by name), with a
    1-based rank.  Importance tables have one row per model feature."""
    ordered = importances.orderBy(F.desc(value_col), F.asc(name_col))
    if k is not None:
        ordered = ordered.limit(k)
    # The input has one row per model feature, so numbering it in one
    # window is bounded by the feature count.
    w = Window.orderBy(F.desc(value_col), F.asc(name_col))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), name_col, value_col)
