"""Forecasts for open pull requests, and a check that new ones still resemble those the forecasts were learned from.

Both take opening-time features with the agent's indicator columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators import model as forest
from mergelens.operators.dataset import with_class_weights
from mergelens.operators.running import running_sums
from mergelens.operators.scoring import node_scorer
from mergelens.session import fresh_path
from mergelens.sources import artifacts

#: Two samples differ at the 5% level beyond this, times the root of the sum of their sizes' inverses.
DRIFT_LIMIT = 1.358
#: Values between which running sums restart, and parts of the probability range.
STRETCH, PARTS = 1024, 1000


def feature_drift_by_month(features: DataFrame) -> DataFrame:
    """How far the distribution of every feature in a UTC month is from that of all earlier months.

    ``features`` has ``created_at`` besides the features. The distance is that of Kolmogorov and Smirnov: the greatest
    difference between the shares of rows up to any value. Rows are counted per value first; all later steps work on
    these counts. The months, of which there are few, are listed on the driver.
    """
    spark, path = features.sparkSession, fresh_path(features.sparkSession, "value-counts")
    month = F.date_format(F.timestamp_seconds(F.unix_seconds("created_at")), "yyyy-MM").alias("month")
    names = [c for c in features.columns if c not in ("id", "agent", "accepted_pr", "created_at")]
    features.select(month, *[F.col(c).cast("double").alias(c) for c in names]).unpivot(
        "month", names, "feature", "value").groupBy("feature", "value", "month").count().write.parquet(path)
    counts = spark.read.parquet(path)
    months = [m for m, in counts.select("month").distinct().orderBy("month").collect()]
    compared = F.filter(F.array(*map(F.lit, months[1:])).cast("array<string>"), lambda m: m >= F.col("month"))
    here = F.col("at") == F.col("month")
    per_value = counts.withColumn("at", F.explode(compared)).groupBy("feature", "at", "value").agg(
        F.sum(F.when(here, F.col("count")).otherwise(0)).alias("new"),
        F.sum(F.when(here, 0).otherwise(F.col("count"))).alias("old"))
    sums = running_sums(per_value, ["feature", "at"], F.floor(F.col("value") / STRETCH), [F.col("value")],
                        {"new_until": F.col("new"), "old_until": F.col("old")})
    sizes = per_value.groupBy("feature", "at").agg(F.sum("new").alias("prs"), F.sum("old").alias("earlier_prs"))
    apart = F.abs(F.col("new_until") / F.col("prs") - F.col("old_until") / F.col("earlier_prs"))
    limit = DRIFT_LIMIT * F.sqrt((F.col("prs") + F.col("earlier_prs")) / (F.col("prs") * F.col("earlier_prs")))
    return sums.join(sizes, ["feature", "at"]).groupBy(F.col("at").alias("month"), "feature", "prs", "earlier_prs").agg(
        F.max(apart).alias("distance")).withColumn("drifted", F.col("distance") > limit)


def rank_open_prs(features: DataFrame, model_dir: str, params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """Every open PR with its forecast chance of acceptance and its place among the open PRs of its repository.

    ``features`` has ``state``, ``repo_id`` and ``html_url`` besides the features. The forest learns from closed PRs alone.
    It is saved in ``model_dir`` with its ordered feature list, and reused from there.
    """
    spark = features.sparkSession
    attempt = artifacts.latest_committed(spark, model_dir)
    if attempt is None:
        attempt = artifacts.new_attempt(model_dir)
        path = fresh_path(spark, "closed-prs")
        features.where("state = 'closed'").drop("agent", "state", "repo_id", "html_url").write.parquet(path)
        closed = spark.read.parquet(path)
        names = [c for c in closed.columns if c not in ("id", "accepted_pr")]
        forest.save_forest(with_class_weights(closed), names, f"{attempt}/model", params)
        artifacts.write_manifest(spark, names, f"{attempt}/features")
        artifacts.commit(spark, attempt)
    names = artifacts.read_manifest(spark, f"{attempt}/features")
    score = node_scorer(spark, forest.node_table(spark, f"{attempt}/model", names), names)
    scored = fresh_path(spark, "open-prs")
    waiting = artifacts.apply_manifest(features.where("state = 'open'"), names, keep=("id", "repo_id", "html_url"))
    score(waiting).drop("prediction").write.parquet(scored)
    return running_sums(spark.read.parquet(scored), ["repo_id"], -F.floor(F.col("probability") * PARTS),
                        [F.desc("probability"), F.col("id")], {"place": F.lit(1)})
