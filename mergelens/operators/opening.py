"""Features of a pull request that are known when it opens, and monthly forecasts from them.

Date columns of ``pr`` are parsed timestamps.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import text_length, utc_hour
from mergelens.operators import model as forest
from mergelens.operators.dataset import with_class_weights
from mergelens.operators.features import acceptance_label, agent_one_hot, sanitize
from mergelens.operators.rollups import commit_rollup
from mergelens.operators.scoring import node_scorer
from mergelens.session import fresh_path

#: A file name with a part 'test', 'tests' or 'spec' between slashes, dots, underscores and hyphens.
TEST_FILE = r"(?i)(^|[/._-])(tests?|spec)([/._-]|\z)"
COLUMNS = ["id", "agent", "accepted_pr", "title_length", "body_length", "created_hour", "commits", "changed_files",
           "total_changes", "touches_tests", "author_closed", "author_accepted", "repo_closed", "repo_accepted"]


def closed_before(pr: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per PR id, how many other PRs with the same ``key`` were closed before it opened, and how many of them accepted.

    Openings and closings are counted in time order within each day, and whole days before are added from daily totals,
    so a key with very many PRs is spread over its days.
    """
    day = F.floor(F.unix_seconds("at") / 86_400)
    known = pr.where(F.col(key).isNotNull())
    opened = known.where("created_at IS NOT NULL").select(
        key, "id", F.col("created_at").alias("at"), F.lit(0).alias("closed"), F.lit(0).alias("accepted"),
        (F.col("closed_at") < F.col("created_at")).alias("own"), F.col("accepted_pr").alias("own_accepted"))
    closed = known.where("closed_at IS NOT NULL").select(
        key, F.lit(None).cast("long").alias("id"), F.col("closed_at").alias("at"), F.lit(1).alias("closed"),
        F.col("accepted_pr").alias("accepted"), F.lit(None).cast("boolean").alias("own"), F.lit(None).cast("int").alias("own_accepted"))
    moments = opened.union(closed).withColumn("day", day)
    # at equal times openings come first: only earlier closings count
    today = Window.partitionBy(key, "day").orderBy("at", "closed").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(key, "day").agg(F.sum("closed").alias("c"), F.sum("accepted").alias("a")).select(
        key, "day", F.sum("c").over(earlier).alias("days_closed"), F.sum("a").over(earlier).alias("days_accepted"))
    running = moments.withColumn("day_closed", F.sum("closed").over(today)).withColumn(
        "day_accepted", F.sum("accepted").over(today)).where("id IS NOT NULL")
    own = F.coalesce(F.col("own"), F.lit(False))

    def total(name, own_count):
        return (F.col(f"day_{name}") + F.coalesce(f"days_{name}", F.lit(0)) - F.when(own, own_count).otherwise(0)).cast("long")

    return running.join(days, [key, "day"]).select(
        "id", total("closed", F.lit(1)).alias(f"{prefix}_closed"),
        total("accepted", F.col("own_accepted")).alias(f"{prefix}_accepted"))


def opening_time_features(pr: DataFrame, commits: DataFrame, details: DataFrame, keep=()) -> DataFrame:
    """One row per PR with a creation time, from what was known then: its text, the commits made until then, and how
    earlier PRs of its author and repository ended. ``keep`` names columns of ``pr`` to add."""
    pr = pr.withColumn("accepted_pr", acceptance_label(F.col("state"), F.col("merged_at")))
    opened = pr.where("created_at IS NOT NULL")
    first_made = commits.groupBy("pr_id", "sha").agg(F.min("committed_at").alias("committed_at"))
    known = first_made.join(opened.select(F.col("id").alias("pr_id"), "created_at"), "pr_id").where(
        "committed_at <= created_at").select("pr_id", "sha")
    early = details.join(known, ["pr_id", "sha"], "left_semi")
    tests = early.where(F.col("filename").rlike(TEST_FILE)).select("pr_id").distinct().withColumn("touches_tests", F.lit(1))
    rows = opened.select("id", "agent", "accepted_pr", text_length("title").alias("title_length"),
                         text_length("body").alias("body_length"), utc_hour("created_at").alias("created_hour"), *keep)
    for counts in (commit_rollup(early), tests):
        rows = rows.join(counts.withColumnRenamed("pr_id", "id"), "id", "left")
    for key, prefix in (("user_id", "author"), ("repo_id", "repo")):
        rows = rows.join(closed_before(pr, key, prefix), "id", "left")
    return sanitize(rows).select(*COLUMNS, *keep)


def backtest_by_month(features: DataFrame, params: forest.ForestParams = forest.ForestParams()) -> DataFrame:
    """How well a forest, fitted anew for each UTC month on the PRs closed before it, forecasts the PRs opened in it.

    ``features`` are opening-time features with ``created_at`` and ``closed_at``. Months without training rows of both
    classes are left out. The months are few, so the loop over them runs on the driver; all rows stay distributed.
    """
    spark, path = features.sparkSession, fresh_path(features.sparkSession, "backtest")
    month = F.date_format(F.timestamp_seconds(F.unix_seconds("created_at")), "yyyy-MM")
    agent_one_hot(features).where("closed_at IS NOT NULL").withColumn("month", month).drop("agent").write.parquet(path)
    rows = spark.read.parquet(path)
    names = [c for c in rows.columns if c not in ("id", "accepted_pr", "created_at", "closed_at", "month")]
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="accepted_pr", numBins=0)
    results = []
    for (name,) in rows.select("month").distinct().orderBy("month").collect():
        start = F.to_timestamp(F.lit(f"{name}-01T00:00:00Z"))
        train = rows.where((F.col("created_at") < start) & (F.col("closed_at") < start))
        sizes = dict(train.groupBy("accepted_pr").count().collect())
        if len(sizes) < 2:
            continue
        saved = fresh_path(spark, "backtest-forest")
        forest.save_forest(with_class_weights(train), names, saved, params)
        score = node_scorer(spark, forest.node_table(spark, saved, names), names)
        scored_path = fresh_path(spark, "backtest-scores")
        score(rows.where(F.col("month") == name).select("accepted_pr", *names)).write.parquet(scored_path)
        scored = spark.read.parquet(scored_path)
        n, accepted, right = scored.agg(F.count("*"), F.sum("accepted_pr"),
                                        F.sum((F.col("prediction") == F.col("accepted_pr")).cast("int"))).first()
        auc = area.evaluate(scored) if 0 < accepted < n else None
        results.append((name, sum(sizes.values()), n, accepted / n, right / n, auc))
    return spark.createDataFrame(results, "month string, train_rows long, test_rows long, accepted_share double, "
                                          "accuracy double, auc double")
