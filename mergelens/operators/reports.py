"""Descriptive reports over PRs and features: acceptance rates, profiles,
class shares and approximate distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import days_between, parse_instant

# Relative accuracy for percentile_approx: a rank error of at most
# 1/APPROX_ACCURACY of the group size.
APPROX_ACCURACY = 10_000


def _rate(accepted, total):
    return (F.col(accepted) / F.col(total)).cast("double")


def pr_labels(pr: DataFrame) -> DataFrame:
    """PR id, repo, agent and the acceptance label from the raw PR row."""
    merged = parse_instant("merged_at") if dict(pr.dtypes).get("merged_at") == "string" else F.col("merged_at")
    label = F.when((F.col("state") == "closed") & merged.isNotNull(), 1).otherwise(0)
    return pr.select("id", "repo_id", "user_id", "agent", label.alias("accepted_pr"), "created_at")


def class_balance(features: DataFrame, label: str = "accepted_pr") -> DataFrame:
    """Rows and share of rows per label value (shares sum to 1)."""
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # over the tiny per-label result
    return counts.select(label, "rows", (F.col("rows") / total).cast("double").alias("proportion"))


def accepted_vs_rejected_profile(features: DataFrame) -> DataFrame:
    """Per (agent, label): PR count, mean total changes and mean lifetime."""
    return (features.groupBy("agent", "accepted_pr")
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.avg("total_changes").alias("mean_total_changes"),
                 F.avg("pr_duration_days").alias("mean_duration_days")))


def acceptance_by_agent(pr: DataFrame) -> DataFrame:
    """Per agent value (NULL is its own group): PRs, accepted, rate."""
    return (pr_labels(pr).groupBy("agent")
            .agg(F.count(F.lit(1)).alias("prs"), F.sum("accepted_pr").cast("long").alias("accepted"))
            .withColumn("acceptance_rate", _rate("accepted", "prs")))


def acceptance_by_repository(pr: DataFrame, repo: DataFrame) -> DataFrame:
    """Per repository id: its name and language, PRs, accepted, rate.

    PRs are aggregated per repository first, so the join sees one row per
    repository on each side and a hot repository costs nothing extra.
    """
    per_repo = (pr_labels(pr).where(F.col("repo_id").isNotNull()).groupBy("repo_id")
                .agg(F.count(F.lit(1)).alias("prs"), F.sum("accepted_pr").cast("long").alias("accepted")))
    names = repo.select(F.col("id").alias("repo_id"), "full_name", "language")
    return (per_repo.join(names, "repo_id", "left")
            .select("repo_id", "full_name", "language", "prs", "accepted",
                    _rate("accepted", "prs").alias("acceptance_rate")))


def acceptance_by_task_type(pr: DataFrame, task_type: DataFrame) -> DataFrame:
    """Per normalised task type (trimmed, lower case): distinct PRs, accepted
    and rate; PRs without a label form 'unknown'; labels naming no PR are
    ignored."""
    labels = pr_labels(pr).select("id", "accepted_pr")
    types = (task_type.where(F.col("pr_id").isNotNull())
             .select(F.col("pr_id").alias("id"), F.lower(F.regexp_replace("type", r"^\s+|\s+$", "")).alias("task_type"))
             .distinct())
    typed = labels.join(types, "id", "left").select(
        "id", "accepted_pr", F.coalesce("task_type", F.lit("unknown")).alias("task_type")).distinct()
    return (typed.groupBy("task_type")
            .agg(F.count(F.lit(1)).alias("prs"), F.sum("accepted_pr").cast("long").alias("accepted"))
            .withColumn("acceptance_rate", _rate("accepted", "prs")))


def tenure_bucket(tenure_days, known) -> F.Column:
    return (F.when(~known, "unknown")
            .when(tenure_days < 0, "<0")
            .when(tenure_days < 30, "0-30")
            .when(tenure_days < 365, "30-365")
            .when(tenure_days < 1825, "365-1825")
            .otherwise("1825+"))


def author_experience_acceptance(pr: DataFrame, author: DataFrame) -> DataFrame:
    """Acceptance per bucket of author account age at PR creation."""
    labels = pr_labels(pr)
    created = parse_instant("created_at") if dict(labels.dtypes)["created_at"] == "string" else F.col("created_at")
    left = labels.select("id", "user_id", "accepted_pr", created.alias("pr_created"))
    right = author.select(F.col("id").alias("user_id"), F.col("created_at").alias("author_created"))
    tenure = days_between("pr_created", "author_created")
    return (left.join(right, "user_id", "left")
            .select(tenure_bucket(tenure, tenure.isNotNull()).alias("bucket"), "accepted_pr")
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("accepted_pr").cast("long").alias("accepted"))
            .withColumn("acceptance_rate", _rate("accepted", "rows")))


def feature_means_by_label(matrix: DataFrame, features, label: str = "accepted_pr") -> DataFrame:
    """Per (feature, label): rows and the mean of the feature."""
    means = matrix.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(f).alias(f) for f in features])
    return means.unpivot([label, "rows"], list(features), "feature", "mean").select("feature", label, "rows", "mean")


def approx_duration_quantiles_by_agent(features: DataFrame) -> DataFrame:
    """Per (agent, label): exact PR count, approximate median and p90 of
    the PR lifetime (rank error at most 1/10,000 of the group)."""
    q = F.percentile_approx("pr_duration_days", [0.5, 0.9], APPROX_ACCURACY)
    return (features.groupBy("agent", "accepted_pr")
            .agg(F.count(F.lit(1)).alias("prs"), q.alias("_q"))
            .select("agent", "accepted_pr", "prs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_reviewers_per_repo(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per repository.

    The count is exact: a sketch can be off by one reviewer in a dozen for a
    few repositories.  Reviewers are made distinct per repository first, so a
    hot repository's reviews are spread over many tasks.
    """
    r = reviews.where(F.col("pr_id").isNotNull() & reviews["user"].isNotNull()) \
        .select(F.col("pr_id").alias("id"), reviews["user"].alias("reviewer"))
    p = pr.select("id", "repo_id").where(F.col("repo_id").isNotNull())
    return (r.distinct().join(p, "id").select("repo_id", "reviewer").distinct().groupBy("repo_id")
            .agg(F.count(F.lit(1)).cast("double").alias("reviewers")))


def review_comment_number_collisions(prs: DataFrame, review_comments: DataFrame) -> DataFrame:
    """How much number-only matching of inline review comments misattributes.

    Per PR number carried by at least one PR: prs (PRs with that number),
    comments (review comments whose URL names that number), credited (the
    comments number-only matching hands out: prs x comments), matched (those
    whose URL also names the PR's repository) and wrong (credited - matched).
    """
    from mergelens.functions.columns import pr_number_from_url, repo_url_from_pulls_url
    rc = (review_comments.select(repo_url_from_pulls_url("pull_request_url").alias("repo_url"),
                                 pr_number_from_url("pull_request_url").alias("number"))
          .where(F.col("number").isNotNull()))
    per_number = rc.groupBy("number").agg(F.count(F.lit(1)).alias("comments"))
    per_repo = rc.groupBy("repo_url", "number").agg(F.count(F.lit(1)).alias("_k"))
    p = prs.select("id", "repo_url", "number").where(F.col("number").isNotNull())
    matched = (p.join(per_repo, ["repo_url", "number"], "left")
               .groupBy("number").agg(F.count(F.lit(1)).alias("prs"),
                                      F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("matched")))
    out = matched.join(per_number, "number", "left").select(
        "number", "prs", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"), "matched")
    credited = (F.col("prs") * F.col("comments")).cast("long")
    return out.select("number", "prs", "comments", credited.alias("credited"), "matched",
                      (credited - F.col("matched")).alias("wrong"))


def calibration_by_decile(scored: DataFrame, label: str = "accepted_pr") -> DataFrame:
    """Scored rows grouped by predicted-probability decile (0 = [0, 0.1)):
    rows, mean predicted probability and observed acceptance rate."""
    decile = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return (scored.groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
                 F.avg(F.col(label).cast("double")).alias("acceptance_rate")))


def review_latency_by_agent(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hours from PR creation to its first submitted review, per agent and
    label: PRs, reviewed PRs, approximate median and p90 of the wait.

    ``features`` must carry ``created_at`` (``build_pr_features(...,
    keep_created_at=True)``).  Reviews are reduced to one first-review time
    per PR before the join; PRs never reviewed count in ``prs`` only.
    """
    from mergelens.functions.columns import days_between
    first = (reviews.where(F.col("pr_id").isNotNull() & F.col("submitted_at").isNotNull())
             .groupBy("pr_id").agg(F.min("submitted_at").alias("_first")))
    joined = features.select("id", "agent", "accepted_pr", "created_at").join(
        first, features["id"] == first["pr_id"], "left")
    hours = (days_between("_first", "created_at") * F.lit(24.0)).alias("_hours")
    q = F.percentile_approx("_hours", [0.5, 0.9], APPROX_ACCURACY)
    return (joined.select("agent", "accepted_pr", hours)
            .groupBy("agent", "accepted_pr")
            .agg(F.count(F.lit(1)).alias("prs"), F.count("_hours").alias("reviewed_prs"), q.alias("_q"))
            .select("agent", "accepted_pr", "prs", "reviewed_prs",
                    F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))
