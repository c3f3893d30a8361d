"""Per-PR aggregates of the child tables.

Every child table is aggregated to one row per key *before* it meets the PR
table, so joins never multiply rows and the shuffles carry partial aggregates
(map-side combine) rather than raw child rows.  Distinct counts are exact;
Spark plans them with an ``Expand`` whose first shuffle is keyed on
(key, value), which spreads a hot pull request over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.functions.columns import pr_number_from_url, repo_url_from_pulls_url


def _finite_or_null(c: str):
    """NaN becomes NULL so that ``sum`` skips it, as it skips NULL."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def _zero_sum(c: str, alias: str):
    return F.coalesce(F.sum(_finite_or_null(c)), F.lit(0.0)).cast("double").alias(alias)


def commit_counts(details: DataFrame, key: str = "pr_id") -> DataFrame:
    """Distinct commits (``sha``) and distinct changed files per PR."""
    return (details.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct("sha").alias("commits"),
                 F.count_distinct("filename").alias("changed_files")))


def churn_totals(details: DataFrame, key: str = "pr_id") -> DataFrame:
    """Sums of added, deleted and changed lines per PR; NULL and NaN skipped."""
    return (details.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(_zero_sum("additions", "additions"),
                 _zero_sum("deletions", "deletions"),
                 _zero_sum("changes", "total_changes")))


def commit_rollup(details: DataFrame, key: str = "pr_id") -> DataFrame:
    """``commit_counts`` and ``churn_totals`` fused into one aggregation,
    so the largest child table is scanned and shuffled once."""
    return (details.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct("sha").alias("commits"),
                 F.count_distinct("filename").alias("changed_files"),
                 _zero_sum("additions", "additions"),
                 _zero_sum("deletions", "deletions"),
                 _zero_sum("changes", "total_changes")))


def comment_counts(comments: DataFrame, key: str = "pr_id") -> DataFrame:
    """Conversation comments per PR; repeats counted, NULL keys dropped."""
    return (comments.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("num_comments")))


def review_counts(reviews: DataFrame, key: str = "pr_id") -> DataFrame:
    """Reviews per PR (every row) and distinct non-NULL reviewers."""
    return (reviews.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("num_reviews"),
                 F.count_distinct(reviews["user"]).alias("num_reviewers_unique")))


def review_comment_numbers(review_comments: DataFrame,
                           url_col: str = "pull_request_url") -> DataFrame:
    """Each inline review comment with the PR number parsed from its URL."""
    return review_comments.select("id", url_col, pr_number_from_url(url_col).alias("pr_number"))


def review_comment_counts(review_comments: DataFrame,
                          url_col: str = "pull_request_url") -> DataFrame:
    """Inline review comments per PR number, over all repositories together."""
    if url_col not in review_comments.columns:
        return review_comments.sparkSession.createDataFrame(
            [], "pr_number BIGINT, num_review_comments BIGINT")
    return (review_comments.select(pr_number_from_url(url_col).alias("pr_number"))
            .where(F.col("pr_number").isNotNull())
            .groupBy("pr_number").agg(F.count(F.lit(1)).alias("num_review_comments")))


def review_comment_counts_by_repo(prs: DataFrame, review_comments: DataFrame,
                                  url_col: str = "pull_request_url") -> DataFrame:
    """Inline review comments per PR, matched on repository URL and number.

    The opt-in correction of number-only matching: a comment counts for a PR
    only when its URL is the PR's ``repo_url`` followed by '/pulls/<number>'.
    """
    counts = (review_comments
              .select(repo_url_from_pulls_url(url_col).alias("repo_url"),
                      pr_number_from_url(url_col).alias("number"))
              .where(F.col("number").isNotNull())
              .groupBy("repo_url", "number").agg(F.count(F.lit(1)).alias("num_review_comments")))
    return (prs.select("id", "repo_url", "number")
            .join(counts, ["repo_url", "number"], "left")
            .select("id", F.coalesce("num_review_comments", F.lit(0)).cast("long")
                    .alias("num_review_comments")))
