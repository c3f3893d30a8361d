"""Jobs over one folder of raw tables.

Every function here takes ``(spark, root)`` - a session and the folder that
holds ``<table>.parquet`` files - loads what it needs with declared schemas
and returns a lazy DataFrame.  They are the entry points a scheduler or a
notebook calls; the operators they compose live in ``mergelens.operators``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.functions.columns import days_between, parse_instant, pr_number_from_url, text_length, utc_hour
from mergelens.operators import (
    co_changes,
    conflicts,
    decisions,
    forecasts,
    joins,
    opening,
    outcomes,
    patterns,
    quality,
    recommend,
    reports,
    review_network,
    rollups,
    words,
)
from mergelens.operators.features import (
    acceptance_label as label_expr,
    agent_categories,
    agent_one_hot as one_hot,
    build_pr_features as build_features,
    enrich_pr_features as enrich_features,
    filter_by_agent as agent_filter,
    sanitize,
)
from mergelens.operators.reviewer_days import ReviewerDays
from mergelens.session import fresh_path, shared_path
from mergelens.sources import fs, reader
from mergelens.sources.schemas import FEATURE_TABLES, MODEL_TABLES, TABLES


def _tables(spark, root, names, parse=True):
    return reader.load_tables(spark, root, names, parse=parse)


def _pr(spark, root, parse=True):
    return reader.read_table(spark, root, "pr", parse=parse)


# ---- sources -----------------------------------------------------------------

def read_table_safe(spark: SparkSession, root: str) -> DataFrame:
    """The PR table read as stored; a missing file gives an empty table."""
    return reader.read_table_safe(spark, reader.table_path(root, "pr"))


def load_pr_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Load the twelve raw tables with declared schemas, register them as
    views and report rows, columns and unparseable dates per table."""
    return reader.load_pr_dataset(spark, root)


# ---- per-PR columns ----------------------------------------------------------

def parse_pr_dates(spark: SparkSession, root: str) -> DataFrame:
    """The four lifecycle times of each PR as UTC instants; malformed text becomes NULL."""
    pr = _pr(spark, root)
    return pr.select("id", "created_at", "updated_at", "closed_at", "merged_at")


def acceptance_label(spark: SparkSession, root: str) -> DataFrame:
    """Each PR's label: 1 when closed with a parseable merge time, else 0."""
    pr = _pr(spark, root)
    return pr.select("id", label_expr(F.col("state"), F.col("merged_at")).alias("accepted_pr"))


def agent_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each PR's agent with one 0/1 indicator column per agent seen in the table."""
    pr = _pr(spark, root).select("id", "agent")
    return one_hot(pr)


def filter_by_agent(spark: SparkSession, root: str, agent: str = "Tessera") -> DataFrame:
    """The agent indicator rows of one agent (exact match); every indicator column stays."""
    return agent_filter(agent_one_hot(spark, root), agent)


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Title and body length of each PR in code points (NULL text is 0)."""
    pr = _pr(spark, root)
    return pr.select("id", text_length("title").alias("title_length"),
                     text_length("body").alias("body_length"))


def pr_number_from_url_job(spark: SparkSession, root: str) -> DataFrame:
    """Each inline review comment with the PR number parsed from its URL (NULL when the URL names none)."""
    rc = reader.read_table(spark, root, "pr_review_comments_v2")
    return rollups.review_comment_numbers(rc)


def pr_duration_days(spark: SparkSession, root: str) -> DataFrame:
    """Each PR's lifetime from creation to closing in fractional days (0 when either time is unknown)."""
    pr = _pr(spark, root)
    return pr.select("id", F.coalesce(days_between("closed_at", "created_at"), F.lit(0.0))
                     .alias("pr_duration_days"))


def pr_hours(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour of creation and of merging of each PR (0 when unknown)."""
    pr = _pr(spark, root)
    return pr.select("id", F.coalesce(utc_hour("created_at"), F.lit(0)).alias("created_hour"),
                     F.coalesce(utc_hour("merged_at"), F.lit(0)).alias("merged_hour"))


def author_tenure_days(spark: SparkSession, root: str) -> DataFrame:
    """Age of the author's account, in fractional days, when each PR was opened."""
    t = _tables(spark, root, ["pr", "user"])
    return joins.author_tenure_days(t["pr"], t["user"])


def sanitize_features(spark: SparkSession, root: str) -> DataFrame:
    """Commit details with NULL, NaN and infinite line counts replaced by 0; keys and text untouched."""
    details = reader.read_table(spark, root, "pr_commit_details")
    return sanitize(details)


def conform_repository(spark: SparkSession, root: str) -> DataFrame:
    """Repository rows under the enrichment's column names, fork and star aliases resolved."""
    return joins.conform_repository(reader.read_table(spark, root, "repo"))


# ---- child aggregates and joins ----------------------------------------------

def commit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits and changed files per PR from the file-level commit details."""
    return rollups.commit_counts(reader.read_table(spark, root, "pr_commit_details"))


def churn_totals(spark: SparkSession, root: str) -> DataFrame:
    """Added, deleted and changed lines per PR (NULL and NaN skipped)."""
    return rollups.churn_totals(reader.read_table(spark, root, "pr_commit_details"))


def comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Conversation comments per PR."""
    return rollups.comment_counts(reader.read_table(spark, root, "pr_comments"))


def review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and distinct reviewers per PR."""
    return rollups.review_counts(reader.read_table(spark, root, "pr_reviews"))


def review_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inline review comments per PR number, over all repositories together."""
    return rollups.review_comment_counts(reader.read_table(spark, root, "pr_review_comments_v2"))


def review_comment_counts_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Inline review comments per PR matched on repository URL and number."""
    t = _tables(spark, root, ["pr", "pr_review_comments_v2"])
    return rollups.review_comment_counts_by_repo(t["pr"], t["pr_review_comments_v2"])


def attach_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Commit, churn, comment and review counts for every PR, 0 where it has no child rows."""
    t = _tables(spark, root, ["pr", "pr_commit_details", "pr_comments", "pr_reviews"])
    out = joins.attach_child_counts(t["pr"].select("id"), t["pr_commit_details"],
                                    t["pr_comments"], t["pr_reviews"])
    return out.select("id", *joins.CHILD_COUNT_COLUMNS)


def attach_review_comments_by_number(spark: SparkSession, root: str) -> DataFrame:
    """Review-comment counts for every PR looked up by its number alone."""
    t = _tables(spark, root, ["pr", "pr_review_comments_v2"])
    return joins.attach_review_comments_by_number(t["pr"].select("id", "number"),
                                                  t["pr_review_comments_v2"])


def flag_linked_issue(spark: SparkSession, root: str) -> DataFrame:
    """1 for PRs linked to at least one issue, else 0."""
    t = _tables(spark, root, ["pr", "related_issue"])
    return joins.flag_linked_issue(t["pr"].select("id"), t["related_issue"])


def join_author(spark: SparkSession, root: str) -> DataFrame:
    """Each PR with its author's creation time, followers and public
    repositories (one row per matching author row)."""
    t = _tables(spark, root, ["pr", "user"])
    return joins.join_author(t["pr"], t["user"])


def join_repository(spark: SparkSession, root: str) -> DataFrame:
    """Each PR with its repository's language, forks, stars and description."""
    t = _tables(spark, root, ["pr", "repo"])
    return joins.join_repository(t["pr"], t["repo"])


# ---- feature tables ----------------------------------------------------------

def pr_features(spark: SparkSession, root: str, keep_created_at: bool = False) -> DataFrame:
    """One feature row per PR (optionally keeping the parsed creation time)."""
    return build_features(_tables(spark, root, FEATURE_TABLES), keep_created_at=keep_created_at)


def enriched_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows joined to authors and repositories."""
    t = _tables(spark, root, MODEL_TABLES)
    return enrich_features(build_features(t, keep_created_at=True), t["user"], t["repo"])


def build_pr_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per PR: label, text, commit, churn, discussion, review, link, timing and agent features."""
    return pr_features(spark, root)


def enrich_pr_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with author and repository features added."""
    return enriched_features(spark, root)


def preview_features(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` feature rows with the smallest PR id. The PRs are picked
    first, so only their own child rows are counted."""
    t = _tables(spark, root, FEATURE_TABLES)
    picked = t["pr"].select("id", "number").orderBy(F.col("id").asc_nulls_last()).limit(n).collect()
    ids, numbers = [r["id"] for r in picked], [r["number"] for r in picked]
    few = {key: df.where(F.col("pr_id").isin(ids)) for key, df in t.items() if "pr_id" in df.columns}
    few["pr_review_comments_v2"] = t["pr_review_comments_v2"]
    few["pr"] = t["pr"]
    if None not in ids:
        few["pr_review_comments_v2"] = few["pr_review_comments_v2"].where(
            pr_number_from_url("pull_request_url").isin(numbers))
        few["pr"] = few["pr"].where(F.col("id").isin(ids))
    return build_features(few, categories=agent_categories(t["pr"])).orderBy(F.col("id").asc_nulls_last()).limit(n)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of accepted and rejected PRs."""
    return reports.class_balance(pr_features(spark, root))


def accepted_vs_rejected_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and label: PRs, mean churn and mean lifetime."""
    return reports.accepted_vs_rejected_profile(pr_features(spark, root))


def approx_duration_quantiles_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and label: PRs and approximate median and p90 lifetime."""
    return reports.approx_duration_quantiles_by_agent(pr_features(spark, root))


# ---- descriptive reports -----------------------------------------------------

def acceptance_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance rate per agent."""
    return reports.acceptance_by_agent(_pr(spark, root))


def acceptance_by_repository(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance rate per repository, with its name and language."""
    t = _tables(spark, root, ["pr", "repo"])
    return reports.acceptance_by_repository(t["pr"], t["repo"])


def acceptance_by_task_type(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance rate per normalised task type ('unknown' for unlabelled PRs)."""
    t = _tables(spark, root, ["pr", "pr_task_type"])
    return reports.acceptance_by_task_type(t["pr"], t["pr_task_type"])


def author_experience_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance rate per bucket of author account age."""
    t = _tables(spark, root, ["pr", "user"])
    return reports.author_experience_acceptance(t["pr"], t["user"])


def approx_reviewers_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per repository."""
    t = _tables(spark, root, ["pr", "pr_reviews"])
    return reports.approx_reviewers_per_repo(t["pr"], t["pr_reviews"])


# ---- data quality ------------------------------------------------------------

def quarantine_bad_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """PRs with unusable dates, state or references, one row per reason.

    The quarantine table is written to ``out`` (a fresh folder under the
    shared folder by default) and read back from there.
    """
    t = _tables(spark, root, ["pr", "user", "repo"], parse=False)
    path = out or fresh_path(spark, "quarantine")
    quality.quarantine_bad_rows(t["pr"], t["user"], t["repo"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference names no parent row, per reference between the tables."""
    t = _tables(spark, root, ["pr", "user", "repo", "pr_commits", "pr_commit_details", "pr_comments",
                              "pr_reviews", "pr_timeline", "pr_task_type", "related_issue", "issue"])
    return quality.orphan_child_rows(t)


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Author and repository ids that occur more than once, with their row variants."""
    t = _tables(spark, root, ["user", "repo"], parse=False)
    return quality.dimension_key_conflicts({"author": t["user"], "repository": t["repo"]})


def duplicate_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows in every raw table."""
    t = _tables(spark, root, list(TABLES), parse=False)
    return quality.duplicate_rows({TABLES[k].file: df for k, df in t.items()})


def review_comment_number_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Per PR number, review comments that number-only matching credits to other repositories' PRs."""
    t = _tables(spark, root, ["pr", "pr_review_comments_v2"])
    return reports.review_comment_number_collisions(t["pr"], t["pr_review_comments_v2"])


def review_latency_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Hours from PR creation to first review, per agent and label."""
    t = _tables(spark, root, FEATURE_TABLES)
    return reports.review_latency_by_agent(build_features(t, keep_created_at=True), t["pr_reviews"])


# ---- outcomes ----------------------------------------------------------------

def merge_latency_by_repository_size(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to merge, by how many stars the repository has."""
    t = _tables(spark, root, ["pr", "repo"])
    return outcomes.merge_latency_by_repository_size(t["pr"], t["repo"])


def change_request_response_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """How often and how fast new commits follow a reviewer's request for changes, per agent."""
    t = _tables(spark, root, ["pr", "pr_reviews", "pr_timeline"])
    return outcomes.change_request_response_by_agent(t["pr"], t["pr_reviews"], t["pr_timeline"])


def issue_attempts(spark: SparkSession, root: str) -> DataFrame:
    """How many PRs attempted each issue, and how long it took until one was merged."""
    t = _tables(spark, root, ["issue", "related_issue", "pr"])
    return outcomes.issue_attempts(t["issue"], t["related_issue"], t["pr"])


def rework_after_merge_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """The share of merged files that another merged PR changes within 30 days, per agent."""
    t = _tables(spark, root, ["pr", "pr_commit_details"])
    return outcomes.rework_after_merge_by_agent(t["pr"], t["pr_commit_details"])


def agent_effect_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance of each agent's PRs against others of similar size in the same repository."""
    return outcomes.agent_effect_adjusted(pr_features(spark, root))


def opening_time_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per PR from what was known when it opened."""
    t = _tables(spark, root, ["pr", "pr_commits", "pr_commit_details"])
    return opening.opening_time_features(t["pr"], t["pr_commits"], t["pr_commit_details"])


def backtest_acceptance_at_opening(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forecasts of acceptance from opening-time features, against what happened."""
    t = _tables(spark, root, ["pr", "pr_commits", "pr_commit_details"])
    return opening.backtest_by_month(opening.opening_time_features(
        t["pr"], t["pr_commits"], t["pr_commit_details"], keep=["created_at", "closed_at"]))


def _opening_features_by_agent(spark, root, keep):
    t = _tables(spark, root, ["pr", "pr_commits", "pr_commit_details"])
    return one_hot(opening.opening_time_features(t["pr"], t["pr_commits"], t["pr_commit_details"], keep=keep))


def feature_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's PRs are from all earlier ones, per opening-time feature."""
    return forecasts.feature_drift_by_month(_opening_features_by_agent(spark, root, ["created_at"]))


def rank_open_prs(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's open PRs by their chance of acceptance. The model is kept for as long as the tables stay the same."""
    prints = [fs.file_fingerprint(spark, reader.table_path(root, k)) for k in ("pr", "pr_commits", "pr_commit_details")]
    digest = hashlib.sha256("\n".join(prints).encode()).hexdigest()[:16]
    return forecasts.rank_open_prs(_opening_features_by_agent(spark, root, ["state", "repo_id", "html_url"]),
                                   shared_path(spark, "opening-models", digest))


def recommend_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Up to three people for every open PR who know the folders that it changes."""
    t = _tables(spark, root, ["pr", "pr_commit_details", "pr_reviews"])
    return recommend.recommend_reviewers(t["pr"], t["pr_commit_details"], t["pr_reviews"])


def words_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Which words in titles and descriptions go with acceptance or rejection."""
    return words.words_by_outcome(_pr(spark, root))


# ---- decisions and conflicts -------------------------------------------------

def merge_survival_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """What share of each agent's PRs is merged, and what share still open, within any number of days."""
    return decisions.merge_survival_by_agent(_pr(spark, root, parse=False))


def acceptance_cube(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance for every combination of agent, repository language and task type, with subtotals."""
    t = _tables(spark, root, ["pr", "repo", "pr_task_type"])
    return decisions.acceptance_cube(t["pr"], t["repo"], t["pr_task_type"])


def acceptance_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The periods between lasting changes of each agent's acceptance rate."""
    return decisions.acceptance_shifts(_pr(spark, root))


def overlapping_pr_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per PR, how many others are open at the same time and how many of them change the same files."""
    details = reader.read_table(spark, root, "pr_commit_details")
    return conflicts.overlapping_pr_conflicts(_pr(spark, root, parse=False), details, fresh_path(spark, "conflicts"))


def files_changed_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of files, and of folders, that keep changing in the same PRs."""
    t = _tables(spark, root, ["pr", "pr_commit_details"])
    return co_changes.files_changed_together(t["pr"], t["pr_commit_details"])


def reviewer_influence(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers ranked by how many authors rely on them, above all authors who are sought-after reviewers."""
    t = _tables(spark, root, ["pr", "pr_reviews"])
    return review_network.reviewer_influence(t["pr"], t["pr_reviews"])


def timeline_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of events that typically precede a merge or a rejection."""
    t = _tables(spark, root, ["pr", "pr_timeline"])
    return patterns.timeline_patterns(t["pr"], t["pr_timeline"])


def reviewers_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """How many people reviewed each agent's PRs in the week, four weeks and 90 days before each day."""
    t = _tables(spark, root, ["pr", "pr_reviews"])
    days = ReviewerDays(spark, fresh_path(spark, "reviewer-days"))
    days.add(t["pr"], t["pr_reviews"])
    return days.count()
