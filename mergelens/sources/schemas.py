"""Declared schemas of the raw pull-request tables.

Each entry maps the key a job uses for a table to its file name, its declared
Spark schema (in stored column order) and the columns that hold dates.  Date
columns of ``pull_request`` arrive as ISO-8601 text; the other tables store
real timestamps, which may also arrive as text elsewhere and are then parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    key: str
    file: str
    ddl: str
    date_columns: tuple[str, ...]
    required: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


TABLES: dict[str, TableSpec] = {
    spec.key: spec
    for spec in [
        TableSpec(
            "pr", "pull_request",
            "id BIGINT, number BIGINT, title STRING, body STRING, agent STRING, user_id BIGINT, "
            "`user` STRING, state STRING, created_at STRING, updated_at STRING, closed_at STRING, "
            "merged_at STRING, repo_id BIGINT, repo_url STRING, html_url STRING",
            ("created_at", "updated_at", "closed_at", "merged_at"), required=True),
        TableSpec(
            "user", "author",
            "id BIGINT, login STRING, type STRING, followers BIGINT, following BIGINT, "
            "public_repos BIGINT, created_at TIMESTAMP",
            ("created_at",), required=True),
        TableSpec(
            "repo", "repository",
            "id BIGINT, full_name STRING, url STRING, language STRING, forks BIGINT, stars BIGINT, "
            "description STRING, license STRING",
            (), required=True),
        TableSpec(
            "pr_commits", "pr_commits",
            "sha STRING, pr_id BIGINT, author STRING, message STRING, committed_at TIMESTAMP",
            ()),
        TableSpec(
            "pr_commit_details", "pr_commit_details",
            "sha STRING, pr_id BIGINT, filename STRING, status STRING, additions DOUBLE, "
            "deletions DOUBLE, changes DOUBLE, patch STRING",
            ()),
        TableSpec(
            "pr_comments", "pr_comments",
            "id BIGINT, pr_id BIGINT, `user` STRING, body STRING, created_at TIMESTAMP",
            ("created_at",)),
        TableSpec(
            "pr_reviews", "pr_reviews",
            "id BIGINT, pr_id BIGINT, `user` STRING, state STRING, body STRING, submitted_at TIMESTAMP",
            ("submitted_at",)),
        TableSpec(
            "pr_review_comments_v2", "pr_review_comments_v2",
            "id BIGINT, pull_request_url STRING, `user` STRING, path STRING, body STRING, "
            "created_at TIMESTAMP",
            ("created_at",)),
        TableSpec(
            "issue", "issue",
            "id BIGINT, number BIGINT, title STRING, body STRING, state STRING, created_at TIMESTAMP, "
            "closed_at TIMESTAMP, repository_url STRING",
            ("created_at",)),
        TableSpec(
            "related_issue", "related_issue",
            "issue_id BIGINT, pr_id DOUBLE, source STRING",
            ()),
        TableSpec(
            "pr_timeline", "pr_timeline",
            "pr_id BIGINT, event STRING, actor STRING, created_at TIMESTAMP, ingested_at TIMESTAMP",
            ("created_at",)),
        TableSpec(
            "pr_task_type", "pr_task_type",
            "pr_id BIGINT, type STRING, confidence DOUBLE, reason STRING",
            ()),
    ]
}

# Tables that feed the per-PR features.
FEATURE_TABLES = ("pr", "pr_commit_details", "pr_comments", "pr_reviews",
                  "pr_review_comments_v2", "related_issue")
# Tables that feed the enriched features and the model.
MODEL_TABLES = FEATURE_TABLES + ("user", "repo")


def spec_for(name: str) -> TableSpec:
    """Look a table up by key ('pr') or by file name ('pull_request')."""
    if name in TABLES:
        return TABLES[name]
    for spec in TABLES.values():
        if spec.file == name:
            return spec
    raise KeyError(f"unknown table {name!r}")
