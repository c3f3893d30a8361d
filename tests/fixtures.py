"""A small hand-made dataset of four PRs and their child rows.

Every value is made up for the tests; each row pins one edge case: an
unparseable merge time, a NULL agent, emoji text, orphan child rows,
repeated links, review comments shared between repositories by number.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PR = [
    (1, 7, 10, 100, "p1", "closed", "Fix", "é🤖", "2025-01-01T10:00:00Z", "2025-01-02T22:00:00Z", "2025-01-02T22:00:00Z"),
    (2, 7, 20, 200, "p2", "closed", "Add test", None, "2025-01-03T00:00:00Z", "2025-01-03T06:00:00Z", None),
    (3, 8, 10, 999, "p1", "open", None, "wip", "2025-01-04T23:30:00Z", None, None),
    (4, 9, 99, 100, None, "closed", "X", None, "2025-01-05T10:00:00Z", "2025-01-05T22:00:00Z", "junk"),
]
PR_SCHEMA = ("id BIGINT, number BIGINT, repo_id BIGINT, user_id BIGINT, agent STRING, state STRING, "
             "title STRING, body STRING, created_at STRING, closed_at STRING, merged_at STRING")


def tables(spark: SparkSession) -> dict:
    ts = "TIMESTAMP"
    user = spark.createDataFrame(
        [(100, "2024-12-31T10:00:00Z", 5, 2), (200, "2025-01-04T00:00:00Z", None, 1)],
        "id BIGINT, created_at STRING, followers BIGINT, public_repos BIGINT")
    user = user.selectExpr("id", f"CAST(created_at AS {ts}) AS created_at", "followers", "public_repos")
    return {
        "pr": spark.createDataFrame(PR, PR_SCHEMA),
        "user": user,
        "repo": spark.createDataFrame(
            [(10, "Python", 3, 50, "demo"), (20, None, None, 7, None)],
            "id BIGINT, language STRING, forks_count BIGINT, stargazers_count BIGINT, description STRING"),
        "pr_commit_details": spark.createDataFrame(
            [(1, "a", "x.py", 10.0, 2.0, 12.0), (1, "a", "y.py", 5.0, 0.0, 5.0), (1, "b", "x.py", 1.0, 1.0, 2.0),
             (2, "c", None, None, None, None), (77, "d", "z.py", 9.0, 9.0, 18.0)],
            "pr_id BIGINT, sha STRING, filename STRING, additions DOUBLE, deletions DOUBLE, changes DOUBLE"),
        "pr_comments": spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, None)], "id BIGINT, pr_id BIGINT"),
        "pr_reviews": spark.createDataFrame([(1, "u1"), (1, "u1"), (1, None), (2, "u2")],
                                            "pr_id BIGINT, user STRING"),
        "pr_review_comments_v2": spark.createDataFrame(
            [(1, "r10/pulls/7"), (2, "r10/pulls/7"), (3, "r10/pulls/8/"), (4, "r10/pull/8"),
             (5, "r99/pulls/009"), (6, None)], "id BIGINT, pull_request_url STRING"),
        "related_issue": spark.createDataFrame([(1, 1.0), (2, 1.0), (3, None), (4, 3.0)],
                                               "id BIGINT, pr_id DOUBLE"),
    }


# Expected enriched features per PR id (before the model matrix fills NULLs).
EXPECTED = {
    "accepted_pr": [1, 0, 0, 0],
    "agent_p1": [1, 0, 1, 0],
    "agent_p2": [0, 1, 0, 0],
    "title_length": [3, 8, 0, 1],
    "body_length": [2, 0, 3, 0],
    "commits": [2, 1, 0, 0],
    "changed_files": [2, 0, 0, 0],
    "additions": [16, 0, 0, 0],
    "deletions": [3, 0, 0, 0],
    "total_changes": [19, 0, 0, 0],
    "num_comments": [2, 0, 1, 0],
    "num_reviews": [3, 1, 0, 0],
    "num_reviewers_unique": [1, 1, 0, 0],
    "num_review_comments": [2, 2, 0, 1],
    "has_issue_linked": [1, 0, 1, 0],
    "pr_duration_days": [1.5, 0.25, 0, 0.5],
    "created_hour": [10, 0, 23, 10],
    "merged_hour": [22, 0, 0, 0],
    "followers": [5, None, None, 5],
    "public_repos": [2, 1, None, 2],
    "author_tenure_days": [1, -1, 0, 5],
    "forks": [3, 0, 3, 0],
    "stars": [50, 7, 50, 0],
    "repo_description_length": [4, 0, 4, 0],
}
