"""Left equi-joins that attach child aggregates and dimensions to PRs.

Every join keeps every PR.  Child tables arrive pre-aggregated (one row per
key), so the joins never multiply rows; dimension joins multiply only when a
dimension id really occurs more than once, which is reported separately by
``dimension_key_conflicts``.  No side is force-broadcast: the planner and
AQE pick broadcast or sort-merge from runtime sizes, and consecutive joins on
the PR id reuse one hash partitioning of the PR table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.functions.columns import days_between
from mergelens.operators.rollups import (
    comment_counts,
    commit_rollup,
    review_comment_counts,
    review_counts,
)

CHILD_COUNT_COLUMNS = {
    "commits": "bigint", "changed_files": "bigint",
    "additions": "double", "deletions": "double", "total_changes": "double",
    "num_comments": "bigint", "num_reviews": "bigint", "num_reviewers_unique": "bigint",
}


class ColumnClashError(ValueError):
    """Two joined tables carry a column of the same name."""


def check_no_clash(left: DataFrame, right: DataFrame, keys) -> None:
    """Raise when a non-key column name occurs on both sides of a join."""
    lower_left = {c.lower() for c in left.columns}
    clash = sorted(c for c in right.columns if c.lower() in lower_left and c not in keys)
    if clash:
        raise ColumnClashError(f"column names clash between joined tables: {', '.join(clash)}")


def _zero_filled(columns: dict[str, str]):
    return [F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in columns.items()]


def _attach(prs: DataFrame, agg: DataFrame, key: str, columns: dict[str, str],
            pr_key: str = "id") -> DataFrame:
    renamed = agg.withColumnRenamed(key, "_child_key")
    check_no_clash(prs, renamed.drop("_child_key"), [])
    joined = prs.join(renamed, prs[pr_key] == renamed["_child_key"], "left").drop("_child_key")
    return joined.select(*[c for c in joined.columns if c not in columns], *_zero_filled(columns))


def attach_child_counts(prs: DataFrame, details: DataFrame | None, comments: DataFrame | None,
                        reviews: DataFrame | None, pr_key: str = "id") -> DataFrame:
    """Commit, churn, comment and review counts for every PR, 0 when absent.

    A child table that is missing, empty or lacks ``pr_id`` contributes 0.
    """
    out = prs
    if details is not None and "pr_id" in details.columns:
        out = _attach(out, commit_rollup(details), "pr_id",
                      {k: CHILD_COUNT_COLUMNS[k] for k in
                       ("commits", "changed_files", "additions", "deletions", "total_changes")}, pr_key)
    if comments is not None and "pr_id" in comments.columns:
        out = _attach(out, comment_counts(comments), "pr_id", {"num_comments": "bigint"}, pr_key)
    if reviews is not None and "pr_id" in reviews.columns:
        out = _attach(out, review_counts(reviews), "pr_id",
                      {"num_reviews": "bigint", "num_reviewers_unique": "bigint"}, pr_key)
    for c, t in CHILD_COUNT_COLUMNS.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(0).cast(t))
    return out


def attach_review_comments_by_number(prs: DataFrame, review_comments: DataFrame | None,
                                     number_col: str = "number") -> DataFrame:
    """Review-comment counts looked up by PR number alone, 0 when none.

    Every PR with the same number gets the same count whatever its
    repository; ``review_comment_counts_by_repo`` is the corrected variant.
    """
    if review_comments is None or "pull_request_url" not in review_comments.columns:
        return prs.withColumn("num_review_comments", F.lit(0).cast("bigint"))
    counts = review_comment_counts(review_comments)
    return _attach(prs, counts, "pr_number", {"num_review_comments": "bigint"}, number_col)


def flag_linked_issue(prs: DataFrame, related: DataFrame | None, pr_key: str = "id") -> DataFrame:
    """``has_issue_linked`` is 1 when any link names the PR, else 0.

    Link keys are cast to integers and de-duplicated before the join, so
    repeated links never multiply PR rows.
    """
    if related is None or "pr_id" not in related.columns:
        return prs.withColumn("has_issue_linked", F.lit(0))
    linked = (related.select(F.col("pr_id").try_cast("bigint").alias("_linked_id"))
              .where(F.col("_linked_id").isNotNull()).distinct())
    joined = prs.join(linked, prs[pr_key] == linked["_linked_id"], "left")
    return joined.withColumn("has_issue_linked", F.col("_linked_id").isNotNull().cast("int")) \
        .drop("_linked_id")


def author_columns(author: DataFrame) -> DataFrame:
    """Author rows renamed for the PR join: user_id, author_created_at,
    followers and public_repos, whichever exist."""
    cols = [F.col("id").alias("user_id")]
    if "created_at" in author.columns:
        cols.append(F.col("created_at").alias("author_created_at"))
    for c in ("followers", "public_repos"):
        if c in author.columns:
            cols.append(F.col(c).cast("bigint").alias(c))
    return author.select(*cols)


def join_author(prs: DataFrame, author: DataFrame, keep=("id", "user_id")) -> DataFrame:
    """Each PR matched to its author rows (a repeated author id repeats the
    PR); an unmatched PR or a NULL ``user_id`` keeps one row with NULLs."""
    left = prs.select(*keep) if keep else prs
    right = author_columns(author)
    check_no_clash(left, right, ["user_id"])
    return left.join(right, "user_id", "left").select(*left.columns, *right.columns[1:])


def author_tenure_days(prs: DataFrame, author: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Days from the author's account creation to the PR's creation.

    Negative values are kept; an unknown author or time gives 0.  A PR whose
    author id occurs k times gives k rows.
    """
    joined = join_author(prs.select("id", "user_id", created_col), author, keep=None)
    tenure = (F.coalesce(days_between(created_col, "author_created_at"), F.lit(0.0))
              if "author_created_at" in joined.columns else F.lit(0.0))
    return joined.select("id", tenure.cast("double").alias("author_tenure_days"))


def conform_repository(repo: DataFrame) -> DataFrame:
    """Repository columns under the names the enrichment expects.

    ``id`` becomes ``repo_id``; ``forks`` and ``stars`` are taken from
    ``forks_count`` and ``stargazers_count`` only when absent.  Columns absent
    under every name are left out; other columns are dropped.
    """
    cols = [F.col("id").alias("repo_id")]
    if "language" in repo.columns:
        cols.append(F.col("language"))
    for name, alias in (("forks", "forks_count"), ("stars", "stargazers_count")):
        if name in repo.columns:
            cols.append(F.col(name).cast("bigint").alias(name))
        elif alias in repo.columns:
            cols.append(F.col(alias).cast("bigint").alias(name))
    if "description" in repo.columns:
        cols.append(F.col("description"))
    return repo.select(*cols)


def join_repository(prs: DataFrame, repo: DataFrame, keep=("id", "repo_id")) -> DataFrame:
    """Repository language, forks, stars and description for each PR.

    ``forks`` and ``stars`` are 0 when unmatched or NULL; ``language`` and
    ``description`` stay NULL.
    """
    left = prs.select(*keep) if keep else prs
    right = conform_repository(repo)
    check_no_clash(left, right, ["repo_id"])
    joined = left.join(right, "repo_id", "left")
    out = [F.col(c) for c in left.columns]
    out.append(F.col("language") if "language" in right.columns else F.lit(None).cast("string").alias("language"))
    for c in ("forks", "stars"):
        src = F.col(c) if c in right.columns else F.lit(None)
        out.append(F.coalesce(src, F.lit(0)).cast("bigint").alias(c))
    out.append(F.col("description") if "description" in right.columns
               else F.lit(None).cast("string").alias("description"))
    return joined.select(*out)
