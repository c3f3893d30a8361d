"""Data-quality reports: quarantined PRs, orphan references, conflicting
dimension keys and exact repeats.

Each report is one aggregation per table; keys are aggregated before they
are joined to the parent ids, so a hot key costs one partial-aggregate row
per task instead of one join row per child row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from mergelens.functions.columns import parse_instant

QUARANTINE_REASONS = ("bad_created_at", "bad_closed_at", "bad_merged_at", "bad_state",
                      "closed_before_created", "unknown_author", "unknown_repository")


def _as_instant(df: DataFrame, c: str):
    return parse_instant(F.col(c)) if dict(df.dtypes)[c] == "string" else F.col(c)


def row_digest(df: DataFrame) -> F.Column:
    """A 128-bit digest of a whole row, equal whenever the rows are equal.

    Two independent 64-bit xxHash chains over every column and a NULL flag
    per column (so a NULL never hashes like an absent value), with -0.0
    written as 0.0; NaN hashes as one value.  Grouping on the digest moves
    16 bytes per row through the shuffle instead of whole rows (commit
    patches, bodies); two different rows share a digest with probability
    about 2**-128.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c)
        cols += [c, F.isnull(c)]
    return F.struct(F.xxhash64(F.lit(1), *cols).alias("a"), F.xxhash64(F.lit(2), *cols).alias("b"))


def quarantine_bad_rows(pr: DataFrame, author: DataFrame, repo: DataFrame) -> DataFrame:
    """One row per (PR id, reason) for PRs with unusable dates, state or keys.

    The reasons of one PR are built as an array in a single pass and
    exploded, so the PR table is scanned once; author and repository ids are
    de-duplicated before the existence joins.
    """
    authors = author.select(F.col("id").alias("_author_id")).where(F.col("_author_id").isNotNull()).distinct()
    repos = repo.select(F.col("id").alias("_repo_id")).where(F.col("_repo_id").isNotNull()).distinct()
    flagged = (pr.select("id", "user_id", "repo_id", "state", "created_at", "closed_at", "merged_at")
               .join(authors, F.col("user_id") == F.col("_author_id"), "left")
               .join(repos, F.col("repo_id") == F.col("_repo_id"), "left"))
    created, closed, merged = (_as_instant(pr, "created_at"), _as_instant(pr, "closed_at"),
                               _as_instant(pr, "merged_at"))
    checks = [
        ("bad_created_at", created.isNull()),
        ("bad_closed_at", F.col("closed_at").isNotNull() & closed.isNull()),
        ("bad_merged_at", F.col("merged_at").isNotNull() & merged.isNull()),
        ("bad_state", F.col("state").isNull() | ~F.col("state").isin("open", "closed")),
        ("closed_before_created", F.coalesce(closed < created, F.lit(False))),
        ("unknown_author", F.col("_author_id").isNull()),
        ("unknown_repository", F.col("_repo_id").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return flagged.select("id", F.explode(reasons).alias("reason"))


# (relation name, child table key, child column, parent table key, parent column)
RELATIONS = (
    ("pr_commits.pr_id", "pr_commits", "pr_id", "pr", "id"),
    ("pr_commit_details.pr_id", "pr_commit_details", "pr_id", "pr", "id"),
    ("pr_comments.pr_id", "pr_comments", "pr_id", "pr", "id"),
    ("pr_reviews.pr_id", "pr_reviews", "pr_id", "pr", "id"),
    ("pr_timeline.pr_id", "pr_timeline", "pr_id", "pr", "id"),
    ("pr_task_type.pr_id", "pr_task_type", "pr_id", "pr", "id"),
    ("related_issue.pr_id", "related_issue", "pr_id", "pr", "id"),
    ("related_issue.issue_id", "related_issue", "issue_id", "issue", "id"),
    ("pull_request.user_id", "pr", "user_id", "user", "id"),
    ("pull_request.repo_id", "pr", "repo_id", "repo", "id"),
)


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      relation: str) -> DataFrame:
    """Rows with a non-NULL key, rows whose key names no parent, and the
    distinct unmatched keys, for one reference."""
    keys = (child.select(F.col(child_col).try_cast("bigint").alias("_key"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_col).alias("_pkey")).where(F.col("_pkey").isNotNull()).distinct()
    joined = keys.join(parents, keys["_key"] == parents["_pkey"], "left")
    orphan = F.col("_pkey").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "rows", "orphan_rows", "orphan_keys")


def orphan_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``orphan_references`` for every reference between the raw tables."""
    parts = [orphan_references(tables[c], ccol, tables[p], pcol, name)
             for name, c, ccol, p, pcol in RELATIONS]
    return reduce(DataFrame.unionByName, parts)


def dimension_key_conflicts(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """(table, id) pairs whose id occurs more than once: rows and the number
    of distinct row variants (NULL equals NULL)."""
    parts = []
    for name, df in tables.items():
        variants = (df.select(F.col(key), row_digest(df).alias("_row"))
                    .groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_n")))
        parts.append(variants.groupBy(key)
                     .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "rows", "variants"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL, NaN equals NaN) and
    the repeats.  Rows are grouped on their digest with partial aggregation,
    so repeats collapse before the shuffle and only 16-byte keys move."""
    parts = []
    for name, df in tables.items():
        groups = df.select(row_digest(df).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)
