"""Per-PR feature rows: the label, text, timing, agent indicators and the
child-table counts, then the author and repository enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, DoubleType, FloatType

from mergelens.functions.columns import (
    agent_slug,
    days_between,
    is_finite_number,
    parse_instant,
    text_length,
    utc_hour,
)
from mergelens.operators.joins import (
    attach_child_counts,
    attach_review_comments_by_number,
    author_columns,
    check_no_clash,
    conform_repository,
    flag_linked_issue,
)

# Join keys are never filled: a NULL key must match nothing.
KEY_COLUMNS = ("id", "number", "repo_id", "user_id", "pr_id", "issue_id")

FEATURE_COLUMNS = [
    "id", "number", "repo_id", "user_id", "agent", "state", "accepted_pr",
    "title_length", "body_length", "commits", "changed_files", "additions", "deletions",
    "total_changes", "num_comments", "num_reviews", "num_reviewers_unique",
    "num_review_comments", "has_issue_linked", "pr_duration_days", "created_hour", "merged_hour",
]

ENRICHED_COLUMNS = ["followers", "public_repos", "author_tenure_days", "language", "forks",
                    "stars", "description", "repo_description_length"]


class CategoryError(ValueError):
    """Category values that cannot become distinct indicator columns."""


def sanitize(df: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """NULL, NaN and +-infinity become 0 in numeric non-key columns.

    Text, time and key columns are left alone, NULLs included.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, NumericType) and name not in keys:
            if isinstance(field.dataType, (DoubleType, FloatType)):
                expr = F.when(is_finite_number(name), F.col(name)).otherwise(F.lit(0))
            else:
                expr = F.coalesce(F.col(name), F.lit(0))
            out.append(expr.cast(field.dataType).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def agent_categories(df: DataFrame, col: str = "agent") -> list[str]:
    """Distinct non-NULL values of the category column over the whole table.

    Each value becomes an output column, so the distinct values (and nothing
    else) reach the driver.
    """
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def indicator_names(values, prefix: str = "agent_") -> dict[str, str]:
    """Column name per category value; fails on empty or colliding names."""
    names: dict[str, str] = {}
    by_name: dict[str, list[str]] = {}
    for v in values:
        slug = agent_slug(v)
        if not slug:
            raise CategoryError(f"category value {v!r} gives an empty column name")
        name = prefix + slug
        names[v] = name
        by_name.setdefault(name, []).append(v)
    clashes = {n: vs for n, vs in by_name.items() if len(vs) > 1}
    if clashes:
        detail = "; ".join(f"{n}: {', '.join(repr(v) for v in vs)}" for n, vs in sorted(clashes.items()))
        raise CategoryError(f"category values give the same column name: {detail}")
    return names


def agent_one_hot(df: DataFrame, categories=None, col: str = "agent",
                  prefix: str = "agent_") -> DataFrame:
    """Add one 0/1 column per distinct agent, in ascending column-name order.

    Matching is exact (case-sensitive); a NULL agent sets no flag.  Pass
    ``categories`` (for example the list saved with a model) to skip the
    discovery job; unseen values then set no flag.
    """
    if col not in df.columns:
        return df
    values = agent_categories(df, col) if categories is None else list(categories)
    names = indicator_names(values, prefix)
    existing = {c.lower() for c in df.columns}
    taken = sorted(n for n in names.values() if n.lower() in existing)
    if taken:
        raise CategoryError(f"indicator columns already exist: {', '.join(taken)}")
    flags = [F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(n)
             for v, n in sorted(names.items(), key=lambda kv: kv[1])]
    return df.select("*", *flags)


def filter_by_agent(df: DataFrame, agent: str | None, col: str = "agent") -> DataFrame:
    """Keep the rows of one agent (exact match); no-op for an empty name or
    a table without the column.  Indicator columns all stay."""
    if not agent or col not in df.columns:
        return df
    return df.where(F.col(col) == F.lit(agent))


def acceptance_label(state, merged_at) -> F.Column:
    """1 when state is exactly 'closed' and merged_at is a time, else 0."""
    return F.when((state == F.lit("closed")) & merged_at.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def pr_base_columns(pr: DataFrame) -> DataFrame:
    """Label, text lengths and timing of each PR, from its own row.

    Date text is parsed here, so raw text or parsed timestamps both work.
    """
    types = dict((f.name, f.dataType.simpleString()) for f in pr.schema.fields)

    def ts(c):
        if c not in types:
            return F.lit(None).cast("timestamp")
        return parse_instant(F.col(c)) if types[c] == "string" else F.col(c).cast("timestamp")

    created, closed, merged = ts("created_at"), ts("closed_at"), ts("merged_at")
    state = F.col("state") if "state" in types else F.lit(None).cast("string")
    return pr.select(
        "*",
        acceptance_label(state, merged).alias("accepted_pr"),
        text_length(F.col("title") if "title" in types else F.lit(None)).alias("title_length"),
        text_length(F.col("body") if "body" in types else F.lit(None)).alias("body_length"),
        F.coalesce(days_between(closed, created), F.lit(0.0)).alias("pr_duration_days"),
        F.coalesce(utc_hour(created), F.lit(0)).alias("created_hour"),
        F.coalesce(utc_hour(merged), F.lit(0)).alias("merged_hour"),
        created.alias("_created_ts"),
    )


def build_pr_features(tables: dict[str, DataFrame], agent_filter: str | None = None,
                      categories=None, keep_created_at: bool = False) -> DataFrame:
    """One feature row per PR.

    Agent indicators are discovered over the whole PR table before the
    optional agent filter, so every indicator column survives the filter.
    Each child table is aggregated before it is joined; a PR without child
    rows, or a missing or key-less child table, gets 0.  Finally every
    numeric non-key feature that is NULL, NaN or infinite becomes 0.
    """
    pr = tables["pr"]
    pr = agent_one_hot(pr, categories)
    agent_cols = [c for c in pr.columns if c.startswith("agent_")]
    pr = filter_by_agent(pr, agent_filter)
    base = pr_base_columns(pr)
    for c in ("agent", "state"):
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    base = base.select("id", "number", "repo_id", "user_id", "agent", "state", "accepted_pr",
                       "title_length", "body_length", "pr_duration_days", "created_hour",
                       "merged_hour", "_created_ts", *agent_cols)
    # Every join keyed on the PR id runs first, so on large data the PR rows
    # are hash-partitioned by id once and reused by each sort-merge join; the
    # number-keyed review-comment lookup comes last.
    out = attach_child_counts(base, tables.get("pr_commit_details"), tables.get("pr_comments"),
                              tables.get("pr_reviews"))
    out = flag_linked_issue(out, tables.get("related_issue"))
    out = attach_review_comments_by_number(out, tables.get("pr_review_comments_v2"))
    out = sanitize(out)
    extra = [F.col("_created_ts").alias("created_at")] if keep_created_at else []
    return out.select(*FEATURE_COLUMNS, *agent_cols, *extra)


def enrich_pr_features(features: DataFrame, author: DataFrame, repo: DataFrame) -> DataFrame:
    """Join feature rows to their author and repository.

    ``features`` must carry ``created_at`` (``build_pr_features(...,
    keep_created_at=True)``); it is used for the tenure and then dropped.
    A repeated author id repeats the PR; NULL keys match nothing; ``forks``
    and ``stars`` are 0 when unknown; the join fails on a column-name clash.
    """
    authors = author_columns(author)
    repos = conform_repository(repo)
    check_no_clash(features, authors, ["user_id"])
    check_no_clash(features, repos, ["repo_id"])
    check_no_clash(authors, repos, [])
    feature_cols = [c for c in features.columns if c != "created_at"]
    joined = features.join(authors, "user_id", "left").join(repos, "repo_id", "left")

    def opt(c, t):
        return F.col(c) if c in joined.columns else F.lit(None).cast(t)

    tenure = F.coalesce(days_between(F.col("created_at"), opt("author_created_at", "timestamp")),
                        F.lit(0.0))
    return joined.select(
        *feature_cols,
        opt("followers", "bigint").cast("bigint").alias("followers"),
        opt("public_repos", "bigint").cast("bigint").alias("public_repos"),
        tenure.cast("double").alias("author_tenure_days"),
        opt("language", "string").alias("language"),
        F.coalesce(opt("forks", "bigint"), F.lit(0)).cast("bigint").alias("forks"),
        F.coalesce(opt("stars", "bigint"), F.lit(0)).cast("bigint").alias("stars"),
        opt("description", "string").alias("description"),
        text_length(opt("description", "string")).alias("repo_description_length"),
    )
