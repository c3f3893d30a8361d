"""What becomes of pull requests: how reviewers' requests are answered, how many attempts an issue takes, how soon
merged work is changed again, and how agents compare on similar work.

Date columns of ``pr`` are parsed timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import days_between
from mergelens.operators.features import acceptance_label
from mergelens.operators.reports import APPROX_ACCURACY

REWORK_DAYS = 30
#: Upper limits of changed lines of all size classes but the last.
SIZE_LIMITS = (10, 100, 1000)
#: A chi-square value with one degree of freedom above this is significant at the 5% level.
CHI_SQUARE_5_PERCENT = 3.841
ANSWERS = ("committed", "head_ref_force_pushed")


def label() -> Column:
    return acceptance_label(F.col("state"), F.col("merged_at"))


def stars_bucket(stars: Column) -> Column:
    return (F.when(stars.isNull(), "unknown").when(stars < 10, "0-9").when(stars < 100, "10-99")
            .when(stars < 1000, "100-999").when(stars < 10_000, "1000-9999").otherwise("10000+"))


def merge_latency_by_repository_size(pr: DataFrame, repo: DataFrame) -> DataFrame:
    """Per bucket of repository stars: PRs, merged PRs, and the approximate median and p90 of hours until the merge."""
    stars = repo.groupBy(F.col("id").alias("repo_id")).agg(F.max("stars").alias("stars"))
    hours = F.when(label() == 1, days_between("merged_at", "created_at") * 24)
    waits = pr.select("repo_id", hours.alias("hours")).join(stars, "repo_id", "left")
    return (waits.groupBy(stars_bucket(F.col("stars")).alias("stars_bucket"))
            .agg(F.count("*").alias("prs"), F.count("hours").alias("merged"),
                 F.percentile_approx("hours", [0.5, 0.9], APPROX_ACCURACY).alias("q"))
            .select("stars_bucket", "prs", "merged", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def change_request_response_by_agent(pr: DataFrame, reviews: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per agent: requests for changes, those that new commits follow, the mean hours until then, and the share of PRs
    accepted with and without an answer.

    Requests and commits of a PR are put in one order, latest first, so each request sees the commit that came next
    without being paired with all of them.
    """
    requests = (reviews.where("state = 'CHANGES_REQUESTED' AND submitted_at IS NOT NULL").dropDuplicates(["id"])
                .select("pr_id", F.col("submitted_at").alias("at"), F.lit(None).cast("timestamp").alias("commit_at")))
    commits = (timeline.where(F.col("event").isin(*ANSWERS))
               .select("pr_id", F.col("created_at").alias("at"), F.col("created_at").alias("commit_at")).distinct())
    # at equal times the request comes first: its answer must be later
    latest_first = Window.partitionBy("pr_id").orderBy(F.desc("at"), F.asc_nulls_first("commit_at"))
    answered = (requests.union(commits).withColumn("answer_at", F.last("commit_at", ignorenulls=True).over(latest_first))
                .where("commit_at IS NULL"))
    known = answered.join(pr.select(F.col("id").alias("pr_id"), "agent", label().alias("accepted")), "pr_id")
    got_answer = F.col("answer_at").isNotNull()
    return known.groupBy("agent").agg(
        F.count("*").alias("requests"), F.count("answer_at").alias("answered"),
        F.avg(days_between("answer_at", "at") * 24).alias("mean_hours_to_answer"),
        F.avg(F.when(got_answer, F.col("accepted"))).alias("accepted_share_answered"),
        F.avg(F.when(~got_answer, F.col("accepted"))).alias("accepted_share_unanswered"))


def issue_attempts(issue: DataFrame, related: DataFrame, pr: DataFrame) -> DataFrame:
    """Per issue that a PR is linked to: attempts, agents, accepted attempts, the first merge, the attempts opened until
    then, and the days from the issue's creation to it."""
    links = related.select("issue_id", F.col("pr_id").try_cast("bigint").alias("pr_id")).distinct()
    prs = pr.select(F.col("id").alias("pr_id"), "agent", "created_at", label().alias("accepted"),
                    F.when(label() == 1, F.col("merged_at")).alias("merged_at"))
    first = F.min("merged_at").over(Window.partitionBy("issue_id"))
    attempts = links.join(prs, "pr_id").withColumn("first_merged_at", first)
    until = F.count(F.when(F.col("created_at") <= F.col("first_merged_at"), 1))
    per_issue = attempts.groupBy("issue_id").agg(
        F.count("*").alias("attempts"), F.count_distinct("agent").alias("agents"),
        F.sum("accepted").cast("long").alias("accepted"), F.min("merged_at").alias("first_merged_at"),
        until.alias("until"))
    issues = issue.groupBy(F.col("id").alias("issue_id")).agg(F.min("created_at").alias("issue_created_at"))
    return per_issue.join(issues, "issue_id").select(
        "issue_id", "attempts", "agents", "accepted", "first_merged_at",
        F.when(F.col("accepted") > 0, F.col("until")).alias("attempts_until_merge"),
        days_between("first_merged_at", "issue_created_at").alias("days_to_merge"))


def rework_after_merge_by_agent(pr: DataFrame, details: DataFrame, days: int = REWORK_DAYS) -> DataFrame:
    """Per agent: merged PRs, their files, and how many of these another PR merged within ``days`` changes again."""
    merged = pr.where(label() == 1).select(F.col("id").alias("pr_id"), "repo_id", "agent",
                                           F.unix_micros("merged_at").alias("at"))
    files = details.where("filename IS NOT NULL").select("pr_id", "filename").distinct().join(merged, "pr_id")
    later = Window.partitionBy("repo_id", "filename").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min("at").over(later) - F.col("at")
    reworked = F.col("repo_id").isNotNull() & (wait <= days * 86_400_000_000)
    changed = files.select("agent", F.lit(0).alias("pr"), F.lit(1).alias("file"),
                           F.coalesce(reworked, F.lit(False)).cast("int").alias("again"))
    rows = merged.select("agent", F.lit(1).alias("pr"), F.lit(0).alias("file"), F.lit(0).alias("again")).union(changed)
    return rows.groupBy("agent").agg(
        F.sum("pr").alias("merged_prs"), F.sum("file").alias("files"), F.sum("again").alias("reworked_files")
    ).withColumn("rework_rate", F.try_divide("reworked_files", "files"))


def agent_effect_adjusted(features: DataFrame) -> DataFrame:
    """Whether an agent's PRs are accepted more often than those of others with similar size in the same repository.

    Mantel-Haenszel odds ratio and chi-square over strata of repository and size class.
    """
    size = F.lit(0)
    for limit in SIZE_LIMITS:
        size = size + (F.col("total_changes") >= limit).cast("int")
    counts = (features.where("agent IS NOT NULL").groupBy("agent", "repo_id", size.alias("size"))
              .agg(F.sum("accepted_pr").cast("double").alias("a"), F.sum(1 - F.col("accepted_pr")).cast("double").alias("b")))
    stratum = Window.partitionBy("repo_id", "size")  # one row per agent
    a, b, c, d, n = (F.col(x) for x in "abcdn")
    tables = (counts.withColumn("c", F.sum("a").over(stratum) - a).withColumn("d", F.sum("b").over(stratum) - b)
              .withColumn("n", a + b + c + d))
    variance = F.when(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * F.nullif(n - 1, F.lit(0.0))))
    sums = tables.groupBy("agent").agg(
        F.sum(a + b).cast("long").alias("prs"), (F.sum(a) / F.sum(a + b)).alias("acceptance_rate"),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("odds_ratio"),
        F.try_divide(F.pow(F.sum(F.when(n > 1, a - (a + b) * (a + c) / n)), 2), F.sum(variance)).alias("chi_square"))
    return sums.withColumn("significant", F.coalesce(F.col("chi_square") > CHI_SQUARE_5_PERCENT, F.lit(False)))
