"""The network of who reviews whose pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.session import fresh_path

#: Share of their influence that people pass on.
DAMPING = 0.85
#: The largest relative change in a round after which the values count as settled.
SETTLED = 5e-4


def review_links(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """(author, reviewer, prs): how many of an author's PRs another person has reviewed."""
    done = reviews.where("state != 'PENDING' AND user IS NOT NULL").select(
        F.col("pr_id").alias("id"), F.col("user").alias("reviewer")).distinct()
    return (pr.select("id", F.col("user").alias("author")).join(done, "id").where("author != reviewer")
            .groupBy("author", "reviewer").agg(F.count("*").alias("prs")))


def reviewer_influence(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Weighted PageRank of everyone who reviewed another's PR or had one reviewed, with their authors and reviewed PRs.

    What isn't passed on along links is spread evenly, so the ranks are in proportion to the sum of what reaches a person
    over paths of all lengths if everyone starts with 1. Each round adds the paths that are one link longer, until they no
    longer matter, and is written to the shared folder.
    """
    spark = pr.sparkSession

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    links = kept(review_links(pr, reviews), "review-links")
    given = links.groupBy("author").agg(F.sum("prs").alias("all"))
    shares = kept(links.join(given, "author").select(
        "author", F.col("reviewer").alias("login"), (DAMPING * F.col("prs") / F.col("all")).alias("share")), "review-shares")
    people = links.select(F.explode(F.array("author", "reviewer")).alias("login")).distinct()
    state = kept(people.select("login", F.lit(1.0).alias("new"), F.lit(1.0).alias("total")), "influence")
    while (state.agg(F.max(F.col("new") / F.col("total"))).first()[0] or 0) > SETTLED:
        passed = state.where("new > 0").select(F.col("login").alias("author"), "new").join(shares, "author").groupBy(
            "login").agg(F.sum(F.col("new") * F.col("share")).alias("got"))
        got = F.coalesce("got", F.lit(0.0))
        state = kept(state.drop("new").join(passed, "login", "left").select(
            "login", got.alias("new"), (F.col("total") + got).alias("total")), "influence")
    reviewed = links.groupBy(F.col("reviewer").alias("login")).agg(
        F.count("*").alias("authors"), F.sum("prs").alias("reviewed_prs"))
    none = F.lit(0).cast("long")
    return state.join(reviewed, "login", "left").select(
        "login", (F.col("total") / state.agg(F.sum("total")).scalar()).alias("influence"),
        F.coalesce("authors", none).alias("authors"), F.coalesce("reviewed_prs", none).alias("reviewed_prs"))
