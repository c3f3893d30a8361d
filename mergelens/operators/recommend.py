"""Who should review an open pull request."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.operators.scoring import python_partitions

# Runs in Python workers; ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Suggestions per pull request.
SUGGESTED = 3
#: Open PRs, and counts of people's reviews by folder, of one repository that meet in one step.
OPEN_PRS, REVIEW_COUNTS = 10_000, 200_000
_UNIT = ["repo_id", "prs_part", "people_part"]


def _best_reviewers(most: int):
    """For the open PRs of some repositories: the ``most`` best of the people given, with their scores."""
    def best(known: pd.DataFrame, waiting: pd.DataFrame) -> pd.DataFrame:
        found, units = [], dict(list(known.groupby(_UNIT)))
        for unit, prs in waiting.groupby(_UNIT):
            if unit not in units:
                continue
            counts = units[unit]
            people, who = np.unique(counts["reviewer"].to_numpy(dtype=object), return_inverse=True)
            place, reviewed = {name: i for i, name in enumerate(people)}, counts["prs"].to_numpy()
            folders = {f: (who[at], reviewed[at]) for f, at in counts.groupby("folder").indices.items()}
            for pr, changed, barred in zip(prs["id"], prs["folders"], prs["barred"]):
                scores = np.zeros(len(people), np.int64)
                for f in changed:
                    if f in folders:
                        at, n = folders[f]
                        scores[at] += n
                scores[[place[name] for name in barred if name in place]] = 0
                least = np.partition(scores, -most)[-most] if len(scores) > most else 1
                good = np.flatnonzero(scores >= max(least, 1))
                found += [(pr, people[i], scores[i]) for i in good[np.argsort(-scores[good], kind="stable")[:most]]]
        return pd.DataFrame(found, columns=["id", "reviewer", "score"])
    return best


def recommend_reviewers(pr: DataFrame, details: DataFrame, reviews: DataFrame, most: int = SUGGESTED) -> DataFrame:
    """Up to ``most`` reviewers for every open PR, by how much earlier work they reviewed in the folders that it changes.

    A person's score is the number of closed PRs of the repository that they reviewed, counted once for each folder that
    such a PR has in common with the open one. Authors and those who already reviewed the PR are left out.

    The open PRs of a repository times its reviewers can be far more than the input, so these pairs never become rows:
    both sides meet in parts of bounded size, and each part returns only the best people for each PR.
    """
    folders = details.where("filename IS NOT NULL").select(
        F.col("pr_id").alias("id"), F.regexp_extract("filename", r"(?s)^(.*)/", 1).alias("folder")).distinct()
    reviewed = reviews.where("user IS NOT NULL AND submitted_at IS NOT NULL").select(
        F.col("pr_id").alias("id"), F.col("user").alias("reviewer")).distinct()
    past = pr.where("state = 'closed' AND repo_id IS NOT NULL").select("id", "repo_id")
    known = past.join(reviewed, "id").join(folders, "id").groupBy("repo_id", "folder", "reviewer").agg(
        F.count("*").alias("prs"))
    waiting = pr.where("state = 'open' AND repo_id IS NOT NULL").select("id", "repo_id", F.col("user").alias("author"))
    barred = reviewed.groupBy("id").agg(F.collect_list("reviewer").alias("reviewers"))
    waiting = waiting.join(folders.groupBy("id").agg(F.collect_list("folder").alias("folders")), "id").join(
        barred, "id", "left").select("id", "repo_id", "folders", F.array_compact(F.concat(
            F.array("author"), F.coalesce("reviewers", F.array().cast("array<string>")))).alias("barred"))

    def parts(rows, size, name):
        return rows.groupBy("repo_id").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = parts(waiting, OPEN_PRS, "prs_parts").join(parts(known, REVIEW_COUNTS, "people_parts"), "repo_id")
    every_people_part = F.explode(F.sequence(F.lit(0), F.col("people_parts") - 1)).alias("people_part")
    every_prs_part = F.explode(F.sequence(F.lit(0), F.col("prs_parts") - 1)).alias("prs_part")
    task = F.pmod(F.xxhash64(*_UNIT), F.lit(4 * python_partitions(pr.sparkSession))).alias("task")
    waiting = waiting.join(sizes, "repo_id").select(
        "repo_id", "id", "folders", "barred", F.pmod(F.xxhash64("id"), "prs_parts").cast("int").alias("prs_part"),
        every_people_part).select("*", task)
    known = known.join(sizes, "repo_id").select(
        F.col("repo_id").alias("repo_id"), "folder", "reviewer", "prs", F.pmod(F.xxhash64("reviewer"), "people_parts").cast("int")
        .alias("people_part"), every_prs_part).select("*", task)
    scores = known.groupBy("task").cogroup(waiting.groupBy("task")).applyInPandas(
        _best_reviewers(most), "id LONG, reviewer STRING, score LONG")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "reviewer")
    return scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select(
        F.col("id").alias("pr_id"), "place", "reviewer", "score")
