"""How long pull requests wait for a decision, and how acceptance differs between kinds of work and changes over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import parse_instant
from mergelens.operators.features import acceptance_label

DAY = 86_400_000_000


def merge_survival_by_agent(pr: DataFrame) -> DataFrame:
    """Per agent and day on which PRs were decided: PRs still at risk, merged and rejected ones, and the estimated shares
    still open and merged by then (Kaplan-Meier and Aalen-Johansen).

    ``pr`` has its times as text. Open PRs are followed until the latest update in the table and count as at risk until
    then. PRs whose times don't parse or run backwards are left out.
    """
    created, merged_at, closed_at = (parse_instant(c) for c in ("created_at", "merged_at", "closed_at"))
    merged = acceptance_label(F.col("state"), merged_at) == 1
    last = pr.agg(F.max(parse_instant("updated_at"))).scalar()
    ended = F.when(merged, merged_at).when(F.col("closed_at").isNotNull(), closed_at).otherwise(last)
    waits = pr.select(
        "agent", F.floor((F.unix_micros(ended) - F.unix_micros(created)) / DAY).cast("int").alias("day"),
        merged.cast("int").alias("merged"), (~merged & F.col("closed_at").isNotNull()).cast("int").alias("rejected"))
    daily = waits.where("day >= 0").groupBy("agent", "day").agg(
        F.count("*").alias("prs"), F.sum("merged").alias("merged"), F.sum("rejected").alias("rejected"))
    # from here on there is one row per agent and day
    later = Window.partitionBy("agent").orderBy(F.desc("day"))
    decided = daily.withColumn("at_risk", F.sum("prs").over(later)).where("merged + rejected > 0")
    up_to = Window.partitionBy("agent").orderBy("day")
    stays = 1 - (F.col("merged") + F.col("rejected")) / F.col("at_risk")
    shares = decided.withColumn("open_share", F.product(stays).over(up_to))
    open_before = F.coalesce(F.lag("open_share").over(up_to), F.lit(1.0))
    return (shares.withColumn("now", F.col("merged") / F.col("at_risk") * open_before)
            .select("agent", "day", "at_risk", "merged", "rejected", "open_share",
                    F.sum("now").over(up_to).alias("merged_share")))


def acceptance_cube(pr: DataFrame, repo: DataFrame, task_type: DataFrame) -> DataFrame:
    """PRs and acceptance for every combination of agent, repository language and task type, with all subtotals.

    A PR with several task types counts under each, but once where rows aren't split by task type.
    """
    languages = repo.groupBy(F.col("id").alias("repo_id")).agg(F.min("language").alias("language"))
    types = (task_type.select(F.col("pr_id").alias("id"), F.lower(F.regexp_replace("type", r"^\s+|\s+$", "")).alias("type"))
             .groupBy("id").agg(F.collect_set("type").alias("types")))
    labelled = pr.select("id", "agent", "repo_id", acceptance_label(F.col("state"), F.col("merged_at")).alias("accepted"))
    known = labelled.join(languages, "repo_id", "left").join(types, "id", "left")
    rows = known.select("agent", "language", "accepted", F.posexplode(
        F.when(F.size("types") > 0, F.col("types")).otherwise(F.array(F.lit("unknown")))).alias("place", "task_type"))
    once = (F.col("place") == 0).cast("int")
    split = F.grouping("task_type") == 0
    counted = rows.cube("agent", "language", "task_type").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in ("agent", "language", "task_type")],
        F.when(split, F.count("*")).otherwise(F.sum(once)).alias("prs"),
        F.when(split, F.sum("accepted")).otherwise(F.sum(once * F.col("accepted"))).alias("accepted"))
    return counted.select("by_agent", "by_language", "by_task_type", "agent", "language", "task_type", "prs", "accepted",
                          (F.col("accepted") / F.col("prs")).alias("acceptance_rate"))


def best_periods(prs: np.ndarray, accepted: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of the consecutive periods that explain the daily counts best.

    A period's cost is twice its negative log-likelihood at a constant rate; each cut costs twice the logarithm of all PRs.
    """
    n, k = (np.concatenate([[0], np.cumsum(x)]) for x in (prs, accepted))
    least, came_from = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        size, good = n[end] - n[:end], k[end] - k[:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            likely = np.nan_to_num(good * np.log(good / size)) + np.nan_to_num((size - good) * np.log((size - good) / size))
        cost = least[:end] - 2 * likely + 2 * np.log(n[-1]) * (np.arange(end) > 0)
        came_from[end] = cost.argmin()
        least[end] = cost[came_from[end]]
    periods, end = [], len(prs)
    while end:
        periods.append((int(came_from[end]), end - 1))
        end = came_from[end]
    return periods[::-1]


def acceptance_shifts(pr: DataFrame) -> DataFrame:
    """Per agent the periods of constant acceptance that its closed PRs fall into, by the day on which they were created."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / DAY).cast("int"))
    daily = pr.where("state = 'closed' AND created_at IS NOT NULL").groupBy("agent", day.alias("day")).agg(
        F.count("*").alias("prs"), F.count("merged_at").alias("accepted"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:  # one row per day
        days = days.sort_values("day", ignore_index=True)
        rows = [(days.agent[a], days.day[a], days.day[b], days.prs[a:b + 1].sum(), days.accepted[a:b + 1].sum())
                for a, b in best_periods(days.prs.to_numpy(), days.accepted.to_numpy())]
        return pd.DataFrame(rows, columns=["agent", "from_day", "to_day", "prs", "accepted"])

    found = daily.groupBy("agent").applyInPandas(
        periods, "agent string, from_day date, to_day date, prs long, accepted long")
    return found.withColumn("acceptance_rate", F.col("accepted") / F.col("prs"))
