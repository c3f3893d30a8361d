"""Sequences of events that precede the decision on a pull request."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.operators.features import acceptance_label
from mergelens.session import fresh_path

DECISIONS = ("closed", "merged")
#: A pattern is listed if one in so many accepted, or one in so many rejected PRs contains it.
ONE_IN = 20


def histories(pr: DataFrame, timeline: DataFrame) -> DataFrame:
    """(history, accepted, rejected): what happened before PRs were decided, as one set of events per point in time, and
    how many accepted and rejected PRs share this history."""
    decided = F.max(F.when(F.col("event").isin(*DECISIONS), F.col("created_at"))).over(Window.partitionBy("pr_id"))
    events = timeline.withColumn("decided", decided).where("decided IS NOT NULL")
    before = ~F.col("event").isin(*DECISIONS) & (F.col("created_at") < F.col("decided"))
    moments = events.groupBy("pr_id", F.when(before, F.col("created_at")).alias("at")).agg(
        F.sort_array(F.collect_set(F.when(before, F.col("event")))).alias("events"))
    ordered = F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "events"))))
    per_pr = moments.groupBy(F.col("pr_id").alias("id")).agg(F.transform(ordered, lambda x: x["events"]).alias("history"))
    label = acceptance_label(F.col("state"), F.col("merged_at"))
    return per_pr.join(pr.select("id", label.alias("accepted")), "id").groupBy("history").agg(
        F.sum("accepted").alias("accepted"), F.sum(1 - F.col("accepted")).alias("rejected"))


def contained(history: list, tree: dict) -> list[int]:
    """Numbers of the patterns in ``tree`` that ``history`` contains; each node holds its number and what may follow.

    The earliest possible place of each event leaves the most room for those after it.
    """
    found, waiting = [], [(tree, 0)]
    while waiting:
        (number, following), start = waiting.pop()
        if number is not None:
            found.append(number)
        for event, node in following.items():
            at = next((i for i in range(start, len(history)) if event in history[i]), None)
            if at is not None:
                waiting.append((node, at + 1))
    return found


def timeline_patterns(pr: DataFrame, timeline: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Per sequence of events that is frequent before a merge or before a rejection: in how many accepted and rejected PRs,
    and in what share of them, it occurs. Each event is later than the one before; others may lie between.

    Frequent patterns are found for each outcome and then counted for both. Their number depends on how varied histories
    are, not on how many there are, since each is part of at least one history in ``one_in``.
    """
    spark = pr.sparkSession
    path = fresh_path(spark, "histories")
    histories(pr, timeline).write.parquet(path)
    known = spark.read.parquet(path)
    sizes = known.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"),
                      F.max(F.size("history")).alias("longest")).first()
    patterns = set()
    for outcome in ("accepted", "rejected"):
        # one sequence per PR; a little below the limit, which the exact counts then decide
        each = known.where(F.col(outcome) > 0).select("history", F.explode(F.sequence(F.lit(1), F.col(outcome)))).select("history")
        if sizes[outcome] and sizes.longest:
            miner = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=sizes.longest, sequenceCol="history")
            single = F.forall("sequence", lambda events: F.size(events) == 1)
            patterns |= {tuple(e for e, in r.sequence) for r in
                         miner.findFrequentSequentialPatterns(each).where(single).select("sequence").collect()}
    numbered = sorted(patterns)
    tree = (None, {})
    for number, pattern in enumerate(numbered):
        node = tree
        for event in pattern:
            node = node[1].setdefault(event, [None, {}])
        node[0] = number

    def count(batches):
        for batch in batches:
            found = [contained(h, tree) for h in batch["history"]]
            yield pd.DataFrame({"number": found, "accepted": batch["accepted"], "rejected": batch["rejected"]}).explode(
                "number").dropna().groupby("number", as_index=False).sum()

    names = spark.createDataFrame([(i, " > ".join(p), len(p)) for i, p in enumerate(numbered)],
                                  "number int, pattern string, length int")
    total = {k: F.lit(sizes[k]).cast("long") for k in ("accepted", "rejected")}
    counted = known.mapInPandas(count, "number int, accepted long, rejected long").groupBy("number").agg(
        F.sum("accepted").alias("accepted_prs"), F.sum("rejected").alias("rejected_prs"))
    often = (F.col("accepted_prs") * one_in >= total["accepted"]) & (F.col("accepted_prs") > 0) | (
        F.col("rejected_prs") * one_in >= total["rejected"]) & (F.col("rejected_prs") > 0)
    return names.join(counted, "number").where(often).select(
        "pattern", "length", "accepted_prs", "rejected_prs", F.try_divide("accepted_prs", total["accepted"]).alias("accepted_share"),
        F.try_divide("rejected_prs", total["rejected"]).alias("rejected_share"))
