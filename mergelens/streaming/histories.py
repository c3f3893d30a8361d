"""Streams whose results for a key depend on all that has happened to it, in whatever order it arrives.

The state of each key holds its distinct items, so redelivered rows change nothing and a late one corrects what was said
before. Each micro-batch writes the new results of the keys that it touched to its folder of a log; for every key the newest
entry counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mergelens.sources import fs
from mergelens.sources.schemas import TABLES
from mergelens.streaming.timeline import EVENT_PRIORITY, run_to_log, stream_source

DAY = 86_400_000_000
IDLE_DAYS = 14
SESSION_BREAK = 60 * 60_000_000
ALERTS = "pr_id BIGINT, idle_since TIMESTAMP, resumed_at TIMESTAMP"


def item(*values: Column | str) -> Column:
    """Values of one thing that happened, as text that is equal for equal values."""
    return F.to_json(F.array(*[F.coalesce(F.col(v).cast("string") if isinstance(v, str) else v, F.lit("")) for v in values]))


def follow(items: DataFrame, conclude: Callable[[list[list[str]]], object], out: str) -> None:
    """Keep ``conclude`` of all distinct items of each key current under ``out``. ``items``: a stream of (key, item)."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = set(json.loads(state.get[0])) if state.exists else set()
        before = len(known)
        for batch in batches:
            known.update(batch["item"])
        if len(known) > before:
            state.update((json.dumps(sorted(known)),))
            yield pd.DataFrame({"key": [key[0]], "result": [json.dumps(conclude([json.loads(i) for i in known]))]})

    results = items.groupBy("key").applyInPandasWithState(
        update, "key string, result string", "items string", "update", GroupStateTimeout.NoTimeout)
    run_to_log(results, f"{out}/log", f"{out}/checkpoint", output_mode="update")


def newest_results(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """(key, result) with the newest result of each key."""
    if not fs.list_names(spark, f"{out}/log"):
        return spark.createDataFrame([], f"key string, result {schema}")
    log = spark.read.schema("key string, result string, batch long").parquet(f"{out}/log")
    newest = log.groupBy("key").agg(F.max_by("result", "batch").alias("result"))
    return newest.select("key", F.from_json("result", schema).alias("result"))


def sessions(actions: list[list[str]]) -> list[dict]:
    """Runs of (time, table, id, pr) in which each action follows within an hour."""
    found = []
    for at, table, _, pr in sorted((int(a[0]), *a[1:]) for a in actions):
        if not found or at - found[-1]["ended"] > SESSION_BREAK:
            found.append({"started": at, "reviews": 0, "comments": 0, "prs": set()})
        found[-1]["ended"] = at
        found[-1][table] += 1
        if table == "reviews":
            found[-1]["prs"].add(pr)
    return [s | {"prs": len(s["prs"])} for s in found]


def review_sessions(spark: SparkSession, reviews_source: str, comments_source: str, out: str) -> DataFrame:
    """Stream reviews and inline comments into bursts of activity per reviewer, kept under ``out``; returns all sessions."""
    reviews = stream_source(spark, reviews_source, TABLES["pr_reviews"].schema).select(
        F.col("user").alias("key"), F.unix_micros("submitted_at").alias("at"), F.lit("reviews").alias("table"), "id", "pr_id")
    comments = stream_source(spark, comments_source, TABLES["pr_review_comments_v2"].schema).select(
        F.col("user").alias("key"), F.unix_micros("created_at").alias("at"), F.lit("comments").alias("table"), "id",
        F.lit(None).cast("long").alias("pr_id"))
    actions = reviews.union(comments).where("key IS NOT NULL AND at IS NOT NULL")
    follow(actions.select("key", item("at", "table", "id", "pr_id").alias("item")), sessions, out)
    found = newest_results(spark, out, "array<struct<started: long, ended: long, reviews: long, comments: long, prs: long>>")
    return found.select(F.col("key").alias("reviewer"), F.explode("result").alias("s")).select(
        "reviewer", F.timestamp_micros("s.started").alias("started_at"), F.timestamp_micros("s.ended").alias("ended_at"),
        "s.reviews", "s.comments", F.col("s.prs").alias("reviewed_prs"))


def stalls(events: list[list[str]]) -> dict:
    """When a PR of (time, event) was open and nothing happened for long, or nothing has happened since."""
    happened = {}
    for at, event in events:
        happened[int(at)] = max(happened.get(int(at), 0), EVENT_PRIORITY.get(event, 0))
    times, is_open, found = sorted(happened), True, []
    for at, later in zip(times, [*times[1:], None], strict=True):
        if happened[at]:
            is_open = happened[at] < EVENT_PRIORITY["closed"]
        if is_open and (later is None or later - at >= IDLE_DAYS * DAY):
            found.append({"idle": at, "resumed": later})
    return {"last": times[-1], "stalls": found}


def stalled_pr_alerts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Stream the timeline into alerts on open PRs without activity for two weeks; returns the alerts that hold now.

    Time is that of the newest event. Each call writes the alerts that hold after it under ``out``; ``alert_changes`` tells
    which of them are new, corrected or withdrawn. A call that was interrupted before that is made up for by the next.
    """
    events = stream_source(spark, source, TABLES["pr_timeline"].schema)
    follow(events.select(F.col("pr_id").cast("string").alias("key"), item(F.unix_micros("created_at").cast("string"), "event")
                         .alias("item")), stalls, out)
    found = newest_results(spark, out, "struct<last: long, stalls: array<struct<idle: long, resumed: long>>>")
    now = found.agg(F.max("result.last")).scalar()
    long_ago = F.col("s.resumed").isNotNull() | (now - F.col("s.idle") >= IDLE_DAYS * DAY)
    alerts = found.select("key", F.explode("result.stalls").alias("s")).where(long_ago).select(
        F.col("key").cast("long").alias("pr_id"), F.timestamp_micros("s.idle").alias("idle_since"),
        F.timestamp_micros("s.resumed").alias("resumed_at"))
    path = f"{out}/alerts/run={len(alert_runs(spark, out)):06d}"
    alerts.write.mode("overwrite").parquet(path)
    return spark.read.schema(ALERTS).parquet(path)


def alert_runs(spark: SparkSession, out: str) -> list[str]:
    """Folders of the completely written alerts, oldest first."""
    names = sorted(fs.list_names(spark, f"{out}/alerts"))
    return [f"{out}/alerts/{n}" for n in names if fs.exists(spark, f"{out}/alerts/{n}/_SUCCESS")]


def alert_changes(spark: SparkSession, out: str) -> DataFrame:
    """Alerts that the last run raised, corrected (it learned when activity resumed) or withdrew."""
    empty = spark.createDataFrame([], ALERTS)
    before, after = [empty, empty, *[spark.read.schema(ALERTS).parquet(p) for p in alert_runs(spark, out)]][-2:]
    old = before.select("pr_id", "idle_since", F.col("resumed_at").alias("old"), F.lit(True).alias("was"))
    both = after.withColumn("holds", F.lit(True)).join(old, ["pr_id", "idle_since"], "full")
    change = (F.when(F.col("was").isNull(), "raised").when(F.col("holds").isNull(), "withdrawn")
              .when(~F.col("old").eqNullSafe(F.col("resumed_at")), "corrected"))
    return both.select("pr_id", "idle_since", "resumed_at", change.alias("change")).where("change IS NOT NULL")
