"""Streaming jobs over the PR timeline, comments and reviews.

Each job is a Structured Streaming query that remembers in its checkpoint
folder which files it has read.  Event counts and PR states live in stored
tables, of which every micro-batch rewrites the parts that it touches.
Feature counts live in a log with one folder (``batch=<id>``) of increments
per micro-batch, which readers add up.  A micro-batch that is repeated after
a restart gives the same content again, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.streaming.parts import PartedTable

#: Parts of the status table.
STATE_PARTS = 64
LIFECYCLE_EVENTS = ("opened", "reopened", "closed", "merged")
# At equal times: merged beats closed beats reopened beats opened.
EVENT_PRIORITY = {"opened": 1, "reopened": 2, "closed": 3, "merged": 4}
STATUS_OF_EVENT = {"opened": "open", "reopened": "open", "closed": "closed", "merged": "merged"}


def utc_date(ts) -> F.Column:
    """Calendar date in UTC of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def distinct_activity(events: DataFrame) -> DataFrame:
    """One row per distinct timeline row: its event and two hashes, in the part of its UTC day."""
    columns = [F.col(c) for c in events.columns]
    # nulls don't change a hash, so their places are hashed too
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return events.select("event", F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*columns[::-1], nulls).alias("b"),
                         F.coalesce(utc_date(F.col("created_at")).cast("string"), F.lit("none")).alias("part")).distinct()


def _priority():
    expr = F.lit(0)
    for e, p in EVENT_PRIORITY.items():
        expr = F.when(F.col("event") == e, F.lit(p)).otherwise(expr)
    return expr


def latest_state_updates(events: DataFrame) -> DataFrame:
    """Per PR, the deciding lifecycle event so far: the latest by event time,
    ties broken by priority.  ``max`` over (time, priority, event) is order
    independent, so late events correct earlier answers."""
    lifecycle = events.where(F.col("event").isin(*LIFECYCLE_EVENTS))
    key = F.struct(F.col("created_at").alias("t"), _priority().alias("p"), F.col("event").alias("e"))
    return lifecycle.groupBy("pr_id").agg(F.max(key).alias("last"))


def status_columns(last: DataFrame) -> DataFrame:
    """pr_id, status and last_change from each PR's deciding event."""
    status = F.lit(None).cast("string")
    for e, s in STATUS_OF_EVENT.items():
        status = F.when(F.col("last.e") == e, F.lit(s)).otherwise(status)
    return last.select("pr_id", status.alias("status"), F.col("last.t").alias("last_change"))


def feature_count_rows(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One (pr_id, c, r, u) row per comment, per review and per first
    review by a reviewer on a PR.

    Reviewer pairs are de-duplicated in streaming state, the only stateful
    step, so a reviewer counts once per PR however often they review.
    """
    c = comments.where(F.col("pr_id").isNotNull()).select(
        "pr_id", F.lit(1).alias("c"), F.lit(0).alias("r"), F.lit(0).alias("u"))
    r = reviews.where(F.col("pr_id").isNotNull()).select(
        "pr_id", F.lit(0).alias("c"), F.lit(1).alias("r"), F.lit(0).alias("u"))
    u = (reviews.where(F.col("pr_id").isNotNull() & reviews["user"].isNotNull())
         .select("pr_id", reviews["user"].alias("reviewer")).dropDuplicates(["pr_id", "reviewer"])
         .select("pr_id", F.lit(0).alias("c"), F.lit(0).alias("r"), F.lit(1).alias("u")))
    return c.unionByName(r).unionByName(u)


def feature_count_increments(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("pr_id")
            .agg(F.sum("c").cast("long").alias("num_comments"), F.sum("r").cast("long").alias("num_reviews"),
                 F.sum("u").cast("long").alias("num_reviewers_unique")))


def run_available(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Pass everything available now to ``write``, micro-batch by micro-batch, and wait for it to finish."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _log_writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def run_to_log(stream: DataFrame, log_path: str, checkpoint: str, output_mode: str = "append",
               transform=None) -> None:
    """Run a streaming query over everything available now, writing each
    micro-batch (through ``transform``) to its folder of the log, and wait
    for it to finish."""
    run_available(stream, checkpoint, _log_writer(log_path, transform), output_mode)


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    from mergelens.sources import fs
    if not fs.list_names(spark, log_path):
        return spark.createDataFrame([], schema + ", batch INT")
    return spark.read.parquet(log_path)


def stream_source(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet folder read as a stream, ``files_per_batch`` files per
    micro-batch in arrival (modification-time) order."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return stream.select(*schema.fieldNames())


def pr_activity_counts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Stream the timeline folder ``source`` into the per-day event counts
    kept under ``out``; returns the current counts.

    The distinct rows of each day are stored as hashes, however late they arrive.
    A batch reads and recounts only the days of its own rows, and no streaming
    state is held in memory.
    """
    from mergelens.sources.schemas import TABLES
    seen = PartedTable(spark, f"{out}/seen", "event string, a long, b long")
    counts = PartedTable(spark, f"{out}/counts", "event string, events long")

    def count(batch: DataFrame, batch_id: int) -> None:
        days = seen.merge(batch_id, distinct_activity(batch), lambda rows: rows.distinct())
        counts.replace(batch_id, days.groupBy("part", "event").agg(F.count("*").alias("events")))

    run_available(stream_source(spark, source, TABLES["pr_timeline"].schema), f"{out}/checkpoint", count)
    return counts.rows(counts.newest()).select(F.col("part").try_cast("date").alias("day"), "event", "events")


def latest_pr_state(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Stream the timeline folder ``source`` into the per-PR status table
    kept under ``out``; returns the current statuses.

    The table is cut into parts by a hash of the PR, and each batch is merged
    into the parts of its PRs.
    """
    from mergelens.sources.schemas import TABLES
    states = PartedTable(spark, f"{out}/states", "pr_id long, last struct<t: timestamp, p: int, e: string>")
    part = F.pmod(F.xxhash64("pr_id"), F.lit(STATE_PARTS)).cast("string")

    def merge(batch: DataFrame, batch_id: int) -> None:
        states.merge(batch_id, latest_state_updates(batch).withColumn("part", part),
                     lambda rows: rows.groupBy("pr_id", "part").agg(F.max("last").alias("last")))

    run_available(stream_source(spark, source, TABLES["pr_timeline"].schema), f"{out}/checkpoint", merge)
    return status_columns(states.read())


def pr_feature_counts(spark: SparkSession, comments_source: str, reviews_source: str, out: str) -> DataFrame:
    """Stream comment and review folders into per-PR counts kept under
    ``out``; returns the current counts."""
    from mergelens.sources.schemas import TABLES
    comments = stream_source(spark, comments_source, TABLES["pr_comments"].schema)
    reviews = stream_source(spark, reviews_source, TABLES["pr_reviews"].schema)
    run_to_log(feature_count_rows(comments, reviews), f"{out}/log", f"{out}/checkpoint",
               transform=feature_count_increments)
    log = read_log(spark, f"{out}/log",
                   "pr_id BIGINT, num_comments BIGINT, num_reviews BIGINT, num_reviewers_unique BIGINT")
    return (log.groupBy("pr_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("num_comments", "num_reviews", "num_reviewers_unique")]))
