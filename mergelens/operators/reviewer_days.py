"""How many different people reviewed an agent's pull requests in any period, from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = 86_400_000_000
PERIODS = (7, 28, 90)
#: Logarithm of a sketch's registers; the standard error of an estimate is about 0.8%.
PRECISION = 14


class ReviewerDays:
    """Sketches of the distinct reviewers per agent and day, kept under ``path``.

    Sketches can be united, so any period is answered from them alone, and a day that gets more reviews later simply has
    several. Reviews that are added twice change nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, pr: DataFrame, reviews: DataFrame) -> None:
        """Summarise new reviews; earlier ones aren't read again."""
        day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / DAY).cast("int"))
        made = reviews.where("user IS NOT NULL AND submitted_at IS NOT NULL").select(
            F.col("pr_id").alias("id"), F.col("user").alias("reviewer"), day.alias("day"))
        (made.join(pr.select("id", "agent"), "id").groupBy("agent", "day")
         .agg(F.hll_sketch_agg("reviewer", PRECISION).alias("reviewers")).write.mode("append").parquet(self.path))

    def count(self, periods: tuple[int, ...] = PERIODS) -> DataFrame:
        """Per agent, day and length of period: the estimated number of reviewers in the days that end with this one."""
        sketches = self.spark.read.parquet(self.path)
        range_of_days = sketches.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
        every = sketches.select("agent").distinct().select("agent", F.explode(range_of_days).alias("day")).select(
            "agent", "day", F.explode(F.array(*map(F.lit, periods))).alias("period_days"))
        # each day's sketch is part of as many periods as these have days
        parts = sketches.select("agent", "reviewers", "day", F.explode(F.array(*map(F.lit, periods))).alias("p")).select(
            F.col("agent").alias("a"), "p", "reviewers", F.explode(F.sequence("day", F.date_add("day", F.col("p") - 1))).alias("d"))
        united = parts.groupBy("a", "d", "p").agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))
        same = F.col("agent").eqNullSafe(F.col("a")) & (F.col("day") == F.col("d")) & (F.col("period_days") == F.col("p"))
        return every.join(united, same, "left").select(
            "agent", "day", "period_days", F.coalesce("reviewers", F.lit(0).cast("long")).alias("reviewers"))
