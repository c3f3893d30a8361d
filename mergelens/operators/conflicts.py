"""Pull requests that are open at the same time and change the same files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.functions.columns import parse_instant

DAY = 86_400_000_000
#: Days of one bin, in which an open pull request meets those that are created.
BIN = 28


def open_spans(pr: DataFrame) -> DataFrame:
    """(id, repo_id, start, end) in microseconds of the PRs that were open for a time; ``end`` is null for those still open.

    ``pr`` has its times as text. PRs whose times don't parse or don't run forwards are left out.
    """
    start, end = (F.unix_micros(parse_instant(c)) for c in ("created_at", "closed_at"))
    spans = pr.select("id", "repo_id", start.alias("start"), end.alias("end"), F.col("closed_at").isNull().alias("open"))
    return spans.where("start IS NOT NULL AND (open OR end > start)").drop("open")


def count_alongside(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, id and ``others``: how many other spans with the same keys overlap each span.

    Those are the spans that start before it ends, without those that end before it starts. Both are running counts over
    starts and ends in order of time, kept per day and within a day, so no pairs are made and no key's rows meet in one task.
    """
    starts = spans.select(*keys, "id", F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"),
                          F.col("end").isNull().alias("open"))
    ends = spans.where("end IS NOT NULL").select(*keys, "id", F.col("end").alias("at"), F.lit(0).alias("starts"),
                                                 F.lit(1).alias("ends"), F.lit(False).alias("open"))
    events = starts.union(ends).withColumn("day", F.floor(F.col("at") / DAY))
    days = Window.partitionBy(*keys).orderBy("day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    daily = (events.groupBy(*keys, "day").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e")).select(
        *keys, "day", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("started"),
        F.coalesce(F.sum("e").over(before), F.lit(0)).alias("ended"), F.sum("s").over(Window.partitionBy(*keys)).alias("all")))
    within = Window.partitionBy(*keys, "day").orderBy("at")
    started = F.coalesce(F.sum("starts").over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum("ends").over(within.rangeBetween(Window.unboundedPreceding, 0))
    counted = events.withColumns({"s": started, "e": ended}).join(daily, [*keys, "day"])
    change = F.when(F.col("ends") == 1, F.col("started") + F.col("s")).otherwise(
        F.when(F.col("open"), F.col("all")).otherwise(0) - F.col("ended") - F.col("e"))
    return counted.groupBy(*keys, "id").agg((F.sum(change) - 1).alias("others"))


def conflicting_pairs(spans: DataFrame, files: DataFrame) -> DataFrame:
    """(earlier, later, files): PRs that overlap and share files, each pair once, with how many they share.

    ``files`` are distinct (id, filename) rows. A PR meets the PRs created while it is open: it is listed under every bin of
    time in which it is open, and they under the bin in which they are created.
    """
    width = BIN * DAY
    known = spans.join(files, "id").withColumn("newest", spans.agg(F.max("start")).scalar())
    until = F.least("end", "newest")  # a null is passed over
    first = known.select("repo_id", "filename", F.col("id").alias("earlier"), "start", "end", F.explode(
        F.sequence(F.floor(F.col("start") / width), F.floor(until / width))).alias("bin"))
    second = known.select(F.col("repo_id").alias("r"), F.col("filename").alias("f"), F.col("id").alias("later"),
                          F.col("start").alias("then"), F.floor(F.col("start") / width).alias("b"))
    after = (F.col("then") > F.col("start")) | ((F.col("then") == F.col("start")) & (F.col("later") > F.col("earlier")))
    still_open = F.col("end").isNull() | (F.col("then") < F.col("end"))
    same = (F.col("repo_id") == F.col("r")) & (F.col("filename") == F.col("f")) & (F.col("bin") == F.col("b"))
    return first.join(second, same & after & still_open).groupBy("earlier", "later").agg(F.count("*").alias("files"))


def overlapping_pr_conflicts(pr: DataFrame, details: DataFrame, pairs_path: str) -> DataFrame:
    """Per PR: other PRs of its repository open at the same time, those that change the same files, and these files.

    The conflicting pairs are written to ``pairs_path``.
    """
    spark, spans = pr.sparkSession, open_spans(pr)
    files = details.where("filename IS NOT NULL").select(F.col("pr_id").alias("id"), "filename").distinct()
    contested = count_alongside(spans.join(files, "id"), ["repo_id", "filename"]).where("others > 0").select("id", "filename")
    path = f"{pairs_path}/files"
    contested.write.parquet(path)
    contested = spark.read.parquet(path)
    conflicting_pairs(spans, contested).write.parquet(f"{pairs_path}/pairs")
    pairs = spark.read.parquet(f"{pairs_path}/pairs")
    partners = pairs.select(F.explode(F.array("earlier", "later")).alias("id")).groupBy("id").agg(
        F.count("*").alias("conflicting_prs"))
    counts = contested.groupBy("id").agg(F.count("*").alias("contested_files"))
    overlapping = count_alongside(spans.where("repo_id IS NOT NULL"), ["repo_id"]).select("id", "others")
    zero = F.lit(0).cast("long")
    return (spans.select("id").join(overlapping, "id", "left").join(partners, "id", "left").join(counts, "id", "left")
            .select("id", F.coalesce("others", zero).alias("overlapping_prs"),
                    F.coalesce("conflicting_prs", zero).alias("conflicting_prs"),
                    F.coalesce("contested_files", zero).alias("contested_files")))
