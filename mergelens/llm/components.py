"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.session import fresh_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is the smallest node of its component.

    Large-star and small-star steps (Kiveris et al., 2014) take turns until nothing changes. The number of links never
    grows, and each round is written to the shared folder, so a lost executor repeats one round at most.
    """
    spark, before = links.sparkSession, None
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        path = fresh_path(spark, "components")
        down.write.parquet(path)
        down = spark.read.parquet(path)
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = small.union(least).distinct()
