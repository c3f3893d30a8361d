"""Files and folders that keep changing in the same pull requests.

Searched are closed sets: sets to which no further file can be added without losing a pull request. For each file, one task
gets what the pull requests with this file change besides, as far as it is more frequent than the file itself. Very frequent
files so have little to search, and pull requests that look alike from there are counted as one.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.session import fresh_path

#: Pull requests in which a set must occur.
LEAST = 5


def closed_sets(rows: list[tuple[frozenset, int, int]], least: int) -> list[tuple[frozenset, int, int]]:
    """All closed sets among ``rows`` of (members, pull requests, their combined hash) that ``least`` of these contain.

    Each closed set is reached once: it is the closure of a smaller one with one more member, where the closure adds nothing
    that comes before this member (Uno et al., 2004).
    """
    def closure(part: list) -> tuple[frozenset, Counter, int]:
        counts, total = Counter(), sum(prs for _, prs, _ in part)
        for members, prs, _ in part:
            for m in members:
                counts[m] += prs
        return frozenset(m for m, n in counts.items() if n == total), counts, total

    found, waiting = [], [(rows, *closure(rows), None)] if rows else []
    while waiting:
        part, own, counts, total, last = waiting.pop()
        if total < least:
            continue
        together = 0
        for *_, hashed in part:
            together ^= hashed
        found.append((own, total, together))
        for m, n in counts.items():
            if n >= least and m not in own and (last is None or m > last):
                narrower = [row for row in part if m in row[0]]
                wider, *rest = closure(narrower)
                if all(x in own or x >= m for x in wider):
                    waiting.append((narrower, wider, *rest, m))
    return found


def folder(filename: str) -> Column:
    """What comes before the last slash, or nothing."""
    name = F.substring_index(filename, "/", -1)
    return F.left(F.col(filename), F.greatest(F.length(filename) - F.length(name) - 1, F.lit(0)))


def files_changed_together(pr: DataFrame, details: DataFrame, least: int = LEAST) -> DataFrame:
    """Closed sets of two or more files, or folders, that at least ``least`` PRs of a repository change together.

    Per set: its members, how many they are, the PRs that change them all, and the share these have in the PRs that change
    the set's most frequent member.
    """
    spark = pr.sparkSession
    changed = details.where("filename IS NOT NULL").select(F.col("pr_id").alias("id"), "filename").distinct().join(
        pr.where("repo_id IS NOT NULL").select("id", "repo_id"), "id")
    members = changed.select("id", "repo_id", F.lit("file").alias("kind"), F.col("filename").alias("member")).union(
        changed.select("id", "repo_id", F.lit("folder"), folder("filename")).distinct())
    path = fresh_path(spark, "changed-members")
    members.groupBy("repo_id", "kind", "member").agg(F.count("*").alias("n")).where(F.col("n") >= least).withColumn(
        "item", F.xxhash64("repo_id", "kind", "member")).write.parquet(path)
    frequent = spark.read.parquet(path)

    rarest_first = F.sort_array(F.collect_list(F.struct("n", "item")))
    per_pr = members.join(frequent, ["repo_id", "kind", "member"]).groupBy("id", "kind").agg(rarest_first.alias("items"))
    rest = F.transform(F.slice("items", F.col("at") + 2, F.size("items")), lambda x: x["item"])
    seen = (per_pr.select("id", "kind", "items", F.posexplode("items").alias("at", "first"))
            .select(F.col("first.item").alias("first"), rest.alias("rest"), F.xxhash64("id", "kind").alias("hashed"))
            .where(F.size("rest") > 0).groupBy("first", "rest").agg(F.count("*").alias("prs"), F.bit_xor("hashed").alias("hashed")))

    def search(table: pa.Table) -> pa.Table:
        first = table["first"][0].as_py()
        rows = [(frozenset(r), n, h) for r, n, h in zip(*(table[c].to_pylist() for c in ("rest", "prs", "hashed")), strict=True)]
        sets = closed_sets(rows, least)
        return pa.table({"items": pa.array([[first, *own] for own, _, _ in sets], pa.list_(pa.int64())),
                         "prs": pa.array([n for _, n, _ in sets], pa.int64()),
                         "hashed": pa.array([h for *_, h in sets], pa.int64())})

    found = seen.groupBy("first").applyInArrow(search, "items array<long>, prs long, hashed long")
    # the same pull requests are found from several files; from the rarest one with all members
    closed = found.groupBy("prs", "hashed").agg(F.max_by("items", F.size("items")).alias("items")).where(F.size("items") > 1)
    named = closed.select("prs", "hashed", F.explode("items").alias("item")).join(frequent, "item")
    return named.groupBy("repo_id", "kind", "prs", "hashed").agg(
        F.sort_array(F.collect_list("member")).alias("members"), F.max("n").alias("most")).select(
        "repo_id", "kind", F.array_join("members", "\n").alias("members"), F.size("members").alias("size"), "prs",
        (F.col("prs") / F.col("most")).alias("share"))
