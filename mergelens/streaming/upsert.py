"""An incrementally maintained PR feature table.

Batches of new raw rows (PRs and their child tables) are merged into a
stored feature table by PR id.  Only PRs touched by a batch are recomputed:
PRs that arrived, PRs named by arriving child rows, and PRs whose number
matches arriving review comments (those are matched on number alone).
Child rows that arrive before their PR are kept in the raw log and count
once the PR arrives.

Layout under the store folder:

* ``raw/<table>/batch=<k>``: every batch's raw rows, the input log;
* ``features/batch=<k>``: the feature rows batch k recomputed (only the
  touched PRs, so a batch writes in proportion to what it touched);
* ``snapshots/batch=<k>``: the whole table after batch k (``compact``);
* ``commits/batch=<k>``: the commit record of batch k, written last.

The current table holds, for every PR, its row from the newest committed
batch that recomputed it; agent indicator columns that appeared later are 0
on older rows.  A PR that arrives again, for instance once it is closed,
replaces its earlier version.  A batch that is replayed after a stop rewrites its own
folders with the same content before committing, and a batch that is
already committed is skipped, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from mergelens.functions.columns import pr_number_from_url
from mergelens.operators.features import FEATURE_COLUMNS, agent_categories, build_pr_features
from mergelens.sources import fs
from mergelens.sources.schemas import FEATURE_TABLES, TABLES

# Child tables keyed by the PR id they name.
_BY_PR_ID = ("pr_commit_details", "pr_comments", "pr_reviews", "related_issue")


class IncrementalFeatures:
    """Merge batches of raw rows into a stored feature table."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    # ---- bookkeeping ---------------------------------------------------------
    def committed(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.store}/commits")
        done = []
        for n in names:
            if n.startswith("batch=") and fs.exists(self.spark, f"{self.store}/commits/{n}/_SUCCESS"):
                done.append(int(n.split("=", 1)[1]))
        return sorted(done)

    def _newest_snapshot(self) -> int | None:
        """Number of the last batch that the newest complete snapshot holds."""
        folder = f"{self.store}/snapshots"
        complete = [int(n.split("=", 1)[1]) for n in fs.list_names(self.spark, folder)
                    if n.startswith("batch=") and fs.exists(self.spark, f"{folder}/{n}/_SUCCESS")]
        return max(complete, default=None)

    def current(self) -> DataFrame | None:
        """The feature table after the newest committed batch.

        Reads the newest snapshot (if any) and the batches committed after it.
        """
        done = self.committed()
        if not done:
            return None
        snapshot = self._newest_snapshot()
        paths = [f"{self.store}/features/batch={b}" for b in done if snapshot is None or b > snapshot]
        if snapshot is not None:
            paths.append(f"{self.store}/snapshots/batch={snapshot}")
        rows = (self.spark.read.option("mergeSchema", True).parquet(*paths)
                .withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/[^/]*$", 1)
                            .cast("int")))
        agents = sorted(c for c in rows.columns if c.startswith("agent_"))
        newest = Window.partitionBy("id").orderBy(F.desc("_batch"))
        latest = rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
        return latest.select(*FEATURE_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                                                 for c in agents])

    def compact(self) -> bool:
        """Write the whole current table as a snapshot from which later reads
        start, so reads stop growing with the number of batches.  A snapshot
        bears the number of the last batch in it and takes none of its own.
        Returns False when there is nothing new to write."""
        done = self.committed()
        if not done or self._newest_snapshot() == done[-1]:
            return False
        self.current().write.mode("overwrite").parquet(f"{self.store}/snapshots/batch={done[-1]}")
        return True

    def _raw(self, key: str, upto: int) -> DataFrame:
        path = f"{self.store}/raw/{key}"
        spec = TABLES[key]
        if not fs.list_names(self.spark, path):
            return self.spark.createDataFrame([], spec.schema.add("batch", IntegerType()))
        df = self.spark.read.schema(spec.schema.add("batch", IntegerType())).parquet(path)
        return df.where(F.col("batch") <= upto)

    def _newest_prs(self, upto: int) -> DataFrame:
        """The raw PR rows with one version of each id: that of the newest
        batch, and within a batch the one updated last."""
        rows = self._raw("pr", upto)
        columns = TABLES["pr"].schema.fieldNames()
        order = F.struct("batch", "updated_at", F.xxhash64(*columns), *[c for c in columns if c != "updated_at"])
        newest = rows.where("id IS NOT NULL").groupBy("id").agg(F.max(order).alias("row"))
        return newest.select(*[F.col("id") if c == "id" else F.col(f"row.{c}") for c in columns])

    # ---- one batch -----------------------------------------------------------
    def apply(self, batch_id: int, batch: dict[str, DataFrame]) -> bool:
        """Merge one batch; returns False when it was already committed.
        Batches are merged in the order of their numbers."""
        done = self.committed()
        if batch_id in done:
            return False
        if done and batch_id < done[-1]:
            raise ValueError(f"batch {batch_id} comes before batch {done[-1]}, which is already merged")
        for key in FEATURE_TABLES:
            if key in batch:
                spec = TABLES[key]
                rows = batch[key].select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
                rows.write.mode("overwrite").parquet(f"{self.store}/raw/{key}/batch={batch_id}")
        raw = {key: self._raw(key, batch_id).drop("batch") for key in FEATURE_TABLES if key != "pr"}
        raw["pr"] = self._newest_prs(batch_id)
        arrived = {key: self._raw_batch(key, batch_id) for key in FEATURE_TABLES}

        touched = arrived["pr"].select("id")
        for key in _BY_PR_ID:
            touched = touched.unionByName(
                arrived[key].select(F.col("pr_id").try_cast("bigint").alias("id")))
        numbers = (arrived["pr_review_comments_v2"]
                   .select(pr_number_from_url("pull_request_url").alias("number"))
                   .where(F.col("number").isNotNull()).distinct())
        touched = touched.unionByName(raw["pr"].join(numbers, "number", "left_semi").select("id"))
        touched = touched.where(F.col("id").isNotNull()).distinct()

        categories = agent_categories(raw["pr"])
        prs = raw["pr"].join(touched, "id", "left_semi")
        scoped = {"pr": prs}
        for key in _BY_PR_ID:
            child = raw[key]
            scoped[key] = child.join(touched, child["pr_id"].try_cast("bigint") == touched["id"], "left_semi")
        scoped["pr_review_comments_v2"] = raw["pr_review_comments_v2"]
        fresh = build_pr_features(scoped, categories=categories)

        fresh.write.mode("overwrite").parquet(f"{self.store}/features/batch={batch_id}")
        (self.spark.createDataFrame([(batch_id,)], "batch INT").coalesce(1)
         .write.mode("overwrite").json(f"{self.store}/commits/batch={batch_id}"))
        return True

    def _raw_batch(self, key: str, batch_id: int) -> DataFrame:
        path = f"{self.store}/raw/{key}/batch={batch_id}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], TABLES[key].schema)
        return self.spark.read.schema(TABLES[key].schema).parquet(path)

