"""A stored table that batches update part by part."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.sources import fs


class PartedTable:
    """A table whose rows lie in parts, named by the text column ``part``; a batch writes only the parts that it changes.

    Every batch writes them to a folder of its own and then, last, a list of where each part's newest rows lie. A batch that
    stopped halfway thus changed nothing, and one that is repeated starts from what was there before it. Nothing is
    overwritten, so readers of an earlier state can finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), f"{schema}, part string"

    def newest(self, before: int | None = None) -> dict[str, str]:
        """The folder of each part's rows after the last complete batch, or the last one ``before`` another."""
        lists = [n for n in fs.list_names(self.spark, f"{self.path}/lists") if before is None or int(n.split("-")[0]) < before]
        for name in sorted(lists, reverse=True):
            if fs.exists(self.spark, f"{self.path}/lists/{name}/_SUCCESS"):
                return dict(self.spark.read.schema("part string, folder string").json(f"{self.path}/lists/{name}").collect())
        return {}

    def rows(self, folders: dict[str, str]) -> DataFrame:
        """The rows of the given parts."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/rows/{folder}/part={part}" for part, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*paths).select(
            *self.spark.createDataFrame([], self.schema).columns)

    def read(self) -> DataFrame:
        """The table as it is now, without ``part``."""
        return self.rows(self.newest()).drop("part")

    def replace(self, batch: int, parts: DataFrame) -> DataFrame:
        """Put ``parts`` in the place of the parts of the same names; returns them as written."""
        folder = f"batch={batch:012d}-{uuid.uuid4().hex[:8]}"
        # brings a part's rows together, but splits parts that are too large for a task
        parts.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/rows/{folder}")
        names = fs.list_names(self.spark, f"{self.path}/rows/{folder}")
        written = {n.removeprefix("part="): folder for n in names if n.startswith("part=")}
        known = self.newest(before=batch) | written
        self.spark.createDataFrame(sorted(known.items()), "part string, folder string").coalesce(1).write.json(
            f"{self.path}/lists/{folder.removeprefix('batch=')}")
        return self.rows(written)

    def merge(self, batch: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add ``rows`` to their parts, each of which becomes ``combine`` of its old and new rows; returns those parts."""
        touched = {part for part, in rows.select("part").distinct().collect()}
        old = {part: folder for part, folder in self.newest(before=batch).items() if part in touched}
        return self.replace(batch, combine(self.rows(old).unionByName(rows)) if touched else rows)
