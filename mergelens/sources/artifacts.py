"""Model artifacts: the ordered feature list, saved results and committed
model folders.

A model is written into a fresh ``attempt-*`` folder and becomes visible
only when its ``_COMMITTED`` marker is written last, so a job stopped at any
point leaves either a complete model or an attempt that is never loaded.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.sources import fs

COMMIT_MARKER = "_COMMITTED"


class ManifestError(ValueError):
    """The saved feature list names features the data does not have."""


def write_manifest(spark: SparkSession, features, path: str) -> None:
    """Save the ordered feature names as a (position, feature) CSV table."""
    rows = [(i, f) for i, f in enumerate(features)]
    (spark.createDataFrame(rows, "position INT, feature STRING").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(path))


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """Feature names in saved order.

    Accepts the (position, feature) table written by ``write_manifest``, a
    one-column list of names, or, for any wider table, its header.
    """
    df = spark.read.option("header", True).csv(path)
    cols = df.columns
    if cols == ["position", "feature"]:
        return [r["feature"] for r in df.orderBy(F.col("position").cast("int")).collect()]
    if len(cols) == 1:
        return [r[0] for r in df.collect()]
    return list(cols)


def apply_manifest(df: DataFrame, features, keep=("id", "accepted_pr")) -> DataFrame:
    """Select ``keep`` then exactly the listed features, in list order.

    Names match exactly, case included; every absent feature is named in
    the error.
    """
    present = set(df.columns)
    missing = [f for f in features if f not in present]
    if missing:
        raise ManifestError(f"features missing from the data: {', '.join(missing)}")
    return df.select(*[c for c in keep if c in present], *features)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a small result table as CSV with a header, replacing old output."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def new_attempt(model_dir: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{model_dir.rstrip('/')}/attempt-{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, attempt: str) -> None:
    """Mark an attempt complete; written after every other artifact."""
    (spark.createDataFrame([(attempt, time.time())], "attempt STRING, committed_at DOUBLE")
     .coalesce(1).write.mode("overwrite").json(f"{attempt}/{COMMIT_MARKER}"))


def latest_committed(spark: SparkSession, model_dir: str) -> str | None:
    """The newest attempt whose commit marker finished writing, if any."""
    names = [n for n in fs.list_names(spark, model_dir) if n.startswith("attempt-")]
    for name in sorted(names, reverse=True):
        path = f"{model_dir.rstrip('/')}/{name}"
        if fs.exists(spark, f"{path}/{COMMIT_MARKER}/_SUCCESS"):
            return path
    return None
